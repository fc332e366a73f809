import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_matches_sql, assert_same_rows
from tillworks.llm import exact_dedup
from tillworks.llm.exact_dedup import drop_exact_duplicates, track_duplicates
from tillworks.llm.queries import exact_duplicates
from tillworks.plans.expected import expected_sql
from tillworks.sources.store import UpsertTable

LONG_TEXT = random_text(random.Random(1), 200_000)
EARLY_ROWS = [
    (5, "a b"),
    (3, "ab"),
    (7, None),
    (8, "a b"),
    (9, "cd"),
    (9, "cd"),
    (10, LONG_TEXT),
]
LATE_ROWS = [
    (6, "a\v\fb"),
    (4, " a\tb"),
    (1, ""),
    (None, "cd"),
    (2, "AB"),
    (11, f"{LONG_TEXT}\r\n"),
]


def reference_report(rows):
    groups = {}
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(
            sort_key
        )
    return [
        (sort_key[-1], min(sort_keys)[-1], len(sort_keys), rank == 0)
        for sort_keys in groups.values()
        for rank, sort_key in enumerate(sorted(sort_keys))
    ]


def deliver(spark, rows, path):
    documents(spark, rows).coalesce(1).write.mode("append").parquet(str(path))


def report(spark, tmp_path, **options):
    report_df = track_duplicates(
        spark, str(tmp_path / "docs"), str(tmp_path / "out"), **options
    )
    return report_df.drop("digest", "locator")


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result = exact_duplicates(spark, sample_dir("sf0.01"))
    assert (
        assert_matches_sql(result, expected_sql(exact_duplicates), sample_dir("sf0.01"))
        > 0
    )


def test_recovers_duplicate_groups_from_checkpoint_after_failure(
    spark, tmp_path, monkeypatch
):
    deliver(spark, EARLY_ROWS, tmp_path / "docs")
    assert_same_rows(report(spark, tmp_path), reference_report(EARLY_ROWS))
    assert list(tmp_path.glob("out/checkpoint/state/**/*.changelog"))

    deliver(spark, LATE_ROWS, tmp_path / "docs")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(UpsertTable, "upsert", lambda *_, **__: 1 / 0)
        report(spark, tmp_path)
    assert_same_rows(report(spark, tmp_path), reference_report(EARLY_ROWS + LATE_ROWS))


def test_partitioned_input_matches_unpartitioned_report_across_restart(spark, tmp_path):
    written_rows = []
    for rows, sources in [
        (EARLY_ROWS, ["web", "old books", None]),
        (LATE_ROWS, ["web", "a/b=é%"]),
    ]:
        rows_with_source = [
            (*row, sources[i % len(sources)]) for i, row in enumerate(rows)
        ]
        writer = documents(
            spark, rows_with_source, ", source STRING"
        ).write.partitionBy("source")
        writer.mode("append").parquet(str(tmp_path / "docs"))
        written_rows += rows
        assert_same_rows(
            report(spark, tmp_path, digest=F.length), reference_report(written_rows)
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_NAMED_FILES", 1)
    for rows in (EARLY_ROWS, LATE_ROWS):
        deliver(spark, rows, tmp_path / "docs")
    actual = report(
        spark, tmp_path, digest=lambda content: F.length(content) % 2, batch_bytes=1
    )
    assert_same_rows(actual, reference_report(EARLY_ROWS + LATE_ROWS))


def test_detects_hash_collision_among_thousands_of_duplicates(spark, tmp_path):
    rows = [
        (i, "stranger" if i == 1500 else "much copied"[: 9 + i % 2])
        for i in range(3000)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    assert_same_rows(report(spark, tmp_path, digest=F.length), reference_report(rows))


def test_deduplication_preserves_columns_and_respects_upstream_filters(spark, tmp_path):
    rows = [
        (1, "a b", "x"),
        (2, "ab", "y"),
        (3, "c", None),
        (3, "c", None),
        (4, "a  b", "z"),
    ]
    documents(spark, rows, ", at STRING").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert_same_rows(drop_exact_duplicates(docs), rows[3:])
    assert_same_rows(
        drop_exact_duplicates(docs.filter("doc_id < 4")), [rows[0], rows[2]]
    )
