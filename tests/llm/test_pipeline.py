import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, random_text, write_corpus
from tests.llm.test_simhash import plain_fingerprint
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df
from tillworks.llm.__main__ import QUERIES, main
from tillworks.llm.tables import SCHEMAS, read_corpus
from tillworks.sources.workspace import materialize

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "score at verdict place both size row fingerprint digest token_ids _key _metadata".split()
EDGE_CASE_ROWS = {
    "null text": (1, None, None, None, None),
    "empty text": (2, "", "en", None, 0),
    "repeated": (3, random_text(random.Random(3), 40), None, None, 0),
    "tied": (4, random_text(random.Random(3), 40), None, None, 0),
    "null id": (None, random_text(random.Random(5), 40), None, None, 0),
    "long": (6, random_text(random.Random(6), 100_000), None, None, 0),
}


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 200) for doc_id in range(100)} | {100: None}
    # The insult is synthetic test data.
    toxic = {
        doc_id: f"{random_text(rng, 100)} nitwit {random_text(rng, 50)}"
        for doc_id in range(200, 230)
    }
    duplicates = {300: texts[1].replace(" ", "", 3), 301: texts[2], 302: ""}
    hamming_distance = lambda text: (
        plain_fingerprint(text) ^ plain_fingerprint(texts[4])
    ).bit_count()
    edited = next(
        text
        for suffix in SYLLABLES
        if 1 <= hamming_distance(text := f"{texts[4]} {suffix}") <= 3
    )
    near_duplicates = {400: texts[3].title(), 401: edited}
    all_texts = (
        texts
        | toxic
        | duplicates
        | near_duplicates
        | {230: f"{random_text(rng, 50)} n 1 t w 1 t"}
    )
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], 0)
        for doc_id, text in all_texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(80), *range(200, 220)]
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, labels=labels)

    docs_df = read_corpus(spark, data_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(collect_rows(docs_df))
    *filtered, mixed, encoded = results

    for actual, removed_ids in zip(
        filtered, [{*toxic, 230}, duplicates, near_duplicates]
    ):
        rows = [row for row in rows if row[0] not in removed_ids]
        assert_same_rows(actual, rows)
    assert Counter(row[:-2] for row in mixed) <= Counter(rows * 2)
    assert Counter(row[3] for row in mixed) == {"a": 68, "b": 27, None: 55}
    id_by_position = {row[-2:]: row[0] for row in encoded}
    assert (
        id_by_position == {row[-2:]: row[0] for row in mixed}
        and len(id_by_position) == len(encoded) == 150
    )
    assert all(
        len(token_ids) == 4 * n_tokens > 0
        for _, n_tokens, _, _, token_ids, _, _ in encoded
    )


def get_edge_case_rows(*names):
    return [(*EDGE_CASE_ROWS[name], *CONFLICTING_COLUMNS) for name in names]


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)]
    )
    docs_df = materialize(
        create_df(spark, schema, get_edge_case_rows(*EDGE_CASE_ROWS, "repeated"))
    )
    return lambda stage: stage(spark, docs_df, write_corpus(spark, tmp_path))


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.remove_toxic, [*EDGE_CASE_ROWS, "repeated"]),
        (corpus_pipeline.remove_copies, ["null text", "repeated", "null id", "long"]),
        (
            corpus_pipeline.remove_near_copies,
            ["null text", "repeated", "null id", "long"],
        ),
    ],
)
def test_filters_pass_through_edge_case_rows_unchanged(on_odd_rows, stage, kept):
    result_df = on_odd_rows(stage)
    assert result_df.columns[5:] == CONFLICTING_COLUMNS
    assert_same_rows(result_df, get_edge_case_rows(*kept))


def test_mix_sources_samples_non_empty_edge_case_rows_once_or_twice(on_odd_rows):
    one_epoch = get_edge_case_rows("repeated", "repeated", "tied", "null id", "long")
    mixed = Counter(
        collect_rows(on_odd_rows(corpus_pipeline.mix_sources).drop("shard", "position"))
    )
    assert Counter(one_epoch) <= mixed <= Counter(one_epoch * 2)


def test_tokenize_encodes_all_edge_case_rows(on_odd_rows):
    encoded_df = on_odd_rows(corpus_pipeline.tokenize).selectExpr(
        "doc_id", "n_tokens > 0"
    )
    rows = get_edge_case_rows(*EDGE_CASE_ROWS, "repeated")
    assert_same_rows(encoded_df, [(doc_id, bool(text)) for doc_id, text, *_ in rows])


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(spark, tmp_path))) == []


@pytest.mark.parametrize("name", QUERIES)
def test_cli_handles_rows_with_null_columns(spark, tmp_path, name):
    ids_only = [(1,), (20,)]
    data_dir = write_corpus(spark, tmp_path, **dict.fromkeys(SCHEMAS, ids_only))
    main([name, "--data", data_dir, "--save", f"{data_dir}/result"])
    result_ids = sorted(
        row[:1] for row in collect_rows(spark.read.parquet(f"{data_dir}/result"))
    )
    requires_text = name in ("similar_documents", "benchmark_matches", "common_phrases")
    assert result_ids == ([] if requires_text else ids_only)
