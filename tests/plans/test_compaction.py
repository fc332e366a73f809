from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.plans.test_stored_outputs import stopped_before_commit
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shop_rows import events, minute
from tests.support.tables import write_tables
from tillworks.plans.ingest import compaction
from tillworks.plans.ingest.compaction import (
    CompactedLog,
    RowMismatchError,
    compact_event_log,
)
from tillworks.sources.tables import read_table


def assert_clustered_layout(compacted_df):
    table = compacted_df.toArrow()
    file_numbers = table["file_no"].to_numpy()
    assert set(file_numbers) <= set(range(1, 33))
    assert max(Counter(file_numbers).values()) <= 1.4 * len(file_numbers) / 32
    for column in compaction.LOOKUP_COLUMNS:
        values, avg_false_positives = table[column].to_numpy().astype(np.int64), 0
        for file_values in (
            values[file_numbers == file_no] for file_no in set(file_numbers)
        ):
            in_range = (file_values.min() <= values) & (values <= file_values.max())
            avg_false_positives += (in_range & ~np.isin(values, file_values)).mean()
        assert avg_false_positives <= 1.2 * sqrt(32)


def test_compaction_preserves_rows_and_supports_file_skipping(
    spark, sample_dir, tmp_path
):
    source_df = read_table(spark, sample_dir("sf0.01"), "shop_events")
    assert_clustered_layout(
        compact_event_log(spark, sample_dir("sf0.01"), str(tmp_path))
    )
    log = CompactedLog(spark, str(tmp_path))
    assert_same_rows(log.read().drop("file_no"), source_df)
    assert len(log.read().inputFiles()) == log.files().count() == 30

    device_id = source_df.first().device_id
    matched_df = log.find("device_id", F.lit(device_id)).drop("file_no")
    assert_same_rows(matched_df, source_df.filter(source_df.device_id == device_id))


def test_files_stay_balanced_with_skewed_keys_and_duplicates(run):
    rows = events("device_id event_time", *((7, minute(i)) for i in range(2000)))
    rows += events("device_id event_time", *((i, minute(500)) for i in range(2000)))
    assert_clustered_layout(
        run("compact_event_log", shop_events=rows + rows[:1] * 30_000)
    )


def test_crash_or_row_mismatch_preserves_previous_layout(spark, tmp_path, monkeypatch):
    out_dir = str(tmp_path / "out")
    with_tiles = compaction.with_tiles
    data_dir = write_tables(tmp_path, shop_events=events("device_id", (1,), (2,)))
    expected = collect_rows(
        compact_event_log(spark, data_dir, out_dir).select("device_id", "file_no")
    )

    write_tables(tmp_path, shop_events=events("device_id", (3,)))
    with stopped_before_commit(1):
        compact_event_log(spark, data_dir, out_dir)
    with_corrupt_url = lambda *args: with_tiles(*args).withColumn(
        "url", F.lit("garbled")
    )
    monkeypatch.setattr(compaction, "with_tiles", with_corrupt_url)
    with pytest.raises(RowMismatchError):
        compact_event_log(spark, data_dir, out_dir)

    log = CompactedLog(spark, out_dir)
    assert_same_rows(log.read().select("device_id", "file_no"), expected)
    assert tuple(log.files().agg(F.sum("n_rows"), F.max("max_device_id")).first()) == (
        4,
        2,
    )
