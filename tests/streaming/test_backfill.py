"""Tests that backfills deliver each row exactly once, bound batch sizes, and can be resumed."""

from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.plain_json import reference_parcel_states
from tests.support.tables import read_table_rows
from tillworks.plans.backfills.streams import stream_hourly_counts, stream_parcel_status
from tillworks.plans.expected import expected_sql
from tillworks.plans.views import shop_events
from tillworks.sources.feeds import END_OF_FEED, Feed
from tillworks.sources.tables import read_table
from tillworks.streaming import backfill as backfills
from tillworks.streaming import live
from tillworks.streaming.backfill import Archive, backfill
from tillworks.streaming.event_time import is_on_time
from tillworks.streaming.runner import run_available_now, build_foreach_batch_sink
from tillworks.streaming.traffic import hourly_counts


class SimulatedCrash(Exception):
    pass


def test_batches_are_bounded_and_in_arrival_order(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(backfills, "ROWS_PER_PARTITION", 500)
    batch_stats = []

    def record_stats(batch_df, batch_id):
        df = batch_df.filter(F.col(END_OF_FEED).isNull())
        batch_stats.extend(
            collect_rows(
                df.agg(F.count("*"), F.min("received_at"), F.max("received_at"))
            )
        )

    def job(events, out_dir):
        run_available_now(
            events.sparkSession, build_foreach_batch_sink(events, out_dir, record_stats)
        )

    events = shop_events(spark, sample_dir("sf0.01"))
    backfill(job, [Archive(events.repartition(3))])
    sizes = [size for size, _, _ in batch_stats]
    assert sum(sizes) == events.count() and max(sizes) < 1.2 * 500 * 8
    assert all(end < start for (_, _, end), (_, start, _) in pairwise(batch_stats))


def test_archives_of_different_sizes_stay_time_aligned(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfills, "ROWS_PER_PARTITION", 20)
    purchases = read_table(spark, sample_dir("sf0.01"), "purchases").filter(
        "purchase_id % 4 = 0"
    )
    payments = read_table(spark, sample_dir("sf0.01"), "payments")
    max_timestamps = []

    def job(*streams, out_dir):
        feed_dirs = (f"{out_dir}/backfill/job/feed-{index}" for index in range(2))
        time_columns = (
            pq.read_table(path)[name]
            for path, name in zip(feed_dirs, ["placed_at", "received_at"])
        )
        max_timestamps.append(
            [max(column.drop_null().to_pylist()) for column in time_columns]
        )

    backfill(job, [Archive(purchases, "placed_at"), Archive(payments)], str(tmp_path))
    assert len(max_timestamps) >= 10
    assert all(
        placed - received < timedelta(days=1) for placed, received in max_timestamps
    )


def test_live_backlog_is_processed_in_whole_deliveries(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "BYTES_PER_PARTITION", 1)
    events = shop_events(spark, sample_dir("sf0.001"))
    feed = Feed.of_rows(spark, f"{tmp_path}/feed", "shop_events")
    for month_filter in ["<= 1", "= 2", ">= 3"]:
        feed.deliver(events.filter(f"month(received_at) {month_filter}").repartition(3))
    feed.close()
    result = live.process_backlog(spark, hourly_counts, [feed], str(tmp_path))
    assert_matches_sql(
        result, expected_sql(stream_hourly_counts), sample_dir("sf0.001")
    )
    assert len(list(tmp_path.glob("hourly_counts/checkpoint/sources/0/[0-9]"))) == 4


def test_interrupted_backfill_resumes_without_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfills, "ROWS_PER_PARTITION", 150)

    def simulate_crash(feed):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Feed, "close", simulate_crash)
        stream_hourly_counts(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        result = stream_hourly_counts(spark, odd_dir, str(tmp_path))
        assert_matches_sql(result, expected_sql(stream_hourly_counts), odd_dir)
    quarantined_df = spark.read.parquet(f"{tmp_path}/untimely_events/data")
    assert_same_rows(quarantined_df, shop_events(spark, odd_dir).filter(~is_on_time()))


def test_archived_lines_are_delivered_as_text_files(spark, sample_dir, tmp_path):
    feed_rows = read_table_rows(sample_dir("sf0.01"), "carrier_feed")
    lines = [
        row["raw_line"] for row in feed_rows if row["file_name"].endswith(".jsonl")
    ]
    result = stream_parcel_status(spark, sample_dir("sf0.01"), str(tmp_path))
    assert_same_rows(result, reference_parcel_states(lines))
    assert list(tmp_path.glob("backfill/parcel_status/feed-0/delivery-*/*.txt"))
