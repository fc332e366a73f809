"""Test that jobs that write tables recover from crashes and are idempotent."""

import json
import shutil
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.tables import deduplicate_rows, read_table_rows, write_tables
from tillworks.plans.accounts.buyers import build_buyer_profiles
from tillworks.plans.accounts.erasure import (
    IncompleteErasureError,
    erase_deleted_accounts,
)
from tillworks.plans.accounts.master_data import (
    build_account_history,
    merge_account_updates,
)
from tillworks.plans.catalogue.listings import export_product_formats
from tillworks.plans.expected import expected_sql
from tillworks.plans.ingest.carrier_scans import load_carrier_csv, load_carrier_json
from tillworks.plans.ingest.daily_activity import refresh_daily_activity
from tillworks.plans.ingest.event_log import load_event_log
from tillworks.plans.payments.receivables import close_monthly_receivables
from tillworks.plans.quality.rules import data_quality_report
from tillworks.plans.sales.fact import build_sales_fact
from tillworks.plans.sales.release import publish_coarsened_purchases
from tillworks.sources.folders import Folder
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import SchemaMismatchError, read_table


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_before_commit(number: int, of_each_table: bool = False):
    """Crash the enclosed job after it writes its n-th batch of files but before it commits them."""
    original_publish = Folder.publish_text
    commit_counters = defaultdict(lambda: count(1))

    def publish_or_crash(directory, *args):
        if next(commit_counters[directory if of_each_table else None]) == number:
            raise SimulatedCrash
        original_publish(directory, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield


@pytest.mark.parametrize(
    "job, commit",
    [
        (load_carrier_csv, 1),
        (load_event_log, 1),
        (merge_account_updates, 2),
        (build_account_history, 1),
        (build_sales_fact, 1),
        (build_buyer_profiles, 1),
        (refresh_daily_activity, 4),
        (erase_deleted_accounts, 4),
        (data_quality_report, 1),
        (close_monthly_receivables, 2),
    ],
)
def test_job_is_idempotent_after_crash(spark, odd_dir, tmp_path, job, commit):
    with stopped_before_commit(commit):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, odd_dir, str(tmp_path)), expected_sql(job), odd_dir
        )


def test_json_scan_load_is_idempotent_after_crash(spark, odd_dir, tmp_path):
    expected = collect_rows(load_carrier_json(spark, odd_dir))
    with stopped_before_commit(1):
        load_carrier_json(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(load_carrier_json(spark, odd_dir, str(tmp_path)), expected)


def test_external_reader_sees_only_latest_completed_export(spark, tmp_path):
    def export(*ids):
        products = [{"product_id": product_id, "title": "t"} for product_id in ids]
        export_product_formats(
            spark, write_tables(tmp_path, products=products), f"{tmp_path}/out"
        )

    def read_exported_ids(fmt):
        df = spark.read.load(f"{tmp_path}/out/product_export/{fmt}", fmt, header=True)
        return sorted(
            int(product_id) for (product_id,) in collect_rows(df.select("product_id"))
        )

    export(1, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        export(9)
    assert read_exported_ids("csv") == [1, 2]
    export(2, 3)
    assert [read_exported_ids(fmt) for fmt in ("parquet", "orc", "csv", "json")] == [
        [2, 3]
    ] * 4


def test_release_overwrites_previous_and_reports_suppressed_rows(spark, tmp_path):
    def publish(account_ids):
        defaults = {
            "placed_at": datetime(2024, 1, 3),
            "status": "open",
            "total_cents": -1,
        }
        purchases = [
            defaults | {"account_id": account, "channel": str(account)}
            for account in account_ids
        ]
        data_dir = write_tables(tmp_path, purchases=purchases)
        rows = collect_rows(
            publish_coarsened_purchases(spark, data_dir, f"{tmp_path}/out")
        )
        return rows, json.loads(
            (tmp_path / "out/coarsened_purchases/_report.json").read_text()
        )

    weekly_row = ("week", date(2024, 1, 1), -5000, None, None)
    assert publish([1, 2, 3, 4, None, None]) == ([weekly_row] * 6, {"n_withheld": 0})
    assert publish([1, 2, 3, 3, None, None]) == ([], {"n_withheld": 6})


def test_invalid_scan_lines_are_quarantined_with_raw_text(
    spark, odd_rows, odd_dir, tmp_path
):
    loaded_df = load_carrier_csv(spark, odd_dir, str(tmp_path))
    reject_reasons = dict(collect_rows(loaded_df.select("line_id", "reject_reason")))
    [quarantine_dir] = tmp_path.glob("carrier_csv_scans/data/*/zone=quarantine")
    assert_same_rows(
        spark.read.parquet(str(quarantine_dir)).select(
            "file_name", "raw_line", "reject_reason"
        ),
        [
            (line["file_name"], line["raw_line"], reject_reasons[line["line_id"]])
            for line in odd_rows["carrier_feed"]
            if reject_reasons.get(line["line_id"])
        ],
    )
    assert list(
        quarantine_dir.parent.glob("zone=accepted/scan_day=2024-03-10/*.parquet")
    )


def test_events_are_stored_with_all_columns(spark, odd_dir, tmp_path):
    load_event_log(spark, odd_dir, str(tmp_path))
    source_df = read_table(spark, odd_dir, "shop_events")
    stored_df = StoredTable(spark, f"{tmp_path}/event_log").read()
    assert_same_rows(stored_df.select(source_df.columns), source_df.distinct())


def test_invalid_sales_lines_are_quarantined(spark, odd_dir, tmp_path):
    build_sales_fact(spark, odd_dir, str(tmp_path))
    quarantine_df = (
        StoredTable(spark, f"{tmp_path}/sales_fact")
        .read()
        .filter("zone = 'quarantine'")
    )
    invalid_lines_sql = """
        SELECT purchase_id, line_no FROM purchase_lines
        WHERE quantity <= 0 OR purchase_id NOT IN (SELECT purchase_id FROM purchases)
    """
    assert_same_rows(
        quarantine_df.select("purchase_id", "line_no"),
        run_sql(invalid_lines_sql, odd_dir),
    )


def test_merge_result_is_independent_of_batching(spark, odd_rows, odd_dir, tmp_path):
    for batch in range(3):
        data_dir = write_tables(
            tmp_path / str(batch),
            accounts=odd_rows["accounts"],
            account_updates=odd_rows["account_updates"][batch::3],
        )
        merged_df = merge_account_updates(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(merged_df, expected_sql(merge_account_updates), odd_dir)


def test_incremental_refresh_rewrites_only_affected_days(spark, tmp_path):
    def make_event(event_id, day, received_month):
        return {
            "event_id": event_id,
            "device_id": 1,
            "event_time": datetime(2024, 2, day),
            "received_at": datetime(2024, received_month, 9),
        }

    events = [make_event(1, 1, 2), make_event(2, 2, 2), make_event(3, 2, 3)]
    refresh_daily_activity(
        spark, write_tables(tmp_path, shop_events=events[:2]), f"{tmp_path}/out"
    )
    # Corrupt the unaffected day's partition so that any attempt to read it fails.
    [unaffected_file] = tmp_path.glob(
        "out/daily_visitors/data/*/event_day=2024-02-01/*.parquet"
    )
    unaffected_file.write_bytes(b"not Parquet")
    refresh_daily_activity(
        spark, write_tables(tmp_path, shop_events=events), f"{tmp_path}/out"
    )
    stored_df = StoredTable(spark, f"{tmp_path}/out/daily_activity").read()
    assert_same_rows(
        stored_df.select("last_increment", F.day("event_day"), "n_events", "n_devices"),
        [(1, 1, 1, 1), (1, 2, 1, 1), (2, 2, 2, 1)],
    )


def test_incremental_refresh_with_late_rows_matches_full_recompute(
    spark, sample_dir, tmp_path
):
    full_dir = sample_dir("sf0.001")
    out_dir = f"{tmp_path}/out"
    early_events = [
        e
        for e in read_table_rows(full_dir, "shop_events")
        if e["received_at"] < datetime(2024, 3, 30)
    ]
    refresh_daily_activity(
        spark, write_tables(tmp_path, shop_events=early_events), out_dir
    )
    increment_starts = [date(2024, 3, day) for day in (1, 25, 28)]
    expected = run_sql(expected_sql(refresh_daily_activity), full_dir).drop_columns(
        "last_increment"
    )
    result = refresh_daily_activity(spark, full_dir, out_dir, increment_starts)
    assert_same_rows(result.drop("last_increment"), expected)


def assert_erased_accounts_absent_from_files(spark, source_rows, out_dir):
    updates = source_rows["account_updates"]
    sorted_updates = sorted(
        updates, key=lambda row: (row["changed_at"], row["change_id"])
    )
    erased_ids = {
        row["account_id"]
        for row in deduplicate_rows(sorted_updates, "account_id")
        if row["op"] == "D"
    }
    assert erased_ids

    for name, delete_key, nullified_column in [
        ("accounts", "account_id", "referred_by"),
        ("shop_events", "account_id", None),
        ("purchases", None, "account_id"),
    ]:
        all_files_df = spark.read.parquet(
            f"{out_dir}/erased/{name}/data", recursiveFileLookup=True
        )
        retained_rows = [
            (
                row | {nullified_column: None}
                if row.get(nullified_column) in erased_ids
                else row
            )
            for row in source_rows[name]
            if row.get(delete_key) not in erased_ids
        ]
        expected = [
            tuple(row[column] for column in all_files_df.columns)
            for row in retained_rows
        ]
        assert set(map(repr, collect_rows(all_files_df))) == set(map(repr, expected))
        assert_same_rows(
            StoredTable(spark, f"{out_dir}/erased/{name}").read(), expected
        )


@pytest.mark.parametrize("commit", [1, 2])
def test_restarted_erasure_removes_accounts_from_all_files(
    spark, odd_rows, odd_dir, tmp_path, commit
):
    with stopped_before_commit(commit, of_each_table=True):
        erase_deleted_accounts(spark, odd_dir, str(tmp_path))
    erase_deleted_accounts(spark, odd_dir, str(tmp_path))
    assert_erased_accounts_absent_from_files(spark, odd_rows, tmp_path)


def test_erasure_is_incomplete_while_stale_segments_remain(
    spark, odd_rows, odd_dir, tmp_path
):
    pre_deletion_dir = write_tables(
        tmp_path / "early", **odd_rows | {"account_updates": []}
    )
    erase_deleted_accounts(spark, pre_deletion_dir, str(tmp_path))
    stale_segments = sorted(map(str, tmp_path.glob("erased/*/data/segment=*")))
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            erase_deleted_accounts(spark, odd_dir, str(tmp_path))
        assert len(stale_segments) == 3 and all(
            path in str(exc_info.value) for path in stale_segments
        )
    assert (
        StoredTable(spark, f"{tmp_path}/erased/accounts").notes["unfinished"]
        == stale_segments[:1]
    )

    for path in stale_segments:
        shutil.rmtree(path)
    result = erase_deleted_accounts(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, expected_sql(erase_deleted_accounts), odd_dir)
    assert_erased_accounts_absent_from_files(spark, odd_rows, tmp_path)


def test_quality_report_stores_failing_keys(spark, odd_rows, odd_dir, tmp_path):
    data_quality_report(spark, odd_dir, str(tmp_path))
    failures_df = StoredTable(spark, f"{tmp_path}/quality_failures").read()
    assert_same_rows(
        failures_df.filter("rule_name = 'line_bad_quantity'").select("row_key"),
        [
            (f'{{"purchase_id":{line["purchase_id"]},"line_no":{line["line_no"]}}}',)
            for line in odd_rows["purchase_lines"]
            if line["quantity"] <= 0
        ],
    )


def test_quality_report_raises_on_schema_mismatch(spark, odd_rows, tmp_path):
    other_tables = {
        name: rows for name, rows in odd_rows.items() if name != "categories"
    }
    data_dir = write_tables(tmp_path, **other_tables)
    mismatched_df = spark.sql("SELECT '1' AS category_id, 'a' AS name")
    mismatched_df.write.parquet(f"{data_dir}/categories.parquet")
    with pytest.raises(
        SchemaMismatchError, match="category_id should be bigint.*parent_id .* missing"
    ):
        data_quality_report(spark, data_dir)
