"""Streaming upserts that maintain latest-state tables. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import epoch_micros
from tillworks.operators.ranking import keep_last
from tillworks.plans.accounts.master_data import (
    STATE_ORDER,
    snapshot_states,
    update_states,
)
from tillworks.sources.carrier import parse_json_scans
from tillworks.sources.feeds import is_end_of_feed
from tillworks.sources.store import StoredTable, UpsertTable
from tillworks.streaming.runner import run_available_now, build_foreach_batch_sink


def current_accounts(
    updates: DataFrame, snapshot: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert a stream of account updates into a table initialized from ``snapshot``.

    The latest change is chosen by event time, not arrival order. A deleted account is kept as a
    tombstone row without values, so that an older, late-arriving update cannot restore it.
    """
    table = UpsertTable(
        updates.sparkSession,
        f"{out_dir}/current_accounts",
        combine=lambda states: keep_last(states, ["account_id"], STATE_ORDER),
    )
    if not table.exists:
        table.replace(snapshot_states(snapshot))

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        if _is_new_batch(table, batch_no):
            table.upsert(batch, batch_no=batch_no)

    states = update_states(updates.filter(~is_end_of_feed(updates)))
    run_available_now(
        updates.sparkSession, build_foreach_batch_sink(states, table.path, upsert_batch)
    )
    return table.read()


def parcel_status(lines: DataFrame, out_dir: str) -> DataFrame:
    """Upsert each parcel's first and last scan times and latest status from a stream of scans.

    ``lines`` holds one JSON scan per row in ``raw_line``. Invalid lines are written to
    ``parcel_quarantine`` with their reject reason.
    """
    spark = lines.sparkSession
    table = UpsertTable(spark, f"{out_dir}/parcel_status", combine=_combine_parcels)
    quarantine = StoredTable(spark, f"{out_dir}/parcel_quarantine")
    scans = parse_json_scans(lines).select(
        "raw_line", "reject_reason", "tracking_no", "scanned_at", "status"
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch.persist()
        try:
            if _is_new_batch(quarantine, batch_no):
                rejected = batch.select("raw_line", "reject_reason").dropna()
                quarantine.append(rejected, batch_no=batch_no)
            if _is_new_batch(table, batch_no):
                table.upsert(_scans_to_parcel_updates(batch), batch_no=batch_no)
        finally:
            batch.unpersist()

    run_available_now(spark, build_foreach_batch_sink(scans, table.path, process_batch))
    return (
        table.read()
        if table.exists
        else spark.createDataFrame([], _scans_to_parcel_updates(scans).schema)
    )


def _is_new_batch(table: StoredTable, batch_no: int) -> bool:
    return table.notes.get("batch_no", -1) < batch_no


def _scans_to_parcel_updates(scans: DataFrame) -> DataFrame:
    return scans.filter(F.col("reject_reason").isNull()).select(
        "tracking_no",
        F.col("scanned_at").alias("first_scan_at"),
        F.col("scanned_at").alias("last_scan_at"),
        "status",
    )


def _combine_parcels(parcels: DataFrame) -> DataFrame:
    """Aggregate to one row per parcel with its first and last scan times and latest status.

    Ties on scan time are broken by status in ascending order.
    """
    return parcels.groupBy("tracking_no").agg(
        F.min("first_scan_at").alias("first_scan_at"),
        F.max("last_scan_at").alias("last_scan_at"),
        F.min(F.struct(-epoch_micros("last_scan_at"), "status"))["status"].alias(
            "status"
        ),
    )
