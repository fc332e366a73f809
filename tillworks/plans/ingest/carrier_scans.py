"""Ingest carrier scan files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of
from tillworks.plans.views import carrier_lines
from tillworks.sources.carrier import (
    CSV_SCHEMA,
    JSON_SCHEMA,
    parse_csv_scans,
    parse_json_scans,
)
from tillworks.sources.quarantine import write_with_quarantine
from tillworks.sources.workspace import resolve_output_dir


def load_carrier_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write carrier CSV scans partitioned by day and quarantine invalid lines with their raw text.

    Returns every line as stored, with its typed fields or its ``reject_reason``. Invalid lines
    never fail the load.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/carrier_csv_scans"
    return _load(
        carrier_lines(spark, data_dir, ".csv"), parse_csv_scans, CSV_SCHEMA, path
    )


def load_carrier_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write carrier JSON scans of either layout partitioned by day and quarantine invalid lines.

    Returns every line as stored, with its typed fields or its ``reject_reason``. Invalid lines
    never fail the load.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/carrier_json_scans"
    return _load(
        carrier_lines(spark, data_dir, ".jsonl"), parse_json_scans, JSON_SCHEMA, path
    )


def _load(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    schema: Mapping[str, str],
    path: str,
) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    # Keep the raw text only for rejected lines, where it is needed to repair them.
    scans = parse(lines).withColumns(
        {
            "scan_day": day_of("scanned_at"),
            "raw_line": F.when(~is_valid, F.col("raw_line")),
        }
    )
    accepted, quarantined = write_with_quarantine(scans, path, is_valid, "scan_day")
    return accepted.union(quarantined).select("line_id", *schema, "reject_reason")
