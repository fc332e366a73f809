"""A k-anonymous export of purchases for external analysts."""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of, month_of, week_of
from tillworks.operators.lookup import lookup
from tillworks.plans.views import read_active_purchases
from tillworks.sources.folders import Folder
from tillworks.sources.formats import export_table, read_export
from tillworks.sources.workspace import (
    materialize_with_metrics,
    resolve_output_dir,
    delete_scratch_tables,
)

MIN_BUYERS = 5
BAND_CENTS = 5000
# Generalization levels from finest to coarsest: (date truncation function, retained columns).
GRAINS = {
    "day": (day_of, ["ship_country", "channel"]),
    "week": (week_of, ["ship_country"]),
    "month": (month_of, []),
}
REPORT_FILE = "_report.json"


class AnonymityError(RuntimeError):
    """Raised before publishing if any group of rows has too few distinct buyers."""


def publish_coarsened_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_buyers: int = MIN_BUYERS,
) -> DataFrame:
    """Publish each purchase, without ids, at the finest grain that satisfies k-anonymity.

    A group needs at least ``min_buyers`` distinct buyers; all guests count as one buyer. Each grain
    is applied to the purchases that failed at finer grains. Purchases that fail at every grain are
    suppressed and counted in the release's ``_report.json``. The release is validated before it is
    written, and overwrites any previous one.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/coarsened_purchases"
    source_cols = ["account_id", "placed_at", "total_cents", "ship_country", "channel"]
    remaining = read_active_purchases(spark, data_dir)
    stages = []
    for grain in GRAINS:
        generalized = remaining.select(
            *source_cols, _generalize_to_grain(grain).alias("row")
        )
        checked = lookup(
            generalized, _check_k_anonymity(generalized, min_buyers), ["row"]
        )
        stage, metrics = materialize_with_metrics(
            checked, n_withheld=F.count_if(~F.col("is_safe"))
        )
        remaining = stage.filter("NOT is_safe")
        stages.append(stage)

    released = reduce(DataFrame.union, stages).filter("is_safe")
    if not _check_k_anonymity(released, min_buyers).filter("NOT is_safe").isEmpty():
        raise AnonymityError(path)
    # Sort so that the row order does not leak the original purchase order.
    anonymized = released.sortWithinPartitions("row").select("row.*")
    export_table(anonymized, path, "parquet")
    Folder(spark, path).publish_text(REPORT_FILE, json.dumps(metrics))
    delete_scratch_tables(*stages)
    return read_export(spark, path, "parquet", anonymized.schema)


def _generalize_to_grain(grain: str) -> Column:
    truncate_date, retained_cols = GRAINS[grain]
    return F.struct(
        F.lit(grain).alias("grain"),
        truncate_date("placed_at").alias("period_start"),
        (F.col("total_cents") - F.pmod("total_cents", BAND_CENTS)).alias("band_cents"),
        *(
            F.when(F.lit(name in retained_cols), F.col(name)).alias(name)
            for name in GRAINS["day"][1]
        ),
    )


def _check_k_anonymity(df: DataFrame, min_buyers: int) -> DataFrame:
    buyers = df.select("row", "account_id").distinct()
    return buyers.groupBy("row").agg((F.count("*") >= min_buyers).alias("is_safe"))
