"""Weekly distribution drift of incoming data against a trailing baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import week_of
from tillworks.operators.lookup import lookup
from tillworks.operators.sequencing import Sequencer, running_sum
from tillworks.plans.views import shop_events, deduplicate_events
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize

BASELINE_WEEKS = 4
EVENT_NUMERIC_COLUMNS = ["load_ms"]
EVENT_CATEGORICAL_COLUMNS = [
    "event_type",
    "client.platform",
    "client.version",
    "client.country",
]
PURCHASE_NUMERIC_COLUMNS = ["total_cents"]
PURCHASE_CATEGORICAL_COLUMNS = ["channel", "ship_country"]

_DRIFT_KEY = ["column_name", "week_start"]
_COMPARISON_PERIODS = ["now", "before"]


def weekly_drift_report(
    spark: SparkSession, data_dir: str, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Compare each monitored column's weekly distribution with the preceding ``baseline_weeks``.

    Events are deduplicated and assigned to their arrival week. ``distance`` is exact and ranges
    from 0 (identical) to 1 (disjoint): Kolmogorov-Smirnov for numeric columns, total variation for
    categorical ones. Nulls are reported separately as shares, and the distance is null if either
    period contains only nulls. Weeks with no rows or an empty baseline are omitted.
    """
    event_fields = {
        name.partition(".")[0]
        for name in EVENT_NUMERIC_COLUMNS + EVENT_CATEGORICAL_COLUMNS
    }
    events = deduplicate_events(
        shop_events(spark, data_dir), "received_at", *sorted(event_fields)
    )
    purchases = read_table(spark, data_dir, "purchases")
    weekly_counts = _value_counts(
        events, "received_at", EVENT_NUMERIC_COLUMNS, EVENT_CATEGORICAL_COLUMNS
    ).union(
        _value_counts(
            purchases,
            "placed_at",
            PURCHASE_NUMERIC_COLUMNS,
            PURCHASE_CATEGORICAL_COLUMNS,
        )
    )
    histograms = materialize(
        weekly_counts.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(baseline_weeks)))
        )
        .withColumn("week_start", F.date_add("week_start", 7 * F.col("lag")))
        .groupBy(*_DRIFT_KEY, "number", "text")
        .agg(
            F.expr("sum(if(lag = 0, n, 0)) AS now"),
            F.expr("sum(if(lag > 0, n, 0)) AS before"),
        )
    )
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = histograms.groupBy(_DRIFT_KEY).agg(
        F.sum("now").alias("n_rows"),
        F.sum("before").alias("n_baseline"),
        *(
            F.sum(F.col(period) * has_value.cast("int")).alias(f"known_{period}")
            for period in _COMPARISON_PERIODS
        ),
    )
    totals = totals.filter("n_rows > 0 AND n_baseline > 0")
    return totals.join(
        _compute_distribution_distances(histograms, totals), _DRIFT_KEY, "left"
    ).selectExpr(
        *_DRIFT_KEY,
        "n_rows",
        "n_baseline",
        "(n_rows - known_now) / n_rows AS null_share",
        "(n_baseline - known_before) / n_baseline AS baseline_null_share",
        "distance",
    )


def _value_counts(
    df: DataFrame, time_col: str, numeric_cols: list[str], categorical_cols: list[str]
) -> DataFrame:
    def to_value_struct(name: str) -> Column:
        number, text = (
            F.col(name) if name in cols else F.lit(None)
            for cols in (numeric_cols, categorical_cols)
        )
        value_fields = number.cast("bigint").alias("number"), text.cast("string").alias(
            "text"
        )
        return F.struct(F.lit(name).alias("column_name"), *value_fields)

    values = F.inline(F.array(*map(to_value_struct, numeric_cols + categorical_cols)))
    unpivoted = df.select(week_of(time_col).alias("week_start"), values)
    return unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("n"))


def _compute_distribution_distances(
    histograms: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compare numeric columns by empirical CDF and categorical columns by per-value frequency."""
    numeric_counts = histograms.filter("number IS NOT NULL")
    cumulative = Sequencer(numeric_counts, _DRIFT_KEY, ["number"]).scan(
        numeric_counts, {period: running_sum(period) for period in _COMPARISON_PERIODS}
    )
    current_share, baseline_share = (
        F.try_divide(period, f"known_{period}") for period in _COMPARISON_PERIODS
    )
    abs_diff = F.abs(current_share - baseline_share)
    distance = F.when(F.count("number") > 0, F.max(abs_diff)).otherwise(
        F.sum(abs_diff) / 2
    )
    with_totals = lookup(
        cumulative.unionByName(histograms.filter("text IS NOT NULL")),
        totals,
        _DRIFT_KEY,
    )
    return with_totals.groupBy(_DRIFT_KEY).agg(distance.alias("distance"))
