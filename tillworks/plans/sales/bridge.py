"""Revenue bridge: decompose revenue changes into assortment, volume, mix and price effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import int_div, sum_or_zero
from tillworks.functions.times import month_of
from tillworks.plans.views import read_sold_lines
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_metrics


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into five effects.

    Products sold in only one of the two months contribute to ``gained_cents`` or ``lost_cents``.
    For products sold in both, ``volume_cents`` is the change in units at the previous average
    price, ``mix_cents`` is the shift between cheaper and more expensive products at their previous
    prices, and ``price_cents`` is the remainder. All are integer cents and sum exactly to the change.

    The first month has no baseline and is omitted; the last may be incomplete. Unknown products
    fall under a null category, where lines with a null product id are treated as one product.
    """
    sold_previous = F.col("old_units") > 0
    sold_current = F.col("units") > 0

    def sum_continuing(value: Column) -> Column:
        return sum_or_zero(F.when(sold_previous & sold_current, value))

    categories = read_table(spark, data_dir, "products").select(
        "product_id", "category_id"
    )
    sales_cols = [F.col(name) for name in ("old_cents", "old_units", "units")]
    at_old_mix = _revenue_at_old_price(*map(sum_continuing, sales_cols))
    at_old_prices = sum_continuing(_revenue_at_old_price(*sales_cols))
    return (
        _compare_with_previous_month(read_sold_lines(spark, data_dir))
        .join(categories, "product_id", "left")
        .groupBy("month_start", "category_id")
        .agg(
            F.sum("old_cents").alias("previous_cents"),
            sum_or_zero(F.when(~sold_previous, F.col("cents"))).alias("gained_cents"),
            sum_or_zero(F.when(~sold_current, -F.col("old_cents"))).alias("lost_cents"),
            (at_old_mix - sum_continuing(F.col("old_cents"))).alias("volume_cents"),
            (at_old_prices - at_old_mix).alias("mix_cents"),
            (sum_continuing(F.col("cents")) - at_old_prices).alias("price_cents"),
            F.sum("cents").alias("revenue_cents"),
        )
    )


def _compare_with_previous_month(lines: DataFrame) -> DataFrame:
    """Return monthly ``units`` and ``cents`` per product with the prior month's, defaulting to 0."""
    monthly, month_bounds = materialize_with_metrics(
        lines.groupBy("product_id", month_of("placed_at").alias("month_start")).agg(
            F.sum("quantity").alias("units"), F.sum("revenue_cents").alias("cents")
        ),
        first=F.min(F.unix_date("month_start")),
        last=F.max(F.unix_date("month_start")),
    )
    lagged = monthly.withColumn("month_start", F.add_months("month_start", 1))
    lagged = lagged.withColumnsRenamed({"units": "old_units", "cents": "old_cents"})
    combined = monthly.unionByName(lagged, allowMissingColumns=True)
    month = F.unix_date("month_start")
    return (
        combined.filter(
            (month > F.lit(month_bounds["first"]))
            & (month <= F.lit(month_bounds["last"]))
        )
        .groupBy("product_id", "month_start")
        .agg(*(sum_or_zero(name).alias(name) for name in combined.columns[2:]))
    )


def _revenue_at_old_price(
    old_cents: Column, old_units: Column, units: Column
) -> Column:
    """Value ``units`` at the previous unit price, in integer cents, or return 0 if there is none."""
    numerator = old_cents.cast("decimal(19,0)") * units.cast("decimal(19,0)")
    return F.when(old_units > 0, int_div(numerator, old_units)).otherwise(0)
