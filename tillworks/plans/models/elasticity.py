"""Price elasticity of demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of
from tillworks.plans.catalogue.prices import daily_price_series
from tillworks.plans.views import get_sales_date_range, read_sold_lines
from tillworks.sources.tables import read_table


def category_price_elasticity(
    spark: SparkSession, data_dir: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate each category's percent change in daily units for a 1% increase in list price.

    Only within-product variation in daily closing price is used, so cheap best sellers do not
    confound the estimate. The slopes of units on log price are pooled per category, relative to
    each product's mean units. Products whose price never changed are uninformative and excluded;
    ``elasticity`` is null if none of the remaining products sold. ``period`` sets the first and
    last day and defaults to the full sales date range.
    """
    price = F.col("close_cents")
    units = F.zeroifnull("units")
    log_price = F.log(price)
    daily_sales = (
        read_sold_lines(spark, data_dir)
        .groupBy("product_id", day_of("placed_at").alias("price_day"))
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        daily_price_series(
            spark, data_dir, period or get_sales_date_range(spark, data_dir)
        )
        .filter(price > 0)
        .join(daily_sales, ["product_id", "price_day"], "left")
        .groupBy("product_id")
        .agg(
            (F.min(price) < F.max(price)).alias("was_repriced"),
            F.sum(units).alias("units"),
            F.regr_sxy(units, log_price).alias("response"),
            (F.avg(units) * F.regr_sxx(units, log_price)).alias("evidence"),
        )
        .filter("was_repriced")
        .join(read_table(spark, data_dir, "products"), "product_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_products"),
            F.sum("units").alias("units"),
            F.try_divide(F.sum("response"), F.sum("evidence")).alias("elasticity"),
        )
    )
