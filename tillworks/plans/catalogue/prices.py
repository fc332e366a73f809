"""List price history.

A price is effective from ``valid_from`` until the product's next price. When prices share a
``valid_from``, the one with the highest id is a correction that supersedes the others. A null price
means the product is not for sale.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import int_div
from tillworks.functions.times import day_of, micros_between, start_of_day
from tillworks.operators.asof import asof_join
from tillworks.operators.lookup import lookup
from tillworks.operators.range_sums import RangeContribution, range_sums
from tillworks.operators.ranking import keep_last
from tillworks.operators.sequencing import Sequencer, following, preceding
from tillworks.plans.views import EVENT_ORDER, shop_events
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize

QUARTER = (date(2024, 1, 1), date(2024, 3, 31))

_PRICE_ORDER = ("valid_from", "price_id")


def with_list_price(
    df: DataFrame,
    prices: DataFrame,
    order_cols: tuple[str, str],
    distinct: bool = False,
) -> DataFrame:
    """As-of join each row to its product's price. ``order_cols`` names the time and id columns."""
    return asof_join(df, prices, ["product_id"], order_cols, _PRICE_ORDER, distinct)


def price_at_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product view to the list price at view time, to relate price to interest.

    The price columns are null for a product that had not been priced yet.
    """
    views = shop_events(spark, data_dir, "product_view").select(
        "event_id", "product_id", "event_time"
    )
    prices = read_table(spark, data_dir, "price_changes")
    return with_list_price(views, prices, EVENT_ORDER, distinct=True)


def daily_price_series(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = QUARTER
) -> DataFrame:
    """Compute each product's daily closing and time-weighted price, starting at its first price.

    This resamples irregular price changes to the same daily grain as sales. Time without a price
    is excluded from ``mean_cents``. Both ends of ``period`` are inclusive.
    """
    prices = read_table(spark, data_dir, "price_changes")
    return Sequencer(prices, ["product_id"], _PRICE_ORDER).scan(
        prices,
        {"valid_to": following("valid_from")},
        finish=partial(_aggregate_daily_prices, period=period),
    )


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product for sale, count those up to 20% cheaper in its category and find the closest.

    The site suggests these to hesitant shoppers. Ties for the closest price go to the lowest id.
    Results are computed once per category and price, which avoids a pairwise self-join of products.
    """
    current_prices = keep_last(
        read_table(spark, data_dir, "price_changes"), ["product_id"], _PRICE_ORDER
    )
    price = F.col("price_cents")
    products = materialize(
        read_table(spark, data_dir, "products")
        .filter(F.col("category_id").isNotNull())
        .join(current_prices.filter(price > 0), "product_id")
        .select("product_id", "category_id", "price_cents")
    )
    price_levels = products.groupBy("category_id", "price_cents").agg(
        F.count("*").alias("n_products"), F.min("product_id").alias("first_id")
    )
    with_closest = Sequencer(price_levels, ["category_id"], ["price_cents"]).scan(
        price_levels,
        {"closest_id": preceding("first_id"), "closest_cents": preceding(price)},
    )
    # A is at most 20% cheaper than B exactly when B is at most 25% more expensive than A.
    contribution = RangeContribution(
        price + 1, price + int_div(price, 4), {"n_alternatives": F.col("n_products")}
    )
    alternatives = range_sums(
        with_closest,
        ["category_id"],
        "price_cents",
        "first_id",
        [contribution],
        price_levels,
    )
    has_alternatives = F.col("n_alternatives") > 0
    return lookup(products, alternatives, ["category_id", "price_cents"]).select(
        *products.columns,
        "n_alternatives",
        F.when(has_alternatives, F.col("closest_id")).alias("closest_id"),
        F.when(has_alternatives, F.col("closest_cents")).alias("closest_cents"),
    )


def _aggregate_daily_prices(prices: DataFrame, period: tuple[date, date]) -> DataFrame:
    first_day, last_day = period
    start = F.greatest("valid_from", start_of_day(first_day))
    end = F.least("valid_to", start_of_day(last_day + timedelta(days=1)))
    days = F.sequence(day_of(start), day_of(end - timedelta(microseconds=1)))

    day_start = start_of_day("price_day")
    day_end = start_of_day(F.date_add("price_day", 1))
    price = F.col("price_cents")
    duration = micros_between(F.greatest(start, day_start), F.least(end, day_end))
    # The filter drops prices outside the period and superseded prices, whose interval is empty.
    return (
        prices.filter(start < end)
        .withColumn("price_day", F.explode(days))
        .withColumn("priced_time", F.when(price.isNotNull(), duration.cast("double")))
        .groupBy("product_id", "price_day")
        .agg(
            F.max_by(price, "valid_from").alias("close_cents"),
            (F.sum(price * F.col("priced_time")) / F.sum("priced_time")).alias(
                "mean_cents"
            ),
            F.count_if(F.col("valid_from") >= day_start).alias("n_changes"),
        )
    )
