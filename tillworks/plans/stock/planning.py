"""Plan transfers and purchases to keep four weeks of stock per warehouse and product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import day_of
from tillworks.operators.lookup import lookup
from tillworks.sources.tables import read_table

COVER_DAYS = 28

_STOCK_KEY = ["warehouse", "product_id"]


def plan_stock_replenishment(
    spark: SparkSession, data_dir: str, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Plan replenishment up to target levels, transferring excess stock before buying more.

    The target for a warehouse and product is the number of units picked in the ledger's last
    ``cover_days`` days. For each product, the largest excess is transferred first and the largest
    shortfall is filled first, with ties broken by warehouse.
    """
    net_units = F.col("on_hand") - F.col("target_units")
    excess = F.greatest(net_units, F.lit(0))
    shortfall = F.greatest(-net_units, F.lit(0))
    # Window partitions are bounded: a product has one row per warehouse.
    product_window = Window.partitionBy("product_id")

    def allocate_transfer(units: Column, counterpart_units: Column) -> Column:
        preceding_units = (
            F.sum(units).over(product_window.orderBy(units.desc(), "warehouse")) - units
        )
        return F.greatest(
            F.least(
                units, F.sum(counterpart_units).over(product_window) - preceding_units
            ),
            F.lit(0),
        )

    return (
        compute_stock_positions(read_table(spark, data_dir, "stock_moves"), cover_days)
        .withColumns(
            {
                "units_out": allocate_transfer(excess, shortfall),
                "units_in": allocate_transfer(shortfall, excess),
            }
        )
        .withColumn("buy_units", shortfall - F.col("units_in"))
    )


def compute_stock_positions(
    ledger: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Return ``on_hand`` and ``target_units`` (recently picked units) per warehouse and product.

    ``on_hand`` is the latest physical count plus subsequent moves, floored at 0, so the moves do
    not need to be sorted.
    """
    kind = F.col("kind")
    units = F.col("units").cast("bigint")
    day = day_of("moved_at")
    moves = ledger.filter(kind.isin("receipt", "pick", "count"))
    sort_key = F.struct("moved_at", "move_id")
    latest_counts = (
        moves.filter(kind == "count")
        .groupBy(_STOCK_KEY)
        .agg(F.max(sort_key).alias("last_count"))
    )
    is_since_last_count = F.coalesce(sort_key >= F.col("last_count"), F.lit(True))
    last_day = F.lit(moves.agg(F.max(F.unix_date(day))).first()[0])
    is_recent_pick = (
        (kind == "pick") & (units > 0) & (F.unix_date(day) > last_day - cover_days)
    )
    balance = sum_or_zero(
        F.when(is_since_last_count, F.when(kind == "pick", -units).otherwise(units))
    )
    deduplicated_moves = moves.select(
        *_STOCK_KEY, "moved_at", "move_id", "kind", "units"
    ).distinct()
    return (
        lookup(deduplicated_moves, latest_counts, _STOCK_KEY, "left")
        .groupBy(_STOCK_KEY)
        .agg(
            F.greatest(balance, F.lit(0)).alias("on_hand"),
            sum_or_zero(F.when(is_recent_pick, units)).alias("target_units"),
        )
    )
