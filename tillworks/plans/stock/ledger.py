"""Stock levels, cost of goods sold and picking errors. Stock moves are deduplicated.

Stock is tracked per stock key (warehouse and product). Moves are applied in order of timestamp,
then id, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero
from tillworks.functions.times import micros_between, week_of
from tillworks.operators.bags import compare_bags
from tillworks.operators.fifo import allocate_fifo
from tillworks.operators.sequencing import (
    Sequencer,
    following,
    last_non_null,
    running_count,
    running_sum,
)
from tillworks.plans.views import read_active_purchases, read_sold_lines
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_count

LOW_STOCK_UNITS = 5

_STOCK_KEY = ["warehouse", "product_id"]
_MOVE_ORDER = ["moved_at", "move_id"]


def running_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock balance after each move and the variance at each physical count.

    Balances start at zero and may go negative. A count resets the balance to the counted quantity;
    a negative ``count_gap`` indicates shrinkage.
    """
    count_gap = F.when(
        F.col("kind") == "count", F.col("balance") - F.col("balance_before")
    )
    balances = _levels(spark, data_dir)
    return balances.select(
        "move_id", *_STOCK_KEY, "balance", count_gap.alias("count_gap")
    )


def stock_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each stockout, to show where sales were lost.

    ``move_id`` is the move that caused the stockout. ``restocked_at`` is null if it is ongoing.
    """
    in_stock = F.col("balance") > 0
    transitions, n_transitions = materialize_with_count(
        _levels(spark, data_dir)
        .filter(in_stock != (F.col("balance_before") > 0))
        .select(*_STOCK_KEY, *_MOVE_ORDER, "balance")
    )
    return (
        Sequencer(transitions, _STOCK_KEY, _MOVE_ORDER, n_transitions)
        .scan(transitions, {"restocked_at": following("moved_at")})
        .filter(~in_stock)
        .select(
            "move_id",
            *_STOCK_KEY,
            F.col("moved_at").alias("ran_out_at"),
            "restocked_at",
        )
    )


def restock_lead_times(
    spark: SparkSession, data_dir: str, low_units: int = LOW_STOCK_UNITS
) -> DataFrame:
    """Return restock lead times and peak lead-time demand per warehouse and product.

    A low-stock period starts when the balance first drops to ``low_units`` or less, and ends at the
    next receipt of at least one unit. ``reorder_point`` is the maximum number of units picked during
    any completed period, so reordering at that level would have covered all of them.
    ``waiting_since`` is the start of the open period, if any. Stock keys that never dropped to the
    threshold are excluded.
    """
    crosses_threshold = (F.col("balance") <= low_units) & (
        F.col("balance_before") > low_units
    )
    moves, n_moves = materialize_with_count(
        _levels(spark, data_dir).select(
            *_STOCK_KEY,
            *_MOVE_ORDER,
            F.expr("kind = 'receipt' AND units > 0 AS is_delivery"),
            F.expr("if(kind = 'pick' AND units > 0, units, 0) AS units"),
            crosses_threshold.alias("falls"),
        )
    )
    running_aggs = {
        "n_deliveries": running_count(F.col("is_delivery")),
        "picked": running_sum("units"),
    }
    low_stock_periods = (
        Sequencer(moves, _STOCK_KEY, _MOVE_ORDER, n_moves)
        .scan(moves, running_aggs)
        .groupBy(*_STOCK_KEY, F.expr("n_deliveries - int(is_delivery)"))
        .agg(
            F.expr("min(moved_at) FILTER (WHERE falls) AS low_at"),
            F.expr("max(moved_at) FILTER (WHERE is_delivery) AS delivered_at"),
            F.expr("max(picked) - min(picked) FILTER (WHERE falls) AS demand"),
        )
        .filter("low_at IS NOT NULL")
        .withColumn("hours", micros_between("low_at", "delivered_at") / 3.6e9)
    )
    return low_stock_periods.groupBy(_STOCK_KEY).agg(
        F.count("hours").alias("n_waits"),
        F.avg("hours").alias("mean_wait_hours"),
        F.max("hours").alias("longest_wait_hours"),
        F.expr("max(demand) FILTER (WHERE hours IS NOT NULL) AS reorder_point"),
        F.expr("max(low_at) FILTER (WHERE hours IS NULL) AS waiting_since"),
    )


def fifo_stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate picks to received lots in FIFO order and compute the cost of goods sold.

    A pick may be allocated to a lot that was recorded after it. Units picked in excess of total
    receipts have a null receipt and cost.
    """
    payload = F.struct("move_id", "unit_cost_cents")
    moves = _read_receipts_and_picks(spark, data_dir)
    return allocate_fifo(
        moves, _STOCK_KEY, _MOVE_ORDER, "is_receipt", "units", payload
    ).select(
        F.col("demand.move_id").alias("pick_id"),
        F.col("supply.move_id").alias("receipt_id"),
        "units",
        (F.col("units") * F.col("supply.unit_cost_cents")).alias("cost_cents"),
    )


def product_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's gross margin from its revenue and the FIFO cost of its picks.

    Picked units with no lot, or from a lot with no cost, are reported as ``uncosted_units`` and add
    no cost, so they overstate the margin. ``margin_rate`` is null when revenue is zero.
    """
    payload = F.struct("product_id", "unit_cost_cents")
    moves = _read_receipts_and_picks(spark, data_dir)
    units = F.col("units")
    unit_cost = F.col("supply.unit_cost_cents")
    picked = allocate_fifo(
        moves, _STOCK_KEY, _MOVE_ORDER, "is_receipt", "units", payload
    ).select(
        "demand.product_id",
        units.alias("picked_units"),
        F.when(unit_cost.isNull(), units).alias("uncosted_units"),
        (units * unit_cost).alias("cost_cents"),
    )
    sold = read_sold_lines(spark, data_dir).dropna(subset="product_id")
    sold = sold.select(
        "product_id", F.col("quantity").alias("sold_units"), "revenue_cents"
    )
    combined = sold.unionByName(picked, allowMissingColumns=True)
    return (
        combined.groupBy("product_id")
        .agg(*(sum_or_zero(name).alias(name) for name in combined.columns[1:]))
        .withColumn("margin_cents", F.col("revenue_cents") - F.col("cost_cents"))
        .withColumn("margin_rate", F.try_divide("margin_cents", "revenue_cents"))
    )


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unallocated units and their cost by warehouse and week of receipt.

    This is the complement of ``fifo_stock_allocation``: the value and age of the remaining
    inventory. Units from lots with no cost are counted in ``uncosted_units``.
    """
    moves = _read_receipts_and_picks(spark, data_dir)
    units = F.col("units")
    unit_cost = F.col("unit_cost_cents")
    # Picks sort before receipts, so the running total turns positive at the first unallocated unit.
    surplus = running_sum(F.when(F.col("is_receipt"), units).otherwise(-units))
    remaining_units = F.least(units, F.col("surplus"))
    return (
        Sequencer(moves, _STOCK_KEY, ["is_receipt", *_MOVE_ORDER])
        .scan(moves, {"surplus": surplus}, distinct=True)
        .filter(F.col("surplus") > 0)
        .groupBy("warehouse", week_of("moved_at").alias("received_week"))
        .agg(
            F.count("*").alias("n_lots"),
            F.sum(remaining_units).alias("units"),
            sum_or_zero(remaining_units * unit_cost).alias("cost_cents"),
            sum_or_zero(F.when(unit_cost.isNull(), remaining_units)).alias(
                "uncosted_units"
            ),
        )
    )


def sold_and_picked_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sold lines with picks one-to-one, to detect duplicate or missing picks.

    Lines and picks are matched on purchase, product and units.
    """
    sold = (
        read_table(spark, data_dir, "purchase_lines")
        .join(read_active_purchases(spark, data_dir), "purchase_id", "left_semi")
        .select("purchase_id", "product_id", F.col("quantity").alias("units"))
    )
    picked = (
        _read_stock_moves(spark, data_dir, "pick")
        .select("move_id", *sold.columns)
        .distinct()
    )
    return compare_bags(
        sold,
        picked.drop("move_id"),
        both="matched",
        left_only="not_picked",
        right_only="not_sold",
    )


def _read_stock_moves(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_moves").filter(F.col("kind").isin(*kinds))


def _read_receipts_and_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_stock_moves(spark, data_dir, "receipt", "pick")
        .filter(F.col("units") > 0)
        .withColumn("is_receipt", F.col("kind") == "receipt")
        .select(*_STOCK_KEY, *_MOVE_ORDER, "is_receipt", "units", "unit_cost_cents")
    )


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move with the stock level before (``balance_before``) and after (``balance``) it.

    The balance is the running total of receipts and picks, plus the correction from the latest
    physical count.
    """
    moves = _read_stock_moves(spark, data_dir, "receipt", "pick", "count").select(
        *_STOCK_KEY, *_MOVE_ORDER, "kind", "units"
    )
    kind, units = F.col("kind"), F.col("units")
    signed_units = F.when(kind == "receipt", units).when(
        kind == "pick", -units.cast("bigint")
    )
    counted_units = F.when(kind == "count", units)
    book_balance = F.col("total") + F.zeroifnull("correction")
    return (
        Sequencer(moves, _STOCK_KEY, _MOVE_ORDER)
        .scan(
            moves,
            {"total": running_sum(signed_units)},
            {
                "correction": last_non_null(
                    counted_units - F.col("total"), inclusive=False
                )
            },
            distinct=True,
        )
        .withColumn("balance_before", book_balance - F.zeroifnull(signed_units))
        .withColumn("balance", F.coalesce(counted_units, book_balance))
    )
