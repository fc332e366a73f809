"""Build the account table and its history from the snapshot and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import week_of
from tillworks.operators.asof import asof_join
from tillworks.operators.ranking import keep_last
from tillworks.operators.sequencing import Sequencer
from tillworks.operators.versions import to_versions
from tillworks.plans.views import is_deletion, get_latest_updates, read_active_purchases
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import resolve_output_dir

# Account attributes included in the change feed.
PROFILE_COLUMNS = ["email", "country", "tier"]
# Sort key that orders an account's states chronologically.
STATE_ORDER = ("last_changed_at", "last_change_id")


def merge_account_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored account table and return the non-deleted accounts.

    The table is initialized from the snapshot, and ``outcome`` compares each account against it.
    The latest change by event time wins, so the merge is idempotent and the feed can be applied in
    arbitrary batches and in any order.
    """
    table = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/merged_accounts")
    if not table.exists:
        table.replace(_states_from_snapshot(read_table(spark, data_dir, "accounts")))
    table.replace(
        _upsert_accounts(table.read(), read_table(spark, data_dir, "account_updates"))
    )
    table.purge()
    outcome = (
        F.when(F.col("snapshot").isNull(), "inserted")
        .when(F.col("snapshot") != F.struct(*PROFILE_COLUMNS), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .filter(~F.col("is_deleted"))
        .select(
            "account_id",
            *PROFILE_COLUMNS,
            "time_zone",
            "last_change_id",
            outcome.alias("outcome"),
        )
    )


def build_account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history: one row per account version and validity period.

    Reports join this for point-in-time account attributes. No-op changes create no version. A
    deletion closes the current version, and the account may be recreated. ``valid_to`` is exclusive.
    """
    state_log = _build_state_log(spark, data_dir)
    states = keep_last(state_log, ["account_id", "last_changed_at"], ["last_change_id"])
    sequencer = Sequencer(state_log, ["account_id"], ["last_changed_at"])
    versions = to_versions(
        states, sequencer, "last_changed_at", PROFILE_COLUMNS, absent="is_deleted"
    )

    history = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/account_history"
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    history.replace(
        versions.select(
            "account_id",
            "version_no",
            *PROFILE_COLUMNS,
            "valid_from",
            "valid_to",
            is_current,
        )
    )
    return history.read()


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue by the buyer's tier at the time of purchase.

    Using the current tier would credit higher tiers with the purchases that earned the upgrade.
    Guests, and accounts that did not exist at the time, are grouped under a null tier.
    """
    purchases = read_active_purchases(spark, data_dir).select(
        "purchase_id", "placed_at", "account_id", "total_cents"
    )
    tiers = _build_state_log(spark, data_dir).select("account_id", *STATE_ORDER, "tier")
    return (
        asof_join(
            purchases, tiers, ["account_id"], ("placed_at", "purchase_id"), STATE_ORDER
        )
        .groupBy(week_of("placed_at").alias("week_start"), "tier")
        .agg(
            F.count("*").alias("n_purchases"),
            F.count_distinct("account_id").alias("n_buyers"),
            F.sum("total_cents").alias("revenue_cents"),
        )
    )


def snapshot_states(
    accounts: DataFrame, time_col: str | None = None, *extra_cols: str
) -> DataFrame:
    """Convert snapshot rows to the ``update_states`` schema. Their null change id sorts first."""
    return accounts.select(
        "account_id",
        *PROFILE_COLUMNS,
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        (F.col(time_col) if time_col else F.lit(None).cast("timestamp_ntz")).alias(
            "last_changed_at"
        ),
        *extra_cols,
    )


def update_states(updates: DataFrame) -> DataFrame:
    """Return the account state after each update. Profile columns are null for deletions."""
    return updates.select(
        "account_id",
        *(F.when(~is_deletion(), F.col(name)).alias(name) for name in PROFILE_COLUMNS),
        is_deletion().alias("is_deleted"),
        F.col("change_id").alias("last_change_id"),
        F.col("changed_at").alias("last_changed_at"),
    )


def _build_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state of each account, starting with its snapshot row as of ``created_at``."""
    snapshot = snapshot_states(read_table(spark, data_dir, "accounts"), "created_at")
    return snapshot.unionByName(
        update_states(read_table(spark, data_dir, "account_updates"))
    )


def _states_from_snapshot(accounts: DataFrame) -> DataFrame:
    with_snapshot = accounts.withColumn("snapshot", F.struct(*PROFILE_COLUMNS))
    return snapshot_states(with_snapshot, None, "time_zone", "snapshot")


def _upsert_accounts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates, keeping tombstones so older changes cannot undo a deletion."""
    changes = update_states(get_latest_updates(updates))
    state_cols = [name for name in changes.columns if name != "account_id"]
    changes = changes.select("account_id", F.struct(*state_cols).alias("change"))
    change = F.col("change")
    is_newer = F.struct(*(f"change.{name}" for name in STATE_ORDER)) > F.struct(
        *STATE_ORDER
    )
    merged_cols = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in state_cols
    }
    return (
        target.join(changes, "account_id", "full")
        .withColumns(merged_cols)
        .drop("change")
    )
