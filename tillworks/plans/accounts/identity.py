"""Identity resolution: link related accounts and devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import pushdown_barrier
from tillworks.functions.text import normalize_email
from tillworks.operators.components import group_by_shared_values
from tillworks.operators.hierarchies import find_roots
from tillworks.operators.lookup import lookup
from tillworks.plans.views import shop_events
from tillworks.sources.tables import read_table


def duplicate_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a normalized email, with the oldest as the survivor to merge into.

    Matching ignores case, surrounding spaces and any ``+tag``. Invalid addresses never match.
    """
    accounts = (
        read_table(spark, data_dir, "accounts")
        .select(
            "account_id",
            "created_at",
            pushdown_barrier(normalize_email("email")).alias("email_key"),
        )
        .filter(F.col("email_key").isNotNull())
    )
    duplicate_groups = (
        accounts.groupBy("email_key")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct("created_at", "account_id"))["account_id"].alias(
                "survivor_id"
            ),
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(accounts, duplicate_groups, ["email_key"]).select(
        "account_id", "email_key", "group_size", "survivor_id"
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into connected components, linked transitively through shared accounts.

    A group approximates one person or household, which avoids counting them once per device. Every
    device has a row, and each group is identified by its smallest device id.
    """
    groups = group_by_shared_values(
        shop_events(spark, data_dir), "device_id", "account_id"
    )
    return groups.withColumnsRenamed(
        {"n_members": "group_devices", "n_shared": "group_accounts"}
    )


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account's referral chain back to its root account.

    ``tree_size`` is the number of accounts with that root. An account whose chain leads into a
    cycle, which legitimate referrals cannot form, is flagged with ``is_looped`` and has no root.
    """
    edges = read_table(spark, data_dir, "accounts").select("account_id", "referred_by")
    account_roots = find_roots(edges.toDF("node", "parent")).toDF(
        "account_id", "root_id", "depth"
    )
    tree_sizes = (
        account_roots.dropna().groupBy("root_id").agg(F.count("*").alias("tree_size"))
    )
    return lookup(account_roots, tree_sizes, ["root_id"], "left").select(
        "account_id",
        "root_id",
        "depth",
        "tree_size",
        F.col("root_id").isNull().alias("is_looped"),
    )
