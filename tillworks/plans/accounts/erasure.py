"""Propagate account deletions to stored tables."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.plans.views import is_deletion, get_latest_updates
from tillworks.session import run_concurrently
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_metrics, resolve_output_dir


class ErasurePolicy(NamedTuple):
    """Columns to check for erased ids: a match in ``delete`` drops the row, in ``blank`` is nulled."""

    delete: str | None = None
    blank: str | None = None


ERASURE_POLICIES = {
    "accounts": ErasurePolicy(delete="account_id", blank="referred_by"),
    "shop_events": ErasurePolicy(delete="account_id"),
    # Purchases are needed for accounting, so they are retained as guest purchases.
    "purchases": ErasurePolicy(blank="account_id"),
}


class IncompleteErasureError(RuntimeError):
    """Stored files may still reference an erased account, or a row that should remain was lost."""


def erase_deleted_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase deleted accounts from stored copies of the tables and return row counts per table.

    Source tables are not modified. Erasure is applied while the initial copy is written, so an
    interrupted job leaves no file that references an erased account, and a restart completes the
    work. Later runs erase newly deleted accounts and add to the counts.

    A run never deletes another run's files. If such files are stale and may reference erased
    accounts, the job records them in the table's ``unfinished`` note and raises
    ``IncompleteErasureError`` with their paths on every run until their owner has removed them.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    latest_updates = get_latest_updates(read_table(spark, data_dir, "account_updates"))
    erased_ids, metrics = materialize_with_metrics(
        latest_updates.filter(is_deletion()).select("account_id"),
        digest=F.bit_xor(F.xxhash64("account_id")),
    )
    tables = {
        name: StoredTable(spark, f"{out_dir}/erased/{name}")
        for name in ERASURE_POLICIES
    }

    def erase_from_table(name: str) -> dict[str, str | int]:
        table = tables[name]
        if table.notes.get("erased_digest", "none yet") != metrics["digest"]:
            table.annotate(
                erased_digest=metrics["digest"], written_before=table.folders()
            )
        df = table.read() if table.exists else read_table(spark, data_dir, name)
        rows_after = _erase_and_verify(table, df, erased_ids, ERASURE_POLICIES[name])
        stale_paths = [
            path for path in table.purge() if path in table.notes["written_before"]
        ]
        if stale_paths != table.notes.get("unfinished", []):
            table.annotate(unfinished=stale_paths)
        return {
            "table_name": name,
            "rows_before": rows_after + table.notes["rows_deleted"],
            "rows_deleted": table.notes["rows_deleted"],
            "rows_changed": table.notes["rows_changed"],
            "rows_after": rows_after,
        }

    reports = run_concurrently(spark, erase_from_table, ERASURE_POLICIES)
    if paths := [
        path for table in tables.values() for path in table.notes.get("unfinished", [])
    ]:
        raise IncompleteErasureError(
            f"remove these outdated folders and run again: {' '.join(paths)}"
        )
    return spark.createDataFrame(pa.Table.from_pylist(reports))


def _erase_and_verify(
    table: StoredTable, df: DataFrame, erased_ids: DataFrame, policy: ErasurePolicy
) -> int:
    """Apply the policy to ``df``, write and verify ``table`` if needed, and return its row count."""
    n_rows, n_deleted, n_changed = _count_affected_rows(df, erased_ids, policy)
    if n_deleted or n_changed or not table.exists:
        table.replace(
            _apply_policy(df, erased_ids, policy),
            rows_deleted=table.notes.get("rows_deleted", 0) + n_deleted,
            rows_changed=table.notes.get("rows_changed", 0) + n_changed,
        )
        if _count_affected_rows(table.read(), erased_ids, policy) != (
            n_rows - n_deleted,
            0,
            0,
        ):
            raise IncompleteErasureError(table.path)
    return n_rows - n_deleted


def _flag_erased_rows(
    df: DataFrame, erased_ids: DataFrame, policy: ErasurePolicy
) -> DataFrame:
    """Add boolean ``_delete`` and ``_blank`` columns. Rows with a null join key bypass the join."""
    for flag_col, key_col in {"_delete": policy.delete, "_blank": policy.blank}.items():
        unflagged = df.withColumn(flag_col, F.lit(False))
        if not key_col:
            df = unflagged
            continue
        df = (
            df.dropna(subset=key_col)
            .join(erased_ids.toDF(flag_col), F.col(key_col) == F.col(flag_col), "left")
            .withColumn(flag_col, F.col(flag_col).isNotNull())
            .union(unflagged.filter(F.col(key_col).isNull()))
        )
    return df


def _count_affected_rows(
    df: DataFrame, erased_ids: DataFrame, policy: ErasurePolicy
) -> tuple[int, int, int]:
    """Return the counts of all rows, rows to delete and rows to update."""
    counts = _flag_erased_rows(df, erased_ids, policy).agg(
        F.count("*"),
        F.count_if("_delete"),
        F.count_if(F.col("_blank") & ~F.col("_delete")),
    )
    return tuple(counts.first())


def _apply_policy(
    df: DataFrame, erased_ids: DataFrame, policy: ErasurePolicy
) -> DataFrame:
    retained = _flag_erased_rows(df, erased_ids, policy).filter(~F.col("_delete"))
    if policy.blank:
        retained = retained.withColumn(
            policy.blank, F.when(~F.col("_blank"), F.col(policy.blank))
        )
    return retained.select(*df.columns)
