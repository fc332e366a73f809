"""Write accepted rows, partitioned by day, and quarantined rows in a single pass."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.store import StoredTable


class LoadResult(NamedTuple):
    """The accepted and quarantined rows of a load, read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame, path: str, accept: Column, day: str, rebalance: bool = True
) -> LoadResult:
    """Overwrite the table at ``path`` with ``df``, routing rows by the ``accept`` predicate.

    Accepted rows go to ``zone=accepted/<day>=...`` and all others to ``zone=quarantine``. Both
    zones share one write and one commit, so the input is validated once and a failure cannot leave
    a row in both zones or in neither. Quarantined rows get a null day because their dates are
    unreliable and would create small files across many partitions.
    """
    routed_df = df.withColumns(
        {
            "zone": F.when(accept, "accepted").otherwise("quarantine"),
            day: F.when(accept, F.col(day)),
        }
    )
    table = StoredTable(
        df.sparkSession, path, partition_by=["zone", day], rebalance=rebalance
    )
    table.replace(routed_df)
    stored_df = table.read()
    return LoadResult(
        *(
            stored_df.filter(F.col("zone") == zone).drop("zone")
            for zone in LoadResult._fields
        )
    )
