"""Join narrow result tables back to wide document tables, shuffling the text only when necessary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = "spark.tillworks.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold.

    Larger tables use a regular shuffle join. Adaptive query execution makes the same choice, but
    only after it has started shuffling the other side of the join.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    materialized, metrics = materialize_with_metrics(df, n_bytes=F.sum(row_bytes))
    threshold = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    return (
        F.broadcast(materialized)
        if (metrics["n_bytes"] or 0) <= threshold
        else materialized
    )
