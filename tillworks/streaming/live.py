"""Bring a streaming job up to date with its live feeds, however long it has been down.

Spark can limit a batch by bytes, but it would then split deliveries, whose rows are in no order,
and some would fall behind the watermark. So a backlog is admitted in portions of whole deliveries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import get_shuffle_partitions
from tillworks.sources.feeds import Feed
from tillworks.sources.folders import Folder

# A portion brings each partition of the state at most this much, unless one delivery is larger.
BYTES_PER_PARTITION = 16 * 2**20


def process_backlog(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    feeds: Sequence[Feed],
    out_dir: str,
    *tables: DataFrame,
) -> DataFrame:
    """Run ``job`` on the new deliveries of all feeds, oldest first, and return its result."""
    progress = Folder(spark, f"{out_dir}/progress/{job.__name__}")
    since = max(map(int, progress.names()), default=0)
    waiting = [
        (*delivery, at)
        for at, feed in enumerate(feeds)
        for delivery in feed.deliveries(since)
    ]
    limit = BYTES_PER_PARTITION * get_shuffle_partitions(spark)

    def run(admitted: Sequence[list[str] | None], until: int) -> DataFrame:
        result = job(*map(Feed.stream, feeds, admitted), *tables, out_dir)
        if not progress.holds(str(until)):
            progress.publish_text(str(until), "")
        return result

    names, n_bytes = [[] for _ in feeds], 0
    for time, size, name, at in sorted(waiting):
        if n_bytes and n_bytes + size > limit and time > since:
            run(names, since)
            names, n_bytes = [[] for _ in feeds], 0
        names[at].append(name)
        n_bytes, since = n_bytes + size, time
    # The last portion is whatever is left, so that no delivery can be overlooked.
    return run([None] * len(feeds), since)
