"""Run a streaming job over archived rows, as if they were arriving again.

A stream holds state for every row of a batch until the batch is over, so an archive cannot be one
batch. It is cut by arrival time into portions of bounded size, in a single pass, and the job
catches up after each of them. All archives of a job are cut at the same times, so none runs ahead
and piles up in the state of a join.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import epoch_seconds
from tillworks.session import get_shuffle_partitions
from tillworks.sources.feeds import Feed
from tillworks.sources.workspace import resolve_output_dir

# A portion brings each partition of the state about this many rows.
ROWS_PER_PARTITION = 250_000


class Archive(NamedTuple):
    """Past rows with their time of ``arrival``. ``as_text`` delivers only their ``raw_line``."""

    rows: DataFrame
    arrival: str = "received_at"
    as_text: bool = False


def backfill(
    job: Callable[..., DataFrame],
    archives: Sequence[Archive],
    out_dir: str | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Give ``job`` one stream per archive, and its static ``tables``; return its final result.

    The feeds are closed at the end, so a live stream needs an ``out_dir`` of its own.
    """
    spark = archives[0].rows.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    feeds = [
        _create_feed(archive, f"{out_dir}/backfill/{job.__name__}/feed-{number}")
        for number, archive in enumerate(archives)
    ]
    if unfilled := [pair for pair in zip(feeds, archives) if not pair[0].has_backlog]:
        ends = _compute_chunk_boundaries(archives)
        for feed, archive in unfilled:
            second = epoch_seconds(archive.arrival)
            earlier = (F.when(second <= end, number) for number, end in enumerate(ends))
            feed.set_backlog(archive.rows, F.coalesce(*earlier, F.lit(len(ends))))

    def catch_up() -> DataFrame:
        return job(*(feed.stream() for feed in feeds), **tables, out_dir=out_dir)

    waiting = sorted(set().union(*(feed.waiting_portions() for feed in feeds)))
    for number in waiting:
        for feed in feeds:
            feed.deliver_portion(number)
        if number != waiting[-1]:
            catch_up()
    for feed, archive in zip(feeds, archives):
        if not archive.as_text:
            feed.close()
    return catch_up()


def _create_feed(archive: Archive, path: str) -> Feed:
    if archive.as_text:
        return Feed.of_lines(archive.rows.sparkSession, path)
    return Feed.of_rows(archive.rows.sparkSession, path, archive.rows.schema.toDDL())


def _compute_chunk_boundaries(archives: Sequence[Archive]) -> list[float]:
    """The last second of every portion but the final one."""
    seconds = (
        rows.select(epoch_seconds(arrival).alias("second"))
        for rows, arrival, _ in archives
    )
    seconds = reduce(DataFrame.union, seconds)
    portion_rows = ROWS_PER_PARTITION * get_shuffle_partitions(seconds.sparkSession)
    n_portions = ceil(seconds.count() / portion_rows)
    shares = [number / n_portions for number in range(1, n_portions)]
    return seconds.approxQuantile("second", shares, 0.05 / n_portions) if shares else []
