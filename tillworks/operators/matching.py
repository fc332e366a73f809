"""Parallel greedy matching: accept pairs in priority order while both sides have capacity.

See Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are parallel
on average", SPAA 2012.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tillworks
from tillworks.operators.lookup import lookup
from tillworks.operators.sequencing import Sequencer, running_count
from tillworks.sources.workspace import (
    materialize,
    materialize_with_count,
    delete_scratch_tables,
)

# A round that leaves more than this fraction of its pairs pending has stalled on long dependency
# chains. If at most MAX_CHAINED_PAIRS remain, they are then matched sequentially in a single task.
STALL_RATIO = 0.75
MAX_CHAINED_PAIRS = 1_000_000

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillworks)


def greedy_matching(
    pairs: DataFrame, rooms: Mapping[str, str], order: Sequence[str]
) -> DataFrame:
    """Return the pairs that a sequential greedy pass in ``order`` would accept.

    ``order`` must have no ties. ``rooms`` maps each side's non-null key column to its capacity
    column, the maximum number of matches for that key. Capacity columns are dropped from the result.
    Each round accepts a pair if every side would have capacity even with all earlier pending pairs
    accepted, and rejects it once any side's capacity is exhausted.
    """
    pending, n_pending = materialize_with_count(
        _filter_remaining_capacity(pairs, rooms)
    )
    sequencers = {key: Sequencer(pending, [key], order, n_pending) for key in rooms}
    accepted, is_stalled = [pending.limit(0)], False
    while n_pending:
        if is_stalled and n_pending <= MAX_CHAINED_PAIRS:
            ordered = pending.repartition(1).sortWithinPartitions(*order)
            accepted.append(
                ordered.mapInArrow(
                    partial(_match_sequentially, dict(rooms)), pending.schema
                )
            )
            break
        flagged = pending.withColumn("_fits", F.lit(True))
        for key, capacity_col in rooms.items():
            flagged = sequencers[key].scan(flagged, {"_place": running_count()})
            has_capacity = F.col("_fits") & (F.col("_place") <= F.col(capacity_col))
            flagged = flagged.withColumn("_fits", has_capacity).drop("_place")
        flagged = materialize(flagged)
        delete_scratch_tables(pending)
        accepted.append(flagged.filter("_fits").drop("_fits"))

        remaining = flagged.filter("NOT _fits").drop("_fits")
        for key, capacity_col in rooms.items():
            match_counts = accepted[-1].groupBy(key).agg(F.count("*").alias("_used"))
            remaining = lookup(remaining, match_counts, [key], "left")
            remaining = remaining.withColumn(
                capacity_col, F.col(capacity_col) - F.zeroifnull("_used")
            ).drop("_used")
        pending, n_remaining = materialize_with_count(
            _filter_remaining_capacity(remaining, rooms)
        )
        is_stalled, n_pending = n_remaining > STALL_RATIO * n_pending, n_remaining
    return reduce(DataFrame.unionByName, accepted).drop(*rooms.values())


def _filter_remaining_capacity(pairs: DataFrame, rooms: Mapping[str, str]) -> DataFrame:
    return pairs.filter(
        reduce(and_, (F.col(capacity_col) > 0 for capacity_col in rooms.values()))
    )


def _match_sequentially(
    rooms: dict[str, str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    match_counts = Counter()

    def try_accept(row: dict) -> bool:
        if has_capacity := all(
            match_counts[key, row[key]] < row[capacity_col]
            for key, capacity_col in rooms.items()
        ):
            match_counts.update((key, row[key]) for key in rooms)
        return has_capacity

    for batch in batches:
        yield batch.filter(
            list(map(try_accept, batch.select([*rooms, *rooms.values()]).to_pylist()))
        )
