"""Convert a state log into versions with validity periods (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.sequencing import (
    Sequencer,
    following,
    preceding,
    running_count,
)


def to_versions(
    states: DataFrame,
    sequencer: Sequencer,
    time_col: str,
    tracked_cols: Sequence[str],
    absent: str,
) -> DataFrame:
    """Drop unchanged states and add ``version_no``, ``valid_from`` and ``valid_to``.

    ``states`` has one row per key and timestamp. A row whose boolean column ``absent`` is true is a
    tombstone: it closes the previous version without opening a new one.
    """
    is_present = ~F.col(absent)
    state = F.when(is_present, F.struct(*tracked_cols))
    changes = sequencer.scan(states, {"_previous": preceding(state)}).filter(
        ~state.eqNullSafe(F.col("_previous"))
    )
    return (
        sequencer.scan(
            changes.drop("_previous"),
            {"version_no": running_count(is_present), "valid_to": following(time_col)},
        )
        .filter(is_present)
        .withColumnRenamed(time_col, "valid_from")
        .drop(absent)
    )
