"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def null_to_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it in lambdas."""
    return F.transform(F.array(value), func)[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by doubling; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
        return F.aggregate(steps, values, add_shifted)

    return bind_once(numbers.cast("array<bigint>"), compute_prefix_sums)
