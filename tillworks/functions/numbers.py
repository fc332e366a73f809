"""Column expressions for monetary amounts and basic statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinity, using two comparisons to allow Parquet filter pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero; null if not finite.

    Equivalent to ``round(amount * 100)``, but avoids allocating a BigDecimal for every row.
    """
    cents = finite_or_null(amount) * 100
    whole_cents = cents.cast("bigint")
    return whole_cents + ((cents - whole_cents) * 2).cast("bigint")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this avoids a lossy double cast."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a small, non-empty array: the mean of its one or two middle values."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) / 2


def ntile_bucket(row_number: ColumnOrName, n_rows: int, n_buckets: int) -> Column:
    """Compute the ``ntile`` bucket from a row number: near-equal buckets, larger ones first."""
    bucket_size, n_larger = divmod(n_rows, n_buckets)
    index = as_column(row_number) - 1
    bucket = F.when(
        index < n_larger * (bucket_size + 1), int_div(index, bucket_size + 1)
    ).otherwise(int_div(index - n_larger, max(bucket_size, 1)))
    return (bucket + 1).cast("int")


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the pooled z-score of proportion B minus A; null for an empty group or no variance."""
    pooled_rate = (successes_a + successes_b) / (n_a + n_b)
    standard_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_a + 1 / n_b))
    difference = successes_b / n_b - successes_a / n_a
    return F.when((n_a > 0) & (n_b > 0), F.try_divide(difference, standard_error))
