"""Column expressions composed of built-in Spark functions, so they all run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that a downstream filter does not re-evaluate the expression.

    Spark pushes a filter below a projection by inlining the projected expression, regardless of
    its cost. It does not push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(value))
