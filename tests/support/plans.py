"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    assert "Physical Plan" in output.getvalue()
    return output.getvalue()
