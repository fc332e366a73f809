"""Read the source tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def read_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of all its files, including undeclared columns."""
    return spark.read.option("mergeSchema", True).parquet(_path(data_dir, name))


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(read_with_merged_schema(spark, data_dir, name).dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
