"""Build small source tables from row dicts. Missing columns default to null."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.schemas import SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a source table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _resolve_schema(schema))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the named source tables as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def deduplicate_rows(rows: list[dict], key: str) -> list[dict]:
    """Deduplicate rows by ``key``, keeping the last occurrence."""
    return list({row[key]: row for row in rows}.values())


def earliest_payment_notices(notices: Iterable[dict]) -> list[dict]:
    """Return the earliest received notice for each payment."""
    return deduplicate_rows(
        sorted(notices, key=lambda row: row["received_at"], reverse=True), "payment_id"
    )


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _to_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    struct = _resolve_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))
