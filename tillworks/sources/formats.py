"""Export a table as Parquet, ORC, CSV or JSON Lines with a lossless round trip."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tillworks.sources.folders import Folder

# Previous exports are archived in this sibling directory, which Spark readers ignore.
SUPERSEDED_DIR = "_superseded"

# By default, Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "escape": '"', **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
}


def export_table(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to ``path`` as a plain directory of files, replacing any previous export.

    Files are staged and then published together. The previous export moves to ``SUPERSEDED_DIR``.

    In CSV, string and nested columns are JSON-encoded. This distinguishes null from the empty
    string and escapes line breaks, so large files remain splittable on read.
    """
    if file_format == "csv":
        df = df.withColumns(
            {
                field.name: _encode_json_field(field)
                for field in _get_json_encoded_fields(df.schema)
            }
        )
    parent, _, name = path.rstrip("/").rpartition("/")
    parent_dir = Folder(df.sparkSession, parent)
    version = f"{name}-{uuid4().hex}"
    df.write.save(
        f"{parent}/_draft-{version}", file_format, **FORMAT_OPTIONS[file_format]
    )
    if parent_dir.holds(name):
        Folder(df.sparkSession, f"{parent}/{SUPERSEDED_DIR}").create()
        parent_dir.rename(name, f"{SUPERSEDED_DIR}/{version}")
    parent_dir.rename(f"_draft-{version}", name)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of ``export_table`` using the given ``schema``."""
    reader = spark.read.options(**FORMAT_OPTIONS[file_format])
    if file_format != "csv":
        return reader.load(path, file_format, schema)
    encoded_fields = _get_json_encoded_fields(schema)
    csv_fields = [
        StructField(field.name, StringType()) if field in encoded_fields else field
        for field in schema
    ]
    decoded_columns = {
        field.name: _decode_json_field(field) for field in encoded_fields
    }
    return reader.load(path, file_format, StructType(csv_fields)).withColumns(
        decoded_columns
    )


def _get_json_encoded_fields(schema: StructType) -> list[StructField]:
    encoded_types = (StringType, ArrayType, MapType, StructType)
    return [field for field in schema if isinstance(field.dataType, encoded_types)]


def _encode_json_field(field: StructField) -> Column:
    # to_json does not accept plain strings, so wrap the value in an array and strip the brackets.
    json_array = F.to_json(F.array(field.name), _TIMESTAMP_OPTIONS)
    return F.nullif(
        F.substr(json_array, F.lit(2), F.length(json_array) - 2), F.lit("null")
    )


def _decode_json_field(field: StructField) -> Column:
    json_array = F.concat(F.lit("["), field.name, F.lit("]"))
    return F.get(
        F.from_json(json_array, ArrayType(field.dataType), _TIMESTAMP_OPTIONS), 0
    )
