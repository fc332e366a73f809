"""Parse and validate the carriers' parcel scan lines.

Both parsers take a batch or streaming DataFrame with a ``raw_line`` column. They add the typed
fields and a ``reject_reason``; rejected lines have a reason and null fields. Malformed input never
raises an error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import strict_json as json
from tillworks.functions.text import trim_to_null
from tillworks.functions.times import from_epoch_micros

CSV_SCHEMA = {
    "tracking_no": "string",
    "scanned_at": "timestamp_ntz",
    "status": "string",
    "depot": "string",
    "weight_kg": "decimal(9,3)",
    "note": "string",
}
JSON_SCHEMA = {
    "tracking_no": "string",
    "scanned_at": "timestamp_ntz",
    "status": "string",
    "depot": "string",
    "weight_g": "bigint",
    "flags": "array<string>",
}

# An RFC 4180 field: quoted with inner quotes doubled, or free of quotes, commas and line breaks.
# Spark's CSV parser is not used because it repairs broken quoting instead of reporting it.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_CSV_RECORD_PATTERN = rf"\A(?:(?:{_CSV_FIELD_PATTERN}),){{{len(CSV_SCHEMA) - 1}}}(?:{_CSV_FIELD_PATTERN})\z"
_WEIGHT_KG_PATTERN = r"\A[0-9]{1,6}(?:\.[0-9]{1,3})?\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_CSV_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5][0-9]\z"
_JSON_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_csv_scans(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV lines against ``CSV_SCHEMA``, skipping empty lines and headers."""
    line = F.col("raw_line")
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    fields = F.when(line.rlike(_CSV_RECORD_PATTERN), F.transform(tokens, _unquote))
    string_columns = {
        name: F.get("_fields", index) for index, name in enumerate(CSV_SCHEMA)
    }
    scanned_at = F.when(
        string_columns["scanned_at"].rlike(_CSV_TIME_PATTERN),
        string_columns["scanned_at"],
    )
    scans = (
        lines.filter(~line.isin("", ",".join(CSV_SCHEMA)))
        .withColumn("_fields", fields)
        .withColumns(
            {**string_columns, "scanned_at": scanned_at.try_cast("timestamp_ntz")}
        )
    )
    is_bad_weight = ~F.col("weight_kg").rlike(_WEIGHT_KG_PATTERN)
    reason = _reject_reason(F.col("_fields")).when(is_bad_weight, "bad_weight")
    return _conform_to_schema(scans, lines.columns, CSV_SCHEMA, reason)


def parse_json_scans(lines: DataFrame) -> DataFrame:
    """Parse and validate JSON lines against ``JSON_SCHEMA``, skipping empty lines.

    Two layouts are supported: the newer has ``scanned_at`` with a UTC offset, and the older has
    ``epoch_ms``. A value of the wrong JSON type is treated as missing.
    """
    timestamp_str = json.as_string("scanned_at")
    epoch_ms = json.as_integer("epoch_ms")
    scan_time = F.when(
        timestamp_str.isNotNull(), _parse_utc_timestamp(timestamp_str)
    ).when(epoch_ms.between(*_EPOCH_MS_RANGE), from_epoch_micros(epoch_ms * 1000))
    # Each step adds intermediate columns so that the next can reuse values without recomputation.
    scans = (
        lines.filter(F.col("raw_line") != "")
        .withColumn("_members", json.parse_object("raw_line"))
        .withColumns(
            {
                key: json.get_member("_members", key)
                for key in [*JSON_SCHEMA, "epoch_ms"]
            }
        )
        .withColumns({"_time": scan_time, "_depot": json.as_object("depot")})
        .withColumns(
            {
                "tracking_no": trim_to_null(json.as_string("tracking_no")),
                "scanned_at": F.when(F.year("_time").between(1, 9999), F.col("_time")),
                "status": trim_to_null(json.as_string("status")),
                "depot": json.as_string(json.get_member("_depot", "code")),
                "weight_g": json.as_integer("weight_g"),
                "flags": json.as_string_array("flags"),
            }
        )
    )
    return _conform_to_schema(
        scans, lines.columns, JSON_SCHEMA, _reject_reason(F.col("_members"))
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return trim_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def _parse_utc_timestamp(timestamp_str: Column) -> Column:
    local_time = timestamp_str.substr(1, 19).try_cast("timestamp_ntz")
    offset = F.replace(timestamp_str.substr(20, 6), F.lit("Z"), F.lit("+00:00"))
    utc_time = local_time - offset.try_cast("interval hour to minute")
    return F.when(timestamp_str.rlike(_JSON_TIME_PATTERN), utc_time)


def _reject_reason(parsed: Column) -> Column:
    return (
        F.when(parsed.isNull(), "malformed")
        .when(F.col("tracking_no").isNull() | F.col("status").isNull(), "missing_field")
        .when(F.col("scanned_at").isNull(), "bad_time")
    )


def _conform_to_schema(
    scans: DataFrame,
    passthrough_columns: list[str],
    schema: Mapping[str, str],
    reason: Column,
) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    fields = (
        F.when(is_valid, F.col(name)).cast(data_type).alias(name)
        for name, data_type in schema.items()
    )
    return scans.withColumns(
        {"status": F.lower("status"), "reject_reason": reason}
    ).select(*passthrough_columns, *fields, "reject_reason")
