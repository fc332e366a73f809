"""Strict JSON object parsing that preserves the type of every value.

Spark's parsers are unsuitable for validation. ``from_json`` coerces ``1`` to ``"1"``,
``parse_json`` rejects duplicate keys, and both ignore trailing content after the closing brace.

``parse_object`` returns a map of members in which every string, key or value, is prefixed with a
marker character and every other value is stored as JSON text. The other functions read this
representation. Store the parsed map in its own column so that each input is parsed only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, as_column

_MARKER = "'"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MEMBERS_SCHEMA = "map<string,string>"


def parse_object(text: ColumnOrName) -> Column:
    """Parse text into a map of members; null unless it is exactly one valid JSON object."""
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_MARKER}$1')
    # Append a sentinel element, which the parser only reaches if there is no trailing content.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    parsed = F.from_json(wrapped, f"array<{_MEMBERS_SCHEMA}>", _STRICT_OPTIONS)
    return F.get(parsed, F.when(F.get(parsed, 1)["seal"] == sentinel, 0))


def get_member(members: ColumnOrName, key: str) -> Column:
    """Return the value for a key, using the last occurrence if the key is duplicated."""
    # A missing key has position 0, which gives an out-of-bounds index and therefore null.
    position_from_end = F.array_position(F.reverse(F.map_keys(members)), _MARKER + key)
    return F.get(F.map_values(members), F.size(members) - position_from_end.cast("int"))


def member_types(members: ColumnOrName) -> Column:
    """Return an array of ``(key, type)`` structs, keeping the last occurrence of each key."""

    def to_typed_entry(entry: Column, position: Column) -> Column:
        key = as_string(entry["key"])
        value_type = json_type(entry["value"])
        return F.struct(
            key.alias("key"), position.alias("place"), value_type.alias("type")
        )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~entry["key"].eqNullSafe(F.get(entries, index + 1)["key"])

        return F.transform(
            F.filter(entries, is_last), lambda entry: entry.dropFields("place")
        )

    # Bind the sorted entries to a lambda variable so that they are evaluated only once.
    sorted_entries = F.sort_array(F.transform(F.map_entries(members), to_typed_entry))
    return F.transform(F.array(sorted_entries), deduplicate_keys)[0]


def json_type(value: ColumnOrName) -> Column:
    """Return the value's JSON type: string, number, boolean, null, array or object."""
    value = as_column(value)
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(as_column(value).startswith(_MARKER), F.substr(value, F.lit(2)))


def as_integer(value: ColumnOrName) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return as_column(value).try_cast("bigint")


def as_number(value: ColumnOrName) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return as_column(value).try_cast("double")


def as_object(value: ColumnOrName) -> Column:
    """Return the value's members if it is a JSON object, otherwise null."""
    value = as_column(value)
    return F.from_json(F.when(value.startswith("{"), value), _MEMBERS_SCHEMA)


def as_string_array(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON array containing only strings, otherwise null."""
    value = as_column(value)
    elements = F.from_json(F.when(value.startswith("["), value), "array<string>")
    strings = F.transform(elements, as_string)
    return F.when(F.forall(strings, lambda string: string.isNotNull()), strings)
