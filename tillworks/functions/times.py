"""Date and time arithmetic on TIMESTAMP_NTZ that is independent of the session time zone.

``date_trunc``, ``timestamp_diff`` and a plain cast to TIMESTAMP all convert through the session
time zone and shift timestamps that fall in a daylight saving gap. These functions avoid that.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def date_literal(day: date) -> Column:
    """Build a DATE literal from an ISO string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def start_of_day(day: ColumnOrName | date) -> Column:
    """Return midnight at the start of a date as a TIMESTAMP_NTZ."""
    return (date_literal(day) if isinstance(day, date) else as_column(day)).cast(
        "timestamp_ntz"
    )


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Like any time window, this drops null-timestamp rows."""
    return F.window(time, "1 hour")["start"]


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated towards zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(start_of_day(EPOCH), time)


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(start_of_day(EPOCH), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, start_of_day(EPOCH))


def to_instant(time: ColumnOrName) -> Column:
    """Convert a UTC wall-clock time to a TIMESTAMP, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(time))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a UTC wall-clock time. Inverse of ``to_instant``."""
    return from_epoch_micros(F.unix_micros(instant))


def list_region_time_zones(spark: SparkSession) -> list[str]:
    """List the IANA time zone IDs of the form ``Area/Location`` that Spark supports."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java still includes the legacy SystemV IDs, which are not in the IANA database.
    return sorted(
        zone for zone in zone_ids if "/" in zone and not zone.startswith("SystemV/")
    )
