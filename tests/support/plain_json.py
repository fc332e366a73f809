"""Reference implementations of the JSON jobs, using Python's standard library parser."""

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)"
_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` as a JSON object, returning None if it is invalid or not an object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str:
    return _JSON_TYPE_NAMES.get(type(value), "null")


def carrier_scan(line: str) -> tuple:
    """Parse a JSON scan line into its six fields, followed by a rejection reason or None."""
    scan = parse_json_object(line)
    if scan is None:
        return (*[None] * 6, "malformed")
    tracking_no = (_get_typed_field(scan, "tracking_no", str) or "").strip(" ")
    status = (_get_typed_field(scan, "status", str) or "").strip(" ").lower()
    if not tracking_no or not status:
        return (*[None] * 6, "missing_field")
    if (time := _parse_scan_time(scan)) is None:
        return (*[None] * 6, "bad_time")
    depot = _get_typed_field(_get_typed_field(scan, "depot", dict) or {}, "code", str)
    flags = _get_typed_field(scan, "flags", list)
    if flags and not all(isinstance(flag, str) for flag in flags):
        flags = None
    return (
        tracking_no,
        time,
        status,
        depot,
        _get_typed_field(scan, "weight_g", int),
        flags,
        None,
    )


def reference_parcel_states(lines: Iterable[str]) -> list[tuple]:
    """Return each parcel's first and last scan time and its latest status."""
    scans_by_parcel = defaultdict(list)
    for tracking_no, time, status, *_ in map(carrier_scan, lines):
        if tracking_no:
            scans_by_parcel[tracking_no].append((time, status))
    states = []
    for tracking_no, scans in scans_by_parcel.items():
        first_time, last_time = min(scans)[0], max(scans)[0]
        status = min(status for time, status in scans if time == last_time)
        states.append((tracking_no, first_time, last_time, status))
    return states


def _get_typed_field(record: dict, key: str, expected_type: type):
    value = record.get(key)
    if (
        type(value) is not expected_type
        or expected_type is int
        and not -(2**63) <= value < 2**63
    ):
        return None
    return value


def _parse_scan_time(scan: dict) -> datetime | None:
    iso_time = _get_typed_field(scan, "scanned_at", str)
    millis = _get_typed_field(scan, "epoch_ms", int)
    try:
        if iso_time is None and millis is not None:
            return datetime(1970, 1, 1) + timedelta(milliseconds=millis)
        if iso_time is not None and re.fullmatch(_TIMESTAMP_PATTERN, iso_time):
            local_time = datetime.fromisoformat(iso_time)
            return local_time.replace(tzinfo=None) - local_time.utcoffset()
    except (OverflowError, ValueError):
        pass
    return None
