"""Extract and decode URL query parameters.

Real-world URLs contain spaces and malformed escapes, which make ``parse_url`` reject the entire
URL, so these functions operate on the raw string instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName, as_column
from tillworks.functions.text import null_if_empty

_REPLACEMENT_CHARACTER = "\ufffd"


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the undecoded value of the first ``name=`` parameter; null if missing or empty."""
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)"
    return null_if_empty(F.regexp_extract(url, pattern, 1))


def form_decode(value: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX`` once. Values with invalid escapes or UTF-8 are left unchanged."""
    value = as_column(value)
    has_invalid_escape = value.rlike("%(?![0-9A-Fa-f]{2})")
    # The decoder emits U+FFFD for invalid UTF-8, so mask existing occurrences before checking.
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return F.when(has_invalid_escape | has_invalid_utf8, value).otherwise(
        F.try_url_decode(value)
    )
