"""Free-text normalization. Accents are preserved, and no Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions import ColumnOrName


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def slug(text: ColumnOrName) -> Column:
    """Lowercase the text and join its runs of Unicode letters and numbers with single hyphens."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "-"), F.lit("-"))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase runs of Unicode letters and numbers, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def normalize_search_term(text: ColumnOrName) -> Column:
    """Collapse whitespace, trim and lowercase the text, returning null if it is blank."""
    return F.lower(trim_to_null(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def clean_tags(tags: ColumnOrName) -> Column:
    """Trim, lowercase, deduplicate and sort non-empty tags by code point. Never returns null."""
    cleaned = F.array_compact(F.transform(tags, lambda tag: F.lower(F.trim(tag))))
    return F.coalesce(
        F.sort_array(F.array_distinct(F.array_remove(cleaned, ""))), F.array()
    )


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address and strip any ``+tag``; null if it is malformed."""
    address = F.lower(F.trim(email))
    pattern = r"\A([^@+]+)(?:\+[^@]*)?(@[^@]+)\z"
    return F.when(address.rlike(pattern), F.regexp_replace(address, pattern, "$1$2"))
