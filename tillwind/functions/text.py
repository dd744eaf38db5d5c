"""Join key normalization and strict parsing of strings into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, trim

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Patterns a string must match before it is cast to each type. Spark's casts alone are too lenient:
# they accept "2024" as a date, "y" as a boolean and "1d" as a number.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r" *[+-]?\d+ *",
    "double": r" *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity)) *",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d{2}:\d{2}",
}

# Accepts a one- or two-digit hour and optional seconds. The capture group excludes the seconds.
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN} \d\d?:\d\d)(?::[0-5]\d)?\z"


def normalize_join_key(col_name: str) -> Column:
    """Trim and lowercase a name column for joining tables that have no common ID."""
    return lower(trim(col_name))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``; return null if its format or value is invalid."""
    if pattern := TYPE_PATTERNS.get(data_type):
        text = regexp_extract(text, rf"\A{pattern}\z", 0)
    return text.try_cast(data_type)


def parse_to_minute(text: Column) -> Column:
    """Parse a timestamp such as ``2025-01-03 7:05``, truncating seconds; return null if invalid."""
    return regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
