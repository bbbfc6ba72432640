"""Safe casts from strings: values that are malformed for their contract type become null.

Spark's built-in casts are more lenient (``yes`` is a boolean, ``NaN`` a double, ``2026`` a date), so
each value must also match a regex for its type. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPARK_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "INTEGER": r"[+-]?\d++",
    "FLOAT": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "BOOLEAN": r"(?i:true|false)",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN
    + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?",
}


def safe_cast(text: Column, data_type: str) -> Column:
    """Cast ``text`` to the contract type, or return null if it is malformed. Strings are returned unchanged."""
    if data_type == "STRING":
        return text
    value = F.trim(text).try_cast(SPARK_TYPES[data_type])
    is_valid = text.rlike(rf"\A *+{_TYPE_PATTERNS[data_type]} *+\z")
    if data_type == "FLOAT":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
