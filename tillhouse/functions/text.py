"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters are never changed or case-folded to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_tags(tags: Column) -> Column:
    """Parse a ``|``-delimited string into distinct, trimmed, lowercase tags, dropping empty ones."""
    normalized_tags = F.transform(
        F.split(ascii_lower(tags), r"\|"), lambda tag: F.trim(tag)
    )
    return F.array_remove(F.array_distinct(normalized_tags), "")
