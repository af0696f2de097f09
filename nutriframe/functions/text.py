"""Brand and name text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from brand ends: the Unicode white-space class plus the
# four information separators U+001C..U+001F, which Python's str.strip also removes.
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode_space(text: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def primary_brand(brands: Column) -> Column:
    """The text before the first comma of a comma-separated brand list (all of it when there is none)."""
    return F.substring_index(brands, ",", 1)


def normalize_brand(brands: Column) -> Column:
    """First listed brand, stripped of white space at both ends, in lower case."""
    return F.lower(strip_unicode_space(primary_brand(brands)))


def is_blank_name(name: Column) -> Column:
    """Name missing, or empty after removing leading and trailing ASCII spaces only."""
    return name.isNull() | (F.trim(name) == "")
