"""Text predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null, empty, or only Unicode white space (tabs and no-break spaces included).
BLANK = r"(?U)^\s*$"


def is_blank(s: Column) -> Column:
    """True when the string is null or consists only of Unicode white space."""
    return s.isNull() | s.rlike(BLANK)


def strip_space(s: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's `trim` only removes spaces)."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
