"""Text normalisation for grouping category values that differ only in spelling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def canonical_text(value: Column | str) -> Column:
    """Outer white space removed and letters upper-cased; null stays null.

    The pattern strips tabs and line breaks as well as spaces, which plain
    ``trim`` leaves in place.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.upper(F.regexp_replace(value, r"^\s+|\s+$", ""))
