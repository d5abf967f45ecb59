"""Numeric parsing and rounding expressions.

ANSI mode makes a bad cast fail the job, so parsers use ``try_cast`` and
turn unreadable text into null, never into an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_count(c: Column | str) -> Column:
    """Whole number from text such as ``"1,234"``; null when unreadable.

    Only digits (after trimming and removing thousands separators) are
    read; ``"n/a"``, ``"-"``, empty text or ``"1,2O4"`` give null.
    """
    text = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def is_count_text(c: Column | str) -> Column:
    """True when text reads as a whole number under ``to_count``."""
    return F.regexp_replace(F.trim(_col(c)), ",", "").rlike(r"^[0-9]+$")


def to_money(c: Column | str, scale: int = 4) -> Column:
    """Number from money text such as ``" $1,234.50 "``; null when unreadable."""
    text = F.regexp_replace(_col(c), r"[$,\s]", "")
    return text.try_cast(f"decimal(18,{scale})")


def to_double(c: Column | str) -> Column:
    return _col(c).try_cast("double")


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` does this for doubles)."""
    return F.round(_col(c), digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is null or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
