"""Text cleaning expressions: white space, spelling variants, name matching.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sales regions, in the order reports list them.
REGIONS = ["East", "South", "West", "North"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def title_words(c: Column | str) -> Column:
    """One spelling for case variants: each word capitalised, 'of' lower case.

    ``"  new   YORK "`` and ``"New York"`` both become ``"New York"``, and
    ``"DISTRICT OF COLUMBIA"`` becomes ``"District of Columbia"``.
    """
    titled = F.initcap(F.lower(squish(c)))
    return F.regexp_replace(titled, r"(^|\s)Of(?=\s|$)", "$1of")


def canonical_member(c: Column | str, members: Iterable[str]) -> Column:
    """Map a trimmed value case-insensitively onto ``members``; else null."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for m in members:
        cond = key == F.lit(m.lower())
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr.otherwise(F.lit(None).cast("string"))


def name_key(c: Column | str) -> Column:
    """Key for comparing names that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def name_key_trimmed(c: Column | str) -> Column:
    """Key for comparing names that ignores case and surrounding spaces."""
    return F.lower(F.trim(_col(c)))


def in_names(key: Column, names: Iterable[str]) -> Column:
    """``key`` (from ``name_key``) equals one of ``names``, compared the same way."""
    return key.isin([n.lower().rstrip() for n in names])


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
