"""Report label columns: money in thousands or millions, percentages, padded codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(c: Column | str, style: str, digits: int = 1, width: int = 5) -> Column:
    """Text label for a value.

    ``style``: ``'k'`` gives ``$12.3K``, ``'m'`` gives ``$1.2M``, ``'pct'``
    gives ``27.3%`` for 0.273, ``'pad'`` left-pads a code with zeros to
    ``width`` (postal codes stored as numbers).
    """
    c = F.col(c) if isinstance(c, str) else c
    if style == "k":
        return F.concat(F.lit("$"), F.format_number(c / 1000.0, digits), F.lit("K"))
    if style == "m":
        return F.concat(F.lit("$"), F.format_number(c / 1_000_000.0, digits), F.lit("M"))
    if style == "pct":
        return F.concat(F.format_number(c * 100.0, digits), F.lit("%"))
    if style == "pad":
        return F.lpad(c.cast("string"), width, "0")
    raise ValueError(f"unknown label style {style!r}")
