"""Calendar expressions: Monday weeks, months, quarters and the weekly spine."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import SPAN_END, SPAN_START


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def week_end(c: Column | str) -> Column:
    """The Sunday that closes the week starting on Monday ``c``."""
    return F.date_add(_col(c), 6)


def add_weeks(c: Column | str, n: int) -> Column:
    return F.date_add(_col(c), 7 * n)


def quarter_label(c: Column | str) -> Column:
    """``Q1`` to ``Q4`` for the quarter of a date."""
    return F.concat(F.lit("Q"), F.quarter(_col(c)).cast("string"))


def is_monday(c: Column | str) -> Column:
    return F.dayofweek(_col(c)) == 2


def in_span(c: Column | str, start: _dt.date = SPAN_START, end: _dt.date = SPAN_END) -> Column:
    return _col(c).between(F.lit(start), F.lit(end))


def week_sequence(start: _dt.date = SPAN_START, end: _dt.date = SPAN_END) -> Column:
    """An array of the Mondays from ``start`` to ``end``; explode it per series.

    Exploding a sequence per key builds a gap-free spine without a cross
    join: each series row expands locally on its executor.
    """
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 7 DAYS"))


def weeks(spark: SparkSession, start: _dt.date = SPAN_START, end: _dt.date = SPAN_END) -> DataFrame:
    """One row per Monday of the span (208 rows for the default span).

    Its size is fixed by the span, not by the data, so joins may broadcast it.
    """
    return spark.range(1).select(F.explode(week_sequence(start, end)).alias("week"))


def calendar(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Daily calendar: day, its Monday week and its first of month."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.select("day", week_start("day").alias("week"), month_start("day").alias("month"))


def to_day(c: Column | str, pattern: str) -> Column:
    """Date from text in one explicit pattern (``M/d/yyyy``, ``yyyy/MM/dd``, ...); null if unreadable."""
    return F.try_to_date(_col(c), pattern)


def date_parts(df: DataFrame, c: str, prefix: str | None = None) -> DataFrame:
    """Add year, year as text, quarter, ``Qn`` label and the day of a date column."""
    p = prefix or c
    return df.withColumns({
        f"{p}_year": F.year(c),
        f"{p}_year_text": F.year(c).cast("string"),
        f"{p}_quarter": F.quarter(c),
        f"{p}_quarter_label": quarter_label(c),
        f"{p}_day": F.to_date(F.col(c)),
    })
