"""Calendar inputs of the model: event weeks, holiday flags, monthly indicators.

These tables have one row per Monday of the span. Their size is fixed by
the span (208 rows), never by the data, so joining them to weekly fact
tables may broadcast them safely.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import SPAN_END, SPAN_START
from mixweek.functions.dates import calendar, in_span, month_start, week_end, week_start, weeks
from mixweek.functions.numbers import round_half_away
from mixweek.operators import cleaning
from mixweek.sources import load

# Weeks (Mondays) flagged as Black Friday weeks, 2014 to 2017.
BLACK_FRIDAY_WEEKS = [_dt.date(2014, 11, 24), _dt.date(2015, 11, 30),
                      _dt.date(2016, 11, 28), _dt.date(2017, 11, 27)]
# Weeks (Mondays) flagged as July 4th weeks, 2014 to 2017.
JULY_4TH_WEEKS = [_dt.date(2014, 7, 7), _dt.date(2015, 7, 6),
                  _dt.date(2016, 7, 4), _dt.date(2017, 7, 3)]

CALENDAR_FLAGS = ["sales_event", "black_friday", "july_4th"]


def month_start_of(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def flag_dates(df: DataFrame, week: str, flags: dict[str, list[_dt.date]]) -> DataFrame:
    """Add one 0/1 column per named list of weeks."""
    return df.withColumns({name: F.when(F.col(week).isin(dates), F.lit(1)).otherwise(F.lit(0))
                           for name, dates in flags.items()})


def event_weeks_of(spark: SparkSession, event_days: DataFrame, mode: str = "max") -> DataFrame:
    """Flag each week of the span for sales events and holidays.

    ``mode='max'``: an event week takes the largest flag of its days, so a
    week whose weekend holds an event appears once, flagged, however many
    of its days are listed (repeated days change nothing).
    ``mode='distinct'``: the literal distinct (week, flag) pairs of a daily
    calendar, where a partly covered week appears twice, flagged 0 and 1.
    """
    if mode == "distinct":
        days = calendar(spark, SPAN_START, SPAN_END + _dt.timedelta(days=6))
        # The daily calendar of the span: 1,456 rows whatever the data volume.
        flags = event_days.groupBy("day").agg(F.max("sales_event").alias("sales_event"))
        daily = days.join(flags, "day", "left").select(
            "week", F.coalesce("sales_event", F.lit(0)).cast("int").alias("sales_event"))
        out = daily.distinct()
    elif mode == "max":
        # One row per Monday inside the span: at most 208 rows, safe to broadcast.
        flagged = (event_days.where(in_span(week_start("day")))
                   .groupBy(week_start("day").alias("week"))
                   .agg(F.max("sales_event").alias("sales_event")))
        out = weeks(spark).join(F.broadcast(flagged), "week", "left")
        out = out.select("week", F.coalesce("sales_event", F.lit(0)).cast("int").alias("sales_event"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return flag_dates(out, "week", {"black_friday": BLACK_FRIDAY_WEEKS, "july_4th": JULY_4TH_WEEKS})


def event_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Sales event, Black Friday and July 4th flags for the 208 weeks of the span."""
    return event_weeks_of(spark, load(spark, base, "event_days"))


def flag_totals(spark: SparkSession, base: str) -> DataFrame:
    """Flagged weeks per calendar driver; each holiday list should give 4."""
    ev = event_weeks(spark, base)
    totals = ev.agg(*[F.sum(f).cast("bigint").alias(f) for f in CALENDAR_FLAGS])
    return totals.unpivot([], CALENDAR_FLAGS, "flag", "weeks")


def monthly_indicator_clean(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per real month of the indicator sheet, filler rows dropped."""
    return cleaning.clean_monthly_indicators(load(spark, base, "monthly_indicators"))


def monthly_to_weekly_of(spark: SparkSession, months: DataFrame, anchor: str = "end") -> DataFrame:
    """Spread monthly indicators over the weeks of the span.

    ``anchor='end'``: each week takes the month holding its Sunday (the
    modelling table's rule); ``'start'``: the month of its Monday; ``'all'``:
    one row per month the week touches (two rows for a week spanning
    months). Consumer confidence is rounded to a whole number; a missing
    month gives nulls.
    """
    spine = weeks(spark)
    if anchor == "end":
        spine = spine.withColumn("month", month_start(week_end("week")))
    elif anchor == "start":
        spine = spine.withColumn("month", month_start("week"))
    elif anchor == "all":
        spine = spine.select("week", F.explode(F.array_distinct(F.array(
            month_start("week"), month_start(week_end("week"))))).alias("month"))
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    # One row per month inside the span: at most 49 rows, safe to broadcast.
    bounded = months.where(F.col("month").between(F.lit(month_start_of(SPAN_START)),
                                                  F.lit(month_start_of(SPAN_END))))
    out = spine.join(F.broadcast(bounded), "month", "left")
    return out.select("week", "month", round_half_away("cci", 0).alias("cci"), "unemployment_rate")


def monthly_to_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly confidence and unemployment spread over the 208 weeks of the span."""
    return monthly_to_weekly_of(spark, monthly_indicator_clean(spark, base))
