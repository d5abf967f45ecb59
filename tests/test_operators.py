"""Building-block operators: filters, sinks, dates, labels, ordering, calendar options.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mixweek.functions.dates import date_parts, to_day
from mixweek.functions.labels import label
from mixweek.operators import filters, reports
from mixweek.plans import calendar
from mixweek.sources import append, clean_export, normalize_names, overwrite_periods, temp_table


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [(1, "Office", "Chairs", 10.0), (2, "Office", "Paper", 5.0), (3, "Tech", "Phones", None),
         (4, None, "Misc", 1.0)], "id int, category string, sub string, sales double")


def test_member_range_exclude_and_pair_filters(lines):
    assert [r.id for r in filters.keep(lines, "category", "Office").collect()] == [1, 2]
    assert [r.id for r in filters.keep(lines, "category", ["Tech", "Office"]).collect()] == [1, 2, 3]
    assert [r.id for r in filters.in_range(lines, "sales", 2, 10).collect()] == [1, 2]
    assert [r.id for r in filters.in_range(lines, "sales", 2, None, keep_null=True).collect()] == [1, 2, 3]
    assert [r.id for r in filters.exclude(lines, "category", ["Office"]).collect()] == [3, 4]
    assert [r.id for r in filters.exclude(lines, "category", [None]).collect()] == [1, 2, 3]
    pairs = filters.keep_tuples(lines, ["category", "sub"], [("Office", "Paper"), ("Tech", "Phones")])
    assert sorted(r.id for r in pairs.collect()) == [2, 3]


def test_export_cleanup_and_names(spark):
    # A made-up sheet export with padded headers, an empty unnamed column and filler rows.
    df = spark.createDataFrame([(" Display ", " $1,000 ", None), (None, None, None), ("TV", "5", None)],
                               "` Media Channel ` string, `Spend ` string, _c2 string")
    out = clean_export(df, ["Media Channel"])
    assert out.columns == ["Media Channel", "Spend"]
    assert [tuple(r) for r in out.collect()] == [("Display", "$1,000"), ("TV", "5")]
    assert normalize_names(out).columns == ["media_channel", "spend"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], "`Sales Event` int, sales_event int"))


def test_append_by_position_and_period_overwrite(spark):
    root = tempfile.mkdtemp(prefix="mixweek-sink-")
    table = os.path.join(root, "t")
    spark.createDataFrame([(1, "a")], "week int, name string").write.parquet(table)
    append(spark.createDataFrame([(2, "b")], "w long, n string"), table)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [(1, "a"), (2, "b")]
    parts = os.path.join(root, "p")
    old = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, "b", 3)], "week int, campaign string, v int")
    old.write.partitionBy("week").parquet(parts)
    overwrite_periods(spark.createDataFrame([(2, "a", 9)], "week int, campaign string, v int"), parts, ["week"])
    got = sorted((r.week, r.campaign, r.v) for r in spark.read.parquet(parts).collect())
    assert got == [(1, "a", 1), (2, "a", 9)]
    with pytest.raises(ValueError):
        overwrite_periods(spark.createDataFrame([(None, "a", 1)], "week int, campaign string, v int"), parts, ["week"])


def test_temp_table_is_a_stored_snapshot(spark, lines):
    snap = temp_table(lines, "lines_snapshot")
    assert spark.table("lines_snapshot").count() == 4 and snap.count() == 4


def test_dates_and_labels(spark):
    df = spark.createDataFrame([("1/6/2014", 12345.0, 0.273, 501)], "d string, m double, p double, z int")
    out = date_parts(df.withColumn("day", to_day("d", "M/d/yyyy")), "day").first()
    assert out.day == dt.date(2014, 1, 6) and out.day_quarter_label == "Q1" and out.day_year_text == "2014"
    labels = df.select(label("m", "k"), label("m", "m", 2), label("p", "pct"), label("z", "pad")).first()
    assert tuple(labels) == ("$12.3K", "$0.01M", "27.3%", "00501")


def test_manual_order_and_first_row(spark):
    df = spark.createDataFrame([("Paid Search",), ("Wechat",), ("Display",), ("Radio",)], "c string")
    out = [r.c for r in reports.sort_manual(df, "c", ["Display", "Paid Search", "Wechat"]).collect()]
    assert out == ["Display", "Paid Search", "Wechat", "Radio"]
    series = spark.createDataFrame([("b", dt.date(2014, 1, 13), 2.0), ("b", dt.date(2014, 1, 6), 1.0)],
                                   "brand string, week date, v double")
    assert reports.first_row(series, "week", ["brand"], ["v"]).first().v == 1.0


def test_event_week_modes_and_month_anchors(spark):
    # Saturday 2014-01-11 is the only event day.
    days = spark.createDataFrame([(dt.date(2014, 1, 11), 1)], "day date, sales_event int")
    literal = calendar.event_weeks_of(spark, days, mode="distinct").where(F.col("week") == dt.date(2014, 1, 6))
    assert sorted(r.sales_event for r in literal.collect()) == [0, 1]
    months = spark.createDataFrame([(dt.date(2014, 1, 1), 10.0, 6.0), (dt.date(2014, 2, 1), 20.0, 7.0)],
                                   "month date, cci double, unemployment_rate double")
    week = dt.date(2014, 1, 27)
    pick = {a: sorted(r.cci for r in calendar.monthly_to_weekly_of(spark, months, a)
                      .where(F.col("week") == week).collect()) for a in ("end", "start", "all")}
    assert pick == {"end": [20.0], "start": [10.0], "all": [10.0, 20.0]}
