"""Readers and writers: declared schemas, CSV round trips."""

from __future__ import annotations

import os
import tempfile

import pytest

from mixweek.sources import MissingColumnError, conform, read_csv, write_csv


def test_conform_matches_padded_headers_and_fails_on_missing(spark):
    df = spark.createDataFrame([("2014-01-06", "x", 1)], "` Day ` string, other string, SALES_EVENT int")
    out = conform(df.withColumnRenamed(" Day ", "day"), "event_days")
    assert out.columns == ["day", "sales_event"]
    with pytest.raises(MissingColumnError):
        conform(df.drop("SALES_EVENT"), "event_days")


def test_csv_round_trip_keeps_commas_and_leading_zeros(spark):
    # Made-up market rows; one name holds a comma.
    df = spark.createDataFrame([(501, "New York, NY", 7000000, "02134"), (502, "Plain", None, "00501")],
                               "dma_code long, dma_name string, total_hh long, postal string")
    path = os.path.join(tempfile.mkdtemp(prefix="mixweek-csv-"), "markets")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    inferred = read_csv(spark, path, infer=True)
    assert inferred.count() == 2


def test_command_line_lists_every_job():
    from mixweek.__main__ import jobs
    names = set(jobs())
    for expected in ["order_lines_clean", "weekly_stack_build", "model_fit_decompose", "channel_report",
                     "budget_plan", "sales_stream_weekly", "full_refresh", "response_curve_grid"]:
        assert expected in names
    assert "clean_order_lines" in names or "weekly_sales" in names
