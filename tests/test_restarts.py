"""Incremental, streaming and end-to-end jobs survive stops and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from mixweek.plans import feeds_sql, refresh, sales_sql
from mixweek.streaming import display as display_stream
from mixweek.streaming import sales as sales_stream
from mixweek.streaming import sales_sql as stream_sql
from tests import oracle


def split_file(src: str, dest_dir: str, name: str, order_by: str, parts: int) -> None:
    """Copy a table as several files in arrival order, one later load per file."""
    table = pq.read_table(src).sort_by(order_by)
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(dest_dir, f"{name}_{i:03d}.parquet"))


def test_batches_resume_after_a_stop(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="mixweek-batches-")
    sales_stream.load_batches(spark, odd_dir, root, batches=5, stop_after=2)
    out = sales_stream.load_batches(spark, odd_dir, root, batches=5)
    con = oracle.duck(odd_dir)
    oracle.assert_same(out, con, sales_sql.WEEKLY_SALES_SQL, ["brand", "week"])
    loader = sales_stream.WeeklySalesLoader(spark, root)
    assert loader.apply(spark.read.parquet(f"{odd_dir}/order_lines.parquet"), 4) is False


def test_stream_restarts_give_the_batch_result(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="mixweek-src-")
    split_file(f"{odd_dir}/order_lines.parquet", src, "order_lines", "ingested_at", 6)
    root = tempfile.mkdtemp(prefix="mixweek-stream-")
    first = sales_stream.stream_weekly_sales(spark, src, root, max_files=2)
    assert first.count() > 0
    again = sales_stream.stream_weekly_sales(spark, src, root, max_files=1)
    con = oracle.duck(odd_dir)
    oracle.assert_same(again, con, sales_sql.WEEKLY_SALES_SQL, ["brand", "week"])


def test_closed_weeks_do_not_depend_on_batch_sizes(spark, small_dir):
    src = tempfile.mkdtemp(prefix="mixweek-src-")
    split_file(f"{small_dir}/order_lines.parquet", src, "order_lines", "ingested_at", 4)
    one = sales_stream.stream_closed_weeks(spark, src, tempfile.mkdtemp(prefix="mixweek-late-"), max_files=1)
    many = sales_stream.stream_closed_weeks(spark, src, tempfile.mkdtemp(prefix="mixweek-late-"), max_files=4)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_display_stream_with_split_deliveries(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="mixweek-src-")
    split_file(f"{odd_dir}/display_delivery.parquet", src, "display_delivery", "received_at", 5)
    root = tempfile.mkdtemp(prefix="mixweek-display-")
    display_stream.stream_display(spark, src, root, max_files=1)
    out = display_stream.stream_display(spark, src, root, max_files=1)
    oracle.assert_same(out, oracle.duck(odd_dir), feeds_sql.DISPLAY_REFRESH_SQL, ["brand", "week"])


def test_refresh_resumes_with_the_same_tables(spark, small_dir):
    root = tempfile.mkdtemp(prefix="mixweek-refresh-")
    refresh.run_refresh(spark, small_dir, root, stop_after="search_refresh")
    resumed = {r["stage"]: r["rows"] for r in refresh.run_refresh(spark, small_dir, root).collect()}
    fresh = {r["stage"]: r["rows"] for r in
             refresh.run_refresh(spark, small_dir, tempfile.mkdtemp(prefix="mixweek-refresh-")).collect()}
    assert resumed == fresh and list(resumed) == refresh.STAGES


def test_refresh_stops_when_an_input_is_missing(spark, small_dir):
    src = tempfile.mkdtemp(prefix="mixweek-partial-")
    os.symlink(f"{small_dir}/order_lines.parquet", f"{src}/order_lines.parquet")
    with pytest.raises(refresh.MissingInputError):
        refresh.run_refresh(spark, src, tempfile.mkdtemp(prefix="mixweek-refresh-"))


def folder_table(src_dir: str, table: str, parts: int = 3, order_by: str | None = None) -> str:
    """A copy of a table as one folder of part files, as Spark writes tables."""
    dest = tempfile.mkdtemp(prefix="mixweek-folder-")
    os.mkdir(f"{dest}/{table}.parquet")
    rows = pq.read_table(f"{src_dir}/{table}.parquet")
    rows = rows.sort_by(order_by) if order_by else rows
    for i in range(parts):
        start, stop = i * rows.num_rows // parts, (i + 1) * rows.num_rows // parts
        pq.write_table(rows.slice(start, stop - start), f"{dest}/{table}.parquet/part-{i:05d}.parquet")
    return dest


def test_lines_that_arrive_later_are_loaded(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/order_lines.parquet").sort_by("ingested_at")
    src, run_dir = tempfile.mkdtemp(prefix="mixweek-src-"), tempfile.mkdtemp(prefix="mixweek-grow-")
    os.mkdir(f"{src}/order_lines.parquet")
    cuts = [0, rows.num_rows // 2, rows.num_rows * 3 // 4, rows.num_rows]
    for i, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        pq.write_table(rows.slice(start, stop - start), f"{src}/order_lines.parquet/part-{i}.parquet")
        if i == 1:
            sales_stream.load_batches(spark, src, run_dir, stop_after=1)
        else:
            out = sales_stream.sales_weekly_incremental(spark, src, run_dir)
    oracle.assert_same(out, oracle.duck(small_dir), sales_sql.WEEKLY_SALES_SQL, ["brand", "week"])


def test_streams_read_folders_of_part_files(spark, odd_dir):
    con = oracle.duck(odd_dir)
    out = sales_stream.sales_stream_weekly(spark, folder_table(odd_dir, "order_lines"))
    oracle.assert_same(out, con, sales_sql.WEEKLY_SALES_SQL, ["brand", "week"])
    out = display_stream.display_delivery_stream(spark, folder_table(odd_dir, "display_delivery"))
    oracle.assert_same(out, con, feeds_sql.DISPLAY_REFRESH_SQL, ["brand", "week"])
    with pytest.raises(FileNotFoundError):
        sales_stream.sales_stream_weekly(spark, tempfile.mkdtemp(prefix="mixweek-empty-"))


@pytest.mark.parametrize("broken", ["", '{"version": "v0000'])
def test_a_broken_marker_loses_nothing(spark, odd_dir, broken):
    src, root = folder_table(odd_dir, "order_lines", 4), tempfile.mkdtemp(prefix="mixweek-broken-")
    sales_stream.load_batches(spark, src, root, batches=4, stop_after=2)
    # Made up for the test: a stop while the next batch's marker is written.
    with open(f"{root}/sales_weekly/_commits/v000000000002.json", "w", encoding="utf-8") as marker:
        marker.write(broken)
    out = sales_stream.load_batches(spark, src, root, batches=4)
    oracle.assert_same(out, oracle.duck(odd_dir), sales_sql.WEEKLY_SALES_SQL, ["brand", "week"])


def test_closed_weeks_stay_single_when_files_come_out_of_order(spark, small_dir):
    src = folder_table(small_dir, "order_lines", 4, "sku")
    root = tempfile.mkdtemp(prefix="mixweek-late-")
    many = sales_stream.stream_closed_weeks(spark, src, root, max_files=1)
    oracle.assert_same(many, oracle.duck(small_dir), stream_sql.ON_TIME_WEEKLY_SALES_SQL, ["brand", "week"])
    late = spark.read.parquet(f"{root}/late_lines")
    assert late.count() == late.select("row_id").distinct().count() > 0


def test_search_deliveries_are_applied_once_and_by_week(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from mixweek.plans import feeds
    whole = spark.read.parquet(f"{odd_dir}/search_delivery.parquet")
    cut = sorted(r[0] for r in whole.select("received_at").distinct().collect())[-4]
    run, arrived = f"{tmp_path}/run", f"{tmp_path}/arrived"
    whole.where(F.col("received_at") < cut).write.parquet(f"{arrived}/search_delivery.parquet")
    feeds.search_refresh(spark, arrived, run)

    def written() -> dict:
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "run").rglob("*.parquet")}

    before = written()
    late = whole.where(F.col("received_at") >= cut)
    feeds.apply_search_deliveries(late, run)  # a run that stopped before it noted the deliveries
    weeks = {str(r[0]) for r in late.select("date_id").distinct().collect()}
    kept = [p for p in before if not any(f"={w}" in p for w in weeks)]
    assert kept and all(written().get(p) == before[p] for p in kept)
    late.write.mode("append").parquet(f"{arrived}/search_delivery.parquet")
    for _ in range(2):
        out = feeds.search_refresh(spark, arrived, run)
        oracle.assert_same(out, oracle.duck(odd_dir), feeds_sql.SEARCH_REFRESH_SQL, ["brand", "week"])
    after = written()
    feeds.search_refresh(spark, arrived, run)
    assert written() == after


def test_known_ids_stay_in_their_buckets_when_new_lines_are_found(spark, tmp_path):
    from mixweek.streaming.tables import AppendLog, IdLog
    root, size = f"{tmp_path}/ids", "spark.sql.autoBroadcastJoinThreshold"
    log = IdLog(spark, root)
    log.write(spark.range(0, 1000).toDF("row_id"), 0)
    log.write(spark.range(5000, 6000).toDF("row_id"), 1)  # a batch that stopped before it was committed
    log.write(spark.range(1000, 2000).toDF("row_id"), 1)
    spark.sql(f"DROP TABLE {log.table}")  # a new application doesn't know the table
    lines = spark.range(500, 5500).toDF("row_id").dropDuplicates(["row_id"])
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        fresh = lines.join(IdLog(spark, root).read(1), "row_id", "left_anti")
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert sorted(r[0] for r in fresh.collect()) == list(range(2000, 5500))
        assert lines.join(log.read(0), "row_id", "left_anti").count() == 4500
    finally:
        spark.conf.set(size, before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan

    plain = AppendLog(spark, f"{tmp_path}/plain", log.schema)
    plain.write(spark.range(3).toDF("row_id"), 0)
    older = IdLog(spark, f"{tmp_path}/plain")
    older.write(spark.range(3, 5).toDF("row_id"), 1)
    assert older.read(1).count() == 5
