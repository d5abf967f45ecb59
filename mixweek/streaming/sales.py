"""Keeping the weekly sales table current as order lines keep arriving.

Three ways to run the same rollup (clean lines, one per row id, summed by
brand and week):

* ``load_batches`` - scheduled loads in ascending ``ingested_at`` ranges,
  merging only the weeks a batch touches;
* ``stream_weekly_sales`` - Structured Streaming with stateful row-id
  deduplication and an update-mode aggregation upserted into the table;
* ``stream_closed_weeks`` - a stream that closes each week 28 days after it
  ends and sets later lines aside.

All of them survive a stop at any point: progress lives in checkpoints or
commit markers in the shared checkpoint folder, and replaying a batch
changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixweek.config import checkpoint_root, new_work_dir
from mixweek.functions.dates import week_start
from mixweek.operators import cleaning
from mixweek.sources.files import materialize
from mixweek.sources.tables import conform
from mixweek.streaming.tables import AppendLog, IdLog, VersionedTable, table_stream

WEEKLY_DDL = ("brand STRING, week DATE, sales DECIMAL(28,2), lines BIGINT")
REJECT_DDL = (
    "row_id BIGINT, reason STRING, order_id STRING, brand STRING, order_date DATE, "
    "sales DECIMAL(18,2), ingested_at TIMESTAMP")
LATE_DDL = (
    "row_id BIGINT, brand STRING, week DATE, order_date DATE, sales DECIMAL(18,2), ingested_at TIMESTAMP")
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PENDING_DDL = (
    "brand STRING, week DATE, sales DECIMAL(28,2), lines BIGINT, closes_at TIMESTAMP")


def merge_weekly(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta of (brand, week, sales, lines) into the weekly table."""
    zero = F.lit(0).cast("decimal(28,2)")
    joined = current.alias("c").join(delta.alias("d"), ["brand", "week"], "full")
    return joined.select(
        "brand", "week",
        (F.coalesce(F.col("c.sales"), zero) + F.coalesce(F.col("d.sales"), zero)).cast("decimal(28,2)").alias("sales"),
        (F.coalesce(F.col("c.lines"), F.lit(0)) + F.coalesce(F.col("d.lines"), F.lit(0))).cast("bigint").alias("lines"))


def valid_lines(batch: DataFrame) -> DataFrame:
    """Valid lines of a batch, one per row id."""
    return batch.where(cleaning.is_valid_line()).dropDuplicates(["row_id"])


class WeeklySalesLoader:
    """Merges batches of raw order lines into a stored weekly sales table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.weekly = VersionedTable(spark, f"{root}/sales_weekly", StructType.fromDDL(WEEKLY_DDL))
        self.seen = IdLog(spark, f"{root}/seen_row_ids")
        self.rejects = AppendLog(spark, f"{root}/order_lines_rejects", StructType.fromDDL(REJECT_DDL))

    def apply(self, batch: DataFrame, batch_id: int, meta: dict | None = None) -> bool:
        """Apply one batch; returns False when it was applied before."""
        last = self.weekly.last_batch()
        if batch_id <= last:
            return False
        batch = batch.persist()
        try:
            # The last load time of one batch is the first of the next, whose lines may come again.
            known = self.rejects.read(last).select("row_id")
            self.rejects.write(cleaning.rejected_lines(batch).join(known, "row_id", "left_anti"), batch_id)
            valid = valid_lines(batch)
            # Ids that came before are stored again: finding the others would read the log that this writes.
            self.seen.write(valid, batch_id)
            fresh = valid.join(self.seen.read(last), "row_id", "left_anti")
            delta = fresh.groupBy("brand", week_start("order_date").alias("week")).agg(
                F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
            self.weekly.commit(merge_weekly(self.weekly.read(), delta), batch_id, meta)
        finally:
            batch.unpersist()
        return True


def batch_bounds(raw: DataFrame, batches: int) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """Split the load-time range into equal, ascending ranges; both ends belong to a range."""
    row = raw.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    edges = [row["lo"] + (row["hi"] - row["lo"]) * i / batches for i in range(batches)] + [row["hi"]]
    return list(zip(edges[:-1], edges[1:]))


def load_batches(spark: SparkSession, base: str, root: str, batches: int = 4,
                 stop_after: int | None = None) -> DataFrame:
    """Load the order lines that ``root`` doesn't have yet, in ``batches`` ascending load-time ranges.

    The stored table records the last load time that it covers, and a later
    call goes on from there, so only lines loaded since then are read. Lines at
    that very time are read again and recognised by their row id.
    ``stop_after`` ends a call after so many batches. Returns the stored weekly table.
    """
    raw = conform(spark.read.parquet(f"{base.rstrip('/')}/order_lines.parquet"), "order_lines")
    loader = WeeklySalesLoader(spark, root)
    state = loader.weekly.state()
    if state["meta"].get("loaded_through"):
        raw = raw.where(F.col("ingested_at") >= F.lit(_parse(state["meta"]["loaded_through"])))
    for number, (lo, hi) in enumerate(batch_bounds(raw, batches)[:stop_after], state["batch"] + 1):
        part = raw.where(F.col("ingested_at").between(F.lit(lo), F.lit(hi)))
        loader.apply(part, number, {"loaded_through": hi.isoformat()})
    return loader.weekly.read()


def sales_weekly_incremental(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Keep the weekly sales table current by merging ingestion batches.

    Give the same ``run_dir`` again to add what has been loaded since.
    """
    return load_batches(spark, base, run_dir or new_work_dir(spark, "sales_weekly_incremental"))


# ---------------------------------------------------------------- Structured Streaming

def stream_weekly_sales(spark: SparkSession, source_dir: str, root: str,
                        max_files: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Run the weekly sales stream over everything available, then stop.

    Deduplication by row id and the weekly sums are Structured Streaming
    state (kept across restarts in the checkpoint); each micro-batch emits
    the weeks it changed, which are upserted into the stored table. Invalid
    lines stream into a quarantine table through the exactly-once file sink.
    """
    lines = table_stream(spark, source_dir, "order_lines", max_files)
    rejects = lines.where(~cleaning.is_valid_line()).select(
        "row_id", cleaning.reject_reason().alias("reason"), "order_id", "brand", "order_date",
        "sales", "ingested_at")
    q_rejects = (rejects.writeStream.format("parquet")
                 .option("checkpointLocation", f"{root}/_checkpoints/rejects")
                 .trigger(availableNow=True).start(f"{root}/order_lines_rejects"))
    weekly = (lines.where(cleaning.is_valid_line()).dropDuplicates(["row_id"])
              .groupBy("brand", week_start("order_date").alias("week"))
              .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")))
    table = VersionedTable(spark, f"{root}/sales_weekly", StructType.fromDDL(WEEKLY_DDL))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        changed = changed.persist()  # used twice below; without this the state is read and written twice
        keys = changed.select("brand", "week")
        kept = table.read().join(keys, ["brand", "week"], "left_anti")
        table.commit(kept.unionByName(changed.select("brand", "week", F.col("sales").cast("decimal(28,2)"),
                                                     "lines")), batch_id)
        changed.unpersist()

    # A stateful query keeps these settings in its checkpoint from its first start on. State
    # partitions are sized to the cluster's cores rather than to the session's batch shuffles, and
    # the row ids, which grow with all lines ever seen, are kept on disk instead of in memory.
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
                "spark.sql.streaming.stateStore.providerClass": DISK_STATE_STORE}
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        q_weekly = (weekly.writeStream.outputMode("update").foreachBatch(upsert)
                    .option("checkpointLocation", f"{root}/_checkpoints/weekly")
                    .trigger(availableNow=True).start())
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    q_weekly.awaitTermination()
    q_rejects.awaitTermination()
    return table.read()


def sales_stream_weekly(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Weekly sales per brand maintained by a stream over the order lines.

    Give the same ``run_dir`` again to go on from where an earlier run ended.
    """
    return stream_weekly_sales(spark, base, run_dir or new_work_dir(spark, "sales_stream_weekly"))


CLOSE_AFTER_DAYS = 35


def stream_closed_weeks(spark: SparkSession, source_dir: str, root: str,
                        max_files: int | None = None, input_complete: bool = True) -> DataFrame:
    """Weekly sales from on-time lines; weeks are emitted once they close.

    A line is on time when it loads before its week's Monday + 35 days
    (28 days after the week ends); later lines go to a side table and never
    change a week. Classification is per line, so results do not depend on
    how lines fall into micro-batches. A week is emitted once the largest
    load time seen passes its close; ``input_complete`` emits the remaining
    open weeks when the source is exhausted.
    """
    lines = table_stream(spark, source_dir, "order_lines", max_files)
    closed = AppendLog(spark, f"{root}/sales_weekly_closed", StructType.fromDDL(WEEKLY_DDL))
    late = AppendLog(spark, f"{root}/late_lines", StructType.fromDDL(LATE_DDL))
    seen = IdLog(spark, f"{root}/seen_row_ids")
    pending = VersionedTable(spark, f"{root}/pending_weeks", StructType.fromDDL(PENDING_DDL))

    def with_week(df: DataFrame) -> DataFrame:
        week = week_start("order_date")
        # Midnight UTC of Monday + 35 days, independent of the session time zone.
        closes = F.timestamp_seconds((F.unix_date(week) + CLOSE_AFTER_DAYS).cast("bigint") * 86400)
        return valid_lines(df).withColumn("week", week).withColumn("closes_at", closes)

    def close_weeks(batch_id: int, table: DataFrame, horizon) -> None:
        due = table.where(F.col("closes_at") <= F.lit(horizon)) if horizon is not None else table
        closed.write(due.select(*StructType.fromDDL(WEEKLY_DDL).fieldNames()), batch_id)
        rest = table.where(F.col("closes_at") > F.lit(horizon)) if horizon is not None else table.limit(0)
        return rest

    def process(batch: DataFrame, batch_id: int) -> None:
        last = pending.last_batch()
        if batch_id <= last:
            return
        batch = batch.persist()
        try:
            rows = with_week(batch)
            on_time = F.col("ingested_at") < F.col("closes_at")
            late.write(rows.where(~on_time).join(late.read(last).select("row_id"), "row_id", "left_anti"), batch_id)
            seen.write(rows.where(on_time), batch_id)
            fresh = rows.where(on_time).join(seen.read(last), "row_id", "left_anti")
            delta = fresh.groupBy("brand", "week", "closes_at").agg(
                F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
            state = merge_pending(pending.read(), delta)
            horizon_prev = pending.state()["meta"].get("horizon")
            top = batch.agg(F.max("ingested_at")).first()[0]
            horizon = max([h for h in [top, _parse(horizon_prev)] if h is not None], default=None)
            rest = close_weeks(batch_id, state, horizon)
            pending.commit(rest, batch_id, {"horizon": horizon.isoformat() if horizon else None})
        finally:
            batch.unpersist()

    query = (lines.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/_checkpoints/closed_weeks")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = closed.read(pending.last_batch())
    if input_complete:
        # The source is exhausted: no line can still reach an open week.
        path = f"{root}/sales_weekly_closed_at_end"
        materialize(pending.read().select(*StructType.fromDDL(WEEKLY_DDL).fieldNames()), path)
        emitted = emitted.unionByName(spark.read.schema(StructType.fromDDL(WEEKLY_DDL)).parquet(path))
    # Files out of load order bring on-time lines for weeks already closed; these add to their week.
    return emitted.groupBy("brand", "week").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"), F.sum("lines").alias("lines"))


def _parse(value):
    return _dt.datetime.fromisoformat(value) if value else None


def merge_pending(current: DataFrame, delta: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,2)")
    joined = current.alias("c").join(delta.alias("d"), ["brand", "week", "closes_at"], "full")
    return joined.select(
        "brand", "week",
        (F.coalesce(F.col("c.sales"), zero) + F.coalesce(F.col("d.sales"), zero)).cast("decimal(28,2)").alias("sales"),
        (F.coalesce(F.col("c.lines"), F.lit(0)) + F.coalesce(F.col("d.lines"), F.lit(0))).cast("bigint").alias("lines"),
        "closes_at")


def late_lines_stream_weekly(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Weekly on-time sales per brand from the order stream; late lines set aside.

    Give the same ``run_dir`` again to go on from where an earlier run ended.
    """
    return stream_closed_weeks(spark, base, run_dir or new_work_dir(spark, "late_lines_stream_weekly"))


__all__ = ["load_batches", "sales_weekly_incremental", "stream_weekly_sales", "sales_stream_weekly",
           "stream_closed_weeks", "late_lines_stream_weekly", "checkpoint_root"]
