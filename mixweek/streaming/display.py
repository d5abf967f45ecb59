"""Applying display deliveries as they arrive.

Each arriving delivery replaces, for its brand, every week it contains. A
delivery may be split across micro-batches, so the stored row of a week
keeps the delivery it came from and its receipt time: rows of the same
delivery add up, a later delivery replaces, an earlier one is ignored.
The result after all deliveries equals the batch rollup of
``plans.feeds.display_refresh`` whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixweek.config import new_work_dir
from mixweek.plans.feeds import DISPLAY_COLUMNS, display_rollup_by_delivery
from mixweek.sources.tables import conform
from mixweek.streaming.tables import VersionedTable, table_stream

STORED_DDL = (
    "brand STRING, week DATE, display_impressions BIGINT, always_on_impressions BIGINT, "
    "website_impressions BIGINT, branding_impressions BIGINT, holiday_impressions BIGINT, "
    "delivery_id BIGINT, received_at TIMESTAMP")
MEASURES = ["display_impressions", "always_on_impressions", "website_impressions",
            "branding_impressions", "holiday_impressions"]


def merge_deliveries(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Combine stored weeks with per-delivery rollups of newly arrived rows."""
    both = stored.unionByName(arriving.select(*StructType.fromDDL(STORED_DDL).fieldNames()))
    per = both.groupBy("brand", "week", "delivery_id", "received_at").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    order = F.struct("received_at", "delivery_id")
    latest = per.groupBy("brand", "week").agg(F.max(order).alias("_pick"))
    return per.join(latest, ["brand", "week"]).where(order == F.col("_pick")) \
        .select(*StructType.fromDDL(STORED_DDL).fieldNames())


def stream_display(spark: SparkSession, source_dir: str, root: str,
                   max_files: int | None = None) -> DataFrame:
    """Upsert display deliveries from a stream of delivery files into the weekly table."""
    rows = table_stream(spark, source_dir, "display_delivery", max_files)
    table = VersionedTable(spark, f"{root}/display_weekly", StructType.fromDDL(STORED_DDL))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        arriving = display_rollup_by_delivery(conform(batch, "display_delivery"))
        table.commit(merge_deliveries(table.read(), arriving), batch_id)

    query = (rows.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/_checkpoints/display")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read().select(*DISPLAY_COLUMNS)


def display_delivery_stream(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """The weekly display table maintained from display deliveries read as a stream.

    Give the same ``run_dir`` again to go on from where an earlier run ended.
    """
    return stream_display(spark, base, run_dir or new_work_dir(spark, "display_delivery_stream"))
