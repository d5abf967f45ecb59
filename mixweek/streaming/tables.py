"""Versioned Parquet tables for incremental and streaming sinks.

Each commit writes a complete new version into its own folder and then a
small new marker naming it; the marker write is the commit point. A reader
follows the latest whole marker, so it sees either the old or the new
version, never a half-written one: a marker that a stop left empty or cut
short doesn't count. The marker also records the last batch applied:
a batch replayed after a restart (Structured Streaming re-runs the batch
that was in flight, with the same id) is recognised and skipped, which
makes the sink exactly-once.

Old versions are left in place; a retention job may remove versions older
than the one the marker names.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mixweek.sources.files import exists, list_names, matches, materialize, read_text, write_text
from mixweek.sources.tables import schema_of


def table_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A raw table read as a stream.

    The table is ``<table>.parquet``, one file or a folder of part files, or
    several of either named ``<table>*.parquet``, each a later load.
    """
    pattern = f"{source_dir.rstrip('/')}/{table}*.parquet"
    if not matches(spark, pattern):
        raise FileNotFoundError(f"no table fits {pattern}")
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


class VersionedTable:
    """A table at ``root`` whose versions are committed through a marker file."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def markers(self) -> str:
        return f"{self.root}/_commits"

    def state(self) -> dict:
        for name in sorted(list_names(self.spark, self.markers), reverse=True):
            try:
                found = json.loads(read_text(self.spark, f"{self.markers}/{name}") or "")
            except ValueError:
                continue
            if name == f"{found.get('version')}.json":
                return found
        return {"version": None, "batch": -1, "meta": {}}

    def last_batch(self) -> int:
        return int(self.state()["batch"])

    def read(self) -> DataFrame:
        st = self.state()
        if st["version"] is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{st['version']}")

    def commit(self, df: DataFrame, batch: int, meta: dict | None = None) -> None:
        """Write ``df`` as the version for ``batch`` and add the marker that names it."""
        version = f"v{batch:012d}"
        materialize(df.select(*[f.name for f in self.schema.fields]), f"{self.root}/{version}")
        write_text(self.spark, f"{self.markers}/{version}.json",
                   json.dumps({"version": version, "batch": batch, "meta": meta or {}}))


class AppendLog:
    """Append-only rows kept as one folder per batch; only committed batches are read."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch: int) -> None:
        # Rewriting a batch folder after a restart replaces it whole.
        materialize(df.select(*[f.name for f in self.schema.fields]), f"{self.root}/batch={batch}")

    def read(self, up_to: int) -> DataFrame:
        from pyspark.sql import functions as F

        if up_to < 0 or not exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        from pyspark.sql.types import LongType, StructField
        full = StructType(list(self.schema.fields) + [StructField("batch", LongType())])
        df = self.spark.read.schema(full).parquet(self.root)
        return df.where(F.col("batch") <= up_to).select(*[f.name for f in self.schema.fields])


class IdLog(AppendLog):
    """Row ids of every batch, stored in buckets of the id.

    A join by id reads the buckets as they lie, so that finding a batch's new
    rows moves only the batch, however many ids are stored. The number of
    buckets is noted when the log is made; a log without that note was
    written without buckets and stays so.
    """

    def __init__(self, spark: SparkSession, root: str, column: str = "row_id", buckets: int | None = None):
        super().__init__(spark, root, StructType.fromDDL(f"{column} BIGINT"))
        self.column = column
        note = f"{self.root}/_buckets"
        if not exists(spark, self.root):
            # As many as a shuffle has partitions, so that both sides of the join fit each other.
            write_text(spark, note, str(buckets or spark.conf.get("spark.sql.shuffle.partitions")))
        self.buckets = int(read_text(spark, note) or 0)
        self.table = f"id_log_{hashlib.md5(self.root.encode()).hexdigest()}"

    def _attach(self) -> None:
        """Tell the session's catalog of the stored files, which it may not know after a restart."""
        if not self.spark.catalog.tableExists(self.table):
            self.spark.sql(
                f"CREATE TABLE {self.table} ({self.column} BIGINT, batch BIGINT) USING parquet PARTITIONED BY (batch) "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.buckets} BUCKETS "
                "LOCATION :root", {"root": self.root})
            self.spark.catalog.recoverPartitions(self.table)
        self.spark.catalog.refreshTable(self.table)

    def write(self, df: DataFrame, batch: int) -> None:
        if not self.buckets:
            return super().write(df, batch)
        self._attach()
        # Dealt to the buckets' tasks first; otherwise each task would write a file to every bucket.
        rows = df.select(self.column).repartition(self.buckets, self.column)
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (batch = {int(batch)}) "
                            f"SELECT {self.column} FROM {{rows}}", rows=rows)

    def read(self, up_to: int) -> DataFrame:
        if not self.buckets:
            return super().read(up_to)
        self._attach()
        return self.spark.table(self.table).where(f"batch <= {int(up_to)}").select(self.column)
