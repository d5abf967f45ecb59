"""File sources and sinks: CSV exports, Parquet work tables, completion markers.

Work tables are written with Spark's file committer, which publishes task
output only at job commit and writes ``_SUCCESS`` last. A table counts as
complete only when its marker exists, so a reader never sees a half-written
stage and a restarted job can skip stages that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Read a UTF-8 CSV export with a header; quoted fields may hold commas.

    Pass a declared schema for production reads; ``infer=True`` samples the
    file for types, which costs an extra pass and is meant for exploration.
    """
    reader = spark.read.option("header", True).option("multiLine", False) \
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header and no row index."""
    df.write.mode(mode).option("header", True).csv(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if there is no such folder."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def matches(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder fits a path pattern."""
    fs, hpath = _fs_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully committed."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Store a result as Parquet; readers wait for its commit marker."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (progress records, stage notes)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def normalize_names(df: DataFrame) -> DataFrame:
    """Safe snake_case headers: ``"Sales Event "`` becomes ``sales_event``.

    Raises ``ValueError`` when two headers normalise to the same name.
    """
    import re
    names = [re.sub(r"[^0-9a-z]+", "_", c.strip().lower()).strip("_") for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {original!r} both become {name!r}")
        seen[name] = original
    return df.toDF(*names)


def clean_export(df: DataFrame, required: list[str]) -> DataFrame:
    """Tidy a sheet export: trimmed headers and text, no unnamed empty columns, no filler rows.

    Unnamed columns (blank or ``_c<n>`` headers) are dropped when entirely
    empty; rows missing any ``required`` column are dropped as filler.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType
    df = df.toDF(*[c.strip() for c in df.columns])
    unnamed = [c for c in df.columns if c == "" or (c.startswith("_c") and c[2:].isdigit())]
    if unnamed:
        filled = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(unnamed)]).first()
        df = df.drop(*[c for i, c in enumerate(unnamed) if filled[f"n{i}"] == 0])
    text = {c: F.trim(F.col(f"`{c}`")) for c in df.columns if isinstance(df.schema[c].dataType, StringType)}
    df = df.withColumns(text)
    return df.dropna(subset=required)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a stored Parquet table by column position.

    The stored table's column names are applied in order, as an
    ``INSERT INTO ... SELECT`` does; the column counts must match.
    """
    spark = df.sparkSession
    target = spark.read.parquet(path)
    if len(target.columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns given, table has {len(target.columns)}")
    renamed = df.toDF(*target.columns)
    renamed.select(*[renamed[f.name].cast(f.dataType) for f in target.schema.fields]) \
        .write.mode("append").parquet(path)


def overwrite_periods(new: DataFrame, path: str, on: list[str]) -> None:
    """Replace the stored rows of every period in ``new`` (all its detail rows).

    The table at ``path`` is partitioned by ``on``; dynamic partition
    overwrite rewrites only the partitions present in ``new``, leaving
    other periods untouched. Null periods are rejected, since they can
    never be matched for replacement.
    """
    nulls = new.where(" OR ".join(f"`{c}` IS NULL" for c in on)).limit(1).count()
    if nulls:
        raise ValueError(f"rows with a null {on} cannot replace a period")
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*on).parquet(path))


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """Keep a snapshot of ``df`` for the session under ``name``.

    The snapshot is written to the shared checkpoint folder (not kept on
    executors only), so it survives the loss of an executor.
    """
    from mixweek.config import cut_lineage
    snap = cut_lineage(df, name)
    snap.createOrReplaceTempView(name)
    return snap
