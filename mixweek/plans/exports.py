"""Taking in a folder of CSV exports, one ``<table>.csv`` for each source table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import cut_lineage, new_work_dir
from mixweek.sources import SCHEMAS, exports, files, schema_of


def csv_exports_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every source's export as a typed table and return control totals per column.

    Tables are written below a new work folder. Lines that don't fit the
    declared schema are set aside in them, with their file and the reason.
    """
    out = new_work_dir(spark, "csv_exports_load")
    totals = []
    for table in SCHEMAS:
        loaded, _ = exports.load_export(spark, f"{base}/{table}.csv", schema_of(table), f"{out}/{table}")
        totals.append(exports.control_totals(loaded).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, totals)


def export_schema_proposal(spark: SparkSession, base: str) -> DataFrame:
    """Propose a schema for every CSV export in a folder from its text.

    Each schema is also written as ``<table>.ddl`` below a new work folder,
    in the form that ``StructType.fromDDL`` and so a typed load can read.
    """
    out = new_work_dir(spark, "export_schema_proposal")
    tables = sorted(n.removesuffix(".csv") for n in files.list_names(spark, base) if n.endswith(".csv"))
    found = cut_lineage(reduce(DataFrame.unionByName, [
        exports.propose_types(exports.read_text(spark, f"{base}/{t}.csv")).select(
            F.lit(t).alias("table_name"), "*") for t in tables]), "types")
    columns: dict[str, list[str]] = {}
    for row in found.orderBy("table_name", "place").collect():
        columns.setdefault(row.table_name, []).append(f"`{row.column_name}` {row.type}")
    for table, fields in columns.items():
        files.write_text(spark, f"{out}/{table}.ddl", ", ".join(fields))
    return found.drop("place")
