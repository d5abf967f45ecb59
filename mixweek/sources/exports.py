"""CSV exports of sheets and ad servers: typed loading, and schemas proposed from the text.

Such exports pad header names, write money as ``" $1,234.50 "`` and days as
``M/d/yyyy``, and end with an unnamed column and blank rows. An export is a
file or a folder of files with the same columns. Times are UTC.

Loading never loses a line silently: one that doesn't fit its declared schema
is set aside with its file and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, NumericType, StringType, StructField, StructType,
                               TimestampType)

from mixweek.sources.files import materialize
from mixweek.sources.tables import MissingColumnError

LINE, FILE, PROBLEM = "_line", "_file", "_problem"

# Numbers with or without thousands separators. A needless leading zero, as in postal codes, makes text of a number.
WHOLE = r"(0|[1-9][0-9]*|[1-9][0-9]{0,2}(,[0-9]{3})+)"
# What the text of each type looks like, in the order in which types are proposed.
TEXT_OF_TYPE = {
    "date": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
    "decimal(18,2)": rf"(-?\$|\$-){WHOLE}(\.[0-9]{{1,2}})?",
    "bigint": rf"-?{WHOLE}",
    "double": rf"-?{WHOLE}(\.[0-9]+)?",
}


def is_filled(text: Column) -> Column:
    """True for text with more than white space."""
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def to_type(text: Column, kind: DataType) -> Column:
    """Read an export's text as a type; null if it can't be read. Text stays as it is, unless it is blank."""
    if isinstance(kind, StringType):
        return F.when(is_filled(text), text)
    text = F.trim(text)
    if isinstance(kind, DateType):
        return F.try_to_date(text, "M/d/yyyy")
    if isinstance(kind, TimestampType):
        return F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.regexp_replace(text, r"[$,\s]", "").try_cast(kind)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """An export's named columns as text, with each row's file, and its line if that has too few or too many fields.

    Blank rows are left out.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    names = reader.csv(path).columns
    schema = StructType([StructField(n, StringType()) for n in [*names, LINE]])
    rows = reader.schema(schema).option("columnNameOfCorruptRecord", LINE).csv(path)
    # Spark numbers columns without a name.
    named = {n: n.strip() for k, n in enumerate(names) if n.strip() and n != f"_c{k}"}
    filled = F.col(LINE).isNotNull()
    for n in names:
        filled = filled | is_filled(rows[f"`{n}`"])
    return rows.where(filled).select(*[rows[f"`{n}`"].alias(name) for n, name in named.items()],
                                     LINE, F.col("_metadata.file_path").alias(FILE))


def typed_rows(rows: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns of an export's text, and in ``_problem`` why a row can't be read (null: it can).

    Columns are found by name, whatever their order, case and outer spaces.
    Raises ``MissingColumnError`` if a declared column isn't there.
    """
    present = {c.lower(): c for c in rows.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing declared columns {missing}")
    problem, columns = F.when(F.col(LINE).isNotNull(), F.lit("wrong number of fields")), []
    for field in schema.fields:
        text = rows[f"`{present[field.name.lower()]}`"]
        value = to_type(text, field.dataType)
        columns.append(value.alias(field.name))
        if not isinstance(field.dataType, StringType):
            problem = F.coalesce(problem, F.when(value.isNull() & is_filled(text), F.concat(
                F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text)))
    everything = F.to_csv(F.struct(*[f"`{c}`" for c in rows.columns if c not in (LINE, FILE)]))
    # Only rows that can't be read are written as a line again.
    line = F.when(problem.isNotNull(), F.coalesce(LINE, everything))
    return rows.select(*columns, problem.alias(PROBLEM), line.alias(LINE), FILE)


def load_export(spark: SparkSession, path: str, schema: StructType, table: str) -> tuple[DataFrame, DataFrame]:
    """Store an export as a typed table; return its rows, and the lines that can't be read.

    The export is read once. Lines set aside are a partition of the stored
    table, with their file and the reason.
    """
    rows = typed_rows(read_text(spark, path), schema)
    aside = F.col(PROBLEM).isNotNull()
    materialize(rows.withColumn("set_aside", aside), table, ["set_aside"])
    notes = [StructField(n, StringType()) for n in (PROBLEM, LINE, FILE)]
    stored = spark.read.schema(StructType([*schema.fields, *notes, StructField("set_aside", BooleanType())])).parquet(table)
    return stored.where(~F.col("set_aside")).select(*schema.names), stored.where("set_aside").select(
        F.col(FILE).alias("file"), F.col(PROBLEM).alias("reason"), F.col(LINE).alias("line"))


def control_totals(df: DataFrame) -> DataFrame:
    """Per column: rows, filled values, their total, and the first and last day (UTC), in one pass.

    The total adds up numbers, or the lengths of texts.
    """
    utc = lambda c: F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
    sums, entries = [F.count(F.lit(1)).alias("rows")], []
    for k, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        total = first = last = F.lit(None)
        if isinstance(field.dataType, (DateType, TimestampType)):
            day = utc(c) if isinstance(field.dataType, TimestampType) else c
            first, last = F.min(day), F.max(day)
        else:
            total = F.sum(c if isinstance(field.dataType, NumericType) else F.char_length(c))
        sums += [F.count(c).alias(f"n{k}"), total.cast("double").alias(f"t{k}"),
                 first.cast("date").alias(f"a{k}"), last.cast("date").alias(f"z{k}")]
        entries.append(F.struct(F.lit(field.name).alias("column_name"), "rows", F.col(f"n{k}").alias("filled"),
                                F.col(f"t{k}").alias("total"), F.col(f"a{k}").alias("first_day"),
                                F.col(f"z{k}").alias("last_day")))
    return df.agg(*sums).select(F.inline(F.array(*entries)))


def propose_types(rows: DataFrame) -> DataFrame:
    """Per column of an export's text, the first type of ``TEXT_OF_TYPE`` that all its values fit, else string.

    Each column is summed up by one count per type. Counts of parts of an
    export add up, so neither the order of rows nor the files matter.
    """
    names = [c for c in rows.columns if c not in (LINE, FILE)]
    text = F.trim("text")
    fits = {kind: text.rlike(f"^{pattern}$") & to_type(text, StructType.fromDDL(f"c {kind}")[0].dataType).isNotNull()
            for kind, pattern in TEXT_OF_TYPE.items()}
    values = rows.select(F.array(*[F.col(f"`{c}`") for c in names]).alias("texts"))
    # A row without values names every column, also of an export without rows.
    nothing = rows.sparkSession.range(1).select(F.array_repeat(F.lit(None).cast("string"), len(names)).alias("texts"))
    values = values.union(nothing).select(F.posexplode("texts").alias("place", "text"))
    filled = is_filled(F.col("text"))
    counts = values.groupBy("place").agg(
        F.count_if(filled).alias("filled"), *[F.count_if(filled & fit).alias(kind) for kind, fit in fits.items()])
    kind = F.when(F.col("filled") == 0, "string")
    for name in TEXT_OF_TYPE:
        kind = kind.when(F.col(f"`{name}`") == F.col("filled"), name)
    return counts.select("place", F.array(*map(F.lit, names))[F.col("place")].alias("column_name"),
                         kind.otherwise("string").alias("type"), "filled")
