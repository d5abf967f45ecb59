"""Media transform jobs: lagged, carried-over and saturated activity per brand.

Weekly activity series are built on a gap-free spine (every Monday of the
span for every brand and channel), so a window ``lag`` of n rows is
exactly n weeks and a week without activity is an explicit 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import CHANNEL_ALPHA, new_work_dir
from mixweek.functions.dates import in_span
from mixweek.operators import media, reshape
from mixweek.plans import stack
from mixweek.sources import load, materialize

# Per media column of the stack: (lag in weeks, retention, saturation power).
MODEL_TRANSFORMS = {
    "national_tv_grp": (1, 0.5, 0.6),
    "magazine_grp": (0, 0.3, 1.0),
    "paid_search": (0, 0.0, 1.0),
    "display_impressions": (0, 0.3, 0.85),
    "facebook_impressions": (0, 0.3, 0.85),
    "wechat": (0, 0.3, 0.85),
}
MEDIA_VARIABLES = list(MODEL_TRANSFORMS)
RETENTION_GRID = [round(0.1 * i, 1) for i in range(10)]


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """A literal map lookup: ``mapping[key]``, ``default`` when unlisted."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    value = F.create_map(*pairs)[key]
    return value if default is None else F.coalesce(value, F.lit(default))


def weekly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Activity per brand, channel and week of the span; 0 where nothing ran."""
    spend = load(spark, base, "media_spend")
    sums = (spend.where(in_span("period"))
            .groupBy("brand", "channel", F.col("period").alias("week"))
            .agg(F.sum("activity").alias("activity")))
    grid = reshape.spine(spend, ["brand", "channel"])
    out = grid.join(sums, ["brand", "channel", "week"], "left")
    return out.select("brand", "channel", "week",
                      F.coalesce("activity", F.lit(0.0)).alias("activity"))


def media_lag(spark: SparkSession, base: str) -> DataFrame:
    """Channel activity delayed by one and two weeks, per brand and channel."""
    return media.lag_media(weekly_activity(spark, base), "week", "activity", [1, 2],
                           ["brand", "channel"])


def media_decay(spark: SparkSession, base: str, retention: float = 0.5) -> DataFrame:
    """Geometric carry-over (adstock) of weekly channel activity."""
    return media.adstock(weekly_activity(spark, base), "week", "activity", retention,
                         ["brand", "channel"]).select("brand", "channel", "week", "activity", "adstock")


def media_saturation(spark: SparkSession, base: str) -> DataFrame:
    """Weekly channel activity raised to the channel's saturation power."""
    act = weekly_activity(spark, base)
    alpha = lookup(CHANNEL_ALPHA, F.col("channel"), 1.0)
    return act.withColumn("saturated", media.saturate(F.col("activity"), alpha))


def stack_media_long(st: DataFrame) -> DataFrame:
    """The stack's six media columns as (brand, week, variable, raw) rows."""
    return st.select("brand", "week", *[F.col(v).cast("double").alias(v) for v in MEDIA_VARIABLES]) \
        .unpivot(["brand", "week"], MEDIA_VARIABLES, "variable", "raw")


def model_variables(st: DataFrame, transforms: dict = MODEL_TRANSFORMS) -> DataFrame:
    """Lag, adstock and saturation of each media column, per brand (long form)."""
    long = stack_media_long(st)
    var = F.col("variable")
    lag = lookup({k: v[0] for k, v in transforms.items()}, var)
    retention = lookup({k: float(v[1]) for k, v in transforms.items()}, var)
    alpha = lookup({k: float(v[2]) for k, v in transforms.items()}, var)
    out = media.transform_series(long, ["brand", "variable"], "week", "raw", lag, retention, alpha)
    return out.select("brand", "week", "variable", "raw", "value")


def media_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the model's media variables (wide, one column per variable) and return them long."""
    out = new_work_dir(spark, "media_model_table")
    materialize(model_variables(stack.weekly_stack(spark, base)), f"{out}/media_variables_long")
    long = spark.read.parquet(f"{out}/media_variables_long")
    wide = long.groupBy("brand", "week").pivot("variable", MEDIA_VARIABLES).agg(F.first("value"))
    materialize(wide, f"{out}/media_model_table")
    return long


def transform_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Per brand and media variable, the retention whose adstock tracks sales best."""
    st = stack.weekly_stack(spark, base)
    long = st.select("brand", "week", F.col("sales").cast("double").alias("sales"),
                     *[F.col(v).cast("double").alias(v) for v in MEDIA_VARIABLES]) \
        .unpivot(["brand", "week", "sales"], MEDIA_VARIABLES, "variable", "x")
    return media.best_retention(long, ["brand", "variable"], "week", "x", "sales", RETENTION_GRID)
