"""The weekly modelling table ("stack"): one row per advertising brand and week.

Sources are rolled up to ``(brand, week)`` first, then joined onto a
gap-free spine of the brand's 208 weeks. Aggregating before joining keeps
every join input at one row per key, so the joins never multiply rows and
a brand holding most order lines still contributes 208 rows here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import new_work_dir
from mixweek.functions.dates import in_span, is_monday, week_start
from mixweek.operators import cleaning, reshape
from mixweek.plans import calendar, feeds, sales
from mixweek.sources import load, materialize

MEDIA_FEEDS = ["offline_ratings", "display_delivery", "search_delivery", "social_delivery",
               "messaging_delivery"]
FEED_DATE = {"offline_ratings": "date", "display_delivery": "date", "search_delivery": "date_id",
             "social_delivery": "period", "messaging_delivery": "period", "competitor_spend": "week"}

STACK_COLUMNS = [
    "brand", "week", "sales", "cci", "sales_event", "black_friday", "july_4th", "comp_media_spend",
    "national_tv_grp", "magazine_grp", "paid_search", "search_always_on_clicks",
    "search_website_clicks", "search_branding_clicks", "display_impressions",
    "display_always_on_impressions", "display_website_impressions", "display_branding_impressions",
    "display_holiday_impressions", "facebook_impressions", "facebook_branding_impressions",
    "facebook_holiday_impressions", "facebook_other_impressions", "wechat",
]

def fill_values() -> dict:
    """Value standing in for a source with no row in a week; cci stays null."""
    return {
        "sales": F.lit(0).cast("decimal(28,2)"),
        "comp_media_spend": F.lit(0).cast("decimal(28,2)"),
        "national_tv_grp": F.lit(0.0), "magazine_grp": F.lit(0.0),
        "paid_search": F.lit(0).cast("bigint"), "search_always_on_clicks": F.lit(0).cast("bigint"),
        "search_website_clicks": F.lit(0).cast("bigint"), "search_branding_clicks": F.lit(0).cast("bigint"),
        "display_impressions": F.lit(0).cast("bigint"),
        "display_always_on_impressions": F.lit(0).cast("bigint"),
        "display_website_impressions": F.lit(0).cast("bigint"),
        "display_branding_impressions": F.lit(0).cast("bigint"),
        "display_holiday_impressions": F.lit(0).cast("bigint"),
        "facebook_impressions": F.lit(0.0), "facebook_branding_impressions": F.lit(0.0),
        "facebook_holiday_impressions": F.lit(0.0), "facebook_other_impressions": F.lit(0.0),
        "wechat": F.lit(0).cast("bigint"),
    }


def advertising_brands(spark: SparkSession, base: str) -> DataFrame:
    """Brands with a row in any media feed."""
    out = None
    for t in MEDIA_FEEDS:
        b = load(spark, base, t).select("brand").distinct()
        out = b if out is None else out.unionByName(b)
    return out.distinct()


def search_columns(weekly: DataFrame) -> DataFrame:
    """The weekly search table under the modelling table's names."""
    return weekly.select(
        "brand", "week", F.col("search_clicks").alias("paid_search"),
        F.col("always_on_clicks").alias("search_always_on_clicks"),
        F.col("website_clicks").alias("search_website_clicks"),
        F.col("branding_clicks").alias("search_branding_clicks"))


def display_columns(weekly: DataFrame) -> DataFrame:
    """The weekly display table under the modelling table's names."""
    return weekly.select(
        "brand", "week", "display_impressions",
        F.col("always_on_impressions").alias("display_always_on_impressions"),
        F.col("website_impressions").alias("display_website_impressions"),
        F.col("branding_impressions").alias("display_branding_impressions"),
        F.col("holiday_impressions").alias("display_holiday_impressions"))


def weekly_sources(spark: SparkSession, base: str,
                   given: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every source of the stack rolled up to (brand, week) or week, with stack names.

    ``given`` may hold stored weekly tables to use instead of recomputing
    them: ``sales`` (brand, week, sales, ...), ``display`` (the display
    weekly table) and ``search`` (the search weekly table).
    """
    given = given or {}
    w_sales = given["sales"] if "sales" in given else sales.weekly_sales(spark, base)
    w_sales = w_sales.select("brand", "week", "sales")
    w_months = calendar.monthly_to_weekly(spark, base).select("week", "cci")
    w_events = calendar.event_weeks(spark, base)
    w_comp = feeds.competitor_weekly(spark, base).select("brand", "week", "comp_media_spend")
    w_grp = feeds.national_grp(spark, base)
    search_weekly = given["search"] if "search" in given else \
        feeds.search_weekly(load(spark, base, "search_delivery"))
    w_search = search_columns(search_weekly)
    display_weekly = given["display"] if "display" in given else \
        feeds.display_weekly(load(spark, base, "display_delivery"))
    w_display = display_columns(display_weekly)
    w_social = feeds.social_buckets(spark, base)
    w_msg = feeds.messaging_reads(spark, base).select(
        "brand", "week", F.col("article_total_read").alias("wechat"))
    return {"sales": w_sales, "monthly": w_months, "events": w_events, "competitor": w_comp,
            "ratings": w_grp, "search": w_search, "display": w_display, "social": w_social,
            "messaging": w_msg}


def weekly_stack(spark: SparkSession, base: str, given: dict[str, DataFrame] | None = None) -> DataFrame:
    """The modelling table: every advertising brand × the 208 weeks of the span.

    Week-only calendar tables are broadcast (their size is fixed by the
    span); brand-week sources are joined on both keys, zero-filled where a
    source has no row.
    """
    src = weekly_sources(spark, base, given)
    grid = reshape.spine(advertising_brands(spark, base), ["brand"])
    frames = [src["sales"], src["monthly"], src["events"], src["competitor"], src["ratings"],
              src["search"], src["display"], src["social"], src["messaging"]]
    out = reshape.stack(grid, frames, ["brand", "week"], "left", fill_values(), broadcast=[1, 2])
    return out.select(*STACK_COLUMNS)


def weekly_stack_build(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the modelling table keyed by brand and week."""
    path = f"{new_work_dir(spark, 'weekly_stack_build')}/weekly_stack"
    materialize(weekly_stack(spark, base), path)
    return spark.read.parquet(path)


def weekly_stack_inner_frame(spark: SparkSession, base: str) -> DataFrame:
    """The weekly table as an inner join: only weeks every source has."""
    src = weekly_sources(spark, base)
    first = src["sales"].where(in_span("week"))
    frames = [src["monthly"], src["events"], src["competitor"], src["ratings"], src["search"],
              src["display"], src["social"], src["messaging"]]
    return reshape.stack(first, frames, ["brand", "week"], "inner",
                         broadcast=[0, 1]).select(*STACK_COLUMNS)


def weekly_stack_inner(spark: SparkSession, base: str) -> DataFrame:
    """Write the inner-join weekly table as a view and return it."""
    out = weekly_stack_inner_frame(spark, base)
    out.createOrReplaceTempView("weekly_stack_inner")
    return out


def stack_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Weeks with data out of 208, per advertising brand and source."""
    # Copies of a line fall into the same week, so they need no removal by row id here.
    parts = [load(spark, base, "order_lines").where(cleaning.is_valid_line())
             .select("brand", week_start("order_date").alias("week"), F.lit("sales").alias("source"))]
    for table, col in FEED_DATE.items():
        parts.append(load(spark, base, table).where(is_monday(col))
                     .select("brand", F.col(col).alias("week"), F.lit(table).alias("source")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    present = (rows.where(in_span("week")).distinct()
               .groupBy("brand", "source").agg(F.count(F.lit(1)).alias("weeks_present")))
    sources = ["sales", *FEED_DATE]
    grid = advertising_brands(spark, base).select(
        "brand", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    out = grid.join(present, ["brand", "source"], "left")
    weeks_present = F.coalesce("weeks_present", F.lit(0).cast("bigint"))
    return out.select("brand", "source", weeks_present.alias("weeks_present"),
                      (F.lit(208) - weeks_present).cast("bigint").alias("weeks_missing"))


def event_overlay(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sales beside each calendar driver, three rows per stack row."""
    st = weekly_stack(spark, base)
    return st.unpivot(["brand", "week", "sales"], calendar.CALENDAR_FLAGS, "driver", "value") \
        .select("brand", "week", "driver", "sales", F.col("value").cast("int").alias("value"))
