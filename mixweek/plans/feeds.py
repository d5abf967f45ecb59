"""Media feed jobs: weekly rollups per brand, restatements and feed checks.

Every feed is keyed by brand and a Monday date column. Weekly rollups keep
repeated rows (an agency that repeats a row is counted twice, as the
modelling table always did); ``feed_duplicate_keys`` reports how often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import cut_lineage, new_work_dir, work_tables
from mixweek.functions.dates import in_span, is_monday
from mixweek.functions.numbers import is_count_text, to_count
from mixweek.functions.text import in_names, is_blank, name_key, name_key_trimmed
from mixweek.operators import feeds, refresh
from mixweek.sources import files, load, materialize
from mixweek.sources.tables import conform

# Campaign buckets of the display feed. Names compare lower-cased without
# trailing spaces; '_' in a LIKE pattern stands for any one character.
DISPLAY_ALWAYS_ON_PATTERN = "%always_on%"
DISPLAY_WEBSITE_PATTERN = "%website%"
DISPLAY_BRANDING = ["Branding Campaign", "New Product Launch"]
DISPLAY_HOLIDAY = ["Holiday", "July 4th"]

# Click buckets of the search feed.
SEARCH_ALWAYS_ON = ["Always-on", "Mobile Always-On"]
SEARCH_WEBSITE = ["Landing Page", "Retargeting"]
SEARCH_BRANDING = ["Branding Campaign", "New Product Launch"]

# Social campaign buckets as the modelling table groups them.
SOCIAL_BRANDING = ["Branding Campaign", "New Product Launch"]
SOCIAL_HOLIDAY = ["Holiday", "July 4th"]
SOCIAL_OTHER = ["Others", "Pride"]
# Alternative social buckets in which launches and July 4th count as other.
SOCIAL_SCRIPT_BRANDING = ["Branding Campaign"]
SOCIAL_SCRIPT_HOLIDAY = ["Holiday"]
SOCIAL_SCRIPT_OTHER = ["Pride", "July 4th", "New Product Launch", "Others"]

MESSAGING_LAUNCH = ["New Product Launch"]


# ---------------------------------------------------------------- offline ratings

def market_key(c: Column | str) -> Column:
    return name_key(c)


def ratings_with_households(ratings: DataFrame, markets: DataFrame) -> DataFrame:
    """Attach each rating row's market households; unmatched rows get null.

    Market names match ignoring case and trailing spaces. Markets are a
    fixed dimension with one row per name; Spark broadcasts them when the
    table is under the broadcast threshold and shuffles otherwise.
    """
    m = markets.select(market_key("dma_name").alias("_mkey"), F.col("total_hh").alias("hh"))
    return ratings.withColumn("_mkey", market_key("dma")).join(m, "_mkey", "left").drop("_mkey")


def national_grp(spark: SparkSession, base: str) -> DataFrame:
    """National TV and magazine rating points per brand and week, household-weighted."""
    rated = ratings_with_households(load(spark, base, "offline_ratings"), load(spark, base, "markets"))
    return feeds.weighted_mean(rated, ["brand", F.col("date").alias("week")],
                               {"national_tv_grp": "tv_grp", "magazine_grp": "magazine_grp"}, "hh")


def unmatched_markets(spark: SparkSession, base: str) -> DataFrame:
    """Market names in the ratings feed that match no known market."""
    ratings = load(spark, base, "offline_ratings")
    names = load(spark, base, "markets").select(market_key("dma_name").alias("_mkey"))
    missing = ratings.withColumn("_mkey", market_key("dma")).join(names, "_mkey", "left_anti")
    return missing.groupBy("dma").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("brand").alias("brands"),
                                      F.count_distinct("date").alias("weeks"))


# ---------------------------------------------------------------- simple feeds

def competitor_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Competitor media spend per brand and week, all competitors together."""
    comp = load(spark, base, "competitor_spend")
    return comp.groupBy("brand", "week").agg(
        F.coalesce(F.sum("competitive_media_spend"), F.lit(0).cast("decimal(28,2)")).alias("comp_media_spend"),
        F.count_distinct("competitor").alias("competitors"))


def social_ctr(spark: SparkSession, base: str) -> DataFrame:
    """Weekly social impressions, clicks and click-through rate per brand."""
    social = load(spark, base, "social_delivery")
    return feeds.rate(social, ["brand", F.col("period").alias("week")], "ap_total_clicks",
                      "ap_total_imps", "facebook_clicks", "facebook_impressions", "facebook_ctr")


def social_buckets_of(social: DataFrame) -> DataFrame:
    key = name_key_trimmed("campaign_objective")
    rules = {
        "facebook_branding_impressions": key.isin([n.lower() for n in SOCIAL_BRANDING]),
        "facebook_holiday_impressions": key.isin([n.lower() for n in SOCIAL_HOLIDAY]),
        "facebook_other_impressions": key.isin([n.lower() for n in SOCIAL_OTHER]),
    }
    return feeds.bucket_sums(social, ["brand", F.col("period").alias("week")],
                             F.col("ap_total_imps"), rules, "facebook_impressions")


def social_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Weekly social impressions per brand split into branding, holiday and other."""
    return social_buckets_of(load(spark, base, "social_delivery"))


def social_buckets_script_rules(spark: SparkSession, base: str) -> DataFrame:
    """Weekly social buckets under the alternative rules (launches and July 4th count as other)."""
    social = load(spark, base, "social_delivery")
    key = name_key("campaign_objective")
    rules = {
        "facebook_branding_impressions": in_names(key, SOCIAL_SCRIPT_BRANDING),
        "facebook_holiday_impressions": in_names(key, SOCIAL_SCRIPT_HOLIDAY),
        "facebook_other_impressions": in_names(key, SOCIAL_SCRIPT_OTHER),
    }
    return feeds.bucket_sums(social, ["brand", F.col("period").alias("week")],
                             F.col("ap_total_imps"), rules)


def messaging_reads_of(messaging: DataFrame) -> DataFrame:
    key = name_key("campaign")
    return feeds.read_totals(
        messaging, ["brand", F.col("period").alias("week")], "article_total_read",
        ["article_total_read", "account_total_read", "moments_total_read"],
        {"launch_read": in_names(key, MESSAGING_LAUNCH)}, "article_total_read", "total_read")


def messaging_reads(spark: SparkSession, base: str) -> DataFrame:
    """Weekly article reads, all reads and launch-campaign reads per brand."""
    return messaging_reads_of(load(spark, base, "messaging_delivery"))


# ---------------------------------------------------------------- display and search

def display_impressions(display: DataFrame) -> DataFrame:
    """Display rows with impressions read as whole numbers (unreadable text is 0)."""
    return display.withColumn("impressions", F.coalesce(to_count("served_impressions"), F.lit(0).cast("bigint")))


def display_rules() -> dict[str, Column]:
    key = name_key("campaign_name")
    return {
        "always_on_impressions": key.like(DISPLAY_ALWAYS_ON_PATTERN),
        "website_impressions": key.like(DISPLAY_WEBSITE_PATTERN),
        "branding_impressions": in_names(key, DISPLAY_BRANDING),
        "holiday_impressions": in_names(key, DISPLAY_HOLIDAY),
    }


DISPLAY_COLUMNS = ["brand", "week", "display_impressions", "always_on_impressions",
                   "website_impressions", "branding_impressions", "holiday_impressions", "delivery_id"]


def display_rollup_by_delivery(display: DataFrame) -> DataFrame:
    """Weekly impression buckets of every delivery (one row per delivery and week)."""
    rows = display_impressions(display).withColumnRenamed("date", "week")
    return feeds.bucket_sums(rows, ["brand", "week", "delivery_id"], F.col("impressions"),
                             display_rules(), "display_impressions",
                             extra=[F.max("received_at").alias("received_at")])


DISPLAY_MEASURES = ["display_impressions", "always_on_impressions", "website_impressions",
                    "branding_impressions", "holiday_impressions"]


def display_weekly(display: DataFrame) -> DataFrame:
    """Weekly display table: each week from the brand's latest delivery covering it.

    Rolling up per delivery first shrinks the detail to one row per
    delivery and week; choosing the latest is then one more aggregation.
    """
    per = display_rollup_by_delivery(display)
    return refresh.pick_latest(per, ["brand"], "week", DISPLAY_MEASURES).select(*DISPLAY_COLUMNS)


def display_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Absorb restated display deliveries and write the weekly display table.

    Writes the per-delivery rollup, the list of restated weeks and the
    weekly table; returns the weekly table read back.
    """
    display = load(spark, base, "display_delivery")
    out = new_work_dir(spark, "display_refresh")
    materialize(display_rollup_by_delivery(display), f"{out}/display_by_delivery")
    per = spark.read.parquet(f"{out}/display_by_delivery")
    materialize(refresh.overlap(per, ["brand"], "week"), f"{out}/display_overlap_weeks")
    weekly = refresh.pick_latest(per, ["brand"], "week", DISPLAY_MEASURES).select(*DISPLAY_COLUMNS)
    materialize(weekly, f"{out}/display_weekly")
    return spark.read.parquet(f"{out}/display_weekly")


SEARCH_COLUMNS = ["brand", "week", "search_impressions", "search_clicks", "always_on_clicks",
                  "website_clicks", "branding_clicks"]


def search_weekly_of(detail: DataFrame, by: tuple = (), extra: tuple = ()) -> DataFrame:
    """Weekly search impressions, clicks and click buckets from surviving detail rows."""
    key = name_key("campaign_name")
    zero = F.lit(0).cast("bigint")
    clicks = F.coalesce(F.col("clicks"), zero)
    return detail.groupBy("brand", F.col("date_id").alias("week"), *by).agg(
        *extra,
        F.sum(F.coalesce(F.col("impressions"), zero)).alias("search_impressions"),
        F.sum(clicks).alias("search_clicks"),
        F.sum(F.when(in_names(key, SEARCH_ALWAYS_ON), clicks).otherwise(zero)).alias("always_on_clicks"),
        F.sum(F.when(in_names(key, SEARCH_WEBSITE), clicks).otherwise(zero)).alias("website_clicks"),
        F.sum(F.when(in_names(key, SEARCH_BRANDING), clicks).otherwise(zero)).alias("branding_clicks"))


def search_rollup_by_delivery(search: DataFrame) -> DataFrame:
    """Weekly search measures of every delivery (one row per delivery and week)."""
    return search_weekly_of(search, ("delivery_id",), (F.max("received_at").alias("received_at"),))


def search_weekly(search: DataFrame) -> DataFrame:
    """Weekly search table after replacing redelivered weeks whole.

    Every surviving row of a week comes from one delivery, so rolling up
    per delivery and then taking the latest delivery's row per week equals
    rolling up the surviving detail, without joining detail rows back.
    """
    per = search_rollup_by_delivery(search)
    return refresh.pick_latest(per, ["brand"], "week", SEARCH_COLUMNS[2:]).select(*SEARCH_COLUMNS)


def apply_search_deliveries(new: DataFrame, run_dir: str) -> None:
    """Put search deliveries into the stored extract and weekly table of a run folder.

    Both tables are partitioned by week, and only weeks that ``new`` covers
    are rewritten. There, each brand keeps the detail of its latest delivery.
    Rows of the same deliveries stored before are replaced, so that applying
    them again, also after a stop halfway, changes nothing.
    """
    spark, extract, weekly = new.sparkSession, f"{run_dir}/search_extract", f"{run_dir}/search_weekly"
    rows = new
    if files.exists(spark, extract):
        stored = spark.read.schema(new.schema).parquet(extract)
        # One row per week, of which a century has about 5,200.
        stored = stored.join(F.broadcast(new.select("date_id").distinct()), "date_id", "left_semi")
        stored = stored.join(new.select("brand", "delivery_id").distinct(), ["brand", "delivery_id"], "left_anti")
        rows = stored.unionByName(new)
    rows = cut_lineage(refresh.keep_latest(rows, ["brand"], "date_id"), "search_weeks")
    files.overwrite_periods(rows.hint("rebalance", "date_id"), extract, ["date_id"])
    files.overwrite_periods(search_weekly_of(rows).hint("rebalance", "week"), weekly, ["week"])


def search_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Replace redelivered search detail by week and keep the weekly search table current.

    With the run folder of an earlier call, only deliveries that it hasn't
    applied are read in. In a new folder, each brand's first delivery makes the
    extract, and later ones replace the weeks that they restate.
    """
    out = run_dir or new_work_dir(spark, "search_refresh")
    search, applied = load(spark, base, "search_delivery"), f"{out}/search_applied"
    keys = ["brand", "delivery_id"]
    deliveries = search.groupBy(*keys).agg(F.max("received_at").alias("received_at"))
    if files.exists(spark, applied):
        deliveries = deliveries.join(spark.read.parquet(applied), keys, "left_anti")
        turns = [deliveries]
    else:
        order = F.struct("received_at", "delivery_id")
        first = deliveries.groupBy("brand").agg(F.min_by("delivery_id", order).alias("delivery_id"))
        turns = [deliveries.join(first, keys, "left_semi"), deliveries.join(first, keys, "left_anti")]
    with work_tables(spark):
        for pending in [cut_lineage(turn, "pending") for turn in turns]:
            if not pending.isEmpty():
                new = search.join(pending.select(*keys), keys, "left_semi").select(*search.columns)
                apply_search_deliveries(new, out)
                pending.write.mode("append").parquet(applied)
    if not files.exists(spark, f"{out}/search_weekly"):
        return search_weekly(search)
    return spark.read.parquet(f"{out}/search_weekly").select(*SEARCH_COLUMNS)


def overlap_weeks(spark: SparkSession, base: str) -> DataFrame:
    """Weeks covered by two or more display or search deliveries, per brand."""
    display = refresh.overlap(load(spark, base, "display_delivery"), ["brand"], "date")
    search = refresh.overlap(load(spark, base, "search_delivery"), ["brand"], "date_id")
    cols = ["brand", "week", "deliveries", "latest_delivery_id"]
    return (display.withColumnRenamed("date", "week").select(F.lit("display").alias("feed"), *cols)
            .unionByName(search.withColumnRenamed("date_id", "week")
                         .select(F.lit("search").alias("feed"), *cols)))


def display_restatement_diff(spark: SparkSession, base: str) -> DataFrame:
    """How restated display deliveries changed each overlapping week per brand."""
    rows = display_impressions(load(spark, base, "display_delivery")).withColumnRenamed("date", "week")
    covered = refresh.overlap(rows, ["brand"], "week").select(
        "brand", "week", "first_delivery_id", "latest_delivery_id")
    per = rows.groupBy("brand", "week", "delivery_id").agg(F.sum("impressions").alias("impressions"))
    first = per.withColumnRenamed("delivery_id", "first_delivery_id") \
        .withColumnRenamed("impressions", "first_impressions")
    latest = per.withColumnRenamed("delivery_id", "latest_delivery_id") \
        .withColumnRenamed("impressions", "latest_impressions")
    sums = covered.join(first, ["brand", "week", "first_delivery_id"]) \
        .join(latest, ["brand", "week", "latest_delivery_id"])
    names = rows.select("brand", "week", "delivery_id",
                        name_key("campaign_name").alias("campaign")).distinct()
    in_first = names.join(covered, ["brand", "week"]).where(
        F.col("delivery_id") == F.col("first_delivery_id")).select("brand", "week", "campaign")
    in_latest = names.join(covered, ["brand", "week"]).where(
        F.col("delivery_id") == F.col("latest_delivery_id")).select("brand", "week", "campaign")
    dropped = in_first.join(in_latest, ["brand", "week", "campaign"], "left_anti") \
        .groupBy("brand", "week").agg(F.count(F.lit(1)).alias("campaigns_dropped"))
    out = sums.join(dropped, ["brand", "week"], "left")
    return out.select("brand", "week", "first_impressions", "latest_impressions",
                      (F.col("latest_impressions") - F.col("first_impressions")).alias("change"),
                      F.coalesce("campaigns_dropped", F.lit(0).cast("bigint")).alias("campaigns_dropped"))


# ---------------------------------------------------------------- feed checks

# Key columns of each raw feed: a key repeated on several rows is a repeat.
FEED_KEYS = {
    "offline_ratings": ["date", "dma"],
    "display_delivery": ["delivery_id", "date", "campaign_name"],
    "search_delivery": ["delivery_id", "date_id", "campaign_name"],
    "social_delivery": ["period", "campaign_objective"],
    "messaging_delivery": ["period", "campaign"],
}


def duplicate_key_counts(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    per_key = df.groupBy("brand", *keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("brand").agg(
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0).cast("bigint")).alias("extra_rows"),
    ).select(F.lit(table).alias("table_name"), "brand", "rows", "repeated_keys", "extra_rows")


def feed_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated keys per raw media feed and brand."""
    out = None
    for table, keys in FEED_KEYS.items():
        part = duplicate_key_counts(load(spark, base, table), table, keys)
        out = part if out is None else out.unionByName(part)
    return out


# Date column, name columns and non-negative measures of each feed.
FEED_RULES = {
    "offline_ratings": ("date", ["dma"], ["tv_grp", "magazine_grp"]),
    "display_delivery": ("date", ["campaign_name"], []),
    "search_delivery": ("date_id", ["campaign_name"], ["impressions", "clicks"]),
    "social_delivery": ("period", ["campaign_objective"],
                        ["ap_total_imps", "ap_total_reach", "ap_total_video_likes",
                         "ap_total_clicks", "ap_total_share"]),
    "messaging_delivery": ("period", ["campaign"],
                           ["article_unique_read", "article_total_read", "account_unique_read",
                            "account_total_read", "moments_unique_read", "moments_total_read",
                            "unique_share", "total_share", "add_to_favoriates_unique_count",
                            "add_to_favoriates_count"]),
    "competitor_spend": ("week", ["competitor"], ["competitive_media_spend"]),
    "media_spend": ("period", ["channel"], ["activity", "spend"]),
}


def rejection_reason(table: str) -> Column:
    """The first rule a feed row breaks, or null for an accepted row."""
    date_col, names, measures = FEED_RULES[table]
    d = F.col(date_col)
    reason = F.when(d.isNull(), F.lit(f"{date_col} missing")) \
        .when(~is_monday(d), F.lit(f"{date_col} not a Monday")) \
        .when(~in_span(d), F.lit(f"{date_col} outside the span")) \
        .when(is_blank("brand"), F.lit("brand missing"))
    for n in names:
        reason = reason.when(is_blank(n), F.lit(f"{n} missing"))
    if table == "media_spend":
        reason = reason.when(F.col("campaign").isNotNull() & (F.trim("campaign") == ""),
                             F.lit("campaign blank"))
    for m in measures:
        reason = reason.when(F.col(m) < 0, F.lit(f"{m} negative"))
    if table == "display_delivery":
        reason = reason.when(F.col("served_impressions").isNotNull() & ~is_count_text("served_impressions"),
                             F.lit("served_impressions unreadable"))
    return reason


def validated(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A feed read as stored, conformed to its declared schema, with a reason column."""
    raw = spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")
    typed = conform(raw, table)
    if table == "display_delivery":
        typed = typed.withColumn("impressions", to_count("served_impressions"))
    return typed.withColumn("reason", rejection_reason(table))


def feed_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Validate every media feed: write accepted and rejected rows, count them.

    Fails with ``MissingColumnError`` when a feed lacks a declared column.
    Each feed is validated in one pass and stored once, partitioned by
    status; the counts are read from the stored rows.
    """
    out = new_work_dir(spark, "feed_ingest_validate")
    counts = None
    for table in FEED_RULES:
        rows = validated(spark, base, table).withColumns({
            "table_name": F.lit(table),
            "status": F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))})
        materialize(rows, f"{out}/{table}", partition_by=["status"])
        stored = spark.read.parquet(f"{out}/{table}")
        part = stored.agg(F.count(F.lit(1)).alias("rows_in"),
                          F.count(F.when(F.col("status") == "accepted", 1)).alias("rows_accepted"),
                          F.count(F.when(F.col("status") == "rejected", 1)).alias("rows_rejected"))
        part = part.select(F.lit(table).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
    return counts
