"""Channel and campaign reports on the fitted model.

All of them start from the weekly contributions of the per-brand model and
from the brand's own media spend. Ratios are ratios of sums (total
contribution over total spend), never averages of weekly ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import CHANNEL_TERMS, new_work_dir
from mixweek.functions.dates import in_span, is_monday
from mixweek.functions.numbers import safe_ratio
from mixweek.operators import attribution
from mixweek.plans import model, stack
from mixweek.plans.media import lookup
from mixweek.sources import load, materialize

# Model terms grouped for the contribution report.
TERM_GROUPS = {
    "base": ["intercept", "cci"],
    "events": ["july_4th", "black_friday", "sales_event"],
    "media": list(CHANNEL_TERMS),
    "competitor": ["comp_media_spend"],
}
CHANNELS = list(CHANNEL_TERMS.values())

#: Weekly table column that holds what was delivered for each channel and campaign. Channels
#: without campaigns (None) are compared as a whole.
DELIVERED = {
    ("National TV", None): "national_tv_grp", ("Magazine", None): "magazine_grp", ("Wechat", None): "wechat",
    ("Paid Search", "Always On"): "search_always_on_clicks", ("Paid Search", "Website"): "search_website_clicks",
    ("Paid Search", "Branding"): "search_branding_clicks",
    ("Display", "Always On"): "display_always_on_impressions", ("Display", "Website"): "display_website_impressions",
    ("Display", "Branding"): "display_branding_impressions", ("Display", "Holiday"): "display_holiday_impressions",
    ("Facebook", "Branding"): "facebook_branding_impressions", ("Facebook", "Holiday"): "facebook_holiday_impressions",
    ("Facebook", "Other"): "facebook_other_impressions",
}


def contributions(spark: SparkSession, base: str) -> DataFrame:
    """Weekly contributions of every model term, per brand."""
    return model.weekly_contributions(spark, base)


def with_channel(contrib: DataFrame) -> DataFrame:
    """Contribution rows of media terms with their channel name."""
    return contrib.where(F.col("term").isin(list(CHANNEL_TERMS))) \
        .withColumn("channel", lookup(CHANNEL_TERMS, F.col("term")))


def contribution_groups_of(contrib: DataFrame) -> DataFrame:
    grouped = contrib.withColumn("group", attribution.regroup("term", TERM_GROUPS, keep_unlisted=False))
    return grouped.where(F.col("group").isNotNull()).groupBy("brand", "group").agg(
        F.sum("value").alias("contribution"))


def contribution_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's contributions totalled by base, events, media and competitor."""
    return contribution_groups_of(contributions(spark, base))


def contribution_share(spark: SparkSession, base: str) -> DataFrame:
    """Each contribution group's share of the brand's fitted sales."""
    return attribution.share(contribution_groups(spark, base), "contribution", ["brand"])


def media_contribution_by_year(contrib: DataFrame) -> DataFrame:
    """Per brand, year and channel: media contribution and the year's total of all terms."""
    yearly = contrib.withColumn("year", F.year("week"))
    totals = yearly.groupBy("brand", "year").agg(F.sum("value").alias("_total"))
    media = with_channel(yearly).groupBy("brand", "year", "channel").agg(
        F.sum("value").alias("contribution"))
    return media.join(totals, ["brand", "year"])


def media_share(spark: SparkSession, base: str) -> DataFrame:
    """Each media channel's share of the brand's fitted sales per year."""
    per = media_contribution_by_year(contributions(spark, base))
    return per.select("brand", "year", "channel", "contribution",
                      safe_ratio(F.col("contribution"), F.col("_total")).alias("share"))


def spend_by_year_of(spend: DataFrame) -> DataFrame:
    return spend.groupBy("brand", F.year("period").alias("year"), "channel").agg(
        F.sum("spend").alias("spend"), F.sum("activity").alias("activity"))


def spend_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Media spend and activity per brand, year and channel."""
    return spend_by_year_of(load(spark, base, "media_spend"))


def spend_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's share of the brand's media spend in each year."""
    return attribution.share(spend_by_year(spark, base), "spend", ["brand", "year"]) \
        .select("brand", "year", "channel", "spend", "share")


def _yearly_channel_table(spark: SparkSession, base: str) -> DataFrame:
    per = media_contribution_by_year(contributions(spark, base))
    spend = spend_by_year(spark, base)
    return per.join(spend, ["brand", "year", "channel"], "left")


def channel_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Modelled sales per unit of spend per brand, channel and year."""
    t = _yearly_channel_table(spark, base)
    spend = F.coalesce("spend", F.lit(0).cast("decimal(28,2)"))
    return t.select("brand", "year", "channel", "contribution", spend.alias("spend"),
                    safe_ratio(F.col("contribution"), spend).alias("efficiency"))


def channel_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Modelled sales per unit of activity per brand, channel and year."""
    t = _yearly_channel_table(spark, base)
    return t.select("brand", "year", "channel", "contribution", "activity",
                    safe_ratio(F.col("contribution"), F.col("activity")).alias("effectiveness"))


def campaign_activity(spend: DataFrame) -> DataFrame:
    """Activity per brand, channel, campaign and week (campaigns named only)."""
    return spend.where(F.col("campaign").isNotNull()).groupBy(
        "brand", "channel", "campaign", F.col("period").alias("week")).agg(
        F.sum("activity").alias("activity"), F.sum("spend").alias("spend"))


def campaign_attribution_of(contrib: DataFrame, spend: DataFrame) -> DataFrame:
    weekly = with_channel(contrib).groupBy("brand", "channel", "week").agg(F.sum("value").alias("value"))
    act = campaign_activity(spend)
    split = attribution.split_by_activity(weekly, act.select("brand", "channel", "week", "campaign",
                                                             "activity"),
                                          ["brand", "channel", "week"], "campaign")
    shares = split.groupBy("brand", "channel", "campaign").agg(F.sum("attributed").alias("contribution"))
    in_span_act = act.where(in_span("week")).groupBy("brand", "channel", "campaign").agg(
        F.sum("activity").alias("activity"), F.sum("spend").cast("decimal(28,2)").alias("spend"))
    out = in_span_act.join(shares, ["brand", "channel", "campaign"], "left")
    return out.select("brand", "channel", "campaign",
                      F.coalesce("contribution", F.lit(0.0)).alias("contribution"), "activity", "spend")


def campaign_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's weekly contribution split among its campaigns by activity."""
    out = campaign_attribution_of(contributions(spark, base), load(spark, base, "media_spend"))
    return out.select("brand", "channel", "campaign", "contribution", "activity")


def campaign_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Attributed contribution, activity, spend and both ratios per campaign."""
    out = campaign_attribution_of(contributions(spark, base), load(spark, base, "media_spend"))
    return out.select("brand", "channel", "campaign", "contribution", "activity", "spend",
                      safe_ratio(F.col("contribution"), F.col("activity")).alias("effectiveness"),
                      safe_ratio(F.col("contribution"), F.col("spend")).alias("efficiency"))


def channel_report_of(contrib: DataFrame, spend: DataFrame, fitted_brands: DataFrame) -> DataFrame:
    """Contribution, spend, activity, both ratios and share per brand and channel.

    Contributions and spend are joined by brand, week and channel before
    they are summed, so a week with spend but no contribution (or the
    reverse) still counts on its side.
    """
    weekly_c = with_channel(contrib).where(in_span("week")).groupBy("brand", "channel", "week") \
        .agg(F.sum("value").alias("value"))
    weekly_s = spend.where(in_span("period")).groupBy("brand", "channel", F.col("period").alias("week")) \
        .agg(F.sum("spend").alias("spend"), F.sum("activity").alias("activity"))
    joined = weekly_c.join(weekly_s, ["brand", "channel", "week"], "full")
    sums = joined.groupBy("brand", "channel").agg(
        F.sum("value").alias("contribution"), F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("activity").alias("activity"))
    totals = contrib.groupBy("brand").agg(F.sum("value").alias("_total"))
    grid = fitted_brands.select("brand", F.explode(F.array(*[F.lit(c) for c in CHANNELS])).alias("channel"))
    out = grid.join(sums, ["brand", "channel"], "left").join(totals, "brand", "left")
    spend_c = F.coalesce("spend", F.lit(0).cast("decimal(28,2)"))
    act_c = F.coalesce("activity", F.lit(0.0))
    return out.select("brand", "channel", "contribution", spend_c.alias("spend"), act_c.alias("activity"),
                      safe_ratio(F.col("contribution"), spend_c).alias("efficiency"),
                      safe_ratio(F.col("contribution"), act_c).alias("effectiveness"),
                      safe_ratio(F.col("contribution"), F.col("_total")).alias("share"))


def channel_report_frame(spark: SparkSession, base: str) -> DataFrame:
    st, fitted = model.stack_and_fit(spark, base)
    contrib = model.weekly_contributions_of(st, fitted)
    brands = fitted.select("brand").distinct()
    return channel_report_of(contrib, load(spark, base, "media_spend"), brands)


def channel_report(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the channel report table."""
    path = f"{new_work_dir(spark, 'channel_report')}/channel_report"
    materialize(channel_report_frame(spark, base), path)
    return spark.read.parquet(path)


def peer_average(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's efficiency beside the brand's unweighted average efficiency."""
    report = channel_report_frame(spark, base)
    out = attribution.peer_average(report, "efficiency", ["brand"], "peer_avg_efficiency", "above_average")
    return out.select("brand", "channel", "efficiency", "peer_avg_efficiency", "above_average")


def campaign_peer_average(spark: SparkSession, base: str) -> DataFrame:
    """Each campaign's efficiency beside the unweighted average of its channel's campaigns."""
    out = attribution.peer_average(campaign_scorecard(spark, base), "efficiency", ["brand", "channel"],
                                   "peer_avg_efficiency", "above_average")
    return out.select("brand", "channel", "campaign", "efficiency", "peer_avg_efficiency", "above_average")


def delivery_audit(spend: DataFrame, delivered: list[DataFrame]) -> DataFrame:
    """Billed and delivered activity per brand, year, channel and campaign.

    ``delivered`` are weekly tables by brand and week that hold columns of
    ``DELIVERED``. Both sides are reduced to long rows and added up together,
    so that nothing is joined and activity missing on one side stays visible.
    """
    whole = [channel for channel, campaign in DELIVERED if campaign is None]
    campaign = F.when(~F.col("channel").isin(whole), F.col("campaign"))
    named = F.struct("channel", "campaign").isin(
        [F.struct(F.lit(a).alias("channel"), F.lit(b).alias("campaign")) for a, b in DELIVERED if b])
    money = "decimal(28,2)"
    rows = spend.where(F.col("channel").isin(whole) | named).select(
        "brand", F.col("period").alias("week"), "channel", campaign.alias("campaign"),
        F.col("activity").cast("double").alias("billed"), F.lit(None).cast("double").alias("delivered"),
        F.col("spend").alias("spend"), F.lit(True).alias("is_billed"))
    for table in delivered:
        parts = [F.struct(F.lit(a).alias("channel"), F.lit(b).cast("string").alias("campaign"),
                          F.col(column).cast("double").alias("delivered"))
                 for (a, b), column in DELIVERED.items() if column in table.columns]
        rows = rows.unionByName(
            table.where(is_monday("week")).select("brand", "week", F.inline(F.array(*parts)))
            .withColumn("is_billed", F.lit(False)), allowMissingColumns=True)
    sums = rows.where(in_span("week")).groupBy("brand", F.year("week").alias("year"), "channel", "campaign").agg(
        F.coalesce(F.sum("billed"), F.lit(0.0)).alias("billed_activity"),
        F.coalesce(F.sum("delivered"), F.lit(0.0)).alias("delivered_activity"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(money).alias("spend"), F.max("is_billed").alias("is_billed"))
    return sums.where(F.col("is_billed") | (F.col("delivered_activity") > 0)).select(
        "brand", "year", "channel", "campaign", "billed_activity", "delivered_activity",
        safe_ratio(F.col("delivered_activity"), F.col("billed_activity")).alias("delivery_ratio"), "spend")


def media_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Check the media activity that brands pay for against what the feeds delivered."""
    feeds = stack.weekly_sources(spark, base)
    return delivery_audit(load(spark, base, "media_spend"),
                          [feeds[name] for name in ("ratings", "search", "display", "social", "messaging")])
