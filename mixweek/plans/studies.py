"""Model studies beyond the weekly report: the sales model on media spend alone,
and a second regression inside channels.

``published_model_reproduction`` fits the form of the published model to each
brand's order lines and media spend: weekly sales explained by holiday flags
and by each channel's weekly activity after lag, carry-over and saturation
(this library's settings, see ``MODEL_TRANSFORMS``). Consumer confidence, sales
events and competitor spend are not part of it, so its coefficients are
estimates for these data, not the published numbers. It reports coefficients,
total contributions and fit scores (R², MAPE, RMSE).

``campaign_second_regression`` estimates campaign effectiveness inside the
search and social channels: weekly sales regressed on the channel's
campaign activity (search clicks and social impressions by campaign
bucket), beside the holidays and the activity of all other channels. It gives
sales per unit of each campaign's activity, its modelled contribution and,
against the campaign's spend, its efficiency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import CHANNEL_TERMS, cut_lineage
from mixweek.functions.dates import in_span
from mixweek.functions.numbers import safe_ratio
from mixweek.operators import media as media_ops
from mixweek.operators import regression, reshape
from mixweek.plans import calendar, feeds, sales
from mixweek.plans.media import MODEL_TRANSFORMS, lookup
from mixweek.sources import load

# Transform settings per channel (lag, retention, power), keyed by the channel
# names media_spend uses.
CHANNEL_TRANSFORMS = {CHANNEL_TERMS[v]: p for v, p in MODEL_TRANSFORMS.items()}
PUBLISHED_TERMS = ["july_4th", "black_friday", "national_tv_grp", "paid_search", "wechat",
                   "magazine_grp", "display_impressions", "facebook_impressions"]


def weekly_sales_spine(spark: SparkSession, base: str, brands: DataFrame) -> DataFrame:
    """Weekly sales for ``brands`` on the 208-week spine, 0 where nothing sold."""
    weekly = sales.weekly_sales(spark, base).select("brand", "week", "sales")
    grid = reshape.spine(brands, ["brand"])
    out = grid.join(weekly, ["brand", "week"], "left")
    return out.select("brand", "week", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))


def published_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Model table per brand: sales, holiday flags and transformed channel activity."""
    spend = load(spark, base, "media_spend")
    brands = spend.select("brand").distinct()
    activity = (spend.where(in_span("period")).groupBy("brand", "channel", F.col("period").alias("week"))
                .agg(F.sum("activity").alias("activity")))
    grid = reshape.spine(spend.select("brand", "channel").distinct(), ["brand", "channel"])
    series = grid.join(activity, ["brand", "channel", "week"], "left").select(
        "brand", "channel", "week", F.coalesce("activity", F.lit(0.0)).alias("activity"))
    ch = F.col("channel")
    transformed = media_ops.transform_series(
        series, ["brand", "channel"], "week", "activity",
        lookup({k: v[0] for k, v in CHANNEL_TRANSFORMS.items()}, ch, 0),
        lookup({k: float(v[1]) for k, v in CHANNEL_TRANSFORMS.items()}, ch, 0.0),
        lookup({k: float(v[2]) for k, v in CHANNEL_TRANSFORMS.items()}, ch, 1.0))
    term_of = {c: t for t, c in CHANNEL_TERMS.items()}
    wide = transformed.where(ch.isin(list(term_of))).withColumn("term", lookup(term_of, ch)) \
        .groupBy("brand", "week").pivot("term", list(CHANNEL_TERMS)).agg(F.first("value"))
    wide = wide.fillna(0.0, subset=list(CHANNEL_TERMS))
    base_rows = calendar.flag_dates(weekly_sales_spine(spark, base, brands), "week",
                                    {"black_friday": calendar.BLACK_FRIDAY_WEEKS,
                                     "july_4th": calendar.JULY_4TH_WEEKS})
    return base_rows.join(wide, ["brand", "week"], "left").fillna(0.0, subset=list(CHANNEL_TERMS))


def published_model_reproduction(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients, total contributions and fit scores of the published model form.

    Long output: one row per brand, ``section`` ('coefficient',
    'contribution', 'fit') and ``name`` with its ``value``.
    """
    table = published_model_table(spark, base)
    fitted = regression.fit_models(table, ["brand"], "sales", {1: PUBLISHED_TERMS}).drop("model")
    coefs = fitted.select("brand", F.lit("coefficient").alias("section"), F.col("term").alias("name"),
                          F.col("estimate").alias("value"))
    contrib = regression.contributions(table, fitted, ["brand"], "week", PUBLISHED_TERMS) \
        .groupBy("brand", "term").agg(F.sum("value").alias("value")) \
        .select("brand", F.lit("contribution").alias("section"), F.col("term").alias("name"), "value")
    avm = regression.predictions(table, fitted, ["brand"], "week", "sales", PUBLISHED_TERMS)
    stats = regression.fit_statistics(avm, fitted, ["brand"], "sales")
    mape = regression.mape(avm, ["brand"], "sales", "predicted_sales")
    rmse = avm.groupBy("brand").agg(
        F.sqrt(F.avg(F.pow(F.col("sales") - F.col("predicted_sales"), 2))).alias("rmse"))
    scores = stats.join(mape, "brand").join(rmse, "brand")
    fit_rows = scores.select("brand", F.lit("fit").alias("section"), F.stack(
        F.lit(4), F.lit("r2"), F.col("r2"), F.lit("mape"), F.col("mape"), F.lit("rmse"), F.col("rmse"),
        F.lit("n_weeks"), F.col("n_weeks").cast("double")).alias("name", "value"))
    return coefs.unionByName(contrib).unionByName(fit_rows)


# Campaign buckets of each channel's feed and the campaign name media_spend gives them.
SECOND_MODEL_BUCKETS = {
    "Paid Search": {"always_on_clicks": "Always On", "website_clicks": "Website",
                    "branding_clicks": "Branding"},
    "Facebook": {"facebook_branding_impressions": "Branding",
                 "facebook_holiday_impressions": "Holiday",
                 "facebook_other_impressions": "Other"},
}


def campaign_second_regression(spark: SparkSession, base: str) -> DataFrame:
    """Sales per unit of campaign activity inside search and social, by brand.

    For each brand and channel: weekly sales regressed on the holidays, the
    other channels' activity and the channel's campaign activity columns, so
    that campaigns aren't credited with what the others sold. A campaign whose
    activity the terms before it determine has null estimates. Brands without
    media spend are left out. Effectiveness is the campaign's coefficient,
    contribution the coefficient times its activity over the span, and
    efficiency the contribution per unit of the campaign's spend.
    """
    search = feeds.search_weekly(load(spark, base, "search_delivery"))
    social = feeds.social_buckets(spark, base)
    sources = {"Paid Search": search, "Facebook": social}
    spend = load(spark, base, "media_spend")
    modelled = cut_lineage(published_model_table(spark, base))
    term_of = {c: t for t, c in CHANNEL_TERMS.items()}
    out = None
    for channel, buckets in SECOND_MODEL_BUCKETS.items():
        feed = sources[channel].where(in_span("week"))
        rows = modelled.join(feed.select("brand").distinct(), "brand", "left_semi").join(feed.select("brand", "week", *buckets), ["brand", "week"], "left") \
            .fillna(0, subset=list(buckets))
        terms = list(buckets)
        controls = [t for t in PUBLISHED_TERMS if t != term_of[channel]]
        fitted = regression.fit_models(rows, ["brand"], "sales", {1: controls + terms}).where(
            F.col("term").isin(terms))
        activity = rows.groupBy("brand").agg(*[F.sum(F.col(b).cast("double")).alias(b) for b in terms]) \
            .unpivot(["brand"], terms, "term", "activity")
        campaign_spend = spend.where((F.col("channel") == channel) & in_span("period")) \
            .groupBy("brand", "campaign").agg(F.sum("spend").alias("spend"))
        part = fitted.join(activity, ["brand", "term"]).withColumn(
            "campaign", lookup(buckets, F.col("term"))).join(campaign_spend, ["brand", "campaign"], "left")
        contribution = F.col("estimate") * F.col("activity")
        part = part.select("brand", F.lit(channel).alias("channel"), "campaign",
                           F.col("estimate").alias("effectiveness"), "std_error", "p_value", "activity",
                           contribution.alias("contribution"), "spend",
                           safe_ratio(contribution, F.col("spend")).alias("efficiency"), "n_weeks")
        out = part if out is None else out.unionByName(part)
    return out
