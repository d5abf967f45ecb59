"""How sales respond to media: by market, and by the way past advertising keeps acting.

``model_fit_by_market`` fits the weekly regression for every brand and media
market at once. ``media_variant_selection`` tries numbered variants of lag,
carry-over and saturation for each media variable and keeps the best ones.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import cut_lineage, new_work_dir, pickle_by_value, work_tables
from mixweek.functions.dates import week_start
from mixweek.operators import cleaning, crossproducts, media, regression, reshape
from mixweek.plans import feeds, model, stack
from mixweek.plans.media import stack_media_long
from mixweek.sources import load, materialize

# Ratings that differ between markets; all other terms are the brand's own.
MARKET_TERMS = ["national_tv_grp", "magazine_grp"]

# Variants of a media variable, numbered from 1; saturation changes fastest, lag slowest.
LAGS, RETENTIONS, ALPHAS = [0, 1, 2], [0.0, 0.3, 0.5, 0.7], [0.6, 0.85, 1.0]
# Media variables in the order in which they enter the model.
CHOSEN_IN_ORDER = ["national_tv_grp", "paid_search", "wechat", "magazine_grp", "display_impressions",
                   "facebook_impressions"]


def market_sales(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Weekly sales per brand and media market of the postal code; lines without a market are left out."""
    where = places.distinct()
    return (lines.join(where, "postal_code").groupBy("brand", F.col("dma_name").alias("market"),
                                                    week_start("order_date").alias("week"))
            .agg(F.sum("sales").alias("sales")))


def market_ratings(ratings: DataFrame, places: DataFrame) -> DataFrame:
    """Mean rating points per brand, market and week; a missing value counts as 0."""
    markets = places.select("dma_name").distinct().select(
        feeds.market_key("dma_name").alias("name"), F.col("dma_name").alias("market"))
    mean = lambda c: F.avg(F.coalesce(c, F.lit(0.0)))
    return (ratings.withColumn("name", feeds.market_key("dma")).join(markets, "name")
            .groupBy("brand", "market", F.col("date").alias("week"))
            .agg(mean("tv_grp").alias("national_tv_grp"), mean("magazine_grp").alias("magazine_grp")))


def market_weeks(spark: SparkSession, base: str) -> DataFrame:
    """The weekly modelling table per brand and market, for markets with a rating of the brand.

    Sales and ratings are the market's own, 0 in weeks without any. All other
    terms repeat the brand's weekly table.
    """
    places = load(spark, base, "postal_markets")
    lines = cleaning.clean_lines(load(spark, base, "order_lines"), ["brand", "postal_code", "order_date", "sales"])
    ratings = cut_lineage(market_ratings(load(spark, base, "offline_ratings"), places), "ratings")
    # The brand's own sales aren't needed here, so that order lines are read once.
    no_sales = spark.createDataFrame([], "brand string, week date, sales decimal(28,2)")
    brand_weeks = stack.weekly_stack(spark, base, {"sales": no_sales}).select(
        "brand", "week", *[F.col(t).cast("double").alias(t) for t in model.TERMS if t not in MARKET_TERMS])
    keys = ["brand", "market", "week"]
    rows = (reshape.spine(ratings, ["brand", "market"]).join(market_sales(lines, places), keys, "left")
            .join(ratings, keys, "left").join(brand_weeks, ["brand", "week"]))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ["sales", *MARKET_TERMS]}
    return rows.withColumns(filled).select(*keys, "sales", *model.TERMS)


def model_fit_by_market(spark: SparkSession, base: str) -> DataFrame:
    """Write the weekly table and the regression's coefficients per brand and market; return the latter."""
    out = new_work_dir(spark, "model_fit_by_market")
    with work_tables(spark):
        materialize(market_weeks(spark, base), f"{out}/market_weeks")
    fitted = crossproducts.fit_series(
        spark.read.parquet(f"{out}/market_weeks"), ["brand", "market"], "sales", model.TERMS)
    materialize(fitted, f"{out}/coefficients")
    return spark.read.parquet(f"{out}/coefficients")


def numbered_variants(st: DataFrame) -> DataFrame:
    """Every variant of each brand's media variables, with the series' weeks and values as arrays.

    Carry-over is worked out once per retention; lags shift its result.
    """
    series = media.series_arrays(stack_media_long(st), ["brand", "variable"], "week", ["raw"])
    listed = lambda values, name: F.posexplode(F.array(*map(F.lit, values))).alias(f"{name}_place", name)
    keys = ["brand", "variable", "week"]
    carried = (series.select(*keys, "raw", listed(RETENTIONS, "retention"))
               .withColumn("carried", media.adstock_array(F.col("raw"), F.col("retention"))).drop("raw"))
    lagged = (carried.select("*", listed(LAGS, "lag"))
              .withColumn("carried", media.shift(F.col("carried"), F.col("lag"))))
    number = (F.col("lag_place") * len(RETENTIONS) + F.col("retention_place")) * len(ALPHAS) + F.col("alpha_place") + 1
    return lagged.select("*", listed(ALPHAS, "alpha")).select(
        "brand", "variable", number.cast("int").alias("variant"), "lag", "retention", "alpha", "week",
        F.transform("carried", lambda c: media.saturate(c, F.col("alpha"))).alias("value"))


def choose_variants(st: DataFrame, variants: DataFrame) -> DataFrame:
    """Per brand, the variants with which the regression fits best, chosen one variable at a time.

    All weeks that are complete in the model's columns count. Each task has one
    brand's 208 weeks and its 216 variants of them.
    """
    pickle_by_value(crossproducts, regression, sys.modules[__name__])
    fixed, order = list(model.BASE_TERMS), list(CHOSEN_IN_ORDER)

    def choose(weeks: pd.DataFrame, options: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        used = weeks.drop(columns=["brand", "week"]).notna().all(axis=1).to_numpy()
        options, weeks = options.sort_values(["variable", "variant"]), weeks[used]
        groups = [options[options["variable"] == v] for v in order]
        found = crossproducts.choose_forward(
            weeks[fixed].to_numpy(float), weeks["sales"].to_numpy(float),
            [np.stack(g["value"].to_list()).astype(float)[:, used].T for g in groups])
        rows = []
        for variable, group, (place, r2) in zip(order, groups, found):
            taken = [None] * 4 if place is None else list(group[["variant", "lag", "retention", "alpha"]].iloc[place])
            rows.append([options["brand"].iloc[0], variable, *taken, r2])
        return pd.DataFrame(rows, columns=["brand", "variable", "variant", "lag", "retention", "alpha", "r2"]).astype(
            {"variant": "Int32", "lag": "Int32", "retention": "Float64", "alpha": "Float64", "r2": "Float64"})

    return model.model_input(st).groupBy("brand").cogroup(variants.groupBy("brand")).applyInPandas(
        choose, "brand string, variable string, variant int, lag int, retention double, alpha double, r2 double")


def with_chosen(st: DataFrame, variants: DataFrame, chosen: DataFrame) -> DataFrame:
    """The weekly table with each media variable in its chosen variant; a variable that adds nothing is 0."""
    values = variants.join(chosen.select("brand", "variable", "variant"), ["brand", "variable", "variant"]).select(
        "brand", "variable", F.inline(F.arrays_zip("week", "value")))
    wide = values.groupBy("brand", "week").pivot("variable", CHOSEN_IN_ORDER).agg(F.first("value"))
    rows = st.drop(*CHOSEN_IN_ORDER).join(wide, ["brand", "week"], "left")
    return rows.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in CHOSEN_IN_ORDER})


def media_variant_selection(spark: SparkSession, base: str) -> DataFrame:
    """Choose each brand's media variants; write them, the model table they make, and its coefficients."""
    out = new_work_dir(spark, "media_variant_selection")
    with work_tables(spark):
        st = cut_lineage(stack.weekly_stack(spark, base))
        materialize(numbered_variants(st), f"{out}/variants")
        variants = spark.read.parquet(f"{out}/variants")
        materialize(choose_variants(st, variants), f"{out}/chosen")
        chosen = spark.read.parquet(f"{out}/chosen")
        materialize(with_chosen(st, variants, chosen), f"{out}/model_table")
        materialize(model.coefficients(model.fit(spark.read.parquet(f"{out}/model_table"))), f"{out}/coefficients")
    return chosen
