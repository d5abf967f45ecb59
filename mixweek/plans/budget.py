"""Budget planning jobs: response curves, reallocation and scenario reports.

A brand's response curve per channel passes through last year's point:
``s0`` is its 2017 media spend on the channel and ``r0`` the contribution
the model credits the channel with in 2017. Reallocation keeps the brand's
total and moves at most 30% of any channel's spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek.config import CHANNEL_ALPHA, CHANNEL_TERMS, cut_lineage, new_work_dir, work_tables
from mixweek.functions.numbers import safe_ratio
from mixweek.functions.text import name_key_trimmed
from mixweek.operators import planning
from mixweek.plans import model
from mixweek.plans.media import lookup
from mixweek.sources import load, materialize

PLAN_YEAR = 2017
FORECAST_YEAR = 2016
SCENARIO_RATIOS = [0.8, 1.0, 1.2]
LOWER, UPPER = 0.7, 1.3


def curves_of(contrib: DataFrame, spend: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Response curves (s0, r0, alpha) per brand and channel with positive spend."""
    s0 = spend.where(F.year("period") == year).groupBy("brand", "channel").agg(
        F.sum("spend").cast("double").alias("s0"))
    r0 = contrib.where((F.year("week") == year) & F.col("term").isin(list(CHANNEL_TERMS))) \
        .withColumn("channel", lookup(CHANNEL_TERMS, F.col("term"))) \
        .groupBy("brand", "channel").agg(F.sum("value").alias("r0"))
    out = s0.where(F.col("s0") > 0).join(r0, ["brand", "channel"], "left")
    return out.withColumn("alpha", lookup(CHANNEL_ALPHA, F.col("channel"), 1.0))


def model_parts(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Weekly contributions and fitted sales of the per-brand model."""
    st, fitted = model.stack_and_fit(spark, base)
    return model.weekly_contributions_of(st, fitted), model.actual_vs_model_of(st, fitted)


def response_curves(spark: SparkSession, base: str) -> DataFrame:
    """Per brand and channel: 2017 spend s0, 2017 model contribution r0 and power alpha."""
    contrib, _ = model_parts(spark, base)
    return curves_of(contrib, load(spark, base, "media_spend"))


def allocations(curves: DataFrame, ratios: list[float]) -> DataFrame:
    """Optimal spend per brand, budget ratio and channel.

    Channels without a positive ``r0`` are held at ``s0``; the rest share
    ``ratio`` times their current total.
    """
    optimise = F.coalesce(F.col("r0") > 0, F.lit(False))
    per = curves.withColumn("optimise", optimise).select(
        "*", F.explode(F.array(*[F.lit(float(r)) for r in ratios])).alias("budget_ratio"))
    budgets = per.where("optimise").groupBy("brand", "budget_ratio").agg(
        (F.sum("s0") * F.first("budget_ratio")).alias("budget"))
    per = per.join(budgets, ["brand", "budget_ratio"], "left").withColumn(
        "budget", F.coalesce("budget", F.lit(0.0)))
    solved = planning.allocate_groups(per, ["brand", "budget_ratio"], "budget", LOWER, UPPER)
    contribution = F.col("r0") * F.pow(F.col("spend") / F.col("s0"), F.col("alpha"))
    return solved.withColumn("contribution", contribution)


def plan_rows(alloc: DataFrame) -> DataFrame:
    """Original and optimised rows per brand and channel (budget ratio 1)."""
    one = alloc.where(F.col("budget_ratio") == 1.0)
    original = one.select("brand", "channel", F.lit("Original").alias("scenario"),
                          F.col("s0").alias("spend"), F.col("r0").alias("contribution"))
    optimized = one.select("brand", "channel", F.lit("Optimized").alias("scenario"),
                           "spend", "contribution")
    rows = original.unionByName(optimized)
    return rows.withColumn("efficiency", safe_ratio(F.col("contribution"), F.col("spend")))


def budget_plan_frame(spark: SparkSession, base: str) -> DataFrame:
    return plan_rows(allocations(response_curves(spark, base), [1.0]))


def budget_plan(spark: SparkSession, base: str) -> DataFrame:
    """Write response curves, the plan and the feasibility flags; return the plan."""
    out = new_work_dir(spark, "budget_plan")
    materialize(response_curves(spark, base), f"{out}/response_curves")
    curves = spark.read.parquet(f"{out}/response_curves")
    materialize(allocations(curves, [1.0]), f"{out}/allocation")
    alloc = spark.read.parquet(f"{out}/allocation")
    materialize(alloc.groupBy("brand").agg(F.min("feasible").alias("feasible")), f"{out}/feasibility")
    materialize(plan_rows(alloc), f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")


def portfolio_plan(curves: DataFrame) -> DataFrame:
    """Spend per brand and channel if all brands share one budget, and the brand's new budget over its present one."""
    plan = planning.allocate_shared(curves, ["brand", "channel"], LOWER, UPPER)
    brand = Window.partitionBy("brand")
    return plan.select(
        "brand", "channel", F.col("s0").alias("current_spend"), "spend", F.col("r0").alias("current_contribution"),
        (F.col("r0") * F.pow(F.col("spend") / F.col("s0"), F.col("alpha"))).alias("contribution"),
        (F.sum("spend").over(brand) / F.sum("s0").over(brand)).alias("brand_budget_ratio"))


def portfolio_budget_plan(spark: SparkSession, base: str) -> DataFrame:
    """Share one media budget among all brands and channels; write and return the plan.

    Shows which brands deserve more money and which less: money moves to
    wherever the next unit returns most, by at most 30% of a channel's spend.
    """
    path = f"{new_work_dir(spark, 'portfolio_budget_plan')}/plan"
    with work_tables(spark):
        materialize(portfolio_plan(cut_lineage(response_curves(spark, base), "curves")), path)
    return spark.read.parquet(path)


def budget_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Reallocation at 80%, 100% and 120% of each brand's current media budget."""
    alloc = allocations(response_curves(spark, base), SCENARIO_RATIOS)
    return alloc.select("brand", "budget_ratio", "channel", "spend", "contribution", "feasible")


def forecast_of(curves: DataFrame, plan: DataFrame) -> DataFrame:
    """Contribution that each response curve forecasts for a spend plan.

    ``plan`` has ``brand``, ``channel`` and ``spend``, in any number of rows
    per channel (weeks or campaigns, for instance), which are added up. A
    channel that the plan leaves out gets no spend; one without a response
    curve has no forecast and is left out.
    """
    plan = plan.groupBy("brand", "channel").agg(F.sum("spend").cast("double").alias("plan_spend"))
    out = curves.join(plan, ["brand", "channel"], "left").withColumn(
        "plan_spend", F.coalesce("plan_spend", F.lit(0.0)))
    forecast = F.col("r0") * F.pow(F.col("plan_spend") / F.col("s0"), F.col("alpha"))
    return out.select("brand", "channel", "s0", "r0", "alpha", "plan_spend",
                      forecast.alias("forecast_contribution"))


def plan_forecast(spark: SparkSession, base: str, plan: DataFrame | None = None) -> DataFrame:
    """Forecast channel contributions for a spend plan, by default each brand's spend in 2016."""
    if plan is None:
        plan = load(spark, base, "media_spend").where(F.year("period") == FORECAST_YEAR)
    return forecast_of(response_curves(spark, base), plan)


def check_plans(plans: DataFrame, curves: DataFrame) -> DataFrame:
    """Plan rows with the channel's usual name and, for rows that can't be forecast, the ``reason``."""
    known = curves.select("brand", name_key_trimmed("channel").alias("_key"), F.col("channel").alias("_channel"))
    spend = F.col("spend").cast("double")
    reason = (F.when(F.col("plan").isNull(), "no plan name")
              .when(spend.isNull() | F.isnan(spend) | (spend == float("inf")), "no spend")
              .when(spend < 0, "negative spend")
              .when(F.col("_channel").isNull(), "no response curve"))
    return (plans.select("plan", "brand", "channel", "spend", name_key_trimmed("channel").alias("_key"))
            .join(known, ["brand", "_key"], "left")
            .select("plan", "brand", F.coalesce("_channel", "channel").alias("channel"), spend.alias("spend"),
                    reason.alias("reason")))


def forecast_plans(curves: DataFrame, checked: DataFrame) -> DataFrame:
    """Forecast per plan and response curve of the brands that the plan names.

    Repeated rows add up. A curve that the plan leaves out gets no spend.
    """
    spend = checked.where("reason IS NULL").groupBy("plan", "brand", "channel").agg(F.sum("spend").alias("spend"))
    covered = checked.where("plan IS NOT NULL").select("plan", "brand").distinct().join(curves, "brand")
    out = covered.join(spend, ["plan", "brand", "channel"], "left").fillna(0.0, ["spend"])
    forecast = F.col("r0") * F.pow(F.col("spend") / F.col("s0"), F.col("alpha"))
    return out.select("plan", "brand", "channel", "s0", "r0", "alpha", "spend", forecast.alias("contribution"))


def plan_totals(forecasts: DataFrame, avm: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Spend, media contribution, efficiency and total yearly sales per plan and brand."""
    fitted = avm.where(F.year("week") == year).groupBy("brand").agg(F.sum("predicted_sales").alias("fitted"))
    per = forecasts.groupBy("plan", "brand").agg(
        F.sum("spend").alias("spend"), F.coalesce(F.sum("contribution"), F.lit(0.0)).alias("contribution"),
        F.coalesce(F.sum("r0"), F.lit(0.0)).alias("now"))
    return per.join(fitted, "brand", "left").select(
        "plan", "brand", "spend", "contribution",
        safe_ratio(F.col("contribution"), F.col("spend")).alias("efficiency"),
        (F.col("fitted") - F.col("now") + F.col("contribution")).alias("total_sales"))


def supplied_plan_forecast(spark: SparkSession, base: str, plans: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Forecast media contribution and total yearly sales for spend plans, given as plan, brand, channel and spend.

    Writes the forecast per channel, and the plan rows set aside with their
    reason, to the run folder. Channels match ignoring case and outer spaces.
    """
    out = run_dir or new_work_dir(spark, "supplied_plan_forecast")
    with work_tables(spark):
        contrib, avm = model_parts(spark, base)
        curves = cut_lineage(curves_of(contrib, load(spark, base, "media_spend")), "curves")
        checked = cut_lineage(check_plans(plans, curves), "checked")
        materialize(checked.where("reason IS NOT NULL"), f"{out}/set_aside")
        materialize(forecast_plans(curves, checked), f"{out}/channels")
        materialize(plan_totals(spark.read.parquet(f"{out}/channels"), avm), f"{out}/plans")
    return spark.read.parquet(f"{out}/plans")


def scenario_summary_of(plan: DataFrame, avm: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    per = plan.groupBy("brand", "scenario").agg(F.sum("spend").alias("spend"),
                                                F.sum("contribution").alias("contribution"))
    fitted = avm.where(F.year("week") == year).groupBy("brand").agg(
        F.sum("predicted_sales").alias("_fitted"))
    original = per.where(F.col("scenario") == "Original").select(
        "brand", F.col("contribution").alias("_orig"))
    out = per.join(fitted, "brand", "left").join(original, "brand", "left")
    base_sales = F.col("_fitted") - F.col("_orig")
    return out.select("brand", "scenario", "spend", "contribution",
                      safe_ratio(F.col("contribution"), F.col("spend")).alias("efficiency"),
                      (base_sales + F.col("contribution")).alias("total_sales"))


def scenario_summary(spark: SparkSession, base: str) -> DataFrame:
    """Spend, contribution, efficiency and total sales of the original and optimised plans."""
    contrib, avm = model_parts(spark, base)
    curves = curves_of(contrib, load(spark, base, "media_spend"))
    return scenario_summary_of(plan_rows(cut_lineage(allocations(curves, [1.0]))), avm)


def scenario_spend(spark: SparkSession, base: str) -> DataFrame:
    """How the optimised plan shifts each channel's spend."""
    plan = budget_plan_frame(spark, base)
    wide = plan.groupBy("brand", "channel").pivot("scenario", ["Original", "Optimized"]).agg(
        F.first("spend"))
    return wide.select("brand", "channel", F.col("Original").alias("original_spend"),
                       F.col("Optimized").alias("optimized_spend"),
                       (F.col("Optimized") - F.col("Original")).alias("change"),
                       safe_ratio(F.col("Optimized"), F.col("Original")).alias("change_ratio"))


def scenario_range(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest value of each plan measure across the two scenarios."""
    summary = scenario_summary(spark, base)
    measures = ["spend", "contribution", "efficiency", "total_sales"]
    long = summary.unpivot(["brand", "scenario"], measures, "measure", "value")
    return long.groupBy("brand", "measure").agg(F.min("value").alias("min_value"),
                                                F.max("value").alias("max_value"))


CURVE_GRID = [round(0.5 + 0.1 * i, 1) for i in range(11)]


def response_curve_grid(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's response curve sampled from 50% to 150% of its 2017 spend.

    Per brand, channel and spend ratio: the spend, the forecast contribution
    ``r0 * ratio ** alpha`` and the marginal return ``alpha * r0 / s0 *
    ratio ** (alpha - 1)``, the data behind response-curve charts. Channels
    without a contribution (dropped term) have null forecasts.
    """
    curves = response_curves(spark, base)
    grid = curves.select("brand", "channel", "s0", "r0", "alpha",
                         F.explode(F.array(*[F.lit(r) for r in CURVE_GRID])).alias("spend_ratio"))
    ratio, alpha = F.col("spend_ratio"), F.col("alpha")
    return grid.select(
        "brand", "channel", "spend_ratio", (F.col("s0") * ratio).alias("spend"),
        (F.col("r0") * F.pow(ratio, alpha)).alias("contribution"),
        (alpha * F.col("r0") / F.col("s0") * F.pow(ratio, alpha - 1)).alias("marginal_return"))
