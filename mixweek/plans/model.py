"""Model jobs: fit the weekly sales regression per brand and decompose it.

The regression explains a brand's weekly sales by calendar drivers,
consumer confidence, its own media activity and competitor spend:

    sales = b0 + b1 july_4th + b2 black_friday + b3 cci + b4 sales_event
            + b5 national_tv_grp + b6 paid_search + b7 wechat + b8 magazine_grp
            + b9 display_impressions + b10 facebook_impressions + b11 comp_media_spend

Each term's weekly contribution is its coefficient times its value; the
contributions of a week add up to the fitted sales.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek.config import SPAN_END, cut_lineage, new_work_dir, work_tables
from mixweek.functions.dates import add_weeks
from mixweek.functions.numbers import round_half_away, safe_ratio
from mixweek.operators import regression
from mixweek.plans import media, stack
from mixweek.sources import materialize, write_csv

# Regressors of the final model, in the order they enter it.
TERMS = ["july_4th", "black_friday", "cci", "sales_event", "national_tv_grp", "paid_search",
         "wechat", "magazine_grp", "display_impressions", "facebook_impressions", "comp_media_spend"]
BASE_TERMS = TERMS[:4]
# Terms added one at a time by the nested models 2 to 8.
LADDER_ADDITIONS = TERMS[4:]
HOLDOUT_START = _dt.date(2017, 1, 2)

COEFFICIENT_COLUMNS = ["brand", "term", "estimate", "n_weeks"]


def model_input(st: DataFrame) -> DataFrame:
    """The stack columns the model reads, as doubles."""
    return st.select("brand", "week", F.col("sales").cast("double").alias("sales"),
                     *[F.col(t).cast("double").alias(t) for t in TERMS])


def fit(st: DataFrame) -> DataFrame:
    """The final model per brand: one row per brand and term with inference."""
    return regression.fit_models(model_input(st), ["brand"], "sales", {1: TERMS}).drop("model")


def coefficients(fitted: DataFrame) -> DataFrame:
    return fitted.select(*COEFFICIENT_COLUMNS)


def weekly_contributions_of(st: DataFrame, fitted: DataFrame) -> DataFrame:
    return regression.contributions(model_input(st), fitted, ["brand"], "week", TERMS)


def actual_vs_model_of(st: DataFrame, fitted: DataFrame) -> DataFrame:
    return regression.predictions(model_input(st), fitted, ["brand"], "week", "sales", TERMS)


def stack_and_fit(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The weekly stack and its fit, each computed once and checkpointed."""
    st = cut_lineage(stack.weekly_stack(spark, base))
    return st, cut_lineage(fit(st))


def model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the weekly sales regression per brand."""
    _, fitted = stack_and_fit(spark, base)
    return coefficients(fitted)


def weekly_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's fitted weekly sales decomposed by model term (long form)."""
    st, fitted = stack_and_fit(spark, base)
    return weekly_contributions_of(st, fitted)


def actual_vs_model(spark: SparkSession, base: str) -> DataFrame:
    """Actual weekly sales beside the model's fitted sales, per brand."""
    st, fitted = stack_and_fit(spark, base)
    return actual_vs_model_of(st, fitted)


def mape_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """In-sample mean absolute percentage error per brand."""
    return regression.mape(actual_vs_model(spark, base), ["brand"], "sales", "predicted_sales")


def coefficient_inference(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients with standard errors, t statistics and p-values per brand."""
    _, fitted = stack_and_fit(spark, base)
    return fitted.select("brand", "term", "estimate", "std_error", "t_value", "p_value")


def fit_quality(spark: SparkSession, base: str) -> DataFrame:
    """R², adjusted R², residual error, F statistic and residual quartiles per brand."""
    st, fitted = stack_and_fit(spark, base)
    return regression.fit_statistics(actual_vs_model_of(st, fitted), fitted, ["brand"], "sales")


def growth_drivers(contrib: DataFrame, avm: DataFrame) -> DataFrame:
    """How much each model term and the unexplained rest added to sales since the year before.

    Growth is a share of the year before's sales, so that a year's drivers add
    up to the growth of sales. Years without a year before them are left out.
    """
    rest = avm.select("brand", "week", F.lit("unexplained").alias("driver"),
                      (F.col("sales") - F.col("predicted_sales")).alias("value"))
    yearly = (contrib.select("brand", "week", F.col("term").alias("driver"), "value").unionByName(rest)
              .groupBy("brand", F.year("week").alias("year"), "driver").agg(F.sum("value").alias("contribution")))
    sales = avm.groupBy("brand", F.year("week").alias("year")).agg(F.sum("sales").alias("sales"))
    years = Window.partitionBy("brand", "driver").orderBy("year")
    before = F.lag(F.struct("year", "contribution", "sales")).over(years)
    gain = F.col("contribution") - F.col("before.contribution")
    return (yearly.join(sales, ["brand", "year"]).withColumn("before", before)
            .where(F.col("before.year") == F.col("year") - 1)
            .select("brand", "year", "driver", "contribution",
                    F.col("before.contribution").alias("previous_contribution"),
                    round_half_away(safe_ratio(gain, F.col("before.sales")), 4).alias("growth")))


def sales_growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Explain each brand's sales growth from year to year by the terms of its model."""
    st, fitted = stack_and_fit(spark, base)
    return growth_drivers(weekly_contributions_of(st, fitted), actual_vs_model_of(st, fitted))


def model_ladder(spark: SparkSession, base: str) -> DataFrame:
    """Eight nested models per brand, adding one media term at a time.

    All eight are fitted in the same task per brand, on the same weeks.
    """
    models = {1: BASE_TERMS}
    for i, term in enumerate(LADDER_ADDITIONS, start=2):
        models[i] = models[i - 1] + [term]
    st = cut_lineage(stack.weekly_stack(spark, base))
    fitted = regression.fit_models(model_input(st), ["brand"], "sales", models)
    per = fitted.where(F.col("position") == 0)
    n = F.col("n_weeks").cast("double")
    k = F.col("n_terms").cast("double")
    r2 = F.when(F.col("tss") != 0, F.lit(1.0) - F.col("rss") / F.col("tss"))
    adj = F.when((F.col("tss") != 0) & (n != k), F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - k))
    return per.select("brand", "model", "n_weeks", "n_terms", r2.alias("r2"), adj.alias("adj_r2"))


def holdout_forecast(spark: SparkSession, base: str, start: _dt.date = HOLDOUT_START) -> DataFrame:
    """Fit on weeks before ``start`` and predict the complete weeks from ``start`` on."""
    st = cut_lineage(stack.weekly_stack(spark, base))
    train = st.where(F.col("week") < F.lit(start))
    fitted = cut_lineage(regression.fit_models(model_input(train), ["brand"], "sales", {1: TERMS}))
    usable = fitted.where(F.col("n_weeks") > 0)
    test = st.where(F.col("week") >= F.lit(start))
    return regression.predictions(model_input(test), usable, ["brand"], "week", "sales", TERMS)


def transformed_stack(st: DataFrame) -> DataFrame:
    """The stack with the six media columns replaced by their transformed values."""
    long = media.model_variables(st)
    wide = long.groupBy("brand", "week").pivot("variable", media.MEDIA_VARIABLES).agg(F.first("value"))
    return st.drop(*media.MEDIA_VARIABLES).join(wide, ["brand", "week"], "left")


def continued_stack(st: DataFrame, weeks: int = 52) -> DataFrame:
    """The stack and the ``weeks`` after it, without sales: the last year's media, events and holidays again.

    Consumer confidence stays at each brand's last known value.
    """
    series = Window.partitionBy("brand").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = (st.withColumn("cci", F.last("cci", ignorenulls=True).over(series))
             .where(F.col("week") > F.lit(SPAN_END - _dt.timedelta(weeks=weeks)))
             .withColumns({"week": add_weeks("week", weeks), "sales": F.lit(None).cast(st.schema["sales"].dataType)}))
    return st.unionByName(ahead)


def next_year_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's weekly sales in the year after the data if it repeats its last media plan.

    The model on transformed media learns from the whole span. Media are
    transformed over the continued series, so late advertising acts on.
    """
    st = transformed_stack(continued_stack(cut_lineage(stack.weekly_stack(spark, base))))
    out = regression.forecast_models(model_input(st), ["brand"], "week", "sales", TERMS,
                                     SPAN_END + _dt.timedelta(weeks=1))
    return out.select("brand", "week", "predicted_sales", "std_error")


def model_fit_transformed(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the coefficients of the regression on transformed media, per brand."""
    with work_tables(spark):
        st = transformed_stack(cut_lineage(stack.weekly_stack(spark, base)))
        path = f"{new_work_dir(spark, 'model_fit_transformed')}/coefficients"
        materialize(coefficients(fit(st)), path)
    return spark.read.parquet(path)


def model_fit_decompose(spark: SparkSession, base: str) -> DataFrame:
    """Fit per brand and write coefficients, contributions, fitted sales and scores.

    The stack is stored first and every output is computed from the stored
    copy, so the feeds are rolled up once. Contributions and actual versus
    fitted sales are also exported as CSV with a header.
    """
    out = new_work_dir(spark, "model_fit_decompose")
    materialize(stack.weekly_stack(spark, base), f"{out}/weekly_stack")
    st = spark.read.parquet(f"{out}/weekly_stack")
    materialize(fit(st), f"{out}/fit")
    fitted = spark.read.parquet(f"{out}/fit")
    materialize(weekly_contributions_of(st, fitted), f"{out}/weekly_contributions")
    materialize(actual_vs_model_of(st, fitted), f"{out}/actual_vs_model")
    avm = spark.read.parquet(f"{out}/actual_vs_model")
    scores = regression.fit_statistics(avm, fitted, ["brand"], "sales").join(
        regression.mape(avm, ["brand"], "sales", "predicted_sales"), "brand")
    materialize(scores, f"{out}/fit_scores")
    write_csv(spark.read.parquet(f"{out}/weekly_contributions"), f"{out}/export/contributions_csv")
    write_csv(avm, f"{out}/export/actual_vs_model_csv")
    return coefficients(fitted)
