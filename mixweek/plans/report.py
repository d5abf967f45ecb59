"""The media and plan sheets of the presentation, for every brand at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixweek.config import cut_lineage, new_work_dir, work_tables
from mixweek.operators import attribution, filters
from mixweek.plans import budget, channels, model
from mixweek.sources import load, materialize

# Members in the order in which the sheets show them.
GROUP_ORDER = ["media", "events", "base", "competitor"]
CHANNEL_ORDER = ["Facebook", "Magazine", "Wechat", "Display", "National TV", "Paid Search"]
SCENARIO_ORDER = ["Original", "Optimized"]
# Channels whose activity is counted in impressions, and so can be compared.
IMPRESSION_CHANNELS = ["Display", "Facebook"]


def sheet(df: DataFrame, name: str, member: str, value: str, order: Column) -> DataFrame:
    """One sheet's rows: members numbered from 1 by ``order``, missing values last, ties by name."""
    place = F.row_number().over(Window.partitionBy("brand").orderBy(order.asc_nulls_last(), member))
    return df.select("brand", F.lit(name).alias("sheet"), place.alias("position"), F.col(member).alias("member"),
                     F.col(value).alias("value"))


def listed(member: str, members: list[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, members)), F.col(member))


def sheets(shares: DataFrame, report: DataFrame, plans: DataFrame) -> list[DataFrame]:
    """All sheets, from each brand's contribution shares, channel report and plan summary."""
    return [
        sheet(filters.keep(shares, "group", GROUP_ORDER), "contribution share", "group", "share", listed("group", GROUP_ORDER)),
        sheet(report, "media share", "channel", "share", listed("channel", CHANNEL_ORDER)),
        sheet(report, "channel efficiency", "channel", "efficiency", -F.col("contribution")),
        sheet(filters.keep(report, "channel", IMPRESSION_CHANNELS), "channel effectiveness", "channel", "effectiveness",
              F.col("contribution")),
        *[sheet(plans, f"plan {measure.replace('_', ' ')}", "scenario", measure, listed("scenario", SCENARIO_ORDER))
          for measure in ("efficiency", "contribution", "total_sales")]]


def media_report(spark: SparkSession, base: str) -> DataFrame:
    """Write every sheet as a table of its own and return them all in one."""
    with work_tables(spark):
        st, fitted = model.stack_and_fit(spark, base)
        contrib = cut_lineage(model.weekly_contributions_of(st, fitted), "contributions")
        spend = load(spark, base, "media_spend")
        shares = attribution.share(channels.contribution_groups_of(contrib), "contribution", ["brand"])
        report = cut_lineage(channels.channel_report_of(contrib, spend, fitted.select("brand").distinct()), "report")
        plan = budget.plan_rows(cut_lineage(budget.allocations(budget.curves_of(contrib, spend), [1.0]), "plan"))
        plans = cut_lineage(budget.scenario_summary_of(plan, model.actual_vs_model_of(st, fitted)), "plans")
        out = f"{new_work_dir(spark, 'media_report')}/sheets"
        materialize(reduce(DataFrame.unionByName, sheets(shares, report, plans)), out, ["sheet"])
    return spark.read.parquet(out).select("brand", "sheet", "position", "member", "value")
