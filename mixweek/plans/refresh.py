"""The end-to-end refresh: raw tables to weekly stack, model, report and plan.

Stages run in dependency order and each writes its table below one run
folder. A stage whose table carries a commit marker is skipped, so a rerun
after a stop at any point resumes where it stopped and ends with the same
tables. Later stages read earlier stages from storage, which also cuts the
query lineage at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import new_work_dir
from mixweek.operators import cleaning, periods
from mixweek.plans import budget, channels, feeds, model, stack
from mixweek.plans.feeds import FEED_RULES, validated
from mixweek.sources import is_complete, load, materialize
from mixweek.sources.files import exists

REQUIRED_TABLES = ["order_lines", "event_days", "monthly_indicators", "competitor_spend",
                   "offline_ratings", "markets", "display_delivery", "search_delivery",
                   "social_delivery", "messaging_delivery", "media_spend"]

STAGES = ["order_lines_clean", "sales_weekly_load", "display_refresh", "search_refresh",
          "weekly_stack_build", "model_fit_decompose", "weekly_contributions", "actual_vs_model",
          "channel_report", "budget_plan"]


class MissingInputError(RuntimeError):
    """A raw table the refresh needs is absent."""


class Refresh:
    """One refresh run writing below ``root``."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.base, self.root = spark, base.rstrip("/"), root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> None:
        """Write a stage's table unless a committed copy exists."""
        if not is_complete(self.spark, self.path(name)):
            materialize(build(), self.path(name))

    def check_inputs(self) -> None:
        for name in REQUIRED_TABLES:
            if not exists(self.spark, f"{self.base}/{name}.parquet"):
                raise MissingInputError(f"required input {name} is missing below {self.base}")
            load(self.spark, self.base, name)  # raises when a declared column is missing

    def quarantine_feeds(self) -> None:
        """Write every feed's rejected rows in one job: table, reason and the row as JSON."""
        def rejected() -> DataFrame:
            parts = []
            for table in FEED_RULES:
                rows = validated(self.spark, self.base, table).where(F.col("reason").isNotNull())
                parts.append(rows.select(F.lit(table).alias("table_name"), "reason",
                                         F.to_json(F.struct(*[c for c in rows.columns if c != "reason"]))
                                         .alias("record")))
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out
        if not is_complete(self.spark, self.path("feed_quarantine")):
            materialize(rejected(), self.path("feed_quarantine"), partition_by=["table_name"])

    def run(self, stop_after: str | None = None) -> DataFrame:
        spark, base = self.spark, self.base
        self.check_inputs()
        self.quarantine_feeds()

        def raw_lines() -> DataFrame:
            return load(spark, base, "order_lines")

        builders: dict[str, Callable[[], DataFrame]] = {
            "order_lines_clean": lambda: cleaning.clean_lines(raw_lines()),
            "sales_weekly_load": lambda: periods.weekly_total(
                self.table("order_lines_clean"), "order_date", "sales", ["brand"]),
            "display_refresh": lambda: feeds.display_weekly(load(spark, base, "display_delivery")),
            "search_refresh": lambda: feeds.search_weekly(load(spark, base, "search_delivery")),
            "weekly_stack_build": lambda: stack.weekly_stack(spark, base, {
                "sales": self.table("sales_weekly_load"), "display": self.table("display_refresh"),
                "search": self.table("search_refresh")}),
            "model_fit_decompose": lambda: model.fit(self.table("weekly_stack_build")),
            "weekly_contributions": lambda: model.weekly_contributions_of(
                self.table("weekly_stack_build"), self.table("model_fit_decompose")),
            "actual_vs_model": lambda: model.actual_vs_model_of(
                self.table("weekly_stack_build"), self.table("model_fit_decompose")),
            "channel_report": lambda: channels.channel_report_of(
                self.table("weekly_contributions"), load(spark, base, "media_spend"),
                self.table("model_fit_decompose").select("brand").distinct()),
            "budget_plan": lambda: budget.plan_rows(budget.allocations(
                budget.curves_of(self.table("weekly_contributions"), load(spark, base, "media_spend")),
                [1.0])),
        }
        self.stage("order_lines_rejects", lambda: cleaning.rejected_lines(raw_lines()))
        for name in STAGES:
            self.stage(name, builders[name])
            if name == stop_after:
                break
        return self.summary()

    def summary(self) -> DataFrame:
        """Rows per completed stage, as the stage would give them."""
        counts = []
        for name in STAGES:
            if not is_complete(self.spark, self.path(name)):
                continue
            t = self.table(name)
            if name == "model_fit_decompose":
                t = t.select(*model.COEFFICIENT_COLUMNS)
            counts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows"))
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def run_refresh(spark: SparkSession, base: str, root: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the refresh of ``base`` into ``root``."""
    return Refresh(spark, base, root).run(stop_after)


def full_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Run every stage from raw tables to the budget plan; one row per stage.

    Give the ``run_dir`` of a stopped run to skip the stages that it finished.
    """
    return run_refresh(spark, base, run_dir or new_work_dir(spark, "full_refresh"))
