"""Bringing the modelling table and the sales model up to date after restated deliveries.

Agencies deliver display and search weeks again with corrected figures. Of
the stored weekly table only the rows of weeks whose figures changed get new
values, and only brands with such weeks are written and fitted again:

    deliveries -> changed weeks -> stored weekly rows -> brands to fit again

Each brand has a folder of its own in the stored tables, so the others' files
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek.config import cut_lineage, new_work_dir, work_tables
from mixweek.operators import refresh
from mixweek.plans import feeds, model, stack
from mixweek.sources import is_complete, load, materialize, overwrite_periods

REPORT_COLUMNS = ["brand", "term", "previous_estimate", "estimate", "previous_contribution", "contribution",
                  "weeks_changed"]


def series() -> Column:
    """Name of a brand's folder in the stored tables, whatever characters the brand has."""
    return F.xxhash64("brand").alias("series")


def fingerprint(weekly: DataFrame) -> DataFrame:
    """One number per brand that changes with any value of its weekly rows."""
    return weekly.groupBy("brand").agg(F.bit_xor(F.xxhash64(*stack.STACK_COLUMNS)).alias("fitted_on"))


def model_terms(weekly: DataFrame) -> DataFrame:
    """Each brand's coefficients, what each term adds to sales, and the fingerprint of the rows fitted."""
    fitted = cut_lineage(model.fit(weekly).select("brand", "term", "estimate"), "fit")
    sums = model.weekly_contributions_of(weekly, fitted).groupBy("brand", "term").agg(
        F.sum("value").alias("contribution"))
    return fitted.join(sums, ["brand", "term"], "left").join(fingerprint(weekly), "brand")


def restated_rows(weekly: DataFrame, delivered: list[DataFrame]) -> DataFrame:
    """Weekly rows whose delivered figures are no longer those stored, with the new figures."""
    fill, new = stack.fill_values(), {}
    for feed in delivered:
        names = [c for c in feed.columns if c not in ("brand", "week")]
        weekly = weekly.join(feed.select("brand", "week", *[F.col(c).alias(f"new_{c}") for c in names]),
                             ["brand", "week"], "left")
        new |= {c: F.coalesce(f"new_{c}", fill[c]) for c in names}
    same = F.struct(*new).eqNullSafe(F.struct(*[value.alias(c) for c, value in new.items()]))
    return weekly.where(~same).select(*[new.get(c, F.col(c)).alias(c) for c in stack.STACK_COLUMNS])


class ModelTables:
    """The weekly table and the model terms of a run folder, and both as first delivered."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.weekly, self.terms = f"{run_dir}/weekly_stack", f"{run_dir}/model_terms"
        self.first_weekly, self.first_terms = f"{run_dir}/first/weekly_stack", f"{run_dir}/first/model_terms"

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path).drop("series")

    def start(self, first: DataFrame) -> None:
        """Store the state before restatement; steps that an earlier call finished are skipped."""
        if not is_complete(self.spark, self.first_weekly):
            materialize(first, self.first_weekly)
        if not is_complete(self.spark, self.first_terms):
            materialize(model_terms(self.read(self.first_weekly)), self.first_terms)
        for source, target in [(self.first_weekly, self.weekly), (self.first_terms, self.terms)]:
            if not is_complete(self.spark, target):
                materialize(self.read(source).select("*", series()).repartition("series"), target, ["series"])

    def restate(self, delivered: list[DataFrame]) -> None:
        """Replace restated weeks, then fit the brands whose weekly rows the stored model doesn't know.

        Comparing fingerprints also finds brands that a stopped call updated
        but didn't fit. Figures that are stored already change nothing.
        """
        stored = self.read(self.weekly)
        changed = cut_lineage(restated_rows(stored, delivered), "restated")
        touched = stored.join(changed.select("brand").distinct(), "brand", "left_semi")
        self.replace(refresh.replace_periods(touched, changed, ["brand", "week"]), self.weekly)
        stored = self.read(self.weekly)
        known = self.read(self.terms).select("brand", "fitted_on").distinct()
        stale = cut_lineage(fingerprint(stored).join(known, ["brand", "fitted_on"], "left_anti"), "stale")
        self.replace(model_terms(stored.join(stale.select("brand"), "brand", "left_semi")), self.terms)

    def replace(self, rows: DataFrame, path: str) -> None:
        # Stored first, as the new rows are partly read from the table that they go to.
        rows = cut_lineage(rows.select("*", series()), "rows")
        if not rows.isEmpty():
            overwrite_periods(rows.repartition("series"), path, ["series"])

    def report(self) -> DataFrame:
        """Each model term before and after, and how many of the brand's weeks changed."""
        both = self.read(self.first_weekly).unionByName(self.read(self.weekly)).distinct()
        weeks = both.groupBy("brand", "week").count().groupBy("brand").agg(
            F.count_if(F.col("count") > 1).alias("weeks_changed"))
        before = self.read(self.first_terms).select(
            "brand", "term", F.col("estimate").alias("previous_estimate"),
            F.col("contribution").alias("previous_contribution"))
        return before.join(self.read(self.terms), ["brand", "term"]).join(weeks, "brand").select(*REPORT_COLUMNS)


def restatement_model_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Show how far each term of the sales model moved when agencies restated delivered weeks.

    A new folder starts with each week as its first display and search
    delivery gave it; the latest deliveries are then applied. With the folder
    of an earlier call, deliveries that have come since are applied to its
    tables, and the report still compares with the first state. Other sources,
    and the brands, stay as they were when the folder was made.
    """
    tables = ModelTables(spark, run_dir or new_work_dir(spark, "restatement_model_refresh"))
    with work_tables(spark):
        display = cut_lineage(feeds.display_rollup_by_delivery(load(spark, base, "display_delivery")), "display")
        search = cut_lineage(feeds.search_rollup_by_delivery(load(spark, base, "search_delivery")), "search")

        def weekly(earliest: bool) -> dict[str, DataFrame]:
            return {"display": refresh.pick_latest(display, ["brand"], "week", feeds.DISPLAY_MEASURES,
                                                   earliest=earliest),
                    "search": refresh.pick_latest(search, ["brand"], "week", feeds.SEARCH_COLUMNS[2:],
                                                  earliest=earliest)}

        tables.start(stack.weekly_stack(spark, base, weekly(earliest=True)))
        latest = weekly(earliest=False)
        tables.restate([stack.display_columns(latest["display"]), stack.search_columns(latest["search"])])
    return tables.report()
