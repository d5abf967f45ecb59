"""Properties: results do not depend on partitioning, and series do not affect each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mixweek.operators import cleaning, periods
from mixweek.plans import model, stack
from mixweek.sources import load


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_weekly_sales_do_not_depend_on_partitioning(spark, odd_dir, parts):
    raw = load(spark, odd_dir, "order_lines")
    base = periods.weekly_total(cleaning.clean_lines(raw, ["brand", "order_date", "sales"]),
                                "order_date", "sales", ["brand"])
    shuffled = raw.repartition(parts, F.rand(seed=parts))
    other = periods.weekly_total(cleaning.clean_lines(shuffled, ["brand", "order_date", "sales"]),
                                 "order_date", "sales", ["brand"])
    assert rows(base) == rows(other)


def test_brands_never_affect_each_other(spark, small_dir):
    st = stack.weekly_stack(spark, small_dir).persist()
    brands = [r.brand for r in st.select("brand").distinct().orderBy("brand").collect()]
    together = {(r.brand, r.term): r.estimate for r in model.fit(st).collect()}
    alone = {(r.brand, r.term): r.estimate
             for r in model.fit(st.where(F.col("brand") == brands[0])).collect()}
    for key, value in alone.items():
        assert together[key] == pytest.approx(value, rel=1e-12, abs=1e-12)
