"""The approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import math

from mixweek.plans import sales
from mixweek.plans.sales_sql import CLEAN_LINES_CTE, EXACT_DISTINCT_CUSTOMERS_SQL
from tests import oracle


def test_distinct_customers_within_five_percent(spark, odd_dir):
    got = {(r["brand"], r["week"]): r for r in sales.distinct_customers_weekly_approx(spark, odd_dir).collect()}
    con = oracle.duck(odd_dir)
    exact = con.execute(EXACT_DISTINCT_CUSTOMERS_SQL).fetchall()
    assert len(exact) == len(got)
    for brand, week, customers, lines in exact:
        row = got[(brand, week)]
        assert row["lines"] == lines
        assert abs(row["customers"] - customers) <= 0.05 * customers


def test_quantiles_within_rank_error(spark, small_dir):
    con = oracle.duck(small_dir)
    values = {}
    sql = "WITH " + CLEAN_LINES_CTE + " SELECT brand, year(order_date), CAST(sales AS DOUBLE) FROM clean"
    for brand, year, s in con.execute(sql).fetchall():
        values.setdefault((brand, year), []).append(s)
    out = sales.line_sales_quantiles_approx(spark, small_dir).collect()
    assert len(out) == len(values)
    for r in out:
        vals = sorted(values[(r["brand"], r["year"])])
        n = len(vals)
        assert r["n_lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "estimate is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
