"""Test SQL (DuckDB dialect) for the streaming sales jobs, used by the tests."""

from mixweek.plans.sales_sql import CLEAN_LINES_CTE

# Weekly sales of on-time lines: loaded before the week's Monday + 35 days.
ON_TIME_WEEKLY_SALES_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week,
  CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines
FROM clean
WHERE (ingested_at AT TIME ZONE 'UTC')
      < CAST(CAST(date_trunc('week', order_date) AS DATE) AS TIMESTAMP) + INTERVAL 35 DAY
GROUP BY ALL
"""
