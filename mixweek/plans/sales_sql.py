"""Test SQL (DuckDB dialect) for the sales jobs, used by the tests.

Each constant states what one job returns, over views named after the raw
tables. The statements are written independently of the Spark plans so a
mismatch points at a real difference in meaning.
"""

# Valid lines, one per row id, with unified text columns.
CLEAN_LINES_CTE = r"""
valid_lines AS (
  SELECT * FROM order_lines
  WHERE order_date IS NOT NULL AND sales IS NOT NULL AND brand IS NOT NULL
),
one_per_row AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at) AS rn FROM valid_lines)
  WHERE rn = 1
),
clean AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id,
    trim(regexp_replace(customer_name, '\s+', ' ', 'g')) AS customer_name,
    segment, trim(country) AS country,
    array_to_string(list_transform(
      string_split(lower(trim(regexp_replace(city, '\s+', ' ', 'g'))), ' '),
      lambda w: CASE WHEN w = 'of' THEN w ELSE upper(w[1]) || w[2:] END), ' ') AS city,
    array_to_string(list_transform(
      string_split(lower(trim(regexp_replace(state, '\s+', ' ', 'g'))), ' '),
      lambda w: CASE WHEN w = 'of' THEN w ELSE upper(w[1]) || w[2:] END), ' ') AS state,
    postal_code,
    CASE lower(trim(region)) WHEN 'east' THEN 'East' WHEN 'south' THEN 'South'
      WHEN 'west' THEN 'West' WHEN 'north' THEN 'North' END AS region,
    brand, sku, category, sub_category, product_name, sales, quantity, unit_price, ingested_at
  FROM one_per_row
)"""

WEEKLY_CTE = CLEAN_LINES_CTE + r""",
weekly AS (
  SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week,
    CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines
  FROM clean GROUP BY ALL
)"""

CLEAN_ORDER_LINES_SQL = "WITH " + CLEAN_LINES_CTE + " SELECT * FROM clean"

REJECTED_ORDER_LINES_SQL = r"""
SELECT DISTINCT ON (row_id) row_id,
  CASE WHEN order_date IS NULL THEN 'order_date missing'
       WHEN sales IS NULL THEN 'sales missing'
       ELSE 'brand missing' END AS reason,
  order_id, brand, order_date, sales, ingested_at
FROM order_lines
WHERE order_date IS NULL OR sales IS NULL OR brand IS NULL
"""

WEEKLY_SALES_SQL = "WITH " + WEEKLY_CTE + " SELECT brand, week, sales, lines FROM weekly"

WEEKS_ABOVE_THRESHOLD_SQL = ("WITH " + WEEKLY_CTE
                             + " SELECT brand, week, sales FROM weekly WHERE sales > 250000")

WEEK_OVER_WEEK_GROWTH_SQL = "WITH " + WEEKLY_CTE + r"""
SELECT cur.brand, cur.week, cur.sales, prev.sales AS previous_sales
FROM weekly cur JOIN weekly prev
  ON prev.brand = cur.brand AND prev.week = cur.week - INTERVAL 7 DAY
WHERE cur.sales > prev.sales
"""

QUARTERLY_CTE = WEEKLY_CTE + r""",
quarterly AS (
  SELECT brand, CAST(year(week) AS INTEGER) AS year, 'Q' || quarter(week) AS quarter,
    CAST(sum(sales) AS DECIMAL(38,2)) AS sales, count(*) AS weeks
  FROM weekly GROUP BY ALL
)"""

QUARTERLY_SALES_SQL = "WITH " + QUARTERLY_CTE + " SELECT * FROM quarterly"

BEST_QUARTER_SQL = "WITH " + QUARTERLY_CTE + r"""
SELECT q.brand, q.year, q.quarter, q.sales FROM quarterly q
JOIN (SELECT brand, year, max(sales) AS top FROM quarterly GROUP BY ALL) m
  ON m.brand = q.brand AND m.year = q.year AND q.sales = m.top
"""

LATE_SALES_BY_WEEK_SQL = "WITH " + CLEAN_LINES_CTE + r""",
flagged AS (
  SELECT *, (ingested_at AT TIME ZONE 'UTC') >= CAST(order_date AS TIMESTAMP) + INTERVAL 7 DAY AS late
  FROM clean
)
SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week,
  count(*) AS lines, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
  count(*) FILTER (WHERE late) AS late_lines,
  CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DECIMAL(28,2)) AS late_sales,
  CASE WHEN sum(sales) = 0 THEN NULL
       ELSE CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END
    AS late_share
FROM flagged GROUP BY ALL
"""

WEEKLY_SALES_AS_OF_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week,
  CAST(coalesce(sum(sales) FILTER (
    WHERE (ingested_at AT TIME ZONE 'UTC') < TIMESTAMP '2017-12-31 00:00:00'), 0) AS DECIMAL(28,2))
    AS sales_as_of,
  CAST(sum(sales) AS DECIMAL(28,2)) AS sales_final,
  CAST(sum(sales) - coalesce(sum(sales) FILTER (
    WHERE (ingested_at AT TIME ZONE 'UTC') < TIMESTAMP '2017-12-31 00:00:00'), 0) AS DECIMAL(29,2))
    AS revision
FROM clean GROUP BY ALL
"""

REGION_PIVOT_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, CAST(date_trunc('month', order_date) AS DATE) AS month,
  CAST(sum(sales) FILTER (WHERE region = 'East') AS DECIMAL(28,2)) AS east_sales,
  CAST(sum(sales) FILTER (WHERE region = 'South') AS DECIMAL(28,2)) AS south_sales,
  CAST(sum(sales) FILTER (WHERE region = 'West') AS DECIMAL(28,2)) AS west_sales,
  CAST(sum(sales) FILTER (WHERE region = 'North') AS DECIMAL(28,2)) AS north_sales
FROM clean GROUP BY ALL
"""

REGION_MONTH_LONG_SQL = "WITH " + CLEAN_LINES_CTE + r""",
months AS (SELECT DISTINCT brand, CAST(date_trunc('month', order_date) AS DATE) AS month FROM clean),
regions AS (SELECT * FROM (VALUES ('East'), ('South'), ('West'), ('North')) t(region)),
sums AS (
  SELECT brand, CAST(date_trunc('month', order_date) AS DATE) AS month, region,
    CAST(sum(sales) AS DECIMAL(28,2)) AS sales
  FROM clean WHERE region IS NOT NULL GROUP BY ALL
)
SELECT m.brand, m.month, r.region, s.sales
FROM months m CROSS JOIN regions r
LEFT JOIN sums s ON s.brand = m.brand AND s.month = m.month AND s.region = r.region
"""

YEARLY_TREND_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines,
  count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(28,2)) AS sales
FROM clean GROUP BY ALL
"""

METRIC_BY_DIMENSION_SQL = "WITH " + CLEAN_LINES_CTE + r""",
members AS (
  SELECT 'year' AS dimension, CAST(year(order_date) AS VARCHAR) AS member, order_id, sales FROM clean
  UNION ALL SELECT 'region', region, order_id, sales FROM clean
  UNION ALL SELECT 'category', category, order_id, sales FROM clean
)
SELECT dimension, member, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
  CAST(sum(sales) AS DOUBLE) / count(*) AS avg_order_value,
  CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value_distinct
FROM members GROUP BY ALL
"""

SALES_BY_STATE_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT state, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines FROM clean GROUP BY ALL
"""

CATEGORY_SUMMARY_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, category, sub_category, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines
FROM clean GROUP BY ALL
"""

SUBCATEGORY_RANK_SQL = "WITH " + CLEAN_LINES_CTE + r""",
s AS (SELECT category, sub_category, CAST(sum(sales) AS DECIMAL(28,2)) AS sales FROM clean GROUP BY ALL)
SELECT category, sub_category, sales,
  CAST(row_number() OVER (PARTITION BY category ORDER BY sales DESC, sub_category ASC NULLS LAST)
       AS INTEGER) AS rank
FROM s
"""

PRODUCTS_CTE = CLEAN_LINES_CTE + r""",
products AS (
  SELECT brand, product_name, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines
  FROM clean GROUP BY ALL
)"""

TOP_PRODUCTS_SALES_SQL = "WITH " + PRODUCTS_CTE + r"""
SELECT brand, rank, product_name, sales, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand
    ORDER BY sales DESC, product_name COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank FROM products)
WHERE rank <= 10
"""

TOP_PRODUCTS_ORDERS_SQL = "WITH " + PRODUCTS_CTE + r"""
SELECT brand, rank, product_name, lines, sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand
    ORDER BY lines DESC, product_name COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank FROM products)
WHERE rank <= 10
"""

DESCRIPTIVE_REPORT_SQL = "WITH " + CLEAN_LINES_CTE + r""",
members AS (
  SELECT 'year' AS view, CAST(year(order_date) AS VARCHAR) AS member, sales FROM clean
  UNION ALL SELECT 'region', region, sales FROM clean
  UNION ALL SELECT 'state', state, sales FROM clean
  UNION ALL SELECT 'category', category, sales FROM clean
  UNION ALL SELECT 'sub_category', sub_category, sales FROM clean
)
SELECT view, member, CAST(sum(sales) AS DECIMAL(28,2)) AS sales, count(*) AS lines
FROM members GROUP BY ALL
"""

# Exact counterparts of the approximate jobs; the tests check the bounds.
EXACT_DISTINCT_CUSTOMERS_SQL = "WITH " + CLEAN_LINES_CTE + r"""
SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week,
  count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM clean GROUP BY ALL
"""
