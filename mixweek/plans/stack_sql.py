"""Test SQL (DuckDB dialect) for the weekly modelling table, used by the tests."""

from mixweek.plans.feeds_sql import (COMPETITOR_CTE, DISPLAY_CTE, EVENT_WEEKS_CTE, MESSAGING_CTE,
                                     MONTHS_CTE, NATIONAL_GRP_CTE, SEARCH_CTE, SOCIAL_CTE)
from mixweek.plans.sales_sql import WEEKLY_CTE

SOURCES_CTE = WEEKLY_CTE + "," + EVENT_WEEKS_CTE + "," + MONTHS_CTE + r""",
monthly_weekly AS (
  SELECT span.week, round(m.cci, 0) AS cci
  FROM span LEFT JOIN months m
    ON m.month = CAST(date_trunc('month', span.week + INTERVAL 6 DAY) AS DATE)
),""" + COMPETITOR_CTE + "," + NATIONAL_GRP_CTE + "," + SEARCH_CTE + "," + DISPLAY_CTE + "," \
    + SOCIAL_CTE + "," + MESSAGING_CTE + r""",
brands AS (
  SELECT brand FROM offline_ratings UNION SELECT brand FROM display_delivery
  UNION SELECT brand FROM search_delivery UNION SELECT brand FROM social_delivery
  UNION SELECT brand FROM messaging_delivery
)"""

STACK_SELECT = r"""
  CAST({z}(w.sales{zz}) AS DECIMAL(28,2)) AS sales, mw.cci, e.sales_event, e.black_friday, e.july_4th,
  CAST({z}(c.comp_media_spend{zz}) AS DECIMAL(28,2)) AS comp_media_spend,
  CASE WHEN n.brand IS NULL THEN {zero} ELSE n.national_tv_grp END AS national_tv_grp,
  CASE WHEN n.brand IS NULL THEN {zero} ELSE n.magazine_grp END AS magazine_grp,
  {z}(s.search_clicks{zz}) AS paid_search, {z}(s.always_on_clicks{zz}) AS search_always_on_clicks,
  {z}(s.website_clicks{zz}) AS search_website_clicks, {z}(s.branding_clicks{zz}) AS search_branding_clicks,
  {z}(d.display_impressions{zz}) AS display_impressions,
  {z}(d.always_on_impressions{zz}) AS display_always_on_impressions,
  {z}(d.website_impressions{zz}) AS display_website_impressions,
  {z}(d.branding_impressions{zz}) AS display_branding_impressions,
  {z}(d.holiday_impressions{zz}) AS display_holiday_impressions,
  {z}(so.facebook_impressions{zz}) AS facebook_impressions,
  {z}(so.facebook_branding_impressions{zz}) AS facebook_branding_impressions,
  {z}(so.facebook_holiday_impressions{zz}) AS facebook_holiday_impressions,
  {z}(so.facebook_other_impressions{zz}) AS facebook_other_impressions,
  {z}(m.article_total_read{zz}) AS wechat"""

WEEKLY_STACK_SQL = "WITH " + SOURCES_CTE + r"""
SELECT b.brand, span.week, """ + STACK_SELECT.format(z="coalesce", zz=", 0", zero="0") + r"""
FROM brands b CROSS JOIN span
LEFT JOIN weekly w ON w.brand = b.brand AND w.week = span.week
LEFT JOIN monthly_weekly mw ON mw.week = span.week
LEFT JOIN event_weeks e ON e.week = span.week
LEFT JOIN competitor c ON c.brand = b.brand AND c.week = span.week
LEFT JOIN national n ON n.brand = b.brand AND n.week = span.week
LEFT JOIN search s ON s.brand = b.brand AND s.week = span.week
LEFT JOIN display d ON d.brand = b.brand AND d.week = span.week
LEFT JOIN social so ON so.brand = b.brand AND so.week = span.week
LEFT JOIN messaging m ON m.brand = b.brand AND m.week = span.week
"""

WEEKLY_STACK_INNER_SQL = "WITH " + SOURCES_CTE + r"""
SELECT w.brand, w.week, """ + STACK_SELECT.format(z="", zz="", zero="NULL") + r"""
FROM weekly w
JOIN monthly_weekly mw ON mw.week = w.week
JOIN event_weeks e ON e.week = w.week
JOIN competitor c ON c.brand = w.brand AND c.week = w.week
JOIN national n ON n.brand = w.brand AND n.week = w.week
JOIN search s ON s.brand = w.brand AND s.week = w.week
JOIN display d ON d.brand = w.brand AND d.week = w.week
JOIN social so ON so.brand = w.brand AND so.week = w.week
JOIN messaging m ON m.brand = w.brand AND m.week = w.week
WHERE w.week BETWEEN DATE '2014-01-06' AND DATE '2017-12-25'
"""

STACK_COVERAGE_SQL = "WITH " + SOURCES_CTE + r""",
rows AS (
  SELECT brand, CAST(date_trunc('week', order_date) AS DATE) AS week, 'sales' AS source FROM clean
  UNION ALL SELECT brand, date, 'offline_ratings' FROM offline_ratings
  UNION ALL SELECT brand, date, 'display_delivery' FROM display_delivery
  UNION ALL SELECT brand, date_id, 'search_delivery' FROM search_delivery
  UNION ALL SELECT brand, period, 'social_delivery' FROM social_delivery
  UNION ALL SELECT brand, period, 'messaging_delivery' FROM messaging_delivery
  UNION ALL SELECT brand, week, 'competitor_spend' FROM competitor_spend
),
present AS (
  SELECT brand, source, count(DISTINCT week) AS n FROM rows
  WHERE week IN (SELECT week FROM span) GROUP BY ALL
),
sources AS (
  SELECT * FROM (VALUES ('sales'), ('offline_ratings'), ('display_delivery'), ('search_delivery'),
    ('social_delivery'), ('messaging_delivery'), ('competitor_spend')) t(source)
)
SELECT b.brand, s.source, coalesce(p.n, 0) AS weeks_present, 208 - coalesce(p.n, 0) AS weeks_missing
FROM brands b CROSS JOIN sources s LEFT JOIN present p ON p.brand = b.brand AND p.source = s.source
"""

EVENT_OVERLAY_SQL = "WITH stack AS (" + WEEKLY_STACK_SQL + r""")
SELECT brand, week, 'sales_event' AS driver, sales, sales_event AS value FROM stack
UNION ALL SELECT brand, week, 'black_friday', sales, black_friday FROM stack
UNION ALL SELECT brand, week, 'july_4th', sales, july_4th FROM stack
"""
