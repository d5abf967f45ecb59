"""DuckDB SQL that states the results of channel reports which need no fitted model."""

from mixweek.plans.stack_sql import WEEKLY_STACK_SQL

MEDIA_DELIVERY_AUDIT_SQL = "WITH stack AS (" + WEEKLY_STACK_SQL + r"""),
delivered AS (
  SELECT s.brand, year(s.week) AS year, d.channel, d.campaign, sum(d.amount) AS amount
  FROM stack s, LATERAL (VALUES
    ('National TV', NULL, CAST(s.national_tv_grp AS DOUBLE)), ('Magazine', NULL, s.magazine_grp),
    ('Wechat', NULL, s.wechat),
    ('Paid Search', 'Always On', s.search_always_on_clicks), ('Paid Search', 'Website', s.search_website_clicks),
    ('Paid Search', 'Branding', s.search_branding_clicks),
    ('Display', 'Always On', s.display_always_on_impressions), ('Display', 'Website', s.display_website_impressions),
    ('Display', 'Branding', s.display_branding_impressions), ('Display', 'Holiday', s.display_holiday_impressions),
    ('Facebook', 'Branding', s.facebook_branding_impressions),
    ('Facebook', 'Holiday', s.facebook_holiday_impressions), ('Facebook', 'Other', s.facebook_other_impressions)
  ) d(channel, campaign, amount)
  GROUP BY ALL
),
billed AS (
  SELECT brand, year(period) AS year, channel,
    CASE WHEN channel IN ('National TV', 'Magazine', 'Wechat') THEN NULL ELSE campaign END AS campaign,
    sum(activity) AS activity, sum(spend) AS spend
  FROM media_spend
  WHERE period BETWEEN DATE '2014-01-06' AND DATE '2017-12-25'
    AND (channel IN ('National TV', 'Magazine', 'Wechat')
      OR (channel = 'Paid Search' AND campaign IN ('Always On', 'Website', 'Branding'))
      OR (channel = 'Display' AND campaign IN ('Always On', 'Website', 'Branding', 'Holiday'))
      OR (channel = 'Facebook' AND campaign IN ('Branding', 'Holiday', 'Other')))
  GROUP BY ALL
)
SELECT coalesce(b.brand, d.brand) AS brand, coalesce(b.year, d.year) AS year,
  coalesce(b.channel, d.channel) AS channel, coalesce(b.campaign, d.campaign) AS campaign,
  coalesce(b.activity, 0) AS billed_activity, coalesce(d.amount, 0) AS delivered_activity,
  CASE WHEN b.activity <> 0 THEN coalesce(d.amount, 0) / b.activity END AS delivery_ratio,
  CAST(coalesce(b.spend, 0) AS DECIMAL(28, 2)) AS spend
FROM billed b FULL JOIN delivered d ON b.brand = d.brand AND b.year = d.year AND b.channel = d.channel
  AND b.campaign IS NOT DISTINCT FROM d.campaign
WHERE b.brand IS NOT NULL OR d.amount > 0
"""
