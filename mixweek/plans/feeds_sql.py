"""Test SQL (DuckDB dialect) for the calendar and feed jobs, used by the tests."""

SPAN_WEEKS_CTE = r"""
span AS (
  SELECT CAST(w AS DATE) AS week
  FROM range(DATE '2014-01-06', DATE '2017-12-26', INTERVAL 7 DAY) t(w)
)"""

EVENT_WEEKS_CTE = SPAN_WEEKS_CTE + r""",
ev AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, max(sales_event) AS sales_event
  FROM event_days GROUP BY ALL
),
event_weeks AS (
  SELECT span.week, CAST(coalesce(ev.sales_event, 0) AS INTEGER) AS sales_event,
    CASE WHEN span.week IN (DATE '2014-11-24', DATE '2015-11-30', DATE '2016-11-28', DATE '2017-11-27')
      THEN 1 ELSE 0 END AS black_friday,
    CASE WHEN span.week IN (DATE '2014-07-07', DATE '2015-07-06', DATE '2016-07-04', DATE '2017-07-03')
      THEN 1 ELSE 0 END AS july_4th
  FROM span LEFT JOIN ev ON ev.week = span.week
)"""

EVENT_WEEKS_SQL = "WITH " + EVENT_WEEKS_CTE + " SELECT * FROM event_weeks"

FLAG_TOTALS_SQL = "WITH " + EVENT_WEEKS_CTE + r"""
SELECT 'sales_event' AS flag, CAST(sum(sales_event) AS BIGINT) AS weeks FROM event_weeks
UNION ALL SELECT 'black_friday', CAST(sum(black_friday) AS BIGINT) FROM event_weeks
UNION ALL SELECT 'july_4th', CAST(sum(july_4th) AS BIGINT) FROM event_weeks
"""

MONTHS_CTE = r"""
months AS (
  SELECT CAST(date_trunc('month', p) AS DATE) AS month, avg(cci) AS cci,
    avg(unemployment_rate) AS unemployment_rate
  FROM (SELECT try_strptime(trim(period), '%Y/%m/%d') AS p, cci, unemployment_rate
        FROM monthly_indicators)
  WHERE p IS NOT NULL AND (cci IS NOT NULL OR unemployment_rate IS NOT NULL)
  GROUP BY ALL
)"""

MONTHLY_INDICATOR_CLEAN_SQL = "WITH " + MONTHS_CTE + " SELECT * FROM months"

MONTHLY_TO_WEEKLY_CTE = SPAN_WEEKS_CTE + "," + MONTHS_CTE + r""",
monthly_weekly AS (
  SELECT span.week, CAST(date_trunc('month', span.week + INTERVAL 6 DAY) AS DATE) AS month,
    round(m.cci, 0) AS cci, m.unemployment_rate
  FROM span LEFT JOIN months m
    ON m.month = CAST(date_trunc('month', span.week + INTERVAL 6 DAY) AS DATE)
)"""

MONTHLY_TO_WEEKLY_SQL = "WITH " + MONTHLY_TO_WEEKLY_CTE + " SELECT * FROM monthly_weekly"

NATIONAL_GRP_CTE = r"""
rated AS (
  SELECT r.brand, r.date AS week, r.tv_grp, r.magazine_grp, m.total_hh AS hh
  FROM offline_ratings r LEFT JOIN markets m ON lower(rtrim(r.dma)) = lower(rtrim(m.dma_name))
),
national AS (
  SELECT brand, week,
    CASE WHEN sum(hh) IS NULL OR sum(hh) = 0 THEN NULL
      ELSE round(100 * sum(tv_grp / 100 * hh) / CAST(sum(hh) AS DOUBLE), 0) END AS national_tv_grp,
    CASE WHEN sum(hh) IS NULL OR sum(hh) = 0 THEN NULL
      ELSE round(100 * sum(magazine_grp / 100 * hh) / CAST(sum(hh) AS DOUBLE), 0) END AS magazine_grp
  FROM rated GROUP BY ALL
)"""

NATIONAL_GRP_SQL = "WITH " + NATIONAL_GRP_CTE + " SELECT * FROM national"

UNMATCHED_MARKETS_SQL = r"""
SELECT dma, count(*) AS rows, count(DISTINCT brand) AS brands, count(DISTINCT date) AS weeks
FROM offline_ratings r
WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE lower(rtrim(m.dma_name)) = lower(rtrim(r.dma)))
GROUP BY dma
"""

COMPETITOR_CTE = r"""
competitor AS (
  SELECT brand, week, CAST(coalesce(sum(competitive_media_spend), 0) AS DECIMAL(28,2)) AS comp_media_spend,
    count(DISTINCT competitor) AS competitors
  FROM competitor_spend GROUP BY ALL
)"""

COMPETITOR_WEEKLY_SQL = "WITH " + COMPETITOR_CTE + " SELECT * FROM competitor"

SOCIAL_CTR_SQL = r"""
SELECT brand, period AS week, coalesce(sum(ap_total_imps), 0) AS facebook_impressions,
  coalesce(sum(ap_total_clicks), 0) AS facebook_clicks,
  CASE WHEN coalesce(sum(ap_total_imps), 0) = 0 THEN 0
    ELSE round(coalesce(sum(ap_total_clicks), 0) / sum(ap_total_imps), 3) END AS facebook_ctr
FROM social_delivery GROUP BY ALL
"""

SOCIAL_CTE = r"""
social AS (
  SELECT brand, period AS week,
    sum(coalesce(ap_total_imps, 0)) AS facebook_impressions,
    sum(CASE WHEN lower(trim(campaign_objective)) IN ('branding campaign', 'new product launch')
      THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_branding_impressions,
    sum(CASE WHEN lower(trim(campaign_objective)) IN ('holiday', 'july 4th')
      THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_holiday_impressions,
    sum(CASE WHEN lower(trim(campaign_objective)) IN ('others', 'pride')
      THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_other_impressions
  FROM social_delivery GROUP BY ALL
)"""

SOCIAL_BUCKETS_SQL = "WITH " + SOCIAL_CTE + " SELECT * FROM social"

SOCIAL_BUCKETS_SCRIPT_RULES_SQL = r"""
SELECT brand, period AS week,
  sum(CASE WHEN lower(rtrim(campaign_objective)) = 'branding campaign'
    THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_branding_impressions,
  sum(CASE WHEN lower(rtrim(campaign_objective)) = 'holiday'
    THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_holiday_impressions,
  sum(CASE WHEN lower(rtrim(campaign_objective)) IN ('pride', 'july 4th', 'new product launch', 'others')
    THEN coalesce(ap_total_imps, 0) ELSE 0 END) AS facebook_other_impressions
FROM social_delivery GROUP BY ALL
"""

MESSAGING_CTE = r"""
messaging AS (
  SELECT brand, period AS week,
    CAST(coalesce(sum(article_total_read), 0) AS BIGINT) AS article_total_read,
    CAST(coalesce(sum(article_total_read + account_total_read + moments_total_read), 0) AS BIGINT)
      AS total_read,
    CAST(coalesce(sum(article_total_read + account_total_read + moments_total_read)
      FILTER (WHERE lower(rtrim(campaign)) = 'new product launch'), 0) AS BIGINT) AS launch_read
  FROM messaging_delivery GROUP BY ALL
)"""

MESSAGING_READS_SQL = "WITH " + MESSAGING_CTE + " SELECT * FROM messaging"

DISPLAY_CTE = r"""
display_rows AS (
  SELECT *, CASE WHEN regexp_full_match(replace(trim(served_impressions), ',', ''), '[0-9]+')
      THEN CAST(replace(trim(served_impressions), ',', '') AS BIGINT) ELSE 0 END AS imps,
    lower(rtrim(campaign_name)) AS ckey
  FROM display_delivery
),
display_latest AS (
  SELECT brand, date, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
  FROM display_rows GROUP BY ALL
),
display AS (
  SELECT d.brand, d.date AS week,
    CAST(sum(imps) AS BIGINT) AS display_impressions,
    CAST(sum(CASE WHEN ckey LIKE '%always_on%' THEN imps ELSE 0 END) AS BIGINT) AS always_on_impressions,
    CAST(sum(CASE WHEN ckey LIKE '%website%' THEN imps ELSE 0 END) AS BIGINT) AS website_impressions,
    CAST(sum(CASE WHEN ckey IN ('branding campaign', 'new product launch') THEN imps ELSE 0 END) AS BIGINT)
      AS branding_impressions,
    CAST(sum(CASE WHEN ckey IN ('holiday', 'july 4th') THEN imps ELSE 0 END) AS BIGINT) AS holiday_impressions,
    d.delivery_id
  FROM display_rows d JOIN display_latest l
    ON l.brand = d.brand AND l.date = d.date AND l.delivery_id = d.delivery_id
  GROUP BY d.brand, d.date, d.delivery_id
)"""

DISPLAY_REFRESH_SQL = "WITH " + DISPLAY_CTE + " SELECT * FROM display"

SEARCH_CTE = r"""
search_latest AS (
  SELECT brand, date_id, arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
  FROM search_delivery GROUP BY ALL
),
search AS (
  SELECT s.brand, s.date_id AS week,
    CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS search_impressions,
    CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS search_clicks,
    CAST(sum(CASE WHEN lower(rtrim(campaign_name)) IN ('always-on', 'mobile always-on')
      THEN coalesce(clicks, 0) ELSE 0 END) AS BIGINT) AS always_on_clicks,
    CAST(sum(CASE WHEN lower(rtrim(campaign_name)) IN ('landing page', 'retargeting')
      THEN coalesce(clicks, 0) ELSE 0 END) AS BIGINT) AS website_clicks,
    CAST(sum(CASE WHEN lower(rtrim(campaign_name)) IN ('branding campaign', 'new product launch')
      THEN coalesce(clicks, 0) ELSE 0 END) AS BIGINT) AS branding_clicks
  FROM search_delivery s JOIN search_latest l
    ON l.brand = s.brand AND l.date_id = s.date_id AND l.delivery_id = s.delivery_id
  GROUP BY ALL
)"""

SEARCH_REFRESH_SQL = "WITH " + SEARCH_CTE + " SELECT * FROM search"

OVERLAP_WEEKS_SQL = r"""
SELECT 'display' AS feed, brand, date AS week, count(DISTINCT delivery_id) AS deliveries,
  arg_max(delivery_id, (received_at, delivery_id)) AS latest_delivery_id
FROM display_delivery GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2
UNION ALL
SELECT 'search', brand, date_id, count(DISTINCT delivery_id),
  arg_max(delivery_id, (received_at, delivery_id))
FROM search_delivery GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2
"""

DISPLAY_RESTATEMENT_DIFF_SQL = r"""
WITH rows AS (
  SELECT brand, date AS week, delivery_id, received_at, lower(rtrim(campaign_name)) AS ckey,
    CASE WHEN regexp_full_match(replace(trim(served_impressions), ',', ''), '[0-9]+')
      THEN CAST(replace(trim(served_impressions), ',', '') AS BIGINT) ELSE 0 END AS imps
  FROM display_delivery
),
bounds AS (
  SELECT brand, week, arg_min(delivery_id, (received_at, delivery_id)) AS first_id,
    arg_max(delivery_id, (received_at, delivery_id)) AS latest_id
  FROM rows GROUP BY ALL HAVING count(DISTINCT delivery_id) >= 2
),
sums AS (
  SELECT brand, week, delivery_id, CAST(sum(imps) AS BIGINT) AS imps FROM rows GROUP BY ALL
),
dropped AS (
  SELECT b.brand, b.week, count(DISTINCT f.ckey) AS campaigns_dropped
  FROM bounds b JOIN rows f ON f.brand = b.brand AND f.week = b.week AND f.delivery_id = b.first_id
  WHERE NOT EXISTS (SELECT 1 FROM rows l WHERE l.brand = b.brand AND l.week = b.week
                    AND l.delivery_id = b.latest_id AND l.ckey = f.ckey)
  GROUP BY ALL
)
SELECT b.brand, b.week, f.imps AS first_impressions, l.imps AS latest_impressions,
  l.imps - f.imps AS change, coalesce(d.campaigns_dropped, 0) AS campaigns_dropped
FROM bounds b
JOIN sums f ON f.brand = b.brand AND f.week = b.week AND f.delivery_id = b.first_id
JOIN sums l ON l.brand = b.brand AND l.week = b.week AND l.delivery_id = b.latest_id
LEFT JOIN dropped d ON d.brand = b.brand AND d.week = b.week
"""

FEED_DUPLICATE_KEYS_SQL = r"""
WITH k AS (
  SELECT 'offline_ratings' AS table_name, brand, count(*) AS n FROM offline_ratings
    GROUP BY brand, date, dma
  UNION ALL SELECT 'display_delivery', brand, count(*) FROM display_delivery
    GROUP BY brand, delivery_id, date, campaign_name
  UNION ALL SELECT 'search_delivery', brand, count(*) FROM search_delivery
    GROUP BY brand, delivery_id, date_id, campaign_name
  UNION ALL SELECT 'social_delivery', brand, count(*) FROM social_delivery
    GROUP BY brand, period, campaign_objective
  UNION ALL SELECT 'messaging_delivery', brand, count(*) FROM messaging_delivery
    GROUP BY brand, period, campaign
)
SELECT table_name, brand, CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (WHERE n > 1) AS repeated_keys,
  CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS extra_rows
FROM k GROUP BY ALL
"""

_SPAN_OK = "{d} IS NOT NULL AND dayofweek({d}) = 1 AND {d} BETWEEN DATE '2014-01-06' AND DATE '2017-12-25'"
_FILLED = "{c} IS NOT NULL AND trim({c}) <> ''"


def _accept(date_col: str, names: list[str], measures: list[str], extra: str = "") -> str:
    parts = [_SPAN_OK.format(d=date_col), _FILLED.format(c="brand")]
    parts += [_FILLED.format(c=n) for n in names]
    parts += [f"coalesce({m}, 0) >= 0" for m in measures]
    if extra:
        parts.append(extra)
    return " AND ".join(f"({p})" for p in parts)


_FEEDS = [
    ("offline_ratings", _accept("date", ["dma"], ["tv_grp", "magazine_grp"])),
    ("display_delivery", _accept("date", ["campaign_name"], [],
                                 "served_impressions IS NULL OR regexp_full_match("
                                 "replace(trim(served_impressions), ',', ''), '[0-9]+')")),
    ("search_delivery", _accept("date_id", ["campaign_name"], ["impressions", "clicks"])),
    ("social_delivery", _accept("period", ["campaign_objective"],
                                ["ap_total_imps", "ap_total_reach", "ap_total_video_likes",
                                 "ap_total_clicks", "ap_total_share"])),
    ("messaging_delivery", _accept("period", ["campaign"],
                                   ["article_unique_read", "article_total_read", "account_unique_read",
                                    "account_total_read", "moments_unique_read", "moments_total_read",
                                    "unique_share", "total_share", "add_to_favoriates_unique_count",
                                    "add_to_favoriates_count"])),
    ("competitor_spend", _accept("week", ["competitor"], ["competitive_media_spend"])),
    ("media_spend", _accept("period", ["channel"], ["activity", "spend"],
                            "campaign IS NULL OR trim(campaign) <> ''")),
]

FEED_INGEST_VALIDATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE {ok}) AS rows_accepted, "
    f"count(*) FILTER (WHERE NOT ({ok})) AS rows_rejected FROM {t}" for t, ok in _FEEDS)
