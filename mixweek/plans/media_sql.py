"""Test SQL (DuckDB dialect) for the media transform jobs, used by the tests.

Carry-over is written as the closed sum a[t] = sum over k <= t of
r^(t-k) * x[k], an independent statement of the recursion.
"""

ACTIVITY_CTE = r"""
span AS (
  SELECT CAST(w AS DATE) AS week, row_number() OVER (ORDER BY w) - 1 AS t
  FROM range(DATE '2014-01-06', DATE '2017-12-26', INTERVAL 7 DAY) r(w)
),
pairs AS (SELECT DISTINCT brand, channel FROM media_spend),
sums AS (
  SELECT brand, channel, period AS week, sum(activity) AS activity FROM media_spend
  WHERE period BETWEEN DATE '2014-01-06' AND DATE '2017-12-25' GROUP BY ALL
),
activity AS (
  SELECT p.brand, p.channel, s.week, s.t, coalesce(x.activity, 0.0) AS activity
  FROM pairs p CROSS JOIN span s
  LEFT JOIN sums x ON x.brand = p.brand AND x.channel = p.channel AND x.week = s.week
)"""

MEDIA_LAG_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT a.brand, a.channel, a.week, a.activity, coalesce(l1.activity, 0.0) AS lag_1,
  coalesce(l2.activity, 0.0) AS lag_2
FROM activity a
LEFT JOIN activity l1 ON l1.brand = a.brand AND l1.channel = a.channel AND l1.t = a.t - 1
LEFT JOIN activity l2 ON l2.brand = a.brand AND l2.channel = a.channel AND l2.t = a.t - 2
"""

MEDIA_DECAY_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT a.brand, a.channel, a.week, a.activity, sum(pow(0.5, a.t - k.t) * k.activity) AS adstock
FROM activity a JOIN activity k ON k.brand = a.brand AND k.channel = a.channel AND k.t <= a.t
GROUP BY a.brand, a.channel, a.week, a.activity
"""

MEDIA_SATURATION_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT brand, channel, week, activity,
  CASE WHEN activity < 0 THEN NULL ELSE pow(activity, CASE channel
    WHEN 'National TV' THEN 0.6 WHEN 'Display' THEN 0.85 WHEN 'Facebook' THEN 0.85
    WHEN 'Magazine' THEN 1.0 WHEN 'Paid Search' THEN 1.0 WHEN 'Wechat' THEN 0.85 ELSE 1.0 END) END
    AS saturated
FROM activity
"""
