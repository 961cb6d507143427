"""Clickstream dashboard queries over web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import read_table
from tillroll.operators import clickstream

WEB_EVENTS = "web_events"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_EVENTS)


def sessions_24h(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.sessions_24h(_events(spark, root))


def page_views(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.page_views(_events(spark, root))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.purchases(_events(spark, root))


def purchase_revenue(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.purchase_revenue(_events(spark, root))


def kpis_vs_prior_window(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.kpis_vs_prior_window(_events(spark, root))


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.weekday_revenue(_events(spark, root))


def share_of_peak(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.share_of_peak(_events(spark, root))


def percent_change(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.daily_revenue_change(_events(spark, root))


def conversion_by_referrer(spark: SparkSession, root: str) -> DataFrame:
    """How many visits go from viewing to the cart and on to a purchase, by referrer."""
    return clickstream.conversion_by_referrer(_events(spark, root))


# Reference SQL (DuckDB dialect) over web_events registered as a view; the
# tests compare each query above with its statement.

_DISTINCT = """
SELECT * FROM web_events QUALIFY ROW_NUMBER() OVER (
  PARTITION BY event_id
  ORDER BY received_at NULLS FIRST, user_id NULLS FIRST, event_ts NULLS FIRST, event_type NULLS FIRST,
           page NULLS FIRST, stock_code NULLS FIRST, value NULLS FIRST, props NULLS FIRST) = 1
"""

_TYPED = f"""
SELECT *, lower(trim(event_type)) AS kind, (SELECT MAX(event_ts) FROM web_events) AS as_of
FROM ({_DISTINCT})
"""

_CURRENT = "event_ts > as_of - INTERVAL 24 HOUR AND event_ts <= as_of"
_PRIOR = "event_ts > as_of - INTERVAL 48 HOUR AND event_ts <= as_of - INTERVAL 24 HOUR"

_STARTS = f"""
SELECT *, (prev_ts IS NULL OR event_ts > prev_ts + INTERVAL 30 MINUTE) AS session_start
FROM (SELECT *, LAG(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev_ts
      FROM ({_TYPED}) WHERE user_id IS NOT NULL)
"""

DAILY_CLICKSTREAM_SQL = f"""
WITH starts AS (SELECT CAST(event_ts AS DATE) AS day, COUNT(*) AS sessions FROM ({_STARTS}) WHERE session_start GROUP BY 1)
SELECT CAST(event_ts AS DATE) AS day, COALESCE(ANY_VALUE(sessions), 0) AS sessions,
       COUNT(*) FILTER (WHERE kind = 'view') AS views, COUNT(*) FILTER (WHERE kind = 'purchase') AS purchases,
       COALESCE(SUM(value) FILTER (WHERE kind = 'purchase'), 0.0) AS revenue
FROM ({_TYPED}) LEFT JOIN starts ON day = CAST(event_ts AS DATE) GROUP BY 1
"""

CONVERSION_BY_REFERRER_SQL = f"""
WITH e AS (
  SELECT *, SUM(CAST(session_start AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session,
         CASE WHEN json_valid(props) THEN CASE WHEN json_type(props, '$.ref') = 'VARCHAR' THEN props ->> '$.ref' END END AS ref
  FROM ({_STARTS})),
s AS (
  SELECT user_id, session, MIN(event_ts) FILTER (WHERE kind = 'view') AS first_view,
         arg_min(ref, (event_ts, ref)) FILTER (WHERE ref IS NOT NULL) AS referrer
  FROM e GROUP BY 1, 2),
c AS (
  SELECT user_id, session, MIN(event_ts) AS first_cart FROM e JOIN s USING (user_id, session)
  WHERE kind = 'add_to_cart' AND event_ts >= first_view GROUP BY 1, 2),
p AS (SELECT DISTINCT user_id, session, true AS bought FROM e JOIN c USING (user_id, session)
      WHERE kind = 'purchase' AND event_ts >= first_cart)
SELECT referrer, COUNT(*) AS sessions, COUNT(first_view) AS viewed, COUNT(first_cart) AS carted,
       COUNT(bought) AS purchased, COUNT(bought) / COUNT(*) AS conversion
FROM s LEFT JOIN c USING (user_id, session) LEFT JOIN p USING (user_id, session) GROUP BY referrer
"""

SESSIONS_24H_SQL = f"SELECT COUNT(*) FILTER (WHERE session_start AND {_CURRENT}) AS sessions FROM ({_STARTS})"

PAGE_VIEWS_SQL = f"SELECT COUNT(*) FILTER (WHERE kind = 'view' AND {_CURRENT}) AS views FROM ({_TYPED})"

PURCHASES_SQL = (
    f"SELECT COUNT(*) FILTER (WHERE kind = 'purchase' AND {_CURRENT}) AS purchases FROM ({_TYPED})"
)

PURCHASE_REVENUE_SQL = f"""
SELECT COALESCE(SUM(value) FILTER (WHERE kind = 'purchase' AND {_CURRENT}), 0.0) AS revenue
FROM ({_TYPED})
"""

KPIS_VS_PRIOR_WINDOW_SQL = f"""
WITH m AS (
  SELECT 'sessions' AS metric,
         CAST((SELECT COUNT(*) FILTER (WHERE session_start AND {_CURRENT}) FROM ({_STARTS})) AS DOUBLE) AS current,
         CAST((SELECT COUNT(*) FILTER (WHERE session_start AND {_PRIOR}) FROM ({_STARTS})) AS DOUBLE) AS prior
  UNION ALL
  SELECT 'views',
         CAST(COUNT(*) FILTER (WHERE kind = 'view' AND {_CURRENT}) AS DOUBLE),
         CAST(COUNT(*) FILTER (WHERE kind = 'view' AND {_PRIOR}) AS DOUBLE) FROM ({_TYPED})
  UNION ALL
  SELECT 'purchases',
         CAST(COUNT(*) FILTER (WHERE kind = 'purchase' AND {_CURRENT}) AS DOUBLE),
         CAST(COUNT(*) FILTER (WHERE kind = 'purchase' AND {_PRIOR}) AS DOUBLE) FROM ({_TYPED})
  UNION ALL
  SELECT 'revenue',
         COALESCE(SUM(value) FILTER (WHERE kind = 'purchase' AND {_CURRENT}), 0.0),
         COALESCE(SUM(value) FILTER (WHERE kind = 'purchase' AND {_PRIOR}), 0.0) FROM ({_TYPED})
), p AS (
  SELECT *, CASE WHEN prior <= 0 THEN 0.0 ELSE (current - prior) / prior * 100 END AS pct_change FROM m
)
SELECT metric, current, prior, pct_change, pct_change < 0 AS down,
       (CASE WHEN pct_change >= 0 THEN '+' ELSE '' END) || printf('%.1f', round(pct_change, 1)) || '%' AS delta_text
FROM p
"""

_WEEK = f"""
SELECT CAST(d AS DATE) AS day,
       COALESCE((SELECT SUM(value) FROM ({_TYPED}) t
                 WHERE t.kind = 'purchase' AND CAST(t.event_ts AS DATE) = CAST(d AS DATE)), 0.0) AS revenue
FROM generate_series(
       CAST((SELECT MAX(event_ts) FROM web_events) AS DATE) - INTERVAL 6 DAY,
       CAST((SELECT MAX(event_ts) FROM web_events) AS DATE),
       INTERVAL 1 DAY) AS g(d)
"""

WEEKDAY_REVENUE_SQL = f"SELECT day, strftime(day, '%a') AS weekday, revenue FROM ({_WEEK}) ORDER BY day"

SHARE_OF_PEAK_SQL = f"""
SELECT day, revenue,
       CASE WHEN MAX(revenue) OVER () <= 0 THEN 0.0 ELSE revenue / MAX(revenue) OVER () END AS share
FROM ({_WEEK}) ORDER BY day
"""

PERCENT_CHANGE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(
    CAST((SELECT MIN(event_ts) FROM web_events) AS DATE),
    CAST((SELECT MAX(event_ts) FROM web_events) AS DATE), INTERVAL 1 DAY) AS g(d)
), sums AS (
  SELECT CAST(event_ts AS DATE) AS day, SUM(value) AS revenue
  FROM ({_TYPED}) WHERE kind = 'purchase' GROUP BY 1
), daily AS (
  SELECT days.day, COALESCE(sums.revenue, 0.0) AS revenue FROM days LEFT JOIN sums USING (day)
)
SELECT a.day, a.revenue AS current, b.revenue AS prior,
       CASE WHEN b.revenue <= 0 THEN 0.0 ELSE (a.revenue - b.revenue) / b.revenue * 100 END AS pct
FROM daily a JOIN daily b ON b.day = a.day - INTERVAL 1 DAY
ORDER BY a.day
"""
