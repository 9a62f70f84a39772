"""Visit and campaign reports over a folder of Parquet tables, each with DuckDB SQL stating its result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import cohorts, visits
from cartlens.plans.analytics import CLEAN_EVENTS_SQL, events

# Days of October 2025 that the campaign report compares.
CAMPAIGN_DAYS = [(1, 5), (6, 12), (3, 19), (20, 26), (27, 31)]


def funnel_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each shopping session got, and in what order."""
    return visits.session_funnel(events(spark, data_dir))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the conversion happens within one visit."""
    return visits.session_conversion(events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which categories and brands viewers become buyers."""
    return visits.category_conversion(events(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the shoppers of each first week who come back in later weeks."""
    return cohorts.weekly_visit_retention(events(spark, data_dir))


def compare_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers, buyers and revenue of the campaign weeks side by side."""
    ranges = [(dt.date(2025, 10, a), dt.date(2025, 10, b)) for a, b in CAMPAIGN_DAYS]
    return visits.compare_date_ranges(events(spark, data_dir), ranges)


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shoppers also viewed: ten products for each product page, for visitors without a history too."""
    return visits.products_viewed_together(events(spark, data_dir))


SESSION_FUNNEL_SQL = CLEAN_EVENTS_SQL + """,
firsts AS (
  SELECT user_session, event_type, event_time, event_seq,
         row_number() OVER (PARTITION BY user_session, event_type ORDER BY event_time, event_seq) AS n
  FROM ev WHERE event_type IN ('view', 'cart', 'purchase')
),
paths AS (
  SELECT user_session, string_agg(event_type, '>' ORDER BY event_time, event_seq) AS path FROM firsts WHERE n = 1 GROUP BY user_session
)
SELECT user_session, arg_min(user_id, event_seq) AS user_id,
       coalesce(bool_or(event_type = 'view'), false) AS viewed, coalesce(bool_or(event_type = 'cart'), false) AS carted,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased, coalesce(any_value(path), '') AS path
FROM ev LEFT JOIN paths USING (user_session) WHERE user_session IS NOT NULL GROUP BY user_session"""

_STEP_COUNTS = """
  SELECT '{step}' AS step,
         (SELECT count(DISTINCT {key}) FROM ev WHERE event_type = '{source}') AS n,
         (SELECT count(DISTINCT {key}) FROM ev WHERE event_type = '{source}'
          AND {key} IN (SELECT {key} FROM ev WHERE event_type IN ({target}) AND {key} IS NOT NULL)) AS both_n"""
_STEPS = [
    ("view_to_cart", "view", "'cart'"),
    ("view_to_purchase", "view", "'purchase'"),
    ("view_to_cart_or_purchase", "view", "'cart', 'purchase'"),
    ("cart_to_purchase", "cart", "'purchase'"),
]


def _steps_of(key: str) -> str:
    return " UNION ALL ".join(_STEP_COUNTS.format(step=s, key=key, source=a, target=b) for s, a, b in _STEPS)


SESSION_CONVERSION_SQL = CLEAN_EVENTS_SQL + f""",
s AS ({_steps_of("user_session")}),
u AS ({_steps_of("user_id")})
SELECT step, s.n AS from_sessions, s.both_n AS both_sessions, CASE WHEN s.n > 0 THEN 100.0 * s.both_n / s.n END AS session_pct,
       u.n AS from_users, u.both_n AS both_users, CASE WHEN u.n > 0 THEN 100.0 * u.both_n / u.n END AS user_pct
FROM s JOIN u USING (step)"""

CATEGORY_CONVERSION_SQL = CLEAN_EVENTS_SQL + """,
r AS (
  SELECT 'category' AS dimension, split_part(category_code, '.', 1) AS value, user_id, event_type FROM ev WHERE category_code IS NOT NULL
  UNION ALL SELECT 'brand', brand, user_id, event_type FROM ev WHERE brand IS NOT NULL
),
f AS (
  SELECT dimension, value, user_id, coalesce(bool_or(event_type = 'view'), false) AS v, coalesce(bool_or(event_type = 'cart'), false) AS c,
         coalesce(bool_or(event_type = 'purchase'), false) AS p
  FROM r GROUP BY ALL
),
t AS (
  SELECT dimension, value, count(user_id) FILTER (WHERE v) AS viewers, count(user_id) FILTER (WHERE v AND c) AS carted,
         count(user_id) FILTER (WHERE v AND p) AS purchased
  FROM f GROUP BY ALL
)
SELECT *, CASE WHEN viewers > 0 THEN 100.0 * carted / viewers END AS view_to_cart_pct,
       CASE WHEN viewers > 0 THEN 100.0 * purchased / viewers END AS view_to_purchase_pct FROM t"""

WEEKLY_RETENTION_SQL = CLEAN_EVENTS_SQL + """,
act AS (SELECT DISTINCT user_id, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week FROM ev),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM act GROUP BY user_id),
spine AS (
  SELECT cohort_week, CAST(unnest(generate_series(0, date_diff('day', cohort_week, (SELECT max(week) FROM act)) // 7)) AS INTEGER) AS cohort_period
  FROM (SELECT DISTINCT cohort_week FROM firsts)
),
n AS (
  SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS cohort_period, count(*) AS total_users
  FROM act JOIN firsts ON act.user_id IS NOT DISTINCT FROM firsts.user_id GROUP BY ALL
)
SELECT cohort_week, cohort_period, coalesce(total_users, 0) AS total_users,
       coalesce(total_users, 0) / first_value(total_users) OVER (PARTITION BY cohort_week ORDER BY cohort_period) AS retention
FROM spine LEFT JOIN n USING (cohort_week, cohort_period)"""

_RANGES = ", ".join(f"(DATE '2025-10-{a:02}', DATE '2025-10-{b:02}')" for a, b in CAMPAIGN_DAYS)
DATE_RANGES_SQL = CLEAN_EVENTS_SQL + f""",
t AS (
  SELECT range_start, range_end, count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
         coalesce(CAST(sum(ROUND(CAST(price AS DECIMAL(24,8)), 2)) FILTER (WHERE event_type = 'purchase') AS DOUBLE), 0) AS revenue
  FROM (VALUES {_RANGES}) AS r(range_start, range_end) LEFT JOIN ev ON date BETWEEN range_start AND range_end GROUP BY ALL
)
SELECT *, CAST(round_even(avg(active_users) OVER (), 0) AS BIGINT) AS mean_active_users FROM t"""

VIEWED_TOGETHER_SQL = CLEAN_EVENTS_SQL + """,
seen AS (SELECT DISTINCT user_session, product_id FROM ev WHERE event_type = 'view' AND user_session IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
  FROM seen a JOIN seen b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS INTEGER) AS rank FROM pairs
)
SELECT product_id, rank, other_product_id, sessions FROM ranked WHERE rank <= 10"""
