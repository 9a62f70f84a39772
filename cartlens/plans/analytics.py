"""Analytics jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result DataFrame lazily, except
where the job's purpose is to store a table (then it writes below the
session's checkpoint folder and returns the stored table read back).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import cleaning, cohorts, drilldown, metrics, profiling, rankings, segments, sketches
from cartlens.session import load_table, scratch_path


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log (local time, month cutoff applied), read lazily from ``shop_events``."""
    return cleaning.clean_events(load_table(spark, data_dir, "shop_events"))


def clean_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the log and store it as Parquet partitioned by local date.

    Later jobs reading the stored table get date partition pruning and
    pushed-down time filters, which the raw text timestamps cannot offer.
    """
    path = out_path or scratch_path(spark, "clean_events")
    events(spark, data_dir).write.mode("errorifexists").partitionBy("date").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(c) for c in cleaning.CLEAN_EVENT_COLUMNS])


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_assign(events(spark, data_dir)).select("user_id", "activity_date", "cohort_date")


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(cohorts.cohort_assign(events(spark, data_dir)))


def cohort_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = cohorts.cohort_counts(cohorts.cohort_assign(events(spark, data_dir)))
    return cohorts.cohort_fill_gaps(counts).select("cohort_date", "activity_date", "total_users")


def cohort_period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = cohorts.cohort_counts(cohorts.cohort_assign(events(spark, data_dir)))
    return cohorts.cohort_period_index(counts)


def daily_visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.daily_visit_retention(events(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohorts.daily_visit_retention(events(spark, data_dir)))


def repurchase_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.repurchase_retention(events(spark, data_dir))


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline report: daily visit retention of converted versus unconverted shoppers."""
    return cohorts.segment_retention(events(spark, data_dir))


def monthly_order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load_table(spark, data_dir, "order_log").select("user_id", "order_date")
    return cohorts.monthly_order_retention(orders)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_daily_activity(events(spark, data_dir))


def user_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_hourly_activity(events(spark, data_dir))


def user_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_event_mix(events(spark, data_dir), by=("date",))


def user_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_active_span(events(spark, data_dir))


def user_top_category_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_top_category_brands(events(spark, data_dir))


def user_category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_category_events(events(spark, data_dir))


def user_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_distinct_counts(events(spark, data_dir))


def user_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's day: distinct products and sessions, and what they looked at most."""
    return drilldown.user_day_profile(events(spark, data_dir))


def user_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_profile_report(events(spark, data_dir))


def user_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.user_conversion_events(events(spark, data_dir)).select(
        "event_seq", "user_id", "event_time", "event_type", "product_id", "category_code", "brand", "price"
    )


def events_by_user(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Number each user's events in source order and write the log sorted by user, then source order.

    The write range-partitions on ``(user_id, event_seq)``, so a heavy user is
    spread over several sorted files instead of one.
    """
    numbered = drilldown.events_by_user(events(spark, data_dir))
    path = out_path or scratch_path(spark, "events_by_user")
    (
        numbered.repartitionByRange("user_id", "event_seq")
        .sortWithinPartitions("user_id", "event_seq")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return spark.read.parquet(path)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_table(spark, data_dir, "shop_events")
    return profiling.preview_rows(raw, 5, ["event_seq", "event_time", "event_type", "product_id", "user_id", "price"])


def split_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.split_category(load_table(spark, data_dir, "shop_events"))


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts and purchases at lunchtime (11-14 local) in the second week of October 2025."""
    sliced = cleaning.filter_events(
        events(spark, data_dir),
        types=("cart", "purchase"),
        hours=(11, 12, 13, 14),
        dates=(dt.date(2025, 10, 6), dt.date(2025, 10, 12)),
    )
    return sliced.select("event_seq", "event_time", "event_type", "product_id", "user_id", "price")


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi_report(events(spark, data_dir))


def total_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_visitors(events(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.total_revenue(events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_revenue(events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_users(events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_active_users(events(spark, data_dir))


def revenue_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_per_buyer(events(spark, data_dir))


def daily_revenue_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_revenue_per_buyer(events(spark, data_dir))


def events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.events_by_day(events(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.events_by_hour(events(spark, data_dir))


def visitor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.visitor_conversion(events(spark, data_dir))


def step_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.step_conversion(events(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(load_table(spark, data_dir, "shop_events"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(load_table(spark, data_dir, "shop_events"))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_profile(events(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_distribution(events(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.price_histogram(events(spark, data_dir), 20)


def category_codes_of_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_codes_of_ids(events(spark, data_dir))


def category_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_level_counts(events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_products(events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_categories(events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_brands(events(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.peak_hours(events(spark, data_dir))


def lunchtime_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_categories_in_hours(events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_users(events(spark, data_dir), 1)


def returning_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.returning_top_products(events(spark, data_dir))


def converted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.converted_users(events(spark, data_dir))


def conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.conversion_events(events(spark, data_dir)).select(
        "event_seq", "user_id", "product_id", "event_type", "event_time"
    )


def no_conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.no_conversion_events(events(spark, data_dir)).select("event_seq", "user_id", "product_id", "event_type")


def unconverted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.unconverted_events(events(spark, data_dir)).select("event_seq", "user_id", "product_id", "event_type")


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_share(events(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.returning_users(events(spark, data_dir), 2)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles and 99th percentile of viewed and purchased items, repeated rows included."""
    return sketches.approx_quantiles(events(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, products, brands and sessions per local day."""
    est = sketches.approx_distinct_per_day(
        events(spark, data_dir),
        {
            "users_estimate": "user_id",
            "products_estimate": "product_id",
            "brands_estimate": "brand",
            "sessions_estimate": "user_session",
        },
    )
    return est.select("date", "users_estimate", "products_estimate", "brands_estimate", "sessions_estimate")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of all views, and their view counts."""
    views = events(spark, data_dir).where(F.col("event_type") == "view")
    hits = sketches.heavy_hitters(views, "product_id", support=0.01)
    return hits.select("product_id", F.col("estimate").alias("views_estimate"))


def item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.item_lookup(events(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job above returns, over the
# raw tables registered as views under their own names.  The test suite runs
# these with DuckDB and compares them with the Spark jobs row by row.
# ---------------------------------------------------------------------------

CLEAN_EVENTS_SQL = """
WITH ev AS (
  SELECT event_seq, t AS event_time, CAST(t AS DATE) AS date, CAST(hour(t) AS INTEGER) AS hour,
         event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  FROM (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') + INTERVAL 4 HOUR AS t FROM shop_events)
  WHERE t < TIMESTAMP '2025-11-01 00:00:00'
)"""

# Price rounded half up to cents, as an exact decimal.
_CENTS = "ROUND(CAST(price AS DECIMAL(24,8)), 2)"

CLEANED_LOG_SQL = CLEAN_EVENTS_SQL + " SELECT * FROM ev"

COHORT_ASSIGNMENT_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, activity_date, min(activity_date) OVER (PARTITION BY user_id) AS cohort_date
FROM (SELECT DISTINCT user_id, date AS activity_date FROM ev)"""

_COHORT_CTES = """,
act AS (SELECT DISTINCT user_id, date AS activity_date FROM ev),
firsts AS (SELECT user_id, min(activity_date) AS cohort_date FROM act GROUP BY user_id),
counts AS (
  SELECT cohort_date, activity_date, count(*) AS total_users
  FROM act JOIN firsts USING (user_id) GROUP BY cohort_date, activity_date
)"""

COHORT_COUNTS_SQL = CLEAN_EVENTS_SQL + _COHORT_CTES + " SELECT * FROM counts"

COHORT_GAP_FILLED_SQL = CLEAN_EVENTS_SQL + _COHORT_CTES + """,
spine AS (
  SELECT cohort_date, CAST(unnest(generate_series(CAST(cohort_date AS TIMESTAMP),
         CAST((SELECT max(date) FROM ev) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS activity_date
  FROM (SELECT DISTINCT cohort_date FROM counts)
)
SELECT s.cohort_date, s.activity_date, coalesce(c.total_users, 0) AS total_users
FROM spine s LEFT JOIN counts c USING (cohort_date, activity_date)"""

COHORT_PERIOD_LABELS_SQL = CLEAN_EVENTS_SQL + _COHORT_CTES + """
SELECT cohort_date, activity_date, total_users,
       CAST(date_diff('day', cohort_date, activity_date) AS INTEGER) AS elapsed_period,
       CAST(row_number() OVER (PARTITION BY cohort_date ORDER BY activity_date) - 1 AS INTEGER) AS ordinal_period
FROM counts"""

# Daily retention with gaps filled; {rows} is the activity feeding it.
_RETENTION_TEMPLATE = """,
act AS (SELECT DISTINCT user_id, date AS activity_date FROM ({rows})),
firsts AS (SELECT user_id, min(activity_date) AS cohort_date FROM act GROUP BY user_id),
counts AS (
  SELECT cohort_date, activity_date, count(*) AS total_users
  FROM act JOIN firsts USING (user_id) GROUP BY cohort_date, activity_date
),
spine AS (
  SELECT cohort_date, unnest(generate_series(0, date_diff('day', cohort_date, (SELECT max(activity_date) FROM act)))) AS p
  FROM (SELECT DISTINCT cohort_date FROM counts)
),
filled AS (
  SELECT s.cohort_date, CAST(s.p AS INTEGER) AS cohort_period, coalesce(c.total_users, 0) AS total_users
  FROM spine s LEFT JOIN counts c ON c.cohort_date = s.cohort_date AND c.activity_date = s.cohort_date + CAST(s.p AS INTEGER)
)
SELECT cohort_date, cohort_period, total_users,
       total_users / max(CASE WHEN cohort_period = 0 THEN total_users END) OVER (PARTITION BY cohort_date) AS retention
FROM filled"""

DAILY_VISIT_RETENTION_SQL = CLEAN_EVENTS_SQL + _RETENTION_TEMPLATE.format(rows="SELECT user_id, date FROM ev")

REPURCHASE_RETENTION_SQL = CLEAN_EVENTS_SQL + _RETENTION_TEMPLATE.format(
    rows="SELECT user_id, date FROM ev WHERE event_type = 'purchase'"
)

COHORT_RETENTION_MATRIX_SQL = (
    "WITH r AS (" + DAILY_VISIT_RETENTION_SQL.strip() + ")\nSELECT cohort_date, "
    "max(CASE WHEN cohort_period = 0 THEN total_users END) AS cohort_users, "
    + ", ".join(f"max(CASE WHEN cohort_period = {i} THEN retention END) AS p{i}" for i in range(31))
    + " FROM r GROUP BY cohort_date"
)

SEGMENT_RETENTION_SQL = CLEAN_EVENTS_SQL + """,
seg AS (
  SELECT user_id, CASE WHEN bool_or(event_type IN ('cart', 'purchase')) THEN 'converted' ELSE 'unconverted' END AS segment
  FROM ev GROUP BY user_id
),
act AS (SELECT DISTINCT segment, user_id, date AS activity_date FROM ev JOIN seg USING (user_id)),
firsts AS (SELECT user_id, min(activity_date) AS cohort_date FROM act GROUP BY user_id),
counts AS (
  SELECT segment, cohort_date, activity_date, count(*) AS total_users
  FROM act JOIN firsts USING (user_id) GROUP BY segment, cohort_date, activity_date
),
spine AS (
  SELECT segment, cohort_date, unnest(generate_series(0, date_diff('day', cohort_date, (SELECT max(date) FROM ev)))) AS p
  FROM (SELECT DISTINCT segment, cohort_date FROM counts)
),
filled AS (
  SELECT s.segment, s.cohort_date, CAST(s.p AS INTEGER) AS cohort_period, coalesce(c.total_users, 0) AS total_users
  FROM spine s LEFT JOIN counts c
    ON c.segment = s.segment AND c.cohort_date = s.cohort_date AND c.activity_date = s.cohort_date + CAST(s.p AS INTEGER)
)
SELECT segment, cohort_date, cohort_period, total_users,
       total_users / max(CASE WHEN cohort_period = 0 THEN total_users END) OVER (PARTITION BY segment, cohort_date) AS retention
FROM filled"""

MONTHLY_ORDER_RETENTION_SQL = """
WITH act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM order_log),
firsts AS (SELECT user_id, min(m) AS cohort_month FROM act GROUP BY user_id),
counts AS (SELECT cohort_month, m, count(*) AS total_users FROM act JOIN firsts USING (user_id) GROUP BY cohort_month, m),
spine AS (
  SELECT cohort_month, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(m) FROM act)))) AS p
  FROM (SELECT DISTINCT cohort_month FROM counts)
),
filled AS (
  SELECT s.cohort_month, CAST(s.p AS INTEGER) AS cohort_period, coalesce(c.total_users, 0) AS total_users
  FROM spine s LEFT JOIN counts c ON c.cohort_month = s.cohort_month
   AND c.m = CAST(s.cohort_month + to_months(CAST(s.p AS INTEGER)) AS DATE)
)
SELECT cohort_month, cohort_period, total_users,
       total_users / max(CASE WHEN cohort_period = 0 THEN total_users END) OVER (PARTITION BY cohort_month) AS retention
FROM filled"""

USER_DAILY_ACTIVITY_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, date, events,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY events DESC, date) AS INTEGER) AS day_rank
FROM (SELECT user_id, date, count(*) AS events FROM ev GROUP BY user_id, date)"""

USER_HOURLY_ACTIVITY_SQL = CLEAN_EVENTS_SQL + """,
days AS (SELECT DISTINCT user_id, date FROM ev),
hours AS (SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)),
counts AS (SELECT user_id, date, hour, count(*) AS n FROM ev GROUP BY user_id, date, hour)
SELECT d.user_id, d.date, h.hour, coalesce(c.n, 0) AS events
FROM days d CROSS JOIN hours h LEFT JOIN counts c ON c.user_id = d.user_id AND c.date = d.date AND c.hour = h.hour"""

USER_EVENT_MIX_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, date, event_type, count(*) AS events FROM ev GROUP BY user_id, date, event_type"""

USER_ACTIVE_SPAN_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, date, hour, min(event_time) AS first_time, max(event_time) AS last_time,
       CAST(date_diff('second', min(event_time), max(event_time)) AS BIGINT) AS span_seconds
FROM ev GROUP BY user_id, date, hour"""

USER_TOP_CATEGORY_BRANDS_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, rank, category_code, brand, events FROM (
  SELECT user_id, category_code, brand, events,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY events DESC, category_code, brand) AS INTEGER) AS rank
  FROM (SELECT user_id, category_code, brand, count(*) AS events FROM ev
        WHERE category_code IS NOT NULL AND brand IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10"""

USER_CATEGORY_EVENTS_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, rank, category_code, event_type, events, code_events FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY events DESC, category_code, event_type) AS INTEGER) AS rank,
         CAST(sum(events) OVER (PARTITION BY user_id, category_code) AS BIGINT) AS code_events
  FROM (SELECT user_id, category_code, event_type, count(*) AS events FROM ev
        WHERE category_code IS NOT NULL GROUP BY ALL)
) WHERE rank <= 15"""

USER_DISTINCT_COUNTS_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, count(*) AS events, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (WHERE event_type = 'view') AS viewed_products,
       count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS purchased_products,
       count(DISTINCT user_session) AS sessions
FROM ev GROUP BY user_id"""

USER_DAY_PROFILE_SQL = CLEAN_EVENTS_SQL + """,
counts AS (
  SELECT user_id, date, category_code, brand, count(*) AS events
  FROM ev WHERE category_code IS NOT NULL AND brand IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY events DESC, category_code, brand) AS rank FROM counts
),
top AS (
  SELECT user_id, date, list({'category_code': category_code, 'brand': brand, 'events': events} ORDER BY rank) AS top_category_brands
  FROM pairs WHERE rank <= 10 GROUP BY ALL
),
days AS (
  SELECT user_id, date, count(*) AS events, count(DISTINCT product_id) AS products,
         count(DISTINCT product_id) FILTER (WHERE event_type = 'view') AS viewed_products,
         count(DISTINCT product_id) FILTER (WHERE event_type = 'purchase') AS purchased_products,
         count(DISTINCT user_session) AS sessions
  FROM ev GROUP BY ALL
)
SELECT days.*, coalesce(top_category_brands, []) AS top_category_brands FROM days LEFT JOIN top USING (user_id, date)"""

USER_PROFILE_SQL = CLEAN_EVENTS_SQL + """,
daily AS (SELECT user_id, date, count(*) AS n FROM ev GROUP BY user_id, date),
busy AS (
  SELECT user_id, date AS busiest_date, n AS busiest_date_events FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, date) AS r FROM daily) WHERE r = 1
)
SELECT user_id,
       CASE WHEN bool_or(event_type IN ('cart', 'purchase')) THEN 'converted' ELSE 'unconverted' END AS segment,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       any_value(busiest_date) AS busiest_date, any_value(busiest_date_events) AS busiest_date_events,
       count(DISTINCT product_id) AS products, count(DISTINCT user_session) AS sessions,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ev JOIN busy USING (user_id) GROUP BY user_id"""

NON_VIEW_EVENTS_SQL = CLEAN_EVENTS_SQL + """
SELECT event_seq, user_id, event_time, event_type, product_id, category_code, brand, price
FROM ev WHERE event_type IS DISTINCT FROM 'view'"""

EVENTS_NUMBERED_BY_USER_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_seq) AS seq_in_user,
       event_seq, event_time, event_type, product_id
FROM ev"""

HEAD_AND_TAIL_SQL = """
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY event_seq) AS INTEGER) AS position,
       event_seq, event_time, event_type, product_id, user_id, price
FROM (SELECT * FROM shop_events ORDER BY event_seq LIMIT 5)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY event_seq DESC) AS INTEGER),
       event_seq, event_time, event_type, product_id, user_id, price
FROM (SELECT * FROM shop_events ORDER BY event_seq DESC LIMIT 5)"""

CATEGORY_SPLIT_SQL = """
SELECT event_seq, category_code,
       list_extract(string_split(category_code, '.'), 1) AS level1,
       list_extract(string_split(category_code, '.'), 2) AS level2,
       list_extract(string_split(category_code, '.'), 3) AS level3
FROM shop_events"""

LUNCHTIME_SECOND_WEEK_SQL = CLEAN_EVENTS_SQL + """
SELECT event_seq, event_time, event_type, product_id, user_id, price FROM ev
WHERE event_type IN ('cart', 'purchase') AND hour IN (11, 12, 13, 14)
  AND date BETWEEN DATE '2025-10-06' AND DATE '2025-10-12'"""

KPI_REPORT_SQL = CLEAN_EVENTS_SQL + f""",
rev AS (SELECT CAST(coalesce(sum({_CENTS}), 0) AS DOUBLE) AS revenue,
               count(DISTINCT user_id) AS buyers FROM ev WHERE event_type = 'purchase'),
dau AS (SELECT avg(n) AS m FROM (SELECT date, count(DISTINCT user_id) AS n FROM ev GROUP BY date)),
wau AS (SELECT CAST(round_even(avg(n), 0) AS BIGINT) AS m FROM (
          SELECT date - CAST(dayofweek(date) AS INTEGER) AS w, count(DISTINCT user_id) AS n FROM ev GROUP BY w)),
conv AS (SELECT count(DISTINCT user_id) AS n FROM ev WHERE event_type IN ('cart', 'purchase'))
SELECT (SELECT count(DISTINCT user_id) FROM ev) AS visitors, rev.revenue, rev.buyers,
       CASE WHEN rev.buyers > 0 THEN rev.revenue / rev.buyers END AS revenue_per_buyer,
       dau.m AS mean_daily_active_users, wau.m AS mean_weekly_active_users,
       100.0 * conv.n / (SELECT count(DISTINCT user_id) FROM ev) AS pct_converted
FROM rev, dau, wau, conv"""

VISITOR_COUNT_SQL = CLEAN_EVENTS_SQL + " SELECT count(DISTINCT user_id) AS visitors FROM ev"

PURCHASE_REVENUE_SQL = CLEAN_EVENTS_SQL + f"""
SELECT CAST(coalesce(sum({_CENTS}), 0) AS DOUBLE) AS revenue FROM ev WHERE event_type = 'purchase'"""

DAILY_REVENUE_SQL = CLEAN_EVENTS_SQL + f"""
SELECT date, revenue, avg(revenue) OVER () AS mean_daily_revenue FROM (
  SELECT date, CAST(sum({_CENTS}) AS DOUBLE) AS revenue FROM ev WHERE event_type = 'purchase' GROUP BY date)"""

DAILY_ACTIVE_USERS_SQL = CLEAN_EVENTS_SQL + """
SELECT date, active_users, avg(active_users) OVER () AS mean_active_users FROM (
  SELECT date, count(DISTINCT user_id) AS active_users FROM ev GROUP BY date)"""

WEEKLY_ACTIVE_USERS_SQL = CLEAN_EVENTS_SQL + """
SELECT week_start, active_users, CAST(round_even(avg(active_users) OVER (), 0) AS BIGINT) AS mean_active_users FROM (
  SELECT date - CAST(dayofweek(date) AS INTEGER) AS week_start, count(DISTINCT user_id) AS active_users
  FROM ev GROUP BY week_start)"""

REVENUE_PER_BUYER_SQL = CLEAN_EVENTS_SQL + f"""
SELECT revenue, buyers, CASE WHEN buyers > 0 THEN revenue / buyers END AS revenue_per_buyer FROM (
  SELECT CAST(coalesce(sum({_CENTS}), 0) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS buyers
  FROM ev WHERE event_type = 'purchase')"""

DAILY_REVENUE_PER_BUYER_SQL = CLEAN_EVENTS_SQL + f"""
SELECT *, avg(revenue_per_buyer) OVER () AS mean_revenue_per_buyer FROM (
  SELECT date, revenue, buyers, revenue / buyers AS revenue_per_buyer FROM (
    SELECT date, CAST(sum({_CENTS}) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS buyers
    FROM ev WHERE event_type = 'purchase' GROUP BY date))"""

_TYPE_COUNTS = """count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'cart') AS carts"""

EVENTS_PER_DAY_SQL = CLEAN_EVENTS_SQL + f" SELECT date, {_TYPE_COUNTS} FROM ev GROUP BY date"

EVENTS_PER_HOUR_SQL = CLEAN_EVENTS_SQL + f" SELECT hour, {_TYPE_COUNTS} FROM ev GROUP BY hour"

_USER_FLAGS = """,
f AS (SELECT user_id, bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
             bool_or(event_type = 'purchase') AS bought FROM ev GROUP BY user_id)"""

VISITOR_CONVERSION_SQL = CLEAN_EVENTS_SQL + _USER_FLAGS + """
SELECT 'cart_or_purchase' AS metric, count(*) FILTER (WHERE carted OR bought) AS users,
       100.0 * count(*) FILTER (WHERE carted OR bought) / count(*) AS pct FROM f
UNION ALL SELECT 'cart', count(*) FILTER (WHERE carted), 100.0 * count(*) FILTER (WHERE carted) / count(*) FROM f
UNION ALL SELECT 'purchase', count(*) FILTER (WHERE bought), 100.0 * count(*) FILTER (WHERE bought) / count(*) FROM f"""

STEP_CONVERSION_SQL = CLEAN_EVENTS_SQL + _USER_FLAGS + """,
s AS (
  SELECT 'view_to_cart' AS step, count(*) FILTER (WHERE viewed) AS from_users, count(*) FILTER (WHERE viewed AND carted) AS both_users FROM f
  UNION ALL SELECT 'view_to_purchase', count(*) FILTER (WHERE viewed), count(*) FILTER (WHERE viewed AND bought) FROM f
  UNION ALL SELECT 'view_to_cart_or_purchase', count(*) FILTER (WHERE viewed), count(*) FILTER (WHERE viewed AND (carted OR bought)) FROM f
  UNION ALL SELECT 'cart_to_purchase', count(*) FILTER (WHERE carted), count(*) FILTER (WHERE carted AND bought) FROM f
)
SELECT step, from_users, both_users, CASE WHEN from_users > 0 THEN 100.0 * both_users / from_users END AS pct FROM s"""

COLUMN_SHAPE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM shop_events) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'shop_events') AS INTEGER) AS column_count
FROM duckdb_columns() WHERE table_name = 'shop_events'"""

MISSING_VALUES_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE event_seq IS NULL) AS event_seq, count(*) FILTER (WHERE event_time IS NULL) AS event_time,
  count(*) FILTER (WHERE event_type IS NULL) AS event_type, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
  count(*) FILTER (WHERE category_id IS NULL) AS category_id, count(*) FILTER (WHERE category_code IS NULL) AS category_code,
  count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
  count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE user_session IS NULL) AS user_session
  FROM shop_events)
SELECT column_name, null_count, 100.0 * null_count / n AS null_pct FROM (
  UNPIVOT t ON event_seq, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
  INTO NAME column_name VALUE null_count)"""

DISTINCT_VALUES_SQL = CLEAN_EVENTS_SQL + """,
t AS (SELECT count(DISTINCT product_id) AS product_id, count(DISTINCT category_id) AS category_id,
  count(DISTINCT category_code) AS category_code, count(DISTINCT brand) AS brand, count(DISTINCT price) AS price,
  count(DISTINCT user_id) AS user_id, count(DISTINCT user_session) AS user_session,
  count(DISTINCT category_id) FILTER (WHERE category_code IS NULL) AS category_id_without_code FROM ev)
SELECT measure, distinct_values FROM (
  UNPIVOT t ON product_id, category_id, category_code, brand, price, user_id, user_session, category_id_without_code
  INTO NAME measure VALUE distinct_values)"""

EVENT_TYPE_SHARES_SQL = CLEAN_EVENTS_SQL + """
SELECT event_type, events, 100.0 * events / sum(events) OVER () AS pct FROM (
  SELECT event_type, count(*) AS events FROM ev WHERE event_type IS NOT NULL GROUP BY event_type)"""

PRICE_BINS_SQL = CLEAN_EVENTS_SQL + """,
b AS (SELECT min(price) AS lo, max(price) AS hi FROM ev),
counts AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((price - lo) / ((hi - lo) / 20)) + 1, 20) END AS INTEGER) AS bin,
         count(*) AS events
  FROM ev, b GROUP BY bin
)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + (s.bin - 1) * ((hi - lo) / 20) AS bin_low, lo + s.bin * ((hi - lo) / 20) AS bin_high,
       coalesce(c.events, 0) AS events
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) s CROSS JOIN b LEFT JOIN counts c ON c.bin = s.bin"""

CATEGORY_CODES_PER_ID_SQL = CLEAN_EVENTS_SQL + """
SELECT category_id, category_code, count(*) AS events FROM ev GROUP BY category_id, category_code"""

CATEGORY_LEVEL_COUNTS_SQL = CLEAN_EVENTS_SQL + """,
lv AS (
  SELECT 1 AS level, list_extract(string_split(category_code, '.'), 1) AS value FROM ev
  UNION ALL SELECT 2, list_extract(string_split(category_code, '.'), 2) FROM ev
  UNION ALL SELECT 3, list_extract(string_split(category_code, '.'), 3) FROM ev
)
SELECT CAST(level AS INTEGER) AS level, value, count(*) AS events,
       count(*) OVER (PARTITION BY level) AS values_in_level
FROM lv WHERE value IS NOT NULL GROUP BY level, value"""

_SCOPED = """,
conv AS (SELECT DISTINCT user_id FROM ev WHERE event_type IN ('cart', 'purchase')),
scoped AS (
  SELECT 'all' AS scope, * FROM ev WHERE event_type IN ('view', 'cart', 'purchase')
  UNION ALL
  SELECT 'converted', * FROM ev WHERE event_type IN ('view', 'cart', 'purchase') AND user_id IN (SELECT user_id FROM conv)
)"""

TOP_PRODUCTS_SQL = CLEAN_EVENTS_SQL + _SCOPED + """
SELECT scope, event_type, rank, product_id, events, category_code, brand FROM (
  SELECT scope, event_type, product_id, count(*) AS events,
         arg_min_null(category_code, event_seq) AS category_code, arg_min_null(brand, event_seq) AS brand,
         CAST(row_number() OVER (PARTITION BY scope, event_type ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
  FROM scoped GROUP BY scope, event_type, product_id
) WHERE rank <= 10"""

TOP_CATEGORIES_SQL = CLEAN_EVENTS_SQL + _SCOPED + """
SELECT scope, event_type, rank, category_id, events, category_code FROM (
  SELECT scope, event_type, category_id, count(*) AS events, arg_min_null(category_code, event_seq) AS category_code,
         CAST(row_number() OVER (PARTITION BY scope, event_type ORDER BY count(*) DESC, category_id) AS INTEGER) AS rank
  FROM scoped GROUP BY scope, event_type, category_id
) WHERE rank <= 10"""

TOP_BRANDS_SQL = CLEAN_EVENTS_SQL + _SCOPED + """
SELECT scope, event_type, rank, brand, events FROM (
  SELECT scope, event_type, brand, count(*) AS events,
         CAST(row_number() OVER (PARTITION BY scope, event_type ORDER BY count(*) DESC, brand) AS INTEGER) AS rank
  FROM scoped WHERE brand IS NOT NULL GROUP BY scope, event_type, brand
) WHERE rank <= 10"""

PEAK_HOURS_SQL = CLEAN_EVENTS_SQL + """,
c AS (
  SELECT 'all' AS event_type, hour, count(*) AS events FROM ev GROUP BY hour
  UNION ALL
  SELECT event_type, hour, count(*) FROM ev WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY event_type, hour
)
SELECT event_type, rank, hour, events FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_type ORDER BY events DESC, hour) AS INTEGER) AS rank FROM c
) WHERE rank <= 5"""

LUNCHTIME_CATEGORIES_SQL = CLEAN_EVENTS_SQL + """
SELECT rank, category_id, purchases, category_code FROM (
  SELECT category_id, count(*) AS purchases, arg_min_null(category_code, event_seq) AS category_code,
         CAST(row_number() OVER (ORDER BY count(*) DESC, category_id) AS INTEGER) AS rank
  FROM ev WHERE event_type = 'purchase' AND hour IN (11, 12, 13, 14) GROUP BY category_id
) WHERE rank <= 10"""

TOP_USERS_SQL = CLEAN_EVENTS_SQL + """,
c AS (
  SELECT 'events' AS measure, user_id, count(*) AS events FROM ev GROUP BY user_id
  UNION ALL
  SELECT 'purchases', user_id, count(*) FROM ev WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT measure, rank, user_id, events FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY measure ORDER BY events DESC, user_id) AS INTEGER) AS rank FROM c
) WHERE rank <= 1"""

RETURNING_TOP_PRODUCTS_SQL = CLEAN_EVENTS_SQL + """,
back AS (SELECT user_id FROM ev GROUP BY user_id HAVING count(DISTINCT date) >= 2)
SELECT rank, product_id, purchases FROM (
  SELECT product_id, count(*) AS purchases,
         CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
  FROM ev WHERE event_type = 'purchase' AND user_id IN (SELECT user_id FROM back) GROUP BY product_id
) WHERE rank <= 5"""

CONVERTED_USERS_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, bool_or(event_type = 'cart') AS has_cart, bool_or(event_type = 'purchase') AS has_purchase
FROM ev WHERE event_type IN ('cart', 'purchase') GROUP BY user_id"""

CONVERTED_USER_EVENTS_SQL = CLEAN_EVENTS_SQL + """
SELECT event_seq, user_id, product_id, event_type, event_time FROM ev
WHERE user_id IN (SELECT user_id FROM ev WHERE event_type IN ('cart', 'purchase'))"""

VIEW_ONLY_USER_EVENTS_SQL = CLEAN_EVENTS_SQL + """
SELECT event_seq, user_id, product_id, event_type FROM ev
WHERE user_id NOT IN (SELECT user_id FROM ev WHERE event_type IS DISTINCT FROM 'view')"""

UNCONVERTED_USER_EVENTS_SQL = CLEAN_EVENTS_SQL + """
SELECT event_seq, user_id, product_id, event_type FROM ev
WHERE user_id NOT IN (SELECT user_id FROM ev WHERE event_type IN ('cart', 'purchase'))"""

SEGMENT_SHARES_SQL = CLEAN_EVENTS_SQL + """,
f AS (SELECT user_id, bool_or(event_type IN ('cart', 'purchase')) AS conv FROM ev GROUP BY user_id)
SELECT 'converted' AS segment, count(*) FILTER (WHERE conv) AS users, 100.0 * count(*) FILTER (WHERE conv) / count(*) AS pct FROM f
UNION ALL
SELECT 'unconverted', count(*) FILTER (WHERE NOT conv), 100.0 * count(*) FILTER (WHERE NOT conv) / count(*) FROM f"""

RETURNING_USERS_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, count(DISTINCT date) AS active_days, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ev GROUP BY user_id HAVING count(DISTINCT date) >= 2"""

FIRST_ROW_ATTRIBUTES_SQL = CLEAN_EVENTS_SQL + """
SELECT product_id, arg_min_null(category_code, event_seq) AS category_code, arg_min_null(brand, event_seq) AS brand
FROM ev GROUP BY product_id"""
