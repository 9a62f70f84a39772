"""Jobs on how shoppers get to a purchase and how busy the shop is, each with DuckDB SQL where SQL can state its result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import journeys, propensity, sketches, visits
from cartlens.plans.analytics import CLEAN_EVENTS_SQL, events
from cartlens.session import scratch_path

# The last week of the log shows how good the predictions made at its start are.
PREDICTION_DAY = dt.date(2025, 10, 25)


def last_viewed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price at which each buyer last viewed the product, to see whether price changes prompt buying."""
    return journeys.last_viewed_price(events(spark, data_dir))


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that end after 30 idle minutes, and where the delivered session ids disagree with them."""
    return journeys.visits_by_inactivity(events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest second of every day, for planning capacity."""
    return visits.peak_concurrent_sessions(events(spark, data_dir))


def approx_range_visitors(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Estimated visitors of every date range of the log, from one small stored summary for each day."""
    path = out_path or scratch_path(spark, "visitor-sketches")
    sketches.daily_visitor_sketches(events(spark, data_dir)).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    span = stored.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
    starts = span.select("last", F.explode(F.sequence("first", "last")).alias("range_start"))
    ranges = starts.select("range_start", F.explode(F.sequence("range_start", "last")).alias("range_end"))
    return sketches.range_visitors(stored, ranges)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by date, category and brand with every subtotal, for drill-down reports."""
    return visits.revenue_subtotals(events(spark, data_dir))


def category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level categories lead shoppers to a purchase."""
    return journeys.category_attribution(events(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long shoppers take from their first view to their first purchase."""
    return journeys.time_to_first_purchase(events(spark, data_dir))


def category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each shopper is interested in at the end of the month."""
    return journeys.category_interest(events(spark, data_dir))


def predict_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who have only browsed so far, with how likely they are to cart or buy in the coming week."""
    return propensity.predict_conversion(events(spark, data_dir), PREDICTION_DAY)


LAST_VIEWED_PRICE_SQL = CLEAN_EVENTS_SQL + """,
seen AS (
  SELECT p.event_seq, v.event_time AS viewed_time, v.price AS viewed_price,
         row_number() OVER (PARTITION BY p.event_seq ORDER BY v.event_time DESC, v.event_seq DESC) AS n
  FROM ev p JOIN ev v ON p.user_id = v.user_id AND p.product_id = v.product_id AND v.event_type = 'view' AND v.event_time <= p.event_time
  WHERE p.event_type = 'purchase'
)
SELECT ev.event_seq, user_id, product_id, event_time, price AS paid_price, viewed_time, viewed_price
FROM ev LEFT JOIN seen ON ev.event_seq = seen.event_seq AND n = 1 WHERE event_type = 'purchase'"""

VISITS_BY_INACTIVITY_SQL = CLEAN_EVENTS_SQL + """,
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM ev),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM gaps
),
split AS (
  SELECT user_session FROM (SELECT DISTINCT user_session, user_id, visit FROM numbered WHERE user_session IS NOT NULL) GROUP BY 1 HAVING count(*) > 1
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       count(DISTINCT user_session) AS given_sessions,
       count(DISTINCT user_session) FILTER (WHERE user_session IN (SELECT user_session FROM split)) AS split_sessions
FROM numbered GROUP BY user_id, visit"""

PEAK_SESSIONS_SQL = CLEAN_EVENTS_SQL + """,
s AS (SELECT min(event_time) AS a, max(event_time) + INTERVAL 1 SECOND AS b FROM ev WHERE user_session IS NOT NULL GROUP BY user_session),
d AS (SELECT a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS day FROM s),
m AS (
  SELECT day, greatest(a, day) AS t, 1 AS change FROM d UNION ALL SELECT day, least(b, day + INTERVAL 1 DAY), -1 FROM d
),
r AS (SELECT day, t, sum(sum(change)) OVER (PARTITION BY day ORDER BY t) AS n FROM m GROUP BY day, t),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, t) AS k FROM r)
SELECT CAST(day AS DATE) AS date, CAST(n AS BIGINT) AS peak_sessions, t AS peak_time FROM k WHERE k = 1"""

_SUBTOTALS = " UNION ALL ".join(
    f"SELECT {bool(by_date)} AS by_date, {'date' if by_date else 'CAST(NULL AS DATE)'} AS date, {depth} AS category_depth, "
    f"{f'array_to_string(str_split(category_code, $$.$$)[:{depth}], $$.$$)' if depth else 'CAST(NULL AS VARCHAR)'} AS category, "
    f"{bool(by_brand)} AS by_brand, {'brand' if by_brand else 'CAST(NULL AS VARCHAR)'} AS brand, price FROM p"
    for by_date in (0, 1)
    for depth in range(4)
    for by_brand in (0, 1)
)
REVENUE_SUBTOTALS_SQL = CLEAN_EVENTS_SQL + f""",
p AS (SELECT * FROM ev WHERE event_type = 'purchase'),
w AS ({_SUBTOTALS})
SELECT by_date, date, category_depth, category, by_brand, brand, count(*) AS purchases,
       CAST(sum(ROUND(CAST(price AS DECIMAL(24,8)), 2)) AS DOUBLE) AS revenue
FROM w GROUP BY by_date, date, category_depth, category, by_brand, brand"""

TIME_TO_PURCHASE_SQL = CLEAN_EVENTS_SQL + """,
u AS (
  SELECT min(event_time) FILTER (WHERE event_type = 'view') AS v, min(event_time) FILTER (WHERE event_type = 'purchase') AS p FROM ev GROUP BY user_id
),
t AS (
  SELECT CAST(floor(epoch(coalesce(p, TIMESTAMP '2025-11-01 00:00:00') - v) / 86400) AS INTEGER) AS days, p IS NOT NULL AS done
  FROM u WHERE v IS NOT NULL AND (p IS NULL OR p >= v)
),
n AS (
  SELECT CAST(d AS INTEGER) AS days, (SELECT count(*) FROM t WHERE t.days >= d) AS at_risk, (SELECT count(*) FROM t WHERE t.days = d AND done) AS bought,
         (SELECT count(*) FROM t WHERE t.days = d AND NOT done) AS unfinished
  FROM (SELECT unnest(generate_series(0, (SELECT max(days) FROM t))) AS d)
)
SELECT *, product(1 - bought / at_risk) OVER (ORDER BY days) AS not_bought_share FROM n"""

CATEGORY_INTEREST_SQL = CLEAN_EVENTS_SQL + """
SELECT user_id, category_code, count(*) AS views,
       sum(pow(0.5, epoch(TIMESTAMP '2025-11-01 00:00:00' - event_time) / 604800.0)) AS interest
FROM ev WHERE event_type = 'view' AND category_code IS NOT NULL GROUP BY user_id, category_code"""

# Who is scored by predict_conversion, and whether they converted later.
BROWSERS_SQL = CLEAN_EVENTS_SQL + """,
u AS (
  SELECT user_id, min(event_time) AS first_seen, min(event_time) FILTER (WHERE event_type IN ('cart', 'purchase')) AS conversion FROM ev GROUP BY user_id
)
SELECT user_id, conversion IS NOT NULL AS converted FROM u
WHERE first_seen < TIMESTAMP '2025-10-25 00:00:00' AND (conversion IS NULL OR conversion >= TIMESTAMP '2025-10-25 00:00:00')"""
