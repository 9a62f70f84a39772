"""Interaction-feature jobs: per-segment user-product weights, codes and matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import interactions, segments
from cartlens.plans.analytics import CLEAN_EVENTS_SQL, events


def view_counts_no_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.view_counts_no_conversion(events(spark, data_dir))


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.event_type_pivot(events(spark, data_dir))


def view_counts_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.view_counts_conversion(events(spark, data_dir), unseen_views=2)


def view_ratio_no_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.view_ratio_no_conversion(events(spark, data_dir))


def view_ratio_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.view_ratio_conversion(events(spark, data_dir), unseen_views=2)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.encoded_view_ratios(events(spark, data_dir))


def translate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.translate_ids(interactions.segmented_pairs(events(spark, data_dir)))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.interaction_matrix(events(spark, data_dir))


def user_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    weights = interactions.segment_weights(ev, "view_ratio").withColumnRenamed("weight", "view_ratio")
    return interactions.user_top_items(weights, segments.item_lookup(ev), 20)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job above returns.
# ---------------------------------------------------------------------------



_PAIR_CTES = """,
view_only AS (
  SELECT user_id, product_id, count(*) AS view_count FROM ev
  WHERE user_id NOT IN (SELECT user_id FROM ev WHERE event_type IS DISTINCT FROM 'view')
  GROUP BY user_id, product_id
),
type_counts AS (
  SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart, count(*) FILTER (WHERE event_type = 'purchase') AS purchase
  FROM ev WHERE user_id IN (SELECT user_id FROM ev WHERE event_type IN ('cart', 'purchase'))
  GROUP BY user_id, product_id
),
adjusted AS (SELECT user_id, product_id, CASE WHEN view_count = 0 THEN 2 ELSE view_count END AS view_count FROM type_counts),
nc_ratio AS (
  SELECT user_id, product_id, view_count, CAST(sum(view_count) OVER (PARTITION BY user_id) AS BIGINT) AS total_view,
         view_count / sum(view_count) OVER (PARTITION BY user_id) * 100.0 AS view_ratio FROM view_only
),
cv_ratio AS (
  SELECT user_id, product_id, view_count / sum(view_count) OVER (PARTITION BY user_id) * 100.0 AS view_ratio FROM adjusted
),
pairs AS (
  SELECT 'not_converted' AS segment, user_id, product_id, view_ratio FROM nc_ratio
  UNION ALL SELECT 'converted', user_id, product_id, view_ratio FROM cv_ratio
),
coded AS (
  SELECT segment, user_id, product_id, view_ratio,
         CAST(dense_rank() OVER (PARTITION BY segment ORDER BY user_id) - 1 AS INTEGER) AS user_code,
         CAST(dense_rank() OVER (PARTITION BY segment ORDER BY product_id) - 1 AS INTEGER) AS product_code
  FROM pairs
)"""

VIEW_ONLY_PAIR_COUNTS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM view_only"
CONVERTED_PAIR_TYPE_COUNTS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM type_counts"
CONVERTED_ADJUSTED_VIEW_COUNTS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM adjusted"
VIEW_ONLY_RATIOS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM nc_ratio"
CONVERTED_RATIOS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM cv_ratio"
DENSE_CODES_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + " SELECT * FROM coded"
ID_CODE_MAPPING_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + """
SELECT DISTINCT segment, 'user' AS kind, user_id AS id, user_code AS code FROM coded
UNION ALL
SELECT DISTINCT segment, 'product', product_id, product_code FROM coded"""
CODED_MATRIX_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + """,
weights AS (
  SELECT 'not_converted' AS segment, 'view_count' AS weight_kind, user_id, product_id, CAST(view_count AS DOUBLE) AS weight FROM view_only
  UNION ALL SELECT 'not_converted', 'view_ratio', user_id, product_id, view_ratio FROM nc_ratio
  UNION ALL SELECT 'converted', 'view_count', user_id, product_id, CAST(view_count AS DOUBLE) FROM adjusted
  UNION ALL SELECT 'converted', 'view_ratio', user_id, product_id, view_ratio FROM cv_ratio
),
shape AS (SELECT segment, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products FROM pairs GROUP BY segment)
SELECT w.segment, w.weight_kind, c.user_code, c.product_code, w.weight, s.n_users, s.n_products
FROM weights w JOIN coded c USING (segment, user_id, product_id) JOIN shape s USING (segment)"""
TOP_WEIGHTED_ITEMS_SQL = CLEAN_EVENTS_SQL + _PAIR_CTES + """,
lookup AS (SELECT product_id, arg_min_null(category_code, event_seq) AS category_code,
                  arg_min_null(brand, event_seq) AS brand FROM ev GROUP BY product_id)
SELECT segment, user_id, rank, product_id, view_ratio, category_code, brand FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY segment, user_id ORDER BY view_ratio DESC, product_id) AS INTEGER) AS rank
  FROM pairs
) JOIN lookup USING (product_id) WHERE rank <= 20"""

# Job name -> reference SQL, for the test suite.
ORACLES = {
    "view_counts_no_conversion": VIEW_ONLY_PAIR_COUNTS_SQL,
    "event_type_pivot": CONVERTED_PAIR_TYPE_COUNTS_SQL,
    "view_counts_conversion": CONVERTED_ADJUSTED_VIEW_COUNTS_SQL,
    "view_ratio_no_conversion": VIEW_ONLY_RATIOS_SQL,
    "view_ratio_conversion": CONVERTED_RATIOS_SQL,
    "encode_ids": DENSE_CODES_SQL,
    "translate_ids": ID_CODE_MAPPING_SQL,
    "interaction_matrix": CODED_MATRIX_SQL,
    "user_top_items": TOP_WEIGHTED_ITEMS_SQL,
}
