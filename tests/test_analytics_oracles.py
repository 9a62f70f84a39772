"""Every analytics and feature job equals its reference SQL, on regular and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlens.operators import metrics, visits
from cartlens.plans import analytics as A
from cartlens.plans import features as X
from cartlens.plans import visits as V
from tests.oracle import assert_same_rows

CASES = {
    "clean_events": (A.clean_events, A.CLEANED_LOG_SQL),
    "cohort_assign": (A.cohort_assign, A.COHORT_ASSIGNMENT_SQL),
    "cohort_counts": (A.cohort_counts, A.COHORT_COUNTS_SQL),
    "cohort_fill_gaps": (A.cohort_fill_gaps, A.COHORT_GAP_FILLED_SQL),
    "cohort_period_index": (A.cohort_period_index, A.COHORT_PERIOD_LABELS_SQL),
    "daily_visit_retention": (A.daily_visit_retention, A.DAILY_VISIT_RETENTION_SQL),
    "cohort_matrix": (A.cohort_matrix, A.COHORT_RETENTION_MATRIX_SQL),
    "repurchase_retention": (A.repurchase_retention, A.REPURCHASE_RETENTION_SQL),
    "segment_retention": (A.segment_retention, A.SEGMENT_RETENTION_SQL),
    "monthly_order_retention": (A.monthly_order_retention, A.MONTHLY_ORDER_RETENTION_SQL),
    "user_daily_activity": (A.user_daily_activity, A.USER_DAILY_ACTIVITY_SQL),
    "user_hourly_activity": (A.user_hourly_activity, A.USER_HOURLY_ACTIVITY_SQL),
    "user_event_mix": (A.user_event_mix, A.USER_EVENT_MIX_SQL),
    "user_active_span": (A.user_active_span, A.USER_ACTIVE_SPAN_SQL),
    "user_top_category_brands": (A.user_top_category_brands, A.USER_TOP_CATEGORY_BRANDS_SQL),
    "user_category_events": (A.user_category_events, A.USER_CATEGORY_EVENTS_SQL),
    "user_distinct_counts": (A.user_distinct_counts, A.USER_DISTINCT_COUNTS_SQL),
    "user_day_profile": (A.user_day_profile, A.USER_DAY_PROFILE_SQL),
    "user_profile_report": (A.user_profile_report, A.USER_PROFILE_SQL),
    "user_conversion_events": (A.user_conversion_events, A.NON_VIEW_EVENTS_SQL),
    "events_by_user": (A.events_by_user, A.EVENTS_NUMBERED_BY_USER_SQL),
    "preview_rows": (A.preview_rows, A.HEAD_AND_TAIL_SQL),
    "split_category": (A.split_category, A.CATEGORY_SPLIT_SQL),
    "filter_events": (A.filter_events, A.LUNCHTIME_SECOND_WEEK_SQL),
    "kpi_report": (A.kpi_report, A.KPI_REPORT_SQL),
    "total_visitors": (A.total_visitors, A.VISITOR_COUNT_SQL),
    "total_revenue": (A.total_revenue, A.PURCHASE_REVENUE_SQL),
    "daily_revenue": (A.daily_revenue, A.DAILY_REVENUE_SQL),
    "daily_active_users": (A.daily_active_users, A.DAILY_ACTIVE_USERS_SQL),
    "weekly_active_users": (A.weekly_active_users, A.WEEKLY_ACTIVE_USERS_SQL),
    "revenue_per_buyer": (A.revenue_per_buyer, A.REVENUE_PER_BUYER_SQL),
    "daily_revenue_per_buyer": (A.daily_revenue_per_buyer, A.DAILY_REVENUE_PER_BUYER_SQL),
    "events_by_day": (A.events_by_day, A.EVENTS_PER_DAY_SQL),
    "events_by_hour": (A.events_by_hour, A.EVENTS_PER_HOUR_SQL),
    "visitor_conversion": (A.visitor_conversion, A.VISITOR_CONVERSION_SQL),
    "step_conversion": (A.step_conversion, A.STEP_CONVERSION_SQL),
    "table_shape": (A.table_shape, A.COLUMN_SHAPE_SQL),
    "null_profile": (A.null_profile, A.MISSING_VALUES_SQL),
    "distinct_profile": (A.distinct_profile, A.DISTINCT_VALUES_SQL),
    "value_distribution": (A.value_distribution, A.EVENT_TYPE_SHARES_SQL),
    "price_histogram": (A.price_histogram, A.PRICE_BINS_SQL),
    "category_codes_of_ids": (A.category_codes_of_ids, A.CATEGORY_CODES_PER_ID_SQL),
    "category_level_counts": (A.category_level_counts, A.CATEGORY_LEVEL_COUNTS_SQL),
    "top_products": (A.top_products, A.TOP_PRODUCTS_SQL),
    "top_categories": (A.top_categories, A.TOP_CATEGORIES_SQL),
    "top_brands": (A.top_brands, A.TOP_BRANDS_SQL),
    "peak_hours": (A.peak_hours, A.PEAK_HOURS_SQL),
    "lunchtime_top_categories": (A.lunchtime_top_categories, A.LUNCHTIME_CATEGORIES_SQL),
    "top_users": (A.top_users, A.TOP_USERS_SQL),
    "returning_top_products": (A.returning_top_products, A.RETURNING_TOP_PRODUCTS_SQL),
    "converted_users": (A.converted_users, A.CONVERTED_USERS_SQL),
    "conversion_events": (A.conversion_events, A.CONVERTED_USER_EVENTS_SQL),
    "no_conversion_events": (A.no_conversion_events, A.VIEW_ONLY_USER_EVENTS_SQL),
    "unconverted_events": (A.unconverted_events, A.UNCONVERTED_USER_EVENTS_SQL),
    "segment_share": (A.segment_share, A.SEGMENT_SHARES_SQL),
    "returning_users": (A.returning_users, A.RETURNING_USERS_SQL),
    "item_lookup": (A.item_lookup, A.FIRST_ROW_ATTRIBUTES_SQL),
}
CASES |= {
    "funnel_by_session": (V.funnel_by_session, V.SESSION_FUNNEL_SQL),
    "session_conversion": (V.session_conversion, V.SESSION_CONVERSION_SQL),
    "category_conversion": (V.category_conversion, V.CATEGORY_CONVERSION_SQL),
    "weekly_cohort_retention": (V.weekly_cohort_retention, V.WEEKLY_RETENTION_SQL),
    "products_viewed_together": (V.products_viewed_together, V.VIEWED_TOGETHER_SQL),
    "compare_date_ranges": (V.compare_date_ranges, V.DATE_RANGES_SQL),
}
CASES.update({name: (getattr(X, name), sql) for name, sql in getattr(X, "ORACLES", {}).items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_kpi_report_of_an_empty_log_has_one_row(spark, data_root):
    ev = A.events(spark, os.path.join(data_root, "odd")).limit(0)
    row = metrics.kpi_report(ev).first()
    assert (row["visitors"], row["revenue"], row["mean_daily_active_users"]) == (0, 0.0, None)


def test_long_sessions_are_joined_in_parts(spark, data_root, monkeypatch):
    monkeypatch.setattr(visits, "PRODUCTS_PER_PART", 3)
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(V.products_viewed_together(spark, data_dir), V.VIEWED_TOGETHER_SQL, data_dir)


def test_sessions_are_gathered_from_one_pass_over_the_log(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(product):
        rows_read.add(1)
        return product

    # A made-up log of two sessions.
    log = spark.createDataFrame([("s", 1), ("s", 2), ("t", 1), ("t", 2), ("t", 3)], "user_session string, id bigint")
    log = log.select(F.lit("view").alias("event_type"), "user_session", counted("id").alias("product_id"))
    found = {tuple(r) for r in visits.products_viewed_together(log).collect()}
    assert found == {(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1), (3, 2, 2, 1)}
    assert rows_read.value == 5
