"""Approximate profiles against exact answers computed with DuckDB, within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from cartlens.operators import sketches
from cartlens.plans import analytics as A
from tests.oracle import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_are_actual_prices_of_near_rank(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = A.approx_price_quantiles(spark, data_dir).toPandas()
    con = duck(data_dir)
    con.execute(A.CLEAN_EVENTS_SQL + " SELECT event_type, price FROM ev WHERE event_type IN ('view', 'purchase')")
    ev = con.fetch_df()
    for etype in ("view", "purchase"):
        prices = sorted(ev.loc[ev.event_type == etype, "price"].tolist())
        rows = got[got.event_type == etype]
        if not prices:
            assert rows.empty
            continue
        n = len(prices)
        assert sorted(rows.probability.tolist()) == [0.25, 0.5, 0.75, 0.99]
        for p, est in zip(rows.probability, rows.price_estimate):
            assert est in prices
            target = math.ceil(p * n)
            # Ranks (1-based) the estimate occupies in the sorted prices.
            lo = prices.index(est) + 1
            hi = n - prices[::-1].index(est)
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.001 * n + 1, (etype, p, est, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimates_within_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = A.approx_distinct_profile(spark, data_dir).toPandas().set_index("date")
    con = duck(data_dir)
    con.execute(
        A.CLEAN_EVENTS_SQL
        + """ SELECT date, count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
                     count(DISTINCT brand) AS brands, count(DISTINCT user_session) AS sessions
              FROM ev GROUP BY date"""
    )
    exact = con.fetch_df().set_index("date")
    got.index = got.index.astype(str)
    exact.index = exact.index.astype(str)
    assert sorted(got.index) == sorted(exact.index)
    errors = []
    for date, row in exact.iterrows():
        for est_col, col in [
            ("users_estimate", "users"),
            ("products_estimate", "products"),
            ("brands_estimate", "brands"),
            ("sessions_estimate", "sessions"),
        ]:
            want = int(row[col])
            est = int(got.loc[date, est_col])
            errors.append(0.0 if want == 0 and est == 0 else abs(est - want) / max(want, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_products_found_with_bounded_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = dict(A.approx_top_products(spark, data_dir).toPandas().itertuples(index=False, name=None))
    con = duck(data_dir)
    con.execute(A.CLEAN_EVENTS_SQL + " SELECT product_id, count(*) AS views FROM ev WHERE event_type = 'view' GROUP BY 1")
    exact = dict(con.fetchall())
    n = sum(exact.values())
    for pid, views in exact.items():
        if views >= 0.01 * n:
            assert pid in got, pid
    for pid, est in got.items():
        assert exact[pid] >= 0.009 * n
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitters_on_many_small_partitions(spark):
    # Made-up keys: one hot key with a third of the rows, a warm one and a long tail,
    # spread over many partitions so per-task pruning matters.
    rows = [(1,)] * 3000 + [(2,)] * 150 + [(k,) for k in range(100, 6100)]
    df = spark.createDataFrame(rows, "k bigint").repartition(37)
    got = dict(sketches.heavy_hitters(df, "k", support=0.01).toPandas().itertuples(index=False, name=None))
    n = len(rows)
    assert set(got) == {1, 2}
    assert abs(got[1] - 3000) <= 0.001 * n
    assert abs(got[2] - 150) <= 0.001 * n


def test_heavy_hitters_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert sketches.heavy_hitters(df, "k").count() == 0
