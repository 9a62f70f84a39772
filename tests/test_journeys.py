"""Journey and capacity jobs against their SQL, exact counts and plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlens.operators import journeys, sequences
from cartlens.plans import analytics as A
from cartlens.plans import journeys as J
from tests.oracle import assert_same_rows, duck

CASES = {
    "last_viewed_price": (J.last_viewed_price, J.LAST_VIEWED_PRICE_SQL),
    "visits_by_inactivity": (J.visits_by_inactivity, J.VISITS_BY_INACTIVITY_SQL),
    "peak_concurrent_sessions": (J.peak_concurrent_sessions, J.PEAK_SESSIONS_SQL),
    "revenue_subtotals": (J.revenue_subtotals, J.REVENUE_SUBTOTALS_SQL),
    "time_to_first_purchase": (J.time_to_first_purchase, J.TIME_TO_PURCHASE_SQL),
    "category_interest": (J.category_interest, J.CATEGORY_INTEREST_SQL),
}
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", sorted(CASES) + ["category_attribution", "approx_range_visitors"])
def test_an_empty_log_gives_an_empty_report(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(J, "events", lambda *_: A.events(spark, os.path.join(data_root, "odd")).limit(0))
    assert getattr(J, name)(spark, "").collect() == []


def test_visits_over_midnights_store_one_row_a_day_and_session(spark, monkeypatch):
    # Made up for the test: one visit of three days without a pause, then one after exactly half an hour.
    start = dt.datetime(2025, 10, 1, 12)
    times = [start + dt.timedelta(minutes=10 * i) for i in range(300)]
    times += [times[-1], times[-1] + dt.timedelta(minutes=30)]
    rows = [(1, t.date(), t, "a" if t < times[-1] else "b") for t in times]
    kept = []
    monkeypatch.setattr(journeys, "stored", lambda df, name: kept.append(df.count()) or df)
    ev = spark.createDataFrame(rows, "user_id bigint, date date, event_time timestamp_ntz, user_session string")
    found = sorted(tuple(r) for r in journeys.visits_by_inactivity(ev).collect())
    assert found == [(1, start, times[-2], 301, 1, 0), (1, times[-1], times[-1], 1, 1, 0)]
    assert kept == [4]


@pytest.mark.parametrize("scale", SCALES)
def test_range_visitors_are_close_to_exact(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = {(r.range_start, r.range_end): r.visitors_estimate for r in J.approx_range_visitors(spark, data_dir).collect()}
    days = defaultdict(set)
    for date, user in duck(data_dir).sql(A.CLEAN_EVENTS_SQL + " SELECT DISTINCT date, user_id FROM ev").fetchall():
        days[date].add(user)
    span = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    exact = {(a, b): len(set().union(*[days[d] for d in span if a <= d <= b])) for a in span for b in span if a <= b}
    assert found.keys() == exact.keys()
    errors = [abs(found[k] - n) / max(n, 1) for k, n in exact.items()]
    assert max(errors) <= 0.1
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def conversion(steps, without=None):
    """Chance that a walk from the start ends in a purchase, by repeated steps; entering ``without`` ends it."""
    total = Counter()
    for source, _, n in steps:
        total[source] += n
    chance = Counter({"bought": 1.0})
    for _ in range(3000):
        now = Counter({"bought": 1.0})
        for source, target, n in steps:
            now[source] += n / total[source] * (0.0 if target == without else chance[target])
        chance = now
    return chance["start"]


@pytest.mark.parametrize("scale", SCALES)
def test_attribution_matches_repeated_steps_over_plain_chains(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = duck(data_dir).sql(A.CLEAN_EVENTS_SQL + " SELECT user_id, event_type, category_code FROM ev ORDER BY event_time, event_seq").fetchall()
    chains, done = defaultdict(list), set()
    for user, kind, code in rows:
        if kind == "purchase":
            done.add(user)
        elif kind == "view" and code is not None and user not in done:
            chains[user].append("=" + code.split(".")[0])
    steps = Counter()
    for user, chain in chains.items():
        whole = ["start", *chain, "bought" if user in done else "left"]
        steps.update(zip(whole, whole[1:]))
    steps = [(a, b, n) for (a, b), n in steps.items()]
    base = conversion(steps)
    assert base == pytest.approx(len(done & chains.keys()) / len(chains))
    found = {r.category: r for r in J.category_attribution(spark, data_dir).collect()}
    shoppers = Counter(c for chain in chains.values() for c in set(chain))
    assert {f"={c}": r.shoppers for c, r in found.items()} == shoppers
    for category, row in found.items():
        assert row.removal_effect == pytest.approx(1 - conversion(steps, "=" + category) / base if base else None, abs=2e-6)


def test_no_purchase_means_no_effect():
    assert journeys.removal_effects([("start", "=a", 2), ("=a", "left", 2)]) == {"=a": None}


def test_values_are_carried_over_buckets(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(4), n // 40, n, draw.choice([None, n])) for n in range(400)]
    found = sequences.carry_forward(spark.createDataFrame(rows, "k int, day int, at int, v int"), ["k"], "day", ["at"], "v", "before")
    expected, last = [], {}
    for k, day, at, v in rows:
        expected.append((k, day, at, v, last.get(k)))
        last[k] = last.get(k) if v is None else v
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == expected


def test_stored_interest_fades_and_adds_up(spark, data_root):
    ev = A.events(spark, os.path.join(data_root, "odd"))
    week = dt.timedelta(days=7)
    early, late = ev.where("event_seq % 2 = 0"), ev.where("event_seq % 2 = 1")
    end = dt.datetime(2025, 11, 1)
    merged = journeys.merge_interest(journeys.category_interest(early, end - week), journeys.category_interest(late, end), week)
    joined = merged.join(journeys.category_interest(ev, end).toDF("user_id", "category_code", "v", "i"), ["user_id", "category_code"], "full")
    assert joined.where(~F.coalesce((F.col("views") == F.col("v")) & (F.abs(F.col("interest") - F.col("i")) < 1e-6), F.lit(False))).count() == 0
    assert joined.count() > 0
