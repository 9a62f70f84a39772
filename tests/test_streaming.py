"""Streaming jobs on small landed files: restarts lose and repeat nothing, late rows still count."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from cartlens.schema import EVENT_SCHEMA
from cartlens.streaming import jobs, sinks

# Made-up events: (event_seq, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, session)
WAVE_1 = [
    (1, "2025-10-01 08:10:00 UTC", "view", 100, 7, "a.b", "x", 10.0, 1, "s1"),
    (2, "2025-10-01 08:20:00 UTC", "cart", 100, 7, "a.b", "x", 10.0, 1, "s1"),
    (3, "2025-10-01 08:20:00 UTC", "cart", 100, 7, "a.b", "x", 10.0, 1, "s1"),  # logged twice
    (4, "2025-10-01 09:05:00 UTC", "purchase", 101, 7, None, None, 241.990005, 2, "s2"),
    (5, "2025-09-30 20:00:00 UTC", "view", 102, 8, None, "y", 0.0, 3, None),  # local Oct 1 00:00
    (6, "2025-10-31 20:00:00 UTC", "view", 102, 8, None, "y", 5.0, 3, "s3"),  # local Nov 1: dropped
]
WAVE_2 = [
    (7, "2025-10-01 08:30:00 UTC", "purchase", 100, 7, "a.b", "x", 10.004999, 1, "s1"),  # late for hour 12
    (8, "2025-10-03 01:00:00 UTC", "view", 103, 9, "c", "z", 3.5, 2, "s2"),
    (9, "2025-10-01 08:59:59 UTC", "remove_from_cart", 100, 7, "a.b", "x", 10.0, 4, "s4"),
    (10, "2025-09-30 21:00:00 UTC", "purchase", 101, 7, None, None, 1.005, 1, "s1"),  # days late, lowest time
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run_two_waves(spark, start):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    jobs.use_rocksdb_state(spark)
    for wave in (WAVE_1, WAVE_2):
        _land(spark, wave, landing)
        jobs.drain(start(spark, landing, out, ck))
    # A restart with nothing new changes nothing.
    jobs.drain(start(spark, landing, out, ck))
    return out


def test_clean_events_stream_each_row_once(spark):
    out = _run_two_waves(spark, jobs.start_clean_events)
    got = jobs.read_clean_events(spark, out).orderBy("event_seq").collect()
    assert [r["event_seq"] for r in got] == [1, 2, 3, 4, 5, 7, 8, 9, 10]
    first = got[0]
    assert first["event_time"] == dt.datetime(2025, 10, 1, 12, 10)
    assert first["date"] == dt.date(2025, 10, 1) and first["hour"] == 12
    midnight = [r for r in got if r["event_seq"] == 5][0]
    assert midnight["date"] == dt.date(2025, 10, 1) and midnight["hour"] == 0


def test_daily_counts_absorb_late_rows(spark):
    out = _run_two_waves(spark, jobs.start_events_by_day)
    got = {r["date"]: r.asDict() for r in jobs.read_events_by_day(spark, out).collect()}
    oct1 = got[dt.date(2025, 10, 1)]
    assert (oct1["events"], oct1["views"], oct1["purchases"], oct1["carts"]) == (8, 2, 3, 2)
    oct3 = got[dt.date(2025, 10, 3)]
    assert (oct3["events"], oct3["views"], oct3["purchases"], oct3["carts"]) == (1, 1, 0, 0)
    assert set(got) == {dt.date(2025, 10, 1), dt.date(2025, 10, 3)}


def test_hourly_actives_are_exact_distinct_users(spark):
    out = _run_two_waves(spark, jobs.start_hourly_active_users)
    got = {r["window_start"]: r for r in jobs.read_hourly_active_users(spark, out).collect()}
    h12 = got[dt.datetime(2025, 10, 1, 12, 0)]
    # users 1 and 4; events 1, 2, 3, 7, 9; revenue of row 7 rounded to cents
    assert (h12["active_users"], h12["events"], h12["revenue"]) == (2, 5, 10.0)
    h13 = got[dt.datetime(2025, 10, 1, 13, 0)]
    assert (h13["active_users"], h13["events"], h13["revenue"]) == (1, 1, 241.99)
    h01 = got[dt.datetime(2025, 10, 1, 1, 0)]
    assert (h01["active_users"], h01["events"], h01["revenue"]) == (1, 1, 1.01)
    assert len(got) == 5


def test_session_summary_from_arrivals_in_any_order(spark):
    out = _run_two_waves(spark, jobs.start_session_summary)
    got = {r["user_session"]: r for r in jobs.read_session_summary(spark, out).collect()}
    assert set(got) == {"s1", "s2", "s4"}
    s1 = got["s1"]
    assert s1["user_id"] == 1
    assert s1["first_time"] == dt.datetime(2025, 10, 1, 1, 0)
    assert s1["last_time"] == dt.datetime(2025, 10, 1, 12, 30)
    assert (s1["events"], s1["views"], s1["carts"], s1["purchases"], s1["products"]) == (5, 1, 2, 2, 2)
    assert s1["revenue"] == pytest.approx(11.01, abs=1e-9)
    s2 = got["s2"]
    assert (s2["user_id"], s2["events"], s2["products"], s2["revenue"]) == (2, 2, 2, 241.99)


def test_membership_follows_carts_and_purchases(spark):
    out = _run_two_waves(spark, jobs.start_segment_membership)
    got = dict(jobs.read_segment_membership(spark, out).collect())
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_unbought_carts_are_listed_after_a_day_and_corrected(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    jobs.use_rocksdb_state(spark)
    # Made-up events: each wave, and the products listed once it has arrived.
    event = lambda kind, product, time: (0, f"2025-10-{time} UTC", kind, product, 7, None, None, 1.0, 1, None)
    waves = [
        ([event("cart", 1, "01 08:00:00"), event("cart", 2, "01 08:00:00"), event("cart", 1, "01 08:00:00")], []),
        ([event("view", 9, "02 08:00:00")], []),  # exactly a day later: still in time
        ([event("view", 9, "02 08:00:01")], [1, 2]),
        ([event("purchase", 1, "02 08:00:00"), event("purchase", 2, "02 08:00:01")], [2]),  # late, one of them in time
        ([event("cart", 3, "01 07:00:00"), event("remove_from_cart", 2, "01 09:00:00")], [2, 3]),
    ]
    for rows, listed in waves:
        _land(spark, rows, landing)
        jobs.drain(jobs.start_unbought_carts(spark, landing, out, ck))
        assert sorted(r.product_id for r in jobs.read_unbought_carts(spark, out).collect()) == listed


def test_compaction_keeps_the_state_and_spares_reading_old_batches(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir=os.environ.get('TMPDIR', '/tmp'))}/table"
    schema, sink = "key int, n int", sinks.BatchUpsertSink(path)
    # Made-up updates: in batch b, every key that b + 1 divides gets the value b; a null key is a key too.
    expected = {}
    assert sinks.compact_upserts(spark, path, schema, ["key"]) is None
    for batch in range(7):
        rows = [(k or None, batch) for k in range(12) if k % (batch + 1) == 0]
        expected |= dict(rows)
        sink(spark.createDataFrame(rows, schema), batch)
        if batch in (0, 3, 4):
            assert sinks.compact_upserts(spark, path, schema, ["key"]) == (None if batch == 0 else batch - 1)
        assert dict(sinks.current_rows(spark, path, schema, ["key"]).collect()) == expected
    # The newest batch may be written again after it was read, with the same rows in another order.
    sink(spark.createDataFrame(rows[::-1], schema), 6)
    assert dict(sinks.current_rows(spark, path, schema, ["key"]).collect()) == expected
    # A snapshot that was cut off is not in the list of finished ones.
    spark.createDataFrame([(1, -1, 9)], f"{schema}, batch_id bigint").write.parquet(f"{path}/{sinks.SNAPSHOTS}/broken")
    current = sinks.current_rows(spark, path, schema, ["key"])
    assert dict(current.collect()) == expected
    # Whatever a covered batch holds is not read.
    sink(spark.createDataFrame([(99, 99)], schema), 0)
    assert dict(sinks.current_rows(spark, path, schema, ["key"]).collect()) == expected


def test_a_compacted_report_goes_on_with_the_stream(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    jobs.use_rocksdb_state(spark)
    for wave in (WAVE_1[:3], WAVE_1[3:], WAVE_2):
        _land(spark, wave, landing)
        jobs.drain(jobs.start_segment_membership(spark, landing, out, ck))
        jobs.compact_report(spark, out, "segment_membership")
    assert dict(jobs.read_segment_membership(spark, out).collect()) == {1: True, 2: True, 3: False, 4: False}


def test_csv_ingest_takes_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    # Made-up delivered lines, valid and broken.
    files = {
        "a.csv": [
            header,
            "2025-10-01 00:00:00 UTC,view,1,2,x.y,b,1.5,3,s\r",
            "2025-10-01 00:00:00 UTC,view,1,2,x.y,b,1.5,3,s",
            "2025-10-01 00:00:00 UTC,click,1,2,,,1.5,3,s",
        ],
        "b.csv": ['2025-10-02 00:00:00 UTC,cart,4,5,"p,q",,2,6,', "", "2025-10-02 00:00:00 UTC,cart,4,5"],
    }
    os.mkdir(landing)
    for name, lines in files.items():
        with open(f"{landing}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
        jobs.drain(jobs.start_csv_ingest(spark, landing, out, ck))
    jobs.drain(jobs.start_csv_ingest(spark, landing, out, ck))
    valid = sorted((r["file_name"], r["line_no"]) for r in jobs.read_ingested(spark, out).collect())
    assert valid == [("a.csv", 2), ("a.csv", 3), ("b.csv", 1)]
    row = jobs.read_ingested(spark, out).where("file_name = 'b.csv'").first()
    assert row["category_code"] == "p,q" and row["brand"] is None and row["user_session"] is None
    bad = sorted((r["file_name"], r["line_no"], r["reason"]) for r in jobs.read_quarantine(spark, out).collect())
    assert bad == [("a.csv", 4, "event_type"), ("b.csv", 3, "field_count")]
