"""Comparing and loading deliveries against plain counters of events."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartlens.operators.cleaning import clean_events
from cartlens.plans import deliveries
from cartlens.schema import CSV_FIELDS, EVENT_SCHEMA
from cartlens.session import load_table
from cartlens.sources.reconcile import rows_to_add

PRICE = CSV_FIELDS.index("price")


def fields(df):
    return [tuple(r) for r in df.select(*CSV_FIELDS).collect()]


def in_cents(row):
    price = Decimal(row[PRICE]).quantize(Decimal("1e-8"), ROUND_HALF_UP).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (*row[:PRICE], price, *row[PRICE + 1 :])


def test_a_stored_event_without_a_user_is_not_added_again(spark):
    # Made-up events; the second differs only in which of two fields is missing.
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA if f.name in CSV_FIELDS)
    row = {"event_time": "2025-10-07 12:00:00 UTC", "event_type": "view", "product_id": 1, "category_id": 2, "category_code": "a", "brand": None, "price": 1.004, "user_id": None, "user_session": "s"}
    other = row | {"category_code": None, "brand": "a"}
    table = lambda *rows: spark.createDataFrame([tuple(r[f.name] for f in EVENT_SCHEMA if f.name in CSV_FIELDS) for r in rows], columns)
    added = rows_to_add(table(row, other, other), table(row | {"price": 1.0}))
    assert [r.brand for r in added.collect()] == ["a", "a"]
