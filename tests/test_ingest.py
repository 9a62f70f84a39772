"""Ingest jobs: CSV line parsing against a plain-Python parser, narrowing and slicing against SQL."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest
from cartlens.sources import  split
from tests.oracle import duck
TYPES = {"view", "cart", "purchase", "remove_from_cart"}


def _int(text: str):
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def _price(text: str):
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _time_ok(text: str) -> bool:
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", text):
        return False
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def test_slice_edges_are_first_and_last_rows(spark):
    rows = spark.createDataFrame([(n, f"row {n}") for n in range(9)], "event_seq bigint, note string")
    edges = split.slice_edges(split.assign_slices(rows, 4)).select("slice", "note").collect()
    assert sorted(map(tuple, edges)) == [(1, "row 0"), (1, "row 1"), (2, "row 2"), (2, "row 3"), (3, "row 4"), (3, "row 5"), (4, "row 6"), (4, "row 8")]
