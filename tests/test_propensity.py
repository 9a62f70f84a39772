"""Conversion scores: who is listed, how well they are ranked, and what the scores may depend on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cartlens.operators import propensity
from cartlens.plans import analytics as A
from cartlens.plans import journeys as J
from tests.oracle import assert_same_rows

AT = dt.date(2025, 10, 25)


def ranked_right(rows) -> float:
    """Share of pairs of a converted and an unconverted shopper in which the converted one scores higher; ties count half."""
    yes, no = ([r.score for r in rows if r.converted is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_everyone_who_only_browsed_is_listed(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = J.predict_conversion(spark, data_dir)
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert_same_rows(found.drop("score"), J.BROWSERS_SQL, data_dir)


def test_converting_shoppers_score_higher(spark, data_root):
    rows = J.predict_conversion(spark, os.path.join(data_root, "sf0.1")).collect()
    assert sum(r.converted for r in rows) >= 100
    assert ranked_right(rows) >= 0.65


def test_later_events_change_no_score(spark, data_root):
    ev = A.events(spark, os.path.join(data_root, "sf0.01"))
    scores = lambda log: {r.user_id: r.score for r in propensity.predict_conversion(log, AT).collect()}
    whole = scores(ev)
    assert whole == scores(ev.where(ev.date < AT).repartition(5))
    assert len(set(whole.values())) > 10


def test_a_log_without_conversions_or_rows_is_scored(spark, data_root):
    ev = A.events(spark, os.path.join(data_root, "odd"))
    rows = propensity.predict_conversion(ev.where("event_type = 'view'"), AT).collect()
    assert rows and not any(r.converted for r in rows)
    assert propensity.predict_conversion(ev.limit(0), AT).collect() == []
