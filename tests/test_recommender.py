"""Recommender pieces against brute-force versions in plain Python and NumPy."""

from __future__ import annotations

import hashlib
import math
import os
import re
import time

import numpy as np
import pandas as pd
import pytest

from cartlens.plans import recommender


@pytest.fixture(scope="module")
def coded(spark, data_root):
    _, pairs = recommender._coded_pairs(spark, os.path.join(data_root, "sf0.001"))
    return pairs


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _popularity_brute(src: pd.DataFrame, n: int) -> set[tuple]:
    out = set()
    for seg, part in src.groupby("segment"):
        pop = part.groupby("product_id").user_id.nunique().reset_index(name="pop")
        order = pop.sort_values(["pop", "product_id"], ascending=[False, True]).product_id.tolist()
        for user, hist in part.groupby("user_id"):
            seen = set(hist.product_id)
            top = [p for p in order if p not in seen][:n]
            out |= {(seg, user, r + 1, p) for r, p in enumerate(top)}
    return out


class _Factors:
    """A stand-in for a fitted model with given factors."""

    def __init__(self, spark, users: dict, products: dict):
        self.userFactors, self.itemFactors = (spark.createDataFrame(list(f.items()), "id int, features array<float>") for f in (users, products))


def test_reports_compare_baseline_and_model_and_cover_the_catalogue(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for row in recommender.evaluate_popularity_vs_model(spark, folder).collect():
        for name in ("popularity", "model"):
            assert 0 <= row[f"{name}_precision_at_k"] <= row[f"{name}_hit_at_k"] <= 1
        assert row["hidden_pairs"] == math.ceil(0.2 * row["pairs"])
    cover = recommender.recommendation_coverage(spark, folder).toPandas()
    for _, part in cover.groupby("segment"):
        whole, categories = part[part.scope == "catalogue"], part[part.scope == "category"]
        for column in ("catalogue_products", "recommended_products"):
            assert whole[column].tolist() == [categories[column].sum()]
        assert (part.recommended_products <= part.catalogue_products).all()


def test_every_recommendation_gets_a_reason_from_the_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    served = recommender.recommend_products(spark, folder).toPandas().set_index(["segment", "user_id", "rank"]).sort_index()
    reasons = recommender.recommendation_reasons(spark, folder).toPandas().set_index(["segment", "user_id", "rank"]).sort_index()
    assert served.index.equals(reasons.index)
    assert (served.product_id == reasons.product_id).all()
    assert np.allclose(served.score, reasons.total_score, atol=1e-4)
    seen = set(recommender._coded_pairs(spark, folder)[1].select("user_id", "product_id").toPandas().itertuples(index=False, name=None))
    users = reasons.index.get_level_values("user_id")
    assert set(zip(users, reasons.reason_product_id)) <= seen
    assert not set(zip(users, reasons.product_id)) & seen


def test_new_shoppers_get_the_best_products_outside_their_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = recommender.recommend_new_shoppers(spark, folder).toPandas().sort_values(["segment", "user_id", "rank"])
    delivered = {(r["user_id"], r["product_id"]) for r in recommender.ingest.read_event_csv(spark, folder).collect()}
    known = {r["user_id"] for r in recommender.load_table(spark, folder, "shop_events").select("user_id").distinct().collect()}
    assert len(got) and not set(got.user_id) & known
    assert set(got.user_id) <= {user for user, _ in delivered}
    assert not set(zip(got.user_id, got.product_id)) & delivered
    for _, part in got.groupby(["segment", "user_id"]):
        assert part["rank"].tolist() == list(range(1, 11))
        assert part.score.is_monotonic_decreasing


def test_training_weights_are_compared_on_one_split(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = recommender.compare_training_weights(spark, folder).toPandas()
    fitted = recommender.evaluate_model(spark, folder).toPandas().set_index("segment")
    assert len(got) == 4
    for segment, part in got.groupby("segment"):
        assert len(part[["pairs", "hidden_pairs", "draws"]].drop_duplicates()) == 1
        ratio = part[part.weight_kind == "view_ratio"].iloc[0]
        assert ratio.hit_at_k == pytest.approx(fitted.hit_at_k[segment])
        assert ratio.precision_at_k == pytest.approx(fitted.precision_at_k[segment])
