"""Quality classifier learnt from trusted positives and unlabelled text.

The model minimises the non-negative unbiased risk of positive-unlabelled
learning (Kiryo et al., NeurIPS 2017). The share of good texts among the
unlabelled, which that risk needs, is estimated from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import store

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# At most so many texts of each kind are fitted on: those with the smallest hash of their id.
FIT_ROWS = 20_000
STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
SCORE_BINS = 200
# The class prior is read off where at least this share of the positives lies above the score.
LEAST_POSITIVES = 0.1


def _class_table() -> np.ndarray:
    """For each byte its class: 0 lower case and letters beyond ASCII, 1 upper case, 2 digits, 3 blanks, 4 line ends, 5 controls, then punctuation."""
    table = np.zeros(256, np.int64)
    table[:32] = 5
    table[[32, 9]], table[[10, 13]] = 3, 4
    table[48:58], table[65:91] = 2, 1
    for n, byte in enumerate(PUNCTUATION):
        table[byte] = 6 + n
    return table


BYTE_CLASS = _class_table()
N_CLASSES = 6 + len(PUNCTUATION)


def text_features(text: bytes) -> np.ndarray:
    """Shape of one whole text: square roots of byte-class shares, and how words and lines repeat."""
    shares = np.bincount(BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=N_CLASSES) / max(len(text), 1)
    words, lines = text.split(), text.split(b"\n")
    n = len(words)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / max(n, 1)
    return np.r_[
        np.sqrt(shares),
        np.log1p(n) / 10,
        len(set(words)) / max(n, 1) ** 0.8,
        np.sqrt(repeated),
        1 - len(set(lines)) / len(lines),
        min(len(text) / max(n, 1), 50) / 10,
        float(n == 0),
    ]


def features(text: Column) -> Column:
    """``text_features`` as array<float>; null counts as the empty text."""

    @F.pandas_udf("array<float>")
    def shape(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(bytes(t)).astype(np.float32) for t in texts], dtype=object)

    return shape(F.coalesce(text, F.lit("")).cast("binary"))


@dataclass
class QualityModel:
    """A linear model over standardised text features, and the class prior it was fitted with."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid((rows - self.mean) / self.scale @ self.weights + self.bias)

    def score(self, features: Column) -> Column:
        """Probability, 0 to 1, that a text with these features is good."""

        @F.pandas_udf("double")
        def scores(rows: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.stack(rows.to_list())) if len(rows) else [], dtype="float64")

        return scores(features)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit_non_negative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Gradient descent (Adam) on the non-negative unbiased risk with logistic loss.

    The risk is prior * E+[loss as good] + max(0, Eu[loss as bad] - prior * E+[loss as bad]).
    Where the second term falls below zero, the step undoes its overfit instead.
    """
    rows = np.concatenate([positive, unlabelled])
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    theta = np.zeros(p.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        zp, zu = p @ theta, u @ theta
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative_part = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        positive_part = -prior * (p.T @ _sigmoid(-zp)) / len(p)
        gradient = positive_part + negative_part if negative_risk >= 0 else -negative_part
        gradient = gradient + WEIGHT_DECAY * np.r_[theta[:-1], 0]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, theta[:-1], float(theta[-1]), prior)


def _sample(rows: DataFrame, id_col: str) -> np.ndarray:
    picked = rows.select(id_col, "features").orderBy(F.xxhash64(id_col), id_col).limit(FIT_ROWS).collect()
    return np.array([row["features"] for row in picked], dtype=np.float64)


def estimate_prior(rows: DataFrame, model: QualityModel) -> float:
    """Share of good texts among the unlabelled, over all ``rows (features, positive)``.

    Above a high enough score all texts are good, so there the unlabelled are
    as many times rarer than the positives as their share of good texts. That
    ratio is smallest at the purest score (Garg et al., NeurIPS 2021).
    """
    bin_of = F.least(F.floor(model.score(F.col("features")) * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
    counts = rows.groupBy(bin_of.alias("bin"), "positive").count().collect()  # two rows a bin
    tails = np.zeros((2, SCORE_BINS))
    for row in counts:
        tails[int(row["positive"]), row["bin"]] = row["count"]
    unlabelled, positive = tails[:, ::-1].cumsum(axis=1)
    n_u, n_p = max(unlabelled[-1], 1), max(positive[-1], 1)
    slack = np.sqrt(np.log(SCORE_BINS) / (2 * n_u)) + np.sqrt(np.log(SCORE_BINS) / (2 * n_p))
    enough = positive >= LEAST_POSITIVES * n_p
    share = positive / n_p
    best = np.argmin(np.where(enough, unlabelled / n_u / np.maximum(share, 1e-9) + slack / np.maximum(share, 1e-9), np.inf))
    return float(np.clip(unlabelled[best] / n_u / max(share[best], 1e-9), 0.01, 0.99))


def fit_quality_model(rows: DataFrame, id_col: str = "doc_id") -> QualityModel | None:
    """Fit on ``rows (id, features, positive)``: ``positive`` is true for trusted good texts, false for unlabelled ones.

    The weights come from at most FIT_ROWS texts of each kind, the class prior
    from all rows. None where there are no positives or no unlabelled texts.
    """
    positive, unlabelled = _sample(rows.where("positive"), id_col), _sample(rows.where("NOT positive"), id_col)
    if not len(positive) or not len(unlabelled):
        return None
    first = fit_non_negative_risk(positive, unlabelled, 0.5)
    return fit_non_negative_risk(positive, unlabelled, estimate_prior(rows, first))


def learn_quality(
    docs: DataFrame, trusted: DataFrame, fit_on: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, QualityModel | None]:
    """The stored features ``(_id, features)`` of all ``docs``, and a model fitted on those that ``fit_on`` selects.

    ``trusted`` holds the ids of good texts; all other texts count as unlabelled.
    """
    shaped = store(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.lit(True) if fit_on is None else fit_on).alias("_fit"),
            features(F.col(text_col)).alias("features"),
        ),
        "text-features",
    )
    good = trusted.select(F.col(id_col).alias("_good")).distinct()
    rows = store(
        shaped.where("_fit")
        .join(good, F.col("_id") == F.col("_good"), "left")
        .select(F.col("_id").alias(id_col), "features", F.col("_good").isNotNull().alias("positive")),
        "quality-fit-rows",
    )
    return shaped.select("_id", "features"), fit_quality_model(rows, id_col)


def score_quality(
    docs: DataFrame, trusted: DataFrame, fit_on: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability that its whole text is good.

    Arguments as for ``learn_quality``. Only the text is scored. Null and empty
    texts get a score like any other. Without positives or unlabelled texts to
    learn from, every score is 0.5.
    """
    shaped, model = learn_quality(docs, trusted, fit_on, id_col, text_col)
    score = F.lit(0.5) if model is None else model.score(F.col("features"))
    return shaped.select(F.col("_id").alias(id_col), score.alias("score"))


def keep_good_texts(
    docs: DataFrame,
    trusted: DataFrame,
    least_score: float,
    fit_on: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``; all of them where nothing can be learnt."""
    _, model = learn_quality(docs, trusted, fit_on, id_col, text_col)
    return docs if model is None else docs.where(model.score(features(F.col(text_col))) >= least_score)
