"""Recommender jobs: per-segment ALS fit, serving, explanations, offline evaluation and tuning.

Each segment trains on the weights that its settings name.  The coded pairs are
checkpointed once per job, since every fit, split and score reads them.
``model_settings`` and ``search_space`` are small parameter tables (one row per
segment or space) and are read on the driver.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import interactions, segments
from cartlens.operators.cleaning import clean_events
from cartlens.plans import ingest
from cartlens.plans.analytics import events
from cartlens.recommend import evaluation, serving, tuning, user_solutions
from cartlens.recommend.als import AlsSettings, factor_table, fit_als
from cartlens.session import checkpoint_root, load_table, scratch_path

EVAL_K = 10
EVAL_DRAWS = 10000
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42


def _coded_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned log and its checkpointed coded pairs of both segments, with every kind of weight."""
    checkpoint_root(spark)
    ev = events(spark, data_dir)
    coded = interactions.encoded_weights(ev).checkpoint(eager=True)
    return ev, coded


def _settings(spark: SparkSession, data_dir: str) -> list:
    # One row per segment: a fixed parameter table.
    return load_table(spark, data_dir, "model_settings").orderBy("segment").collect()


def _maps(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = pairs.select("user_code", "user_id").distinct()
    products = pairs.select("product_code", "product_id").distinct()
    return users, products


def _serve(model: ALSModel, pairs: DataFrame, segment: str, n: int, products: DataFrame | None = None) -> DataFrame:
    """``segment, user_id, rank, product_id, score``: top ``n`` unseen products of every user in ``pairs``.

    ``products`` names the model's products where ``pairs`` do not hold them all.
    """
    recs = serving.recommend_unseen(model, pairs.select("user_code", "product_code"), n)
    user_map, product_map = _maps(pairs)
    return (
        recs.join(user_map, "user_code")
        .join(product_map if products is None else products, "product_code")
        .select(F.lit(segment).alias("segment"), "user_id", "rank", "product_id", "score")
    )


def als_fit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit and save one implicit ALS model per segment, with its product codes; return both sides' factors keyed by id."""
    _, coded = _coded_pairs(spark, data_dir)
    out = out_path or scratch_path(spark, "als_models")
    tables = []
    for row in _settings(spark, data_dir):
        pairs = coded.where(F.col("segment") == row["segment"])
        model = fit_als(pairs, AlsSettings.from_row(row))
        model.write().save(f"{out}/{row['segment']}")
        _maps(pairs)[1].write.parquet(f"{out}/{row['segment']}-products")
        tables.append(factor_table(model, pairs, row["segment"]))
    return _union(tables)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _segment_recommendations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ev, coded = _coded_pairs(spark, data_dir)
    lookup = segments.item_lookup(ev)
    parts = []
    for row in _settings(spark, data_dir):
        pairs = coded.where(F.col("segment") == row["segment"])
        model = fit_als(pairs, AlsSettings.from_row(row))
        parts.append(_serve(model, pairs, row["segment"], int(row["n_recs"])))
    recs = _union(parts).join(lookup, "product_id", "left")
    return recs.select("segment", "user_id", "rank", "product_id", "score", "category_code", "brand"), lookup


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top unseen products per user from each segment's model, with category code and brand."""
    recs, _ = _segment_recommendations(spark, data_dir)
    return recs


def segment_recommendations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Serving job: store the item lookup, fit per segment, write the recommendations table."""
    out = out_path or scratch_path(spark, "segment_recommendations")
    ev, coded = _coded_pairs(spark, data_dir)
    segments.item_lookup(ev).write.mode("errorifexists").parquet(f"{out}/item_lookup")
    lookup = spark.read.parquet(f"{out}/item_lookup")
    parts = []
    for row in _settings(spark, data_dir):
        pairs = coded.where(F.col("segment") == row["segment"])
        model = fit_als(pairs, AlsSettings.from_row(row))
        model.write().save(f"{out}/models/{row['segment']}")
        parts.append(_serve(model, pairs, row["segment"], int(row["n_recs"])))
    recs = _union(parts).join(lookup, "product_id", "left").select(
        "segment", "user_id", "rank", "product_id", "score", "category_code", "brand"
    )
    recs.write.mode("errorifexists").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def _explained(spark: SparkSession, data_dir: str, n_recs: int | None, top: int) -> DataFrame:
    """The ``top`` contributions to the score of each user's first ``n_recs`` recommendations (default: all served)."""
    ev, coded = _coded_pairs(spark, data_dir)
    parts = []
    for row in _settings(spark, data_dir):
        pairs = coded.where(F.col("segment") == row["segment"])
        settings = AlsSettings.from_row(row)
        model = fit_als(pairs, settings)
        history = pairs.select("user_code", "product_code", F.col(settings.weight).alias("weight"))
        # Stored: the solutions and the ranks both read it.
        served = serving.recommend_unseen(model, history, n_recs or int(row["n_recs"])).checkpoint(eager=True)
        explained = user_solutions.explain_scores(
            history, served.select("user_code", "product_code"), model.itemFactors, settings.alpha, settings.reg_param, top
        )
        users, products = _maps(pairs)
        reasons = products.select(F.col("product_code").alias("history_product_code"), F.col("product_id").alias("history_product_id"))
        parts.append(
            explained.drop("rank")
            .join(served.select("user_code", "product_code", "rank"), ["user_code", "product_code"])
            .join(users, "user_code")
            .join(products, "product_code")
            .join(reasons, "history_product_code")
            .withColumn("segment", F.lit(row["segment"]))
        )
    lookup = segments.item_lookup(ev).withColumnRenamed("product_id", "history_product_id")
    return _union(parts).join(lookup, "history_product_id", "left")


def explain_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of each user's history products to their top recommendation's score."""
    return _explained(spark, data_dir, n_recs=1, top=10).select(
        "segment", "user_id", "product_id", "history_product_id", "category_code", "brand", "weight", "contribution", "total_score"
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served recommendation with the past product that speaks most for it ('because you viewed ...')."""
    return _explained(spark, data_dir, n_recs=None, top=1).select(
        "segment",
        "user_id",
        "rank",
        "product_id",
        F.col("history_product_id").alias("reason_product_id"),
        F.col("category_code").alias("reason_category_code"),
        F.col("brand").alias("reason_brand"),
        "contribution",
        "total_score",
    )


def recommend_new_shoppers(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Recommendations for shoppers who first appear in a new CSV delivery, from the models already fitted.

    ``models`` is the folder where ``als_fit`` saved them; without one they are
    fitted and saved first.  A new shopper's vector is solved from the products
    of their history that the model knows; who has none gets no rows.
    """
    if models is None:
        models = scratch_path(spark, "als_models")
        als_fit(spark, data_dir, models)
    delivered = clean_events(ingest.read_event_csv(spark, data_dir).withColumn("event_seq", F.lit(None).cast("bigint")))
    known = load_table(spark, data_dir, "shop_events").select("user_id").distinct()
    weights = interactions.encoded_weights(delivered.join(known, "user_id", "left_anti")).drop("product_code").checkpoint(eager=True)
    parts = []
    for row in _settings(spark, data_dir):
        settings = AlsSettings.from_row(row)
        model = ALSModel.load(f"{models}/{row['segment']}")
        products = spark.read.parquet(f"{models}/{row['segment']}-products")
        history = weights.where(F.col("segment") == row["segment"]).join(products, "product_id").select(
            "user_id", "user_code", "product_id", "product_code", F.col(settings.weight).alias("weight")
        )
        vectors = user_solutions.user_vectors(
            history.select("user_code", "product_code", "weight"), model.itemFactors, settings.alpha, settings.reg_param
        ).checkpoint(eager=True)
        recs = serving.best_unseen(vectors, model.itemFactors, history.select("user_code", "product_code"), int(row["n_recs"]))
        users = history.select("user_code", "user_id").distinct()
        parts.append(recs.join(users, "user_code").join(products, "product_code").withColumn("segment", F.lit(row["segment"])))
    lookup = segments.item_lookup(events(spark, data_dir))
    return _union(parts).join(lookup, "product_id", "left").select(
        "segment", "user_id", "rank", "product_id", "score", "category_code", "brand"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    _, coded = _coded_pairs(spark, data_dir)
    split = evaluation.holdout_split(coded.select("segment", "user_id", "product_id", "view_ratio"), HOLDOUT_FRACTION, SPLIT_SEED)
    return split.select("segment", "user_id", "product_id", "view_ratio", "is_holdout")


def sample_eval_users(spark: SparkSession, data_dir: str) -> DataFrame:
    _, coded = _coded_pairs(spark, data_dir)
    return evaluation.sample_eval_users(coded.select("segment", "user_id", "product_id"), EVAL_DRAWS, SPLIT_SEED)


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    _, coded = _coded_pairs(spark, data_dir)
    return serving.popularity_recommendations(coded.select("segment", "user_id", "product_id"), 10)


def _popularity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, coded = _coded_pairs(spark, data_dir)
    pairs = coded.select("segment", "user_id", "product_id", "view_ratio")
    split = evaluation.holdout_split(pairs, HOLDOUT_FRACTION, SPLIT_SEED).checkpoint(eager=True)
    train = split.where(~F.col("is_holdout"))
    hidden = split.where(F.col("is_holdout"))
    sample = evaluation.sample_eval_users(pairs, EVAL_DRAWS, SPLIT_SEED)
    # Popularity needs no history: a sampled user whose pairs were all hidden still gets the most popular products.
    served = sample.select("segment", "user_id").distinct()
    recs = serving.popularity_recommendations(train, EVAL_K, users=served)
    return evaluation.ranking_metrics(recs, hidden, sample, EVAL_K)


def hit_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 10 of the popularity baseline trained on non-hidden pairs."""
    return _popularity_metrics(spark, data_dir).select("segment", "k", "draws", "hit_at_k")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 10 (over returned items) of the popularity baseline trained on non-hidden pairs."""
    return _popularity_metrics(spark, data_dir).select("segment", "k", "draws", "precision_at_k")


class _SegmentEvaluation:
    """A segment's stored split and sample, and scoring of ALS settings against them.

    ``known`` and ``hidden`` are the sampled users' pairs to learn from and held out.
    """

    def __init__(self, coded: DataFrame, segment: str):
        pairs = coded.where(F.col("segment") == segment)
        split = evaluation.holdout_split(pairs, HOLDOUT_FRACTION, SPLIT_SEED).checkpoint(eager=True)
        self.segment = segment
        self.pairs = pairs
        self.split = split
        self.train = split.where(~F.col("is_holdout"))
        self.sample = evaluation.sample_eval_users(
            pairs.select("segment", "user_id", "product_id"), EVAL_DRAWS, SPLIT_SEED
        ).checkpoint(eager=True)
        self.products = _maps(pairs)[1].checkpoint(eager=True)
        # At most EVAL_DRAWS users. Every fit is scored on their pairs, so these are picked out once.
        drawn = F.broadcast(self.sample.select("user_id").distinct())
        sampled = split.join(drawn, "user_id").checkpoint(eager=True)
        self.known = sampled.where(~F.col("is_holdout"))
        self.hidden = sampled.where(F.col("is_holdout"))

    def fit(self, settings: AlsSettings) -> ALSModel:
        return fit_als(self.train, settings)

    def metrics(self, model: ALSModel) -> DataFrame:
        recs = _serve(model, self.known, self.segment, EVAL_K, self.products)
        return evaluation.ranking_metrics(recs, self.hidden, self.sample, EVAL_K)

    def hit(self, settings: AlsSettings) -> float:
        row = self.metrics(self.fit(settings)).first()
        return float(row["hit_at_k"]) if row is not None else 0.0


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit on training pairs, sample, recommend and score hit and precision at 10 per segment."""
    _, coded = _coded_pairs(spark, data_dir)
    parts = []
    for row in _settings(spark, data_dir):
        ctx = _SegmentEvaluation(coded, row["segment"])
        model = ctx.fit(AlsSettings.from_row(row))
        scores = ctx.metrics(model)
        sampled = ctx.sample.select("user_id").distinct()
        user_map, _ = _maps(ctx.pairs)
        with_factors = model.userFactors.select(F.col("id").alias("user_code")).join(user_map, "user_code")
        missing = sampled.join(with_factors, "user_id", "left_anti").agg(F.count("*").alias("users_without_factors"))
        sizes = ctx.split.agg(F.count("*").alias("pairs"), F.count_if("is_holdout").alias("hidden_pairs"))
        parts.append(
            scores.crossJoin(sizes).crossJoin(missing).select(
                "segment", "pairs", "hidden_pairs", "draws", "users_without_factors", "hit_at_k", "precision_at_k"
            )
        )
    return _union(parts)


def compare_training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit and precision at 10 of models trained on view counts and on view ratios, on one split and one sample."""
    _, coded = _coded_pairs(spark, data_dir)
    parts = []
    for row in _settings(spark, data_dir):
        ctx = _SegmentEvaluation(coded, row["segment"])
        sizes = ctx.split.groupBy("segment").agg(F.count("*").alias("pairs"), F.count_if("is_holdout").alias("hidden_pairs"))
        for kind in interactions.WEIGHT_KINDS:
            scores = ctx.metrics(ctx.fit(replace(AlsSettings.from_row(row), weight=kind)))
            parts.append(sizes.join(scores, "segment").withColumn("weight_kind", F.lit(kind)))
    return _union(parts).select("segment", "weight_kind", "pairs", "hidden_pairs", "draws", "hit_at_k", "precision_at_k")


def evaluate_popularity_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit and precision at 10 of the popularity baseline and the fitted model, on one split and one sample."""
    _, coded = _coded_pairs(spark, data_dir)
    parts = []
    for row in _settings(spark, data_dir):
        ctx = _SegmentEvaluation(coded, row["segment"])
        served = ctx.sample.select("segment", "user_id").distinct()
        popular = serving.popularity_recommendations(ctx.train.select("segment", "user_id", "product_id"), EVAL_K, users=served)
        sizes = ctx.split.groupBy("segment").agg(F.count("*").alias("pairs"), F.count_if("is_holdout").alias("hidden_pairs"))
        baseline = evaluation.ranking_metrics(popular, ctx.hidden, ctx.sample, EVAL_K)
        fitted = ctx.metrics(ctx.fit(AlsSettings.from_row(row)))
        scores = [
            table.select("segment", *extra, *[F.col(m).alias(f"{name}_{m}") for m in ("hit_at_k", "precision_at_k")])
            for name, table, extra in (("popularity", baseline, ["draws"]), ("model", fitted, []))
        ]
        parts.append(sizes.join(scores[0], "segment").join(scores[1], "segment"))
    return _union(parts)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalogue, and of each category, that the served recommendations of a segment reach."""
    served = segment_recommendations(spark, data_dir).select("segment", "product_id").distinct().withColumn("served", F.lit(1))
    # One row per segment.
    names = F.broadcast(load_table(spark, data_dir, "model_settings").select("segment"))
    catalogue = segments.item_lookup(events(spark, data_dir)).select("product_id", "category_code").crossJoin(names)
    marked = catalogue.join(served, ["segment", "product_id"], "left")
    scopes = F.array(
        F.struct(F.lit("catalogue").alias("scope"), F.lit(None).cast("string").alias("category_code")),
        F.struct(F.lit("category").alias("scope"), F.col("category_code")),
    )
    counts = marked.select("segment", F.explode(scopes).alias("s"), "served").groupBy("segment", "s.scope", "s.category_code").agg(
        F.count("*").alias("catalogue_products"), F.count("served").alias("recommended_products")
    )
    return counts.withColumn("coverage_pct", F.col("recommended_products") * 100.0 / F.col("catalogue_products"))


def _tune(spark: SparkSession, data_dir: str, space_for: dict[str, str], random_iters: int | None) -> DataFrame:
    _, coded = _coded_pairs(spark, data_dir)
    # Four rows of candidate lists: a fixed parameter table.
    spaces = {r["space_name"]: r for r in load_table(spark, data_dir, "search_space").collect()}
    boards = []
    for row in _settings(spark, data_dir):
        seg = row["segment"]
        space = spaces[space_for[seg]]
        if random_iters is None:
            trials = tuning.grid_trials(space["factors"], space["alpha"], space["iterations"])
        else:
            trials = tuning.random_trials(space["factors"], space["alpha"], space["iterations"], random_iters, int(row["random_state"]))
        ctx = _SegmentEvaluation(coded, seg)
        results = tuning.run_trials(trials, ctx.hit, float(row["reg_param"]), int(row["random_state"]))
        boards.append(tuning.leaderboard(spark, seg, results))
    return _union(boards)


def tune_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded random trials per segment over the wide space; the five best by hit at 10."""
    return _tune(spark, data_dir, {"not_converted": "random_wide", "converted": "random_wide"}, 10)


def tune_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search per segment over its hand-picked grid; the five best by hit at 10."""
    return _tune(spark, data_dir, {"not_converted": "grid_browsers", "converted": "grid_buyers"}, None)


def tune_smoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over the small 'smoke' space for both segments: a quick end-to-end tuning check."""
    return _tune(spark, data_dir, {"not_converted": "smoke", "converted": "smoke"}, None)
