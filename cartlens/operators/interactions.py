"""User-item interaction features for the recommender.

Everything starts from one pair table: events aggregated to one row per
(user, product) with their view, cart, purchase and non-view counts (map-side
partial aggregation, so a crawler's millions of views shrink before the
shuffle).  One per-user aggregate over the pairs gives each user's segment and
weight total; it is joined back once, instead of an unbounded per-user window,
which lets adaptive execution split a crawler's pairs across tasks.  Both
segments and both weight kinds come out of that single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.ranking import global_row_number, top_n_per_group
from cartlens.session import checkpoint_root

NOT_CONVERTED = "not_converted"
CONVERTED = "converted"
RECOMMENDER_SEGMENTS = (NOT_CONVERTED, CONVERTED)
WEIGHT_KINDS = ("view_count", "view_ratio")


def pair_counts(ev: DataFrame) -> DataFrame:
    """One row per (user, product): ``view_count``, ``cart``, ``purchase`` and ``_non_view`` event counts."""
    etype = F.col("event_type")
    return ev.groupBy("user_id", "product_id").agg(
        F.count_if(etype == "view").alias("view_count"),
        F.count_if(etype == "cart").alias("cart"),
        F.count_if(etype == "purchase").alias("purchase"),
        F.count_if(~etype.eqNullSafe("view")).alias("_non_view"),
    )


def _adjusted_views(unseen_views: int) -> Column:
    """Views of a converted user's pair, a product carted, bought or removed unseen counting ``unseen_views``."""
    return F.when(F.col("view_count") == 0, F.lit(unseen_views)).otherwise(F.col("view_count")).cast("bigint")


def segmented_pairs(ev: DataFrame, unseen_views: int = 2) -> DataFrame:
    """Pairs of both recommender segments with their counts and weights.

    ``segment, user_id, product_id, view_count, cart, purchase, weight_count,
    total_view, view_ratio``.  A user is *not converted* when every event is a
    view, *converted* with any cart or purchase, and in neither segment
    otherwise.  ``weight_count`` is the view count (adjusted for converted
    users) and ``view_ratio`` its percentage of the user's total.
    """
    pairs = pair_counts(ev).withColumn("_adjusted", _adjusted_views(unseen_views))
    users = pairs.groupBy("user_id").agg(
        F.sum("_non_view").alias("_nv"),
        F.sum(F.col("cart") + F.col("purchase")).alias("_conv"),
        F.sum("view_count").alias("_views"),
        F.sum("_adjusted").alias("_adj"),
    )
    segment = F.when(F.col("_nv") == 0, F.lit(NOT_CONVERTED)).when(F.col("_conv") > 0, F.lit(CONVERTED))
    users = users.select(
        "user_id",
        segment.alias("segment"),
        F.when(F.col("_nv") == 0, F.col("_views")).otherwise(F.col("_adj")).alias("total_view"),
    ).where(F.col("segment").isNotNull())
    joined = pairs.join(users, "user_id")
    count = F.when(F.col("segment") == CONVERTED, F.col("_adjusted")).otherwise(F.col("view_count"))
    return joined.select(
        "segment",
        "user_id",
        "product_id",
        "view_count",
        "cart",
        "purchase",
        count.alias("weight_count"),
        F.col("total_view").cast("bigint").alias("total_view"),
        (count / F.col("total_view") * F.lit(100.0)).alias("view_ratio"),
    )


def view_counts_no_conversion(ev: DataFrame) -> DataFrame:
    """Views per (user, product) for users whose every event is a view."""
    return segmented_pairs(ev).where(F.col("segment") == NOT_CONVERTED).select("user_id", "product_id", "view_count")


def event_type_pivot(ev: DataFrame) -> DataFrame:
    """Per converted user and product: integer view, cart and purchase counts (0 when absent)."""
    return segmented_pairs(ev).where(F.col("segment") == CONVERTED).select(
        "user_id", "product_id", "view_count", "cart", "purchase"
    )


def view_counts_conversion(ev: DataFrame, unseen_views: int = 2) -> DataFrame:
    """Converted users' view counts per product, a product carted or bought unseen counting ``unseen_views``."""
    return segmented_pairs(ev, unseen_views).where(F.col("segment") == CONVERTED).select(
        "user_id", "product_id", F.col("weight_count").alias("view_count")
    )


def view_ratio_no_conversion(ev: DataFrame) -> DataFrame:
    """View-only users' per-product share of their own views, in percent."""
    return segmented_pairs(ev).where(F.col("segment") == NOT_CONVERTED).select(
        "user_id", "product_id", "view_count", "total_view", "view_ratio"
    )


def view_ratio_conversion(ev: DataFrame, unseen_views: int = 2) -> DataFrame:
    """Converted users' per-product share of their adjusted views, in percent."""
    return segmented_pairs(ev, unseen_views).where(F.col("segment") == CONVERTED).select(
        "user_id", "product_id", "view_ratio"
    )


def _weight(kind: str) -> Column:
    if kind not in WEIGHT_KINDS:
        raise ValueError(f"weight must be one of {WEIGHT_KINDS}, got {kind!r}")
    return F.col("view_ratio") if kind == "view_ratio" else F.col("weight_count").cast("double")


def segment_weights(ev: DataFrame, weight: str = "view_ratio") -> DataFrame:
    """``segment, user_id, product_id, weight`` for both recommender segments."""
    return segmented_pairs(ev).select("user_id", "product_id", _weight(weight).alias("weight"), "segment")


def dense_codes(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and product code tables: 0-based ranks of distinct ids within each segment, ascending by id.

    Users and products are numbered together in one distributed row number
    over ``(segment, kind, id)``, then shifted by the first number of their
    (segment, kind) group.  The broadcast side is the table of group starts:
    at most two rows per segment.
    """
    seg_ix = F.when(F.col("segment") == NOT_CONVERTED, F.lit(0)).otherwise(F.lit(1))
    both = F.array(*[F.struct(F.lit(kind).alias("_kind"), F.col(c).alias("_id")) for kind, c in enumerate(("user_id", "product_id"))])
    ids = pairs.select("segment", F.inline(both)).distinct().withColumn("_group", seg_ix * 2 + F.col("_kind"))
    key = F.col("_group").cast("double") * F.lit(2.0**61) + F.col("_id").cast("double")
    numbered = global_row_number(ids, [F.col("_group"), F.col("_id")], key, name="_g")
    starts = numbered.groupBy("_group").agg(F.min("_g").alias("_s"))
    coded = numbered.join(F.broadcast(starts), "_group").select(
        "segment", "_kind", "_id", (F.col("_g") - F.col("_s")).cast("int").alias("_code")
    )
    users = coded.where(F.col("_kind") == 0).select("segment", F.col("_id").alias("user_id"), F.col("_code").alias("user_code"))
    products = coded.where(F.col("_kind") == 1).select(
        "segment", F.col("_id").alias("product_id"), F.col("_code").alias("product_code")
    )
    return users, products


def encode_ids(pairs: DataFrame) -> DataFrame:
    """Attach dense ``user_code`` and ``product_code`` to ``segment, user_id, product_id, ...`` pairs.

    The pairs are checkpointed first: the numbering and the join both read
    them, and recomputing them would mean aggregating the log again.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    users, products = dense_codes(pairs)
    return pairs.join(users, ["segment", "user_id"]).join(products, ["segment", "product_id"])


def encoded_weights(ev: DataFrame) -> DataFrame:
    """Pairs of both segments with dense codes and one column for each kind of weight."""
    pairs = segmented_pairs(ev).select("segment", "user_id", "product_id", *[_weight(kind).alias(kind) for kind in WEIGHT_KINDS])
    return encode_ids(pairs)


def encoded_view_ratios(ev: DataFrame) -> DataFrame:
    """View-ratio pairs of both segments with dense codes."""
    return encoded_weights(ev).select("segment", "user_id", "product_id", "view_ratio", "user_code", "product_code")


def translate_ids(pairs: DataFrame) -> DataFrame:
    """Id-to-code mapping rows per segment and kind ('user' or 'product') of ``pairs``, usable both ways by joining."""
    users, products = dense_codes(pairs)
    mapping = lambda codes, kind: codes.select("segment", F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_code").alias("code"))
    return mapping(users, "user").unionByName(mapping(products, "product"))


def interaction_matrix(ev: DataFrame, kinds=WEIGHT_KINDS) -> DataFrame:
    """Coded sparse matrix triples per segment and weight kind, with the segment's shape on every row.

    The segmented pairs are checkpointed once; both weight kinds come from one
    pass over them (an explode of one struct per kind), and the codes from one
    numbering.
    """
    checkpoint_root(ev.sparkSession)
    seg = segmented_pairs(ev).checkpoint(eager=True)
    entries = F.array(*[F.struct(F.lit(k).alias("weight_kind"), _weight(k).alias("weight")) for k in kinds])
    out = seg.select("segment", "user_id", "product_id", F.explode(entries).alias("_e")).select(
        "segment", "user_id", "product_id", "_e.weight_kind", "_e.weight"
    )
    users, products = dense_codes(seg)
    # One row per segment: the matrix shape, from the code tables.
    shape = users.groupBy("segment").agg(F.count("*").alias("n_users")).join(
        products.groupBy("segment").agg(F.count("*").alias("n_products")), "segment"
    )
    return (
        out.join(users, ["segment", "user_id"])
        .join(products, ["segment", "product_id"])
        .join(F.broadcast(shape), "segment")
        .select("segment", "weight_kind", "user_code", "product_code", "weight", "n_users", "n_products")
    )


def user_top_items(weights: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` highest-weight products per segment, with category code and brand.

    ``weights`` has ``segment, user_id, product_id, view_ratio``; ``lookup`` is
    the product dimension.
    """
    top = top_n_per_group(weights, ["segment", "user_id"], [F.desc("view_ratio"), F.asc("product_id")], n)
    return top.join(lookup, "product_id", "left").select(
        "segment", "user_id", F.col("rank").cast("int"), "product_id", "view_ratio", "category_code", "brand"
    )
