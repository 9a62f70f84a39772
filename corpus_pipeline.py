"""From raw documents to training tokens: quality, exact copies, near-copies, source mix, encoding.

``run(spark, data_dir)`` applies all stages to the ``documents`` table. Each
stage takes the rows that the one before left, and its result is written below
``spark.checkpoint.dir`` and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.byte_bpe import ByteBpe
from cartlens.llm.exact_dedup import drop_exact_copies
from cartlens.llm.mixing import take_mix
from cartlens.llm.quality import keep_good_texts
from cartlens.llm.simhash import drop_near_copies
from cartlens.llm.tables import store
from cartlens.session import load_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    trusted = queries.trusted_documents(load_table(spark, data_dir, "labels"))
    return keep_good_texts(docs, trusted, queries.GOOD_SCORE, ~queries.in_held_out_fold(F.col("doc_id")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return drop_near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    bpe = ByteBpe(spark, queries.vocabulary_path())
    return docs.select("doc_id", "source", "lang", bpe.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the whole ``documents`` table after all stages."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
