"""The text-preparation queries: each runs one operator over a whole table of ``data_dir``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.ranking import top_n_per_group
from cartlens.llm import merkle, syncmers
from cartlens.llm.byte_bpe import ByteBpe
from cartlens.llm.chat_format import rotate_perspectives
from cartlens.llm.exact_dedup import find_exact_copies
from cartlens.llm.language_id import fit_text_model, identify_languages
from cartlens.llm.line_dedup import drop_shared_lines
from cartlens.llm.mixing import mix_sources
from cartlens.llm.phrases import count_phrases, score_phrases
from cartlens.llm.quality import score_quality
from cartlens.llm.simhash import find_near_copies
from cartlens.llm.url_filter import judge_urls
from cartlens.llm.warc import assemble_captures, page_captures, read_archives, write_archives
from cartlens.session import load_table, scratch_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# A text is kept as good from this score on.
GOOD_SCORE = 0.3
# Collocations listed of each language.
TOP_PHRASES = 2000
SHINGLE_WORDS = 3
MAX_BITS = 2
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MAX_REPEATS = 2
# Host, path and verdict of each rule.
URL_RULES = """VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)"""


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def in_held_out_fold(doc_id: Column) -> Column:
    """One document in five, by its id, is kept out of fitting to measure quality scores on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled good, outside the held-out fold."""
    return labels.where((F.col("quality") == 1) & ~in_held_out_fold(F.col("doc_id"))).select("doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host; texts are learnt from all documents."""
    model = fit_text_model(load_table(spark, data_dir, "documents"))
    return identify_languages(load_table(spark, data_dir, "pages"), model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    documents = load_table(spark, data_dir, "documents")
    trusted = trusted_documents(load_table(spark, data_dir, "labels"))
    scored = score_quality(documents, trusted, ~in_held_out_fold(F.col("doc_id")))
    return scored.select(
        "doc_id",
        in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    bpe = ByteBpe(spark, vocabulary_path())
    encoded = load_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and path of every page, the rule that decides about it, and whether it is allowed."""
    return judge_urls(load_table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants, with the spans to learn."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives below the checkpoint folder, and report each capture as read back."""
    path = scratch_path(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages"), path)
    return page_captures(assemble_captures(read_archives(spark, path)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and anchors of every document and of an edited copy, and how alike they and the next document are."""
    compared = syncmers.compare_with_next(load_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        syncmers.as_text(F.col("own")).alias("fingerprint"),
        syncmers.as_text(F.col("of_edited")).alias("edited_fingerprint"),
        "anchors",
        "edited_anchors",
        "near_edited",
        "near_next",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and the target of its source."""
    mixed = mix_sources(load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, and a digest of the text."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return find_exact_copies(load_table(spark, data_dir, "documents"), extra={"text_sha256": digest})


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near-copies it belongs to."""
    found = find_near_copies(load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, and a drill in which every third one is found in lower case.

    ``folded_root`` is the root that the row as found leads to, and
    ``verified`` tells whether it is that of the manifest.
    """
    documents = load_table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle.row_digest(*map(F.col, columns[:-1]), lowered))
    manifest = merkle.build_manifest(documents, columns, extra={"altered": altered})
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.digest(merkle.siblings(F.col("proof"))).alias("proof_sha256"),
        merkle.fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them go because other documents have them too, and a digest of the rest."""
    left = drop_shared_lines(load_table(spark, data_dir, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return left.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language, with their counts and those of their parts."""
    counted, words = count_phrases(load_table(spark, data_dir, "documents"))
    ranked = top_n_per_group(score_phrases(counted), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], TOP_PHRASES)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
