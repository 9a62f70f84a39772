"""URL filtering by host and path rules.

A URL is expanded into the keys that a rule for it could have: its host or any
parent domain, followed by a leading part of its path. Keys and rules meet in
an equi-join on short hash prefixes. The full digests then settle which of
those rules hold, and the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_DIGITS = 8
# Copies of each rule in the join. The URLs that share a key, such as a top-level domain, are dealt over as many tasks.
SALTS = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Rules with the digest of their key: the host and the path up to its last slash."""
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    return rules.select("host", "path", "verdict", F.sha2(F.concat("host", folder), 256).alias("rule_digest"))


def _url_keys(host: Column, path: Column, max_labels: int, max_folders: int) -> Column:
    """Keys of a URL with at most as many host labels and path folders as any rule has."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders) - 1, F.lit(max_folders))),
        lambda n: F.array_join(F.concat(F.slice(folders, F.lit(1), n), F.when(n > 0, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))), "/"),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``urls``: its id, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules (host, path, verdict)``, hosts in lower case, hold for a host and
    all its subdomains where the path starts with the rule's. The longest host
    and path together wins, then the longer host, then "block". Without a rule,
    ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path.
    """
    limits = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("folders")
    ).first()
    parts = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    keys = _url_keys(F.col("host"), F.col("path"), limits["labels"] or 1, limits["folders"] or 0)
    digests = F.transform(keys, lambda key: F.sha2(key, 256))
    # The null in front matches no rule and leaves one row per URL, which counts repeated rows.
    expanded = parts.select(
        "*",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), digests)).alias("digest"),
        F.pmod(F.hash("id", "path"), F.lit(SALTS)).alias("salt"),
    )
    listed = _rule_keys(rules).select(
        F.struct("host", "path", "verdict").alias("found"),
        "rule_digest",
        F.substring("rule_digest", 1, HASH_DIGITS).alias("prefix"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("rule_salt"),
    )
    met = expanded.join(listed, (F.substring("digest", 1, HASH_DIGITS) == F.col("prefix")) & (F.col("salt") == F.col("rule_salt")), "left")
    holds = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("found.path"))
    rule = F.concat("found.host", "found.path")
    rank = F.struct(F.char_length(rule).alias("length"), F.char_length("found.host"), F.col("found.verdict") == "block", rule.alias("rule"), F.col("found.verdict").alias("verdict"))
    judged = met.groupBy("id", "host", "path").agg(
        F.max(F.when(holds, rank)).alias("best"), F.count_if(F.col("digest").isNull()).cast("int").alias("rows")
    )
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("_row"),
    ).drop("_row")
