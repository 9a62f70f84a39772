"""Language identification of web pages by Bayesian fusion of evidence.

Four pieces of evidence add up as log-probabilities: the likelihood of the
visible text, the language that the markup declares, the suffix of the address
and a prior for the host. What declarations, suffixes and hosts say is learnt
from the pages themselves: the languages that their texts suggest are summed by
declaration, by suffix and by host. Small hosts lean on their domain, and small
domains on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store
from cartlens.llm.url_filter import url_host

# Byte trigrams are hashed into so many buckets.
BUCKETS = 1 << 13
# Neighbouring trigrams are no independent evidence: a text counts as at most so many.
TEXT_EVIDENCE = 60.0
# A host, domain, declaration or suffix starts with so many pages' worth of what is known without it.
PRIOR_PAGES = 5.0


def trigram_buckets(text: bytes) -> np.ndarray:
    """Hash buckets of the byte trigrams of a text in lower case (A-Z), runs of blanks counting as one."""
    codes = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class TextModel:
    """Log-probabilities of trigram buckets, one row per language."""

    languages: list[str]
    log_probability: np.ndarray

    def evidence(self, text: Column) -> Column:
        """Log-likelihood of a text for each language, as array<double>; zeros for null and empty texts."""
        table = np.ascontiguousarray(self.log_probability.T)

        @F.pandas_udf("array<double>")
        def likelihoods(texts: pd.Series) -> pd.Series:
            out = []
            for text in texts:
                counts = np.bincount(trigram_buckets(bytes(text)), minlength=BUCKETS) if text.strip() else np.zeros(BUCKETS)
                n = counts.sum()
                out.append(counts @ table * (TEXT_EVIDENCE / (TEXT_EVIDENCE + n)))
            return pd.Series(out, dtype=object)

        return likelihoods(F.coalesce(text, F.lit("")).cast("binary"))


def fit_text_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> TextModel:
    """Count the trigrams of all texts by language; rows without a language or text are left out.

    The driver receives one array of BUCKETS counts per language.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held += np.bincount(trigram_buckets(bytes(text)), minlength=BUCKETS)
        for lang, held in counts.items():
            used = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": held[used]})

    parts = rows.mapInPandas(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_language = parts.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("counts")).orderBy("lang").collect()
    if not by_language:
        raise ValueError("no text with a language to learn from")
    table = np.full((len(by_language), BUCKETS), 0.5)
    for held, row in zip(table, by_language, strict=True):
        held[list(row["counts"])] += list(row["counts"].values())
    return TextModel([row["lang"] for row in by_language], np.log(table / table.sum(axis=1, keepdims=True)))


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments, tags and character references.

    An unclosed script, style or comment runs to the end of the page, and a tag
    ends at the next ``<`` at the latest, so every part is read once.
    """
    hidden = r"(?is)<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,31};"
    return F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " ")


def declared_language(html: Column) -> Column:
    """Primary subtag of the ``lang`` attribute of the html element, in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(html, r"""(?is)<html\b[^<>]*?\slang\s*=\s*["']?\s*([a-z]{2,3})\b""", 1), F.lit("")))


def _softmax(logs: Column) -> Column:
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Pages and summed language probabilities by ``key``."""
    sums = [F.sum(F.get("belief", F.lit(i))) for i in range(n)]
    return rows.groupBy(key).agg(F.count("*").alias(f"{key}_pages"), F.array(*sums).alias(f"{key}_sums"))


def _shares_of_others(key: str, towards: Column) -> Column:
    """Language shares of the other pages with the same ``key``, and PRIOR_PAGES pages of ``towards``.

    A page is left out of what it is judged by, or its text would confirm itself.
    """
    others = F.zip_with(f"{key}_sums", "belief", lambda every, own: F.greatest(every - own, F.lit(0.0)))
    return F.zip_with(others, towards, lambda own, base: (own + base * PRIOR_PAGES) / (F.col(f"{key}_pages") - 1 + PRIOR_PAGES))


def identify_languages(
    pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per row of ``pages``: its id, ``lang``, ``probability``, ``text_lang`` and ``declared``.

    ``text_lang`` is what the text alone suggests. A page without text is
    judged by the other evidence. Null URLs share an empty host, and a missing
    declaration is evidence like any other. Of equal probabilities the first
    language in alphabetical order wins. Time grows in proportion to the length
    of a page. An empty table gives an empty result.
    """
    n = len(model.languages)
    host = url_host(F.col(url_col))
    rows = pages.select(
        F.col(id_col).alias("id"),
        declared_language(F.col(html_col)).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        model.evidence(visible_text(F.col(html_col))).alias("text_evidence"),
    )
    rows = store(rows.withColumn("belief", _softmax(F.col("text_evidence"))), "page-evidence")
    everywhere = rows.agg(F.count("*").alias("pages"), *[F.sum(F.get("belief", F.lit(i))).alias(f"s{i}") for i in range(n)]).first()
    shares = [((everywhere[f"s{i}"] or 0) + 1 / n) / (everywhere["pages"] + 1) for i in range(n)]
    base = F.array(*map(F.lit, shares))
    hosts = _sums(rows, "host", n).withColumn("domain", F.substring_index("host", ".", -2))
    domains = _sums(rows, "domain", n).join(hosts.groupBy("domain").agg(F.count("*").alias("hosts")), "domain")
    hosts = store(lookup(hosts, store(domains, "domain-sums"), "domain", "hosts", ["host"]).drop("domain", "hosts"), "host-sums")
    known = lookup(rows, hosts, "host", "host_pages", ["id"])
    known = known.withColumn("prior", _shares_of_others("host", _shares_of_others("domain", base)))
    for key in ("declared", "suffix"):
        known = lookup(known, store(_sums(rows, key, n), f"{key}-sums"), key, f"{key}_pages", ["id"])
        # P(key | language) up to a factor that is the same for all languages.
        ratio = F.zip_with(_shares_of_others(key, base), base, lambda here, usual: here / usual)
        known = known.withColumn(f"{key}_ratio", ratio)
    logs = F.col("text_evidence")
    for factor in ("prior", "declared_ratio", "suffix_ratio"):
        logs = F.zip_with(logs, factor, lambda so_far, p: so_far + F.log(p))
    judged = known.select("id", "declared", "belief", logs.alias("logs")).select("id", "declared", "belief", _softmax(F.col("logs")).alias("fused"))
    names = F.array(*map(F.lit, model.languages))
    best = lambda p: F.get(names, F.array_position(p, F.array_max(p)).cast("int") - 1)
    return judged.select(
        F.col("id").alias(id_col), best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"), best(F.col("belief")).alias("text_lang"), "declared"
    )
