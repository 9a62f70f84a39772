"""Quality scores on documents kept out of fitting, and language identification on made-up pages."""

import math
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm import language_id
from cartlens.llm.language_id import fit_text_model, identify_languages
from cartlens.llm.quality import fit_non_negative_risk, keep_good_texts, score_quality
from cartlens.session import load_table


def test_risk_separates_classes_from_positives_and_a_mixture():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(2, 1, (2000, 3)), draw.normal(-2, 1, (2000, 3))
    model = fit_non_negative_risk(good[:800], np.concatenate([good[800:1400], bad[:1400]]), 0.3)
    assert (model.probability(good[1400:]) > 0.5).mean() > 0.95
    assert (model.probability(bad[1400:]) < 0.5).mean() > 0.95


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = load_table(spark, folder, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    rows = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    accuracy = (rows["predicted"] == rows["quality"]).mean()
    ranks = rows["score"].rank()
    good = rows["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert len(rows) > 200
    assert accuracy > 0.9 and area > 0.95, (accuracy, area)


def test_without_labels_every_text_stays(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "some text", "x")], "doc_id bigint, text string, features string")
    nobody = docs.select("doc_id").limit(0)
    assert [r["score"] for r in score_quality(docs, nobody).collect()] == [0.5] * 4
    assert keep_good_texts(docs, nobody, 0.9).count() == 4
    scored = score_quality(docs, spark.createDataFrame([(1,)], "doc_id bigint")).collect()
    assert len(scored) == 4 and all(0 <= r["score"] <= 1 for r in scored)
    assert keep_good_texts(docs, spark.createDataFrame([(1,)], "doc_id bigint"), 0.0).columns == docs.columns
    assert score_quality(docs.limit(0), nobody).collect() == []


ENGLISH, GERMAN = "the weather in the north is getting colder with every week", "das Wetter im Norden wird mit jeder Woche immer noch etwas kälter"


def test_evidence_beyond_the_text_decides_where_the_text_is_silent(spark):
    model = fit_text_model(spark.createDataFrame([("en", ENGLISH), ("de", GERMAN), (None, "?"), ("en", None)], "lang string, text string"))
    page = lambda lang, text: f"<html lang='{lang}'><script>the the the</script><p>{text}</p></html>"
    # Invented pages: twenty of each language, then some without a text.
    rows = [(n, f"http://www.a.uk/{n}", page("en-GB", ENGLISH)) for n in range(20)] + [(n, f"http://www.b.de/{n}", page("de", GERMAN)) for n in range(20, 40)]
    rows += [(40, "http://www.b.de/", "<html></html>"), (41, "http://new.de/", None), (42, None, page("de", "")), (43, "http://www.a.uk/", page("en", GERMAN * 5)), (43, None, None)]
    found = identify_languages(spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string"), model).collect()
    assert len(found) == len(rows)
    lang = {r["page_id"]: r["lang"] for r in found if r["page_id"] < 43}
    assert lang == {n: "en" if n < 20 else "de" for n in range(43)}
    assert {r["declared"] for r in found} == {"en", "de", ""}
    assert all(0.5 <= r["probability"] <= 1 for r in found)


def identify_plainly(pages, model):
    """Language and probability of every page, in plain Python."""
    known = []
    for _, url, html in pages:
        text = re.sub(r"(?is)<(script|style)\b.*?(</\1\s*>|\Z)|<!--.*?(-->|\Z)|<[^<>]*>|&#?\w{1,31};", " ", html or "")
        grams = Counter(language_id.trigram_buckets(text.encode()).tolist()) if text.strip() else {}
        weight = language_id.TEXT_EVIDENCE / (language_id.TEXT_EVIDENCE + sum(grams.values()))
        logs = [weight * sum(n * row[g] for g, n in grams.items()) for row in model.log_probability]
        declared = re.search(r"(?is)<html\b[^<>]*?\slang\s*=\s*[\"']?\s*([a-z]{2,3})\b", html or "")
        host = re.match(r".*?://([^/?#]*)", url or "")
        host = host[1].lower() if host else ""
        keys = {"host": host, "domain": ".".join(host.split(".")[-2:]), "suffix": host.split(".")[-1], "declared": declared[1].lower() if declared else ""}
        known.append((logs, softmax(logs), keys))
    size = len(model.languages)
    base = [(sum(belief[i] for _, belief, _ in known) + 1 / size) / (len(known) + 1) for i in range(size)]
    found = []
    for n, (logs, _, keys) in enumerate(known):
        def shares(key, towards):
            others = [belief for m, (_, belief, at) in enumerate(known) if m != n and at[key] == keys[key]]
            return [(sum(b[i] for b in others) + language_id.PRIOR_PAGES * towards[i]) / (len(others) + language_id.PRIOR_PAGES) for i in range(size)]

        prior, declared, suffix = shares("host", shares("domain", base)), shares("declared", base), shares("suffix", base)
        fused = softmax([logs[i] + math.log(prior[i] * declared[i] / base[i] * suffix[i] / base[i]) for i in range(size)])
        found.append((model.languages[fused.index(max(fused))], max(fused)))
    return found


def softmax(logs):
    powers = [math.exp(x - max(logs)) for x in logs]
    return [p / sum(powers) for p in powers]


def test_languages_match_a_plain_version(spark):
    model = fit_text_model(spark.createDataFrame([("en", ENGLISH), ("de", GERMAN), ("fr", "il fait froid dans le nord depuis une semaine")], "lang string, text string"))
    words = (ENGLISH + " " + GERMAN + " il fait froid").split()
    hosts = ["a.example.com", "b.example.com", "www.x.de", "y.de", "Z.FR"]
    # Made-up pages with mixed words, wrong declarations and broken markup.
    pages = []
    for n in range(60):
        text = " ".join(words[(n * k) % len(words)] for k in range(n % 9))
        markup = ["<p>{}</p>", "<html lang=de>{}", "<html class=x lang='EN-gb'>{}</html>", "<html <b>{}<!-- das", "{}<script>the the", "<style>x</style>&amp;{}"][n % 6]
        pages.append((n, f"http://{hosts[n * n % 5]}/{n}", markup.format(text)))
    pages += [(60, None, None), (61, "http://alone.org", ENGLISH)]
    found = identify_languages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), model).orderBy("page_id").collect()
    for row, (lang, probability) in zip(found, identify_plainly(pages, model), strict=True):
        assert row["probability"] == pytest.approx(probability, abs=1e-9)
        assert row["lang"] == lang


@pytest.mark.parametrize("repeated", ["<", "<!--", "<script>", "<style ", "<html ", "<html lang ", "&#"])
def test_broken_markup_takes_no_longer_than_text(spark, repeated):
    html = spark.createDataFrame([(repeated * (1_000_000 // len(repeated)),)], "html string")
    begin = time.monotonic()
    html.select(language_id.visible_text(F.col("html")), language_id.declared_language(F.col("html"))).collect()
    assert time.monotonic() - begin < 10


def test_no_pages_no_languages(spark):
    model = fit_text_model(spark.createDataFrame([("en", ENGLISH)], "lang string, text string"))
    assert identify_languages(spark.createDataFrame([], "page_id bigint, url string, html string"), model).collect() == []


def test_pipeline_stages_keep_their_columns_on_dirty_and_empty_tables(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = load_table(spark, folder, "documents")
    for rows in (docs.withColumn("row", F.lit(1)).withColumn("_id", F.lit(2)), docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, rows, folder)
            assert left.columns == rows.columns
            assert left.select("doc_id").subtract(rows.select("doc_id")).isEmpty()
            rows = left
        _, encode = corpus_pipeline.STAGES[-1]
        assert encode(spark, rows, folder).count() == rows.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
