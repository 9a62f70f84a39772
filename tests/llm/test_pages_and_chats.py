"""URL rules, WARC archives and chat perspectives against plain Python."""

import base64
import hashlib
import re
import zlib
from collections import Counter

from cartlens.llm.chat_format import rotate_perspectives
from cartlens.llm.url_filter import judge_urls
from cartlens.llm.warc import assemble_captures, page_captures, parse_records, read_archives, write_archives
from cartlens.session import scratch_path

TURNS_PER_PART = 256
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("example.com", "/de/shop", "allow"), ("org", "/fr/", "allow")]
URLS = [
    None, "", "no scheme", "http://", "http://NET", "http://a.NET/x", "https://www.example.net/en/a?b#c", "http://example.net/en", "http://example.net/EN/",
    "http://example.com/de/shopping", "http://example.com/de/a", "http://myexample.com/de/a", "http://x.example.com/de/", "ftp://a.org/fr/://b.net/",
    "http://a.org?x=/fr/", "http://a.org#/", "http://.net/", "http://example.net//en/", "http://a.net/" + "long/" * 2000, "http://a.net/x\ny",
]


def judge_plainly(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls_are_judged_by_the_longest_rule(spark):
    rows = [(n, u, "x") for n, u in enumerate(URLS)] + [(4, URLS[4], "x"), (None, URLS[5], "x")]
    found = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, host string"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((n, *judge_plainly(u)) for n, u, _ in rows), key=str)


def test_without_rules_everything_gets_the_default(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    found = judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string"), rules, default="block")
    assert [tuple(r) for r in found.collect()] == [(1, "a.net", "/", None, "block")]


# Made-up pages: equal payloads, record marks and line ends inside them, nulls, and a payload of megabytes.
HTML = [None, "", "<p>a</p>", "<p>a</p>", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n", "é漢😀" * 500_000, "<p>a</p>", "\r\n\r\n", "\n"]


def capture_plainly(min_revisit_bytes):
    out = []
    for n, html in enumerate(HTML):
        data = (html or "").encode()
        first = next(m for m, other in enumerate(HTML) if (other or "") == (html or ""))
        revisit = first != n and len(data) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((n, len(data), digest, "revisit" if revisit else "response", first if revisit else None, f"GET /{n}x: y HTTP/1.1"))
    return out


def test_archives_read_back_as_written(spark):
    pages = spark.createDataFrame([(n, f"http://a.b/{n}\r\nx: y", h, "x") for n, h in enumerate(HTML)], "page_id bigint, url string, html string, digest string")
    for smallest in (0, 5):
        path = scratch_path(spark, "archives")
        write_archives(pages.repartition(3), path, smallest)
        captures = assemble_captures(read_archives(spark, path))
        assert sorted(map(tuple, page_captures(captures).collect())) == capture_plainly(smallest)
        whole = {bytes(r[0]).decode() for r in captures.where("response.type = 'response'").select("response.payload").collect()}
        assert whole == {h or "" for h in HTML}
        assert captures.where("request IS NULL OR metadata IS NULL").isEmpty()


def test_every_record_can_be_read_from_its_own_offset(spark):
    path = scratch_path(spark, "archives")
    pages = [(n, f"http://a.b/{n}", f"<p>{n}</p>") for n in range(20)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), path, archive_bytes=1500)
    archives = spark.read.format("binaryFile").load(path).collect()
    assert len(archives) > 4
    kinds = Counter()
    for archive in archives:
        assert archive["path"].endswith(".warc.gz")
        rest = bytes(archive["content"])
        while rest:
            member = zlib.decompressobj(31)
            (record,) = parse_records(member.decompress(rest))
            kinds[record[1]] += 1
            rest = member.unused_data
    assert kinds == {"request": 20, "response": 20, "metadata": 20}


def test_requests_name_path_and_query(spark):
    targets = {"http://a.b/c?id=1#top": "/c?id=1", "http://a.b/c?id=2": "/c?id=2", "http://a.b?x=/y": "/?x=/y", "http://a.b#c?d": "/", "none": "/"}
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([(n, u, u) for n, u in enumerate(targets)], "page_id bigint, url string, html string"), path)
    requests = read_archives(spark, path).where("type = 'request'").collect()
    assert {r["target_uri"]: r["http_head"].split(" ")[1] for r in requests} == targets


def test_pages_with_equal_ids_and_html_are_captures_of_their_urls(spark):
    # Made-up pages without an id or with a repeated one; the last row repeats another whole.
    pages = [(None, "http://a.b/1", "x"), (None, "http://a.b/2", "x"), (7, "http://a.b/3", "y"), (7, "http://a.b/4", "y"), (7, "http://a.b/4", "y")]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    captures = assemble_captures(read_archives(spark, path))
    found = captures.select("response.target_uri", "response.type").collect()
    assert sorted(map(tuple, found)) == [("http://a.b/1", "response"), ("http://a.b/2", "revisit"), ("http://a.b/3", "response"), ("http://a.b/4", "revisit")]
    assert sorted(r["payload_bytes"] for r in page_captures(captures).collect()) == [1, 1, 1, 1]


def test_each_participant_is_the_assistant_once(spark):
    # An invented dialogue.
    turns = [(1, 2, "ben", "No.", "x"), (1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Tea?", "x"), (1, 1, "ann", "Tea?", "x"), (1, 3, "ann", None, "x"), (2, 0, "system", "alone", "x"), (None, 0, "cy", "é😀", "x"), (3, None, "di", "when?", "x")]
    found = {(r["conv_id"], r["speaker"]): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, conv string")).collect()}
    assert set(found) == {(1, "ann"), (1, "ben"), (None, "cy"), (3, "di")}
    ann = found[1, "ann"]
    assert ann["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=ben\nNo.<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    learnt = lambda row: [row["text"][s["start"] : s["start"] + s["length"]] for s in row["spans"]]
    assert learnt(ann) == ["Tea?<|im_end|>\n", "<|im_end|>\n"]
    assert learnt(found[1, "ben"]) == ["No.<|im_end|>\n"]
    assert found[3, "di"]["part"] is None


def render_plainly(turns, speaker):
    text, spans = "", []
    for name, said in turns:
        role = "system" if name == "system" else "assistant" if name == speaker else f"user name={name}"
        text += f"<|im_start|>{role}\n"
        if role == "assistant":
            spans.append((len(text), len(said) + len("<|im_end|>\n")))
        text += said + "<|im_end|>\n"
    return text, spans


def test_dialogues_come_whole(spark):
    # Invented dialogues, one of them long.
    said = {c: [("system" if t == 3 else "abé"[(t * t + c) % 3], f"turn {t} 😀" * (t % 3)) for t in range(n)] for c, n in ((1, 2000), (2, 9))}
    rows = [(c, t, name, text) for c, turns in said.items() for t, (name, text) in enumerate(turns)]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(4)).collect()
    names = {(c, name) for c, turns in said.items() for name, _ in turns if name != "system"}
    assert len(found) == len(names)
    for row in found:
        names.remove((row["conv_id"], row["speaker"]))
        assert (row["text"], [tuple(s) for s in row["spans"]]) == render_plainly(said[row["conv_id"]], row["speaker"])
        assert (row["part"], row["turns"]) == (0, len(said[row["conv_id"]]))


def test_long_dialogues_come_in_parts_that_hold_every_turn(spark):
    n = 2 * TURNS_PER_PART + 5
    turns = spark.createDataFrame([(1, t, "ab"[t % 2], f"turn {t}.") for t in range(n)], "conv_id bigint, turn int, role string, text string")
    parts = rotate_perspectives(turns, turns_per_part=TURNS_PER_PART).where("speaker = 'a'").orderBy("part").collect()
    assert [p["turns"] for p in parts] == [TURNS_PER_PART, TURNS_PER_PART, 5]
    assert re.findall(r"turn (\d+)\.", "".join(p["text"] for p in parts)) == [str(t) for t in range(n)]


def test_later_parts_begin_with_the_system_turns_before_them(spark):
    # An invented dialogue with two system turns.
    system = {0: "Be kind.", TURNS_PER_PART + 1: "Be brief."}
    rows = [(1, t, "system" if t in system else "ab"[t % 2], system.get(t, f"turn {t}.")) for t in range(2 * TURNS_PER_PART + 5)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    parts = rotate_perspectives(turns, turns_per_part=TURNS_PER_PART).where("speaker = 'a'").orderBy("part").collect()
    said = [re.findall(r"<\|im_start\|>system\n(.*?)<\|im_end\|>", p["text"]) for p in parts]
    assert said == [["Be kind."], ["Be kind.", "Be brief."], ["Be kind.", "Be brief."]]
    assert parts[2]["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n")
    assert [p["turns"] for p in parts] == [TURNS_PER_PART, TURNS_PER_PART + 1, 7]


def test_empty_tables(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert page_captures(assemble_captures(read_archives(spark, path))).collect() == []
