"""WARC archives: written from pages, read back, and assembled into one row per capture.

Each capture is a transaction of three records: the request, the response (or
a revisit that refers to an earlier equal payload) and metadata. The request
and the metadata name the response in WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store
from cartlens.llm.url_filter import url_host

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A parser hands on records as soon as so many bytes have gathered.
BATCH_BYTES = 8 << 20
# An archive is closed once it holds so many bytes; it is read as one value.
ARCHIVE_BYTES = 256 << 20
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_head string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers give it."""
    digits = F.sha1(payload)
    fives = [F.conv(F.substring(digits, 1 + 5 * n, 5), 16, 10).cast("int") for n in range(8)]
    places = [F.shiftright(five, shift).bitwiseAND(F.lit(31)) + 1 for five in fives for shift in (15, 10, 5, 0)]
    return F.concat(*[F.substring(F.lit(BASE32), place, F.lit(1)) for place in places])


def _request_target(uri: Column) -> Column:
    """Path and query string of a URL, as a request line names them; ``/`` stands for an empty path."""
    target = F.regexp_extract(uri, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target))


def _record_id(kind: str, *of: Column) -> Column:
    digits = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *[c.alias(f"c{n}") for n, c in enumerate(of)])).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, date: Column, uri: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """One record without the two line ends that close it. Headers with a null value are left out."""
    fields = [
        ("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        *headers,
        ("Content-Type", F.lit(content_type)),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write the captures of ``pages`` as WARC files named ``*.warc.gz`` in the new folder ``path``.

    Every record is a gzip member of its own, so that readers can start at any
    of them. ``path`` is on storage that all executors share. An empty table
    gives an empty folder.

    Null html is an empty payload. Of the pages with an equal payload of at
    least ``min_revisit_bytes``, that with the smallest id, then URL, keeps it,
    and the others are written as revisits. Smaller payloads are always written.
    The page's id goes into the metadata record. Rows that repeat an id with its
    URL and html are one capture.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"),
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", "").alias("uri"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        payload_digest(F.coalesce(F.col(html_col), F.lit("")).cast("binary")).alias("digest"),
    )
    # A page without an id keeps the payload only where no other page has it.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "uri")).alias("first")
    groups = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(first, F.count("*").alias("copies"))
    groups = store(groups.where("copies > 1"), "equal-payloads")
    known = lookup(rows, groups, "digest", "copies", ["id"])
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisits = F.col("first").isNotNull() & ~(F.col("id").eqNullSafe(F.col("first.id")) & F.col("uri").eqNullSafe(F.col("first.uri")))
    uri = F.col("uri")
    capture = [F.col("id"), F.col("digest"), uri]
    own = _record_id("response", *capture)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n")
    )
    ask = F.concat(F.lit("GET "), _request_target(uri), F.lit(" HTTP/1.1\r\nHost: "), url_host(uri), F.lit("\r\n\r\n"))
    answer = _record(
        F.when(revisits, F.lit("revisit")).otherwise(F.lit("response")),
        own,
        date,
        uri,
        [
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisits, _record_id("response", F.col("first.id"), F.col("digest"), F.col("first.uri")))),
            ("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))),
        ],
        "application/http;msgtype=response",
        F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("html"))),
    )
    to = [("WARC-Concurrent-To", own)]
    request = _record("request", _record_id("request", *capture), date, uri, to, "application/http;msgtype=request", ask)
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page"), F.lit("\r\n")), F.lit(""))
    metadata = _record("metadata", _record_id("metadata", *capture), date, uri, to, "application/warc-fields", about)
    records = known.select(*[F.encode(record, "UTF-8").alias(name) for name, record in (("request", request), ("answer", answer), ("metadata", metadata))])
    _folder(path)
    records.mapInPandas(lambda batches: _write_members(batches, path, archive_bytes), "archive string").count()


def _folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and its name there; the folder is made if need be."""
    files, folder = pyarrow.fs.FileSystem.from_uri(path if "://" in path else path.removeprefix("file:"))
    files.create_dir(folder)
    return files, folder


def _write_members(captures: Iterator[pd.DataFrame], path: str, archive_bytes: int) -> Iterator[pd.DataFrame]:
    """Write the records of a task's captures to archives, which get their names once they are whole."""
    files, folder = _folder(path)
    task, names, out, draft = TaskContext.get().partitionId(), [], None, ""

    def finish() -> None:
        out.close()
        names.append(f"part-{task:05}-{len(names):05}.warc.gz")
        files.move(f"{folder}/{draft}", f"{folder}/{names[-1]}")

    for batch in captures:
        for capture in batch.itertuples(index=False, name=None):
            if out is None:
                draft = f".{uuid.uuid4().hex}"
                out = files.open_output_stream(f"{folder}/{draft}", compression=None)
            for record in capture:
                out.write(gzip.compress(bytes(record) + b"\r\n\r\n", 6))
            if out.tell() >= archive_bytes:
                finish()
                out = None
    if out is not None:
        finish()
    yield pd.DataFrame({"archive": names}, dtype=object)


def parse_records(data: bytes) -> Iterator[tuple]:
    """Records of one archive, gzip-compressed or not, in the order of RECORD_SCHEMA. A cut-off record is an error."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        head, body = None, block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            head = head.decode("utf-8", "replace")
        names = ("record-id", "type", "concurrent-to", "refers-to", "target-uri", "date", "payload-digest")
        yield *(fields.get(f"warc-{name}") for name in names), head, body


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives below ``path``; a file is read by one task, record by record."""
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for row in parse_records(data):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return files.mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``response`` (or revisit), ``request`` and ``metadata``.

    Requests and metadata join the response that they name as concurrent. A
    missing one is null; of several, that with the largest record id is taken.
    Repeated records count once.
    """
    columns = [c for c in records.columns if c != "record_id"]

    def one_each(kinds: list[str], name: str, key: str) -> DataFrame:
        rows = records.where(F.col("type").isin(kinds)).where(F.col(key).isNotNull())
        return rows.groupBy(F.col(key).alias("capture")).agg(F.max_by(F.struct("record_id", *columns), "record_id").alias(name))

    answers = one_each(["response", "revisit"], "response", "record_id")
    requests = one_each(["request"], "request", "concurrent_to")
    about = one_each(["metadata"], "metadata", "concurrent_to")
    joined = answers.join(requests, "capture", "left").join(about, "capture", "left")
    return joined.select(F.col("capture").alias("record_id"), "response", "request", "metadata")


def page_captures(captures: DataFrame) -> DataFrame:
    """One row per capture of a page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``request_line``.

    Length and digest come from the payload as read, for a revisit from the
    response that it refers to, whose page is ``refers_to``.
    """
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1)
    read = store(
        captures.select(
            "record_id",
            F.when(page != "", page).cast("bigint").alias("page_id"),
            F.col("response.type").alias("record_type"),
            F.col("response.refers_to").alias("target"),
            F.octet_length("response.payload").cast("bigint").alias("bytes"),
            payload_digest(F.col("response.payload")).alias("digest"),
            F.regexp_extract("request.http_head", r"^[^\r\n]*", 0).alias("request_line"),
        ),
        "captures",
    )
    revisited = read.where("record_type = 'revisit'").groupBy("target").agg(F.count("*").alias("visits"))
    sources = read.select(F.col("record_id").alias("source"), F.struct("page_id", "bytes", "digest").alias("seen"))
    targets = store(revisited.join(sources, F.col("target") == F.col("source")).select("target", "visits", "seen"), "revisited")
    found = lookup(read, targets, "target", "visits", ["record_id"])
    return found.select(
        "page_id",
        F.coalesce("seen.bytes", "bytes").alias("payload_bytes"),
        F.coalesce("seen.digest", "digest").alias("payload_digest"),
        "record_type",
        F.col("seen.page_id").alias("refers_to"),
        "request_line",
    )
