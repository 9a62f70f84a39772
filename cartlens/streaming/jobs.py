"""Structured Streaming jobs over a landing folder of event files.

Every job reads new files from a landing folder (the file source remembers
which files it has taken in its checkpoint), records progress under a
checkpoint folder, and writes through an exactly-once sink:

- cleaned rows go to a Parquet file sink (its commit log lists only the
  files of committed batches, so a restart neither loses nor repeats rows);
- running aggregates are stateful aggregations in ``update`` mode whose
  changed keys are upserted by batch id (see ``sinks``), read back as each
  key's latest row.

No watermark is set: these jobs promise that a row counts however
late it arrives, so state is kept for every key.  Distinct counts (users per
hour, products per session) are kept exact by aggregating on the finer key
(hour and user, session and product) and counting rows of the finer key when
the current view is read.

``trigger`` defaults to ``availableNow``: take every file present, then stop.
A live deployment passes ``{"processingTime": "1 minute"}`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.money import cents
from cartlens.operators.cleaning import clean_events
from cartlens.schema import CLEAN_EVENT_COLUMNS, CONVERSION_TYPES, EVENT_SCHEMA
from cartlens.sources import csv_lines
from cartlens.streaming.sinks import BatchUpsertSink, SplitBatchSink, compact_upserts, current_rows, read_batches

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than on the JVM heap.

    Takes effect for queries whose checkpoint is new; state that outgrows
    memory then spills instead of failing executors.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def drain(query: StreamingQuery) -> None:
    """Wait for a query to stop (``availableNow`` stops once the landed files are done); raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---------------------------------------------------------------------------
# Sources
# ---------------------------------------------------------------------------


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Compact event files (Parquet, the ``shop_events`` schema) as they land in ``landing``."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Lines of delivered CSV files as they land, with their file and the block of it they were read from."""
    text = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger).text(landing)
    return csv_lines.lines_with_block(text)


# ---------------------------------------------------------------------------
# Cleaned log
# ---------------------------------------------------------------------------


def start_clean_events(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Clean rows as they arrive and append them to a Parquet table partitioned by local date."""
    cleaned = clean_events(event_stream(spark, landing))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def read_clean_events(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned table written so far (committed batches only)."""
    stored = spark.read.parquet(out)
    return stored.withColumn("date", F.col("date").cast("date")).select(*CLEAN_EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# CSV ingest
# ---------------------------------------------------------------------------


def start_csv_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse each landed CSV file once; valid rows to ``<out>/valid``, bad lines to ``<out>/quarantine``."""
    sink = SplitBatchSink(
        out,
        prepare=lambda batch: csv_lines.parse_event_lines(csv_lines.number_lines(batch)),
        routes={"valid": csv_lines.valid_events, "quarantine": csv_lines.quarantined_lines},
    )
    writer = line_stream(spark, landing).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


VALID_SCHEMA = (
    "file_name string, line_no bigint, event_time string, event_type string, product_id bigint, "
    "category_id bigint, category_code string, brand string, price double, user_id bigint, user_session string"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Valid rows appended so far."""
    return read_batches(spark, f"{out}/valid", VALID_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines so far, with file name, line number, text and reason."""
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def _start_upserts(updates: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(BatchUpsertSink(out))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def daily_count_updates(ev: DataFrame) -> DataFrame:
    """Running counts per local date: all events and each of views, purchases and carts."""
    return ev.groupBy("date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
    )


DAILY_SCHEMA = "date date, events bigint, views bigint, purchases bigint, carts bigint"


def start_events_by_day(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start_upserts(daily_count_updates(clean_events(event_stream(spark, landing))), out, checkpoint, trigger)


def read_events_by_day(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, *REPORT_TABLES["events_by_day"])


def hourly_user_updates(ev: DataFrame) -> DataFrame:
    """Running events and purchase cents per (clock-hour window, user)."""
    return ev.groupBy(F.window("event_time", "1 hour").alias("w"), "user_id").agg(
        F.count("*").alias("events"),
        F.sum(F.when(F.col("event_type") == "purchase", cents(F.col("price")))).alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), "user_id", "events", "revenue")


HOURLY_USER_SCHEMA = "window_start timestamp_ntz, user_id bigint, events bigint, revenue decimal(28,2)"


def start_hourly_active_users(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start_upserts(hourly_user_updates(clean_events(event_stream(spark, landing))), out, checkpoint, trigger)


def read_hourly_active_users(spark: SparkSession, out: str) -> DataFrame:
    """Per one-hour window: distinct active users, events, and exact purchase revenue (0 if none)."""
    current = current_rows(spark, out, *REPORT_TABLES["hourly_active_users"])
    return current.groupBy("window_start").agg(
        F.count("*").alias("active_users"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("revenue"),
    )


def session_product_updates(ev: DataFrame) -> DataFrame:
    """Running per (session, product): first row's seq and user, time span, type counts, purchase cents."""
    return (
        ev.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "product_id")
        .agg(
            F.min(F.struct("event_seq", "user_id")).alias("first_row"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "view").alias("views"),
            F.count_if(F.col("event_type") == "cart").alias("carts"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.sum(F.when(F.col("event_type") == "purchase", cents(F.col("price")))).alias("revenue"),
        )
    )


SESSION_PRODUCT_SCHEMA = (
    "user_session string, product_id bigint, first_row struct<event_seq: bigint, user_id: bigint>, "
    "first_time timestamp_ntz, last_time timestamp_ntz, events bigint, views bigint, carts bigint, "
    "purchases bigint, revenue decimal(28,2)"
)


def start_session_summary(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start_upserts(session_product_updates(clean_events(event_stream(spark, landing))), out, checkpoint, trigger)


def read_session_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per session: owner (user of its lowest event_seq), span, counts, revenue, distinct products."""
    current = current_rows(spark, out, *REPORT_TABLES["session_summary"])
    return current.groupBy("user_session").agg(
        F.min("first_row").getField("user_id").alias("user_id"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"),
        F.sum("views").alias("views"),
        F.sum("carts").alias("carts"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("revenue"),
        F.count("*").alias("products"),
    )


def membership_updates(ev: DataFrame) -> DataFrame:
    """Running flag per user: whether any cart or purchase has arrived."""
    converted = F.bool_or(F.col("event_type").isin(*CONVERSION_TYPES))
    return ev.groupBy("user_id").agg(F.coalesce(converted, F.lit(False)).alias("converted"))


MEMBERSHIP_SCHEMA = "user_id bigint, converted boolean"


def start_segment_membership(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start_upserts(membership_updates(clean_events(event_stream(spark, landing))), out, checkpoint, trigger)


def read_segment_membership(spark: SparkSession, out: str) -> DataFrame:
    """One row per user seen so far: converted or not."""
    return current_rows(spark, out, *REPORT_TABLES["segment_membership"])


def cart_updates(ev: DataFrame) -> DataFrame:
    """Running per (user, product): the times of its carts and purchases, and the latest time seen.

    All other rows only move the clock, under a key of nulls.
    """
    counts = F.col("event_type").isin(*CONVERSION_TYPES)
    keys = [F.when(counts, F.col(c)).alias(c) for c in ("user_id", "product_id")]
    times = lambda kind: F.collect_set(F.when(F.col("event_type") == kind, F.col("event_time")))
    return ev.groupBy(*keys).agg(times("cart").alias("carts"), times("purchase").alias("purchases"), F.max("event_time").alias("latest"))


CART_SCHEMA = "user_id bigint, product_id bigint, carts array<timestamp_ntz>, purchases array<timestamp_ntz>, latest timestamp_ntz"
# How long a shopper has to buy what is in the cart before it is listed.
CART_PATIENCE = dt.timedelta(hours=24)


def start_unbought_carts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start_upserts(cart_updates(clean_events(event_stream(spark, landing))), out, checkpoint, trigger)


def read_unbought_carts(spark: SparkSession, out: str, patience: dt.timedelta = CART_PATIENCE) -> DataFrame:
    """Carts whose ``patience`` is over by the latest event seen, without a purchase of the product in that time.

    The log's own clock decides, not the wall clock. A late purchase takes its
    cart off the list, and a late cart is judged like any other.
    """
    current = current_rows(spark, out, *REPORT_TABLES["unbought_carts"])
    now = current.agg(F.max("latest")).scalar()
    carts = current.select("user_id", "product_id", "purchases", F.explode("carts").alias("cart_time"))
    due = F.col("cart_time") + F.lit(patience)
    bought = F.exists("purchases", lambda at: at.between(F.col("cart_time"), due))
    return carts.where((due < now) & ~bought).select("user_id", "product_id", "cart_time")


# ---------------------------------------------------------------------------
# Upkeep
# ---------------------------------------------------------------------------

# Columns and keys of the tables behind the running reports.
REPORT_TABLES = {
    "events_by_day": (DAILY_SCHEMA, ["date"]),
    "hourly_active_users": (HOURLY_USER_SCHEMA, ["window_start", "user_id"]),
    "session_summary": (SESSION_PRODUCT_SCHEMA, ["user_session", "product_id"]),
    "segment_membership": (MEMBERSHIP_SCHEMA, ["user_id"]),
    "unbought_carts": (CART_SCHEMA, ["user_id", "product_id"]),
}


def compact_report(spark: SparkSession, out: str, report: str) -> int | None:
    """Compact the output folder of a running report, so reading it does not slow down with every batch (see ``compact_upserts``)."""
    schema, keys = REPORT_TABLES[report]
    return compact_upserts(spark, out, schema, keys)
