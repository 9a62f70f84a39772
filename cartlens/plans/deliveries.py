"""Loading CSV deliveries into the stored event log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.money import exact_revenue
from cartlens.functions.ranking import global_row_number
from cartlens.operators.cleaning import clean_events
from cartlens.plans.ingest import COMPACT_COLUMNS, read_event_csv
from cartlens.schema import CSV_FIELDS, EVENT_SCHEMA
from cartlens.session import load_table, scratch_path
from cartlens.sources.reconcile import rows_to_add
from cartlens.streaming.sinks import read_batches


def load_delivery(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Add the delivered events that the log lacks, and report the figures of the days that they touch.

    The log is ``shop_events`` with the rows of earlier loads, one folder each in
    ``<log_path>/added``. Stored rows are never changed, and loading a delivery
    again adds nothing. An event that the delivery holds more often than the log
    is added as often as it lacks. Invalid lines go to the ``quarantine`` of the
    load's own folder below ``log_path``, with file name, line number and reason.
    """
    log_path = log_path or scratch_path(spark, "event-log")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA)
    added = lambda: read_batches(spark, f"{log_path}/added", fields)
    events = load_table(spark, data_dir, "shop_events").select(*COMPACT_COLUMNS)
    log = events.unionByName(added().drop("batch_id"))
    last_seq = log.agg(F.max("event_seq")).first()[0] or 0
    load = (added().agg(F.max("batch_id")).first()[0] or 0) + 1

    delivered = read_event_csv(spark, data_dir, f"{log_path}/delivery-{uuid.uuid4().hex[:12]}")
    # The digits of a time grow with it; events of the same second are ranked by their other fields.
    moment = F.regexp_replace(F.substring("event_time", 1, 19), r"\D", "")
    numbered = global_row_number(rows_to_add(delivered, log), CSV_FIELDS, moment, name="position")
    new = numbered.withColumn("event_seq", F.col("position") + last_seq).select(*COMPACT_COLUMNS)
    new.write.mode("overwrite").parquet(f"{log_path}/added/batch_id={load}")

    days = clean_events(added().where(F.col("batch_id") == load)).groupBy("date").agg(F.count("*").alias("added_events"))
    bought = F.col("event_type") == "purchase"
    # One row for each day of the log.
    figures = clean_events(events.unionByName(added().drop("batch_id"))).join(F.broadcast(days), "date").groupBy("date", "added_events")
    return figures.agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers"),
        exact_revenue(F.col("price"), bought).alias("revenue"),
    )
