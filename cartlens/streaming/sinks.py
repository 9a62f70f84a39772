"""Exactly-once sinks for micro-batch output, and the current view of an upserted table.

Stateful aggregations in ``update`` mode emit, per micro-batch, the keys whose
values changed.  ``BatchUpsertSink`` appends each batch's rows below
``<path>/batch_id=<N>``; a replayed batch (after a crash between writing and
committing) overwrites its own folder, so every batch lands exactly once.
``current_rows`` reads the current value of every key: its row from the
highest batch id.

Such a table grows by a folder for every batch. ``compact_upserts`` stores the
current value of every key once, and readers then start from there and take only
later batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Below an upserted table, in folders that Spark passes over when it reads the batches.
SNAPSHOTS, FINISHED = "_snapshots", "_finished"


class BatchUpsertSink:
    """``foreachBatch`` writer: one folder per micro-batch id, overwritten on replay."""

    def __init__(self, path: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")


class SplitBatchSink:
    """``foreachBatch`` writer sending each micro-batch to several tables.

    ``prepare`` turns the batch into one DataFrame, cached so the landed files
    are read once; ``routes`` maps a table name to a function of it giving
    that table's rows.  Each table gets ``<path>/<name>/batch_id=<N>``.
    """

    def __init__(self, path: str, prepare, routes: dict):
        self.path = path.rstrip("/")
        self.prepare = prepare
        self.routes = routes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prepared = self.prepare(batch).persist()
        try:
            for name, route in self.routes.items():
                route(prepared).write.mode("overwrite").parquet(f"{self.path}/{name}/batch_id={batch_id}")
        finally:
            prepared.unpersist()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch sink at ``path``, with their ``batch_id``; empty before the first batch."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from its highest ``batch_id`` (the upsert table's current state)."""
    values = [c for c in rows.columns if c not in set(keys) and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _last_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int]:
    """Rows of the newest finished snapshot with their ``batch_id``, and the last batch that it covers (-1: none)."""
    finished = read_batches(spark, f"{path}/{FINISHED}", "folder string")
    newest = finished.orderBy(F.desc("batch_id"), "folder").first()
    if newest is None:
        return spark.createDataFrame([], f"{schema}, batch_id bigint"), -1
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/{SNAPSHOTS}/{newest['folder']}"), newest["batch_id"]


def current_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The current state of the table that ``BatchUpsertSink`` writes at ``path``: each key's latest row."""
    snapshot, covered = _last_snapshot(spark, path, schema)
    later = read_batches(spark, path, schema).where(F.col("batch_id") > covered)
    return latest_rows(snapshot.unionByName(later), keys)


def compact_upserts(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> int | None:
    """Store the current row of every key in one snapshot; return the last batch it covers, or None if there was nothing to do.

    May run while the stream does. The newest batch can still be written, or
    written again after a failure, so it is left to the next call. A snapshot
    counts once its name is in the list of finished ones, so one that was cut
    off is never read. Batches that a snapshot covers are no longer read, but
    stay until whoever runs the storage removes them.
    """
    snapshot, covered = _last_snapshot(spark, path, schema)
    batches = read_batches(spark, path, schema).where(F.col("batch_id") > covered)
    newest = batches.agg(F.max("batch_id")).first()[0]
    last = None if newest is None else batches.where(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    rows = snapshot.unionByName(batches.where(F.col("batch_id") <= last))
    folder = uuid.uuid4().hex
    latest_rows(rows, keys).withColumn("batch_id", F.lit(last).cast("bigint")).write.parquet(f"{path}/{SNAPSHOTS}/{folder}")
    spark.createDataFrame([(folder, last)], "folder string, batch_id bigint").coalesce(1).write.mode("append").parquet(f"{path}/{FINISHED}")
    return last
