"""Structured Streaming jobs over the payment feed and the merchant inbox.

Every job reads its source as a file stream with the declared schema, keeps
its progress in a checkpoint folder, and can be stopped and restarted at any
point without losing or repeating input:

* appends go through the file sink, whose commit log makes each micro-batch
  visible exactly once;
* result tables that are updated in place (running totals, latest status,
  the merchant collection) are rewritten per micro-batch from values that a
  replayed batch reproduces exactly, so a replay after a crash is a no-op.

Each ``streaming_*`` job runs the stream until all available input has been
processed (``availableNow``) and returns the result table read back.  Pass a
``checkpoint`` and ``target`` that outlive the call to resume a stopped job.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.payments import DEFAULT_RULES, event_time_utc
from paylake.functions.rounding import round_half_up_exact
from paylake.operators.cleaning import silver_rows, to_silver
from paylake.operators.newest import merge_newest
from paylake.plans import sqltext
from paylake.plans.inbox import request_effects, surviving, with_outcome
from paylake.sources.readers import INBOX, PAYMENTS, read_merchants, table_path
from paylake.sources.schemas import INBOX_SCHEMA, MERCHANT_COLUMNS, PAYMENT_SCHEMA
from paylake.sources.tables import (
    DEFAULT_NAMESPACE,
    create_partitioned,
    ensure_namespace,
    publish_table,
    replace_partitions,
    storage_root,
    table_exists,
)

# Event-time lateness allowance of the hourly commission stream.
LATENESS_HOURS = 24


def _glob(path: str) -> str:
    """A glob matching exactly ``path``; file streams need a glob (or a
    folder) as their source, and this works for a single file or a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` under ``data_dir`` as a file stream with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(table_path(data_dir, name)))


def _run_dir(spark: SparkSession, job: str) -> str:
    return f"{storage_root(spark).rstrip('/')}/streams/{job}/{uuid.uuid4().hex}"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- appends


def stream_append(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Append a stream to parquet files at ``out`` exactly once per row."""
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(stream.schema).parquet(out)


def streaming_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the payment feed into the bronze folder, each row exactly once."""
    run = _run_dir(spark, "bronze")
    feed = stream_table(spark, data_dir, PAYMENTS, PAYMENT_SCHEMA, max_files_per_trigger)
    return stream_append(spark, feed, target or f"{run}/table", checkpoint or f"{run}/checkpoint")


def streaming_silver(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean streamed payments into the silver folder as they arrive."""
    run = _run_dir(spark, "silver")
    feed = stream_table(spark, data_dir, PAYMENTS, PAYMENT_SCHEMA, max_files_per_trigger)
    return stream_append(spark, to_silver(feed), target or f"{run}/table", checkpoint or f"{run}/checkpoint")


# ---------------------------------------------------------------- upserted results


def upsert_rows(spark: SparkSession, updates: DataFrame, name: str, keys: list[str]) -> None:
    """Replace the rows of table ``name`` whose keys appear in ``updates``
    (NULL keys match NULL keys) and add the new ones."""
    if not table_exists(spark, name):
        publish_table(spark, updates, name)
        return
    current = spark.table(name)
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = current.join(updates, cond, "left_anti")
    publish_table(spark, kept.unionByName(updates), name)


def _upserting(spark: SparkSession, name: str, keys: list[str], finish):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(spark, finish(batch), name, keys)

    return write_batch


def streaming_commission_by_hour(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event-time commission totals from the streamed feed.

    A row counts when its event time (txn_date and a zero-padded txn_time,
    UTC) is valid, it is a clean payment with commission, and it was
    published at most 24 hours after its hour window ended.  That rule is
    applied to each row, so the result does not depend on arrival order or
    batch sizes.  There is no watermark, as it would drop rows that are on time
    but delivered after newer ones; state is one row per hour.  Sums are kept
    in whole cents, so totals are exact.
    """
    run = _run_dir(spark, "commission_by_hour")
    name = target or f"{namespace}.stream_commission_by_hour_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name.split(".", 1)[0])
    feed = stream_table(spark, data_dir, PAYMENTS, PAYMENT_SCHEMA, max_files_per_trigger)
    silver = to_silver(feed).withColumn("event_time", event_time_utc(F.col("txn_date"), F.col("txn_time")))
    window_end_us = (F.floor(F.unix_micros("event_time") / 3_600_000_000) + 1) * 3_600_000_000
    on_time = F.unix_micros("ingested_at") <= window_end_us + LATENESS_HOURS * 3_600_000_000
    counted = silver.where(F.col("event_time").isNotNull() & (F.col("commission") > 0) & on_time)
    per_window = (
        counted.groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(F.round(F.col("commission") * 100).cast("bigint")).alias("_cents"),
        )
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("window.start").alias("window_start"),
            "txn_count",
            round_half_up_exact(F.col("_cents") / F.lit(100.0), 2).alias("commission_total"),
        )

    _run(
        per_window.writeStream.outputMode("update").foreachBatch(_upserting(spark, name, ["window_start"], finish)),
        checkpoint or f"{run}/checkpoint",
    )
    return spark.table(name)


def streaming_district_counts(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running clean payment count and money per district, kept current as
    the feed streams in.  State holds one row per district."""
    run = _run_dir(spark, "district_counts")
    name = target or f"{namespace}.stream_district_counts_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name.split(".", 1)[0])
    feed = stream_table(spark, data_dir, PAYMENTS, PAYMENT_SCHEMA, max_files_per_trigger)
    totals = (
        silver_rows(feed, DEFAULT_RULES)
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_amount"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("district", "txn_count", round_half_up_exact(F.col("_amount"), 2).alias("total_amount"))

    _run(
        totals.writeStream.outputMode("update").foreachBatch(_upserting(spark, name, ["district"], finish)),
        checkpoint or f"{run}/checkpoint",
    )
    return spark.table(name)


STATUS_COLUMNS = ["txn_id", "status", "amount", "ingested_at"]


def merge_latest_status(spark: SparkSession, batch: DataFrame, name: str) -> None:
    """Upsert each payment's newest status by id.  An older version never
    overwrites a newer one, and only the dates that change are rewritten."""
    merge_newest(spark, batch.select(*STATUS_COLUMNS, "txn_date"), name)


def streaming_latest_status(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each payment's current status as new versions stream in."""
    run = _run_dir(spark, "latest_status")
    name = target or f"{namespace}.stream_latest_status_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name.split(".", 1)[0])
    feed = stream_table(spark, data_dir, PAYMENTS, PAYMENT_SCHEMA, max_files_per_trigger)
    _run(
        feed.writeStream.foreachBatch(lambda batch, batch_id: merge_latest_status(spark, batch, name)),
        checkpoint or f"{run}/checkpoint",
    )
    return spark.table(name).select(*STATUS_COLUMNS)


# ---------------------------------------------------------------- merchant inbox


# Name buckets of the streamed collection: deletes and replaces match on the
# name, so a micro-batch rewrites only the buckets of the names it touches.
NAME_BUCKETS = 64


def name_bucket(name, buckets: int = NAME_BUCKETS):
    """The collection partition of a document name (NULL names included)."""
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def apply_inbox_batch(
    spark: SparkSession, batch: DataFrame, collection: str, kills: str, quarantine: str, buckets: int = NAME_BUCKETS
) -> None:
    """Apply one micro-batch of change requests to the stored collection.

    Kept state: the collection (partitioned by name bucket, each document
    with its insertion key) and the last delete key per name.  A document
    survives when no known delete of its name comes after its insertion, so
    requests may arrive in any order, and a replayed batch (same
    deterministic ids, same keys) changes nothing.  Only the name buckets
    that the batch deletes from or inserts into are read and rewritten.
    """
    checked = with_outcome(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = checked.where(F.col("outcome") != "ok").drop("_v")
        upsert_rows(spark, bad, quarantine, ["batch_no", "line_no"])
        new_kills, inserts = request_effects(checked)
        merged_kills = (
            spark.table(kills).unionByName(new_kills).groupBy("_name").agg(F.max("_kill").alias("_kill"))
        )
        kills_now = publish_table(spark, merged_kills, kills)
        inserts = inserts.withColumn("_bucket", name_bucket(F.col("name"), buckets))
        touched_df = new_kills.select(name_bucket(F.col("_name"), buckets).alias("_bucket")).unionByName(
            inserts.select("_bucket")
        )
        # At most NAME_BUCKETS small integers reach the driver.
        touched = {r[0] for r in touched_df.distinct().collect()}
        if not touched:
            return
        current = spark.table(collection).where(F.col("_bucket").isin(*touched))
        fresh = inserts.join(current.select("_id"), "_id", "left_anti")
        kept = surviving(current.unionByName(fresh), kills_now)
        replace_partitions(spark, kept, collection, "_bucket", touched)
    finally:
        checked.unpersist()


def streaming_inbox_apply(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the stored merchant collection current from the streamed inbox,
    starting from the merchant documents; each line takes effect once."""
    run = _run_dir(spark, "inbox")
    name = target or f"{namespace}.stream_merchants_{uuid.uuid4().hex[:8]}"
    ns = name.split(".", 1)[0]
    ensure_namespace(spark, ns)
    kills, quarantine = f"{name}_kills", f"{name}_quarantine"
    if not table_exists(spark, name):
        empty_kills, empty_inserts = request_effects(with_outcome(spark.createDataFrame([], INBOX_SCHEMA)))
        key_type = empty_inserts.schema["_ins"].dataType
        docs = read_merchants(spark, data_dir).select(
            *MERCHANT_COLUMNS, F.lit(None).cast(key_type).alias("_ins"), name_bucket(F.col("name")).alias("_bucket")
        )
        # The collection comes last: while it is missing, a restart builds both again.
        publish_table(spark, empty_kills, kills)
        create_partitioned(spark, docs, name, ["_bucket"])
    inbox = stream_table(spark, data_dir, INBOX, INBOX_SCHEMA, max_files_per_trigger)
    _run(
        inbox.writeStream.foreachBatch(
            lambda batch, batch_id: apply_inbox_batch(spark, batch, name, kills, quarantine)
        ),
        checkpoint or f"{run}/checkpoint",
    )
    return spark.table(name).select(*MERCHANT_COLUMNS)


# ---------------------------------------------------------------- expected-result SQL

STREAMING_BRONZE_INGEST_SQL = "SELECT * FROM payment_txns"
STREAMING_SILVER_SQL = f"WITH silver AS ({sqltext.SILVER}) SELECT * FROM silver"
STREAMING_DISTRICT_COUNTS_SQL = (
    f"WITH silver AS ({sqltext.SILVER}) SELECT district, count(*) AS txn_count, "
    f"{sqltext.round_exact('sum(amount)')} AS total_amount FROM silver GROUP BY district"
)
STREAMING_LATEST_STATUS_SQL = (
    "SELECT DISTINCT ON (txn_id) txn_id, status, amount, ingested_at FROM payment_txns "
    "ORDER BY txn_id, ingested_at DESC"
)
STREAMING_COMMISSION_BY_HOUR_SQL = (
    f"WITH silver AS ({sqltext.SILVER}), e AS (SELECT *, CAST(try_strptime(txn_date, '%Y-%m-%d') AS TIMESTAMP) "
    "+ to_hours(CAST(substring(txn_time, 1, 2) AS BIGINT)) AS window_start FROM silver "
    "WHERE regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]') "
    "AND regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL) "
    f"SELECT window_start, count(*) AS txn_count, {sqltext.round_exact('sum(commission)')} AS commission_total "
    "FROM e WHERE commission > 0 AND epoch_us(ingested_at) <= epoch_us(window_start) + CAST(25 AS BIGINT) * 3600000000 "
    "GROUP BY window_start"
)
