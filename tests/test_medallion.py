"""Stored tables: reruns, failed writes, partition refresh, merge batches."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.operators import newest
from paylake.plans import medallion
from paylake.sources.schemas import PAYMENT_SCHEMA
from paylake.sources.tables import publish_table, replace_partitions


def _ns() -> str:
    return f"medtest_{uuid.uuid4().hex[:8]}"


def test_rerun_replaces_tables(spark):
    ns, path = _ns(), data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in medallion.medallion_refresh(spark, path, ns).collect()}
    second = {r.table_name: r.row_count for r in medallion.medallion_refresh(spark, path, ns).collect()}
    assert first == second
    assert spark.table(f"{ns}.bronze").count() == first["bronze"]


def test_failed_write_keeps_previous_table(spark):
    ns = _ns()
    name = f"{ns}.numbers"
    publish_table(spark, spark.range(10), name)
    failing = spark.range(10).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        publish_table(spark, failing, name)
    assert spark.table(name).count() == 10


def test_daily_refresh_touches_one_partition(spark):
    ns, path = _ns(), data_dir("odd")
    day_a = medallion.daily_incremental_refresh(spark, path, "2025-03-15", ns)
    table = spark.table(f"{ns}.silver_by_date")
    other_before = spark_rows(table.where("txn_date = '2025-03-16'"))
    files_before = set(table.where("txn_date = '2025-03-16'").inputFiles())
    again = medallion.daily_incremental_refresh(spark, path, "2025-03-15", ns)
    assert_same_rows(spark_rows(again), spark_rows(day_a))
    after = spark.table(f"{ns}.silver_by_date").where("txn_date = '2025-03-16'")
    assert set(after.inputFiles()) == files_before
    assert_same_rows(spark_rows(after), other_before)


def test_upsert_merge_ignores_batch_split(spark):
    path = data_dir("odd")
    one = spark_rows(medallion.silver_upsert_merge(spark, path, _ns(), batches=1))
    ns = _ns()
    four = spark_rows(medallion.silver_upsert_merge(spark, path, ns, batches=4))
    assert_same_rows(one, four)
    assert_same_rows(spark_rows(spark.table(f"{ns}.silver_merged")), one)


def test_merge_goes_on_from_the_stored_table(spark):
    ns, feed = _ns(), medallion.read_payments(spark, data_dir("odd"))
    name = f"{ns}.newest"
    medallion.merge_silver(spark, feed.where("ingested_at < timestamp'2025-05-20 00:00:00'"), name)
    files = set(spark.table(name).inputFiles())
    silver = medallion.merge_silver(spark, feed.where("ingested_at >= timestamp'2025-05-20 00:00:00'"), name)
    assert files & set(spark.table(name).inputFiles())
    assert_same_rows(spark_rows(silver), spark_rows(medallion.silver_upsert_merge(spark, data_dir("odd"), _ns())))
    files = set(spark.table(name).inputFiles())
    medallion.merge_silver(spark, feed.where("ingested_at < timestamp'2025-04-01 00:00:00'"), name)
    assert set(spark.table(name).inputFiles()) == files


def test_stopped_merge_is_put_right_by_its_batch(spark, monkeypatch):
    """A made-up payment moves to another date, and the merge stops between the two."""
    name = f"{_ns()}.newest"
    row = ("10:00", 5.0, "p2p", "Lima", "completed", "USR1", False, None)
    old = ("T1", "2025-03-02", *row, datetime(2025, 3, 2, tzinfo=UTC))
    new = ("T1", "2025-03-01", *row, datetime(2025, 3, 3, tzinfo=UTC))
    other = ("T2", "2025-03-02", *row, datetime(2025, 3, 2, tzinfo=UTC))
    medallion.merge_silver(spark, spark.createDataFrame([old, other], PAYMENT_SCHEMA), name)
    batch = spark.createDataFrame([new], PAYMENT_SCHEMA)

    def first_date_only(session, df, table, column, values):
        replace_partitions(session, df.where(F.col(column) == min(values)), table, column, {min(values)})
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(newest, "replace_partitions", first_date_only)
        medallion.merge_silver(spark, batch, name)
    silver = medallion.merge_silver(spark, batch, name)
    assert sorted((r.txn_id, r.txn_date) for r in silver.collect()) == [("T1", "2025-03-01"), ("T2", "2025-03-02")]
