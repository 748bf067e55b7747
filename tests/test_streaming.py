"""Streaming jobs: stop and restart from the checkpoint, any batch sizes.

The feed is split into part files; the first run sees only some of them,
the restarted run (same checkpoint and target) sees the rest.  The final
result must equal the batch result over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.operators.cleaning import silver_rows, to_silver
from paylake.operators.newest import latest_versions
from paylake.sources.readers import read_inbox, read_merchants, read_payments
from paylake.streaming import jobs as S


def _split_copy(spark, df, out_dir, name, parts, order_col):
    """Write ``df`` as ``parts`` part files under out_dir/name.parquet, one
    append per part, so each lands as its own file."""
    path = os.path.join(out_dir, f"{name}.parquet")
    bucket = F.pmod(F.xxhash64(order_col), F.lit(parts))
    pieces = [df.where(bucket == i).coalesce(1) for i in range(parts)]
    return path, pieces


def _feed_in_two_steps(spark, scratch, run_job):
    feed = read_payments(spark, data_dir("odd"))
    path, pieces = _split_copy(spark, feed, scratch, "payment_txns", 4, "txn_id")
    for p in pieces[:2]:
        p.write.mode("append").parquet(path)
    run_job()
    for p in pieces[2:]:
        p.write.mode("append").parquet(path)
    return run_job()


def test_bronze_and_silver_restart_exactly_once(spark, scratch_dir):
    target, ckpt = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "ck_bronze")
    out = _feed_in_two_steps(
        spark, scratch_dir, lambda: S.streaming_bronze_ingest(spark, scratch_dir, target, ckpt, max_files_per_trigger=1)
    )
    want = read_payments(spark, data_dir("odd"))
    assert_same_rows(spark_rows(out), spark_rows(want))
    silver_target, silver_ckpt = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "ck_silver")
    silver = S.streaming_silver(spark, scratch_dir, silver_target, silver_ckpt, max_files_per_trigger=2)
    again = S.streaming_silver(spark, scratch_dir, silver_target, silver_ckpt)
    assert_same_rows(spark_rows(again), spark_rows(to_silver(want)))
    assert silver.count() == again.count()


def test_running_results_restart(spark, scratch_dir):
    ns = "streamtest"
    tag = uuid.uuid4().hex[:6]
    jobs = {
        "district": (S.streaming_district_counts, f"{ns}.district_{tag}"),
        "hour": (S.streaming_commission_by_hour, f"{ns}.hour_{tag}"),
        "status": (S.streaming_latest_status, f"{ns}.status_{tag}"),
    }
    results = {}
    for key, (job, target) in jobs.items():
        ckpt = os.path.join(scratch_dir, f"ck_{key}")
        sub = os.path.join(scratch_dir, key)
        results[key] = _feed_in_two_steps(
            spark, sub, lambda job=job, target=target, ckpt=ckpt, sub=sub: job(
                spark, sub, target=target, checkpoint=ckpt, max_files_per_trigger=1
            )
        )
    feed = read_payments(spark, data_dir("odd"))
    clean = silver_rows(feed)
    district_want = clean.groupBy("district").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("amount"), 2).alias("s"))
    got = results["district"].select("district", "txn_count", "total_amount")
    assert_same_rows(spark_rows(got), spark_rows(district_want))
    status_want = latest_versions(feed).select("txn_id", "status", "amount", "ingested_at")
    assert_same_rows(spark_rows(results["status"]), spark_rows(status_want))
    # The same feed in one batch, where no row can come after a newer one.
    whole = os.path.join(scratch_dir, "whole")
    feed.coalesce(1).write.parquet(os.path.join(whole, "payment_txns.parquet"))
    hour_want = S.streaming_commission_by_hour(
        spark, whole, target=f"{ns}.whole_{tag}", checkpoint=os.path.join(scratch_dir, "ck_whole")
    )
    assert hour_want.count() > 0
    assert_same_rows(spark_rows(results["hour"]), spark_rows(hour_want))


def test_inbox_batch_rewrites_only_touched_buckets(spark, scratch_dir):
    import datetime as dt

    from paylake.sources.schemas import INBOX_SCHEMA

    docs = read_merchants(spark, data_dir("sf0.001"))
    docs.write.parquet(os.path.join(scratch_dir, "merchant_docs.parquet"))
    read_inbox(spark, data_dir("sf0.001")).where("batch_no = 1").write.parquet(
        os.path.join(scratch_dir, "merchant_inbox.parquet")
    )
    target = f"streamtest.buckets_{uuid.uuid4().hex[:6]}"
    S.streaming_inbox_apply(spark, scratch_dir, target=target, checkpoint=os.path.join(scratch_dir, "ck"))
    victim = spark.table(target).where("name IS NOT NULL").orderBy("_id").first()
    bucket = spark.table(target).where(F.col("_id") == victim._id).first()._bucket
    before = {
        r._bucket: set(spark.table(target).where(F.col("_bucket") == r._bucket).inputFiles())
        for r in spark.table(target).select("_bucket").distinct().collect()
    }
    # A made-up delete request for one stored name.
    request = spark.createDataFrame(
        [(10_000_000, 99, dt.datetime(2025, 6, 30), "delete", victim.name, None)], INBOX_SCHEMA
    )
    S.apply_inbox_batch(spark, request, target, f"{target}_kills", f"{target}_quarantine")
    after = spark.table(target)
    assert after.where(F.col("name") == victim.name).count() == 0
    for b, files in before.items():
        if b != bucket:
            assert set(after.where(F.col("_bucket") == b).inputFiles()) == files
