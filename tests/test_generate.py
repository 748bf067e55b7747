"""The synthetic feed: repeatable at any partition count, right distributions."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylake.operators.cleaning import to_silver
from paylake.sources.generate import generate_transactions
from paylake.sources.schemas import PAYMENT_SCHEMA


def test_same_rows_at_any_partition_count(spark):
    a = sorted(generate_transactions(spark, 3000, partitions=1).collect())
    b = sorted(generate_transactions(spark, 3000, partitions=7).collect())
    assert a == b
    assert generate_transactions(spark, 10, seed=1).collect() != generate_transactions(spark, 10, seed=2).collect()


def test_schema_and_distributions(spark):
    df = generate_transactions(spark, 40000)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in PAYMENT_SCHEMA.fields]
    s = df.agg(
        F.avg("amount").alias("mean"),
        F.avg(F.when(F.col("status") == "completed", 1).otherwise(0)).alias("completed"),
        F.avg(F.col("is_merchant").cast("int")).alias("merchant"),
        F.count_distinct("district").alias("districts"),
        F.min("txn_time").alias("tmin"),
        F.max("txn_time").alias("tmax"),
        F.count_if(F.col("txn_type") == "p2m").alias("p2m"),
        F.count_if(F.col("payee_tax_id").isNotNull()).alias("payees"),
    ).first()
    assert abs(s.mean - 45) < 1.5
    assert abs(s.completed - 0.90) < 0.01
    assert abs(s.merchant - 0.40) < 0.01
    assert s.districts == 10 and s.tmin >= "00:00" and s.tmax <= "23:59"
    assert s.p2m == s.payees
    first = df.orderBy("txn_id").first()
    assert (first.txn_id, first.txn_date) == ("TX000000000001", "2025-01-01")
    kept = to_silver(df).count()
    assert 0.88 * 40000 < kept < 0.92 * 40000
