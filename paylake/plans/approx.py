"""Approximate statistics over clean payments.

Sketches (HLL sketches for distinct counts, Greenwald-Khanna summaries for
quantiles) merge map-side, so each group costs a bounded buffer however
many payments or payers it has.  The HLL sketch keeps small groups in an
exact list or set of hashed coupons and switches to registers only when a
group grows, so tiny groups are counted exactly and large ones within about
one percent.  Heavy payers are found exactly: per-payer
counts are one partial-aggregated shuffle, and the threshold is a scalar
subquery, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.plans.payment_reports import silver_frame

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2^14) = 0.8%, so five percent is six standard errors out.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str):
    """Estimated number of distinct values of ``col`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_payers_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact clean payment count and approximate distinct payers per district."""
    return (
        silver_frame(spark, data_dir)
        .groupBy("district")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            approx_distinct("payer_id").alias("approx_payers"),
        )
    )


def approx_daily_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact clean payment count and approximate distinct payers per day."""
    return (
        silver_frame(spark, data_dir)
        .groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            approx_distinct("payer_id").alias("approx_payers"),
        )
    )


def approx_amount_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per amount tier."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = silver_frame(spark, data_dir).groupBy("amount_tier").agg(
        F.count(F.lit(1)).alias("txn_count"), q.alias("_q")
    )
    return per.select(
        "amount_tier",
        "txn_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_payers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Payers making at least ``share`` of all clean payments, with counts.

    The counts are exact (they meet any approximate bound); the total is a
    scalar subquery evaluated once."""
    silver = silver_frame(spark, data_dir)
    total = silver.select(F.count(F.lit(1))).scalar()
    per = silver.groupBy("payer_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return per.where(F.col("approx_count") >= F.lit(share) * total)
