"""Synthetic payment feed, generated on the executors.

Rows come from ``spark.range`` and every random draw is a hash of
(seed, column, row id), so a given seed yields the same rows at any
partition count and on any cluster, without a driver-side generator.  The
distributions follow the wallet's demo data: exponential amounts with mean
45, uniform payment kinds, districts and times, 90% completed payments, and
40% business payer accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.schemas import PAYMENT_COLUMNS, PAYMENT_SCHEMA

# Outcome labels with their probabilities.
STATUS_WEIGHTS = (("completed", 0.90), ("rejected", 0.07), ("pending", 0.03))
PAYMENT_KINDS = ("p2p", "p2m", "withdrawal", "topup")
DEFAULT_DISTRICTS = tuple(f"D{i}" for i in range(10))


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A draw in (0, 1) from the first 32 bits of md5(seed:column:id)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (bits + 0.5) / float(2**32)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """An integer in [lo, hi) from a uniform draw."""
    return (F.lit(lo) + F.floor(u * (hi - lo))).cast("bigint")


def pick(u: Column, values: Sequence[str]) -> Column:
    """A uniform choice among ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def pick_weighted(u: Column, weighted: Sequence[tuple[str, float]]) -> Column:
    """A choice by cumulative weights; repeated labels add up."""
    out = None
    acc = 0.0
    for label, weight in weighted:
        acc += weight
        out = F.when(u < acc, F.lit(label)) if out is None else out.when(u < acc, F.lit(label))
    return out.otherwise(F.lit(weighted[-1][0]))


def generate_transactions(
    spark: SparkSession,
    n: int = 2000,
    seed: int = 42,
    start: str = "2025-01-01 00:00:00",
    districts: Sequence[str] = DEFAULT_DISTRICTS,
    mean_amount: float = 45.0,
    payers: tuple[int, int] = (1000, 9999),
    merchant_share: float = 0.4,
    payees: int = 5000,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic raw payments with the feed's eleven columns.

    Dates step one hour per row from ``start``; times of day are drawn
    independently.  Person-to-merchant payments get a payee tax id from a
    pool of ``payees``; publication time is a few seconds after the event.
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    i = F.col("id")
    event = F.timestamp_add("HOUR", i, F.to_timestamp(F.lit(start)))
    kind = pick(uniform(seed, "txn_type", i), PAYMENT_KINDS)
    hour = uniform_int(uniform(seed, "hour", i), 0, 24)
    minute = uniform_int(uniform(seed, "minute", i), 0, 60)
    amount = F.bround(-F.lit(mean_amount) * F.log(uniform(seed, "amount", i)), 2)
    payee = F.format_string("20%09d", uniform_int(uniform(seed, "payee", i), 0, payees))
    cols = {
        "txn_id": F.format_string("TX%012d", i + 1),
        "txn_date": F.date_format(event, "yyyy-MM-dd"),
        "txn_time": F.format_string("%02d:%02d", hour, minute),
        "amount": amount,
        "txn_type": kind,
        "district": pick(uniform(seed, "district", i), districts),
        "status": pick_weighted(uniform(seed, "status", i), STATUS_WEIGHTS),
        "payer_id": F.format_string("USR%010d", uniform_int(uniform(seed, "payer", i), *payers)),
        "is_merchant": uniform(seed, "is_merchant", i) < merchant_share,
        "payee_tax_id": F.when(kind == "p2m", payee),
        "ingested_at": F.timestamp_add("SECOND", uniform_int(uniform(seed, "delay", i), 1, 120), event),
    }
    out = ids.select(*[cols[c].cast(PAYMENT_SCHEMA[c].dataType).alias(c) for c in PAYMENT_COLUMNS])
    return out
