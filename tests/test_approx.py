"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from paylake.plans import approx
from paylake.plans.payment_reports import silver_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_payers_within_five_percent(spark, scale):
    silver = silver_frame(spark, data_dir(scale))
    for key, job in [
        ("district", approx.approx_distinct_payers_by_district),
        ("txn_date", approx.approx_daily_distinct_payers),
    ]:
        exact = {
            r[0]: (r[1], r[2])
            for r in silver.groupBy(key).agg(F.count_distinct("payer_id"), F.count(F.lit(1))).collect()
        }
        got = job(spark, data_dir(scale)).collect()
        assert len(got) == len(exact)
        for r in got:
            payers, rows = exact[r[key]]
            assert r.txn_count == rows
            assert abs(r.approx_payers - payers) <= 0.05 * payers, (key, r[key])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    silver = silver_frame(spark, data_dir(scale))
    amounts: dict[str, list[float]] = {}
    for r in silver.select("amount_tier", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx.approx_amount_quantiles_by_tier(spark, data_dir(scale)).collect():
        values = sorted(amounts[r.amount_tier])
        n = len(values)
        assert r.txn_count == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_payers(spark, scale):
    silver = silver_frame(spark, data_dir(scale))
    n = silver.count()
    counts = {r[0]: r[1] for r in silver.groupBy("payer_id").count().collect()}
    got = {r.payer_id: r.approx_count for r in approx.approx_heavy_payers(spark, data_dir(scale)).collect()}
    for payer, c in counts.items():
        if c >= 0.01 * n:
            assert payer in got
        if c < 0.005 * n:
            assert payer not in got
    for payer, c in got.items():
        assert abs(c - counts[payer]) <= 0.005 * n
