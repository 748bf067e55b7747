"""Bursts and scores of payers on hand-worked rows."""

from __future__ import annotations

import datetime

from paylake.plans.payers import find_bursts, payer_merchant_pairs, payer_rfm_scores
from paylake.sources.schemas import PAYMENT_SCHEMA

NOON = datetime.datetime(2025, 3, 9, 12, tzinfo=datetime.UTC)


def payment(txn, day, time, payer="USR1", status="completed", amount=10.0, payee="20000000001", later=0):
    published = NOON + datetime.timedelta(minutes=later)
    return (txn, f"2025-03-{day:02d}", time, amount, "p2m", "Lima", status, payer, False, payee, published)


def test_bursts_cross_midnight_and_end_after_the_gap(spark):
    rows = [
        payment("A", 1, "23:56"),
        payment("B", 1, "23:59:59", status="rejected"),
        payment("C", 2, "0:04"),
        payment("C", 2, "0:04"),  # a copy
        payment("D", 2, "00:10"),  # six minutes later: alone
        payment("E", 2, "09:00", payer="USR2"),
        payment("F", 2, "09:00", payer="USR2"),
        payment("G", 2, "09:00", payer="USR2", status=None),
        payment("H", 2, "09:05", payer="USR2"),
        payment("H", 2, "11:00", payer="USR2", later=5),  # the newest version counts
        *[payment(f"X{i}", 3, time) for i, time in enumerate([None, "24:00", "9:5", "9:05:00", "09:05\n"])],
    ]
    found = {tuple(r) for r in find_bursts(spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect()}
    assert found == {
        ("USR1", "2025-03-01 23:56", "2025-03-02 00:04", 3, 1),
        ("USR2", "2025-03-02 09:00", "2025-03-02 09:00", 3, 0),
    }


def test_bursts_gather_no_runs(spark):
    feed = spark.createDataFrame([payment("A", 1, "10:00")], PAYMENT_SCHEMA)
    plan = find_bursts(feed)._jdf.queryExecution().executedPlan().toString()
    after_sorting = plan[: plan.index("Window")]
    assert "Aggregate" not in after_sorting


def test_scores_and_pairs_of_few_payers(spark, scratch_dir):
    rows = [payment(f"T{i}-{k}", 1 + i, "10:00", f"USR{i}", payee=f"M{k % 2}") for i in range(5) for k in range(1 + i // 2)]
    spark.createDataFrame(rows, PAYMENT_SCHEMA).write.parquet(f"{scratch_dir}/payment_txns.parquet")
    scores = {r.payer_id: tuple(r)[1:] for r in payer_rfm_scores(spark, scratch_dir, "few_payers").collect()}
    assert scores == {"USR0": (1, 1, 1), "USR1": (2, 1, 1), "USR2": (3, 3, 3), "USR3": (4, 3, 3), "USR4": (5, 5, 5)}
    pairs = {tuple(r) for r in payer_merchant_pairs(spark, scratch_dir).where("payer_id = 'USR4'").collect()}
    assert pairs == {("USR4", "M0", 2, 1, 2), ("USR4", "M1", 1, 0, 2)}


def test_no_payments(spark, scratch_dir):
    spark.createDataFrame([], PAYMENT_SCHEMA).write.parquet(f"{scratch_dir}/payment_txns.parquet")
    assert payer_rfm_scores(spark, scratch_dir, "no_payers").isEmpty()
    assert payer_merchant_pairs(spark, scratch_dir).isEmpty()
