"""The settlement ledger: corrections are new postings, closed days never change."""

from __future__ import annotations

import datetime
import uuid

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.plans.settlement import merchant_settlement_ledger, post_settlements
from paylake.sources.readers import read_payments
from paylake.sources.schemas import PAYMENT_SCHEMA

DAY = datetime.date(2025, 3, 15)


def at(day, hour=12):
    return datetime.datetime(2025, 3, day, hour, tzinfo=datetime.UTC)


def payment(txn, published, amount=100.0, status="completed", payee="20000000001"):
    return (txn, "2025-03-01", "10:00", amount, "p2m", "Lima", status, "USR1", False, payee, published)


def test_reversals_are_posted_on_the_day_of_the_correction(spark):
    rows = [
        payment("T1", at(1)),
        payment("T1", at(1)),  # a copy
        payment("T1", at(3), 80.0),
        payment("T1", at(5), 80.0, "rejected"),
        payment("T2", at(1), 0.1),
        payment("T2", at(1, 13), 0.1),  # reversed and credited again on one day
        payment("T3", at(2), payee=None),
    ]
    ledger = post_settlements(spark, spark.createDataFrame(rows, PAYMENT_SCHEMA), f"ledger_{uuid.uuid4().hex[:8]}.book")
    found = {r.posting_date.day: tuple(r)[2:] for r in ledger.collect()}
    assert found == {1: (100.2, 0.1, 1.5, 98.6), 3: (80.0, 100.0, -0.3, -19.7), 5: (0.0, 80.0, -1.2, -78.8)}


def test_day_by_day_posting_equals_one_run(spark):
    feed, book = read_payments(spark, data_dir("odd")), f"ledger_{uuid.uuid4().hex[:8]}.book"
    published = feed.where(f"ingested_at < timestamp'{DAY + datetime.timedelta(1)} 00:00:00'")
    early = post_settlements(spark, published, book, DAY)
    closed, files = spark_rows(early), set(early.inputFiles())
    whole = spark_rows(post_settlements(spark, feed, book))
    assert len(whole) > len(closed) > 0
    assert files <= set(spark.table(book).inputFiles())
    assert_same_rows([r for r in whole if r[1] <= DAY], closed)
    assert_same_rows(whole, spark_rows(merchant_settlement_ledger(spark, data_dir("odd"), f"ledger_{uuid.uuid4().hex[:8]}")))
    files = set(spark.table(book).inputFiles())
    assert_same_rows(spark_rows(post_settlements(spark, feed, book)), whole)
    assert set(spark.table(book).inputFiles()) == files
