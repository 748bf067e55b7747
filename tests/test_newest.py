"""Newest versions and exact copies are looked for after rows are dealt by id."""

from __future__ import annotations

import datetime

import pytest

from paylake.operators.newest import latest_versions, merge_newest
from paylake.plans.payment_reports import latest_txn_version, txn_exact_dedup
from paylake.sources.schemas import PAYMENT_SCHEMA
from paylake.sources.tables import ensure_namespace

NOON = datetime.datetime(2025, 3, 9, 12, tzinfo=datetime.UTC)


def version(txn, minute, status):
    published = NOON + datetime.timedelta(minutes=minute)
    return (txn, "2025-03-09", "11:58", 10.0, "p2p", None, status, "USR1", False, None, published)


ROWS = [version("A", 0, "pending"), version("A", 1, "completed"), version("A", 1, "completed"), version("B", 0, None)]


@pytest.mark.parametrize("job,expected", [(latest_txn_version, [ROWS[1], ROWS[3]]), (txn_exact_dedup, [ROWS[0], ROWS[1], ROWS[3]])])
def test_scanned_rows_are_not_held(spark, scratch_dir, job, expected):
    spark.createDataFrame(ROWS, PAYMENT_SCHEMA).write.parquet(f"{scratch_dir}/payment_txns.parquet")
    found = job(spark, scratch_dir)
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(expected, PAYMENT_SCHEMA).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange") :]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_each_id_is_dealt_once(spark):
    plan = latest_versions(spark.createDataFrame(ROWS, PAYMENT_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_columns_are_derived_from_newest_versions(spark):
    ensure_namespace(spark, "derived_columns")
    versions = spark.createDataFrame(ROWS, PAYMENT_SCHEMA)
    for _ in range(2):
        stored = merge_newest(spark, versions, "derived_columns.payments", lambda newest: newest.selectExpr("*", "upper(status) AS label"))
        assert sorted((r.txn_id, r.label) for r in stored.collect()) == [("A", "COMPLETED"), ("B", None)]
