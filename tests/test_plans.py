"""Physical plans: pushdown, pruning, no Python evaluation, few shuffles."""

from __future__ import annotations

import importlib
import inspect
import re

import pytest

from helpers import data_dir
from paylake.operators.cleaning import to_silver
from paylake.plans import payment_reports
from paylake.plans.payment_reports import tier_counts, top_districts_report
from paylake.sources.readers import read_payments


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_reaches_the_scan(spark):
    text = plan_text(to_silver(read_payments(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(amount), EqualTo(status,completed), GreaterThan(amount,0.0)]" in text


def test_tier_counts_read_two_columns(spark):
    text = plan_text(tier_counts(to_silver(read_payments(spark, data_dir("sf0.001")))))
    assert "ReadSchema: struct<amount:double,status:string>" in text


def test_top_districts_is_one_shuffle_and_a_top_k(spark):
    df = top_districts_report(to_silver(read_payments(spark, data_dir("sf0.001"))))
    text = plan_text(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in text


PURE_REPORTS = [
    name
    for name, fn in inspect.getmembers(payment_reports, inspect.isfunction)
    if fn.__module__ == payment_reports.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
]


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_reports_run_without_python_evaluation(spark, name):
    df = getattr(payment_reports, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize(
    "module", ["paylake.plans.merchants", "paylake.plans.merchant_payments", "paylake.plans.approx", "paylake.plans.inbox"]
)
def test_no_python_udfs_in_read_only_jobs(spark, module):
    mod = importlib.import_module(module)
    for name, fn in inspect.getmembers(mod, inspect.isfunction):
        if fn.__module__ != module or list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]:
            continue
        if name in ("merchant_inbox_parse", "merchant_inbox_apply"):
            continue
        text = plan_text(fn(spark, data_dir("sf0.001")))
        assert "EvalPython" not in text, name


def test_results_do_not_depend_on_partition_count(spark):
    from helpers import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(spark_rows(payment_reports.daily_district_summary(spark, data_dir("odd"))), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(spark_rows(payment_reports.daily_district_summary(spark, data_dir("odd"))), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize(
    "name", ["merchant_received_payments", "commission_by_merchant_type", "top_merchants_by_commission"]
)
def test_payments_meet_documents_only_after_aggregation(spark, name):
    from paylake.plans import merchant_payments

    text = plan_text(getattr(merchant_payments, name)(spark, data_dir("sf0.001")))
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    below_join = text[join_at:]
    assert re.search(r"HashAggregate\(keys=\[payee_tax_id#\d+\], functions=\[partial_", below_join)
    assert re.search(r"HashAggregate\(keys=\[payee_tax_id#\d+\], functions=\[(count|sum)\(", below_join)
