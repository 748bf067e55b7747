"""Queries whose row order is part of the result, compared in order."""

from __future__ import annotations

import importlib

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

ORDERED = [
    ("paylake.plans.medallion", "top_districts"),
    ("paylake.plans.medallion", "commission_by_hour"),
    ("paylake.plans.payment_reports", "hourly_revenue_series"),
    ("paylake.plans.payment_reports", "top_payers"),
    ("paylake.plans.payment_reports", "silver_preview"),
    ("paylake.plans.merchant_payments", "top_merchants_by_commission"),
    ("paylake.plans.merchants", "premium_merchants"),
    ("paylake.plans.merchants", "merchant_type_report"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", ORDERED)
def test_order_matches(spark, scale, module, name):
    mod = importlib.import_module(module)
    path = data_dir(scale)
    got = spark_rows(getattr(mod, name)(spark, path))
    want = duck_rows(duck(path), getattr(mod, f"{name.upper()}_SQL"))
    assert_same_rows(got, want, ordered=True)
