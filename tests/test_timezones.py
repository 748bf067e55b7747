"""Results must not depend on the session time zone: dates and times in the
feed are UTC, and day arithmetic uses epoch days and epoch seconds."""

from __future__ import annotations

import importlib

import pytest

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("paylake.plans.payment_reports", "late_arrival_report"),
    ("paylake.plans.payment_reports", "payer_inactivity_gaps"),
    ("paylake.plans.payment_reports", "rolling_7day_commission"),
    ("paylake.plans.medallion", "bronze_quarantine"),
    ("paylake.streaming.jobs", "streaming_commission_by_hour"),
]


@pytest.mark.parametrize("zone", ["America/Lima", "Asia/Kolkata"])
@pytest.mark.parametrize("module,name", CASES)
def test_same_result_in_other_zones(spark, zone, module, name):
    mod = importlib.import_module(module)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark_rows(getattr(mod, name)(spark, data_dir("odd")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duck_rows(duck(data_dir("odd")), getattr(mod, f"{name.upper()}_SQL")))
