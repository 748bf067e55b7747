"""The SQL texts of the gold reports equal the DataFrame versions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.plans import payment_reports, sql_reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gold_reports_in_sql(spark, scale):
    silver = payment_reports.silver_frame(spark, data_dir(scale))
    assert_same_rows(
        spark_rows(sql_reports.top_districts_sql(spark, silver)),
        spark_rows(payment_reports.top_districts_report(silver)),
        ordered=True,
    )
    assert_same_rows(
        spark_rows(sql_reports.commission_by_hour_sql(spark, silver)),
        spark_rows(payment_reports.commission_by_hour_report(silver)),
        ordered=True,
    )


def test_round_money_in_sql(spark):
    sql_reports.register_sql_functions(spark)
    values = [0.145, 0.135, 0.125, 11 * 0.015, -0.145, 2500.005, 1e-9, 123456.785, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.selectExpr("round_money(x)").collect()]
    want = [
        None if v is None else float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values
    ]
    assert got == want
    plan = df.selectExpr("round_money(x)")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
