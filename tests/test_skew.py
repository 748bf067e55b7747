"""Hot keys: one payer, one payee and one district each hold a third of
the payments.  The skew-sensitive queries must still match their SQL."""

from __future__ import annotations

import importlib
import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from paylake.sources.generate import generate_transactions

QUERIES = [
    ("paylake.plans.payment_reports", "top_payers_by_district"),
    ("paylake.plans.payment_reports", "payer_activity"),
    ("paylake.plans.payment_reports", "payer_inactivity_gaps"),
    ("paylake.plans.payment_reports", "median_ticket_by_district"),
    ("paylake.plans.payment_reports", "amount_outliers"),
    ("paylake.plans.payment_reports", "monthly_active_payers"),
    ("paylake.plans.merchant_payments", "merchant_received_payments"),
    ("paylake.plans.merchant_payments", "merchant_home_district_share"),
    ("paylake.plans.merchant_payments", "commission_by_merchant_type"),
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    feed = generate_transactions(spark, 30000, seed=7, payees=200, partitions=6)
    third = F.pmod(F.xxhash64("txn_id"), F.lit(3)) == 0
    # Hot payer, payee and district, made up for the test.
    feed = (
        feed.withColumn("payer_id", F.when(third, F.lit("USR0000000000")).otherwise(F.col("payer_id")))
        .withColumn(
            "payee_tax_id",
            F.when(F.col("payee_tax_id").isNotNull() & third, F.lit("20000000000")).otherwise(F.col("payee_tax_id")),
        )
        .withColumn("district", F.when(third, F.lit("D0")).otherwise(F.col("district")))
    )
    feed.write.parquet(os.path.join(out, "payment_txns.parquet"))
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "merchant_docs.parquet"))
    generated_ids = F.format_string("20%09d", F.pmod(F.xxhash64("_id"), F.lit(200)))
    docs.withColumn("tax_id", generated_ids).write.parquet(os.path.join(out, "merchant_docs.parquet"))
    shutil.copy(os.path.join(data_dir("sf0.001"), "district_ref.parquet"), os.path.join(out, "district_ref.parquet"))
    return out


@pytest.mark.parametrize("module,name", QUERIES)
def test_hot_keys(spark, skewed_dir, module, name):
    mod = importlib.import_module(module)
    got = spark_rows(getattr(mod, name)(spark, skewed_dir))
    assert_same_rows(got, duck_rows(duck(skewed_dir), getattr(mod, f"{name.upper()}_SQL")))
