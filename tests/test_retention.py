"""Replaced table data goes, data in use and files of others stay."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.plans import collection, medallion
from paylake.sources.retention import remove_replaced
from paylake.sources.tables import create_partitioned, overwrite_partition, publish_table

GOLD = ("gold_top_districts", "gold_commission_by_hour")


def _ns() -> str:
    return f"keeptest_{uuid.uuid4().hex[:8]}"


def _files(df) -> list[str]:
    return [f.removeprefix("file://") for f in df.inputFiles()]


def test_cleanup_leaves_one_version(spark):
    ns = _ns()
    for _ in range(2):
        rows = medallion.replaced_data_cleanup(spark, data_dir("odd"), ns).collect()
        assert {r.table_name for r in rows} == {"bronze", "merchants"}
        assert all(r.row_count == r.stored_rows > 0 for r in rows)
    assert remove_replaced(spark) == 0


def test_files_of_others_stay(spark):
    name = f"{_ns()}.numbers"
    old = publish_table(spark, spark.range(10), name)
    folder = os.path.dirname(_files(old)[0])
    strangers = [os.path.join(folder, "notes.txt"), os.path.join(os.path.dirname(folder), "part-theirs.parquet")]
    for path in strangers:
        with open(path, "w") as out:
            out.write("made up")
    publish_table(spark, spark.range(3), name)
    assert remove_replaced(spark) > 0
    assert all(map(os.path.exists, strangers)) and os.listdir(folder) == ["notes.txt"]
    assert spark.table(name).count() == 3


def test_only_replaced_partitions_go(spark):
    name = f"{_ns()}.by_day"
    rows = spark.range(40).select("id", (F.col("id") % 4).cast("string").alias("day"))
    create_partitioned(spark, rows, name, ["day"])
    before = set(_files(spark.table(name)))
    overwrite_partition(spark, spark.range(5).withColumn("day", F.lit("2")), name, "day", "2")
    remove_replaced(spark)
    assert spark.table(name).count() == 35
    assert {f for f in before if not os.path.exists(f)} == {f for f in before if "day=2" in f}
    for day in "0123":
        overwrite_partition(spark, spark.range(1).withColumn("day", F.lit(day)), name, "day", day)
    remove_replaced(spark)
    assert spark.table(name).count() == 4 and not any(map(os.path.exists, before))


def test_partitions_with_odd_values_stay(spark):
    """Made-up values that file paths have to encode."""
    name, values = f"{_ns()}.odd_values", ["a b ", "50%", "x/y=z", "ñ", "a%20b", None]
    create_partitioned(spark, spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, kind string"), name, ["kind"])
    remove_replaced(spark)
    assert {r.kind for r in spark.table(name).collect()} == set(values)


def test_export_replaces_the_one_before(spark, scratch_dir):
    for _ in range(2):
        collection.merchant_snapshot_export(spark, data_dir("sf0.01"), scratch_dir, "keeptest_export")
    assert len(os.listdir(os.path.join(scratch_dir, "merchant_snapshot"))) == 1
    docs = collection.read_merchants(spark, data_dir("sf0.01"))
    assert spark.table("keeptest_export.merchant_snapshot").count() == docs.count()


@pytest.mark.parametrize("stop_after", [None, "bronze", "silver", "gold_top_districts"])
def test_erasure_equals_a_rebuild_without_the_payers(spark, monkeypatch, stop_after):
    ns, path, gone = _ns(), data_dir("odd"), ["USR0000000000", "USR0000000002", "nobody"]
    medallion.medallion_refresh(spark, path, ns)

    def publish_then_stop(session, df, name):
        publish_table(session, df, name)
        if name == f"{ns}.{stop_after}":
            raise InterruptedError

    if stop_after:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(medallion, "publish_table", publish_then_stop)
            medallion.erase_payers(spark, gone, ns)
    rows = {r.table_name: r for r in medallion.erase_payers(spark, gone, ns).collect()}
    assert stop_after or rows["bronze"].txn_before > rows["bronze"].txn_after

    left = medallion.read_payments(spark, path).where(~F.col("payer_id").isin(gone))
    medallion.store_bronze(spark, left, f"{ns}_want")
    medallion.store_silver(spark, f"{ns}_want")
    medallion.store_gold(spark, f"{ns}_want")
    for table in ("bronze", "silver", *GOLD):
        found = spark_rows(spark.table(f"{ns}.{table}"))
        assert_same_rows(found, spark_rows(spark.table(f"{ns}_want.{table}")))
        assert rows[table].txn_after == (sum(r[1] for r in found) if table in GOLD else len(found))
    home = os.path.dirname(os.path.dirname(_files(spark.table(f"{ns}.bronze"))[0]))
    stored = spark.read.option("mergeSchema", "true").parquet(*glob.glob(f"{os.path.dirname(home)}/*/v-*"))
    assert stored.where(F.col("payer_id").isin(gone)).isEmpty()
    again = medallion.erase_payers(spark, gone, ns).collect()
    assert all(r.txn_before == r.txn_after for r in again)


def test_erasure_counts_rows_while_it_rewrites_them(spark, monkeypatch):
    """Null payers and repeated rows stay; no scan only counts what is rewritten anyway."""
    ns = _ns()
    payers = ["a", "a", "b", "b", None]
    rows = spark.createDataFrame([(p, "Lima", 5.0) for p in payers], "payer_id string, district string, amount double")
    medallion.ensure_namespace(spark, ns)
    table = medallion.publish_table(spark, rows, f"{ns}.bronze")

    with monkeypatch.context() as patched:
        patched.setattr(type(table), "count", lambda _: pytest.fail("counted in a scan of its own"))
        assert medallion._erase(spark, f"{ns}.bronze", F.col("payer_id").isin(["a", "nobody"])) == (5, 3)
    assert sorted(str(r.payer_id) for r in spark.table(f"{ns}.bronze").collect()) == ["None", "b", "b"]
    assert medallion._erase(spark, f"{ns}.bronze", F.col("payer_id").isin(["a"])) == (3, 3)
