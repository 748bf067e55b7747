"""Exact round trips: what is stored or exported reads back unchanged."""

from __future__ import annotations

import uuid

import pytest

from helpers import assert_same_rows, data_dir, spark_rows
from paylake.plans import collection, medallion
from paylake.sources.readers import read_merchants, read_payments
from paylake.sources.schemas import MERCHANT_COLUMNS, PAYMENT_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_export_keeps_every_document(spark, scale):
    ns = f"rt_{uuid.uuid4().hex[:8]}"
    counts = collection.merchant_snapshot_export(spark, data_dir(scale), namespace=ns)
    back = spark.table(f"{ns}.merchant_snapshot").select(*MERCHANT_COLUMNS)
    original = read_merchants(spark, data_dir(scale))
    assert_same_rows(spark_rows(back), spark_rows(original))
    assert sum(r.doc_count for r in counts.collect()) == original.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reload_keeps_every_field_but_the_id(spark, scale):
    ns = f"rt_{uuid.uuid4().hex[:8]}"
    stored = collection.merchant_reload(spark, data_dir(scale), namespace=ns)
    body = [c for c in MERCHANT_COLUMNS if c != "_id"]
    original = read_merchants(spark, data_dir(scale))
    assert_same_rows(spark_rows(stored.select(*body)), spark_rows(original.select(*body)))
    ids = [r._id for r in stored.select("_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    old_ids = {r._id for r in original.select("_id").collect()}
    assert not (set(ids) & old_ids)


def test_bronze_keeps_text_bytes(spark):
    ns = f"rt_{uuid.uuid4().hex[:8]}"
    stored = medallion.bronze_ingest(spark, data_dir("odd"), ns)
    assert_same_rows(spark_rows(stored.select(*PAYMENT_COLUMNS)), spark_rows(read_payments(spark, data_dir("odd"))))
