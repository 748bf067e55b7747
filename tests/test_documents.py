"""Merchant searches on a hand-built collection, and collection mutations."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from paylake.operators.documents import append_documents, conform, delete_matching, with_new_ids
from paylake.plans.collection import (
    delete_documents,
    insert_documents,
    read_collection,
    reload_collection,
    replace_documents,
    sample_document,
    store_collection,
)
from paylake.plans.merchants import (
    by_type_of,
    find_one,
    high_value_delivery_of,
    premium_merchants_of,
    type_report_of,
)
from paylake.sources.schemas import MERCHANT_SCHEMA

FIELDS = [f.name for f in MERCHANT_SCHEMA.fields]


def doc(**kw):
    return tuple(kw.get(f) for f in FIELDS)


def five_merchants():
    # Made up for the test: two types twice, one merchant closed and one outside Lima.
    return [
        doc(_id="a1", tax_id="10000000001", name="Shop One", merchant_type="grocery", department="Cusco",
            rating=3.1, is_active=True, monthly_amount=10800.0, accepts_delivery=True, categories=["bread"]),
        doc(_id="a2", tax_id="20000000002", name="Fish Place", merchant_type="restaurant", department="Lima",
            rating=4.9, is_active=False, monthly_amount=15250.0, accepts_delivery=True, menu=[("stew", 19.5)]),
        doc(_id="a3", tax_id="10000000003", name="Corner Pharmacy", merchant_type="pharmacy", department="Lima",
            rating=4.4, is_active=True, monthly_amount=9100.0, accepts_delivery=False),
        doc(_id="a4", tax_id="10000000004", name="Night Grocer", merchant_type="grocery", department="Lima",
            rating=4.7, is_active=True, monthly_amount=10400.5, accepts_delivery=True),
        doc(_id="a5", tax_id="20000000005", name="Hill Diner", merchant_type="restaurant", department="Lima",
            rating=2.6, is_active=True, monthly_amount=640.0, accepts_delivery=None, table_capacity=8),
    ]


@pytest.fixture()
def merchants(spark):
    return spark.createDataFrame(five_merchants(), MERCHANT_SCHEMA)


def test_premium_best_first(merchants):
    assert [r.merchant_type for r in premium_merchants_of(merchants).collect()] == ["grocery", "pharmacy"]


def test_high_value_delivery(merchants):
    got = sorted(r.name for r in high_value_delivery_of(merchants).collect())
    assert got == ["Fish Place", "Night Grocer"]


def test_by_type(merchants):
    assert sorted(r.merchant_type for r in by_type_of(merchants).collect()) == ["grocery", "grocery", "pharmacy"]


def test_type_report_order_and_values(merchants):
    got = [tuple(r) for r in type_report_of(merchants).collect()]
    assert got == [
        ("grocery", 1, 10400.5, 4.7, 1),
        ("pharmacy", 1, 9100.0, 4.4, 0),
        ("restaurant", 1, 640.0, 2.6, 0),
    ]


def test_thresholds_are_strict(spark):
    rows = [
        doc(_id="b1", tax_id="1", name="x", merchant_type="grocery", rating=4.3, is_active=True,
            department="Lima", accepts_delivery=True, monthly_amount=10000.0),
        doc(_id="b2", tax_id="2", name="y", merchant_type="pharmacy", rating=5.0, is_active=False,
            department="Lima", accepts_delivery=True, monthly_amount=20000.0),
    ]
    m = spark.createDataFrame(rows, MERCHANT_SCHEMA)
    assert premium_merchants_of(m).count() == 0
    assert [r.name for r in high_value_delivery_of(m).collect()] == ["y"]
    assert [r.name for r in by_type_of(m).collect()] == ["x", "y"]
    assert type_report_of(m).where("merchant_type = 'pharmacy'").count() == 0


def test_type_report_empty_measures(spark):
    rows = [doc(_id="c1", tax_id="1", merchant_type="taxi", is_active=True, department="Lima")]
    got = type_report_of(spark.createDataFrame(rows, MERCHANT_SCHEMA)).first()
    assert (got.total_billing, got.avg_rating, got.delivery_count) == (0.0, None, 0)


def test_delete_keeps_documents_lacking_the_field(merchants):
    with_null = merchants.union(merchants.limit(1).withColumn("name", F.lit(None).cast("string")).withColumn("_id", F.lit("z")))
    kept = delete_matching(with_null, F.col("name") == "Shop One")
    assert kept.count() == 5 and kept.where("name IS NULL").count() == 1


def _name(prefix="t"):
    return f"casetest.{prefix}_{uuid.uuid4().hex[:8]}"


def test_delete_from_missing_collection_is_no_error(spark):
    assert delete_documents(spark, _name(), F.col("name") == "x").count() == 0


def test_replace_key_with_two_rows(spark, merchants):
    name = _name()
    twice = merchants.union(merchants.where("_id = 'a1'").withColumn("_id", F.lit("a1b")))
    store_collection(spark, twice, name)
    new = merchants.where("_id = 'a1'").withColumn("_id", F.lit("new")).withColumn("monthly_amount", F.lit(1.0))
    out = replace_documents(spark, name, new, "name")
    hits = out.where("name = 'Shop One'").collect()
    assert [(r._id, r.monthly_amount) for r in hits] == [("new", 1.0)]
    assert out.count() == 5
    again = replace_documents(spark, name, new, "name")
    assert again.count() == 5


def test_identical_documents_get_distinct_ids(spark, merchants):
    one = merchants.limit(1)
    loaded = reload_collection(spark, one.union(one), _name())
    ids = [r._id for r in loaded.collect()]
    assert len(ids) == 2 and len(set(ids)) == 2
    reloaded = reload_collection(spark, one.union(one), _name())
    assert reloaded.count() == 2


def test_append_new_field_adds_column(spark, merchants):
    name = _name()
    store_collection(spark, merchants, name)
    extra = merchants.limit(1).withColumn("_id", F.lit("n1")).withColumn("loyalty_tier", F.lit("gold"))
    out = insert_documents(spark, name, extra)
    assert "loyalty_tier" in out.columns
    assert out.where("loyalty_tier IS NULL").count() == 5
    assert out.where("loyalty_tier = 'gold'").count() == 1


def test_append_conflicting_type_is_rejected_and_table_unchanged(spark, merchants):
    name = _name()
    store_collection(spark, merchants, name)
    bad = merchants.limit(1).withColumn("rating", F.lit("4.5"))
    with pytest.raises(TypeError):
        insert_documents(spark, name, bad)
    assert read_collection(spark, name).count() == 5
    with pytest.raises(TypeError):
        append_documents(merchants, bad)


def test_find_one(merchants):
    assert find_one(merchants, "name", "Nobody").count() == 0
    dup = merchants.union(merchants.where("_id = 'a3'").withColumn("_id", F.lit("a0")))
    assert [r._id for r in find_one(dup, "name", "Corner Pharmacy").collect()] == ["a0"]


def test_new_ids_are_stable_for_the_same_tag(merchants):
    a = sorted(r._id for r in with_new_ids(merchants, "t").collect())
    b = sorted(r._id for r in with_new_ids(merchants, "t").collect())
    assert a == b and len(set(a)) == 5


def test_repeated_replacement_from_empty_collection_leaves_one(spark):
    name = _name()
    for i in range(3):
        doc = conform(sample_document(spark).withColumn("_id", F.lit(f"s{i}")), MERCHANT_SCHEMA)
        out = replace_documents(spark, name, doc, "name")
    rows = out.collect()
    assert len(rows) == 1 and rows[0]._id == "s2" and rows[0].environment == "local_test"
