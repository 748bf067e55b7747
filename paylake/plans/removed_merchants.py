"""Payments that still go to merchants which change requests have removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.payments import DEFAULT_RULES, is_clean, utc_date
from paylake.functions.rounding import cents
from paylake.operators.newest import latest_versions
from paylake.plans.inbox import store_checked
from paylake.plans.inbox_history import name_key, touched_names, with_generations
from paylake.sources.readers import read_merchants, read_payments
from paylake.sources.tables import DEFAULT_NAMESPACE


def removed_tax_ids(merchants: DataFrame, checked: DataFrame) -> DataFrame:
    """(tax_id, line_no): tax ids that no document holds any more, with the last request
    that deleted one holding it."""
    originals = merchants.select(name_key(F.col("name")).alias("name_key"), "tax_id")
    events = with_generations(touched_names(checked), originals, ["line_no"])
    inserted = events.where("adds = 1").select("name_key", "generation", "line_no")
    inserted = inserted.join(checked.select("line_no", F.col("doc.tax_id").alias("tax_id")), "line_no")
    documents = originals.withColumn("generation", F.lit(0).cast("long")).unionByName(inserted.drop("line_no"))
    documents = documents.where("tax_id IS NOT NULL").distinct()
    # The delete that opens a generation removes the documents of the one before.
    deletes = events.where("deletes = 1").select(
        "name_key", (F.col("generation") - 1).alias("generation"), F.struct("batch_no", "line_no").alias("request")
    )
    fates = documents.join(deletes, ["name_key", "generation"], "left").groupBy("tax_id")
    fates = fates.agg(F.max("request").alias("request"), F.bool_or(F.col("request").isNull()).alias("held"))
    return fates.where("NOT held").select("tax_id", "request.line_no")


def later_payments(feed: DataFrame, merchants: DataFrame, checked: DataFrame) -> DataFrame:
    """Clean merchant payments to removed tax ids, dated after the day of the removal.

    Payments are added up per payee and day before they meet the removals.
    """
    requests = checked.select(
        "line_no", utc_date(F.col("received_at")).alias("removed_date"), F.col("doc.tax_id").alias("new_tax_id")
    )
    removed = removed_tax_ids(merchants, checked).join(requests, "line_no")
    newest = latest_versions(feed.select("txn_id", "ingested_at", "txn_date", "payee_tax_id", "txn_type", "status", "amount"))
    paid = newest.where(is_clean() & (F.col("txn_type") == DEFAULT_RULES.commission_type))
    paid = paid.groupBy(F.col("payee_tax_id").alias("tax_id"), "txn_date").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(cents(F.col("amount"))).alias("money")
    )
    late = paid.join(removed, "tax_id").where(F.col("txn_date") > F.col("removed_date").cast("string"))
    return late.groupBy("tax_id", F.col("line_no").alias("removed_line"), "removed_date", "new_tax_id").agg(
        F.sum("payments").alias("payment_count"),
        (F.sum("money") / 100).alias("total_amount"),
        F.max("txn_date").alias("last_date"),
    )


def payments_to_removed_merchants(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Removed merchants that customers still pay, with the tax id that replaced them.

    The inbox applies to the merchant documents as in ``merchant_inbox_apply``.
    """
    checked = store_checked(spark, data_dir, namespace)
    return later_payments(read_payments(spark, data_dir), read_merchants(spark, data_dir), checked)
