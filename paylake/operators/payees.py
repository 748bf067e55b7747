"""Linking person-to-merchant payments to merchant documents.

A payee's document is the document with its tax id and the smallest _id.
Payments are heavily skewed by payee (one tax id can receive a tenth of all
merchant payments), and the merchant collection grows with the feed, so the
engine never joins raw payment rows to documents.  It first aggregates the
payments per payee (partial aggregation runs map-side, so the hot payee is
collapsed before any shuffle) and then joins two relations that each hold at
most one row per tax id.  Neither side is broadcast by force: when the
reduced payee side is small, adaptive execution turns the join into a
broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.payments import DEFAULT_RULES, SilverRules


def payee_documents(merchants: DataFrame, *fields: str) -> DataFrame:
    """One row per tax_id: the chosen document's ``_id`` and ``fields``.

    A ``row_number`` by smallest ``_id`` filtered to 1 runs as a partial
    group limit before the shuffle, so a tax id shared by many documents
    still sends one row per task."""
    w = Window.partitionBy("tax_id").orderBy(F.asc("_id"))
    return (
        merchants.where(F.col("tax_id").isNotNull())
        .select("tax_id", "_id", *fields)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def p2m_rows(silver: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Silver rows paying a merchant: the commission type and a payee tax id."""
    return silver.where(
        (F.col("txn_type") == F.lit(rules.commission_type)) & F.col("payee_tax_id").isNotNull()
    )
