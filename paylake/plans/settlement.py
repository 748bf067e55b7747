"""What merchants are owed: an append-only ledger of daily postings.

A clean merchant payment is credited to its payee on the day it was published.
When a later version of the payment is published, whatever it says, the earlier
one is reversed in full on that day, and the new one credited if it is clean.
Days that were posted before are thus never touched: a correction is a posting
of its own day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.payments import DEFAULT_RULES, SilverRules, commission, is_clean, utc_date
from paylake.functions.rounding import cents
from paylake.plans.sqltext import COMMISSION, round_exact
from paylake.sources.readers import feed_key, read_payments
from paylake.sources.tables import DEFAULT_NAMESPACE, create_partitioned, replace_partitions, table_exists

LEDGER_COLUMNS = ["payee_tax_id", "posting_date", "credited_amount", "reversed_amount", "commission_total", "payout"]


def postings(
    feed: DataFrame, after: datetime.date | None = None, through: datetime.date | None = None, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Ledger rows of the days past ``after``, up to and including ``through``.

    One row per payee and day with a credit or a reversal, also when they cancel
    out.  Copies of a version count once.  Sums are exact: they add whole cents.
    """
    versions = feed.select("txn_id", "ingested_at", "status", "amount", "txn_type", "payee_tax_id")
    day = utc_date(F.col("ingested_at"))
    if after is not None:
        # Only payments with a version in these days can have a posting in them.
        moved = versions.where(day > F.lit(after)).select("txn_id").distinct()
        versions = versions.join(moved, "txn_id", "left_semi")
    following = F.lead("ingested_at").over(Window.partitionBy("txn_id").orderBy("ingested_at"))
    versions = versions.withColumn("next_at", following)
    # Copies share their publication time; the last of them stands for all.
    counted = (
        (F.col("next_at").isNull() | (F.col("next_at") > F.col("ingested_at")))
        & is_clean(rules)
        & (F.col("txn_type") == rules.commission_type)
        & F.col("payee_tax_id").isNotNull()
    )
    fee = cents(commission(F.col("amount"), F.col("txn_type"), rules))
    amounts = versions.where(counted).select(
        "payee_tax_id", "ingested_at", "next_at", cents(F.col("amount")).alias("amount"), fee.alias("fee")
    )
    nothing = F.lit(0).cast("long")
    credit = F.struct(
        day.alias("posting_date"), F.col("amount").alias("credited"), nothing.alias("reversed"), F.col("fee").alias("fee")
    )
    reversal = F.struct(
        utc_date(F.col("next_at")).alias("posting_date"),
        nothing.alias("credited"),
        F.col("amount").alias("reversed"),
        (-F.col("fee")).alias("fee"),
    )
    posted = amounts.select("payee_tax_id", F.inline(F.array(credit, reversal))).where("posting_date IS NOT NULL")
    if after is not None:
        posted = posted.where(F.col("posting_date") > F.lit(after))
    if through is not None:
        posted = posted.where(F.col("posting_date") <= F.lit(through))
    totals = posted.groupBy("payee_tax_id", "posting_date").agg(
        *[F.sum(c).alias(c) for c in ("credited", "reversed", "fee")]
    )
    return totals.select(
        "payee_tax_id",
        "posting_date",
        (F.col("credited") / 100).alias("credited_amount"),
        (F.col("reversed") / 100).alias("reversed_amount"),
        (F.col("fee") / 100).alias("commission_total"),
        ((F.col("credited") - F.col("reversed") - F.col("fee")) / 100).alias("payout"),
    )


def post_settlements(spark: SparkSession, feed: DataFrame, ledger: str, through: datetime.date | None = None) -> DataFrame:
    """Post every day of the feed that the table ``ledger`` doesn't have yet.

    Pass the last complete day as ``through``; by default the feed is taken to
    end with one.  Days are added in order, each once: a rerun posts nothing, and
    one after a stop goes on where the last one ended.
    """
    if not table_exists(spark, ledger):
        create_partitioned(spark, postings(feed, through=through), ledger, ["posting_date"])
    else:
        last = spark.table(ledger).agg(F.max("posting_date")).first()[0]
        fresh = postings(feed, last, through)
        days = {row[0] for row in fresh.select("posting_date").distinct().collect()}
        replace_partitions(spark, fresh, ledger, "posting_date", days)
    return spark.table(ledger).select(*LEDGER_COLUMNS)


def merchant_settlement_ledger(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE, ledger: str | None = None
) -> DataFrame:
    """Post what every merchant is owed per day; the whole ledger.

    Each feed folder has a ledger of its own unless ``ledger`` names one.
    """
    ledger = ledger or f"{namespace}.settlement_ledger_{feed_key(data_dir)}"
    return post_settlements(spark, read_payments(spark, data_dir), ledger)


MERCHANT_SETTLEMENT_LEDGER_SQL = f"""
WITH versions AS (
    SELECT *, lead(ingested_at) OVER (PARTITION BY txn_id ORDER BY ingested_at) AS next_at
    FROM (SELECT DISTINCT * FROM payment_txns)
), counted AS (
    SELECT *, {COMMISSION} AS fee FROM versions
    WHERE status = 'completed' AND amount > 0 AND txn_type = 'p2m' AND payee_tax_id IS NOT NULL
), posted AS (
    SELECT payee_tax_id, CAST(ingested_at AS DATE) AS posting_date, amount AS credited, 0 AS reversed, fee FROM counted
    UNION ALL
    SELECT payee_tax_id, CAST(next_at AS DATE), 0, amount, -fee FROM counted WHERE next_at IS NOT NULL
)
SELECT payee_tax_id, posting_date, {round_exact('sum(credited)')} AS credited_amount,
    {round_exact('sum(reversed)')} AS reversed_amount, round(sum(fee), 2) AS commission_total,
    round(sum(credited) - sum(reversed) - sum(fee), 2) AS payout
FROM posted GROUP BY payee_tax_id, posting_date
"""
