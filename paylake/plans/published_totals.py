"""District totals as they stood at the end of every day.

The feed arrives in daily batches.  A batch changes the totals by its new payments
and by the difference that its revisions make; the sums go on from the figures
published last.  Figures of earlier days are never written again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.payments import is_clean, utc_date
from paylake.functions.rounding import cents
from paylake.sources.readers import feed_key, read_payments
from paylake.sources.tables import DEFAULT_NAMESPACE, create_partitioned, replace_partitions, table_exists

TOTAL_COLUMNS = ["published_date", "district", "txn_count", "total_amount"]


def daily_changes(feed: DataFrame, after: datetime.date | None = None) -> DataFrame:
    """(published_date, district, payments, money): by how much each day past ``after``
    changes a district's clean payments and their cents."""
    versions = feed.select("txn_id", "ingested_at", "district", "status", "amount")
    day = utc_date(F.col("ingested_at"))
    if after is not None:
        # Only payments with a version in these days can change a total.
        versions = versions.join(versions.where(day > F.lit(after)).select("txn_id").distinct(), "txn_id", "left_semi")
    following = F.lead("ingested_at").over(Window.partitionBy("txn_id").orderBy("ingested_at"))
    versions = versions.select("*", day.alias("day"), utc_date(following).alias("until"))
    # The last version of a day stands for the payment until the day of the next one.
    standing = versions.where(is_clean() & (F.col("until").isNull() | (F.col("until") > F.col("day"))))
    money = cents(F.col("amount"))
    one = F.lit(1).cast("long")
    enters = F.struct(F.col("day").alias("published_date"), one.alias("payments"), money.alias("money"))
    leaves = F.struct(F.col("until").alias("published_date"), (-one).alias("payments"), (-money).alias("money"))
    changes = standing.select("district", F.inline(F.array(enters, leaves))).where("published_date IS NOT NULL")
    if after is not None:
        changes = changes.where(F.col("published_date") > F.lit(after))
    return changes.groupBy("published_date", "district").agg(F.sum("payments").alias("payments"), F.sum("money").alias("money"))


def publish_totals(spark: SparkSession, feed: DataFrame, name: str, through: datetime.date | None = None) -> DataFrame:
    """Publish every batch day of the feed that table ``name`` doesn't have yet.

    Pass the last complete day as ``through``; by default the feed is taken to end
    with one.  A rerun publishes nothing.
    """
    exists = table_exists(spark, name)
    last = spark.table(name).agg(F.max("published_date")).first()[0] if exists else None
    days = {row[0] for row in feed.select(utc_date(F.col("ingested_at"))).distinct().collect()}
    days = sorted(d for d in days if (last is None or d > last) and (through is None or d <= through))
    if exists and not days:
        return spark.table(name).select(*TOTAL_COLUMNS)

    changes = daily_changes(feed, last)
    if last is not None:
        before = spark.table(name).where(F.col("published_date") == F.lit(last))
        before = before.select("published_date", "district", F.col("txn_count").alias("payments"), cents(F.col("total_amount")))
        changes = changes.union(before)
    so_far = Window.partitionBy("district").orderBy("published_date")
    totals = changes.select(
        "district",
        F.col("published_date").alias("since"),
        F.lead("published_date").over(so_far).alias("until"),
        F.sum("payments").over(so_far).alias("txn_count"),
        (F.sum("money").over(so_far) / 100).alias("total_amount"),
    )
    # A district's figures hold on every batch day until they change.
    new_days = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    holds = F.filter(new_days, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    totals = totals.where("txn_count > 0").select(F.explode(holds).alias("published_date"), "district", "txn_count", "total_amount")
    if exists:
        replace_partitions(spark, totals, name, "published_date", set(days))
    else:
        create_partitioned(spark, totals, name, ["published_date"])
    return spark.table(name).select(*TOTAL_COLUMNS)


def district_totals_as_published(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE, table: str | None = None
) -> DataFrame:
    """Bring the district totals up to date; the figures published on every day.

    Each feed folder has a table of its own unless ``table`` names one.
    """
    table = table or f"{namespace}.district_totals_{feed_key(data_dir)}"
    return publish_totals(spark, read_payments(spark, data_dir), table)


DISTRICT_TOTALS_AS_PUBLISHED_SQL = """
WITH versions AS (SELECT *, CAST(ingested_at AS DATE) AS day FROM payment_txns),
days AS (SELECT DISTINCT day AS published_date FROM versions),
current AS (
    SELECT published_date, txn_id, arg_max({'d': district, 's': status, 'a': amount}, ingested_at) AS v
    FROM days JOIN versions ON day <= published_date GROUP BY published_date, txn_id
)
SELECT published_date, v.d AS district, count(*) AS txn_count,
    CAST(sum(CAST(v.a AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM current WHERE v.s = 'completed' AND v.a > 0 GROUP BY published_date, v.d
"""
