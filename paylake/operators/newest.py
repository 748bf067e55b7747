"""A stored table of every payment's newest version, changed by merging.

The table is partitioned by payment date.  A merge finds out from ids and
publication times alone which stored rows it replaces, and rewrites only the
dates that lose or gain a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.sources.tables import create_partitioned, replace_partitions, table_exists

PARTITION = "txn_date"


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into the session's number of shuffle partitions.

    Left to itself, adaptive execution puts small partitions together by their
    compressed size.  Payments compress well, so a task would hold many of them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_versions(feed: DataFrame) -> DataFrame:
    """The newest version of each payment by publication time.

    Payments have few versions, so sorting what a task has read, before the
    shuffle, would drop little and hold all of it in memory.  Rows are dealt by
    id first; each task then sorts one shuffle partition, whose size doesn't
    depend on that of the files.  Rows sharing id and publication time are
    identical, so whichever of them is kept gives the same result.
    """
    w = Window.partitionBy("txn_id").orderBy(F.desc("ingested_at"))
    return dealt(feed, "txn_id").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_newest(
    spark: SparkSession,
    versions: DataFrame,
    name: str,
    derive: Callable[[DataFrame], DataFrame] = lambda newest: newest,
) -> DataFrame:
    """Merge payment versions into table ``name``, which keeps the newest of each id.

    ``versions`` has txn_id, ingested_at, txn_date and any columns to store;
    ``derive`` adds columns to the newest ones, so those needn't be shuffled.  The
    outcome depends only on the set of versions merged: their order, their
    split into batches and replays change nothing, and a replay writes nothing.
    A merge that was stopped half-way is put right when its batch comes again.
    """
    fresh = derive(latest_versions(versions))
    if not table_exists(spark, name):
        return create_partitioned(spark, fresh, name, [PARTITION])
    table = spark.table(name)
    keys = ["txn_id", "ingested_at", PARTITION]
    stored = table.select(*keys).join(fresh.select("txn_id"), "txn_id", "left_semi")
    both = fresh.select(*keys, F.lit(1).alias("_new")).unionByName(stored.select(*keys, F.lit(0).alias("_new")))
    # Of equally new rows the stored one wins, so that a replay moves nothing.
    order = Window.partitionBy("txn_id").orderBy(F.desc("ingested_at"), "_new")
    placed = both.withColumn("_place", F.row_number().over(order))
    moves = placed.where("(_new = 1) = (_place = 1)").drop("_place").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = {row[0] for row in moves.select(PARTITION).distinct().collect()}
        leaving, coming = moves.where("_new = 0").select(*keys), moves.where("_new = 1").select("txn_id")
        kept = table.where(F.col(PARTITION).isin(*dates)).join(leaving, keys, "left_anti")
        return replace_partitions(spark, kept.unionByName(fresh.join(coming, "txn_id", "left_semi")), name, PARTITION, dates)
    finally:
        moves.unpersist()
