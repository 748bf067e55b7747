"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.tables import storage_root

# Folders written by this run, with the catalog table that reads each, if any.
_written: dict[str, str | None] = {}
# Whether Spark removes the shuffle files of a query as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bytes of the rows that Spark hands to Python at once.
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = 4 << 20


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Free the disk that writes in this block shuffled through, when they end.

    What is stored is never computed again, so nothing reads those files later.
    """
    return _setting(spark, _CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand rows to Python a few megabytes at a time for what is stored in this block.

    Every running task holds a batch several times, in Spark and in Python, so
    thousands of long texts in one take much of an executor's memory.
    """
    return _setting(spark, _BATCH, str(SMALL_BATCH))


def stored(df: DataFrame, name: str, options: dict[str, str | int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    ``options`` go to the Parquet writer.

    This cuts the lineage: work done so far survives lost executors and is
    not repeated, and the planner knows the size of what was written.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    _written[path] = None
    with _shuffles_removed(spark):
        df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a lasting row number in ``column``, stored in buckets of it."""
    return bucketed(df.withColumn(column, F.monotonically_increasing_id()), column)


def bucketed(df: DataFrame, column: str) -> DataFrame:
    """``df`` stored in buckets of ``column``.

    Joins and groupings by the column then leave the rows, and the long texts
    in them, where they are.
    """
    spark = df.sparkSession
    name = f"corpus_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{storage_root(spark).rstrip('/')}/corpus/{name}"
    _written[path] = name
    with _shuffles_removed(spark):
        df.write.bucketBy(buckets, column).options(path=path, compression="zstd").format("parquet").saveAsTable(name)
    return spark.table(name)


def discard(*tables: DataFrame) -> None:
    """Remove intermediate tables made by this module in this run.

    Only for tables that nothing to be computed still reads; what was made from
    them must be stored.
    """
    for table in tables:
        context = table.sparkSession.sparkContext
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            made = next((path for path in _written if path.split("/corpus/")[-1] == folder.split("/corpus/")[-1]), None)
            if made is None:
                continue
            name = _written.pop(made)
            if name:
                table.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
            path = context._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
