"""Removal of stored data that rebuilt tables have replaced.

Tables are published as new version folders (see ``paylake.sources.tables``),
so each rebuild leaves the version before it in storage.  ``remove_replaced``
marks every folder that some table or partition of the catalog reads and then
sweeps the rest, under two limits: it only looks at folders that this run has
written, and only removes the files that Spark's writers put there.  Data in
use stays however old it is, as do files of others, and versions from earlier
runs are left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.tables import forget_folder, written_folders

log = logging.getLogger(__name__)

_WRITER_FILE = re.compile(r"^\.?(part-.*|_SUCCESS(\.crc)?)$")
_WRITER_FOLDER = re.compile(r"^(_temporary|[^/=]+=.*)$")


def _path(spark: SparkSession, location):
    """The file system of a location and its Hadoop path.

    ``location`` is plain text or a ``java.net.URI``, whose text would have blanks
    and other characters encoded.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(path)


def _described_location(spark: SparkSession, statement: str) -> str | None:
    """The last location that a DESCRIBE statement reports."""
    rows = spark.sql(statement).where(F.col("col_name") == "Location").collect()
    return rows[-1]["data_type"] if rows else None


def locations_in_use(spark: SparkSession) -> tuple[set[str], set[str]]:
    """Qualified folders that the catalog's tables and partitions read, and the
    root folders of partitioned tables, whose partitions may lie elsewhere."""
    used, roots = [], []
    catalog = spark._jsparkSession.sessionState().catalog()
    parser = spark._jsparkSession.sessionState().sqlParser()
    for namespace in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(namespace.name):
            if table.isTemporary or table.tableType == "VIEW":
                continue
            name = f"`{namespace.name}`.`{table.name}`"
            location = _described_location(spark, f"DESCRIBE TABLE EXTENDED {name}")
            if not any(column.isPartition for column in spark.catalog.listColumns(name)):
                used.append(location)
                continue
            roots.append(location)
            partitions = catalog.listPartitions(parser.parseTableIdentifier(name), spark._jvm.scala.Option.empty())
            used.extend(partitions.apply(i).location() for i in range(partitions.size()))
    return tuple({str(_path(spark, x)[1]) for x in found if x} for found in (used, roots))


def _sweep(files, path, used: set[str], roots: set[str]) -> int:
    """Remove what Spark's writers put under ``path``, but for folders in use."""
    if str(path) in used:
        return 0
    removed = 0
    for entry in files.listStatus(path):
        name = entry.getPath().getName()
        if entry.isDirectory() and _WRITER_FOLDER.match(name):
            removed += _sweep(files, entry.getPath(), used, roots)
        elif entry.isFile() and _WRITER_FILE.match(name):
            removed += bool(files.delete(entry.getPath(), False))
    if str(path) not in roots and not files.listStatus(path):
        files.delete(path, False)
    return removed


def remove_replaced(spark: SparkSession) -> int:
    """Remove the table data of this run that no table uses any more.

    Returns the number of files removed; a second call removes nothing.  Call it
    when no job still reads a replaced version: DataFrames made from a table
    before it was last published read the files of that time.
    """
    used, roots = locations_in_use(spark)
    removed = 0
    for folder in sorted(written_folders()):
        files, path = _path(spark, folder)
        if files.exists(path):
            removed += _sweep(files, path, used, roots)
        if not files.exists(path):
            forget_folder(folder)
    log.info("removed %s replaced files", removed)
    return removed


def stored_rows(spark: SparkSession, name: str) -> DataFrame:
    """One row: ``table_name``, ``row_count`` of the table, and ``stored_rows`` of
    all data files in the folder that holds its present and earlier versions."""
    version = _described_location(spark, f"DESCRIBE TABLE EXTENDED {name}")
    home = version.rstrip("/").rsplit("/", 1)[0]
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
    # No data file has the one column asked for, so only row counts are read.
    stored = files.schema("_ int").parquet(home).select(F.lit(0).alias("in_table"), F.lit(1).alias("in_files"))
    both = spark.table(name).select(F.lit(1).alias("in_table"), F.lit(0).alias("in_files")).union(stored)
    counted = both.agg(F.sum("in_table").alias("row_count"), F.sum("in_files").alias("stored_rows"))
    table = F.lit(name.split(".", 1)[1]).alias("table_name")
    return counted.select(table, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "stored_rows")])
