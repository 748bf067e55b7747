"""Catalog tables: namespaces, versioned table publishing and partition refresh.

Storage lives under a shared folder.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (the same shared storage used to cut lineage); the
engine only invents a local folder when the session runs in local mode and
the setting is unset, as in tests.

Publishing a table never drops it first.  Each write goes to a fresh version
folder ``<table>/v-<uuid>``; only after the write has committed does the
catalog entry move to it (``ALTER TABLE ... SET LOCATION``).  A failed or
interrupted write therefore leaves the previous version readable, and a rerun
simply publishes another version.  Earlier version folders stay until
``remove_replaced`` in ``paylake.sources.retention`` is called; it only removes
what this run wrote, so folders of earlier runs are left to the storage's own
lifecycle rules.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NAMESPACE = "wallet"

# Every folder that this run has written, or begun to write, table data into.
_written: set[str] = set()


def new_folder(*parts: str) -> str:
    """A path for table data, remembered as written by this run."""
    path = _join(*parts)
    _written.add(path)
    return path


def written_folders() -> set[str]:
    """The folders that this run has written table data into."""
    return set(_written)


def forget_folder(path: str) -> None:
    """Stop remembering a folder that is gone."""
    _written.discard(path)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and exports.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh local folder is made and
    registered as the checkpoint folder; on a cluster that is an error, since a
    machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="paylake-")
    if context is not None:
        context.setCheckpointDir(root)
        return context.getCheckpointDir() or root
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> str:
    """Create the namespace if absent; return its storage location."""
    base = root or _join(storage_root(spark), "warehouse")
    location = _join(base, f"{namespace}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_sql_text(location)}")
    return location


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog knows table ``namespace.table``."""
    return spark.catalog.tableExists(name)


def _location_of(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE `{namespace}`").collect()
    for r in rows:
        if r[0].lower() == "location":
            return r[1]
    raise RuntimeError(f"namespace {namespace} has no location")


def check_compatible(old: T.StructType, new: T.StructType) -> list[T.StructField]:
    """Fields of ``new`` missing from ``old``; raise on a changed type.

    ``unionByName`` would silently cast text to numbers, so appends check the
    types themselves before any data moves.
    """
    old_types = {f.name: f.dataType for f in old.fields}
    added = []
    for f in new.fields:
        if f.name not in old_types:
            added.append(f)
        elif old_types[f.name] != f.dataType:
            raise TypeError(
                f"field {f.name!r} is {old_types[f.name].simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the new rows"
            )
    return added


def new_version_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused version folder for table ``namespace.table``."""
    namespace, table = name.split(".", 1)
    ensure_namespace(spark, namespace)
    return new_folder(_location_of(spark, namespace), table, f"v-{uuid.uuid4().hex}")


def point_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Make table ``name`` read the committed files at ``location``.

    Creates the table when missing; otherwise adds any new columns (a
    changed type is rejected) and moves the table to the new location, a
    metadata-only step.  Returns the table read back.
    """
    if table_exists(spark, name):
        added = check_compatible(spark.table(name).schema, schema)
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({cols})")
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_sql_text(location)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(name)} ({schema.toDDL()}) USING parquet LOCATION {_sql_text(location)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the contents of table ``namespace.table`` with ``df``.

    The rows are written to a new version folder first; the catalog entry is
    switched only after the write succeeded.  New columns are added to the
    table schema; a changed column type is rejected before anything is
    written.  Returns the stored table read back.
    """
    if table_exists(spark, name):
        check_compatible(spark.table(name).schema, df.schema)
    version = new_version_path(spark, name)
    df.write.mode("errorifexists").format("parquet").save(version)
    return point_table(spark, name, version, df.schema)


def publish_split(
    spark: SparkSession,
    df: DataFrame,
    passed: Column,
    passed_name: str,
    passed_columns: list[str],
    failed_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, split by the boolean ``passed``, and publish the
    two halves as two tables: rows where it is true (``passed_columns``
    only) and rows where it is false (all columns).

    One scan and one write serve both tables: the rows land in the two
    partition folders of one version, and each table points at its folder.
    """
    version = new_version_path(spark, failed_name)
    for flag in ("true", "false"):
        df.limit(0).write.mode("errorifexists").parquet(f"{version}/_passed={flag}")
    df.withColumn("_passed", F.coalesce(passed, F.lit(False))).write.mode("append").partitionBy("_passed").parquet(
        version
    )
    passed_schema = T.StructType([df.schema[c] for c in passed_columns])
    good = point_table(spark, passed_name, f"{version}/_passed=true", passed_schema)
    bad = point_table(spark, failed_name, f"{version}/_passed=false", df.schema)
    return good, bad


def empty_table(spark: SparkSession, name: str) -> None:
    """Remove every row of a table; a missing table is not an error."""
    if table_exists(spark, name):
        current = spark.table(name)
        publish_table(spark, current.limit(0), name)


def cluster_by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle rows so each task holds (part of) few partition values.

    Without it every task writes one file per partition value it happens to
    hold.  Adaptive execution splits a busy value and joins small ones by
    size, so the number of files follows the amount of data.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def create_partitioned(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
    """Create table ``name`` with the rows of ``df``, partitioned by
    ``partition_by``.  The table must not exist yet, and does not until all
    its rows are written, so a stopped build can simply run again."""
    namespace, table = name.split(".", 1)
    ensure_namespace(spark, namespace)
    ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
    location = new_folder(_location_of(spark, namespace), table, f"p-{uuid.uuid4().hex}")
    cluster_by_partition(ordered, partition_by).write.partitionBy(*partition_by).parquet(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
    staging = f"{namespace}._staging_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {_quote(staging)} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_sql_text(location)}"
    )
    spark.sql(f"ALTER TABLE {_quote(staging)} RECOVER PARTITIONS")
    spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def point_partitioned(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make table ``name`` read a committed export in ``folder``, with the
    partitions found there.

    The new entry is complete before it takes the name over: the old one steps
    aside by a rename, so the name is free for no longer than that takes.
    """
    namespace = name.split(".", 1)[0]
    staging, old = (f"{namespace}._staging_{uuid.uuid4().hex}" for _ in range(2))
    spark.sql(f"CREATE TABLE {_quote(staging)} USING parquet LOCATION {_sql_text(folder)}")
    spark.sql(f"ALTER TABLE {_quote(staging)} RECOVER PARTITIONS")
    replaced = table_exists(spark, name)
    if replaced:
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(old)}")
    spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    if replaced:
        spark.sql(f"DROP TABLE {_quote(old)}")
    return spark.table(name)


def overwrite_partition(spark: SparkSession, df: DataFrame, name: str, column: str, value: str) -> DataFrame:
    """Replace the one partition ``column = value`` of a partitioned table
    with the rows of ``df`` (which must all carry that value).

    The rows go to a fresh folder; the partition is then added or re-pointed
    to it, a metadata-only step, so readers see either the old or the new
    day and every other partition keeps its files.  An empty ``df`` leaves
    the partition empty.
    """
    namespace, table = name.split(".", 1)
    data_cols = [c for c in spark.table(name).columns if c != column]
    folder = _join(new_folder(_location_of(spark, namespace), table, f"v-{uuid.uuid4().hex}"), f"{column}={value}")
    df.select(*data_cols).write.mode("errorifexists").parquet(folder)
    spec = f"PARTITION (`{column}` = {_sql_text(value)})"
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {spec} LOCATION {_sql_text(folder)}")
    spark.sql(f"ALTER TABLE {_quote(name)} {spec} SET LOCATION {_sql_text(folder)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, column: str, values: set) -> DataFrame:
    """Replace the partitions ``column IN values`` of a partitioned table with
    the rows of ``df`` (whose ``column`` values must lie in ``values``).

    The rows are written once, partitioned, into a fresh folder; each listed
    partition is then re-pointed to its new folder (metadata only), or
    dropped from the catalog when no row of ``df`` falls in it.  Other
    partitions keep their files, and no file is deleted.
    """
    if not values:
        return spark.table(name)
    namespace, table = name.split(".", 1)
    data_cols = [c for c in spark.table(name).columns if c != column]
    folder = new_folder(_location_of(spark, namespace), table, f"v-{uuid.uuid4().hex}")
    written = Observation(f"partitions_{uuid.uuid4().hex}")
    rows = df.select(*data_cols, column).observe(written, F.collect_set(F.col(column)).alias("values"))
    cluster_by_partition(rows, [column]).write.mode("errorifexists").partitionBy(column).parquet(folder)
    present = set(written.get.get("values") or [])
    for value in sorted(values, key=str):
        spec = f"PARTITION (`{column}` = {_sql_text(str(value))})"
        if value in present:
            location = _sql_text(_join(folder, f"{column}={value}"))
            spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {spec} LOCATION {location}")
            spark.sql(f"ALTER TABLE {_quote(name)} {spec} SET LOCATION {location}")
        else:
            spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)
    return spark.table(name)
