"""Document-collection operations on DataFrames.

A collection is a table of documents with the nullable union schema of all
business kinds.  Deletes keep documents that lack the filtered field (a NULL
never satisfies a condition), replacements are an anti join plus a union,
and appends may add new nullable columns but never change a column's type.

Document ids are derived deterministically from a run tag and a per-row key,
so recomputing a lost partition reproduces the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.sources.tables import check_compatible

ID_LENGTH = 24


def derived_id(tag: str, *keys: Column) -> Column:
    """A 24-hex-character id from a run tag and key columns."""
    parts = [F.lit(tag)] + [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, ID_LENGTH)


def with_new_ids(docs: DataFrame, tag: str, keys: Sequence[Column] | None = None) -> DataFrame:
    """Give every document a new ``_id``; identical documents get distinct ids.

    The default key is the row's position in its input split together with
    the old id, both stable when a file split is re-read.
    """
    key_cols = list(keys) if keys else [F.col("_id"), F.monotonically_increasing_id()]
    return docs.withColumn("_id", derived_id(tag, *key_cols))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: missing fields become NULL of the
    declared type, and extra fields are dropped."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def delete_matching(docs: DataFrame, predicate: Column) -> DataFrame:
    """Documents that do not match; a NULL predicate keeps the document."""
    return docs.where(~F.coalesce(predicate, F.lit(False)))


def replace_by_key(current: DataFrame, new_docs: DataFrame, key: str) -> DataFrame:
    """Delete every document whose ``key`` equals a new document's key, then
    add the new documents.  NULL keys never match, so such documents stay.

    The new keys are reduced to a distinct set before the anti join."""
    keys = new_docs.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    kept = current.join(keys, current[key] == F.col("_k"), "left_anti")
    return append_documents(kept, new_docs)


def append_documents(current: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Union of two document sets with schema evolution.

    Columns only in ``new_docs`` are added as NULL for existing documents;
    columns only in ``current`` are NULL for new ones.  A column present in
    both with different types raises ``TypeError`` before anything runs.
    """
    added = check_compatible(current.schema, new_docs.schema)
    merged = T.StructType(current.schema.fields + added)
    return conform(current, merged).unionByName(conform(new_docs, merged))
