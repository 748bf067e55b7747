"""Jobs that load, change and export the stored merchant collection.

The collection is a catalog table (default ``wallet.merchants``).  Every
change is a rewrite published as a new table version, so readers never see a
half-applied change and a failed job leaves the previous collection intact.
Because each change rewrites the whole collection, callers should batch
their changes: a replacement job takes any number of documents at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.documents import fits_type, is_json_object, read_fields, variant_type_to_spark
from paylake.operators.documents import append_documents, conform, delete_matching, replace_by_key, with_new_ids
from paylake.plans.inbox import with_outcome
from paylake.plans.merchants import (
    by_type_of,
    count_documents,
    high_value_delivery_of,
    premium_merchants_of,
    type_report_of,
)
from paylake.sources.readers import read_inbox, read_merchants
from paylake.sources.retention import remove_replaced
from paylake.sources.schemas import MERCHANT_BODY_SCHEMA, MERCHANT_COLUMNS, MERCHANT_SCHEMA
from paylake.sources.tables import (
    DEFAULT_NAMESPACE,
    cluster_by_partition,
    empty_table,
    ensure_namespace,
    new_folder,
    point_partitioned,
    publish_table,
    storage_root,
    table_exists,
)

COLLECTION = "merchants"


def _collection(namespace: str, name: str = COLLECTION) -> str:
    return f"{namespace}.{name}"


def read_collection(spark: SparkSession, name: str) -> DataFrame:
    """The stored collection, or an empty one when it does not exist."""
    if table_exists(spark, name):
        return spark.table(name)
    return spark.createDataFrame([], MERCHANT_SCHEMA)


def store_collection(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Publish ``docs`` as the collection (ids kept as given)."""
    namespace = name.split(".", 1)[0]
    ensure_namespace(spark, namespace)
    return publish_table(spark, docs, name)


def delete_documents(spark: SparkSession, name: str, predicate: Column) -> DataFrame:
    """Delete every stored document matching ``predicate``; documents where
    it is NULL stay.  A missing collection is not an error: nothing is
    deleted and the result is empty."""
    if not table_exists(spark, name):
        return read_collection(spark, name)
    return publish_table(spark, delete_matching(spark.table(name), predicate), name)


def replace_documents(spark: SparkSession, name: str, new_docs: DataFrame, key: str = "name") -> DataFrame:
    """Delete all stored documents sharing a key with ``new_docs``, then
    insert ``new_docs``; fields the stored schema lacks are added as
    columns.  Works on a missing collection too."""
    current = read_collection(spark, name)
    return store_collection(spark, replace_by_key(current, new_docs, key), name)


def insert_documents(spark: SparkSession, name: str, new_docs: DataFrame) -> DataFrame:
    """Append documents, adding columns for unseen fields; a field whose
    type differs from the stored one raises before anything is written."""
    return store_collection(spark, append_documents(read_collection(spark, name), new_docs), name)


# ---------------------------------------------------------------- reload


def reload_collection(spark: SparkSession, batch: DataFrame, name: str) -> DataFrame:
    """Empty the collection (no error if missing) and load ``batch`` with
    new distinct ids.  Reloading the same batch never duplicates it."""
    empty_table(spark, name)
    tag = uuid.uuid4().hex
    fresh = with_new_ids(conform(batch, MERCHANT_SCHEMA), tag)
    return store_collection(spark, conform(fresh, MERCHANT_SCHEMA), name)


def merchant_reload(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Empty the merchant collection and load the document batch, giving
    each document a new id."""
    return reload_collection(spark, read_merchants(spark, data_dir), _collection(namespace))


def inserted_id_listing(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The ids given to a loaded batch, each with its business type in upper
    case (full Unicode rules, blanks kept)."""
    stored = merchant_reload(spark, data_dir, namespace)
    return stored.select("_id", F.upper(F.col("merchant_type")).alias("type_label"))


# ---------------------------------------------------------------- changes

TEST_DOCUMENT_NAME = "Bodega Prueba Local"


def sample_document(spark: SparkSession, name: str = TEST_DOCUMENT_NAME) -> DataFrame:
    """The sparse local-test grocery document used by the replace job."""
    row = {
        "name": name,
        "merchant_type": "grocery",
        "district": "Lima",
        "monthly_amount": 1500.0,
        "is_active": True,
        "environment": "local_test",
    }
    body = spark.createDataFrame([tuple(row.get(f.name) for f in MERCHANT_BODY_SCHEMA.fields)], MERCHANT_BODY_SCHEMA)
    return body


def merchant_replace_by_name(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    name: str = TEST_DOCUMENT_NAME,
) -> DataFrame:
    """Replace every document named ``name`` by one new document, look it up
    and count the collection, which starts as the merchant documents.

    The lookup and the count come from one aggregation over the stored
    collection."""
    target = _collection(namespace, "merchants_replace")
    store_collection(spark, read_merchants(spark, data_dir), target)
    doc = sample_document(spark, name)
    new_doc = doc.withColumn("_id", F.substring(F.sha2(F.lit(f"{uuid.uuid4().hex}:{name}"), 256), 1, 24))
    stored = replace_documents(spark, target, conform(new_doc, MERCHANT_SCHEMA), "name")
    found = F.min_by(
        F.struct("name", "environment", "monthly_amount"), F.when(F.col("name") == F.lit(name), F.col("_id"))
    )
    summary = stored.agg(found.alias("doc"), F.count(F.lit(1)).alias("collection_count"))
    return summary.select("doc.name", "doc.environment", "doc.monthly_amount", "collection_count")


def delete_where(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    merchant_type: str = "taxi",
    is_active: bool = False,
) -> DataFrame:
    """Delete documents of ``merchant_type`` whose activity flag equals
    ``is_active``, from the collection that starts as the merchant
    documents.  Documents lacking either field stay."""
    target = _collection(namespace, "merchants_delete")
    store_collection(spark, read_merchants(spark, data_dir), target)
    predicate = (F.col("merchant_type") == F.lit(merchant_type)) & (F.col("is_active") == F.lit(is_active))
    return delete_documents(spark, target, predicate).select(*MERCHANT_COLUMNS)


DELETE_WHERE_SQL = (
    "SELECT * FROM merchant_docs WHERE NOT coalesce(merchant_type = 'taxi' AND is_active = false, false)"
)


# ---------------------------------------------------------------- runs & exports


def merchant_report_run(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Reload the collection, then run the premium, delivery and type
    searches and the type report on the stored collection, storing each
    result.  Returns each result's row count, counted on stored tables."""
    stored = merchant_reload(spark, data_dir, namespace)
    results = {
        "reload": stored,
        "premium": publish_table(spark, premium_merchants_of(stored), f"{namespace}.report_premium"),
        "high_value_delivery": publish_table(
            spark, high_value_delivery_of(stored), f"{namespace}.report_high_value_delivery"
        ),
        "by_type": publish_table(spark, by_type_of(stored), f"{namespace}.report_by_type"),
        "type_report": publish_table(spark, type_report_of(stored), f"{namespace}.report_type_report"),
    }
    counts = None
    for label, df in results.items():
        one = count_documents(df).select(F.lit(label).alias("result_name"), F.col("doc_count").alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


MERCHANT_REPORT_RUN_SQL = (
    "SELECT 'reload' AS result_name, (SELECT count(*) FROM merchant_docs) AS row_count "
    "UNION ALL SELECT 'premium', (SELECT count(*) FROM merchant_docs WHERE rating > 4.3 AND is_active) "
    "UNION ALL SELECT 'high_value_delivery', (SELECT count(*) FROM merchant_docs "
    "WHERE accepts_delivery AND department = 'Lima' AND monthly_amount > 10000) "
    "UNION ALL SELECT 'by_type', (SELECT count(*) FROM merchant_docs WHERE merchant_type IN ('grocery', 'pharmacy')) "
    "UNION ALL SELECT 'type_report', (SELECT count(DISTINCT coalesce(merchant_type, '<null>')) FROM merchant_docs "
    "WHERE is_active AND department = 'Lima')"
)


def merchant_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    export_root: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Export the collection to a folder partitioned by business type,
    nested values intact, and report documents per partition read back.

    Each export goes to a new folder under ``export_root`` (default: the
    shared storage folder).  The catalog table ``<namespace>.merchant_snapshot``
    is then pointed at it, and the export before it removed if this run wrote
    it, so readers find a whole export at any time.
    """
    docs = read_merchants(spark, data_dir)
    root = export_root or f"{storage_root(spark).rstrip('/')}/exports"
    folder = new_folder(root.rstrip("/"), "merchant_snapshot", f"v-{uuid.uuid4().hex}")
    clustered = cluster_by_partition(docs, ["merchant_type"])
    clustered.write.mode("errorifexists").partitionBy("merchant_type").parquet(folder)
    ensure_namespace(spark, namespace)
    point_partitioned(spark, f"{namespace}.merchant_snapshot", folder)
    remove_replaced(spark)
    back = spark.read.schema(MERCHANT_SCHEMA).option("basePath", folder).parquet(folder)
    return back.groupBy("merchant_type").agg(F.count(F.lit(1)).alias("doc_count"))


MERCHANT_SNAPSHOT_EXPORT_SQL = "SELECT merchant_type, count(*) AS doc_count FROM merchant_docs GROUP BY 1"


# ---------------------------------------------------------------- schema evolution


def new_field_types(payloads: DataFrame, known: T.StructType) -> list[T.StructField]:
    """Types of payload keys the collection has never seen, merged over all
    payloads with one distributed aggregation of their JSON kinds."""
    merged = payloads.agg(F.schema_of_variant_agg("_v").alias("s")).first()["s"]
    if not merged or not merged.startswith("OBJECT<"):
        return []
    inferred = variant_type_to_spark(merged)
    have = {f.name for f in known.fields}
    return [T.StructField(f.name, f.dataType, True) for f in inferred.fields if f.name not in have]


def append_with_new_fields(spark: SparkSession, name: str, payloads: DataFrame) -> DataFrame:
    """Append JSON documents to a stored collection, adding nullable columns
    for fields it has never seen.  Documents with a value whose kind
    conflicts with a stored column are left out (rejected)."""
    stored = read_collection(spark, name)
    known = T.StructType([f for f in stored.schema.fields if f.name != "_id"])
    ok = F.lit(True)
    for f in known.fields:
        ok = ok & fits_type(F.variant_get("_v", f"$['{f.name}']", "variant"), f.dataType)
    accepted = payloads.where(ok)
    extra = T.StructType(new_field_types(accepted, known))
    evolved = T.StructType(known.fields + extra.fields)
    docs = accepted.select(F.col("_id"), *read_fields(F.col("_v"), evolved))
    return insert_documents(spark, name, docs)


def append_document_schema_evolution(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Append the inbox's insert and replace payloads to the collection
    (starting as the merchant documents), adding columns for unseen fields
    and rejecting payloads whose values conflict with a stored type."""
    target = _collection(namespace, "merchants_evolving")
    store_collection(spark, read_merchants(spark, data_dir), target)
    inbox = with_outcome(read_inbox(spark, data_dir))
    payloads = inbox.where(F.col("op").isin("insert", "replace") & is_json_object(F.col("_v"))).select(
        F.substring(F.sha2(F.concat_ws(":", F.lit("append"), "batch_no", "line_no"), 256), 1, 24).alias("_id"),
        "_v",
    )
    return append_with_new_fields(spark, target, payloads)



MERCHANT_REPLACE_BY_NAME_SQL = (
    f"SELECT '{TEST_DOCUMENT_NAME}' AS name, 'local_test' AS environment, 1500.0 AS monthly_amount, "
    f"(SELECT count(*) FROM merchant_docs) - (SELECT count(*) FROM merchant_docs WHERE name = '{TEST_DOCUMENT_NAME}') "
    "+ 1 AS collection_count"
)
