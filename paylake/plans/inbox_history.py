"""What each merchant change request did, and which ones missed their merchant.

A request touches up to two names: the one it deletes and the one it inserts
under.  Every delete of a name starts a new generation of its documents, so a
document belongs to the generation that was current when it came, and a delete
removes exactly the generation before it.  Counting generations and documents
in order gives the state of every name at every request, without replaying the
requests one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.operators.running import running_totals
from paylake.plans.inbox import store_checked
from paylake.sources.readers import read_merchants
from paylake.sources.schemas import MERCHANT_BODY_SCHEMA
from paylake.sources.tables import DEFAULT_NAMESPACE

_FIELDS = sorted(MERCHANT_BODY_SCHEMA.names)
# What a missing value or document counts as when values are compared.
_ABSENT = 42


def name_key(name: Column) -> Column:
    """A name as a key that is never null and tells a null name from all others."""
    return F.coalesce(F.concat(F.lit("="), name), F.lit(""))


def _values(document: str | None = None) -> Column:
    """Hashes of all fields of a document, sorted by field name; list order matters."""
    hashes = []
    for name in _FIELDS:
        value = F.col(f"{document}.{name}" if document else name)
        nested = isinstance(MERCHANT_BODY_SCHEMA[name].dataType, (T.ArrayType, T.StructType))
        hashed = F.xxhash64(F.to_json(value) if nested else value)
        hashes.append(F.when(value.isNull(), F.lit(_ABSENT).cast("long")).otherwise(hashed))
    return F.array(*hashes)


def touched_names(checked: DataFrame) -> DataFrame:
    """One row per accepted request and distinct name that it touches.

    ``deletes`` and ``adds`` (0 or 1) say what it does under that name, ``added``
    holds the hashed fields of the document it inserts there.
    """
    name = F.col("doc.name")
    deletes, inserts = F.col("op").isin("replace", "delete"), F.col("op").isin("insert", "replace")
    same = deletes & inserts & name.eqNullSafe(F.col("match_name"))
    row = "struct<merchant_name: string, deletes: int, adds: int>"
    old = F.struct(F.col("match_name"), F.lit(1), same.cast("int")).cast(row)
    new = F.struct(name, F.lit(0), F.lit(1)).cast(row)
    touched = F.array_compact(F.array(F.when(deletes, old), F.when(inserts & ~same, new)))
    rows = checked.where("outcome = 'ok'").select("batch_no", "line_no", "op", _values("doc").alias("added"), F.inline(touched))
    return rows.withColumn("added", F.when(F.col("adds") == 1, F.col("added"))).withColumn(
        "name_key", name_key(F.col("merchant_name"))
    )


def with_generations(events: DataFrame, originals: DataFrame, order: list[str]) -> DataFrame:
    """Events in the life of names with ``generation``, the number of deletes up to
    and including each, and ``docs_after``, the documents of the name right after it.

    ``originals`` are the documents that were there before all events.
    """
    events = running_totals(
        events, ["name_key"], "batch_no", order, {"change_no": F.lit(1), "generation": F.col("deletes")}
    )
    events = running_totals(events, ["name_key", "generation"], "batch_no", order, {"since_delete": F.col("adds")})
    at_first = originals.groupBy("name_key").agg(F.count(F.lit(1)).alias("at_first"))
    left = F.when(F.col("generation") == 0, F.coalesce("at_first", F.lit(0))).otherwise(0)
    return events.join(at_first, "name_key", "left").withColumn("docs_after", F.col("since_delete") + left)


def change_history(merchants: DataFrame, checked: DataFrame) -> DataFrame:
    """Per name, the accepted requests in order with what each changed there."""
    originals = merchants.select(name_key(F.col("name")).alias("name_key"), _values().alias("added"))
    events = with_generations(touched_names(checked), originals, ["line_no"])

    documents = originals.withColumn("generation", F.lit(0).cast("long"))
    documents = documents.unionByName(events.where("adds = 1").select("name_key", "added", "generation"))
    places = range(len(_FIELDS))
    generations = documents.groupBy("name_key", (F.col("generation") + 1).alias("generation")).agg(
        F.count(F.lit(1)).alias("removed_count"),
        F.array(*[F.min(F.col("added")[i]) for i in places]).alias("least"),
        F.array(*[F.max(F.col("added")[i]) for i in places]).alias("greatest"),
    )
    # A delete opens generation g and removes the documents of g - 1.
    generations = generations.withColumn("deletes", F.lit(1))
    events = events.join(generations, ["name_key", "generation", "deletes"], "left")

    absent = F.lit(_ABSENT).cast("long")
    changed = []
    for i, name in enumerate(_FIELDS):
        least, greatest, added = (F.coalesce(F.col(c)[i], absent) for c in ("least", "greatest", "added"))
        changed.append(F.when((least != added) | (greatest != added), F.lit(name)))
    return events.select(
        "merchant_name",
        "change_no",
        "batch_no",
        "line_no",
        "op",
        F.coalesce("removed_count", F.lit(0)).alias("removed_count"),
        F.col("adds").cast("long").alias("added_count"),
        "docs_after",
        F.array_compact(F.array(*changed)).alias("changed_fields"),
    )


def inbox_change_history(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Per merchant name, the accepted change requests in order with what each changed.

    The inbox applies to the merchant documents as in ``merchant_inbox_apply``.
    Fields count as changed if any removed document of the name differs in them
    from the one added; a side without a document counts as all null.
    """
    return change_history(read_merchants(spark, data_dir), store_checked(spark, data_dir, namespace)).drop("batch_no")


def missed_names(merchants: DataFrame, checked: DataFrame) -> DataFrame:
    """Deletes and replaces that found nothing, with the near names stored just then.

    Names are near if they are equal in lower case without outer blanks.  Each
    missed request asks every near name that was ever stored how many documents
    it had; the question takes its place among the name's own events.
    """

    def near(name: Column) -> Column:
        return F.lower(F.trim(name))

    history = change_history(merchants, checked)
    missed = history.where("op IN ('replace', 'delete') AND removed_count = 0").join(
        checked.select("line_no", "match_name"), "line_no"
    )
    missed = missed.where(F.col("merchant_name") == F.col("match_name"))
    missed = missed.select("batch_no", "line_no", "op", "match_name", near(F.col("match_name")).alias("near"))
    events = touched_names(checked).select("name_key", "merchant_name", "batch_no", "line_no", "deletes", "adds")
    stored = merchants.select("name").union(events.where("adds = 1").select("merchant_name")).distinct()
    asked = missed.join(stored.select("name", near(F.col("name")).alias("near")), "near").where("name <> match_name")

    questions = asked.select(
        name_key(F.col("name")).alias("name_key"),
        F.col("name").alias("merchant_name"),
        "batch_no",
        "line_no",
        F.lit(0).alias("deletes"),
        F.lit(0).alias("adds"),
        "op",
        "match_name",
    )
    events = events.join(questions.select("name_key").distinct(), "name_key", "left_semi")
    # Questions come before what their own line does.
    events = questions.withColumn("step", F.lit(0)).unionByName(
        events.withColumn("step", F.lit(1)), allowMissingColumns=True
    )
    originals = merchants.select(name_key(F.col("name")).alias("name_key"))
    events = with_generations(events, originals, ["line_no", "step"])
    return events.where("step = 0 AND docs_after > 0").select(
        "line_no", "op", "match_name", F.col("merchant_name").alias("stored_name"), F.col("docs_after").alias("doc_count")
    )


def inbox_missed_names(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Replace and delete requests that missed their merchant only because the
    name's case or outer blanks differ, with the names stored at that moment."""
    return missed_names(read_merchants(spark, data_dir), store_checked(spark, data_dir, namespace))
