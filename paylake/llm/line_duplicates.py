"""Removal of passages of three or more lines that a corpus holds already.

Every three consecutive lines with a word make a window.  The first occurrence
of a window stays; lines covered by later ones go.  Overlapping windows merge,
so a repeated passage of any length from three lines up goes as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.storage import numbered, stored
from paylake.sources.readers import table_path

LINES = 3
HAS_WORD = r"[^ \t-\r]"


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences of repeated passages cut from ``text``.

    All columns and rows stay; n_lines and n_removed_lines are added (replacing
    columns of these names).  The first occurrence is the one in the smallest
    doc_id, then the earliest row and line.  Lines are compared whole, without
    surrounding white space; lines without a word are skipped, and go only with
    a removed line before them.  Null texts stay null.
    """
    row = f"_row_{uuid.uuid4().hex}"
    texts = numbered(documents, row)
    lines = F.split(F.col("text").cast("string"), "\n")
    trimmed = lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\n\v\f\r")))
    hashed = F.transform(lines, lambda x, i: F.struct(i.alias("i"), trimmed(x).alias("h"), x.rlike(HAS_WORD).alias("worded")))
    found = texts.select(F.col(row).alias("row"), F.col("doc_id").alias("doc"), F.filter(hashed, lambda x: x["worded"]).alias("lines"))
    # Three copies of the lines, each shifted by one, side by side: a window per place.
    count = F.greatest(F.size("lines") - (LINES - 1), F.lit(0))
    beside = F.arrays_zip(*[F.slice("lines", k + 1, count) for k in range(LINES)])

    def window(x: Column, at: Column) -> Column:
        members = [x[str(k)] for k in range(LINES)]
        key = F.xxhash64(*[m["h"] for m in members])
        return F.struct(at.alias("at"), key.alias("key"), F.array(*[m["i"] for m in members]).alias("covers"))

    found = found.select("row", "doc", F.explode(F.transform(beside, window)).alias("window")).select("row", "doc", "window.*")
    found = stored(found, "line-windows")

    place = F.struct(F.col("doc").isNull(), "doc", "row", "at", "covers")
    firsts = found.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(firsts.select("key", "first.row", "first.covers", "first.at").toDF("key", "row_1", "covers_1", "at_1"), "key")
    later = later.where("row <> row_1 OR at <> at_1")
    # A passage that repeats at once overlaps its first occurrence, which stays whole.
    covers = F.when(F.col("row") == F.col("row_1"), F.array_except("covers", "covers_1")).otherwise(F.col("covers"))
    removed = later.select(F.col("row").alias(row), F.explode(covers).alias("line"))
    removed = removed.groupBy(row).agg(F.collect_set("line").alias(f"{row}_removed"))

    rows = texts.join(removed, row, "left")
    gone = F.coalesce(f"{row}_removed", F.array().cast("array<int>"))

    def without_gone(x: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(x) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n")

    # A list of one binds the lines to a name, so they are split once a text.
    rest = F.get(F.transform(F.array(lines), without_gone), 0)
    text = F.when(F.size(gone) > 0, rest).otherwise(F.col("text"))
    return rows.withColumns(
        {"n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed_lines": F.size(gone), "text": text}
    ).drop(row, f"{row}_removed")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    found = remove_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_lines", "n_removed_lines", "text")
