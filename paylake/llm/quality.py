"""Quality rules for documents, with the frequency of lines across documents.

A line that many documents of one host share is boilerplate.  Lines above the
limit are taken out, and a document that is mostly such lines, or has too few
words without them, is rejected.  So are very short texts and those that
mostly repeat themselves.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.storage import stored
from paylake.sources.readers import table_path

SPACE = " \t\n\v\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When a text fails, and from how many documents on a line is boilerplate."""

    least_words: int = 20
    most_repeated_percent: int = 30
    # Distinct documents of a host that may share a line: this many, or this
    # share of the host's documents if that is more.
    line_documents: int = 20
    line_share: float = 0.01
    # A document is depleted if boilerplate is more than this share of its words.
    most_removed: float = 0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (start and hash, sorted by hash) that occur twice or more."""

    def again(x: Column, i: Column) -> Column:
        before, after = F.get(windows, i - 1)["h"], F.get(windows, i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    starts = F.array_sort(F.transform(F.filter(windows, again), lambda x: x["i"]))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        none,
        lambda sum_, i: F.struct((sum_["n"] + F.least(F.lit(WINDOW), i - sum_["last"])).alias("n"), i.alias("last")),
        lambda sum_: sum_["n"],
    )


def measures(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, host, text_hash, the text's measures and its hashed lines.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word, equal to an earlier one) and n_repeat_words (words in 8-word
    windows found more than once in the text).  Null texts have none of them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string").alias("host"),
        text.alias("text"),
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    rows = rows.withColumn("hashes", hashes)
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i + 1, WINDOW)))
    rows = rows.withColumn("windows", F.when(F.size("hashes") > WINDOW, windows).otherwise(F.array().cast("array<long>")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed))
    normal = F.transform("lines", lambda x: F.lower(F.btrim(x, F.lit(SPACE))))
    line = F.transform(normal, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.size(_words(x)).alias("words")))
    return rows.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("placed")), F.lit(0)).alias("n_repeat_words"),
        line.alias("lines"),
    )


def judge(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every row of ``documents`` (doc_id, source, text).

    Adds to the measures: base_failed (too few words, or too many repeated),
    boilerplate (hashes of the row's lines above the limit) and kept.  Rows
    without a source share one host.  Rows with the same lines count as one
    document, in a line's documents and in the host's, so copies neither turn
    their own text into boilerplate nor hide that of others.
    """
    rows = stored(measures(documents).withColumn("row", F.monotonically_increasing_id()), "measures")
    document = F.xxhash64(F.transform("lines", lambda x: x["hash"])).alias("document")
    host = F.coalesce("host", F.lit("")).alias("host")
    lines = rows.select("row", host, document, F.explode(F.array_distinct("lines")).alias("line"))
    lines = lines.select("row", "host", "document", "line.hash", "line.words")
    hosts = rows.select(host, document).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    frequent = lines.select("host", "hash", "document").distinct()
    frequent = frequent.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > limits.line_documents)
    frequent = frequent.join(hosts, "host").where(F.col("n") > limits.line_share * F.col("documents"))
    frequent = stored(frequent.select("host", "hash"), "frequent-lines")

    removed = lines.join(frequent, ["host", "hash"]).groupBy("row").agg(F.collect_set("hash").alias("boilerplate"))
    rows = rows.join(removed, "row", "left")
    rows = rows.withColumn("boilerplate", F.coalesce("boilerplate", F.array().cast("array<long>")))
    gone = F.aggregate(
        "lines",
        F.lit(0).cast("long"),
        lambda n, x: n + F.when(F.array_contains("boilerplate", x["hash"]), x["words"]).otherwise(0),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words")
    failed = (F.col("n_words") < limits.least_words) | too_repetitive
    depleted = (F.col("n_words") - gone < limits.least_words) | (gone > limits.most_removed * F.col("n_words"))
    return rows.withColumns({"base_failed": failed, "kept": ~failed & ~depleted}).drop("lines", "row")


def apply_rules(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``documents`` without rejected rows, and without boilerplate lines in the rest."""
    doc, host, text_hash, boilerplate = (f"_{uuid.uuid4().hex}" for _ in range(4))
    verdicts = judge(documents, limits).where("kept").groupBy("doc_id", "host", "text_hash")
    verdicts = verdicts.agg(F.first("boilerplate").alias("boilerplate")).toDF(doc, host, text_hash, boilerplate)
    same = (
        F.col("doc_id").cast("long").eqNullSafe(F.col(doc))
        & F.col("source").cast("string").eqNullSafe(F.col(host))
        & (F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))) == F.col(text_hash))
    )
    normal = lambda x: F.xxhash64(F.lower(F.btrim(x, F.lit(SPACE))))
    rest = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(boilerplate, normal(x)))
    text = F.when(F.size(boilerplate) > 0, F.array_join(rest, "\n")).otherwise(F.col("text"))
    return documents.join(verdicts, same).withColumn("text", text).select(*documents.columns)


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for the whole ``documents`` table."""
    return judge(spark.read.parquet(table_path(data_dir, "documents"))).drop("host", "text_hash", "boilerplate")
