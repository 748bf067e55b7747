"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length.  Sums over the lengths from the top
down then answer totals, quantiles and truncated totals exactly, without
another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.storage import stored
from paylake.llm.tokens import encoder
from paylake.sources.readers import table_path

# Lengths per block; sums run within blocks, then over the blocks' totals.
BLOCK = 1024


def token_lengths(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(length): each document's number of tokens; a null text has none."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).packed_ids
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], names=["length"])

    return documents.select(F.col("text").cast("string")).mapInArrow(lengths, "length long")


def length_histogram(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per distinct document length, with sums from that length up.

    Columns: length; documents of that length; documents_from and tokens_from
    (documents at least that long, and their tokens); truncated_tokens (tokens
    left in the corpus if every document is cut to that length).  An empty
    table gives no rows; empty and null texts count under length 0.
    """
    counts = token_lengths(documents, tokenizer_dir).groupBy("length").agg(F.count("*").alias("documents"))
    counts = stored(counts.withColumn("block", F.floor(F.col("length") / BLOCK)), "lengths")
    tokens = F.col("length") * F.col("documents")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("more"), F.sum(tokens).alias("more_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("more").over(above), F.lit(0)).alias("more"),
        F.coalesce(F.sum("more_tokens").over(above), F.lit(0)).alias("more_tokens"),
        F.sum("more_tokens").over(Window.partitionBy()).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length"))
    sums = counts.join(blocks, "block").select(
        "length",
        "documents",
        (F.col("more") + F.sum("documents").over(inside)).alias("documents_from"),
        (F.col("more_tokens") + F.sum(tokens).over(inside)).alias("tokens_from"),
        "all_tokens",
    )
    shortened = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    return sums.withColumn("truncated_tokens", shortened).drop("all_tokens")


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit`` tokens."""
    row = histogram.agg(
        F.sum(F.least("length", F.lit(limit)) * F.col("documents")).alias("tokens"),
    ).first()
    return row["tokens"] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents don't exceed."""
    total = histogram.agg(F.sum("documents")).first()[0]
    if not total:
        return None
    reached = F.lit(total) - F.col("documents_from") + F.col("documents") >= F.lit(share * total)
    return histogram.where(reached).agg(F.min("length")).first()[0]


def corpus_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of the whole ``documents`` table."""
    return length_histogram(spark.read.parquet(table_path(data_dir, "documents")))
