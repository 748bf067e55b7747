"""Language identification by bit-sliced Bloom filters of byte 4-grams.

One array of bit masks serves as a Bloom filter for every language at once:
bit l of the masks at an n-gram's slots is set if language l uses the n-gram,
so ANDing the masks gives all languages that contain it.  Masks have as many
64-bit parts as the languages need.  A text's n-grams are
counted per language, the counts are corrected for the filter's false
positives, and the language with the most decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.text import mix, text_chunks
from paylake.sources.readers import table_path

GRAM = 4
SLOTS = 1 << 20
PART = 64  # languages in one part of a mask
# Labelled documents per language that a model is fitted on.
SAMPLE = 2000
# A language uses an n-gram that makes up at least this share of its n-grams;
# no language can have more than 1 / LEAST_SHARE of them.
LEAST_SHARE = 1e-5
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def _prepared(text: Column) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(" "))


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and value of every 4-gram of letters and single spaces."""
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[offsets[:-1][np.diff(offsets) > 0]] = True
    data = np.where(letter, data, 32)[kept].astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = data[: 1 - GRAM].copy()
    for i in range(1, GRAM):
        value |= data[i : len(data) - GRAM + 1 + i] << np.uint64(8 * i)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = owner[: len(value)] == owner[GRAM - 1 :]
    return owner[: len(value)][inside], value[inside]


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(values)
    return hashes % np.uint64(SLOTS), (hashes >> np.uint64(32)) % np.uint64(SLOTS)


@dataclass
class Languages:
    """The learned languages, the most frequent first, and their shared filter.

    ``masks`` has a row of slots for each part.
    """

    names: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter lets pass."""
        places = (divmod(number, PART) for number in range(len(self.names)))
        return np.array([(self.masks[part] >> np.uint64(bit) & np.uint64(1)).mean() ** 2 for part, bit in places])


def learn(labelled: DataFrame) -> Languages:
    """Fit the filter on ``text`` and ``lang`` of up to SAMPLE documents a language.

    Rows without a language are ignored.  The sample is a fixed choice by hash.
    """
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", F.col("lang").cast("string"), "text")
    counted = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    names = [row["lang"] for row in counted]
    numbers = {name: number for number, name in enumerate(names)}
    # Only about twice SAMPLE documents of a language are ranked, however frequent it is.
    shares = [(row["lang"], 2 * SAMPLE / row["count"]) for row in counted]
    shares = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").join(F.broadcast(shares), "lang").where(drawn).withColumn("place", F.row_number().over(place))
    chosen = chosen.where(F.col("place") <= SAMPLE).select("doc_id", "lang").distinct()
    sample = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.array([numbers[x] for x in batch.column(0).to_pylist()], np.uint64)
            for first, end, data, offsets in text_chunks(batch.column(1)):
                owner, values = grams(data, offsets)
                keys, n = np.unique(number[first:end][owner] << np.uint64(8 * GRAM) | values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], names=["key", "n"])

    counts = sample.select("lang", _prepared(F.col("text"))).mapInArrow(count, "key long, n long")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n")).withColumn("number", F.shiftright("key", 8 * GRAM))
    totals = counts.groupBy("number").agg((F.sum("n") * LEAST_SHARE).alias("least"))
    used = counts.join(F.broadcast(totals), "number").where("n >= least").select("key").toArrow()
    keys = used["key"].to_numpy().astype(np.uint64)
    masks = np.zeros((-(-len(names) // PART), SLOTS), np.uint64)
    part, bit = np.divmod(keys >> np.uint64(8 * GRAM), np.uint64(PART))
    for slots in _slots(keys & np.uint64((1 << 8 * GRAM) - 1)):
        np.bitwise_or.at(masks, (part, slots), np.uint64(1) << bit)
    return Languages(names, masks)


def identify(documents: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, lang_pred and score (0 to 1) for the whole text of every row.

    The score is the language's share of all languages' corrected counts.  Texts
    that are null or have no letter are ``und`` with score 0, as is everything
    if no language was learned.  A text of unknown n-grams only gets the most
    frequent language with score 0.
    """
    names, masks, passing = languages.names, languages.masks, languages.false_positives()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(2)):
                size = end - first
                owner, values = grams(data, offsets)
                one, two = _slots(values)
                bounds = np.searchsorted(owner, np.arange(size + 1))
                counts = np.zeros((size, len(names)))
                for number in range(len(names)):
                    part, bit = divmod(number, PART)
                    if bit == 0:
                        found = masks[part][one] & masks[part][two]
                    hits = np.cumsum(found >> np.uint64(bit) & np.uint64(1), dtype=np.int64)
                    hits = np.diff(np.concatenate([[0], hits])[bounds])
                    counts[:, number] = (hits - np.diff(bounds) * passing[number]) / max(1 - passing[number], 1e-9)
                counts = np.maximum(counts, 0)
                best, total = counts.argmax(1), counts.sum(1)
                score = counts[np.arange(size), best] / np.where(total > 0, total, 1)
                lettered = batch.column(1).slice(first, size).to_pylist()
                picked = [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                columns = [pa.array(picked, pa.string()), pa.array(np.where(lettered, score, 0.0))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, size), *columns], names=["doc_id", "lang_pred", "score"]
                )

    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    if not names:
        return documents.select(doc_id, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return documents.select(doc_id, lettered, _prepared(text)).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fixed third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from two thirds of it."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(documents, learn(documents.where(~held_out(F.col("doc_id")))))
    return found.withColumn("held_out", held_out(F.col("doc_id")))
