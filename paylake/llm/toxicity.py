"""Toxic sentences, learned from labels of whole documents.

A document is a bag of sentences and is toxic if any of them is.  Each sentence
gets a probability from its distinct terms by logistic regression, less that
of a sentence without any telling term; noisy-or joins them into the document's:
1 - (1 - p1)(1 - p2)...  The weights are fitted to document labels through this
formula alone, so no sentence is ever labelled, and the model then tells which
sentences of a toxic document offend.

Sentences end after any run of ``.``, ``!``, ``?`` and line breaks.  Terms are runs of ASCII
letters and digits and of characters beyond ASCII, A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.text import NOT_TERM, text_chunks, word_hashes
from paylake.sources.readers import table_path

# About this many labelled documents of each label are learned from.
SAMPLE = 5000
# Terms that can tell: in at least so many toxic documents of the sample, and with
# odds of being in a toxic one that are so many times those of any document.
LEAST_DOCUMENTS = 2
LEAST_LIFT = 2
# A sentence is toxic with even odds if its weights add up to -BIAS.
BIAS = -5.0
STEPS = 300
STEP_SIZE = 1.0
# Pull of each weight towards 0, in documents: terms without effect keep none.
PENALTY = 0.1
# Documents and sentences are called toxic from this probability on.
TOXIC = 0.5

_OFFENDING = pa.list_(pa.struct([("sentence", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[*b".!?\n"]] = True


@dataclass
class Model:
    """Weights of the sorted term hashes ``terms``; ``leak`` is -log(1 - p) of a
    document without any of them."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the sentences of all texts start, and the end of the last one."""
    end = _ENDS_SENTENCE[data]
    end[:-1] &= ~end[1:]
    return np.union1d(offsets, np.flatnonzero(end) + 1)


def _find(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``vocabulary`` of the terms that are in it, and which those are."""
    place = np.searchsorted(vocabulary, terms)
    known = np.flatnonzero(np.append(vocabulary, terms[:1])[place] == terms)
    known = known[place[known] < len(vocabulary)]
    return place[known], known


def _evidence(z: np.ndarray) -> np.ndarray:
    """-log(1 - p) of sentences whose term weights add up to ``z``; 0 where they are 0."""
    return np.logaddexp(0, BIAS + z) - np.logaddexp(0, BIAS)


def _distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of an owner and a value once, sorted."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[first], values[first]


def fit(terms: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Fit term weights to document labels by proximal AdaGrad.

    ``terms[i]`` is in sentence ``sentence[i]``, each once; sentence s is in
    document ``document[s]``, which is ``toxic`` or not and counts ``weight`` times.
    """
    share = np.average(toxic, weights=weight) if len(toxic) else 0.0
    holder, held = _distinct(document[sentence], terms)
    vocabulary, held = np.unique(held, return_inverse=True)
    in_toxic, in_clean = (np.bincount(held, (weight * x)[holder], len(vocabulary)) for x in (toxic, ~toxic))
    telling = np.bincount(held, toxic[holder], len(vocabulary)) >= LEAST_DOCUMENTS
    telling &= in_toxic * (1 - share) >= LEAST_LIFT * share * in_clean
    vocabulary = vocabulary[telling]
    if not len(vocabulary):
        return Model(vocabulary, np.zeros(0), share)
    place, known = _find(vocabulary, terms)
    told, sentence = np.unique(sentence[known], return_inverse=True)
    document = document[told]
    weights, leak = np.zeros(len(vocabulary)), 0.01
    seen, seen_leak = np.full(len(vocabulary), 1e-6), 1e-6
    for _ in range(STEPS):
        z = np.bincount(sentence, weights[place], len(document))
        clean = leak + np.bincount(document, _evidence(z), len(toxic))
        pull = weight * np.where(toxic, -1 / np.expm1(clean), 1)
        slope = pull[document] / (1 + np.exp(-BIAS - z))
        gradient = np.bincount(place, slope[sentence], len(vocabulary)) + PENALTY
        seen += gradient**2
        weights = np.maximum(weights - STEP_SIZE * gradient / np.sqrt(seen), 0)
        seen_leak += pull.sum() ** 2
        leak = min(max(leak - 0.01 * pull.sum() / np.sqrt(seen_leak), 1e-6), 0.1)
    used = weights > 0
    return Model(vocabulary[used], weights[used], leak)


def _sentence_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of all sentences, the text of each, and the distinct terms of every sentence."""
    bounds = _sentences(data, offsets)
    hashes, term_bounds = word_hashes(data, bounds, NOT_TERM)
    text = np.searchsorted(offsets, bounds[:-1], "right") - 1
    sentence, terms = _distinct(np.repeat(np.arange(len(text)), np.diff(term_bounds)), hashes)
    return bounds, text, sentence, terms


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on ``text`` of ``documents`` and ``toxic`` (0 or 1) of ``labels``.

    Both have ``doc_id``.  About SAMPLE documents of each label are drawn, a fixed
    choice by hash, and count for all of their label.  Rows without an id or a
    label are ignored; a document with both labels is toxic.  Without toxic
    documents every score is 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), SAMPLE / counts.get(True, 1)).otherwise(SAMPLE / counts.get(False, 1))
    share = F.least(share, F.lit(1.0))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) < share * (1 << 30))
    drawn = drawn.select("doc_id", "toxic", (1 / share).alias("weight"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic", "weight")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(0)):
                _, text, sentence, terms = _sentence_terms(data, offsets)
                sentences = np.searchsorted(text, np.arange(end - first + 1))
                bounds = pa.array(np.searchsorted(sentence, sentences), pa.int32())
                place = sentence - sentences[text[sentence]]
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (place, terms.view(np.int64))]
                columns = [batch.column(i).slice(first, end - first) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays([*columns, *lists], names=["toxic", "weight", "sentences", "terms"])

    rows = texts.mapInArrow(split, "toxic boolean, weight double, sentences array<long>, terms array<long>").toArrow()
    sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
    sentences = rows["sentences"].combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (sentences[1:] != sentences[:-1])
    return fit(
        rows["terms"].combine_chunks().flatten().to_numpy().view(np.uint64),
        np.cumsum(new) - 1,
        owner[new],
        rows["toxic"].to_numpy(),
        rows["weight"].to_numpy(),
    )


def judge(documents: DataFrame, model: Model) -> DataFrame:
    """How likely each whole text is toxic, and the sentences that make it so.

    Returns ``doc_id``, ``score`` (0 to 1) and ``offending``: for a document with a
    score of TOXIC or more its sentences that are as probable, or the most
    probable one if none is, each with its number in the text (from 0), score and
    text.  One row per input row; null and empty texts score as a text without
    any telling term.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                bounds, text, sentence, terms = _sentence_terms(data, offsets)
                place, known = _find(model.terms, terms)
                evidence = _evidence(np.bincount(sentence[known], model.weights[place], len(text)))
                total = 1 - np.exp(-model.leak - np.bincount(text, evidence, end - first))
                chance = 1 - np.exp(-evidence)
                highest = np.zeros(end - first)
                np.maximum.at(highest, text, chance)
                telling = (chance > 0) & (total[text] >= TOXIC) & (chance >= np.minimum(TOXIC, highest[text]))
                offending: list[list[dict]] = [[] for _ in range(end - first)]
                starts = np.searchsorted(text, np.arange(end - first))
                for s in np.flatnonzero(telling):
                    words = data[bounds[s] : bounds[s + 1]].tobytes().decode().strip()
                    offending[text[s]].append({"sentence": s - starts[text[s]], "score": chance[s], "text": words})
                columns = [batch.column(0).slice(first, end - first), pa.array(total), pa.array(offending, _OFFENDING)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "offending"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, offending array<struct<sentence: int, score: double, text: string>>"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of learning: a fixed fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from four fifths of ``labels``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scores = judge(documents, learn(documents, labels.where(~held_out(F.col("doc_id")))))
    predicted = (F.col("score") >= TOXIC).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, "offending")
