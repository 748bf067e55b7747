"""A language model from a probabilistic suffix tree over words.

The tree's nodes are contexts: the last one or two words.  A context stays only
if its next-word counts diverge clearly from what its parent predicts.  Its
distribution is the discounted counts of the words that followed it repeatedly,
plus the parent's distribution for the rest; a word that followed once leaves
its count to the parent.  At the root, unseen words share what the discount
sets free.

A text's log-probability is then a sum: each word, pair and triple of
neighbouring words adds what the model stores for it, or nothing.  The model
grows with the corpus, so it is kept in tables and looked up by joins; every
task holds only the most frequent entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.storage import discard, stored
from paylake.llm.text import _BASE, mix, text_chunks, word_hashes
from paylake.sources.readers import table_path

# Least share of all tokens of the entries that every task holds.  Others are
# looked up by a join, so this doesn't change any score.
HELD_SHARE = 1e-6
DISCOUNT = 0.75
# What a word seen once keeps of its count for itself is 1 less this, at least.
MOST_DISCOUNT = 0.9
# Pairs and triples outnumber all else, so they are counted and looked up in
# several passes over the texts, each for its share of the keys: these numbers are
# powers of 2, and the last bits of a key tell its pass.
COUNTING_PASSES = 2
SCORING_PASSES = 4

END = np.uint64(0)
START = np.uint64(1)
# Distinct keys that a counting task gathers before it passes them on.
GATHERED = 1 << 21


class Index:
    """Positions of 64-bit keys in an array, by open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.mask = np.uint64((1 << max(4, 2 * len(keys)).bit_length()) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        left, home = np.arange(len(keys)), mix(keys) & self.mask
        while len(left):
            slot = home[left]
            free = np.flatnonzero(self.slots[slot] < 0)
            taken, first = np.unique(slot[free], return_index=True)
            self.slots[taken] = left[free[first]]
            left = np.delete(left, free[first])
            home[left] = (home[left] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = mix(keys) & self.mask
        found = self.slots[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            slot[left] = (slot[left] + np.uint64(1)) & self.mask
            found[left] = self.slots[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key for each two."""
    return mix(first * np.uint64(_BASE) + second)


def _sequence(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with their ends: text number, word hash, the hash
    before it, and whether it is the first of its text."""
    hashes, bounds = word_hashes(data, offsets)
    hashes = np.insert(hashes, bounds[1:], END)
    sizes = np.diff(bounds) + 1
    first = np.zeros(len(hashes), bool)
    first[np.cumsum(sizes) - sizes] = True
    last = np.where(first, START, np.roll(hashes, 1))
    return np.repeat(np.arange(len(sizes)), sizes), hashes, last, first


def _pairs_and_triples(hashes: np.ndarray, last: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the pair that ends at each token, and of the triple at all but first ones."""
    pairs = joined(last, hashes)
    later = np.flatnonzero(~first)
    return pairs, joined(pairs[later - 1], pairs[later])


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Count equal (context, next) over all parts, in bounded memory."""

    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        key, context, following, n = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
        kept = order[starts]
        return key[starts], context[kept], following[kept], np.add.reduceat(n[order], starts) if len(key) else n

    def batch(_: np.ndarray, context: np.ndarray, following: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(c.view(np.int64)) for c in (context, following, n)]
        return pa.RecordBatch.from_arrays(columns, names=["context", "next", "n"])

    held, size = [], 0
    for context, following in parts:
        held.append((joined(context, following), context, following, np.ones(len(context), np.int64)))
        size += len(context)
        if size > GATHERED:
            held = [merged(held)]
            size = len(held[0][0])
            if size > GATHERED // 2:
                yield batch(*held[0])
                held, size = [], 0
    if held:
        yield batch(*merged(held))


def _counted(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(context, next, n) over all texts; ``keys`` gives the first two for a run of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (c for batch in batches for c in text_chunks(batch.column(0)))
        return _gathered(keys(data, offsets) for _, _, data, offsets in chunks)

    counts = texts.mapInArrow(count, "context long, next long, n long")
    return counts.groupBy("context", "next").agg(F.sum("n").alias("n"))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = _sequence(data, offsets)[1]
    return np.zeros(len(hashes), np.uint64), hashes


def _successors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and the token."""
    _, hashes, last, _ = _sequence(data, offsets)
    return last, hashes


def _pair_successors(part: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The pair before each token, and the pair that ends with it, for a share of the pairs."""

    def successors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, last, first = _sequence(data, offsets)
        pairs = joined(last, hashes)
        later = np.flatnonzero(~first)
        later = later[pairs[later - 1] & np.uint64(COUNTING_PASSES - 1) == part]
        return pairs[later - 1], pairs[later]

    return successors


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, following = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        key = pa.array(joined(context, following).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns, key], names=["context", "next", "n", "key"])


def _repeated(counts: DataFrame, name: str) -> DataFrame:
    """The successors seen more than once, with a key for context and successor."""
    return stored(counts.where("n > 1").mapInArrow(_keyed, "context long, next long, n long, key long"), name)


def _grown(successors: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts whose successors diverge from the parent, and all ``successors``.

    ``known`` has the count of each context and, for each successor, the ``logs``
    of its probability by the parent.  Contexts come with the log of what they
    leave to the parent (``value``), successors with their new ``logs`` and what
    these add to the parent's (``value``).
    """
    parents = known.select(F.col("key").alias("next"), F.col("logs").alias("parent")).hint("merge")
    totals = known.select(F.col("key").alias("context"), F.col("n").alias("total")).hint("merge")
    rows = successors.join(parents, "next").join(totals, "context")
    rows = stored(rows.select("context", "key", "n", "parent", "total"), "successors-and-parents")
    discard(successors)
    share, discounted = F.col("n") / F.col("total"), (F.col("n") - DISCOUNT) / F.col("total")
    sums = rows.groupBy("context").agg(
        F.max("total").alias("n"),
        F.count("*").alias("size"),
        F.sum(share).alias("listed"),
        F.sum(F.exp("parent")).alias("expected"),
        F.sum(F.col("n") * (F.log(share) - F.col("parent"))).alias("gain"),
        F.sum(discounted).alias("discounted"),
    )
    rest = F.greatest(1 - F.col("listed"), F.lit(1e-12))
    gain = F.col("gain") + F.col("n") * rest * F.log(rest / F.greatest(1 - F.col("expected"), F.lit(1e-9)))
    contexts = sums.where(2 * gain > F.col("size") * F.log(F.col("n") + 1))
    left = F.log(F.greatest(1 - F.col("discounted"), F.lit(1e-12)))
    contexts = stored(contexts.select(F.col("context").alias("key"), "n", left.alias("value")), "contexts")
    rests = contexts.select(F.col("key").alias("context"), F.col("value").alias("rest")).hint("merge")
    below = F.col("rest") + F.col("parent")
    logs = F.when(F.col("rest").isNull(), F.col("parent")).otherwise(F.log(discounted + F.exp(below)))
    value = F.coalesce(logs - below, F.lit(0.0))
    grown = rows.join(rests, "context", "left").select("key", "n", logs.alias("logs"), value.alias("value"))
    grown = stored(grown, "successors")
    discard(rows)
    return contexts, grown


def _arrays(rows: DataFrame) -> tuple[Index, np.ndarray, np.ndarray]:
    table = rows.select("key", "n", "value").toArrow()
    keys, n, value = (table[c].to_numpy() for c in ("key", "n", "value"))
    return Index(keys.astype(np.int64).view(np.uint64)), n.astype(np.int64), value.astype(float)


@dataclass
class Model:
    """What each word (``words``), and each pair and triple of words (``values``),
    adds to a text's log-probability."""

    tokens: int
    distinct: int
    unseen: float
    words: DataFrame
    values: DataFrame
    held: float  # least count of the entries that every task holds


def train(documents: DataFrame) -> Model:
    """Learn from the ``text`` of all ``documents``; null texts count as empty."""
    texts = documents.select(F.col("text").cast("string"))
    counts = stored(_counted(texts, _words).select(F.col("next").alias("key"), "n"), "word-counts")
    sums = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, distinct, once, twice = (x or 0 for x in sums)
    discount = min(once / (once + 2 * twice) if once else 0.5, MOST_DISCOUNT)
    root = counts.withColumn("logs", F.log(F.col("n") - discount) - float(np.log(tokens + 1)))

    # Texts start as often as they end.
    start = root.where(F.col("key") == int(END)).withColumn("key", F.lit(int(START)).cast("long"))
    contexts, pairs = _grown(_repeated(_counted(texts, _successors), "pairs"), root.union(start))
    triples = [_repeated(_counted(texts, _pair_successors(part)), "triples") for part in range(COUNTING_PASSES)]
    pair_contexts, triples = _grown(reduce(DataFrame.union, triples), pairs)

    # Every word is the context of one token, and every end comes with one start.
    rests = contexts.select(F.when(F.col("key") == int(START), int(END)).otherwise(F.col("key")).alias("key"), "value")
    words = root.join(rests.hint("merge"), "key", "left")
    words = stored(words.select("key", "n", (F.col("logs") + F.coalesce("value", F.lit(0))).alias("value")), "words")
    values = reduce(DataFrame.union, (t.select("key", "n", "value") for t in (pairs, pair_contexts, triples)))
    values = stored(values, "values")
    discard(counts, contexts, pairs, pair_contexts, triples)
    unseen = float(np.log((discount * distinct + 1) / (tokens + 1)))
    return Model(tokens, distinct, unseen, words, values, max(2, HELD_SHARE * tokens))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with n_tokens, n_known, base_score and score of its text.

    Scores are log10 probabilities: ``score`` by the tree, ``base_score`` by
    add-one word frequencies.  One row per input row; a null text is empty and
    has only its end token.
    """
    base_total = float(np.log(model.tokens + model.distinct + 1))
    frequent = F.col("n") >= model.held
    words, counts, word_logs = _arrays(model.words.where(frequent | (F.col("key") == int(END))))
    held = model.values.where(frequent).groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"))
    held, _, held_logs = _arrays(held)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over what this task holds, and the other words."""
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(2)):
                owner, hashes, last, firsts = _sequence(data, offsets)
                size, place = end - first, words.find(hashes)
                known = place >= 0
                base = np.log(counts[place[known]] + 1) - base_total
                logs = np.bincount(owner[known], word_logs[place[known]], size)
                for keys, owners in zip(_pairs_and_triples(hashes, last, firsts), (owner, owner[~firsts])):
                    at = held.find(keys)
                    logs += np.bincount(owners[at >= 0], held_logs[at[at >= 0]], size)
                others = np.bincount(owner[~known], minlength=size)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(others)]), pa.int32()), pa.array(hashes[~known].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).slice(first, size) for i in (0, 1)),
                        pa.array(np.bincount(owner, minlength=size), pa.int64()),
                        pa.array(np.bincount(owner[known], minlength=size), pa.int64()),
                        pa.array(np.bincount(owner[known], base, size)),
                        pa.array(logs),
                        lists,
                    ],
                    names=["row", "doc_id", "n_tokens", "n_known", "base", "logs", "others"],
                )

    def others(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A share of the pairs and triples that no task holds."""

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch.column(0).to_numpy()
                for first, end, data, offsets in text_chunks(batch.column(1)):
                    owner, hashes, last, firsts = _sequence(data, offsets)
                    keys = np.concatenate(_pairs_and_triples(hashes, last, firsts))
                    wanted = np.flatnonzero(keys & np.uint64(SCORING_PASSES - 1) == part)
                    wanted = wanted[held.find(keys[wanted]) < 0]
                    owners = np.concatenate([owner, owner[~firsts]])[wanted]
                    columns = [pa.array(numbers[first:end][owners]), pa.array(keys[wanted].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=["row", "key"])

        return rows

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "texts")
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, logs double, others array<long>"
    rows = stored(texts.mapInArrow(partial, schema), "partial-scores")

    rare = rows.select("row", F.explode("others").alias("key")).join(model.words.hint("merge"), "key", "left")
    sums = [
        rare.groupBy("row").agg(
            F.count("n").alias("more_known"),
            F.sum(F.log(F.coalesce("n", F.lit(0)) + 1) - base_total).alias("more_base"),
            F.sum(F.coalesce("value", F.lit(model.unseen))).alias("more_logs"),
        )
    ]
    rest = model.values.where(~frequent & (F.col("value") != 0)).select("key", "value")
    for part in range(SCORING_PASSES):
        found = texts.select("row", "text").mapInArrow(others(part), "row long, key long")
        share = rest.where(F.col("key").bitwiseAND(SCORING_PASSES - 1) == part)
        found = found.join(share.hint("shuffle_hash"), "key").groupBy("row").agg(F.sum("value").alias("more_logs"))
        found = stored(found, "looked-up")
        sums.append(found.select("row", F.lit(0).alias("more_known"), F.lit(0.0).alias("more_base"), "more_logs"))
    discard(texts)
    more = reduce(DataFrame.union, sums).groupBy("row")
    more = more.agg(*(F.sum(c).alias(c) for c in ("more_known", "more_base", "more_logs")))

    def total(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column.removeprefix('n_')}", F.lit(0))

    return rows.drop("others").join(more.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        total("n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (total("base") / np.log(10)).alias("base_score"),
        (total("logs") / np.log(10)).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fixed seventh of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table by a model of its other six sevenths."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    scores = score(documents, train(documents.where(~held_out(F.col("doc_id")))))
    return scores.withColumn("held_out", held_out(F.col("doc_id")))
