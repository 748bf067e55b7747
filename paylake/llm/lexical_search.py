"""Ranked lexical search over an index in strata of documents of equal length.

A document's normaliser m grows with its length; in a stratum all documents
have the same m.  What a term adds to a score then depends on its frequency tf
alone, so a stratum lists its postings by term and tf and works each impact out
once, however many documents share it.  The highest tf of the asked terms gives
a bound on every score in a stratum: strata are visited from the highest bound
down, and those that can't reach the results found so far are passed over.

The index is made where the documents are: every segment of about
SEGMENT_TERMS terms has its own strata, and nothing is shuffled.  A search reads
all strata and moves only each task's best documents.  Terms are stored as
64-bit hashes; that an asked term shares one with another term has odds of
2**-64 for each pair of an asked and an indexed term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.storage import stored
from paylake.llm.text import NOT_TERM, text_chunks, word_hashes, word_spans
from paylake.sources.readers import table_path

SEGMENT_TERMS = 1 << 21
# Terms of the queries that are searched for together, in one reading of the index.
BLOCK_TERMS = 1 << 20
RESULTS = 50
# Candidates kept before they are cut down to the best.
_PENDING = 1 << 16
# Pairs of a query and a document that are scored at once.
_PAIRS = 1 << 18
# Stands for a missing doc_id inside the index.
_NO_ID = -(1 << 63)
# Rows with long lists: small row groups keep the memory of a reader small.
_ROW_GROUP_BYTES = 8 << 20

_STRATUM = "m long, doc_ids array<long>, terms array<long>, tfs array<int>, ends array<int>, places array<int>"


@dataclass
class Index:
    """Strata of a corpus and the number of documents in them.

    In a row of ``strata``, group g of postings holds the documents
    ``doc_ids[places[ends[g - 1]:ends[g]]]``, in which ``terms[g]`` occurs
    ``tfs[g]`` times.  Groups are sorted by term, then tf.
    """

    strata: DataFrame
    documents: int


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _segment(hashes: np.ndarray, owner: np.ndarray, ids: pa.Array, m: np.ndarray) -> pa.RecordBatch:
    """Strata of the documents ``ids`` with normalisers ``m``; ``hashes`` are their terms."""
    by_m = np.argsort(m, kind="stable")
    normalisers, first = np.unique(m[by_m], return_index=True)
    doc_bounds = np.append(first, len(m))
    stratum = np.repeat(np.arange(len(first)), np.diff(doc_bounds))
    position = np.empty(len(m), np.int64)
    position[by_m] = np.arange(len(m))

    vocabulary, term = np.unique(hashes.view(np.int64), return_inverse=True)
    posting, tf = np.unique(position[owner] * len(vocabulary) + term, return_counts=True)
    doc, term = np.divmod(posting, len(vocabulary))
    group = (stratum[doc] * len(vocabulary) + term) * (tf.max() + 1) + tf
    order = np.argsort(group, kind="stable")
    group, doc, term, tf = group[order], doc[order], term[order], tf[order]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    ends = np.append(starts[1:], len(group))
    posting_bounds = np.searchsorted(stratum[doc], np.arange(len(first) + 1))
    group_bounds = np.searchsorted(starts, posting_bounds)
    ends -= np.repeat(posting_bounds[:-1], np.diff(group_bounds))
    columns = [
        pa.array(normalisers, pa.int64()),
        pa.ListArray.from_arrays(pa.array(doc_bounds, pa.int32()), ids.take(pa.array(by_m))),
        _lists(vocabulary[term[starts]], group_bounds, pa.int64()),
        _lists(tf[starts], group_bounds, pa.int32()),
        _lists(ends, group_bounds, pa.int32()),
        _lists(doc - doc_bounds[stratum[doc]], posting_bounds, pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["m", "doc_ids", "terms", "tfs", "ends", "places"])


def build_index(documents: DataFrame) -> Index:
    """Index the whole ``text`` of every row under its ``doc_id``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    only A-Z lower-cased.  Texts without a term (null and empty ones too) take no
    part.  Repeated rows and rows without an id are documents like all others.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    documents = documents.select(doc_id.alias("doc_id"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with_terms = terms = 0
            for _, _, data, offsets in text_chunks(batch.column(0)):
                starts, _ = word_spans(data, offsets, NOT_TERM)
                n = np.diff(np.searchsorted(starts, offsets))
                with_terms, terms = with_terms + int((n > 0).sum()), terms + int(n.sum())
            yield pa.RecordBatch.from_pydict({"documents": [with_terms], "terms": [terms]})

    counted = documents.select("text").mapInArrow(count, "documents long, terms long")
    counted = counted.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    total, terms = counted["documents"] or 0, counted["terms"] or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sizes, ids, size = [], [], [], 0
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                found, bounds = word_hashes(data, offsets, NOT_TERM)
                n = np.diff(bounds)
                hashes.append(found)
                sizes.append(n[n > 0])
                ids.append(batch.column(0).slice(first, end - first).filter(pa.array(n > 0)))
                size += len(found)
                if size >= SEGMENT_TERMS:
                    yield segment(hashes, sizes, ids)
                    hashes, sizes, ids, size = [], [], [], 0
        if size:
            yield segment(hashes, sizes, ids)

    def segment(hashes: list[np.ndarray], sizes: list[np.ndarray], ids: list[pa.Array]) -> pa.RecordBatch:
        n = np.concatenate(sizes)
        m = 100 - 50 + (50 * n * total) // terms
        return _segment(np.concatenate(hashes), np.repeat(np.arange(len(n)), n), pa.concat_arrays(ids), m)

    strata = documents.mapInArrow(build, _STRATUM)
    return Index(stored(strata, "strata", {"parquet.block.size": _ROW_GROUP_BYTES}), total)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class _Block:
    """Queries searched for together: query ``items[s]`` asks for ``terms[slots[s]]``."""

    ids: list[int | None]
    terms: np.ndarray
    items: np.ndarray
    slots: np.ndarray

    def found(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted ``terms`` are asked for, and their numbers here."""
        number = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[number] == terms
        return np.flatnonzero(hit), number[hit]


def _blocks(queries: DataFrame) -> Iterator[_Block]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets, NOT_TERM)
                terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                terms = pa.array(terms, pa.list_(pa.int64()))
                ids = batch.column(0).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, terms], names=["item_id", "terms"])

    def block(rows: list[tuple[int | None, np.ndarray]]) -> _Block:
        terms, slots = np.unique(np.concatenate([x for _, x in rows]), return_inverse=True)
        return _Block([x for x, _ in rows], terms, np.repeat(np.arange(len(rows)), [len(x) for _, x in rows]), slots)

    rows, size = [], 0
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    for row in asked.mapInArrow(split, "item_id long, terms array<long>").where("size(terms) > 0").toLocalIterator():
        rows.append((row["item_id"], np.array(row["terms"], np.int64)))
        size += len(row["terms"])
        if size >= BLOCK_TERMS:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def _weights(index: Index, block: _Block) -> np.ndarray:
    """How much each asked term weighs: the more, the fewer documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                terms, ends = (column[i].values.to_numpy() for column in batch.columns)
                groups, number = block.found(terms)
                np.add.at(total, number, np.diff(ends, prepend=0)[groups])
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "df"])

    counts = index.strata.select("terms", "ends").mapInArrow(count, "term long, df long")
    counts = counts.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(block.terms), np.int64)
    df[counts["term"].to_numpy()] = counts["df"].to_numpy()
    return np.floor(1000 * np.log((2 * index.documents + 2) / (2 * df + 1))).astype(np.int64)


class _Best:
    """The ``count`` best documents of every query among those added so far."""

    def __init__(self, queries: int, count: int) -> None:
        self.queries, self.count = queries, count
        self.least = np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)
        self.added: list[np.ndarray] = []
        self.pending = 0

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        self.added.append(np.stack([query, score, doc]))
        self.pending += len(query)
        if self.pending >= _PENDING:
            self.settle()

    def settle(self) -> None:
        rows = np.concatenate([self.rows, *self.added], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        bounds = np.searchsorted(rows[0], np.arange(self.queries + 1))
        rank = np.arange(rows.shape[1]) - bounds[rows[0]]
        full = np.diff(bounds) >= self.count
        self.least[full] = rows[1, bounds[:-1][full] + self.count - 1]
        self.rows, self.added, self.pending = rows[:, rank < self.count], [], 0


@dataclass
class _Stratum:
    """One stratum's postings of asked terms.

    ``bounds`` has the highest score that each query could find here.  Group g
    belongs to asked term ``terms[g]``, adds ``impacts[g]`` to a score and holds
    the documents ``ids[places[starts[g]:ends[g]]]``.
    """

    bounds: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    ids: np.ndarray

    def visit(self, block: _Block, best: _Best) -> None:
        """Score the documents for every query that could still find a result here."""
        step = max(1, _PAIRS // len(self.ids))
        for first in range(0, len(block.ids), step):
            slots = slice(*np.searchsorted(block.items, [first, first + step]))
            items, asked = block.items[slots], block.slots[slots]
            is_open = self.bounds[items] >= best.least[items]
            items, asked = items[is_open], asked[is_open]
            left, right = np.searchsorted(self.terms, asked), np.searchsorted(self.terms, asked, "right")
            groups = _ranges(left, right)
            if not len(groups):
                continue
            queries, row = np.unique(np.repeat(items, right - left), return_inverse=True)
            sizes = self.ends[groups] - self.starts[groups]
            pairs = np.repeat(row * len(self.ids), sizes) + self.places[_ranges(self.starts[groups], self.ends[groups])]
            scores = np.zeros(len(queries) * len(self.ids), np.int64)
            np.add.at(scores, pairs, np.repeat(self.impacts[groups], sizes))
            good = np.flatnonzero(scores >= np.repeat(best.least[queries], len(self.ids)))
            best.add(queries[good // len(self.ids)], scores[good], self.ids[good % len(self.ids)])


def _search_block(index: Index, block: _Block, count: int) -> DataFrame:
    weights = _weights(index, block)

    def read(row: dict[str, np.ndarray], m: int) -> _Stratum:
        groups, terms = block.found(row["terms"])
        tfs, kind = np.unique(row["tfs"][groups].astype(np.int64), return_inverse=True)
        impacts = weights[terms] * ((1_000_000_000 * tfs) // (1000 * tfs + 20 * m))[kind]
        highest = np.zeros(len(block.terms), np.int64)
        highest[terms] = impacts  # the last group of a term has its highest tf
        bounds = np.zeros(len(block.ids), np.int64)
        np.add.at(bounds, block.items, highest[block.slots])
        starts = np.concatenate([[0], row["ends"]])[groups]
        return _Stratum(bounds, terms, impacts, starts, row["ends"][groups], row["places"], row["doc_ids"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block.ids), count)
        for batch in batches:
            lists = {name: batch.column(name) for name in batch.schema.names[1:]}
            strata = [
                read({name: column[i].values.to_numpy() for name, column in lists.items()}, batch.column("m")[i].as_py())
                for i in range(batch.num_rows)
            ]
            for stratum in sorted(strata, key=lambda s: -int(s.bounds.max())):
                stratum.visit(block, best)
        best.settle()
        query, score, doc_id = best.rows
        item_id = pa.array([block.ids[q] for q in query], pa.int64())
        columns = [pa.array(query), item_id, pa.array(doc_id), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])

    found = index.strata.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    # A task leaves at most ``count`` rows a query; groups of tasks are cut down before the last ranking.
    best_first = [F.desc("score"), F.asc("doc_id")]
    found = found.withColumn("part", F.spark_partition_id() % 256)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*best_first)))
    found = found.where(F.col("rank") <= count)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first)))
    doc_id = F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id")
    return found.where(F.col("rank") <= count).select("item_id", "rank", doc_id, "score")


def search(index: Index, queries: DataFrame, count: int = RESULTS) -> DataFrame:
    """The ``count`` best documents of the index for every row of ``queries``.

    Returns item_id, rank (from 1), doc_id and score for the ``text`` of each row,
    looked up under its ``item_id``; only scores above 0 count, and equal ones rank
    by doc_id, rows without an id first.  A query without terms finds nothing.
    Queries of the same id are answered one by one.  Any number of queries is
    taken, in blocks of BLOCK_TERMS terms.
    """
    found = queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(queries):
        found = found.union(_search_block(index, block, count))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the whole ``documents`` table closest in words to each item of
    ``benchmark``: where test questions may have leaked into the corpus."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return search(build_index(documents), spark.read.parquet(table_path(data_dir, "benchmark")))
