"""Periodic runs of words, found by catchers over blocks of a power of two.

A run repeats itself: words one period apart are equal, over two periods or
more.  For every k the text is cut into blocks of 2**k words.  A completed
block catches squares (two equal halves) of 2**(k+1) - 1 to 2**(k+2) - 2 words
a half: the first half of any such square holds a whole block, which occurs
again one period later.  Every word appended after the block is compared with
it as the start of such an occurrence.  Squares caught by neighbouring blocks
at the same distance belong to one run; its ends lie within a block on either
side and are found by comparing ever shorter stretches.

The words of many texts are compared at once, one k after the other, so a text
of n words takes time and memory of order n log n, whatever it repeats.
Stretches are compared by 64-bit hashes, which are wrong once in 2**64 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.text import mix, span_hashes, text_chunks, word_spans

# The shortest run that counts, in words.
LEAST_LENGTH = 12

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _caught(codes: list[np.ndarray], offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of every stretch that recurs ``offset`` to
    ``offset + size - 1`` words later and holds a whole block of the last level."""
    level = len(codes) - 1
    size = 1 << level
    code = codes[level]
    near = max(0, len(code) - offset)
    same = np.zeros(-(-near // size) * size, bool)
    same[:near] = np.repeat(code[::size], size)[:near] == code[offset:]
    # Row b, column r: block b recurs offset + r words after its start.
    same = same.reshape(-1, size)
    edges = np.zeros((len(same) + 1, size), bool)
    edges[:-1] = same
    edges[1:] ^= same
    shift, block = np.nonzero(edges.T)
    # The edges of a column alternate between first blocks and the blocks after the last.
    period = offset + shift[::2]
    start, end = block[::2] * size, block[1::2] * size
    for k in reversed(range(level)):
        code, step = codes[k], 1 << k
        last = len(code) - 1
        longer = (end + period <= last) & (code[np.minimum(end, last)] == code[np.minimum(end + period, last)])
        end = end + step * longer
        before = start - step
        longer = (before >= 0) & (code[np.maximum(before, 0)] == code[np.maximum(before, 0) + period])
        start = start - step * longer
    return start, end, period


def find_runs(words: np.ndarray, longest: int, least_length: int = LEAST_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, in order.

    ``words`` are 64-bit codes, equal for equal words.  No run is longer than
    ``longest`` words; texts are kept apart by a code that occurs only once.
    """
    codes = [mix(words)]
    found = []
    while 2 * (2 << (len(codes) - 1)) - 2 <= longest and len(codes[-1]):
        size = 1 << (len(codes) - 1)
        for offset in (2 * size - 1, 3 * size - 1):
            start, end, period = _caught(codes, offset)
            length = end - start + period
            kept = length >= np.maximum(least_length, 2 * period)
            found.append(np.stack([start[kept], length[kept], period[kept]]))
        code = codes[-1]
        codes.append(mix(code[:-size] * _FACTOR + code[size:]) if len(code) > size else code[:0])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, length, period = np.concatenate(found, 1)
    # A run is also caught at multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_of_chunk(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of every text of a chunk."""
    starts, ends = word_spans(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    texts = len(offsets) - 1
    # One separator follows the words of every text.
    codes = np.empty(len(starts) + texts, np.uint64)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(texts), counts)
    codes[np.arange(len(starts)) + owner] = span_hashes(data, starts, ends, folded=False) | np.uint64(1)
    codes[bounds[1:] + np.arange(texts)] = np.arange(texts, dtype=np.uint64) << np.uint64(1)
    start, length, period = find_runs(codes, int(counts.max(initial=0)))
    first_code = bounds[:-1] + np.arange(texts)
    text = np.searchsorted(first_code, start, "right") - 1
    begin = start - text

    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, begin + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    # A word that another one follows keeps the white space after it, as a blank.
    followed = np.zeros(len(owner), bool)
    followed[:-1] = owner[1:] == owner[:-1]
    out = data.copy()
    out[ends[followed]] = 0x20
    np.add.at(change, ends + followed, -1)
    shown = np.cumsum(change[:-1], dtype=np.int8) > 0
    place = np.concatenate([[0], np.cumsum(shown)])[offsets]
    collapsed = pa.Array.from_buffers(
        pa.large_string(), texts, [None, pa.py_buffer(place.astype(np.int64)), pa.py_buffer(out[shown])]
    )
    columns = [pa.array(x) for x in (start - first_code[text], length, period)]
    places = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), pa.StructArray.from_arrays(columns, fields=list(_RUN))), collapsed


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every whole text, and the text without their repeats.

    Returns ``doc_id``, ``runs`` (start in words from 0, length and smallest
    period; by start, then period) and ``collapsed``: the words that lie in no
    run after its first period, joined by single blanks.  A run is at least
    LEAST_LENGTH words and two periods long and can't be extended.  One row per
    input row, repeated ones included; a null or empty text has no runs and an
    empty ``collapsed``.  Other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                runs, collapsed = _runs_of_chunk(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), runs, collapsed.cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: how much its text repeats itself.

    ``n_runs``; start, length, period and exponent (length / period, in
    thousandths, rounded down) of the longest run (ties: the first one, then the
    shortest period; null without runs); SHA-256 digests of the run list
    (``start,length,period`` lines) and of the collapsed text, to compare
    results without moving texts.
    """
    found = collapse_runs(documents)
    # The greatest (length, -start, -period) is the longest run, the first among equals.
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
