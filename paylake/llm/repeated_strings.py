"""Removal of long byte strings that occur more than once in a corpus.

Equal strings of ``LENGTH`` bytes choose the same anchor: the place in them
whose next 16 bytes hash lowest.  So a suffix array needs only the suffixes
at anchors, about one byte in ninety.  Equal strings also agree on half of
their bytes before or after the anchor, and only suffixes that agree on such a
half need sorting together.  For these a stack scan over the common prefixes of
neighbours walks the interval tree from its leaves up.  At each interval the
left contexts are compared: where they differ, the repeat can't be extended,
and all occurrences of the maximal repeat are known.

Anchors whose whole surroundings recur are settled by hash alone, and one of
them stands for all, so copies cost next to nothing and the bytes that travel
are those around the ends of repeats.

A half that very many different surroundings share would make one task sort all
of them.  There the strings around each anchor are counted by hash instead,
which spreads over all tasks and finds the same repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.storage import discard, numbered, stored
from paylake.llm.text import _BASE, _BASE_INVERSE, _BYTE_VALUE, mix, powers, text_chunks
from paylake.sources.readers import table_path

LENGTH = 200
GRAM = 16
BEFORE = LENGTH - GRAM  # bytes before an anchor that a string around it can reach
HALF = BEFORE // 2  # equal strings around an anchor share so many bytes on one side at least
# Surroundings that share a half are sorted in one task up to this number.
CROWD = 10_000

ANCHOR_SCHEMA = "row long, pos long, around long, left long, right long"
CONTEXT_SCHEMA = "row long, pos long, key long, settled boolean, after binary, before binary, is_left boolean"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, place in the text, and hashes of the surroundings of all anchors.

    The hashes are of all that a string around the anchor can reach, of the
    ``HALF`` bytes before it with the anchor, and of the anchor with the
    ``HALF`` bytes after it.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, np.ma.array(none), np.ma.array(none)
    word = data.astype(np.uint64)
    for shift in (1, 2, 4):
        word = word[:-shift] | word[shift:] << np.uint64(8 * shift)
    key = mix(word[:-8] * np.uint64(_BASE) + mix(word[8:]))
    bits = max(20, len(data).bit_length())
    least = key >> np.uint64(bits) << np.uint64(bits) | np.arange(len(key), dtype=np.uint64)
    width, span = BEFORE + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    sizes = np.diff(offsets)
    fits = np.zeros(len(data) + 1, np.int32)
    long_enough = sizes >= LENGTH
    np.add.at(fits, offsets[:-1][long_enough], 1)
    np.add.at(fits, offsets[1:][long_enough] - LENGTH + 1, -1)
    chosen = least[np.cumsum(fits)[: len(least)] > 0] & np.uint64((1 << bits) - 1)
    at = np.unique(chosen).astype(np.int64)
    owner = np.searchsorted(offsets, at, "right") - 1
    first, last = np.maximum(at - BEFORE, offsets[owner]), np.minimum(at + LENGTH, offsets[owner + 1])
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data)), out=total[1:])

    def hashed(first: np.ndarray, last: np.ndarray, salt: np.ndarray) -> np.ndarray:
        value = (total[last] - total[first]) * powers(_BASE_INVERSE, len(data))[first]
        return mix(value + salt.astype(np.uint64) * np.uint64(_BASE)).view(np.int64)

    around = hashed(first, last, at - first)
    # A side that the text is too short for gets no hash.
    sides = []
    for salt, before in ((1, HALF), (2, 0)):
        start, stop = at - before, at - before + HALF + GRAM
        inside = (start >= first) & (stop <= last)
        value = hashed(np.where(inside, start, first), np.where(inside, stop, last), np.full(len(at), salt))
        sides.append(np.ma.array(value, mask=~inside))
    return owner, at - offsets[owner], around, *sides


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for first, end, data, offsets in text_chunks(batch.column(1)):
            owner, pos, around, *sides = anchors(data, offsets)
            columns = [pa.array(c, pa.int64()) for c in (rows[first:end][owner], pos, around)]
            columns += [pa.array(s.data, pa.int64(), mask=np.ma.getmaskarray(s)) for s in sides]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "pos", "around", "left", "right"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before each wanted anchor, and those from it on."""
    for batch in batches:
        out: list[tuple] = []
        for row, text, wanted in zip(*batch.columns):
            text = text.as_buffer().to_pybytes()
            for item in wanted.as_py():
                at = item["pos"]
                before = text[max(0, at - BEFORE) : at]
                out.append((row.as_py(), at, item["key"], item["settled"], text[at : at + LENGTH], before, item["is_left"]))
            if len(out) > 5000:
                yield _context_batch(out)
                out = []
        if out:
            yield _context_batch(out)


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.bool_()]
    names = ["row", "pos", "key", "settled", "after", "before", "is_left"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def maximal_repeats(after: list[bytes], before: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far each suffix's repeats of at least ``length`` bytes reach back and on.

    ``after`` are suffixes in order, ``before`` the reversed bytes before them.
    (0, 0) for a suffix without such a repeat.
    """
    back, on = [0] * len(after), [0] * len(after)
    rank = {i: r for r, i in enumerate(sorted(range(len(after)), key=before.__getitem__))}

    def visit(depth: int, members: list[int]) -> None:
        """An interval: ``members`` share their first ``depth`` bytes."""
        members.sort(key=rank.__getitem__)
        for a, b in zip(members, members[1:]):
            shared = common_prefix(before[a], before[b])
            if shared + depth >= length:
                for i in (a, b):
                    back[i], on[i] = max(back[i], shared), max(on[i], depth)

    stack: list[tuple[int, list[int]]] = []  # open intervals, the deepest last
    for i in range(len(after)):
        depth = common_prefix(after[i - 1], after[i]) if i else 0
        members = [i - 1] if i else []
        while stack and stack[-1][0] > depth:
            closed_depth, closed = stack.pop()
            closed += members
            visit(closed_depth, closed)
            members = closed
        if stack and stack[-1][0] == depth:
            stack[-1][1].extend(members)
        elif i:
            stack.append((depth, members))
    members = [len(after) - 1]
    while stack:
        depth, closed = stack.pop()
        closed += members
        visit(depth, closed)
        members = closed
    return list(zip(back, on))


def _repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans around the anchors that aren't settled; rows come sorted by key and suffix."""

    def spans(group: list[tuple]) -> list[tuple[int, int, int]]:
        found = maximal_repeats([x[4] for x in group], [x[5][::-1] for x in group])
        return [(x[0], x[1] - b, x[1] + o) for x, (b, o) in zip(group, found) if o and not x[3]]

    group: list[tuple] = []
    for batch in batches:
        out = []
        for item in zip(*(c.to_pylist() for c in batch.columns)):
            if group and group[0][2] != item[2]:
                out += spans(group)
                group = []
            group.append(item)
        yield _span_batch(out)
    if group:
        yield _span_batch(spans(group))


def _span_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "start", "stop"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part, out = batch.slice(at, 1000), []
            for doc_id, text, starts, stops in zip(*part.columns):
                text = text.as_buffer().to_pybytes()
                change = np.zeros(len(text) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(change, np.maximum(starts.values.to_numpy(), 0), 1)
                    np.add.at(change, np.minimum(stops.values.to_numpy(), len(text)), -1)
                removed = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
                runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                out.append((doc_id.as_py(), len(text), int(removed.sum()), runs, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def _crowded_spans(contexts: DataFrame) -> DataFrame:
    """Spans around the anchors that aren't settled, by counting strings.

    A string is told by its bytes and the anchor's place in it, so strings with
    several anchors count once for each.  All strings around one anchor overlap
    there, so the outermost repeated ones bound its span.
    """
    before, after = F.length("before"), F.length("after")
    # Strings with all of the left half start at least HALF bytes before the anchor, the others at most.
    least = F.greatest(F.when(F.col("is_left"), HALF).otherwise(0), LENGTH - after)
    most = F.least(F.when(F.col("is_left"), BEFORE).otherwise(HALF), before)
    reach = F.explode(F.when(least <= most, F.sequence(least, most))).alias("reach")
    strings = contexts.select("*", reach)
    string = F.concat("before", "after").substr(before - F.col("reach") + 1, F.lit(LENGTH))
    strings = strings.select("row", "pos", "settled", "key", "reach", F.xxhash64(string).alias("string"))
    same = ["key", "reach", "string"]
    repeated = strings.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    spans = strings.where("NOT settled").join(repeated.hint("merge"), same).groupBy("row", "pos")
    spans = spans.agg(F.max("reach").alias("most"), F.min("reach").alias("least"))
    return spans.select("row", (F.col("pos") - F.col("most")).alias("start"), (F.col("pos") - F.col("least") + LENGTH).alias("stop"))


def remove_repeats(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Cut every byte covered by a 200-byte string that also starts elsewhere.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Strings never cross documents and are judged on the input, so
    all occurrences go, the first one too.  Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (separate removed runs) and kept (the
    remaining bytes; a cut may split a character).  A null text is empty.
    ``crowd`` bounds what one task sorts and doesn't change the result.

    Every table joined here grows with the corpus, and stored hashes take several
    times their file size in memory, so none is broadcast, however small its files.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = numbered(documents.select(F.col("doc_id").cast("long"), text), "row")
    found = stored(texts.select("row", "text").mapInArrow(_anchor_rows, ANCHOR_SCHEMA), "anchors")
    one = F.min(F.struct("row", "pos", "left", "right")).alias("one")
    alike = found.groupBy("around").agg(one, (F.count("*") > 1).alias("settled"))
    alike = alike.select(F.when(F.col("settled"), F.col("around")).alias("around"), "settled", "one.*")
    alike = stored(alike, "surroundings")
    whole = found.join(alike.where("settled").select("around").hint("merge"), "around")
    whole = whole.select("row", (F.col("pos") - BEFORE).alias("start"), (F.col("pos") + LENGTH).alias("stop"))
    whole = stored(whole, "settled-spans")
    discard(found)

    sides = alike.select("row", "pos", "settled", F.posexplode(F.array("left", "right")).alias("side", "key"))
    sides = sides.where("key IS NOT NULL").withColumn("is_left", F.col("side") == 0)
    shared = sides.groupBy("key").agg(F.count("*").alias("n"), F.bool_and("settled").alias("done"))
    shared = stored(shared.where("n > 1 AND NOT done").select("key", "n"), "shared-sides")

    # The sides outnumber those that are shared by far, so they are matched only once.
    matched = sides.join(shared.hint("merge"), "key").withColumn("crowded", F.col("n") > crowd)
    matched = stored(matched.select("row", "pos", "key", "settled", "is_left", "crowded"), "matched-sides")

    def contexts(sides: DataFrame) -> DataFrame:
        wanted = sides.groupBy("row").agg(F.collect_list(F.struct("pos", "key", "settled", "is_left")).alias("wanted"))
        rows = texts.join(wanted.hint("merge"), "row").select("row", F.col("text").cast("binary"), "wanted")
        return rows.mapInArrow(_context_rows, CONTEXT_SCHEMA)

    ends = contexts(matched.where("NOT crowded")).repartition("key").sortWithinPartitions("key", "after")
    ends = ends.mapInArrow(_repeat_rows, "row long, start long, stop long")
    crowded = matched.where("crowded")
    if not crowded.isEmpty():
        ends = ends.union(_crowded_spans(stored(contexts(crowded), "crowded-surroundings")))
    ends = stored(ends, "spans")
    discard(alike)
    spans = whole.union(ends).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    marked = texts.join(spans.hint("merge"), "row", "left").select("doc_id", F.col("text").cast("binary"), "spans.start", "spans.stop")
    return marked.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is cut from each text of the whole ``documents`` table."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
