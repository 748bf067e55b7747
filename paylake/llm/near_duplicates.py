"""Near-duplicate documents by SetSketch registers.

A document's five-word shingles are summed up in registers that hold the
truncated logarithm of exponentially distributed minima.  Registers merge by
minimum and two documents agree in one with a probability near their Jaccard
similarity.  Runs of registers form bands; documents that share a band are
compared, first by a likelihood estimate from all registers, then on their
full shingle sets.

Documents with equal sets are one class and take part once.  The members of a
band value are first compared with one of them, which joins most of a group at
a cost in proportion to its size.  Where a band value still holds several
components, their members meet by their rare shingles: sorted from rare to
common, the sets of two similar documents share one of the first few, so those
that only have a common passage or many edits of one text never meet.  Members
of one component are not compared again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.storage import bucketed, discard, small_batches, stored
from paylake.llm.text import mix, shingle_hashes, text_chunks, word_hashes
from paylake.sources.readers import table_path

WORDS = 5
REGISTERS = 128
BAND_SIZE = 4
# Ratio of neighbouring register levels; 2**64 levels of it fit 16 bits.
LEVEL_RATIO = 1.001
# Bytes of text that a task sketches at once.
SKETCHED_BYTES = 1 << 18
# Standard deviations by which an estimate may fall short before the exact test.
MARGIN = 5.0
# Sizes of sets that are treated alike when rare shingles are chosen: the bounds
# of classes that are about 5% wide.
_SIZES = np.unique(np.ceil(1.05 ** np.arange(500)).astype(np.int64))

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash binary, shingles binary, registers binary, bands array<long>"

_KEY_SCHEMA = "key long, node long, n long, lone double, rest long"

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """The upper 40 bits of each hash; sorted hashes stay sorted."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of consecutive non-empty groups of element hashes."""
    out = np.empty((len(starts), REGISTERS), np.uint16)
    scaled = np.empty_like(hashes)
    for i, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=scaled)
        least = np.minimum.reduceat(scaled, starts)
        exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
        level = np.floor(1 - np.log(exponential) / np.log(LEVEL_RATIO))
        out[:, i] = np.clip(level, 0, 65535)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for first, end, data, offsets in text_chunks(texts, SKETCHED_BYTES):
            hashes, bounds = shingle_hashes(*word_hashes(data, offsets), WORDS)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            levels = np.zeros((0, REGISTERS), np.uint16)
            if len(full):
                levels = registers(np.concatenate(sets), (np.cumsum(sizes) - sizes)[full])
            groups = levels.reshape(len(full), -1, BAND_SIZE).astype(np.uint64)
            keys = np.arange(1, groups.shape[1] + 1, dtype=np.uint64) * np.ones((len(full), 1), np.uint64)
            for i in range(BAND_SIZE):
                keys = mix(keys * np.uint64(65599) + groups[:, :, i])
            found = {int(row): i for i, row in enumerate(full)}
            at = [found.get(i) for i in range(end - first)]
            set_hash = [
                None if i is None else np.array([np.add.reduce(s), np.bitwise_xor.reduce(mix(s))]).tobytes()
                for i, s in zip(at, sets)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, end - first).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_hash, pa.binary()),
                    pa.array([_pack(s) for s in sets], pa.binary()),
                    pa.array([None if i is None else levels[i].tobytes() for i in at], pa.binary()),
                    pa.array([None if i is None else keys[i].view(np.int64) for i in at], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_hash", "shingles", "registers", "bands"],
            )


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known size, given their registers.

    With u and v the sizes' shares of their sum, a register is larger on the
    left, larger on the right or equal with probabilities u - vJ, v - uJ and J;
    the likelihood is greatest at the smaller root of a quadratic.
    """
    above, below = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - above - below
    u = n_left / (n_left + n_right)
    v = 1 - u
    a = u * v * left.shape[1]
    b = equal * (u * u + v * v) + above * v * v + below * u * u
    c = equal * u * v
    return (b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a)


def _binary_rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), kind) for x in column])


def _likely(threshold: float):
    floor = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                left, right = (_binary_rows(part.column(c), np.uint16) for c in ("registers_a", "registers_b"))
                sizes = (part.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                yield part.select(["a", "b"]).filter(pa.array(estimate(left, right, *sizes) >= floor))

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = _unpack(a.as_py()), _unpack(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def _beside(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` of row numbers with the given columns of both rows."""
    for side in "ab":
        part = rows.select(F.col("row").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        pairs = pairs.join(part, side)
    return pairs


def _links(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``pairs`` whose full sets are similar enough."""
    sized = rows.withColumn("n", F.col("n_shingles"))
    likely = _beside(pairs.distinct(), sized, "registers", "n").mapInArrow(_likely(percent / 100), "a long, b long")
    return _beside(likely, rows, "shingles").mapInArrow(_confirmed(percent), "a long, b long")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of every set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = [_unpack(x.as_py()).view(np.int64) for x in part.column("shingles")]
            owner = np.repeat(part.column("row").to_numpy(), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(sets))], names=["row", "shingle"])


def _rare_keys(percent: int):
    """Keys under which a set meets all others that could be similar enough.

    Sets of x and y elements are similar if they share at least
    ``percent / (100 + percent) * (x + y)``.  Then their elements up to that many
    from the end, in an order common to all sets, share one.  There is a key
    for each such element and pair of size classes.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each set has far more keys than it takes itself, so few sets are taken at once.
        for batch in (part.slice(at, 256) for part in batches for at in range(0, part.num_rows, 256)):
            found, left, counts = [], [], []
            for n, shared in zip(batch.column("n_shingles").to_pylist(), batch.column("shared")):
                least, most = -(-percent * n // 100), 100 * n // percent
                own, first, last = np.searchsorted(_SIZES, [n, least, most], "right") - 1
                others = np.arange(first, last + 1)
                needed = -(-percent * (n + np.maximum(_SIZES[others], least)) // (100 + percent))
                # Elements that no other set has come first and meet nobody.
                shingles = shared.values.field("shingle").to_numpy().view(np.uint64)
                sizes = np.clip(n - needed + 1 - (n - len(shingles)), 0, len(shingles))
                classes = np.repeat(np.minimum(own, others) * len(_SIZES) + np.maximum(own, others), sizes)
                places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found.append(mix(shingles[places] + mix(classes.astype(np.uint64))).view(np.int64))
                left.append(len(shingles) - places)
                counts.append(len(places))
            n = batch.column("n_shingles").to_numpy()
            lone = 1 - batch.column("shared").value_lengths().to_numpy() / n
            columns = [np.repeat(x, counts) for x in (batch.column("row").to_numpy(), n, lone)]
            arrays = [pa.array(x) for x in (np.concatenate(found), *columns, np.concatenate(left))]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "node", "n", "lone", "rest"])

    return keys


def _meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """A row for every ``key`` under which a set meets others.

    ``node`` is the set's row and ``n`` its size; ``rest`` counts its elements from
    the one that made the key on.  ``lone`` is the share of elements that no other
    set has: the lower, the closer a set is to what its group has in common.
    """
    spread = stored(sets.mapInArrow(_spread, "row long, shingle long"), "shingles")
    common = spread.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    shared = spread.join(common, "shingle").groupBy("row").agg(shared)
    keys = sets.select("row", "n_shingles").join(shared, "row").mapInArrow(_rare_keys(percent), _KEY_SCHEMA)
    return stored(keys, "keys")


def _with_parts(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with the component of each as ``part``; a node without links is its own."""
    nodes = nodes.join(components.withColumnRenamed("component", "part"), "node", "left")
    return nodes.withColumn("part", F.coalesce("part", "node"))


def _hub_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Under each key, all nodes of other parts than the most central node, with it."""
    central = F.min_by(F.struct("node", "part"), F.struct("lone", "node")).alias("hub")
    hubs = keys.groupBy("key").agg(central, (F.min("part") < F.max("part")).alias("mixed")).where("mixed")
    pairs = keys.join(hubs, "key").where("part <> hub.part")
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _all_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Under each key, all pairs of nodes of different parts that may be similar.

    Two sets can't share more than what is left of each from their first common
    element on.
    """
    parts = keys.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key")
    parts = parts.agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    keys = keys.join(parts.select("key", "main"), "key")
    outside = keys.where("part <> main").select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "rest", "part")])
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("n") + F.col("other_n")) * percent
    once = "part <> other_part AND (part = main OR node < other_node)"
    pairs = keys.join(outside, (keys["key"] == outside["key"]) & F.expr(once) & enough)
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets are similar.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored.  Two documents are linked when the intersection of their sets is
    at least ``percent`` per cent of the union.  Returns one row per input row:
    doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and kept (doc_id = component_id).  Texts that are null or without words
    have no shingles and stay alone; rows without a doc_id get a component
    only from linked rows that have one.
    """
    with small_batches(documents.sparkSession):
        return _grouped(documents, percent)


def _grouped(documents: DataFrame, percent: int) -> DataFrame:
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.mapInArrow(_sketch, SKETCH_SCHEMA).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "sketches")
    heads = rows.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("row").alias("row"))
    heads = stored(heads, "classes")

    # Every member of a bucket against the smallest one.
    members = rows.select("row", "bands").join(heads.select("row"), "row", "left_semi")
    members = members.select(F.col("row").alias("node"), F.explode("bands").alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(firsts, "bucket").select("bucket", "node", "hub"), "buckets")
    # Only documents that share a bucket are ever compared; each bucket of their table is one file.
    compared = rows.select("row", "n_shingles", "registers", "shingles")
    compared = compared.join(members.select(F.col("node").alias("row")).distinct(), "row", "left_semi")
    n_files = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = bucketed(compared.repartition(n_files, "row"), "row")
    sketches, rows = rows, stored(rows.select("doc_id", "n_shingles", "set_hash"), "rows")
    discard(sketches)
    pairs = members.where("node > hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    links = stored(_links(pairs, compared, percent), "links")

    # Members of buckets that still hold several components, by their rare shingles.
    components = stored(connected_components(links), "components")
    members = _with_parts(members.select("bucket", "node"), components)
    mixed = members.groupBy("bucket").agg((F.min("part") < F.max("part")).alias("mixed")).where("mixed")
    open_rows = members.join(mixed, "bucket", "left_semi").select(F.col("node").alias("row")).distinct()
    keys = _meeting_points(compared.join(open_rows, "row", "left_semi"), percent)
    # The most central ones join what belongs together, so that few pairs are left for the last pass.
    for pairs_of in (_hub_pairs, _all_pairs):
        pairs = stored(pairs_of(_with_parts(keys, components), percent), "pairs")
        links = links.union(stored(_links(pairs, compared, percent), "links"))
        components = stored(connected_components(links), "components")
    discard(compared)

    # Name each component by its smallest doc_id and give it to every row.
    heads = heads.withColumnRenamed("row", "node").join(components, "node", "left")
    heads = heads.select("set_hash", F.coalesce("component", "node").alias("component"))
    placed = rows.select("doc_id", "n_shingles", "set_hash").join(heads, "set_hash", "left")
    names = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` with one row of each group of near duplicates.

    The row with the smallest doc_id stays; of rows that repeat a doc_id and
    text, one stays.  Rows without a doc_id or without words are all kept.
    """
    found = near_duplicates(documents, percent)
    dropped = found.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    rest = documents.join(dropped, "doc_id", "left_anti")
    text_hash = f"_text_{uuid.uuid4().hex}"
    return rest.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
