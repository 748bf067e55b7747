"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a string of random hashes, the signs of random
projections; vectors are sorted by it, cut into blocks, and each block is
compared with itself and the block before.  A link is counted in the first
pass whose windows hold both vectors, so pairs are never written out; only
enough links to keep each block's groups together are, and united across
passes.  The number of passes follows from the number of vectors and the wanted
recall, for vectors spread evenly.

Where vectors crowd, runs of equal prefixes stay longer than a window, and too
few passes bring a link's two ends together.  How long they stay is measured on
the sorted keys; vectors whose links the passes may miss are compared with each
other exactly, tile by tile.

Equal vectors take part once, with their number.  A group that outgrows the
windows is counted again exactly, too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.components import connected_components
from paylake.llm.storage import stored
from paylake.sources.readers import table_path

BLOCK = 512
BITS = 62
TILE = 2048
MISSED = 1e-4  # wanted share of links at the threshold that no pass finds
SEED = 20_011


def _agreement(cosine: float) -> float:
    """How often one random projection gives two vectors at the threshold equal signs."""
    return 1 - math.acos(cosine) / math.pi


def passes_needed(vectors: int, cosine: float) -> int:
    """Passes until all but ``MISSED`` of the links at the threshold shared a window.

    Two vectors surely do if their strings agree down to where a run of equal
    prefixes is no longer than a block; in evenly spread vectors every bit halves
    the runs.
    """
    depth = max(0.0, math.log2(max(vectors, 1) / BLOCK)) + 1
    together = _agreement(cosine) ** depth
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(together, 1 - 1e-12))))


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles of length 1; null where there is no direction."""
    for batch in batches:
        units = []
        for vector in batch.column(1):
            values = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid else np.zeros(0)
            largest = np.abs(values).max(initial=0)  # NaN if any is; scaling first keeps squares finite
            values = values / largest if 0 < largest < np.inf else np.zeros(0)
            units.append((values / np.linalg.norm(values)).tobytes() if len(values) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(units, pa.binary())], names=["vec_id", "unit"]
        )


def _hashes(passes: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = []
            for unit in batch.column(1):
                vector = np.frombuffer(unit.as_buffer())
                if len(vector) not in planes:
                    random = np.random.default_rng(SEED)
                    planes[len(vector)] = random.standard_normal((passes * BITS, len(vector)))
                signs = (planes[len(vector)] @ vector > 0).reshape(passes, BITS)
                keys.append(signs @ (1 << np.arange(BITS)[::-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["node", "keys"]
            )

    return strings


def _missed(ranked: DataFrame, cosine: float) -> DataFrame:
    """(pass, block, missed): log of the share of a block's links that a pass misses.

    A run of equal prefixes that reaches past the next block holds a whole block,
    so one bit more than the block and its neighbours have in common is enough for
    the two ends of a link to share a window.
    """
    ends = ranked.groupBy("pass", "block").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("size"))
    unlike = F.col("low").bitwiseXOR(F.col("high"))
    common = F.when(unlike == 0, BITS).otherwise(BITS - F.length(F.bin(unlike)))
    near = F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block")
    common = ends.select("pass", F.when(F.col("size") == BLOCK, common).otherwise(0).alias("common"), near)
    together = F.pow(F.lit(_agreement(cosine)), F.max("common") + 1)
    return common.groupBy("pass", "block").agg(F.log1p(-F.least(together, F.lit(1 - 1e-12))).alias("missed"))


def _blocks(nodes: DataFrame, passes: int, cosine: float) -> DataFrame:
    """(node, blocks, crowded): each vector's block number in every pass, and
    whether the passes may miss more than ``MISSED`` of its links."""
    keys = nodes.select("node", "unit").mapInArrow(_hashes(passes), "node long, keys array<long>")
    keys = keys.select("node", F.posexplode("keys").alias("pass", "key"))
    ordered = keys.repartitionByRange("pass", "key", "node").sortWithinPartitions("pass", "key", "node")
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    ordered = stored(ordered.withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1)), "sorted-passes")
    # Partitions and passes are few; their sizes turn places into ranks.
    sizes = ordered.groupBy("pass", "part").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    sizes = sizes.selectExpr(
        "pass",
        "part",
        "coalesce(sum(size) OVER (PARTITION BY pass ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        " - first AS shift",
    )
    ranked = ordered.join(sizes, ["pass", "part"]).withColumn("block", F.floor((F.col("place") + F.col("shift")) / BLOCK))
    pairs = F.array_sort(F.collect_list(F.struct("pass", "block")))
    return ranked.join(_missed(ranked, cosine), ["pass", "block"]).groupBy("node").agg(
        F.transform(pairs, lambda x: x["block"]).alias("blocks"),
        (F.sum("missed") > math.log(MISSED) + 1e-9).alias("crowded"),
    )


def _linked(left: pd.DataFrame, right: pd.DataFrame, cosine: float) -> np.ndarray:
    """Which vectors of ``left`` and ``right`` are that similar, those of unlike length never."""
    out = np.zeros((len(left), len(right)), bool)
    sizes = left["unit"].str.len(), right["unit"].str.len()
    for size in set(sizes[0]) & set(sizes[1]):
        rows, columns = (np.flatnonzero(s == size) for s in sizes)
        a, b = (np.frombuffer(b"".join(f["unit"].iloc[i])).reshape(len(i), -1) for f, i in ((left, rows), (right, columns)))
        out[np.ix_(rows, columns)] = a @ b.T >= cosine
    return out


def _spanning(linked: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same groups as all of ``linked`` do."""
    out, unseen = [], np.ones(len(nodes), bool)
    while unseen.any():
        front = [int(unseen.argmax())]
        unseen[front] = False
        while front:
            at = front.pop()
            found = np.flatnonzero(linked[at] & unseen)
            unseen[found] = False
            out += [(int(nodes[at]), int(nodes[x])) for x in found]
            front += found.tolist()
    return out


def _compare_windows(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links inside a block and to the block before, counted if no earlier pass had them."""
        number, group = rows["pass"].iloc[0], rows["group"].iloc[0]
        blocks = np.stack(rows["blocks"])
        own = blocks[:, number] == group
        linked = _linked(rows, rows, cosine) & (own[:, None] | own)
        np.fill_diagonal(linked, False)
        # Most vectors link with none near them, so only the others are looked at further.
        some = linked.any(0) | linked.any(1)
        linked, blocks = linked[some][:, some], blocks[some]
        nodes, copies = rows["node"].to_numpy()[some], rows["copies"].to_numpy()[some]
        edges = _spanning(linked, nodes)
        for earlier in range(number):
            linked &= np.abs(blocks[:, None, earlier] - blocks[:, earlier]) > 1
        found = [(int(n), int(n), int(k)) for n, k in zip(nodes, linked @ copies) if k]
        return pd.DataFrame(found + [(a, b, 0) for a, b in edges], columns=["a", "b", "n"])

    return compare


def _tile_pairs(rows: DataFrame) -> DataFrame:
    """Rows of ``tiles`` tiles, each once for every tile that its own is compared with.

    ``low`` and ``high`` name the two tiles.
    """
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    return rows.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "tiles")


def _compare_crowded(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two tiles, or inside one, that no pass had in its windows."""
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        left, right = rows[rows["tile"] == low], rows[rows["tile"] == high]
        linked = _linked(left, right, cosine)
        if low == high:
            np.fill_diagonal(linked, False)
        for one, other in zip(np.stack(left["blocks"]).T, np.stack(right["blocks"]).T) if linked.any() else ():
            linked &= np.abs(one[:, None] - other) > 1
        left, right, linked = left[linked.any(1)], right[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
        found = list(zip(left["node"], left["node"], linked @ right["copies"].to_numpy()))
        if low != high:
            found += zip(right["node"], right["node"], left["copies"].to_numpy() @ linked)
        both = np.zeros((len(left) + len(right),) * 2, bool)
        both[: len(left), len(left) :] = linked
        both[len(left) :, : len(left)] = linked.T
        edges = _spanning(both, np.concatenate([left["node"], right["node"]]))
        return pd.DataFrame(found + [(a, b, 0) for a, b in edges], columns=["a", "b", "n"]).astype("int64")

    return compare


def _crowded_links(placed: DataFrame, cosine: float) -> DataFrame:
    """Links among crowded vectors that the passes missed, as the windows give theirs."""
    crowded = placed.where("crowded")
    tiles = math.ceil(crowded.count() / TILE)
    pairs = _tile_pairs(crowded.select("node", "unit", "copies", "blocks", F.lit(tiles).cast("long").alias("tiles")))
    return pairs.groupBy("low", "high").applyInPandas(_compare_crowded(cosine), "a long, b long, n long")


def _compare_tiles(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links from a tile's vectors to those of one other tile, or among themselves."""
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        left, right = rows[rows["tile"] == low], rows[rows["tile"] == high]
        linked = _linked(left, right, cosine)
        if low == high:
            np.fill_diagonal(linked, False)
        counts = [pd.DataFrame({"node": left["node"], "n": linked @ right["copies"].to_numpy()})]
        if low != high:
            counts.append(pd.DataFrame({"node": right["node"], "n": left["copies"].to_numpy() @ linked}))
        return pd.concat(counts)

    return compare


def _recounted(nodes: DataFrame, components: DataFrame, cosine: float) -> DataFrame:
    """(node, exact): links of the members of components that exceed a window."""
    sizes = components.groupBy("component").count().where(F.col("count") > BLOCK)
    large = components.join(sizes, "component").join(nodes, "node")
    tiles = F.ceil(F.col("count") / BLOCK).cast("long")
    pairs = _tile_pairs(large.select("component", "node", "unit", "copies", tiles.alias("tiles")))
    counts = pairs.groupBy("component", "low", "high").applyInPandas(_compare_tiles(cosine), "node long, n long")
    return counts.groupBy("node").agg(F.sum("n").alias("exact"))


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors by cosine similarity.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns one row per input row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id reachable) and
    kept (vec_id = component_id).  Vectors that are null, empty, zero or hold a
    null or non-finite component link with nothing, nor do vectors of unlike
    length.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(_unit, "vec_id long, unit binary")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "unit-vectors")
    nodes = rows.where("unit IS NOT NULL").groupBy("unit").agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    passes = passes_needed(nodes.count(), cosine)

    placed = nodes.join(stored(_blocks(nodes, passes, cosine), "vector-blocks"), "node")
    windows = placed.drop("crowded").select("*", F.posexplode("blocks").alias("pass", "block"))
    windows = windows.select("*", F.explode(F.array("block", F.col("block") + 1)).alias("group")).drop("block")
    found = windows.groupBy("pass", "group").applyInPandas(_compare_windows(cosine), "a long, b long, n long")
    found = stored(found.union(_crowded_links(placed, cosine)), "vector-links")
    components = stored(connected_components(found.where("a <> b")), "vector-groups")

    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    links = nodes.join(components, "node", "left").join(counts, "node", "left")
    links = links.join(_recounted(nodes, components, cosine), "node", "left").select(
        "unit",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("exact", "n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    joined = rows.join(links, "unit", "left")
    names = joined.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("least"))
    return joined.join(names, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.lit(False)).alias("kept"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))
