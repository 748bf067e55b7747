"""Mixing sources to target weights by blocks of words.

Each source's texts, end to end, are cut into blocks of a fixed number of
words.  A source gets as many slots as its target needs; every slot draws the
output shard it belongs to, which makes the sources' counts per shard
multinomial, and is mapped to a block by a pseudorandom permutation of the
source's block numbers, another one for each pass over the source.  Joining
slots and blocks by number gives the mix.  The same input gives the same mix.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.storage import numbered, stored
from paylake.sources.readers import table_path

WORD = r"[^ \t-\r]+"
# Word positions are summed within this many slices of a source, then over them.
SLICES = 1024
SLOTS_PER_ROW = 4096


@dataclass(frozen=True)
class Mix:
    """Weights go to sources in order, again and again; ``amount`` is the size of
    the mix and ``most`` a source's largest target, both against the input."""

    weights: tuple[int, ...] = (5, 2, 1)
    amount: float = 1.5
    most: float = 2.0
    block: int = 256
    shards: int = 64
    seed: int = 7


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """(source, source_size) with a number, weight and target for each source.

    Targets are proportional to weights but stop at ``most`` times the source;
    what is over goes to the others by weight.  So every target is the smaller
    of its limit and weight times one common level, found by going through the
    sources in the order in which they reach their limits.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in mix.weights])
    rows = sizes.withColumn("number", F.row_number().over(order) - 1)
    rows = rows.withColumn("weight", F.get(weights, F.col("number") % len(mix.weights)))
    rows = rows.withColumn("limit", mix.most * F.col("source_size"))
    reached = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    after = reached.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = mix.amount * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    # Levels hold from the first source on that doesn't reach its limit.
    open_ = F.col("level") * F.col("weight") <= F.col("limit")
    rows = rows.withColumn("turn", F.row_number().over(reached))
    rows = rows.withColumn("level", F.min(F.when(open_, F.struct("turn", "level"))).over(whole)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.withColumn("target", target).select("source", "source_size", "number", "weight", "target")


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1 (below 2**32) chosen by ``key``.

    Rounds scramble the numbers below the largest power of two by an odd factor
    and a shift, then rotate all of them.
    """
    bits = F.length(F.bin(size)) - 1
    mask = F.pow(F.lit(2), bits).cast("long") - 1
    half = F.pow(F.lit(2), F.ceil((bits + 1) / 2))

    def scrambled(x: Column, draw: Column) -> Column:
        mixed = (x * (F.pmod(draw, F.lit(1 << 29)) * 2 + 1)).bitwiseAND(mask)
        return mixed.bitwiseXOR(F.floor(mixed / half).cast("long"))

    return F.aggregate(
        F.array(*[F.xxhash64(*key, F.lit(turn)) for turn in range(4)]),
        place.cast("long"),
        lambda x, draw: (F.when(x <= mask, scrambled(x, draw)).otherwise(x) + F.pmod(draw, size)) % size,
    )


def _positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``begin``: the words of the source before the document.

    The order follows ids and texts alone, so it is the same however the table is
    split into files and tasks; rows that repeat both can stand for each other.
    """
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SLICES)))
    slices = rows.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("number", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "slice").orderBy("doc_id", "text_hash")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(slices, ["number", "slice"]).withColumn(
        "begin", F.col("offset") + F.sum("size").over(inside) - F.col("size")
    )


def draw_pieces(rows: DataFrame, sources: DataFrame, mix: Mix) -> DataFrame:
    """What the mix takes: (row, pass, shard, start, length) in words of the row's text."""
    block = F.lit(mix.block)
    slots = sources.where("source_size > 0").withColumns(
        {"wanted": F.floor("target"), "blocks": F.ceil(F.col("source_size") / block), "full": F.floor(F.col("source_size") / block)}
    )
    rest = F.col("wanted") % F.col("source_size")
    count = F.floor(F.col("wanted") / F.col("source_size")) * F.col("blocks") + F.ceil(rest / block)
    slots = slots.withColumn("slots", count).where("slots > 0")
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))
    slots = slots.withColumn("part", F.explode(parts))
    # One row becomes many: as many tasks as a shuffle has share that work.
    slots = slots.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "part")
    first = F.col("part") * SLOTS_PER_ROW
    slots = slots.withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("slots")) - 1)))
    slots = slots.withColumns({"pass": F.floor(F.col("slot") / F.col("blocks")), "place": F.col("slot") % F.col("blocks")})
    key = (F.lit(mix.seed), F.col("number"), F.col("pass"))
    chosen = permuted(F.col("place"), F.greatest("full", F.lit(1)), *key)
    left = F.col("wanted") - F.col("pass") * F.col("source_size") - F.col("place") * block
    slots = slots.select(
        "number",
        "pass",
        F.pmod(F.xxhash64(*key, "slot"), F.lit(mix.shards)).alias("shard"),
        F.when(F.col("place") < F.col("full"), chosen).otherwise(F.col("full")).alias("block"),
        F.least(left, block).alias("words"),
    )
    slots = stored(slots, "slots")  # the planner then knows their real size
    end = F.col("begin") + F.col("size")
    touched = F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))
    blocks = rows.where("size > 0").select("row", "number", "begin", "size", F.explode(touched).alias("block"))
    start = F.greatest("begin", F.col("block") * block)
    stop = F.least(end, F.col("block") * block + F.col("words"))
    taken = blocks.join(slots, ["number", "block"]).where(stop > start)
    return taken.select("row", "pass", "shard", (start - F.col("begin")).alias("start"), (stop - start).alias("length"))


def _sized(documents: DataFrame, row: Column, mix: Mix) -> tuple[DataFrame, DataFrame]:
    """Rows with their sizes and word positions, and the sources with their targets."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    rows = documents.select(row.alias("row"), "doc_id", F.col("source").cast("string"), size.alias("size"), text_hash)
    rows = stored(rows, "text-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sources, mix), "source-targets")
    numbers = sources.select(F.col("source").alias("_source"), "number", "source_size", "target")
    rows = rows.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return _positions(rows), sources


def plan_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """How much the mix takes of every row of ``documents`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target (of its source) and taken
    (words, repeats counted).  A null text has no words; rows without a source
    form a source of their own, the last.
    """
    rows, sources = _sized(documents, F.monotonically_increasing_id(), mix)
    taken = draw_pieces(rows, sources, mix).groupBy("row").agg(F.sum("length").alias("taken"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    One row for each unbroken run of words that a pass over a source drew from
    a text, with the white space after each word; no row spans a gap.
    """
    row = f"_row_{uuid.uuid4().hex}"
    texts = numbered(documents, row)
    rows, sources = _sized(texts, F.col(row), mix)
    drawn = draw_pieces(rows, sources, mix).groupBy(F.col("row").alias(row), "pass")
    piece = F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
    drawn = drawn.agg(F.array_sort(F.collect_list(piece)).alias("_pieces")).drop("pass")
    pieces = F.col("_pieces")
    firsts = F.filter(pieces, lambda p, i: ~F.get(pieces, i - 1)["stop"].eqNullSafe(p["start"]))
    lasts = F.filter(pieces, lambda p, i: ~F.get(pieces, i + 1)["start"].eqNullSafe(p["stop"]))
    runs = F.zip_with(firsts, lasts, lambda a, b: F.struct(a["start"].alias("start"), b["stop"].alias("stop")))
    drawn = drawn.select(row, runs.alias(f"{row}_runs"))
    words = F.split(F.regexp_replace(F.col("text").cast("string"), r"^[ \t-\r]+", ""), r"(?<=[ \t-\r])(?=[^ \t-\r])")

    def drawn_texts(all_words: Column) -> Column:
        length = lambda run: (run["stop"] - run["start"]).cast("int")
        text = lambda run: F.array_join(F.slice(all_words, (run["start"] + 1).cast("int"), length(run)), "")
        return F.transform(f"{row}_runs", text)

    # A list of one binds the words to a name, so they are split once a text.
    mixed = texts.join(drawn, row).withColumn("text", F.explode(F.get(F.transform(F.array(words), drawn_texts), 0)))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*documents.columns)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of the whole ``documents`` table."""
    return plan_mix(spark.read.parquet(table_path(data_dir, "documents")))
