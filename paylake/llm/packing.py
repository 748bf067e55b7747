"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed from the longest down, each into
the open sequence that holds it under every capacity and is left with the
smallest weighted residual norm; if none holds it, a new sequence opens.
Pieces are dealt at random into groups that are packed side by side, so the
work spreads over any number of tasks and costs about one sequence a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.storage import stored
from paylake.llm.tokens import encoder
from paylake.sources.readers import table_path

END_ID = 2
GROUP_PIECES = 8192


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each unused share weighs.

    Without explicit values the document and attention capacities are those
    that a full sequence can't exceed.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def vector(self) -> np.ndarray:
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention], float)


def token_pieces(documents: DataFrame, length: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces.

    Only documents longer than ``length`` are cut; their first piece is the
    short one.  Columns: doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit).  A null or empty text is the end token alone.
    """
    end = np.array([END_ID], "<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).packed_ids
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, text in zip(*(c.slice(at, 512).to_pylist() for c in batch.columns)):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number of each piece and its offset there."""
    full = capacity.vector()
    weights = np.array(capacity.weights) / full**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    if len(demands) and (demands.max(0) > full).any():
        raise ValueError("a piece exceeds a sequence's capacity by itself")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((len(lengths) + 1, 3))  # of open sequences
    number = np.zeros(len(lengths) + 1, np.int64)
    n_open = n_all = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:n_open] - demands[i]
        norm = np.where((left >= 0).all(1), (left * left) @ weights, np.inf)
        at = int(norm.argmin()) if n_open else 0
        if not n_open or norm[at] == np.inf:
            at = n_open
            room[at], number[at] = full, n_all
            n_open, n_all = n_open + 1, n_all + 1
        sequence[i], offset[i] = number[at], full[0] - room[at, 0]
        room[at] -= demands[i]
        if room[at].min() <= 0:
            n_open -= 1
            room[at], number[at] = room[n_open], number[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (with a ``length``) plus sequence_id and offset.

    Rows are placed one by one, repeated rows too.  Offsets are gapless from 0
    within a sequence.  ``pieces`` should be a stored table, as it is read
    twice.  Keep wide columns out and join them afterwards.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        group = rows.pop("_group").iloc[0]
        return rows.assign(sequence_id=(group << 32) + sequence, offset=offset)

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    grouped = pieces.withColumn("_group", dealt).groupBy("_group")
    return grouped.applyInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, capacity: Capacity = Capacity(), tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")]
            kept = batch.select(["doc_id", "piece", "start", "length"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sums, pa.int64())], names=[*kept.schema.names, "ids_crc32"])

    pieces = token_pieces(documents, capacity.tokens, tokenizer_dir)
    pieces = pieces.mapInArrow(digest, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack(stored(pieces, "pieces"), capacity)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
