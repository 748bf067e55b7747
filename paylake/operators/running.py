"""Running totals of ordered events, without giving a busy key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    events: DataFrame, keys: Sequence[str], block: str, order: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add running sums per ``keys`` in order of ``block``, then ``order``.

    ``totals`` maps the new columns to what they add up, the present row included.
    Sums are taken within each block and put on top of those of earlier blocks, so
    one task holds a block of a key, never all its events.  ``keys`` and ``block``
    must not be null.
    """
    parts = events.groupBy(*keys, block).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, block, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in totals])
    so_far = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [(F.sum(value).over(so_far) + F.col(f"_{name}")).alias(name) for name, value in totals.items()]
    return events.join(parts, [*keys, block]).select(*events.columns, *sums)
