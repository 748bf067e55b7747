"""Reusable aggregation operators.

All of them keep work distributed: partial aggregation runs before every
shuffle, and per-group order statistics first collapse rows into
(group, value, count) pairs, so a hot group costs one task only as many rows
as it has *distinct values*, never as many as it has payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.rounding import cents


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column with two decimals.

    Whole cents are added, so the total is the same however rows are split."""
    return F.sum(cents(F.col(c) if isinstance(c, str) else c)) / 100


def value_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: dict[str, Column],
) -> DataFrame:
    """Exact order statistics per group.

    ``positions`` maps an output name to a 1-based position expression that
    may use the group size ``n``.  For each group the result holds ``n`` and,
    per output name, the value found at that position of the group's values
    sorted ascending (repeats counted).  NULL values are ignored.

    Rows are first reduced to (keys, value, count) with a partial aggregate;
    the running count is then taken over that reduced set only.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranged = counted.select(
        *keys,
        value,
        (F.sum("_c").over(w_run) - F.col("_c")).alias("_lo"),
        F.sum("_c").over(w_run).alias("_hi"),
        F.sum("_c").over(w_all).alias("n"),
    )
    picks = []
    for name, pos in positions.items():
        hit = (pos > F.col("_lo")) & (pos <= F.col("_hi"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranged.groupBy(*keys).agg(F.first("n").alias("n"), *picks)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two
    middle values for an even count.  Adds ``n``, the non-null count."""
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    res = value_at_positions(df, keys, value, {"_m_lo": lo, "_m_hi": hi})
    return res.select(*keys, "n", ((F.col("_m_lo") + F.col("_m_hi")) / 2).alias(out))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Filtering a ``row_number`` on its window lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``k`` rows
    per group, however large or skewed a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
