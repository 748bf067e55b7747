"""Join helpers with explicit size checks.

A side is broadcast only after its row count has been measured below a
bound; otherwise the join is left to the planner (sort-merge, with adaptive
execution free to switch strategy or split skewed partitions at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one small job over the dimension itself; the large side is
    never counted.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
