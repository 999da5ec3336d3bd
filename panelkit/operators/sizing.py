"""Broadcasting only tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a checked table is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is
    (the planner then joins by key). Counts the rows once; use on tables that
    are cheap to count, such as checkpointed dictionaries."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
