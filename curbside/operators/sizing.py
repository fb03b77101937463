"""Broadcast decisions behind a measured size.

A dimension or reference table is broadcast only after counting it: under
the bound it ships to every task and the join needs no shuffle; over the
bound the plain DataFrame is returned and Spark plans a shuffled join (with
AQE splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows of a broadcast side.  Dimension rows are narrow
# (a few short strings), so this stays well under the executor memory a
# broadcast may take.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Pass ``rows`` when the count is already known to skip the counting job.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
