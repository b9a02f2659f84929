"""Join helpers with an explicit size bound on what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only if it has at most this many rows (a delivery
# manifest row is ~100 bytes, so the bound keeps a broadcast under ~20 MB).
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; scans at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small.

    Beyond the bound the side is left to a shuffle join; adaptive execution
    then splits skewed partitions of the large side.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
