"""Broadcasting small lookup tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word lists are a few thousand rows; anything past this bound is joined with
# a shuffle instead of being copied to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_count(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> int:
    """The row count of ``df``, or ``max_rows + 1`` when it has more rows.

    It reads at most ``max_rows + 1`` rows, so it stays cheap even if someone
    passes a large table by mistake.
    """
    return df.limit(max_rows + 1).count()


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows."""
    return bounded_count(df, max_rows) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
