"""Size checks applied before every broadcast join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold for key-sized rows: about 100 MB as a hash table of article keys.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` key-sized rows are within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    return F.broadcast(df) if fits_broadcast(row_count) else df
