"""Size-checked broadcasting.

A side is broadcast only after its row count is measured below a limit; above the limit
the plain DataFrame is returned and Spark plans a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_checked(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
