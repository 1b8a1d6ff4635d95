"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a small side only after checking its row count.

    Used for dictionaries and vocabularies (benefit terms, vector tables).
    Above the bound the frame is returned as is and the optimizer plans an
    ordinary shuffle join, with adaptive execution free to pick a broadcast
    from the measured size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
