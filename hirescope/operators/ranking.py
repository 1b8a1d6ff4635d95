"""Ranking helpers that stay distributed.

Top-k per group uses `row_number() <= k`, which the optimizer turns into a
partial per-partition limit before the shuffle (`WindowGroupLimit`), so a
group as large as a third of the data still ships only k rows per task.
Dense "how many are ahead of me" ranks over a whole day go through a small
histogram of counts instead of one window over every row of the day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int) -> DataFrame:
    """Keep the first k rows of each group under a total order; adds `rank`."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def competition_rank(df: DataFrame, partition_by: Sequence[str], value: str) -> DataFrame:
    """Add `rank` = 1 + number of rows in the group with a greater `value`.

    Rows with equal values share a rank. The window runs over the histogram
    of distinct values per group, which is tiny next to the rows themselves,
    and the ranks are joined back on (group, value).
    """
    histogram = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*partition_by).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        *partition_by,
        value,
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return df.join(ranks, [*partition_by, value], "inner")


def day_sequence(daily_slots: DataFrame) -> DataFrame:
    """Days with their previous day: (snapshot_date, prev_date).

    The input has one row per calendar day, so the un-partitioned window is
    bounded by the calendar, not by the data.
    """
    order = Window.orderBy("snapshot_date")
    return daily_slots.select(
        "snapshot_date", F.lag("snapshot_date").over(order).alias("prev_date")
    )
