"""Reports that compare mart days: flows, growth and keyword trends.

Day-to-day comparisons join each day to its predecessor through a small
calendar frame (one row per day), so no window ever spans all postings of
a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.location import region_of
from hirescope.operators.dashboard import count_postings
from hirescope.operators.ranking import day_sequence

DAY = "snapshot_date"


def _with_id(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("id").isNotNull())


def _keyword_ids(postings: DataFrame) -> DataFrame:
    return (
        _with_id(postings)
        .select(DAY, "id", F.explode("keywords").alias("keyword"))
        .where(F.col("keyword") != "")
    )


def keyword_daily_trend(postings: DataFrame) -> DataFrame:
    """Each keyword's postings per day and the change from the previous day that has postings."""
    counts = count_postings(_keyword_ids(postings), [DAY, "keyword"])
    days = F.broadcast(day_sequence(postings.select(DAY).distinct()))
    previous = counts.select(
        F.col(DAY).alias("prev_date"), "keyword", F.col("postings").alias("prev_postings")
    )
    joined = counts.join(days, DAY, "inner").join(previous, ["prev_date", "keyword"], "left")
    return joined.select(
        DAY,
        "keyword",
        "postings",
        F.coalesce("prev_postings", F.lit(0)).alias("prev_postings"),
        (F.col("postings") - F.coalesce("prev_postings", F.lit(0))).alias("change"),
    )


def rising_keywords(postings: DataFrame, k: int = 20) -> DataFrame:
    """Keywords whose postings grew most from the previous week to the last week.

    Weeks are the seven days ending at the newest mart day and the seven
    before. Days are labelled on the (calendar-sized) set of days and joined
    back by equality.
    """
    days = postings.select(DAY).distinct()
    last = F.max(DAY).over(Window.partitionBy())
    labelled = days.select(DAY, F.datediff(last, F.col(DAY)).alias("age")).select(
        DAY,
        F.when(F.col("age") <= 6, F.lit("recent"))
        .when(F.col("age") <= 13, F.lit("earlier"))
        .alias("week"),
    ).where(F.col("week").isNotNull())
    weekly = (
        _keyword_ids(postings)
        .join(F.broadcast(labelled), DAY, "inner")
        .groupBy("keyword")
        .agg(
            F.count_distinct(F.when(F.col("week") == "recent", F.col("id"))).alias("recent"),
            F.count_distinct(F.when(F.col("week") == "earlier", F.col("id"))).alias("earlier"),
        )
        .withColumn("growth", F.col("recent") - F.col("earlier"))
    )
    ranked = weekly.orderBy(F.col("growth").desc(), F.col("keyword")).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("keyword"))).alias("rank"),
        "keyword",
        "recent",
        "earlier",
        "growth",
    )


def daily_posting_flow(postings: DataFrame, daily_slots: DataFrame) -> DataFrame:
    """Per day: open postings, those never seen before, and those gone since the previous day."""
    order = Window.orderBy(DAY)
    days = daily_slots.select(DAY, F.row_number().over(order).alias("idx"))
    present = _with_id(postings).select(DAY, "id").distinct().join(F.broadcast(days), DAY)
    per_id = Window.partitionBy("id").orderBy("idx")
    marked = present.select(
        "idx",
        F.lead("idx").over(per_id).alias("next_idx"),
        (F.lag("idx").over(per_id).isNull()).alias("is_new"),
    )
    opened = marked.groupBy("idx").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("is_new").alias("new_postings")
    )
    closed = (
        marked.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("idx") + 1))
        .groupBy((F.col("idx") + 1).alias("idx"))
        .agg(F.count(F.lit(1)).alias("closed_postings"))
    )
    # A posting missing from day idx + 1 closes there; past the last day the
    # left join from the calendar drops it.
    return (
        days.join(opened, "idx", "left")
        .join(closed, "idx", "left")
        .select(
            DAY,
            F.coalesce("postings", F.lit(0)).alias("postings"),
            F.coalesce("new_postings", F.lit(0)).alias("new_postings"),
            F.coalesce("closed_postings", F.lit(0)).alias("closed_postings"),
        )
    )


def daily_view_growth(postings: DataFrame) -> DataFrame:
    """Views and applications each posting gained since the previous mart day."""
    per = _with_id(postings).groupBy(DAY, "id").agg(
        F.max("read_cnt").alias("read_cnt"), F.max("apply_cnt").alias("apply_cnt")
    )
    days = F.broadcast(day_sequence(postings.select(DAY).distinct()).where(F.col("prev_date").isNotNull()))
    previous = per.select(
        F.col(DAY).alias("prev_date"),
        "id",
        F.col("read_cnt").alias("prev_read"),
        F.col("apply_cnt").alias("prev_apply"),
    )
    joined = per.join(days, DAY, "inner").join(previous, ["prev_date", "id"], "inner")
    return joined.select(
        DAY,
        "id",
        (F.col("read_cnt") - F.col("prev_read")).alias("views_gained"),
        (F.col("apply_cnt") - F.col("prev_apply")).alias("applies_gained"),
    )


def approx_distinct_postings_by_region(postings: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct postings per day and province, estimated with theta sketches.

    Sketches merge map-side, so each task ships one small sketch per group
    instead of its distinct ids. With 2^14 nominal entries a sketch is exact
    up to 16,384 ids and has about 0.8% relative standard error beyond.
    """
    entries = postings.select(DAY, "id", F.explode("locations").alias("location_name"))
    regions = entries.select(DAY, "id", region_of(F.col("location_name")).alias("region"))
    return regions.groupBy(DAY, "region").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("id", lg_nom_entries))
        .cast("double")
        .alias("approx_postings")
    )


def top_keywords(postings: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent keywords over (day, posting) pairs.

    Each (day, posting) contributes its distinct keywords once. Tasks count
    their own keywords before the shuffle, so it carries one number per task and
    keyword. That is no more than sketches would send, holds for any number
    of keywords, and leaves the estimate without error.
    """
    sets = (
        _with_id(postings)
        .groupBy(DAY, "id")
        .agg(F.array_distinct(F.flatten(F.collect_list("keywords"))).alias("kw"))
    )
    counts = (
        sets.select(F.explode("kw").alias("keyword"))
        .where(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    )
    return counts.orderBy(F.col("est_count").desc(), "keyword").limit(k)
