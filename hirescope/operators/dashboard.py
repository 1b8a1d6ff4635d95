"""Dashboard reports over the mart, one answer per mart day.

Every function takes the posting-grain frame from `mart.day_postings` (one
row per delivered posting of each day's latest slot, with the keyword, job
name and location lists as arrays). Counts are of distinct posting ids, so
repeated deliveries and the mart's fan-out never inflate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import week_start
from hirescope.functions.location import region_of
from hirescope.operators.joins import bounded_broadcast
from hirescope.operators.ranking import competition_rank, top_k

DAY = "snapshot_date"


def _with_id(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("id").isNotNull())


def _per_posting(postings: DataFrame, *aggs) -> DataFrame:
    return _with_id(postings).groupBy(DAY, "id").agg(
        *aggs, F.min("title").alias("title"), F.min("company_name").alias("company_name")
    )


def top_viewed(postings: DataFrame, k: int = 10) -> DataFrame:
    """Each day's k most viewed postings, ties by id."""
    per = _per_posting(postings, F.max("read_cnt").alias("read_cnt"))
    ranked = top_k(per, [DAY], [F.col("read_cnt").desc_nulls_last(), F.col("id")], k)
    return ranked.select(DAY, "rank", "id", "read_cnt", "title", "company_name")


def top_applied(postings: DataFrame, k: int = 10) -> DataFrame:
    """Each day's k postings with the most applications, ties by id."""
    per = _per_posting(postings, F.max("apply_cnt").alias("apply_cnt"))
    ranked = top_k(per, [DAY], [F.col("apply_cnt").desc_nulls_last(), F.col("id")], k)
    return ranked.select(DAY, "rank", "id", "apply_cnt", "title", "company_name")


def newest_postings(postings: DataFrame, k: int = 10) -> DataFrame:
    """Each day's k most recently posted postings."""
    per = _per_posting(postings, F.max("posting_date").alias("posting_date"))
    ranked = top_k(per, [DAY], [F.col("posting_date").desc_nulls_last(), F.col("id")], k)
    return ranked.select(DAY, "rank", "id", "posting_date", "title", "company_name")


def closing_soon(postings: DataFrame, days: int = 3, k: int = 10) -> DataFrame:
    """Each day's k postings whose deadline falls soonest within `days` days."""
    per = _per_posting(postings, F.min("expiration_date").alias("expiration_date"))
    due = per.where(F.col("expiration_date").between(F.col(DAY), F.date_add(F.col(DAY), days)))
    ranked = top_k(due, [DAY], [F.col("expiration_date"), F.col("id")], k)
    return ranked.select(DAY, "rank", "id", "expiration_date", "title", "company_name")


def count_postings(df: DataFrame, keys: list[str], name: str = "postings") -> DataFrame:
    """Distinct non-NULL ids per group; groups holding only NULL ids count 0."""
    return df.groupBy(*keys).agg(F.count_distinct("id").alias(name))


def postings_by_region(postings: DataFrame) -> DataFrame:
    """Postings per province, the first word of each normalised location."""
    regions = postings.select(DAY, "id", F.explode("locations").alias("location_name"))
    return count_postings(regions.withColumn("region", region_of(F.col("location_name"))), [DAY, "region"])


def postings_by_education(postings: DataFrame) -> DataFrame:
    return count_postings(postings, [DAY, "required_education_level_name"])


def postings_by_experience(postings: DataFrame) -> DataFrame:
    return count_postings(postings, [DAY, "experience_level_name"])


def postings_by_keyword(postings: DataFrame) -> DataFrame:
    """Postings per non-empty keyword, compared exactly as text."""
    keywords = postings.select(DAY, "id", F.explode("keywords").alias("keyword"))
    return count_postings(keywords.where(F.col("keyword") != ""), [DAY, "keyword"])


def postings_by_job(postings: DataFrame) -> DataFrame:
    jobs = postings.select(DAY, "id", F.explode("job_names").alias("job_name"))
    return count_postings(jobs, [DAY, "job_name"])


def industry_trend_daily(postings: DataFrame) -> DataFrame:
    """Postings per industry and calendar day of posting."""
    return count_postings(postings, [DAY, "industry_name", "posting_date"])


def industry_trend_weekly(postings: DataFrame) -> DataFrame:
    """Postings per industry and calendar week (Monday) of posting."""
    weekly = postings.withColumn("week", week_start(F.col("posting_date")))
    return count_postings(weekly, [DAY, "industry_name", "week"])


def benefits_by_job(postings: DataFrame, benefit_terms: DataFrame) -> DataFrame:
    """Postings per job and benefit term; only exact benefit keywords count."""
    terms = bounded_broadcast(benefit_terms.select("keyword").distinct(), max_rows=100_000)
    keywords = postings.select(DAY, "id", "job_names", F.explode("keywords").alias("keyword"))
    benefits = keywords.join(terms, "keyword", "left_semi")
    per_job = benefits.select(DAY, "id", "keyword", F.explode("job_names").alias("job_name"))
    return count_postings(per_job, [DAY, "job_name", "keyword"])


def apply_rate_by_job(postings: DataFrame) -> DataFrame:
    """Views, applications and their ratio per day and job over distinct postings.

    A posting's counters are its greatest that day; it counts once under each
    job name it carries.
    """
    per = _with_id(postings).groupBy(DAY, "id").agg(
        F.max("read_cnt").alias("read_cnt"),
        F.max("apply_cnt").alias("apply_cnt"),
        F.array_distinct(F.flatten(F.collect_list("job_names"))).alias("job_names"),
    )
    jobs = per.select(DAY, "id", "read_cnt", "apply_cnt", F.explode("job_names").alias("job_name"))
    agg = jobs.groupBy(DAY, "job_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("read_cnt"), F.lit(0)).alias("reads"),
        F.coalesce(F.sum("apply_cnt"), F.lit(0)).alias("applies"),
    )
    return agg.withColumn(
        "apply_rate",
        F.when(F.col("reads") != 0, F.col("applies").cast("double") / F.col("reads")),
    )


def company_posting_counts(postings: DataFrame) -> DataFrame:
    """Companies ranked each day by open postings; equal counts share a rank."""
    named = _with_id(postings).where(F.col("company_name").isNotNull())
    counts = count_postings(named, [DAY, "company_name"])
    return competition_rank(counts, [DAY], "postings").select(DAY, "company_name", "postings", "rank")


def daily_summary(postings: DataFrame, daily_slots: DataFrame) -> DataFrame:
    """Per mart day: distinct postings, distinct companies and mart rows.

    Mart rows are the product of the three list lengths, so the fan-out is
    counted without being materialised.
    """
    per_day = postings.groupBy(DAY).agg(
        F.count_distinct("id").alias("postings"),
        F.count_distinct("company_name").alias("companies"),
        F.sum(F.size("keywords") * F.size("job_names") * F.size("locations")).alias("mart_rows"),
    )
    days = daily_slots.select(DAY)
    return days.join(per_day, DAY, "left").select(
        DAY,
        F.coalesce("postings", F.lit(0)).alias("postings"),
        F.coalesce("companies", F.lit(0)).alias("companies"),
        F.coalesce("mart_rows", F.lit(0)).cast("bigint").alias("mart_rows"),
    )
