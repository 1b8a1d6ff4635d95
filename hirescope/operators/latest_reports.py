"""Reports over the newest mart day: cross-tabs, distributions and durations.

Inputs are posting-grain rows already restricted to one day
(`mart.latest_day`). Distinct-id counts are taken per group, so a posting
with several locations, job names or deliveries counts once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.location import region_of
from hirescope.operators.dashboard import count_postings
from hirescope.operators.joins import bounded_broadcast


def _with_id(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("id").isNotNull())


def region_job_cube(latest: DataFrame) -> DataFrame:
    """Postings by province and job name with every subtotal.

    level: 0 = (region, job_name), 1 = region subtotal, 2 = job subtotal,
    3 = grand total; it tells a subtotal from a NULL value.
    """
    pairs = (
        _with_id(latest)
        .select("id", "job_names", F.explode("locations").alias("location_name"))
        .select("id", region_of(F.col("location_name")).alias("region"), "job_names")
        .select("id", "region", F.explode("job_names").alias("job_name"))
        .distinct()
    )
    return pairs.cube("region", "job_name").agg(
        F.grouping_id().cast("int").alias("level"), F.count_distinct("id").alias("postings")
    )


def education_experience_rollup(latest: DataFrame) -> DataFrame:
    """Postings by education, then experience, with subtotals and a total.

    level: 0 = both, 1 = education subtotal, 2 = grand total.
    """
    rows = _with_id(latest).select("id", "required_education_level_name", "experience_level_name")
    return rows.rollup("required_education_level_name", "experience_level_name").agg(
        (F.grouping("required_education_level_name") + F.grouping("experience_level_name"))
        .cast("int")
        .alias("level"),
        F.count_distinct("id").alias("postings"),
    )


def salary_distribution_by_job(latest: DataFrame) -> DataFrame:
    """Share of each job's postings in each salary band."""
    jobs = _with_id(latest).select("id", "salary_name", F.explode("job_names").alias("job_name"))
    bands = count_postings(jobs, ["job_name", "salary_name"])
    totals = count_postings(jobs, ["job_name"], "job_postings")
    return bands.join(totals, "job_name").select(
        "job_name",
        "salary_name",
        "postings",
        (F.col("postings") / F.col("job_postings")).cast("double").alias("share"),
    )


def close_type_by_industry(latest: DataFrame) -> DataFrame:
    """How postings close (deadline, when filled, always, rolling) per industry."""
    return count_postings(_with_id(latest), ["industry_name", "close_type_name"])


def posting_duration_by_industry(latest: DataFrame) -> DataFrame:
    """Days from posting to deadline per industry; open-ended postings are out.

    The median is exact with linear interpolation; Spark keeps one counter
    per distinct duration, so its state is bounded by the range of days.
    """
    rows = _with_id(latest)
    spans = (
        rows.groupBy("id")
        .agg(F.min("posting_date").alias("start"), F.max("expiration_date").alias("end"))
        .where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.year("end") < 2099))
        .select("id", F.datediff("end", "start").alias("days"))
    )
    industries = rows.select("id", "industry_name").distinct()
    return (
        industries.join(spans, "id")
        .groupBy("industry_name")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.avg("days").alias("avg_days"),
            F.percentile(F.col("days"), 0.5).alias("median_days"),
        )
    )


def expiry_calendar(latest: DataFrame) -> DataFrame:
    """Postings closing on each coming day, counting from the mart day itself."""
    due = _with_id(latest).where(F.col("expiration_date") >= F.col("snapshot_date"))
    return count_postings(due, ["expiration_date"])


def benefit_coverage_by_industry(latest: DataFrame, benefit_terms: DataFrame) -> DataFrame:
    """Share of each industry's postings that list at least one benefit term."""
    terms = bounded_broadcast(
        benefit_terms.select("keyword").distinct().withColumn("is_benefit", F.lit(True)),
        max_rows=100_000,
    )
    keywords = _with_id(latest).select("id", "industry_name", F.explode("keywords").alias("keyword"))
    marked = keywords.join(terms, "keyword", "left")
    per = marked.groupBy("industry_name").agg(
        F.count_distinct("id").alias("postings"),
        F.count_distinct(F.when(F.col("is_benefit"), F.col("id"))).alias("with_benefit"),
    )
    return per.withColumn("share", (F.col("with_benefit") / F.col("postings")).cast("double"))


def keyword_pairs(latest: DataFrame) -> DataFrame:
    """How many postings hold each pair of distinct keywords together.

    Pairs are generated per posting from its sorted keyword set, so the work
    per posting is bounded by the square of its own list length.
    """
    sets = (
        _with_id(latest)
        .groupBy("id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("keywords")))).alias("kw"))
        .select("id", F.filter("kw", lambda k: k != "").alias("kw"))
    )
    pairs = sets.select(
        "id",
        F.explode(
            F.flatten(
                F.transform(
                    "kw",
                    lambda a, i: F.transform(
                        F.slice("kw", i + 2, 1 << 30), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(
        F.col("pair.a").alias("keyword_a"), F.col("pair.b").alias("keyword_b")
    ).agg(F.count(F.lit(1)).alias("postings"))


def approx_read_cnt_quantiles_by_job(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of views per posting per job.

    `percentile_approx` keeps a mergeable quantile summary per job, so the
    state does not grow with the number of postings; rank error is at most
    n / accuracy.
    """
    per = _with_id(latest).groupBy("id").agg(
        F.max("read_cnt").alias("read_cnt"),
        F.array_distinct(F.flatten(F.collect_list("job_names"))).alias("job_names"),
    )
    jobs = per.where(F.col("read_cnt").isNotNull()).select(
        "read_cnt", F.explode("job_names").alias("job_name")
    )
    q = jobs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("read_cnt", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "job_name",
        "postings",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )
