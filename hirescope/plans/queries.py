"""Runnable reports: each takes a session and the folder holding the
collected tables, and returns a DataFrame.

The folder holds `api_responses`, `feed_items`, `profiles`, `benefit_terms`
and `text_vectors` as Parquet. Jobs that publish tables write below the
session's `spark.checkpoint.dir` and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import (
    collection,
    companies,
    comparison,
    dashboard,
    history,
    lake,
    latest_reports,
    mart,
    publishing_audit,
    quality,
    resumes,
    trends,
)
from hirescope.schemas import LAKE_COLUMNS, SLOT_COLUMNS
from hirescope.session import scratch_path
from hirescope.sources import raw_json, tables
from hirescope.sources.keyed_table import KeyedTable


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_responses(spark, root), tables.read_feed_items(spark, root)


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return mart.day_postings(*_inputs(spark, root))


def _written_once(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a narrow frame that a report reads several times, and read it back."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return _written_once(spark, mart.newest_day_postings(*_inputs(spark, root)), "newest-day")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return collection.select_daily_snapshots(tables.read_responses(spark, root))


def _latest_slot_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows of the slot the mart uses for its newest day."""
    responses, items = _inputs(spark, root)
    daily = collection.select_daily_snapshots(responses)
    newest = daily.join(F.broadcast(mart.newest_mart_day(responses, items)), "snapshot_date", "left_semi")
    return _written_once(spark, mart.slot_lake_rows(responses, items, newest), "newest-slot")


# Collection runs


def select_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def select_daily_snapshots_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    return collection.select_daily_snapshots_by_arrival(tables.read_responses(spark, root))


def collection_run_report(spark: SparkSession, root: str) -> DataFrame:
    return collection.collection_run_report(*_inputs(spark, root))


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    return collection.failed_pages(tables.read_responses(spark, root))


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    return collection.late_responses(tables.read_responses(spark, root))


def slot_landing_latency(spark: SparkSession, root: str) -> DataFrame:
    return collection.slot_landing_latency(tables.read_responses(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return collection.duplicate_deliveries(*_inputs(spark, root))


# Lake and mart jobs


BACKFILL_FROM = dt.date(2025, 3, 5)
BACKFILL_TO = dt.date(2025, 3, 7)


def land_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land every counted slot's responses as JSON envelopes; summarise what landed."""
    out = scratch_path(spark, "raw")
    raw_json.write_raw_snapshots(raw_json.raw_envelopes(*_inputs(spark, root)), out)
    return raw_json.raw_snapshot_summary(raw_json.read_raw_json(spark, out)).select(
        "run_ts", "shard", "snapshot_date", "snapshot_hour", "attempt", "responses", "items", "total"
    )


def complete_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store snapshots completed with what failed requests lost; list their postings and where they come from."""
    responses, items = _inputs(spark, root)
    # Stored by slot, so that only the added rows need a shuffle to be written by slot.
    rows = _written_once(spark, lake.lake_rows(responses, items, responses_per_file=1000), "lake-rows")
    out = scratch_path(spark, "complete-lake")
    completed = collection.complete_snapshots(rows, collection.damaged_runs(responses))
    completed.write.partitionBy(*SLOT_COLUMNS).parquet(out)
    return spark.read.schema(completed.schema).parquet(out).select("run_ts", "shard", "id", "recovered", "source_run_ts").distinct()


def audit_published_marts(spark: SparkSession, root: str) -> DataFrame:
    return publishing_audit.audit_published_marts(*_inputs(spark, root))


# Dashboard reports, one answer per mart day


def top_viewed(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_viewed(_postings(spark, root))


def top_applied(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_applied(_postings(spark, root))


def newest_postings(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.newest_postings(_postings(spark, root))


def closing_soon(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.closing_soon(_postings(spark, root))


def postings_by_region(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.postings_by_region(_postings(spark, root))


def postings_by_education(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.postings_by_education(_postings(spark, root))


def postings_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.postings_by_experience(_postings(spark, root))


def postings_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.postings_by_keyword(_postings(spark, root))


def postings_by_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.postings_by_job(_postings(spark, root))


def industry_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.industry_trend_daily(_postings(spark, root))


def industry_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.industry_trend_weekly(_postings(spark, root))


def benefits_by_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.benefits_by_job(_postings(spark, root), tables.read_benefit_terms(spark, root))


def apply_rate_by_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.apply_rate_by_job(_postings(spark, root))


def company_posting_counts(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.company_posting_counts(_postings(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_summary(_postings(spark, root), _daily(spark, root))


# Reports on the newest mart day


def region_job_cube(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.region_job_cube(_latest(spark, root))


def education_experience_rollup(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.education_experience_rollup(_latest(spark, root))


def salary_distribution_by_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.salary_distribution_by_job(_latest(spark, root))


def close_type_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.close_type_by_industry(_latest(spark, root))


def posting_duration_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.posting_duration_by_industry(_latest(spark, root))


def expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.expiry_calendar(_latest(spark, root))


def benefit_coverage_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.benefit_coverage_by_industry(
        _latest(spark, root), tables.read_benefit_terms(spark, root)
    )


def keyword_pairs(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.keyword_pairs(_latest(spark, root))


def approx_read_cnt_quantiles_by_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_reports.approx_read_cnt_quantiles_by_job(_latest(spark, root))


# Trends across mart days


def keyword_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.keyword_daily_trend(_postings(spark, root))


def rising_keywords(spark: SparkSession, root: str) -> DataFrame:
    return trends.rising_keywords(_postings(spark, root))


def daily_posting_flow(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_posting_flow(_postings(spark, root), _daily(spark, root))


def daily_view_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_view_growth(_postings(spark, root))


def approx_distinct_postings_by_region(spark: SparkSession, root: str) -> DataFrame:
    return trends.approx_distinct_postings_by_region(_postings(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_keywords(_postings(spark, root))


# Personalised reports


def _latest_and_users(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _latest(spark, root), tables.read_profiles(spark, root)


# Recommendations


def resume_matching(spark: SparkSession, root: str) -> DataFrame:
    """The ten current postings that best fit each user's resume and skill history."""
    latest, users = _latest_and_users(spark, root)
    texts, used = tables.read_resumes(spark, root), tables.read_skill_history(spark, root)
    return resumes.match_resumes(latest, users, texts, used, tables.read_benefit_terms(spark, root))


def build_skill_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The skills that each user's profile, skill history and resume show."""
    keywords = _written_once(spark, _postings(spark, root).select(F.explode("keywords").alias("keyword")).distinct(), "keywords")
    users, texts = tables.read_profiles(spark, root), tables.read_resumes(spark, root)
    return resumes.build_skill_profiles(keywords, users, texts, tables.read_skill_history(spark, root), tables.read_benefit_terms(spark, root))


# Data quality and dictionaries


def quarantine_bad_items(spark: SparkSession, root: str) -> DataFrame:
    """Set aside malformed items in their own table and return it."""
    out = scratch_path(spark, "quarantine")
    quality.quarantine_bad_items(*_inputs(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.filter_rule_audit(*_inputs(spark, root))


def job_code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return quality.job_code_dictionary(*_inputs(spark, root))


def profile_lake_columns(spark: SparkSession, root: str) -> DataFrame:
    responses, items = _inputs(spark, root)
    return quality.profile_lake_columns(lake.lake_rows(responses, items), collection.counted_attempts(responses))


def location_normalization_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.location_normalization_table(lake.lake_rows(*_inputs(spark, root)))


def unknown_provinces(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_provinces(lake.lake_rows(*_inputs(spark, root)))


def kst_utc_day_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.kst_utc_day_mismatch(_latest_slot_lake(spark, root))


def experience_bounds_by_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.experience_bounds_by_job(_latest_slot_lake(spark, root))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_duplicate_postings(_latest_slot_lake(spark, root))


def company_entities(spark: SparkSession, root: str) -> DataFrame:
    responses, items = _inputs(spark, root)
    return companies.company_entities(responses, items, companies.company_groups(responses, items))


def company_postings_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Rank each day's companies with all spellings of a name counted together."""
    postings = _postings(spark, root).select("snapshot_date", "id", "company_name")
    groups = companies.company_groups(*_inputs(spark, root))
    return companies.company_postings_by_entity(_written_once(spark, postings, "company-postings"), groups)


# Posting history


def posting_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return history.posting_lifecycle(lake.lake_rows(*_inputs(spark, root)))


def posting_survival_by_close_type(spark: SparkSession, root: str) -> DataFrame:
    last_day = _daily(spark, root).agg(F.max("snapshot_date").alias("snapshot_date"))
    return history.posting_survival_by_close_type(lake.lake_rows(*_inputs(spark, root)), last_day)


def slot_changes(spark: SparkSession, root: str) -> DataFrame:
    responses, items = _inputs(spark, root)
    return history.slot_changes(lake.lake_rows(responses, items), responses)
