"""The mart job: each day's latest snapshot as an analysis table.

The mart has one row per posting x keyword x job name x location, which
multiplies rows. Everything that can happen per posting (dates, list
splitting, location normalisation) happens before the fan-out, on the
posting-grain frame `day_postings`. Reports that group by one list explode
only that list from `day_postings`; a posting whose three lists are all
non-NULL is exactly a posting with mart rows, so the answers are the same as
reading the exploded mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, iso_to_date
from hirescope.functions.location import normalize_location
from hirescope.functions.text import split_list
from hirescope.operators.collection import counted_responses, select_daily_snapshots
from hirescope.operators.lake import it_condition, lake_rows
from hirescope.schemas import MART_COLUMNS

# Columns of the posting-grain frame besides the three list arrays.
POSTING_COLUMNS = [
    "snapshot_date",
    "run_ts",
    "response_id",
    "item_no",
    "url",
    "id",
    "posting_date",
    "opening_date",
    "expiration_date",
    "read_cnt",
    "apply_cnt",
    "company_name",
    "company_url",
    "title",
    "industry_name",
    "job_type_name",
    "job_mid_name",
    "experience_level_name",
    "required_education_level_name",
    "salary_name",
    "close_type_name",
]


def latest_slot_rows(lake: DataFrame, daily_slots: DataFrame) -> DataFrame:
    """Lake rows of each day's chosen slot.

    `daily_slots` has one row per calendar day, so broadcasting it is bounded
    by the calendar whatever the data volume.
    """
    chosen = F.broadcast(daily_slots.select("snapshot_date", "run_ts"))
    return lake.join(chosen, ["snapshot_date", "run_ts"], "left_semi")


def to_day_postings(latest: DataFrame, tz: str = BUSINESS_TZ, keep_null: bool = False) -> DataFrame:
    """Posting-grain mart input: real dates and split, normalised lists.

    Rows with a NULL list are dropped, as the fan-out would drop them. With
    `keep_null` such a list becomes one NULL element, so that the row stays.
    """
    complete = F.col("keyword").isNotNull() & F.col("job_name").isNotNull() & F.col("location_name").isNotNull()

    def elements(name: str) -> Column:
        return F.coalesce(split_list(name), F.array(F.lit(None).cast("string"))) if keep_null else split_list(name)

    return latest.where(F.lit(True) if keep_null else complete).select(
        "snapshot_date",
        "run_ts",
        "response_id",
        "item_no",
        "url",
        "id",
        iso_to_date(F.col("posting_date"), tz).alias("posting_date"),
        iso_to_date(F.col("opening_date"), tz).alias("opening_date"),
        iso_to_date(F.col("expiration_date"), tz).alias("expiration_date"),
        "read_cnt",
        "apply_cnt",
        "company_name",
        "company_url",
        "title",
        "industry_name",
        "job_type_name",
        "job_mid_name",
        "experience_level_name",
        "required_education_level_name",
        "salary_name",
        "close_type_name",
        elements("keyword").alias("keywords"),
        elements("job_name").alias("job_names"),
        F.transform(elements("location_name"), lambda entry: normalize_location(entry)).alias("locations"),
    )


def slot_lake_rows(responses: DataFrame, items: DataFrame, slots: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Lake rows of the given slots only (`slots` has a `run_ts` column).

    Counted attempts are decided within a slot, so keeping only the chosen
    slots' responses is exact; the items join then drops every other slot's
    items right after the scan, before the deduplicating shuffle. `slots`
    is one row per day or fewer, so broadcasting it is bounded.
    """
    chosen = responses.join(F.broadcast(slots.select("run_ts").distinct()), "run_ts", "left_semi")
    return lake_rows(chosen, items, tz)


def day_postings(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Posting-grain rows of every day's latest slot, ready for any report."""
    daily = select_daily_snapshots(responses, tz)
    return to_day_postings(slot_lake_rows(responses, items, daily, tz), tz)


def newest_day_postings(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Posting-grain rows of the newest mart day only; only its slot is processed."""
    daily = select_daily_snapshots(responses, tz)
    newest = daily.join(F.broadcast(newest_mart_day(responses, items, tz)), "snapshot_date", "left_semi")
    return to_day_postings(slot_lake_rows(responses, items, newest, tz), tz)


def explode_mart(postings: DataFrame) -> DataFrame:
    """The analysis table: one row per keyword x job name x location."""
    fanned = (
        postings.withColumn("location_name", F.explode("locations"))
        .withColumn("keyword", F.explode("keywords"))
        .withColumn("job_name", F.explode("job_names"))
    )
    return fanned.select(*MART_COLUMNS)


def build_mart(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return explode_mart(day_postings(responses, items, tz))


def latest_day(postings: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Rows of the greatest snapshot_date only.

    `newest` is a one-row frame holding that day (see `newest_mart_day`);
    without it the day is taken from `postings` itself.
    """
    if newest is None:
        newest = postings.agg(F.max("snapshot_date").alias("snapshot_date"))
    return postings.join(F.broadcast(newest), "snapshot_date", "left_semi")


def mart_items(items: DataFrame) -> DataFrame:
    """Delivered items that have mart rows when their response counts: IT postings with all three lists."""
    return items.where(
        it_condition(F.col("position.job_mid_code.code"), F.col("position.industry.code"))
        & F.col("keyword").isNotNull()
        & F.col("position.job_code.name").isNotNull()
        & F.col("position.location.name").isNotNull()
    )


def newest_mart_day(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row: the greatest day that has mart rows.

    Read from a narrow path: IT items whose three lists are present, joined
    to the responses of each day's chosen slot. Copies do not change which
    days have rows, so no deduplication (and no wide shuffle) is needed.
    """
    chosen = F.broadcast(select_daily_snapshots(responses, tz).select("run_ts"))
    responses_of_days = counted_responses(responses, tz).join(chosen, "run_ts", "left_semi")
    return mart_items(items).select("response_id").join(responses_of_days.select("response_id", "snapshot_date"), "response_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def explode_column(postings: DataFrame, array_col: str, name: str) -> DataFrame:
    return postings.withColumn(name, F.explode(array_col))
