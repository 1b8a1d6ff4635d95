"""Data-quality reports on delivered items and the processed snapshot.

They audit the API's loose filters, set aside malformed items, and derive
the dictionaries (job codes, locations) the mart relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.dates import is_iso_instant, iso_to_date
from hirescope.functions.location import PROVINCES, location_parts, normalize_location
from hirescope.functions.text import collapse_spaces, is_digits, split_list, strip_unicode
from hirescope.operators.collection import distinct_items
from hirescope.operators.lake import category_matches, industry_matches
from hirescope.schemas import LAKE_COLUMNS


def delivered_items(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct items of status-200 responses, any attempt, before any filter."""
    ok = responses.where(F.col("status") == 200).select("response_id")
    return distinct_items(items.join(ok, "response_id", "left_semi"))


def quarantine_bad_items(responses: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered item and failed check, with the reason.

    Checks: id is ASCII digits; posting and expiration dates are well-formed
    instants; both counters are whole numbers; the location is present.
    """
    checks = [
        ("id", is_digits(F.col("id"))),
        ("posting_date", is_iso_instant(F.col("posting_date"))),
        ("expiration_date", is_iso_instant(F.col("expiration_date"))),
        ("counts", is_digits(F.col("read_cnt")) & is_digits(F.col("apply_cnt"))),
        (
            "location",
            F.coalesce(F.col("position.location.name") != "", F.lit(False)),
        ),
    ]
    failed = F.array_compact(
        F.array(*[F.when(~passed, F.lit(reason)) for reason, passed in checks])
    )
    return delivered_items(responses, items).select(
        "response_id", "item_no", "id", F.explode(failed).alias("reason")
    )


def filter_rule_audit(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Item counts per (category code, industry code) and what each IT rule keeps."""
    codes = delivered_items(responses, items).select(
        F.col("position.job_mid_code.code").alias("job_mid_code"),
        F.col("position.industry.code").alias("industry_code"),
    )
    counted = codes.groupBy("job_mid_code", "industry_code").agg(F.count(F.lit(1)).alias("items"))
    industry = F.coalesce(industry_matches(F.col("industry_code")), F.lit(False))
    return counted.select(
        "job_mid_code",
        "industry_code",
        "items",
        (F.coalesce(category_matches(F.col("job_mid_code")), F.lit(False)) & industry).alias(
            "kept_substring"
        ),
        (F.coalesce(category_matches(F.col("job_mid_code"), match="token"), F.lit(False)) & industry).alias(
            "kept_token"
        ),
    )


def job_code_dictionary(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Job code to job name pairs from the parallel code and name lists."""
    lists = delivered_items(responses, items).select(
        "id",
        split_list(F.col("position.job_code.code")).alias("codes"),
        split_list(F.col("position.job_code.name")).alias("names"),
    )
    aligned = lists.where(
        F.col("codes").isNotNull()
        & F.col("names").isNotNull()
        & (F.size("codes") == F.size("names"))
    )
    pairs = aligned.select("id", F.explode(F.arrays_zip("codes", "names")).alias("p")).select(
        "id", F.col("p.codes").alias("job_code"), F.col("p.names").alias("job_name")
    )
    return pairs.groupBy("job_code", "job_name").agg(F.count_distinct("id").alias("postings"))


def names_of_job_codes(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(job_code, restored_name) for each distinct list of codes in `texts` (job_code).

    A code's name is the one that most postings carry with it in `dictionary`
    (see `job_code_dictionary`), the least text among equals. Names keep the
    order of the codes; codes without a name are skipped, and a list of which
    none is left gets NULL.
    """
    named = dictionary.where("job_code != '' AND job_name != ''").groupBy(F.col("job_code").alias("code")).agg(
        F.min(F.struct(-F.col("postings"), "job_name"))["job_name"].alias("name")
    )
    lists = texts.where("job_code IS NOT NULL").select("job_code").distinct()
    codes = lists.select("job_code", F.posexplode(split_list("job_code")).alias("place", "code"))
    names = codes.join(named, "code").groupBy("job_code").agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("names"))
    return lists.join(names, "job_code", "left").select("job_code", F.array_join("names.name", ",").alias("restored_name"))


def restore_job_names(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lake rows in which postings without job names get those of their job codes.

    Names that were delivered, even empty ones, and all other columns stay.
    Codes are looked up once for each distinct list.
    """
    nameless = F.col("job_name").isNull()
    restored = names_of_job_codes(rows.where(nameless), dictionary).withColumnRenamed("job_code", "_codes")
    found = rows.join(restored, nameless & (F.col("job_code") == F.col("_codes")), "left")
    return found.withColumn("job_name", F.coalesce("job_name", "restored_name")).select(*rows.columns)


def profile_lake_columns(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Per slot and lake column: rows, NULLs, blank texts, distinct values and values never seen before.

    `slots` (run_ts) lists every snapshot, also empty ones. Equal values of a
    slot are counted before they are compared with those of other slots.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in LAKE_COLUMNS])
    values = rows.select("run_ts", F.inline(cells)).groupBy("run_ts", "column_name", "value").agg(F.count("*").alias("n"))
    first = F.min("run_ts").over(Window.partitionBy("column_name", "value"))
    known = F.col("value").isNotNull()
    profile = values.withColumn("first", first).groupBy("run_ts", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.sum(F.when(strip_unicode(F.col("value")) == "", F.col("n"))).alias("blanks"),
        F.count_if(known).alias("distinct_values"),
        F.count_if(known & (F.col("first") == F.col("run_ts"))).alias("new_values"),
    )
    grid = slots.select("run_ts").distinct().select("run_ts", F.explode(F.array(*map(F.lit, LAKE_COLUMNS))).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in profile.columns[2:]]
    return grid.join(profile, ["run_ts", "column_name"], "left").select("run_ts", "column_name", *counts)


def location_entries(lake: DataFrame) -> DataFrame:
    """Distinct (entry, id) pairs of raw location entries across all slots."""
    return (
        lake.where(F.col("location_name").isNotNull())
        .select("id", F.explode(split_list("location_name")).alias("entry"))
        .distinct()
    )


def location_normalization_table(lake: DataFrame) -> DataFrame:
    """Every raw location entry, its normalised form and how many postings use it.

    Normalisation runs once per distinct entry, after the grouping.
    """
    per_entry = location_entries(lake).groupBy("entry").agg(F.count_distinct("id").alias("postings"))
    return per_entry.select(
        "entry", normalize_location(F.col("entry")).alias("location_name"), "postings"
    )


def unknown_provinces(lake: DataFrame) -> DataFrame:
    """Location heads the province dictionary does not know, with usage."""
    known = list(PROVINCES.keys()) + list(PROVINCES.values())
    entries = location_entries(lake).withColumn(
        "head", F.try_element_at(location_parts(F.col("entry")), F.lit(1))
    )
    unknown = entries.where(F.col("head").isNotNull() & ~F.col("head").isin(known))
    return unknown.groupBy("head").agg(
        F.count_distinct("entry").alias("entries"), F.count_distinct("id").alias("postings")
    )


def kst_utc_day_mismatch(latest_lake: DataFrame) -> DataFrame:
    """Postings whose posting day differs between Korean time and UTC."""
    pairs = latest_lake.where(F.col("id").isNotNull()).select("id", "posting_date").distinct()
    dated = pairs.select(
        "id",
        "posting_date",
        iso_to_date(F.col("posting_date"), "Asia/Seoul").alias("kst_date"),
        iso_to_date(F.col("posting_date"), "UTC").alias("utc_date"),
    )
    return dated.where(F.col("kst_date") != F.col("utc_date"))


def experience_bounds_by_job(latest_lake: DataFrame) -> DataFrame:
    """Range of required years of experience per job name."""
    rows = latest_lake.where(F.col("id").isNotNull() & F.col("job_name").isNotNull()).select(
        "id",
        "experience_level_min",
        "experience_level_max",
        F.explode(split_list("job_name")).alias("job_name"),
    )
    return rows.groupBy("job_name").agg(
        F.count_distinct("id").alias("postings"),
        F.min("experience_level_min").alias("min_years"),
        F.max("experience_level_max").alias("max_years"),
        F.count_distinct(F.when(F.col("experience_level_max").isNull(), F.col("id"))).alias("open_max"),
    )


def near_duplicate_postings(latest_lake: DataFrame) -> DataFrame:
    """Open postings repeating one job under several ids at the same company.

    Titles are compared after trimming, collapsing inner whitespace and
    lower-casing. Group sizes come from an aggregate joined back on the
    group key, so a very large group is never held in one window.
    """
    keyed = (
        latest_lake.where(
            F.col("id").isNotNull() & F.col("company_url").isNotNull() & F.col("title").isNotNull()
        )
        .select("company_url", F.lower(collapse_spaces(F.col("title"))).alias("title_key"), "id")
        .distinct()
    )
    sizes = keyed.groupBy("company_url", "title_key").agg(F.count(F.lit(1)).alias("group_size"))
    return keyed.join(sizes.where(F.col("group_size") >= 2), ["company_url", "title_key"], "inner")
