"""The lake job: collected responses to the processed snapshot.

Per slot, the items of the counted attempt are deduplicated, filtered to IT
postings and flattened to 31 columns. The filter is row-local and runs
before the join and the deduplicating shuffle, so only IT rows move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, epoch_to_iso
from hirescope.functions.location import decode_separator
from hirescope.functions.text import parse_int, split_list
from hirescope.operators.collection import counted_responses
from hirescope.schemas import LAKE_COLUMNS, LAKE_FIELDS, LAKE_INTEGER_COLUMNS

IT_CATEGORY = "2"
IT_INDUSTRY_PREFIX = "3"


def category_matches(code: Column, category: str = IT_CATEGORY, match: str = "substring") -> Column:
    """Job category test: substring (the API's loose rule) or whole code in the list."""
    if match == "substring":
        return code.contains(category)
    if match == "token":
        return F.array_contains(split_list(code), category)
    raise ValueError(f"unknown match rule: {match}")


def industry_matches(code: Column, prefix: str = IT_INDUSTRY_PREFIX) -> Column:
    return code.startswith(prefix)


def it_condition(
    category_code: Column,
    industry_code: Column,
    category: str = IT_CATEGORY,
    industry_prefix: str = IT_INDUSTRY_PREFIX,
    match: str = "substring",
) -> Column:
    """Both IT tests; a NULL code fails (the result is NULL, which filters out)."""
    return category_matches(category_code, category, match) & industry_matches(
        industry_code, industry_prefix
    )


def lake_value(name: str, value: Column, tz: str = BUSINESS_TZ) -> Column:
    """The value of a processed-snapshot column, made from the posting's own field."""
    if name == "opening_date":
        value = epoch_to_iso(value, tz)
    elif name in LAKE_INTEGER_COLUMNS:
        value = parse_int(value)
    elif name == "location_name":
        value = decode_separator(value)
    return value.alias(name)


def flatten_postings(df: DataFrame, api_names: bool = False, tz: str = BUSINESS_TZ) -> list[Column]:
    """The 31 processed-snapshot columns as expressions over nested postings.

    `api_names` selects the hyphenated paths of raw JSON envelopes instead of
    the underscore paths of the collected table.
    """
    return [
        lake_value(name, F.col(api_path if api_names else table_path), tz)
        for name, table_path, api_path in LAKE_FIELDS
    ]


def lake_rows(
    responses: DataFrame,
    items: DataFrame,
    tz: str = BUSINESS_TZ,
    category: str = IT_CATEGORY,
    industry_prefix: str = IT_INDUSTRY_PREFIX,
    match: str = "substring",
    responses_per_file: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Processed snapshot rows of every slot, with `run_ts` and `shard` kept.

    The IT filter runs in the scan. The join to counted responses is planned
    by the optimizer: adaptive execution broadcasts the response side when
    its measured size is small, otherwise both sides shuffle on
    `response_id`. Landed-twice copies are identical rows and are removed
    with one hash `distinct`; flattening runs after that shuffle.

    With `responses_per_file`, the deduplicating shuffle is also the write
    layout: rows are hash-partitioned by (slot, bucket of response_id), with
    one bucket for so many responses of the slot, so tasks and files keep
    their size as slots grow. The distinct, whose keys include those columns,
    needs no further exchange.

    With `columns`, only these of the 31 columns are read, shuffled and returned.
    """
    kept = items.where(
        it_condition(
            F.col("position.job_mid_code.code"),
            F.col("position.industry.code"),
            category,
            industry_prefix,
            match,
        )
    )
    if columns is not None:
        paths = {name: path for name, path, _ in LAKE_FIELDS}
        kept = kept.select("response_id", "item_no", *[F.col(paths[c]).alias(c) for c in columns])
    slots = counted_responses(responses, tz).select(
        "response_id", "run_ts", "shard", "snapshot_date", "snapshot_hour"
    )
    if responses_per_file:
        # One row per slot, so its size is bounded by the collection calendar.
        buckets = slots.groupBy("run_ts").agg(F.ceil(F.count(F.lit(1)) / responses_per_file).alias("_buckets"))
        bucket = F.pmod(F.xxhash64("response_id"), F.col("_buckets"))
        slots = slots.join(F.broadcast(buckets), "run_ts").withColumn("_bucket", bucket).drop("_buckets")
    joined = kept.join(slots, "response_id", "inner")
    if responses_per_file:
        joined = joined.repartition("snapshot_date", "snapshot_hour", "_bucket")
    deduped = joined.distinct()
    values = flatten_postings(deduped, tz=tz) if columns is None else [lake_value(c, F.col(c), tz) for c in columns]
    return deduped.select(
        "snapshot_date",
        "snapshot_hour",
        "run_ts",
        "shard",
        "response_id",
        "item_no",
        *values,
    )


def build_lake(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The processed snapshot in its published column order."""
    return lake_rows(responses, items, tz).select(
        "snapshot_date", "snapshot_hour", "response_id", "item_no", *LAKE_COLUMNS
    )
