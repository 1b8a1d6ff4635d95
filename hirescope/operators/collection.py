"""Collection runs: which attempt of a slot counts, and what it delivered.

A slot (`run_ts`) is fetched per search shard. A run may be retried or rerun,
so each (run_ts, shard) can have several attempts. The attempt that counts is
the greatest one whose first request (sent without a page) succeeded; its
status-200 responses form the slot's snapshot.

All frames here are derived from the response log, which is about one
hundredth of the item volume, and they are grouped by slot-level keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, snapshot_date, snapshot_hour
from hirescope.functions.text import is_digits
from hirescope.schemas import PAGE_SIZE

ATTEMPT_KEY = ["run_ts", "shard", "attempt"]


def _first_ok() -> Column:
    return F.col("page").isNull() & (F.col("status") == 200)


def whole_number(text: Column) -> Column:
    """Digit-only text as bigint; NULL for anything else or overflow."""
    return F.when(is_digits(text), text.try_cast("bigint"))


def with_slot(df: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Add the local day and hour of `run_ts`, the slot's partition key."""
    return df.withColumn("snapshot_date", snapshot_date(F.col("run_ts"), tz)).withColumn(
        "snapshot_hour", snapshot_hour(F.col("run_ts"), tz)
    )


def counted_attempts(responses: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per (run_ts, shard) that has a counted attempt.

    Columns: run_ts, shard, attempt, total (the first response's total),
    snapshot_date, snapshot_hour.
    """
    ok = responses.where(_first_ok())
    counted = ok.groupBy("run_ts", "shard").agg(
        F.max("attempt").alias("attempt"),
        F.max_by(whole_number(F.col("total")), "attempt").alias("total"),
    )
    return with_slot(counted, tz)


def counted_responses(responses: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Status-200 responses of counted attempts, with their slot columns."""
    counted = counted_attempts(responses, tz).select(*ATTEMPT_KEY, "snapshot_date", "snapshot_hour")
    ok = responses.where(F.col("status") == 200).select(
        "response_id", *ATTEMPT_KEY, "page", "received_at"
    )
    return ok.join(counted, ATTEMPT_KEY, "inner")


def select_daily_snapshots(responses: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """For each local day, the newest slot with a counted attempt in some shard.

    A slot whose snapshot turns out empty still counts. One row per day, so
    the result is bounded by the calendar, not by the data volume.
    """
    slots = counted_attempts(responses, tz).select("run_ts", "snapshot_date").distinct()
    return (
        slots.groupBy("snapshot_date")
        .agg(F.max("run_ts").alias("run_ts"))
        .withColumn("snapshot_hour", snapshot_hour(F.col("run_ts"), tz))
        .select("snapshot_date", "run_ts", "snapshot_hour")
    )


def select_daily_snapshots_by_arrival(responses: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """For each day, the slot whose counted attempts landed last.

    A rerun of an earlier slot days later therefore wins, as choosing the most
    recently modified file did. Ties go to the later slot.
    """
    counted = counted_attempts(responses, tz).select(*ATTEMPT_KEY, "snapshot_date")
    landed = responses.groupBy(*ATTEMPT_KEY).agg(F.max("received_at").alias("landed_at"))
    per_slot = (
        counted.join(landed, ATTEMPT_KEY, "inner")
        .groupBy("snapshot_date", "run_ts")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    best = per_slot.groupBy("snapshot_date").agg(
        F.max(F.struct("landed_at", "run_ts")).alias("best")
    )
    return best.select("snapshot_date", "best.run_ts", "best.landed_at")


def slot_landing_latency(responses: DataFrame) -> DataFrame:
    """Per slot, when its counted attempts had landed in all shards and how long after its time."""
    counted = counted_attempts(responses).select(*ATTEMPT_KEY)
    landed = responses.join(counted, ATTEMPT_KEY, "left_semi").groupBy("run_ts").agg(F.max("received_at").alias("landed_at"))
    seconds = F.floor((F.unix_micros("landed_at") - F.unix_micros("run_ts")) / F.lit(1_000_000))
    return landed.select("run_ts", "landed_at", seconds.cast("bigint").alias("latency_seconds"))


def attempt_summary(responses: DataFrame) -> DataFrame:
    """Per (run_ts, shard, attempt): requests, failures and the first response."""
    first_ok = _first_ok()
    summary = responses.groupBy(*ATTEMPT_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.coalesce(F.bool_or(first_ok), F.lit(False)).alias("first_ok"),
        F.max(F.when(first_ok, whole_number(F.col("total")))).alias("reported_total"),
    )
    return summary.withColumn(
        "planned_pages", F.ceil(F.col("reported_total") / F.lit(PAGE_SIZE)).cast("bigint")
    )


def collection_run_report(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Audit of every collection attempt: requests, failures, plan and delivery."""
    summary = attempt_summary(responses)
    counted = summary.where("first_ok").groupBy("run_ts", "shard").agg(
        F.max("attempt").alias("counted_attempt")
    )
    ok = responses.where(F.col("status") == 200).select("response_id", *ATTEMPT_KEY)
    delivered = (
        distinct_items(items.select("response_id", "item_no", "id"))
        .join(ok, "response_id", "inner")
        .groupBy(*ATTEMPT_KEY)
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("id").alias("distinct_ids"))
    )
    report = (
        summary.join(delivered, ATTEMPT_KEY, "left")
        .join(counted, ["run_ts", "shard"], "left")
        .select(
            *ATTEMPT_KEY,
            "requests",
            "failed",
            "first_ok",
            "reported_total",
            "planned_pages",
            F.coalesce("items", F.lit(0)).alias("items"),
            F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
            F.coalesce(F.col("attempt") == F.col("counted_attempt"), F.lit(False)).alias("counted"),
        )
    )
    return report


def distinct_items(items: DataFrame) -> DataFrame:
    """Feed items with landed-twice copies removed; copies share (response_id, item_no)."""
    return items.dropDuplicates(["response_id", "item_no"])


def failed_pages(responses: DataFrame) -> DataFrame:
    """Pages an attempt planned from its first response but never received.

    Planned pages are 1..ceil(total / page size); the first request does not
    stand in for page 1.
    """
    summary = attempt_summary(responses).where(
        F.col("first_ok") & F.col("planned_pages").isNotNull() & (F.col("planned_pages") > 0)
    )
    planned = summary.select(
        *ATTEMPT_KEY,
        F.explode(F.sequence(F.lit(1), F.col("planned_pages").cast("int"))).alias("page"),
    )
    received = responses.where((F.col("status") == 200) & F.col("page").isNotNull()).select(
        *ATTEMPT_KEY, "page"
    )
    return planned.join(received, [*ATTEMPT_KEY, "page"], "left_anti")


def late_responses(responses: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Responses that landed more than one collection interval after the request."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return responses.where(lag_us > limit_seconds * 1_000_000).select(
        "response_id",
        "run_ts",
        "shard",
        "attempt",
        "page",
        "status",
        F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def damaged_runs(responses: DataFrame) -> DataFrame:
    """Runs (run_ts, shard) whose counted attempt has a response that failed."""
    failed = responses.where(F.col("status") != 200).select(*ATTEMPT_KEY)
    return counted_attempts(responses).join(failed, ATTEMPT_KEY, "left_semi").select("run_ts", "shard")


def lost_postings(rows: DataFrame, damaged: DataFrame) -> DataFrame:
    """Postings that a damaged run lacks though its shard showed them before and after.

    Returns (run_ts, shard, id, source_run_ts) with the last run before that
    delivered the posting. `rows` are lake rows. Each pause between two
    deliveries is compared with the shard's damaged runs, whose number the
    calendar bounds; so is a posting's number of runs.
    """
    delivered = rows.where("id IS NOT NULL").select("run_ts", "shard", "id").distinct()
    next_run = F.lead("run_ts").over(Window.partitionBy("shard", "id").orderBy("run_ts"))
    pauses = delivered.withColumn("next_run", next_run).where(F.col("next_run").isNotNull())
    per_shard = damaged.groupBy("shard").agg(F.collect_set("run_ts").alias("damaged"))
    within = F.filter("damaged", lambda run: (run > F.col("run_ts")) & (run < F.col("next_run")))
    return pauses.join(per_shard, "shard").select(
        F.explode(within).alias("run_ts"), "shard", "id", F.col("run_ts").alias("source_run_ts")
    )


def complete_snapshots(rows: DataFrame, damaged: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Lake rows with id, and what damaged runs lost, with its values from the last run before.

    Added columns: `recovered`, and `source_run_ts` with the run that a row's values come from.
    Delivered rows stay where they are, and added ones are dealt by slot, ready to be written by slot.
    """
    lost = lost_postings(rows, damaged).withColumnRenamed("run_ts", "lost_run_ts")
    known = rows.where("id IS NOT NULL").withColumn("source_run_ts", F.col("run_ts"))
    # A posting delivered twice in that run comes back once, as delivered last.
    last = F.max_by(F.struct(*known.columns), F.struct("response_id", "item_no")).alias("row")
    source = known.join(lost.select("source_run_ts", "shard", "id").distinct(), ["source_run_ts", "shard", "id"], "left_semi")
    source = source.groupBy("source_run_ts", "shard", "id").agg(last)
    added = lost.join(source, ["source_run_ts", "shard", "id"]).select("row.*", "lost_run_ts")
    added = with_slot(added.withColumn("run_ts", F.col("lost_run_ts")), tz).select(*known.columns)
    added = added.repartition("snapshot_date", "snapshot_hour", F.pmod(F.xxhash64("id"), F.lit(16)))
    return known.withColumn("recovered", F.lit(False)).unionByName(added.withColumn("recovered", F.lit(True)))


def duplicate_deliveries(responses: DataFrame, items: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Postings delivered by two or more items of one counted run.

    The first request repeats page 1, and postings shift between pages while
    a run pages, so the same id can arrive several times in one snapshot.
    """
    counted = counted_responses(responses, tz).select("response_id", "run_ts", "shard", "page")
    delivered = distinct_items(items.select("response_id", "item_no", "id")).where(
        F.col("id").isNotNull()
    )
    joined = delivered.join(counted, "response_id", "inner")
    return (
        joined.groupBy("run_ts", "shard", "id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("page")).alias("pages"),
        )
        .where(F.col("copies") >= 2)
    )
