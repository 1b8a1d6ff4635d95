"""Posting history across collection slots.

Each slot is a full snapshot of open postings, so a posting's history is
the sequence of slots it appears in. Windows here are partitioned by posting
id, whose groups are bounded by the number of slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, iso_to_date, snapshot_date
from hirescope.operators.collection import counted_attempts
from hirescope.sources.keyed_table import KeyedTable

TRACKED = ["title", "keyword", "salary_name", "close_type_name", "expiration_date"]


def _with_id(lake: DataFrame) -> DataFrame:
    return lake.where(F.col("id").isNotNull())


def _latest_delivery(cols: list[str]) -> Column:
    """The values of the row with the greatest (response_id, item_no)."""
    return F.max_by(F.struct(*cols), F.struct("response_id", "item_no"))


def posting_survival_by_close_type(lake: DataFrame, last_day: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """How long postings stay open, per deadline kind (Kaplan-Meier estimate).

    A posting counts from the age at which it was first seen. One still seen on
    the last day (`last_day` has one row with that snapshot_date) has not closed.
    Windows run over counts per age, which the calendar bounds.
    """
    seen = _with_id(lake).groupBy("id").agg(
        F.min("run_ts").alias("first"),
        F.max("run_ts").alias("last"),
        F.max_by(F.struct("close_type_name", "posting_date"), F.struct("run_ts", "response_id", "item_no")).alias("v"),
    )
    posted = iso_to_date(F.col("v.posting_date"), tz)
    ages = seen.crossJoin(F.broadcast(last_day.select("snapshot_date"))).select(
        F.col("v.close_type_name").alias("close_type_name"),
        F.datediff(snapshot_date(F.col("first"), tz), posted).alias("age_first"),
        F.datediff(snapshot_date(F.col("last"), tz), posted).alias("age_last"),
        (snapshot_date(F.col("last"), tz) < F.col("snapshot_date")).cast("long").alias("closed"),
    ).where(F.col("age_first").isNotNull())
    steps = F.explode(
        F.array(
            F.struct(F.col("age_first").alias("age_days"), F.lit(1).alias("entered"), F.lit(0).alias("left"), F.lit(0).cast("long").alias("closed")),
            F.struct(F.col("age_last").alias("age_days"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.col("closed")),
        )
    )
    per_age = ages.select("close_type_name", steps.alias("s")).groupBy("close_type_name", "s.age_days").agg(
        F.sum("s.entered").alias("entered"), F.sum("s.left").alias("left"), F.sum("s.closed").alias("closed")
    )
    until = Window.partitionBy("close_type_name").orderBy("age_days")
    # Who leaves at an age is still at risk at that age.
    at_risk = F.sum("entered").over(until) - F.sum("left").over(until) + F.col("left")
    return (
        per_age.withColumn("at_risk", at_risk)
        .where("closed > 0")
        .withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(until))
        .select("close_type_name", "age_days", "closed", "at_risk", "open_share")
    )


def posting_lifecycle(lake: DataFrame) -> DataFrame:
    """First and last slot, number of slots and peak counters per posting.

    Rows are first reduced per (posting, slot), so repeated deliveries count
    once and the company name comes from the posting's last slot.
    """
    per_slot = _with_id(lake).groupBy("id", "run_ts").agg(
        F.max("read_cnt").alias("read_cnt"),
        F.max("apply_cnt").alias("apply_cnt"),
        F.min("company_name").alias("company_name"),
    )
    return per_slot.groupBy("id").agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("slots"),
        F.max("read_cnt").alias("max_read_cnt"),
        F.max("apply_cnt").alias("max_apply_cnt"),
        F.max_by("company_name", "run_ts").alias("company_name"),
    )


CURRENT_COLUMNS = ["title", "company_name", "read_cnt", "apply_cnt", "expiration_date"]
CURRENT_DDL = (
    "id string, last_seen timestamp, response_id bigint, item_no int, title string, company_name string, "
    "read_cnt bigint, apply_cnt bigint, expiration_date string, last_day date"
)


def _first_day(spark: SparkSession, slots: list[dt.datetime], tz: str) -> dt.date:
    return spark.createDataFrame([(min(slots),)], "run_ts timestamp").select(snapshot_date(F.col("run_ts"), tz)).first()[0]


def _newest_states(rows: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """The newest of each posting's rows (last_seen, response_id, item_no, values)."""
    order = ["last_seen", "response_id", "item_no"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*order, *CURRENT_COLUMNS), F.struct(*order)).alias("s"))
    return best.select("id", "s.*", snapshot_date(F.col("s.last_seen"), tz).alias("last_day"))


def _states(lake: DataFrame) -> DataFrame:
    return _with_id(lake).select("id", F.col("run_ts").alias("last_seen"), "response_id", "item_no", *CURRENT_COLUMNS)


def current_table(spark: SparkSession, root: str) -> KeyedTable:
    """A stored table with one row per posting ever seen: its values in its last slot."""
    return KeyedTable(spark, root, "id", "last_day", CURRENT_DDL)


def merge_current(table: KeyedTable, lake: DataFrame, slots: list[dt.datetime], tz: str = BUSINESS_TZ) -> None:
    """Upsert the postings of the given slots of the lake into the current state.

    What the table had from an earlier version of these slots is replaced. A
    posting that a rerun no longer delivers goes back to the newest other slot
    that has it, or leaves the table. Slots may come late, twice or out of
    order: the table depends only on the lake.
    """
    incoming = _newest_states(_states(lake.where(F.col("run_ts").isin(slots))), tz).drop("last_day")
    replaced = F.col("last_seen").isin(slots)
    before = table.read(since=_first_day(table.spark, slots, tz)).where(replaced)

    def rebuild(old: DataFrame) -> DataFrame:
        rows = old.where(~replaced).drop("last_day").unionByName(incoming)
        gone = old.where(replaced).join(incoming, ["id", "last_seen"], "left_anti").select("id")
        if not gone.isEmpty():
            others = lake.where(~F.col("run_ts").isin(slots) & (F.col("run_ts") < F.lit(max(slots))))
            rows = rows.unionByName(_states(others.join(gone, "id", "left_semi")))
        return _newest_states(rows, tz)

    table.merge(before.select("id").unionByName(incoming.select("id")), rebuild)


def current_postings(state: DataFrame, newest_slot: dt.datetime | None) -> DataFrame:
    """The current state with `is_open`: last seen in the newest slot of the lake."""
    return state.select(
        "id",
        "last_seen",
        F.coalesce(F.col("last_seen") == F.lit(newest_slot), F.lit(False)).alias("is_open"),
        *CURRENT_COLUMNS,
    )


HISTORY_COLUMNS = ["id", "version", "valid_from", "valid_to", "is_current", *TRACKED]
HISTORY_DDL = (
    "id string, version int, valid_from timestamp, valid_to timestamp, is_current boolean, "
    + "".join(f"{name} string, " for name in TRACKED)
    + "slots array<timestamp>, last_day date"
)


def observations(lake: DataFrame) -> DataFrame:
    """Tracked values per (id, slot), from the slot's last delivery of the posting."""
    per_slot = _with_id(lake).groupBy("id", "run_ts").agg(_latest_delivery(TRACKED).alias("v"))
    return per_slot.select("id", "run_ts", "v.*")


def posting_history(observed: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Versioned (SCD type 2) history from observations per (id, slot).

    A version starts at a posting's first slot and whenever its tracked values
    differ, NULL-safely, from the previous slot it appeared in. `slots` lists
    the slots that showed a version, so that the observations can be restored;
    `last_day` is the day of the posting's last slot.
    """
    by_time = Window.partitionBy("id").orderBy("run_ts")
    values = F.struct(*TRACKED)
    changed = ~F.lag(values).over(by_time).eqNullSafe(values)
    numbered = observed.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_time).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.min("run_ts").alias("valid_from"), F.min_by(values, "run_ts").alias("v"), F.array_sort(F.collect_list("run_ts")).alias("slots")
    )
    order = Window.partitionBy("id").orderBy("version")
    valid_to = F.lead("valid_from").over(order)
    last = F.max(F.array_max("slots")).over(Window.partitionBy("id"))
    return versions.select(
        "id", "version", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), "v.*", "slots",
        snapshot_date(last, tz).alias("last_day"),
    )


def history_table(spark: SparkSession, root: str) -> KeyedTable:
    """A stored table of posting versions."""
    return KeyedTable(spark, root, "id", "last_day", HISTORY_DDL)


def merge_history(table: KeyedTable, lake: DataFrame, slots: list[dt.datetime], tz: str = BUSINESS_TZ) -> None:
    """Merge the given slots of the lake into the stored history.

    Changed versions are closed and new ones inserted, wherever in time the
    slots belong. All that the history had from an earlier version of these
    slots is replaced, so a repeated slot changes nothing and a rerun may also
    change or drop postings.
    """
    incoming = observations(lake.where(F.col("run_ts").isin(slots)))
    said = F.arrays_overlap("slots", F.array(*map(F.lit, slots)))
    before = table.read(since=_first_day(table.spark, slots, tz)).where(said)

    def rebuild(old: DataFrame) -> DataFrame:
        others = old.select("id", F.explode("slots").alias("run_ts"), *TRACKED).where(~F.col("run_ts").isin(slots))
        return posting_history(others.unionByName(incoming), tz)

    table.merge(before.select("id").unionByName(incoming.select("id")), rebuild)


def slot_changes(lake: DataFrame, responses: DataFrame) -> DataFrame:
    """Postings added and dropped by each slot relative to the previous slot."""
    slots = counted_attempts(responses).select("run_ts").distinct()
    order = Window.orderBy("run_ts")
    seq = slots.select("run_ts", F.row_number().over(order).alias("idx"), F.lag("run_ts").over(order).alias("prev_run_ts"))
    present = _with_id(lake).select("run_ts", "id").distinct().join(F.broadcast(seq), "run_ts")
    per_id = Window.partitionBy("id").orderBy("idx")
    marked = present.select(
        "idx",
        F.lag("idx").over(per_id).alias("prev_idx"),
        F.lead("idx").over(per_id).alias("next_idx"),
    )
    counts = marked.groupBy("idx").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("idx") - 1)).alias("added"),
    )
    removed = (
        marked.where(F.col("next_idx").isNull() | (F.col("next_idx") != F.col("idx") + 1))
        .groupBy((F.col("idx") + 1).alias("idx"))
        .agg(F.count(F.lit(1)).alias("removed"))
    )
    return (
        seq.join(counts, "idx", "left")
        .join(removed, "idx", "left")
        .select(
            "run_ts",
            "prev_run_ts",
            F.coalesce("postings", F.lit(0)).alias("postings"),
            F.coalesce("added", F.lit(0)).alias("added"),
            F.when(F.col("prev_run_ts").isNull(), F.lit(0))
            .otherwise(F.coalesce("removed", F.lit(0)))
            .alias("removed"),
        )
    )
