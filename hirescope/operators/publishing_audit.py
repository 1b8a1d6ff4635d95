"""What each scheduled mart run could publish, and what landed too late for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import BUSINESS_TZ, snapshot_date
from hirescope.operators.collection import ATTEMPT_KEY
from hirescope.operators.mart import mart_items

# A slot's mart run starts so long after the slot.
RUN_DELAY = "INTERVAL 10 MINUTES"


def audit_published_marts(responses: DataFrame, items: DataFrame, delay: str = RUN_DELAY, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per slot, the postings its mart run could publish against those of the complete responses.

    A run builds its day from the day's newest slot so far. The published
    version knows only what had landed when the run started; the complete one
    knows everything. `missing` postings are only in the complete version,
    `extra` ones only in the published one.

    Attempts are judged by their first responses, a few rows for each slot, so
    only the chosen slots' responses meet the items.
    """
    day = snapshot_date(F.col("run_ts"), tz).alias("day")
    runs = responses.select("run_ts").distinct().select(F.col("run_ts").alias("run"), day)
    landed = F.col("received_at") <= F.col("run") + F.expr(delay)
    first = responses.where("page IS NULL AND status = 200").select(*ATTEMPT_KEY, "received_at", day)
    attempts = (
        runs.join(first, "day").where("run_ts <= run").groupBy("run", "run_ts", "shard")
        .agg(F.max(F.when(landed, F.col("attempt"))).alias("published"), F.max("attempt").alias("complete"))
    )
    slots = attempts.groupBy("run").agg(
        F.max(F.when(F.col("published").isNotNull(), F.col("run_ts"))).alias("published_slot"), F.max("run_ts").alias("complete_slot")
    )
    delivered = responses.where("status = 200").select("response_id", *ATTEMPT_KEY, "received_at")
    published = (F.col("run_ts") == F.col("published_slot")) & (F.col("attempt") == F.col("published")) & landed
    complete = (F.col("run_ts") == F.col("complete_slot")) & (F.col("attempt") == F.col("complete"))
    used = (
        attempts.join(slots, "run").where("run_ts IN (published_slot, complete_slot)").join(delivered, ["run_ts", "shard"])
        .select("run", "response_id", F.coalesce(published, F.lit(False)).alias("published"), F.coalesce(complete, F.lit(False)).alias("complete"))
        .where("published OR complete")
    )
    postings = mart_items(items).where("id IS NOT NULL").select("response_id", "id")
    ids = used.join(postings, "response_id").groupBy("run", "id").agg(F.bool_or("published").alias("published"), F.bool_or("complete").alias("complete"))
    counts = ids.groupBy("run").agg(
        F.count_if("published").alias("published"),
        F.count_if("complete").alias("complete"),
        F.count_if(F.col("complete") & ~F.col("published")).alias("missing"),
        F.count_if(F.col("published") & ~F.col("complete")).alias("extra"),
    )
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("published", "complete", "missing", "extra")]
    return runs.join(slots, "run", "left").join(counts, "run", "left").select(
        F.col("run").alias("run_ts"), "published_slot", "complete_slot", *numbers
    )
