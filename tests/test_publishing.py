"""Publishing keeps postings without lists on request and spreads slots by their volume."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from hirescope.operators import collection, lake
from hirescope.plans import queries
from hirescope.sources import tables
from tests.support import data_dir


def test_slot_is_spread_by_its_responses(spark):
    folder = data_dir("sf0.001")
    responses, items = tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)
    whole = lake.lake_rows(responses, items)
    spread = lake.lake_rows(responses, items, responses_per_file=1)
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, spread.collect()))


def test_landing_latency_ignores_other_attempts(spark):
    at = lambda minute: dt.datetime(2025, 3, 1, 1, minute)
    rows = [
        # (run_ts, shard, attempt, page, status, received_at); made up for this test.
        (at(0), 1, 1, None, 200, at(1)),
        (at(0), 1, 1, 2, 500, at(3)),
        (at(0), 2, 1, None, 200, at(2)),
        (at(0), 2, 2, None, 503, at(9)),
        (at(30), 1, 1, None, 429, at(31)),
    ]
    ddl = "run_ts timestamp, shard int, attempt int, page int, status int, received_at timestamp"
    responses = spark.createDataFrame(rows, ddl).withColumn("total", F.lit("1"))
    assert [(r.run_ts, r.latency_seconds) for r in collection.slot_landing_latency(responses).collect()] == [(at(0), 180)]
