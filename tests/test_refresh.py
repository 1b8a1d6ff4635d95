"""The incremental refresh between batches, after a restart and after a replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators import lake
from hirescope.sources import tables
from tests.support import data_dir, spark_rows


@pytest.fixture(scope="module")
def collected(spark):
    """Two days of responses and items, stored so that each landing reads little."""
    responses, items = (read(spark, data_dir("sf0.001")) for read in (tables.read_responses, tables.read_feed_items))
    responses = responses.where(F.to_date("run_ts").isin(dt.date(2025, 3, 3), dt.date(2025, 3, 4))).cache()
    items = items.join(responses.select("response_id"), "response_id", "left_semi").select(*items.columns).cache()
    return responses, items


def test_chosen_lake_columns_are_the_only_ones_read(spark, collected):
    items = tables.read_feed_items(spark, data_dir("sf0.001"))
    few = lake.lake_rows(collected[0], items, columns=["id", "title", "read_cnt", "opening_date", "location_name"])
    assert spark_rows(few) == spark_rows(lake.lake_rows(collected[0], items).select(*few.columns))
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "title" in plan and not any(field in plan for field in ("keyword", "salary", "company"))
