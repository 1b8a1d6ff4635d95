"""Paging, failure handling and parsing of the search API Data Source."""

import pytest
from pyspark.errors import PySparkException

from hirescope.sources import search_api

TRANSPORT = "tests.fake_search_api:factory"


def collect(spark, total, fail="", on_error="fail", runs=None):
    return search_api.collect_pages(
        spark,
        runs or [{"shard": 0}],
        transport=TRANSPORT,
        fake_total=total,
        fake_fail=fail,
        pace_seconds=0,
        on_error=on_error,
    )


@pytest.mark.parametrize("total, pages", [(0, 0), (110, 1), (111, 2), (330, 3)])
def test_planned_pages(spark, total, pages):
    rows = collect(spark, total).collect()
    assert sorted(r.page for r in rows if r.page is not None) == list(range(pages))
    ids = [r.id for r in search_api.page_items(collect(spark, total)).where("page IS NOT NULL").collect()]
    assert len(ids) == len(set(ids)) == total


def test_first_request_failure_is_fatal(spark):
    with pytest.raises(PySparkException):
        collect(spark, 200, fail="first").collect()


def test_later_page_failure(spark):
    with pytest.raises(PySparkException):
        collect(spark, 300, fail="1").collect()
    rows = collect(spark, 300, fail="1", on_error="skip").collect()
    assert {(r.page, r.status) for r in rows} == {(None, 200), (0, 200), (1, 503), (2, 200)}


def test_runs_are_partitions(spark):
    df = collect(spark, 120, runs=[{"shard": s} for s in range(3)])
    assert df.rdd.getNumPartitions() == 3
    assert df.where("page IS NOT NULL").count() == 6
