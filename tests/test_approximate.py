"""Approximate reports stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from hirescope.functions.location import region_of
from hirescope.operators import latest_reports, mart, trends
from hirescope.sources import tables
from tests.support import data_dir


@pytest.fixture(scope="module")
def postings(spark):
    folder = data_dir("sf0.01")
    return mart.day_postings(tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)).cache()


def test_distinct_postings_by_region(postings):
    exact = {
        (r[0], r[1]): r[2]
        for r in postings.select("snapshot_date", "id", F.explode("locations").alias("l"))
        .groupBy("snapshot_date", region_of(F.col("l")))
        .agg(F.count_distinct("id"))
        .collect()
    }
    approx = {(r[0], r[1]): r[2] for r in trends.approx_distinct_postings_by_region(postings).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_read_cnt_quantiles(postings):
    latest = mart.latest_day(postings)
    per = latest.where("id IS NOT NULL").groupBy("id").agg(
        F.max("read_cnt").alias("r"), F.array_distinct(F.flatten(F.collect_list("job_names"))).alias("j")
    )
    groups = {}
    for row in per.where("r IS NOT NULL").select("r", F.explode("j").alias("job")).collect():
        groups.setdefault(row.job, []).append(row.r)
    got = {r.job_name: r for r in latest_reports.approx_read_cnt_quantiles_by_job(latest).collect()}
    assert set(got) == set(groups)
    for job, values in groups.items():
        values.sort()
        n = len(values)
        assert got[job].postings == n
        for q, value in ((0.5, got[job].p50), (0.9, got[job].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_top_keywords(postings):
    exact = {
        r[0]: r[1]
        for r in postings.where("id IS NOT NULL")
        .select("snapshot_date", "id", F.explode("keywords").alias("k"))
        .where("k <> ''")
        .groupBy("k")
        .agg(F.count_distinct("snapshot_date", "id"))
        .collect()
    }
    got = {r.keyword: r.est_count for r in trends.top_keywords(postings).collect()}
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for keyword, estimate in got.items():
        assert exact[keyword] >= 0.99 * twentieth
        assert abs(estimate - exact[keyword]) <= 0.01 * exact[keyword]
