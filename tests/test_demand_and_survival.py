"""Skill gaps and survival of postings against plain Python over the same rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirescope.functions.dates import iso_to_date, snapshot_date
from hirescope.operators import lake
from hirescope.plans import queries
from hirescope.sources import tables
from tests.support import data_dir


def _terms(text):
    return {t.strip().lower() for t in (text or "").split(",")} - {""}


def test_survival(spark):
    folder = data_dir("odd")
    rows = lake.lake_rows(tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)).where("id IS NOT NULL")
    seen = defaultdict(list)
    for r in rows.select("id", "run_ts", "response_id", "item_no", "close_type_name", iso_to_date(F.col("posting_date")), snapshot_date(F.col("run_ts"))).collect():
        seen[r[0]].append(tuple(r[1:]))
    last_day = max(r.snapshot_date for r in queries.select_daily_snapshots(spark, folder).collect())
    groups = defaultdict(list)
    for deliveries in seen.values():
        *_, kind, posted, last = max(deliveries, key=lambda d: d[:3])
        if posted:
            groups[kind].append(((min(d[5] for d in deliveries) - posted).days, (last - posted).days, last < last_day))
    want = {}
    for kind, spans in groups.items():
        share = 1.0
        for age in sorted({b for _, b, closed in spans if closed}):
            closed = sum(b == age and c for _, b, c in spans)
            at_risk = sum(a <= age <= b for a, b, _ in spans)
            share *= 1 - closed / at_risk
            want[kind, age] = (closed, at_risk, pytest.approx(share))
    got = {tuple(r[:2]): tuple(r[2:]) for r in queries.posting_survival_by_close_type(spark, folder).collect()}
    assert want and got == want
