"""Properties of the mart fan-out over generated postings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirescope.operators import dashboard, mart
from tests.support import spark_rows

LAKE_DDL = (
    "snapshot_date date, run_ts timestamp, response_id bigint, item_no int, url string, id string, "
    "posting_date string, opening_date string, expiration_date string, read_cnt bigint, "
    "apply_cnt bigint, company_name string, company_url string, title string, industry_name string, "
    "job_type_name string, job_mid_name string, experience_level_name string, "
    "required_education_level_name string, salary_name string, close_type_name string, "
    "keyword string, job_name string, location_name string"
)

element = st.sampled_from(["a", "b", "Python", " 서울 > 중구", "", "경기>성남시", "x y"])
comma_list = st.one_of(
    st.none(),
    st.lists(element, min_size=1, max_size=4).map(
        lambda parts: "".join(p + sep for p, sep in zip(parts, [" , ", ",", "\t,", ", "] * 2))[:-1]
    ),
)


def _pieces(text):
    return len(re.split(r"\s*,\s*", text, flags=re.ASCII))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(comma_list, comma_list, comma_list, st.sampled_from(["1", "2", None])), min_size=1, max_size=6))
def test_fan_out_and_duplicates(spark, rows):
    day = dt.date(2025, 3, 1)
    ts = dt.datetime(2025, 3, 1, 11, 0)
    data = [
        (day, ts, 1, i, None, pid, "2025-03-01T10:00:00+0900", None, None, i, 0, "c", None, "t", "IT",
         None, None, "e", "u", None, None, kw, job, loc)
        for i, (kw, job, loc, pid) in enumerate(rows)
    ]
    lake_rows = spark.createDataFrame(data, LAKE_DDL)
    postings = mart.to_day_postings(lake_rows)
    want = sum(
        _pieces(kw) * _pieces(job) * _pieces(loc)
        for kw, job, loc, _ in rows
        if kw is not None and job is not None and loc is not None
    )
    assert mart.explode_mart(postings).count() == want
    doubled = mart.to_day_postings(lake_rows.unionByName(lake_rows))
    for report in (dashboard.postings_by_job, dashboard.postings_by_keyword, dashboard.postings_by_region):
        assert spark_rows(report(doubled)) == spark_rows(report(postings))
