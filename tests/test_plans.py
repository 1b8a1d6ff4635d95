"""The physical plans keep work in the JVM, push filters down and limit early."""

import contextlib
import io

from hirescope.operators import dashboard, lake, mart
from hirescope.sources import tables
from tests.support import data_dir


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def _inputs(spark):
    folder = data_dir("sf0.001")
    return tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)


def test_lake_filter_reaches_the_scan(spark):
    plan = _plan(lake.build_lake(*_inputs(spark)))
    assert "StringStartsWith(position.industry.code,3)" in plan
    assert "StringContains(position.job_mid_code.code,2)" in plan


def test_lake_and_mart_have_no_python(spark):
    for df in (lake.build_lake(*_inputs(spark)), mart.build_mart(*_inputs(spark))):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_limits_before_the_shuffle(spark):
    df = dashboard.top_viewed(mart.day_postings(*_inputs(spark)))
    assert "WindowGroupLimit" in _plan(df)
