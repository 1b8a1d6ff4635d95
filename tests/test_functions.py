"""Column functions on hand-written edge cases."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hirescope.functions import (
    date_from_path,
    epoch_to_iso,
    iso_to_date,
    normalize_location,
    parse_int,
    snapshot_date,
    snapshot_hour,
    split_list,
)
from hirescope.operators.lake import it_condition


def values(spark, rows, expr, ddl="v string"):
    df = spark.createDataFrame([(r,) for r in rows], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


LOCATIONS = [
    (None, None),
    ("", None),
    ("서울 &gt; 강남구", "서울시 강남구"),
    ("경기 > 성남시 > 분당구", "경기도 성남시 분당구"),
    ("경기 > 성남시 분당구", "경기도 성남시 분당구"),
    ("서울", "서울시"),
    ("> 서울", "서울시"),
    ("서울 >", "서울시"),
    ("서울 >> 중구", "서울시 중구"),
    ("　서울 >\t중구", "서울시 중구"),
    ("전국", "전국"),
    ("서울전체", "서울전체"),
    ("서울 &amp;gt; 중구", "서울 &amp;gt; 중구"),
    (" ", " "),
    ("해외 > 서울", "해외 서울"),
    (" &gt; ", " > "),
    ("부산 > 해운대구", "부산 해운대구"),
    ("세종", "세종시"),
    ("\x1c경남\x1f > 창원시", "경상남도 창원시"),
]


def test_normalize_location(spark):
    got = values(spark, [i for i, _ in LOCATIONS], normalize_location)
    assert got == [o for _, o in LOCATIONS]


def test_normalized_form_is_stable(spark):
    once = [v for v in values(spark, [i for i, _ in LOCATIONS], normalize_location) if v and ">" not in v]
    assert values(spark, once, normalize_location) == once


@pytest.mark.parametrize(
    "text, parts",
    [
        (None, None),
        ("", [""]),
        (" a , b ", [" a", "b "]),
        ("a,,b,", ["a", "", "b", ""]),
        ("a,a", ["a", "a"]),
        ("a\t,　b", ["a", "　b"]),
    ],
)
def test_split_list(spark, text, parts):
    assert values(spark, [text], split_list) == [parts]


@pytest.mark.parametrize(
    "category, industry, substring, token",
    [
        ("2", "301", True, True),
        ("16,2", "301", True, True),
        ("12", "308", True, False),
        ("5", "301", False, False),
        (None, "301", False, False),
        ("2", "1001,301", False, False),
        ("2", None, False, False),
    ],
)
def test_it_filter(spark, category, industry, substring, token):
    df = spark.createDataFrame([(category, industry)], "c string, i string")
    row = df.select(
        F.coalesce(it_condition(F.col("c"), F.col("i")), F.lit(False)),
        F.coalesce(it_condition(F.col("c"), F.col("i"), match="token"), F.lit(False)),
    ).first()
    assert (row[0], row[1]) == (substring, token)


@pytest.mark.parametrize(
    "text, seoul, utc",
    [
        ("2025-03-11T08:30:00+0900", dt.date(2025, 3, 11), dt.date(2025, 3, 10)),
        ("2025-03-11T08:30:00+09:00", dt.date(2025, 3, 11), dt.date(2025, 3, 10)),
        ("2025-03-10T23:30:00Z", dt.date(2025, 3, 11), dt.date(2025, 3, 10)),
        ("2025-03-10T15:30:00Z", dt.date(2025, 3, 11), dt.date(2025, 3, 10)),
        ("2025-02-30T08:30:00+0900", None, None),
        ("0000-00-00T00:00:00+0900", None, None),
        ("2025-03-11 08:30:00", None, None),
        ("2025-03-11T08:30:00+0000", None, None),
        ("junk", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_iso_to_date(spark, text, seoul, utc):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(iso_to_date(F.col("v")), iso_to_date(F.col("v"), "UTC")).first()
    assert (row[0], row[1]) == (seoul, utc)


def test_dates_do_not_depend_on_session_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("1741649400", "2025-03-10T15:30:00Z")], "e string, s string")
            results.append(
                df.select(
                    epoch_to_iso(F.col("e")),
                    iso_to_date(F.col("s")),
                    snapshot_date(F.to_timestamp(F.lit("2025-03-11T16:00:00Z"))),
                    snapshot_hour(F.to_timestamp(F.lit("2025-03-11T16:00:00Z"))),
                ).first()
            )
        assert len(set(results)) == 1
        assert results[0][0] == "2025-03-11T08:30:00+09:00"
        assert results[0][2:] == (dt.date(2025, 3, 12), 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


@pytest.mark.parametrize(
    "text, value",
    [("12", 12), (" 12 ", 12), ("+5", 5), ("-3", -3), ("1.0", None), ("", None), (None, None),
     ("99999999999999999999", None), ("　12", None)],
)
def test_parse_int(spark, text, value):
    assert values(spark, [text], parse_int) == [value]


def test_epoch_to_iso_rejects_junk(spark):
    assert values(spark, ["abc", "", None, "1e9"], epoch_to_iso) == [None] * 4


def test_date_from_path(spark):
    got = values(spark, ["s3://bucket/raw/2025/03/11/part-0.json"], date_from_path)
    assert got == [dt.date(2025, 3, 11)]
    with pytest.raises(PySparkException):
        values(spark, ["/lake/part-0.json"], date_from_path)
