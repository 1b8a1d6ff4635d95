"""Stored current state and history, merged slot by slot."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirescope.operators import history
from tests.support import spark_rows


def posting(number, slot, title="Data engineer", response=1, read_cnt=1):
    day, hour = divmod(slot, 3)
    run_ts = dt.datetime(2025, 3, 1 + day, 1 + 2 * hour)
    values = {"title": title, "company_name": "c", "read_cnt": read_cnt, "apply_cnt": 0}
    return (number and str(number), run_ts, response, 0, *(values.get(name) for name in VALUES))


VALUES = [*dict.fromkeys([*history.TRACKED, *history.CURRENT_COLUMNS])]
LAKE_DDL = "id string, run_ts timestamp, response_id bigint, item_no int, " + ", ".join(
    f"{name} {'bigint' if name.endswith('cnt') else 'string'}" for name in VALUES
)


@pytest.fixture()
def slots():
    """Made-up postings by slot: 1 is edited twice, 2 has gaps, 3 ends early, 4 comes late, 5 has no id."""
    seen = {n: [] for n in range(8)}
    for n in seen:
        seen[n].append(posting(1, n, "Engineer" if 3 <= n < 6 else None, read_cnt=n))
        seen[n].append(posting(None, n))
    for n in (0, 1, 4, 7):
        seen[n] += [posting(2, n, "Analyst", response=1), posting(2, n, f"Analyst {n // 4}", response=2)]
    for n in (0, 1):
        seen[n].append(posting(3, n))
    seen[7].append(posting(4, 7))
    return seen


def merged(spark, root, seen, order):
    """Both stored tables after merging the slots of `seen` in this order, several at once where a tuple says so."""
    lake = spark.createDataFrame([row for rows in seen.values() for row in rows], LAKE_DDL)
    current, versions = history.current_table(spark, f"{root}/current"), history.history_table(spark, f"{root}/history")
    for batch in order:
        times = [seen[n][0][1] for n in batch]
        history.merge_current(current, lake, times)
        history.merge_history(versions, lake, times)
    return spark_rows(current.read()), spark_rows(versions.read())


def test_late_and_repeated_slots_give_the_same_tables(spark, scratch, slots):
    expected = merged(spark, f"{scratch}/once", slots, [tuple(slots)])
    assert Counter(row[0] for row in expected[1]) == {"1": 3, "2": 2, "3": 1, "4": 1}
    assert merged(spark, f"{scratch}/late", slots, [(0, 1, 2, 7), (5, 6), (3,), (4,), (4,), (0,)]) == expected


def test_rerun_replaces_all_that_a_slot_said(spark, scratch, slots):
    merged(spark, f"{scratch}/rerun", slots, [tuple(slots)])
    # The rerun of the last slot edits posting 1 and drops postings 2 and 4; that of slot 3 takes back an edit.
    slots[7] = [posting(1, 7, "Lead", response=9)]
    slots[3] = [posting(1, 3, None)]
    expected = merged(spark, f"{scratch}/afresh", slots, [tuple(slots)])
    assert merged(spark, f"{scratch}/rerun", slots, [(7,), (3,)]) == expected
    assert {row[0] for row in expected[0]} == {"1", "2", "3"}


def test_merge_leaves_other_parts_alone(spark, scratch, slots):
    merged(spark, scratch, slots, [(0, 1, 2, 3, 4, 5, 6)])
    before = history.history_table(spark, f"{scratch}/history").read().inputFiles()
    merged(spark, scratch, slots, [(7,)])
    table = history.history_table(spark, f"{scratch}/history")
    # Posting 3 was last seen on the first day, which no later posting leaves or enters.
    kept = table.read().where("id = '3'").select(F.input_file_name()).first()[0]
    assert kept in before and "merge=1" in kept


def test_failed_merge_changes_nothing(spark, scratch, slots):
    table = history.history_table(spark, f"{scratch}/history")
    before = merged(spark, scratch, slots, [(0, 1)])[1]
    with pytest.raises(Exception, match="broken"):
        table.merge(table.read(), lambda old: old.withColumn("title", F.raise_error(F.lit("broken")).cast("string")))
    assert spark_rows(table.read()) == before
