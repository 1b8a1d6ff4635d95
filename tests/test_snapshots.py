"""Snapshots read back from raw documents, chosen by arrival, and repaired."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirescope.operators import collection
from hirescope.schemas import LAKE_COLUMNS, LAKE_FIELDS, RESPONSES_DDL
from hirescope.sources import raw_json


def document(folder, name, postings):
    """A made-up run as the API's pretty-printed document."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(json.dumps({"jobs": {"total": str(len(postings)), "job": postings}}, ensure_ascii=False, indent=2), encoding="utf-8")


def test_pretty_printed_runs_become_lake_rows(spark, tmp_path):
    posting = {
        "id": "7", "keyword": "", "read-cnt": " 12 ", "opening-timestamp": "0",
        "position": {"title": " 데이터　엔지니어 \n", "industry": {"code": "301"}, "job-mid-code": {"code": "2"}, "location": {"name": "서울 &gt; 강남구"}},
    }
    document(tmp_path / "2025/03/01", "jobs_10h.json", [posting, posting, {**posting, "position": {}}])
    document(tmp_path / "2025/03/02", "jobs_20h.json", [])
    runs = raw_json.read_run_documents(spark, f"{tmp_path}/*/*/*")
    rows = raw_json.lake_rows_from_envelopes(runs).collect()
    assert len(rows) == 2 and runs.count() == 2
    row = rows[0].asDict()
    assert (row["snapshot_date"], row["snapshot_hour"]) == (dt.date(2025, 3, 1), 10)
    given = {"id": "7", "keyword": "", "read_cnt": 12, "opening_date": "1970-01-01T09:00:00+09:00", "title": " 데이터　엔지니어 \n",
             "industry_code": "301", "job_mid_code": "2", "location_name": "서울 > 강남구"}
    assert {name: row[name] for name in LAKE_COLUMNS} == {name: given.get(name) for name, *_ in LAKE_FIELDS}


def test_run_document_without_an_hour_fails(spark, tmp_path):
    document(tmp_path / "2025/03/01", "jobs.json", [])
    with pytest.raises(Exception, match="no hour"):
        raw_json.read_run_documents(spark, f"{tmp_path}/*/*/*").select("snapshot_hour").collect()


def test_differing_rows_counts_repeats_in_both_directions(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("c", 3)], "x string, y int")
    right = spark.createDataFrame([("a", 1), (None, 2), ("c", 3), ("c", 3), ("d", None)], "x string, y int")
    assert {tuple(r) for r in raw_json.differing_rows(left, right).collect()} == {("a", 1, 1), ("c", 3, -1), ("d", None, -1)}
    assert raw_json.differing_rows(left, left).isEmpty()
    assert raw_json.same_rows(left, left.repartition(3)) and not raw_json.same_rows(left, right)
    # The same values in other columns, and the same rows in other numbers, are a difference.
    one, other = (spark.createDataFrame([row], "x string, y string") for row in (("a", None), (None, "a")))
    assert not raw_json.same_rows(one, other) and not raw_json.same_rows(one, one.unionByName(one))


HOURS = [dt.datetime(2025, 3, 1, 1 + 2 * n) for n in range(6)]


def responses(spark, rows):
    """(slot, shard, page, status) as a response log."""
    made = [(i, HOURS[s], shard, 1, page, HOURS[s], HOURS[s], status, "1", None) for i, (s, shard, page, status) in enumerate(rows)]
    return spark.createDataFrame(made, RESPONSES_DDL)


def test_two_damaged_runs_in_a_row_are_filled_from_before(spark, capsys):
    log = responses(spark, [(n, 1, None, 200) for n in range(6)] + [(2, 1, 1, 500), (3, 1, 1, 429), (5, 1, 1, 500), (0, 2, None, 500), (1, 2, None, 200)])
    seen = [(0, "a", "old"), (1, "a", "new"), (4, "a", "later"), (1, "b", "b"), (1, "b", "b again"), (3, "b", "b"), (4, "b", "b"), (0, "c", "c"), (2, None, "x")]
    rows = spark.createDataFrame(
        [(HOURS[s], 1, None, None, i, 0, id_, title) for i, (s, id_, title) in enumerate(seen)],
        "run_ts timestamp, shard int, snapshot_date date, snapshot_hour int, response_id bigint, item_no int, id string, title string",
    )
    completed = collection.complete_snapshots(rows, collection.damaged_runs(log))
    added = completed.where("recovered").collect()
    # Neither run fills the other; run 5 has no later one, and c was never seen again.
    assert {(HOURS.index(r.run_ts), r.id, r.title, HOURS.index(r.source_run_ts), r.snapshot_hour) for r in added} == {
        (2, "a", "new", 1, 14), (3, "a", "new", 1, 16), (2, "b", "b again", 1, 14),
    }
    assert len(added) == 3 and completed.where("NOT recovered").count() == 8
    # Only added rows are dealt by slot; delivered ones are not shuffled.
    completed.where("NOT recovered").explain()
    assert "Exchange" not in capsys.readouterr().out
    completed.where("recovered").explain()
    assert "Exchange hashpartitioning(snapshot_date" in capsys.readouterr().out


def test_dates_come_from_the_path(spark, tmp_path):
    spark.range(1).write.json(f"{tmp_path}/undated")
    with pytest.raises(Exception, match="no /YYYY/MM/DD/"):
        raw_json.read_dated_envelopes(spark, f"{tmp_path}/undated").select(F.max("snapshot_date")).collect()
