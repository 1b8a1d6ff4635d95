"""Publishing and reading the lake, the mart and raw envelopes."""

import contextlib
import datetime as dt
import io
import json
import os

from pyspark.sql import functions as F

from hirescope.operators import collection, lake, mart
from hirescope.schemas import LAKE_COLUMNS
from hirescope.sources import raw_json, tables
from tests.support import data_dir, spark_rows


def _inputs(spark):
    folder = data_dir("odd")
    return tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)


def _published(df):
    return df.select("snapshot_date", "snapshot_hour", "response_id", "item_no", *LAKE_COLUMNS)


def test_raw_envelopes_round_trip(spark, scratch):
    responses, items = _inputs(spark)
    root = f"{scratch}/raw"
    raw_json.write_raw_snapshots(raw_json.raw_envelopes(responses, items), root)
    landed = raw_json.read_raw_json(spark, root)
    from_raw = raw_json.lake_rows_from_envelopes(landed)
    direct = lake.lake_rows(responses, items)
    assert spark_rows(from_raw.select(*direct.columns)) == spark_rows(direct)
    # One folder per slot, one line per status-200 response of the counted attempts.
    assert landed.count() == collection.counted_responses(responses).count()
    assert all(file.endswith(".json.gz") for file in landed.inputFiles())


def test_envelopes_shuffle_items_once(spark, capsys):
    raw_json.raw_envelopes(*_inputs(spark)).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if " Exchange " in line]
    assert exchanges and not any("item_no" in line for line in exchanges)


def test_empty_envelope_gives_zero_postings(spark, scratch):
    path = os.path.join(scratch, "empty.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write(json.dumps({"response_id": 1, "jobs": {"total": 0, "job": []}}) + "\n")
    envelopes = raw_json.read_raw_json(spark, path).withColumn("snapshot_date", F.lit(None).cast("date")).withColumn(
        "snapshot_hour", F.lit(None).cast("int")
    )
    rows = raw_json.lake_rows_from_envelopes(envelopes)
    assert rows.count() == 0
    assert set(LAKE_COLUMNS) <= set(rows.columns)


def test_dated_folders(spark, scratch):
    responses, items = _inputs(spark)
    envelopes = raw_json.raw_envelopes(responses, items)
    day = envelopes.agg(F.min("snapshot_date")).first()[0]
    envelopes.where(F.col("snapshot_date") == day).drop("snapshot_date", "snapshot_hour").write.json(
        f"{scratch}/raw/{day:%Y/%m/%d}"
    )
    back = raw_json.read_dated_envelopes(spark, f"{scratch}/raw/*/*/*")
    assert {r[0] for r in back.select("snapshot_date").distinct().collect()} == {day}
