"""Stored tables that merges change key by key.

Parquet folders can only be replaced whole. A keyed table is therefore kept in
parts, one per day, and a merge rewrites the parts that its keys' rows leave or
enter. It writes them to a folder of its own and then notes them in a log;
readers take each part from the newest folder noted for it. So a merge that
fails halfway changes nothing, and readers never see half of one. Merges of one
table must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from hirescope.session import scratch_path

_LOG_DDL = "merge bigint, part date, filled boolean"


@dataclass(frozen=True)
class KeyedTable:
    """Rows with the column `key`, kept in parts by the date column `part`.

    `ddl` declares all columns. All rows of one key are replaced together.
    """

    spark: SparkSession
    root: str
    key: str
    part: str
    ddl: str

    def __post_init__(self) -> None:
        self.spark.createDataFrame([], _LOG_DDL).write.mode("ignore").parquet(f"{self.root}/log")

    def _newest(self) -> dict[dt.date, Row]:
        """The newest merge (merge, filled) of each part: one entry per day."""
        log = self.spark.read.schema(_LOG_DDL).parquet(f"{self.root}/log")
        return dict(log.groupBy("part").agg(F.max(F.struct("merge", "filled"))).collect())

    def _rows(self, newest: dict[dt.date, Row]) -> DataFrame:
        folders = [f"{self.root}/merge={n.merge}/_part={part}" for part, n in newest.items() if n.filled]
        if not folders:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*folders)

    def read(self, since: dt.date | None = None) -> DataFrame:
        """The current rows, if wanted only of parts from a day on."""
        return self._rows({part: n for part, n in self._newest().items() if since is None or part >= since})

    def merge(self, keys: DataFrame, rebuild: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows of the given keys by what `rebuild` makes of their current rows."""
        newest = self._newest()
        keys = self._stored(keys.select(self.key).distinct())
        old = self._rows(newest).join(keys, self.key, "left_semi")
        new = self._stored(rebuild(old))
        # One value per day.
        touched = {r[0] for r in old.select(self.part).unionByName(new.select(self.part)).distinct().collect()}
        if touched:
            kept = self._rows({part: n for part, n in newest.items() if part in touched}).join(keys, self.key, "left_anti")
            merge = max((n.merge for n in newest.values()), default=0) + 1
            self._replace(kept.unionByName(new), touched, merge)

    def _stored(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, "merge")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _replace(self, rows: DataFrame, parts: set[dt.date], merge: int) -> None:
        written = Observation()
        rows = rows.observe(written, F.collect_set(self.part).alias("parts")).withColumn("_part", F.col(self.part))
        # Up to sixteen tasks write a day. The folder exists only if an earlier merge failed.
        spread = rows.repartition("_part", F.pmod(F.xxhash64(self.key), F.lit(16)))
        spread.write.mode("overwrite").partitionBy("_part").parquet(f"{self.root}/merge={merge}")
        filled = set(written.get.get("parts") or [])
        noted = self.spark.createDataFrame([(merge, p, p in filled) for p in sorted(parts)], _LOG_DDL)
        noted.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
