"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirescope.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below `spark.checkpoint.dir` and read it back.

    This cuts the lineage, so a lost executor costs no earlier step, and a
    table that is used several times is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
