"""Readers for the collected tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas


def read_table(spark: SparkSession, root: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses", schemas.RESPONSES_DDL)


def read_feed_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_items", schemas.FEED_ITEMS_DDL)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles", schemas.PROFILES_DDL)


def read_benefit_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "benefit_terms", schemas.BENEFIT_TERMS_DDL)


def read_text_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_vectors", schemas.TEXT_VECTORS_DDL)


def read_resumes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resumes", schemas.RESUMES_DDL)


def read_skill_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "skill_history", schemas.SKILL_HISTORY_DDL)
