"""From raw documents to token sequences for training.

Each stage takes (spark, docs, folder) and works on everything its predecessor
kept. Stages read what else they need (labels, benchmark items) from the
folder. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    decontamination,
    jaccard_join,
    repeated_text,
    sampled_encoding,
    toxicity,
    training,
)
from hirescope.llm.queries import vocabulary_path
from hirescope.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents scored as toxic by a model learned from the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~training.in_fold(4, 2))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    toxic = scores.where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 80% or more."""
    return jaccard_join.drop_similar(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once."""
    return repeated_text.remove_repeated(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled token sequences for every document."""
    return sampled_encoding.encode(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
