"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder that holds `documents`,
`labels`, `pages`, `embeddings` and `benchmark`, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    decontamination,
    embedding_join,
    jaccard_join,
    language,
    quality,
    repeated_text,
    resampling,
    sampled_encoding,
    token_count,
    training,
    url_filter,
    warc,
)
from hirescope.session import scratch_path


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Exceptions that come before what hosts are known for.
PAGE_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = training.in_fold(3, 1)
    scores = quality.score(docs, quality.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = _table(spark, folder, "documents")
    held_out = training.in_fold(3, 1)
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read all records back."""
    archives = scratch_path(spark, "archives")
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives, with_payload=False).drop("payload")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which at least 85% of the four-word shingles agree."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), width=4, percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return embedding_join.near_duplicates(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_count.count_tokens(_table(spark, folder, "documents"), vocabulary_path())


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled encodings of every document, with the size and digest of the text they decode to."""
    decoded = sampled_encoding.encode(_table(spark, folder, "documents"), vocabulary_path(), with_text=True)
    return decoded.withColumn("decoded_bytes", F.octet_length("text")).withColumn("decoded_sha1", F.sha1("text")).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur twice are removed."""
    return repeated_text.repeated_bytes(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn for being like the benchmark's texts."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what the rules say of its host's other pages."""
    return url_filter.judge_pages(_table(spark, folder, "pages"), PAGE_RULES)
