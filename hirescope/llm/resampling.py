"""Importance resampling: draw the documents that look most like a target set.

A document's words and word pairs fall into hashed buckets. A bucket gains what
it is worth by being commoner in the target texts than in the corpus, and a
document weighs the mean gain of its features. Gumbel noise, seeded by the
document's id, turns taking the highest scores into a draw without replacement.

The highest scores are ranked by parallel sorting with regular sampling: every
partition sorts its own scores into a run, the runs' regular samples split the
score range into segments, and the segments that reach into the draw are
exchanged and merged. Counts of the segments before give exact ranks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import stored

BUCKETS = 10_000
# Segments of the sort, at most: their splitters come from at most this many
# squared samples of 16 bytes, and a row for each segment reaches the driver.
MAX_SEGMENTS = 1024

_GAP = rb"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD, _END = re.compile(b"[^" + _GAP + b"]+"), re.compile(b"[" + _GAP + b"]")
# Long texts are cut behind a word after about this many bytes.
_PIECE_BYTES = 1 << 20


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words of a text, piece by piece."""
    text, start, before = text.lower(), 0, []
    while start < len(text):
        end = cut.start() if (cut := _END.search(text, start + _PIECE_BYTES)) else len(text)
        words = _WORD.findall(text, start, end)
        start = end
        if words:
            hashes = list(map(crc32, words))
            # The hash of "word " is where the hash of each pair goes on.
            opened = before + list(map(crc32, repeat(b" "), hashes))
            pairs = map(crc32, words if before else words[1:], opened)
            before = opened[-1:]
            yield np.fromiter(chain(hashes, pairs), np.int64) % BUCKETS


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch.column(0)):
            for buckets in feature_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column `text` fall into each bucket."""
    counts = np.zeros(BUCKETS)
    partial = texts.select("text").mapInArrow(_count, "bucket long, n long")
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents."""
    have, want = bucket_counts(docs), bucket_counts(target)
    ratio = (want + 1) * (have.sum() + BUCKETS) / ((have + 1) * (want.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score) of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)
            for i, text in enumerate(_texts(batch.column("text"))):
                for buckets in feature_buckets(text):
                    sums[:, i] += len(buckets), gains[buckets].sum()
            n, total = sums
            columns = [batch.column("doc_id"), pa.array(n), pa.array((n + 1) // 2), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "n_words", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, n_words long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    return weighed.withColumn("score", F.col("weight") + noise)


def _regular_samples(stride: int):
    """Every stride-th row of a sorted run."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            first = -(seen + 1) % stride
            seen += batch.num_rows
            yield batch.take(pa.array(np.arange(first, batch.num_rows, stride)))

    return sample


def _keys(score_column, id_column) -> np.ndarray:
    """Scores and ids as one sortable array: higher scores first, then smaller ids."""
    keys = np.empty(len(id_column), [("below", np.int64), ("id", np.int64)])
    keys["below"], keys["id"] = -score_column.to_numpy(), id_column.to_numpy()
    return keys


def highest(scores: DataFrame, n: int, total: int) -> DataFrame:
    """Add `rank` (1, 2, ...) to the n highest of `total` scores, null to the others.

    Ties go to the smaller doc_id. `scores` is a stored table; neither score
    nor doc_id may be null.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = min(MAX_SEGMENTS, 4 * partitions)
    runs = scores.select("score", "doc_id").sortWithinPartitions(*order)
    stride = max(1, -(-total // segments**2))
    samples = runs.mapInArrow(_regular_samples(stride), "score long, doc_id long").toArrow().combine_chunks()
    keys = np.sort(_keys(samples["score"], samples["doc_id"]))
    splitters = keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(splitters, _keys(batch.column("score"), batch.column("doc_id")), "left")
            yield batch.append_column("segment", pa.array(found, pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scores.schema)
    divided = scores.mapInArrow(divide, f"{fields}, segment long")
    sizes = np.zeros(segments, np.int64)
    for row in divided.groupBy("segment").count().collect():
        sizes[row.segment] = row["count"]
    before = np.cumsum(sizes) - sizes
    last = int(np.searchsorted(before, n))  # segments from here on start behind the draw
    offset = F.get(F.lit(before.tolist()), F.col("segment").cast("int"))
    rank = offset + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    drawn = divided.where(F.col("segment") < last).withColumn("rank", rank)
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    others = divided.where(F.col("segment") >= last).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw `percent` of the documents with `min_words` or more, preferring those like `target`.

    Both tables have a column `text`, `docs` also has `doc_id`; other columns
    are ignored. Returns (doc_id, n_features, n_words, weight, score, rank) for
    every document, with a null rank where it wasn't drawn. A null or empty
    text has no features and weighs 0. A repeated row takes part as often as it
    occurs. A row without doc_id counts for the buckets, but has no score and
    is never drawn. Without documents the result is empty; without target texts
    the weights only prefer rare buckets.
    """
    scores = stored(score(docs, bucket_gains(docs, target), seed), "importance")
    eligible = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    pool = scores.where(eligible)
    total = pool.count()
    ranked = highest(pool, total * percent // 100, total)
    return ranked.unionByName(scores.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
