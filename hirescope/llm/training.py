"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the held-out fold, by crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to `rows` rows (doc_id, label), half of them for each of the labels 0 and 1.

    Rows are taken in the order of a hash of their id, so a sample is
    repeatable and spread over the whole table. A side with fewer rows is
    taken whole. The result has at most `rows` rows and may be broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL")
    order = F.xxhash64("doc_id", F.lit("sample"))
    parts = [known.where(F.col("label") == value).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(rows // 2)
             for value in (0, 1)]
    return parts[0].unionByName(parts[1])


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, int]]:
    """The sampled documents' texts and labels on the driver, in a fixed order."""
    chosen = F.broadcast(labelled_sample(labels, label, rows))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    return [(r.text or "", r.label) for r in sorted(found.collect(), key=lambda r: r.doc_id)]
