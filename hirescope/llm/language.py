"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams (of length 1 to 4,
hashed) present in both: the blended-spectrum presence kernel. A sample of
texts serves as Nystroem landmarks, which turn the kernel into a few hundred
features, and one ridge regression for each language separates it from the
rest. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm import text_arrays as ta

LENGTHS = (1, 2, 3, 4)
PLACES = 1 << 13
_ROWS = 512


@dataclass
class KernelModel:
    languages: list[str]
    landmarks: np.ndarray  # normalised presence vectors, landmarks x PLACES
    weights: np.ndarray  # landmarks x languages
    offset: np.ndarray


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit presence vectors of whole texts, at most _ROWS rows at a time."""
    for run in ta.runs(column):
        data = ta.LOWER[run.data].astype(np.uint32)
        text = np.repeat(np.arange(len(run.starts)), run.ends - run.starts + 1)
        seen = np.zeros((len(run.starts), PLACES), bool)
        code = np.zeros(len(data), np.uint32)
        for n in LENGTHS:
            # Grams of n bytes that end before the line feed after their text.
            code = code[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
            inside = text[: len(code)] == text[n - 1 :]
            inside &= data[n - 1 :] != 10
            place = (code * np.uint32(2654435769)) >> np.uint32(32 - 13)
            seen[text[: len(code)][inside], place[inside]] = True
        for i in range(0, len(seen), _ROWS):
            part = seen[i : i + _ROWS].astype(np.float32)
            yield part / np.sqrt(np.maximum(part.sum(1, keepdims=True), 1))


def fit(docs: DataFrame, sample_rows: int = 2000, landmarks: int = 192, ridge: float = 1e-2) -> KernelModel:
    """Learn from at most `sample_rows` documents with a text and a non-null lang.

    The sample is spread evenly over the languages as far as rows allow, and is
    repeatable. Only the `sample_rows // 8` most common languages are learned, so
    that each has eight texts or more; raise `sample_rows` for more languages.
    Without any such document the model knows no language.
    """
    known = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    languages = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_rows // 8).collect()]
    # Choose by hashes first, so that only the sample's texts reach the driver; repeated rows count once.
    keyed = known.where(F.col("lang").isin(languages)).withColumn("order", F.xxhash64("doc_id", F.lit("language"))).withColumn("digest", F.xxhash64("text"))
    keys = ["lang", "order", "digest"]
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "digest"))
    chosen = keyed.select(*keys).withColumn("place", place).where(F.col("place") <= sample_rows // max(len(languages), 1))
    found = keyed.join(F.broadcast(chosen.drop("place").distinct()), keys).dropDuplicates(keys).collect()
    rows = sorted((languages.index(r.lang), r.order, r.digest, r.text) for r in found)
    rows = [(text, i) for i, _, _, text in rows]
    if not rows:
        return KernelModel([], np.zeros((0, PLACES), np.float32), np.zeros((0, 0), np.float32), np.zeros(0))
    x = np.concatenate(list(presence(pa.array([t for t, _ in rows], pa.string()))))
    y = np.where(np.array([i for _, i in rows])[:, None] == np.arange(len(languages)), 1.0, 0.0)
    marks = x[np.random.default_rng(3).permutation(len(x))[:landmarks]]
    kernel = (x @ marks.T).astype(np.float64)
    # Ridge regression on K_nm K_mm^-1/2, written back in terms of K_nm.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = kernel @ root
    centre, mean = features.mean(0), y.mean(0)
    inner = (features - centre).T @ (features - centre) + ridge * len(x) / 100 * np.eye(features.shape[1])
    beta = np.linalg.solve(inner, (features - centre).T @ (y - mean))
    return KernelModel(languages, marks, (root @ beta).astype(np.float32), mean - centre @ beta)


def identify(docs: DataFrame, model: KernelModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    Only the text decides, and all of it. A null text, a text without any
    letter, or a model without languages gives `und` with score 0. Repeated
    rows give repeated results; an empty table gives an empty one.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        names = np.array([*m.languages, "und"], object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for x in presence(batch.column("text")) if m.languages else ():
                found = (x @ m.landmarks.T) @ m.weights + m.offset
                best.append(found.argmax(1))
                score.append(np.clip(found.max(1), 0, 1))
            if m.languages:
                top, value = np.concatenate(best), np.concatenate(score)
            else:
                top, value = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            known = np.array(batch.column("has_letter").to_pylist(), bool)
            top, value = np.where(known, top, len(names) - 1), np.where(known, value, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[top], pa.string()), pa.array(value.astype(np.float64))],
                ["doc_id", "lang_pred", "score"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"), has_letter.alias("has_letter"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double")
