"""Quality classification by compression.

Two Zstandard dictionaries are built, one from good and one from bad labelled
text. A text that compresses better with the good dictionary resembles good
text: the difference of its two compressed sizes, divided by their sum, is
turned into a score by a logistic curve fitted on labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import training

# Texts are compressed in pieces, so that the dictionary and not the text's
# own beginning decides how well each piece compresses.
PIECE_BYTES = 2048


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts' own end where there is too little to train on."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(texts)[-size:] or b" " * 8


def _differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / sum of both; 0 for empty texts."""
    sides = [
        zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False, write_content_size=False,
            write_dict_id=False,
        ).compress
        for d in (good, bad)
    ]
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        if pieces := _pieces(text):
            with_good, with_bad = (sum(len(compress(p)) for p in pieces) for compress in sides)
            out[i] = (with_bad - with_good) / (with_bad + with_good)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1) as a logistic function of x, both labels weighing the same."""
    if len(set(y.tolist())) < 2:
        return 0.0, 3.0 if len(y) and y[0] == 1 else -3.0 if len(y) else 0.0
    scale = max(float(np.abs(x).max()), 1e-9)
    design = np.c_[x / scale, np.ones(len(x))]
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    beta = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (weight * (y - p)) - 1e-4 * beta)
        beta += np.clip(step, -5, 5)
    return float(beta[0] / scale), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, dictionary_bytes: int = 112_640) -> CompressionModel:
    """Build both dictionaries and the curve from at most `sample_rows` labelled documents.

    `labels` holds doc_id and quality (1 good, 0 bad); rows without a label are
    not used. Two of three sampled texts go into the dictionaries, the rest
    into the curve. Without labels every text scores 0.5.
    """
    sample = [(t.encode(), y) for t, y in training.sample_texts(docs, labels, "quality", sample_rows) if t]
    seen = [x for i, x in enumerate(sample) if i % 3]
    fresh = sample[::3]
    good, bad = (_dictionary([t for t, y in seen if y == side], dictionary_bytes) for side in (1, 0))
    slope, offset = fit_logistic(_differences([t for t, _ in fresh], good, bad), np.array([y for _, y in fresh]))
    return CompressionModel(good, bad, slope, offset)


def score(docs: DataFrame, model: CompressionModel, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is better text) and predicted (score >= threshold).

    Every text is compressed whole. Null and empty texts score as texts whose
    two sizes are equal. Repeated rows give repeated results; an empty table
    gives an empty one.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            x = np.clip(m.slope * _differences(texts, m.good, m.bad) + m.offset, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-x)))], ["doc_id", "score"])

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(scored, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
