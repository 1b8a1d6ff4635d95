import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from hirescope.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(g.encode()) % resampling.BUCKETS for g in grams], len(words)


def expected(docs, target, percent):
    """(n_features, weight, score, rank) of each document, in plain Python."""
    found = {i: features(text) for i, text in docs}
    have = Counter(b for buckets, _ in found.values() for b in buckets)
    want = Counter(b for text in target for b in features(text)[0])
    s, t, n = sum(have.values()), sum(want.values()), resampling.BUCKETS
    gains = [math.floor(1000 * math.log((want[b] + 1) * (s + n) / ((have[b] + 1) * (t + n)))) for b in range(n)]
    rows, pool = {}, []
    for i, (buckets, n_words) in found.items():
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = (len(buckets), weight, score)
        if n_words >= 20:
            pool.append((-score, i))
    ranks = {i: k for k, (_, i) in enumerate(sorted(pool)[: len(pool) * percent // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_draws_like_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PIECE_BYTES", 64)  # so that texts are cut
    rng = np.random.default_rng(3)
    words = ["Über", "and", "THE", "x9", "data-set", "é", "\u3000", "spark", "of", "日本語"]
    texts = [" ".join(rng.choice(words, int(n))) for n in rng.integers(0, 60, 300)]
    texts[:4] = [None, "", " \t.", "Ü" * 5000]
    target = ["spark and data of the spark", None, "日本語 spark"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(5)
    result = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in result} == expected(list(enumerate(texts)), target, 30)
    assert len(result) == len(texts)


def test_ranks_ties_by_id_across_segments(spark):
    scores = spark.range(5000).selectExpr("id AS doc_id", "id % 3 AS score").repartition(7)
    ranks = {r.doc_id: r["rank"] for r in resampling.highest(scores, 2000, 5000).collect()}
    order = sorted(range(5000), key=lambda i: (-(i % 3), i))
    assert ranks == {i: k if k <= 2000 else None for k, i in enumerate(order, 1)}


def test_odd_rows(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2)]
    assert resampling.resample(docs.limit(0), docs).count() == 0
