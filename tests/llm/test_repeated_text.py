import hashlib
from collections import Counter

import numpy as np
import pytest

from hirescope.llm import repeated_text


def random_bytes(rng, n, letters=13):
    return bytes(rng.integers(97, 97 + letters, n, dtype=np.uint8))


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 12, 50])
def test_pieces_around_one_anchor(monkeypatch, block_bytes):
    """Divided and undivided comparison find the windows that several pieces hold."""
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(1)
    base, found = random_bytes(rng, 368), set()
    for _ in range(400):
        kept_left, kept_right = rng.integers(0, 169, 2)
        text = random_bytes(rng, 168 - kept_left, 2) + base[168 - kept_left : 200 + kept_right] + random_bytes(rng, 168 - kept_right, 2)
        first, last = sorted(rng.integers(0, 169, 2))
        found.add((1, 168 - int(first), text[first : last + 200]))
    found = sorted(found)
    counts = Counter(p[i : i + 200] for _, _, p in found for i in range(len(p) - 199))
    expected = [[counts[p[i : i + 200]] > 1 for i in range(len(p) - 199)] for _, _, p in found]
    assert any(map(any, expected)) and not all(map(all, expected))
    assert [m.tolist() for m in repeated_text.marked_windows(found, 200)] == expected


def expected_removal(texts, size):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if counts[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        yield len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize("max_pieces", [500_000, 2])
def test_equals_brute_force(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(repeated_text, "MAX_PIECES", max_pieces)
    rng = np.random.default_rng(2)
    passage, other = (random_bytes(rng, 300).decode() for _ in range(2))
    texts = [None, "", "é" * 90, "é" * 150, "ab" * 400, "same text", "same text", passage, passage]
    texts += [random_bytes(rng, int(n)).decode() + passage[i : 250 + i] + "ü" + other * (i % 3) for i, n in enumerate(rng.integers(0, 500, 12))]
    rows = [(i, "x", t) for i, t in enumerate(texts)]
    result = repeated_text.repeated_bytes(spark.createDataFrame(rows, "doc_id long, key string, text string"))
    assert [tuple(r)[1:] for r in sorted(result.collect())] == list(expected_removal(texts, 200))


def test_empty_table_and_removal(spark):
    ddl = "doc_id long, text string, source string"
    assert repeated_text.repeated_bytes(spark.createDataFrame([], ddl)).count() == 0
    passage = random_bytes(np.random.default_rng(3), 300).decode()
    rows = [(1, "one " + passage, "a"), (2, passage + " two", None), (3, None, "c"), (3, None, "c")]
    rest = repeated_text.remove_repeated(spark.createDataFrame(rows, ddl))
    assert sorted(map(tuple, rest.collect()), key=str) == [(1, "one ", "a"), (2, " two", None), (3, None, "c"), (3, None, "c")]


def test_removal_keeps_columns_of_any_name(spark):
    passage = random_bytes(np.random.default_rng(3), 300).decode()
    docs = spark.createDataFrame([(1, "one " + passage, 7, "r", "k", None), (2, passage, None, None, None, 2)],
                                 "doc_id long, text string, copies int, rest string, _key string, _changed int")
    rest = repeated_text.remove_repeated(docs)
    assert rest.columns == docs.columns
    assert sorted(map(tuple, rest.collect())) == [(1, "one ", 7, "r", "k", None), (2, "", None, None, None, 2)]
