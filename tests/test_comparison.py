"""Comparing recommendation methods, and recommendations by word vectors."""

import numpy as np
import pytest

from hirescope.operators import comparison
from hirescope.plans import queries


@pytest.mark.parametrize("per_pass", [7, 1000])
def test_nearest_postings_equal_scoring_every_pair(spark, monkeypatch, per_pass):
    monkeypatch.setattr(comparison, "SKILLS_PER_PASS", per_pass)
    rng = np.random.default_rng(4)

    def unit(n):
        x = rng.integers(-2, 3, (n, 3)) + 0.5  # few distinct directions, so that scores tie
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    skills, postings = unit(20), unit(700)
    found = comparison.nearest_postings(
        spark.createDataFrame([(f"s{i}", v.tolist()) for i, v in enumerate(skills)], "skills string, embedding array<double>"),
        spark.createDataFrame([(f"{i:03}", v.tolist()) for i, v in enumerate(postings)], "id string, embedding array<double>").repartition(3),
        5,
    ).collect()
    expected = {}
    for i, row in enumerate(np.round(skills @ postings.T, 6)):
        best = sorted((-score, f"{j:03}") for j, score in enumerate(row))[:5]
        expected |= {(f"s{i}", rank): (name, -score) for rank, (score, name) in enumerate(best, 1)}
    assert {(r.skills, r["rank"]): (r.id, r.score) for r in found} == expected


def test_word_vectors_find_postings_with_related_keywords(spark):
    # Two groups of skills that are never asked for together.
    groups = [["java", "spring", "jpa", "kafka"], ["figma", "sketch", "photoshop", "zeplin"]]
    rng = np.random.default_rng(5)
    rows = [(f"{g}-{i:03}", [groups[g][j].upper() for j in rng.permutation(4)[:3]]) for i in range(300) for g in (0, 1)]
    latest = spark.createDataFrame([*rows, (None, ["java"]), ("empty", [""])], "id string, keywords array<string>")
    users = spark.createDataFrame([(1, " Java,jpa"), (2, "figma"), (3, "cobol"), (4, None), (5, "")], "user_id long, skills string")
    found = comparison.word2vec_skill_match(latest, users).collect()
    assert {(r.user_id, r.id[0]) for r in found} == {(1, "0"), (2, "1")} and len(found) == 10
    assert comparison.word2vec_skill_match(latest.limit(0), users).count() == 0
