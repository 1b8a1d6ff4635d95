"""Skills found in free text, and the postings that fit them, against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirescope.operators import best_matches as matching
from hirescope.operators import resumes
from hirescope.operators.best_matches import best_matches

TERMS = ["java", "javascript", "c++", "c#", ".net", "vue.js", "spring boot", "r", "go", "데이터분석", "데이터 분석", "보안", "웹", "ci/cd", "빅데이터"]

# Made-up resumes; each with the terms it mentions.
BODIES = {
    1: ("Java와 JavaScript, C++/C#.", {"java": 1, "javascript": 1, "c++": 1, "c#": 1}),
    2: ("Good React. go to .NET and VUE.JS!", {"go": 1, ".net": 1, "vue.js": 1}),
    3: ("Spring　Boot로 데이터분석을 하고 데이터 분석가와 보안을.", {"spring boot": 1, "데이터분석": 1, "데이터 분석": 1, "보안": 1}),
    4: ("빅데이터 웹사이트, 웹 CI/CD; R R\nr", {"빅데이터": 1, "웹": 1, "ci/cd": 1, "r": 3}),
    5: ("", {}),
    6: (None, {}),
    7: ("x " * 20_000 + "java", {"java": 1}),
}


def test_terms_in_texts(spark):
    texts = spark.createDataFrame([(u, body, "x") for u, (body, _) in BODIES.items()], "user_id long, body string, term string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    found = defaultdict(dict)
    for row in resumes.terms_in_texts(texts, terms).collect():
        found[row.user_id][row.term] = row.times
    assert found == {u: terms for u, (_, terms) in BODIES.items() if terms}
    assert resumes.terms_in_texts(texts, terms.limit(0)).count() == 0


def test_exact_terms_need_no_spaces(spark):
    # Made-up resumes.
    bodies = {1: "Java와 JavaScript", 2: "ASP.NET, .Net", 3: "빅데이터분석", 4: "C++\nspring boot", 5: None, 6: "", 7: "go2 1go r", 8: "a\\E|b"}
    terms = ["java", ".net", "데이터", "c++", "c", "spring boot", "boot", "go", "r", "a\\e|b"]
    found = resumes.exact_terms_in_texts(
        spark.createDataFrame(list(bodies.items()), "user_id long, body string"), spark.createDataFrame([(t,) for t in terms], "skill string")
    ).collect()
    assert {(r.user_id, r.skill) for r in found} == {
        (1, "java"), (2, ".net"), (3, "데이터"), (4, "c++"), (4, "c"), (4, "spring boot"), (4, "boot"), (7, "r"), (8, "a\\e|b")}


def test_what_could_be_a_term_is_not_broadcast(spark, scratch, capsys):
    # A small file of made-up resumes, which Spark would take for a small table even when all their parts are listed.
    spark.createDataFrame([(1, "java spark")], "user_id long, body string").write.parquet(f"{scratch}/texts")
    texts = spark.read.parquet(f"{scratch}/texts")
    terms = spark.range(2000).selectExpr("concat('term ', id) AS term", "concat('term ', id) AS skill")
    for find in (resumes.terms_in_texts, resumes.exact_terms_in_texts):
        find(texts, terms).explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
        assert len(joins) == 1 and "BuildRight" in joins[0]


@pytest.mark.parametrize("k", [1, 5])
def test_best_matches_equal_scoring_every_pair(spark, k):
    rng = np.random.default_rng(8)
    # Every document and query has the term "common"; many documents are alike.
    docs = [{"common": 0.1} | {f"t{t}": round(float(rng.uniform(0.1, 1)), 1) for t in rng.integers(0, 40, rng.integers(0, 4))} for _ in range(3000)]
    queries = [{"common": 1.0} | {f"t{t}": float(rng.uniform(0.1, 1)) for t in rng.integers(0, 40, 3)} for _ in range(20)] + [{"none": 1.0}]
    found = best_matches(
        spark.createDataFrame([(i, t, w) for i, q in enumerate(queries) for t, w in q.items()], "query int, term string, weight double"),
        spark.createDataFrame([(f"{i:04}", t, v) for i, d in enumerate(docs) for t, v in d.items()], "id string, term string, value double"),
        k,
    ).collect()
    scores = [[(-round(sum(w * d.get(t, 0) for t, w in q.items()), 6), f"{i:04}") for i, d in enumerate(docs)] for q in queries]
    expected = {(i, n, name): -s for i, row in enumerate(scores) for n, (s, name) in enumerate(sorted(row)[:k], 1) if s < 0}
    assert {(r["query"], r["rank"], r.id): r.score for r in found} == pytest.approx(expected, abs=2e-6)


def test_best_matches_are_the_same_in_many_parts(spark, monkeypatch):
    # Every two documents share a term, so none can be left out beforehand.
    rng = np.random.default_rng(3)
    terms = [{"common"} | {f"t{t}" for t in rng.integers(0, 12, 3)} for _ in range(150)]
    vectors = spark.createDataFrame([(f"{i:03}", t, 0.5) for i, ts in enumerate(terms) for t in ts], "id string, term string, value double")
    queries = vectors.withColumnsRenamed({"id": "query", "value": "weight"})
    monkeypatch.setattr(matching, "_SMALL", 20)
    monkeypatch.setattr(matching, "_LARGE", 15)
    found = best_matches(queries, vectors, 4).collect()
    expected = {}
    for i, own in enumerate(terms):
        best = sorted((-len(own & other) / 4, f"{j:03}") for j, other in enumerate(terms))[:4]
        expected |= {(f"{i:03}", rank): (name, -score) for rank, (score, name) in enumerate(best, 1)}
    assert {(r["query"], r["rank"]): (r.id, r.score) for r in found} == expected


def test_match_resumes_equals_plain_python(spark):
    postings = {"a": ["Java", "Spark", "snacks"], "b": ["java"], "c": [" JAVA ", "보안", ""], "d": ["보안"], "e": ["Cobol"], None: ["java"]}
    bodies = {1: "Java와 Java, 보안을 공부", 2: "cobol " * 9, 3: None, 9: "java"}
    history = [(1, 1, "spark ", 24), (2, 1, "Spark", 24), (3, 1, "SPARK", 12), (4, 3, "보안", 6), (5, 3, "java", 0), (6, 3, "java", None), (7, 2, None, 5)]
    result = resumes.match_resumes(
        spark.createDataFrame(list(postings.items()), "id string, keywords array<string>"),
        spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long"),
        spark.createDataFrame(list(bodies.items()), "user_id long, body string"),
        spark.createDataFrame(history, "entry_id long, user_id long, skill string, months int"),
        spark.createDataFrame([("snacks",)], "keyword string"),
        k=3,
    ).collect()

    asked = {i: {t.strip().lower() for t in ts} - {"", "snacks"} for i, ts in postings.items() if i}
    times = Counter(t for ts in asked.values() for t in ts)
    words = {1: ["java", "와", "java", "보안을", "공부"], 2: ["cobol"] * 9, 9: ["java"]}
    average = sum(map(len, words.values())) / 3
    evidence = defaultdict(float)
    for user, term, n in [(1, "java", 2), (1, "보안", 1), (2, "cobol", 9)]:
        evidence[user, term] += n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words[user]) / average))
    for user, term, months in [(1, "spark", 36), (3, "보안", 6)]:
        evidence[user, term] += 2 * months / (months + 12)
    expected = {}
    for user in (1, 2, 3):
        scores = {i: sum(evidence[user, t] * math.log1p(len(asked) / times[t]) for t in ts) / math.sqrt(len(ts)) for i, ts in asked.items()}
        best = sorted((-round(s, 6), i) for i, s in scores.items() if s > 0)[:3]
        expected |= {(user, rank, i): -s for rank, (s, i) in enumerate(best, 1)}
    assert {(r.user_id, r["rank"], r.id): r.score for r in result} == pytest.approx(expected, abs=2e-6)
