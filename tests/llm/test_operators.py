"""Small tables with odd rows, compared with plain Python."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import (
    components,
    decontamination,
    embedding_join,
    jaccard_join,
    language,
    sampled_encoding,
    token_count,
    unigram,
    warc,
)
from hirescope.llm.queries import vocabulary_path

WORDS = [a + b + c for a, b, c in itertools.product("bdfgk", "aeiou", "lmnrs")]
# An extra column whose name the operators use themselves.
DDL = "doc_id long, text string, key string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    base = sentence(rng, 60)
    near = [" ".join("CHANGED" if i == j else w for i, w in enumerate(base.split())) for j in (0, 30, 59)]
    odd = [None, "", " \t\n", "one", "two words", "One", base, base.upper(), "ü" * 500, sentence(rng, 20_000)]
    return odd + near + [sentence(rng, int(n)) for n in rng.integers(1, 80, 15)]


@pytest.fixture()
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DDL)


def word_sets(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_similar_groups(docs, texts):
    sets = [word_sets(t, 4) for t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    lowest = {b: a for a, b in components.spanning_links(pairs)}
    expected = [(i, len(s), lowest.get(i, i)) for i, s in enumerate(sets)]
    result = jaccard_join.similar_groups(docs, width=4, percent=85).collect()
    assert sorted(map(tuple, result)) == sorted([*expected, expected[3]])
    assert jaccard_join.drop_similar(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("percent", "shared", "pairs"), [(80, 4, 4000), (85, 6, 10_000)])
def test_small_similar_sets_share_a_key(percent, shared, pairs):
    threshold, rng = jaccard_join.Threshold(percent), np.random.default_rng(7)
    for grams in rng.integers(0, 1 << 64, (pairs, shared + 1), np.uint64):
        one, other = (jaccard_join.block_keys(np.sort(g), threshold) for g in (grams, grams[1:]))
        assert not set(one.tolist()).isdisjoint(other.tolist())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long").repartition(9)
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("task_links, rounds", [(1 << 18, 1), (5, None)])
def test_links_that_fit_one_task_need_one_round(spark, monkeypatch, task_links, rounds):
    links = spark.createDataFrame([(i, (i * 7 + 1) % 90) for i in range(90)], "a long, b long").repartition(9)
    measured, progress = [], components._progress
    monkeypatch.setattr(components, "_progress", lambda links: measured.append(1) or progress(links))
    found = {r.node: r.component for r in components.components(links, task_links).collect()}
    lowest = {b: a for a, b in components.spanning_links((r.a, r.b) for r in links.collect())}
    assert found == {i: lowest.get(i, i) for i in range(90)}
    assert len(measured) == rounds if rounds else len(measured) > 1


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(scale=0.12, size=16)).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0], (np.array(vectors[0]) * 3).tolist()]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    lowest = {int(b): int(a) for a, b in components.spanning_links(zip(*map(np.ndarray.tolist, np.nonzero(linked))))}
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    result = embedding_join.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = [*linked.sum(1).tolist(), *[0] * len(odd)]
    assert sorted(map(tuple, result)) == [(i, links[i], lowest.get(i, i), lowest.get(i, i) == i) for i in range(len(rows))]


def test_find_leaks(spark, docs, texts):
    items = [(1, " ".join(texts[9].split()[500:540]) + "!"), (2, None), (3, "too short"), (4, texts[6]), (4, texts[6])]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(9, 1), *((i, 4) for i in (6, 7, 10, 11, 12))}
    assert decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).count() == docs.count() - 6


def test_leaks_in_scripts_without_spaces(spark):
    rng = np.random.default_rng(6)

    def text(n):  # made-up Chinese characters
        return "".join(map(chr, rng.integers(0x4E00, 0x5E00, n)))

    item, other = text(40), text(40)
    docs = spark.createDataFrame([(1, text(500) + item + text(9)), (2, text(500)), (3, item[:30]), (4, None), (5, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", other), ("c", "短い"), ("d", None), ("e", "two words")], "item_id string, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, "a"), (5, "a")}
    assert {r.item_id for r in decontamination.too_short(items).collect()} == {"c", "d", "e"}


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nx", "same"), (3, None, None), (4, "", ""), (5, "http://c/", "a\r\n\r\nb ü" * 9000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/archives")
    records = {r.page_id: r for r in warc.read_records(index, scratch + "/archives").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert all(records[i].payload_bytes == len((html or "").encode()) for i, _, html in rows)
    assert bytes(records[5].payload).decode() == rows[4][2] and records[1].payload_digest == records[2].payload_digest


def test_archives_are_read_in_several_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url", "repeat(md5(string(id)), 20) AS html")
    records = warc.read_records(warc.write_archives(pages, f"{scratch}/archives"), f"{scratch}/archives")
    per_task = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and max(per_task) < 200
    assert warc.read_records(warc.read_index(spark, f"{scratch}/archives").limit(0), f"{scratch}/archives").count() == 0


def test_encodings_decode_and_repeat(docs, texts):
    encodings = sampled_encoding.encode(docs, vocabulary_path(), samples=3).cache()
    decoded = sampled_encoding.decode(encodings, vocabulary_path()).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded)
    distinct = {(r.doc_id, tuple(r.ids)) for r in decoded}
    assert len(distinct) == len({(r.doc_id, r.sample) for r in decoded}) and {r.doc_id for r in decoded} == set(range(len(texts)))
    in_one_pass = sampled_encoding.encode(docs, vocabulary_path(), samples=3, with_text=True).collect()
    assert sorted(map(repr, in_one_pass)) == sorted(map(repr, decoded))
    again = sampled_encoding.encode(docs.repartition(5), vocabulary_path(), samples=3).collect()
    assert sorted((r.doc_id, r.sample, r.ids) for r in again) == sorted((r.doc_id, r.sample, r.ids) for r in encodings.collect())


def segmentations(text, pieces):
    if not text:
        return [()]
    return [(p, *rest) for p in pieces if text.startswith(p) for rest in segmentations(text[len(p) :], pieces)]


def test_samples_follow_the_probabilities(spark):
    """The first sample's share matches each segmentation's probability."""
    vocabulary = unigram.load(vocabulary_path())
    score = {vocabulary.pieces[i]: s for i, s in zip(vocabulary.ids, vocabulary.scores)}
    text = "blereonti"
    ways = segmentations(text.encode(), [p for p in score if p in text.encode()])
    weight = np.exp([sum(score[p] for p in way) for way in ways])
    rows = spark.createDataFrame([(i, text) for i in range(4000)], "doc_id long, text string")
    sample = sampled_encoding.encode(rows, vocabulary_path(), samples=2).collect()
    assert len({(r.doc_id, tuple(r.ids)) for r in sample}) == 8000
    top = [tuple(vocabulary.pieces[i] for i in r.ids) for r in sample if r.sample == 1]
    shares = np.array([top.count(way) for way in ways]) / 4000
    assert np.abs(shares - weight / weight.sum()).max() < 0.03


# Made-up texts without spaces.
UNSPACED = ["東京の天気は晴れです。" * 30, "https://example.org/" + "information/about/international/" * 9, "first line\nsecond\n" * 20,
            "aGVsbG8gd29ybGQh" * 20, "ความสามารถ" * 15]


def test_token_counts_are_minimal_cost(spark, docs, texts):
    vocabulary = unigram.load(vocabulary_path())
    score = {vocabulary.pieces[i]: s for i, s in zip(vocabulary.ids, vocabulary.scores)}

    def tokens(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(best[a][0] + score[text[a:end]], best[a][1] + 1) for a in range(max(0, end - 40), end) if text[a:end] in score]
            best.append(max(options or [(best[-1][0] + vocabulary.byte_score, best[-1][1] + 1)], key=lambda o: o[0]))
        return best[-1][1]

    counts = {r.doc_id: r.n_tokens for r in token_count.count_tokens(docs, vocabulary_path()).collect()}
    short = [i for i, t in enumerate(texts) if len(t or "") < 600]
    assert 8 in short and [counts[i] for i in short] == [tokens((texts[i] or "").encode()) for i in short]
    unspaced = spark.createDataFrame(list(enumerate(UNSPACED)), "doc_id long, text string")
    found = sorted(map(tuple, token_count.count_tokens(unspaced, vocabulary_path()).collect()))
    assert found == [(i, t.count(" ") + 1, tokens(t.encode())) for i, t in enumerate(UNSPACED)]


def test_unlikely_encodings_fill_the_sample(spark):
    pieces = [p for p in unigram.load(vocabulary_path()).pieces if p]
    words = ["of", "in", "to", "the", "a"]
    ways = [len(set(segmentations(w.encode(), {p for p in pieces if p in w.encode()}))) for w in words]
    table = spark.createDataFrame(list(enumerate([*words, "東京"])), "doc_id long, text string")
    sample = sampled_encoding.encode(table, vocabulary_path(), samples=4).collect()
    distinct = [len({tuple(r.ids) for r in sample if r.doc_id == i}) for i in range(len(words) + 1)]
    assert distinct == [*(min(4, n) for n in ways), 4] and len(sample) == sum(distinct)


def test_long_words_are_sampled_whole():
    """Every token ends a sampled segmentation's prefix as often as among all segmentations."""
    vocabulary, word = unigram.load(vocabulary_path()), b"internationalinformation" * 4
    score = {vocabulary.pieces[i]: s for i, s in zip(vocabulary.ids, vocabulary.scores)}

    def prefixes(text, ordered):
        total = [0.0]
        for end in range(1, len(text) + 1):
            parts = [(a, ordered(text[a:end])) for a in range(max(0, end - 40), end)]
            total.append(np.logaddexp.reduce([total[a] + score[p] for a, p in parts if p in score]))
        return np.array(total)

    before, after = prefixes(word, bytes), prefixes(word[::-1], lambda p: p[::-1])[::-1]
    trie = unigram.build([b"in", word], vocabulary)
    last = unigram.last_pieces(trie)
    drawn = sampled_encoding._draw(trie, last, np.repeat(trie.terminal[1:], 4000), np.arange(4000, dtype=np.uint64), 1)
    ends = np.bincount(trie.node[drawn.piece] - trie.chains[0], minlength=len(word)) / 4000
    assert np.abs(ends - np.exp(before + after - before[-1])[1:]).max() < 0.04


def test_tables_that_grow_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    links = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    lowest = spark.createDataFrame([(1, 1, 1)], "a long, low long, degree long")
    for found in (jaccard_join.similar_groups(docs), jaccard_join.drop_similar(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    components._join_lowest(links, lowest, 1000).explain()
    # Only nodes with very many links are: once to join them, once to leave them out.
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 2


def test_languages(spark):
    rng = np.random.default_rng(9)
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "äöüabc"}
    rows = [(i, " ".join("".join(rng.choice(list(a), 5)) for _ in range(30)), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 40)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(table, language.fit(table.where("doc_id < 60"))).collect()}
    assert [found[i][0] for i in (900, 901, 902)] == ["und"] * 3
    assert np.mean([found[i][0] == lang for i, _, lang in rows[60:]]) >= 0.95
    assert language.identify(table, language.fit(table.limit(0))).where("lang_pred != 'und'").count() == 0
