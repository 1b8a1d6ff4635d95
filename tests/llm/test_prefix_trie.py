import hashlib
from collections import defaultdict

from hirescope.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows):
    """Nodes of the trie and the digests of what ends at them, in plain Python."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns[c])] for c in sorted(turns)}
    members, parents, ends = defaultdict(list), {}, defaultdict(list)
    for c, path in paths.items():
        names = [(0, "")]
        for depth, turn in enumerate(path, 1):
            names.append((depth, hashlib.md5(repr((names[-1], turn)).encode()).hexdigest()))
            parents[names[-1]] = (names[-2], len(turn[1].split()))
        for name in names:
            members[name].append(c)
        ends[names[-1]].append(str(c))
    below = {name: [0, 0, 0] for name in members}
    for name in sorted(members, reverse=True):
        below[name][1] += below[name][0] == 0
        if name in parents:
            up, words = parents[name]
            below[name][2] += (len(members[name]) - 1) * words
            below[up] = [below[up][0] + 1, below[up][1] + below[name][1], below[up][2] + below[name][2]]
    return {
        (members[n][0], n[0]): (members[parents[n][0]][0] if n in parents else None, len(members[n]), *below[n],
                                hashlib.sha256(",".join(ends[n]).encode()).hexdigest() if ends[n] else None)
        for n in members
    }


def found(trie):
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in prefix_trie.member_digests(trie.ends).collect()}
    return {(r.conv_id, r.depth): (*r[2:], digests.get((r.conv_id, r.depth))) for r in trie.nodes.collect()}


def test_trie_equals_plain_python(spark):
    # Made-up turns: conversations that share 0 to 3 turns, copies, ties, gaps and nulls.
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} of {c if t > c % 4 else c % 3}", 1) for c in range(60) for t in range(c % 7 + 1)]
    rows += [(c, t, "user", f"copied {t}", 1) for c in (200, 70_000, 140_000) for t in (None, 3, 9)]
    rows += [(80, 1, "user", "b", 1), (80, 1, "user", "a", 1), (80, 1, "user", "a", 1), (81, None, None, None, 1), (None, 1, "user", "lost", 1)]
    trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert found(trie) == expected(rows)


def test_long_conversations_are_cut_across_pieces(spark):
    # Two long conversations that part after 4,200 turns, beyond two levels of pieces.
    rows = [(c, t, "user", f"{t} {c if t >= 4200 else ''}", 1) for c in (1, 2) for t in range(4230 + c)]
    trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert found(trie) == expected(rows)


def test_empty_table_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    trie = prefix_trie.conversation_trie(none)
    assert trie.nodes.count() == trie.ends.count() == 0
    turns = prefix_trie.numbered_turns(none)
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(5,), (3,)], "conv_id long"))
    assert found(trie) == {(3, 0): (None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())}
