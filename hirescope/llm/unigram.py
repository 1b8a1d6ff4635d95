"""Unigram segmentation lattices over a trie of distinct pre-tokens.

A text is cut before every space that follows another byte, so that no piece
of the vocabulary crosses a cut. The distinct pre-tokens of a run of texts are
sorted into a trie; what depends on a prefix is computed once for all
pre-tokens that share it. Long pre-tokens (text without spaces, addresses,
encoded data) share too little for that: each is a chain of nodes of its own.
Everything works on UTF-8 bytes: a byte that no piece covers has a token of its
own, so every text can be encoded and decoded without loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import sentencepiece

from hirescope.llm import text_arrays as ta

# Longer pre-tokens are chains beside the trie.
MAX_BYTES = 64
# Log-probability of a byte token below that of the rarest piece.
BYTE_PENALTY = 10.0
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Pieces as bytes by id; hashes in sorted order with the piece's id and log-probability."""

    pieces: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_score: float
    likely: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position in `hashes` of each value, or -1."""
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.likely[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        out[maybe[hit]] = at[hit]
        return out


def _rolled(columns: np.ndarray) -> np.ndarray:
    """Prefix hashes of byte strings given as columns; row d is after d bytes."""
    out = np.zeros((len(columns) + 1, columns.shape[1]), np.uint64)
    for d, column in enumerate(columns):
        out[d + 1] = out[d] * _STEP + ta.mix(column.astype(np.uint64) + np.uint64(1))
    return out


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Read a SentencePiece model.

    Scores of a unigram model are its log-probabilities. Those of a BPE model
    are merge ranks, from which Zipf's law gives probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces, byte_ids = [b""] * size, np.zeros(256, np.int32)
    for i in range(size):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            pieces[i], byte_ids[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
    usable = [i for i in range(size) if pieces[i] and not model.is_byte(i) and b" " not in pieces[i].lstrip(b" ")]
    scores = np.array([model.get_score(i) for i in usable])
    if scores.min() < -1000:
        ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
        scores = -np.log(ranks + 10.0)
        scores -= np.log(np.exp(scores).sum())
    hashes = np.zeros(len(usable), np.uint64)
    lengths = np.array([len(pieces[i]) for i in usable])
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        text = np.frombuffer(b"".join(pieces[usable[i]] for i in own), np.uint8).reshape(-1, n)
        hashes[own] = _rolled(text.T)[-1]
    order = np.argsort(hashes)
    likely = np.zeros(1 << 22, bool)
    likely[(hashes >> np.uint64(42)).astype(np.int64)] = True
    return Vocabulary(pieces, hashes[order], np.array(usable, np.int32)[order], scores[order], int(lengths.max()),
                      byte_ids, float(scores.min() - BYTE_PENALTY), likely)


@dataclass
class PreTokens:
    """Pre-tokens of a run: text i has bounds[i]..bounds[i + 1], each a row of the trie."""

    bounds: np.ndarray
    rows: np.ndarray
    words: list[bytes]


def pre_tokens(run: ta.Run) -> PreTokens:
    space = run.data == 32
    begin = space & ~np.r_[False, space[:-1]]
    begin[run.starts] = True
    begin[run.ends] = False
    starts = np.flatnonzero(begin)
    text = np.searchsorted(run.starts, starts, "right") - 1
    ends = np.minimum(np.r_[starts[1:], len(run.data)], run.ends[text])
    hashes = ta.string_hashes(ta.prefix_sums(run.data), starts, ends)
    _, first, row = np.unique(hashes, return_index=True, return_inverse=True)
    data = run.data.tobytes()
    words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    order = sorted(range(len(words)), key=words.__getitem__)
    place = np.empty(len(words), int)
    place[order] = np.arange(len(words))
    return PreTokens(np.searchsorted(text, np.arange(len(run.starts) + 1)), place[row], [words[i] for i in order])


@dataclass
class Trie:
    """Nodes in order of depth, then those of the chains; node 0 is the root.

    Chain i has the nodes chains[i]..chains[i + 1], one for each byte.
    The pieces that end at node n are first[n]..first[n + 1], shorter ones
    first. Each has the node where it begins, the node where it ends, its id
    and its log-probability.
    """

    levels: list[tuple[int, int]]
    chains: np.ndarray
    first: np.ndarray
    before: np.ndarray
    node: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    terminal: np.ndarray


def _chain_pieces(words: list[bytes], used: int, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, the pieces in words whose nodes follow the first `used`: end, rank there, begin, id and score."""
    text = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(w) for w in words], int)
    depth = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = ta.mix(text.astype(np.uint64) + np.uint64(1))
    hashes, power, rank = np.zeros(len(text), np.uint64), np.ones(1, np.uint64), np.zeros(len(text), np.int64)
    for n in range(1, vocabulary.longest + 1):
        own = np.flatnonzero(depth >= n)
        hashes[own] += values[own + 1 - n] * power
        power = power * _STEP
        at = vocabulary.find(hashes[own])
        if n > 1:
            own, at = own[at >= 0], at[at >= 0]
        ids, scores = vocabulary.ids[at], vocabulary.scores[at]
        if n == 1:
            ids = np.where(at < 0, vocabulary.byte_ids[text], ids)
            scores = np.where(at < 0, vocabulary.byte_score, scores)
        yield own + used, rank[own], np.where(depth[own] > n, own + used - n, 0), ids, scores
        rank[own] += 1


def build(words: list[bytes], vocabulary: Vocabulary) -> Trie:
    """Trie and chains of sorted distinct words with every piece that ends at each node."""
    sizes = np.array([len(w) for w in words], int)
    long = np.flatnonzero(sizes > MAX_BYTES)
    if not len(long):
        return _build(words, [], vocabulary)
    short = np.flatnonzero(sizes <= MAX_BYTES)
    trie = _build([words[i] for i in short], [words[i] for i in long], vocabulary)
    terminal = np.zeros(len(words), np.int64)
    terminal[short], terminal[long] = trie.terminal, trie.chains[1:] - 1
    return replace(trie, terminal=terminal)


def _build(words: list[bytes], long: list[bytes], vocabulary: Vocabulary) -> Trie:
    """Trie of `words`, which has their terminals only, and chains of `long`."""
    lengths = np.array([len(w) for w in words], int)
    deep = int(lengths.max(initial=0))
    text = np.frombuffer(np.array(words, f"S{max(deep, 1)}").tobytes(), np.uint8).reshape(len(words), max(deep, 1)).T
    above, column = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)
    shared = np.ones(max(len(words) - 1, 0), bool)
    parent, hashes, last = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)], [np.zeros(1, np.uint8)]
    terminal, levels, used = np.zeros(len(words), np.int64), [], 1
    for d in range(deep):
        inside = lengths > d
        shared &= (text[d, 1:] == text[d, :-1]) & inside[1:] & inside[:-1]
        rows = np.flatnonzero(inside & ~np.r_[False, shared])
        column = column * _STEP + ta.mix(text[d].astype(np.uint64) + np.uint64(1))
        parent.append(above[rows])
        hashes.append(column[rows])
        last.append(text[d, rows])
        here = np.zeros(len(words), np.int64)
        here[rows] = np.arange(used, used + len(rows))
        above = np.maximum.accumulate(here)
        ends = lengths == d + 1
        terminal[ends] = above[ends]
        levels.append((used, used + len(rows)))
        used += len(rows)
    parent, hashes, last = np.concatenate(parent), np.concatenate(hashes), np.concatenate(last)

    chains = used + np.r_[0, np.cumsum([len(w) for w in long])].astype(np.int64)
    counts, found = np.zeros(chains[-1], np.int64), []
    begin, power = np.arange(used), np.ones(1, np.uint64)
    for start, _ in levels[: vocabulary.longest]:
        # `begin` is one byte further back for every node that is deep enough.
        begin = parent[begin[start - used :]]
        power = power * _STEP
        at = vocabulary.find(hashes[start:] - hashes[begin] * power)
        hit = np.flatnonzero(at >= 0) if found else np.arange(used - start)
        at, own = at[hit], hit + start
        ids, scores = vocabulary.ids[at], vocabulary.scores[at]
        if not found:
            ids = np.where(at < 0, vocabulary.byte_ids[last[own]], ids)
            scores = np.where(at < 0, vocabulary.byte_score, scores)
        found.append((own, counts[own], begin[hit], ids, scores))
        counts[own] += 1
    if long:
        for part in _chain_pieces(long, used, vocabulary):
            found.append(part)
            counts[part[0]] += 1
    first = np.r_[0, np.cumsum(counts)]
    before, piece, score = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int32), np.zeros(first[-1])
    for own, rank, origin, ids, scores in found:
        place = first[own] + rank
        before[place], piece[place], score[place] = origin, ids, scores
    return Trie(levels, chains, first, before, np.repeat(np.arange(len(counts)), counts), piece, score, terminal)


def _chain_totals(trie: Trie, a: int, b: int, summed: bool) -> list[float]:
    """Log-probability of the prefix that ends at each node of a chain: of all its segmentations, or of the likeliest."""
    own = slice(trie.first[a], trie.first[b])
    before, score = np.maximum(trie.before[own] - a + 1, 0).tolist(), trie.score[own].tolist()
    totals, begin = [0.0], 0
    for end in (trie.first[a + 1 : b + 1] - trie.first[a]).tolist():
        if end == begin + 1:
            totals.append(totals[before[begin]] + score[begin])
        else:
            each = [totals[i] + s for i, s in zip(before[begin:end], score[begin:end])]
            top = max(each)
            totals.append(top + math.log(sum([math.exp(x - top) for x in each])) if summed else top)
        begin = end
    return totals[1:]


def _likeliest(trie: Trie, best: np.ndarray, a: int, b: int) -> np.ndarray:
    """Where the last piece of the likeliest segmentation begins, for the nodes a..b."""
    begin, own = trie.first[a], slice(trie.first[a], trie.first[b])
    likeliest = np.flatnonzero(best[trie.before[own]] + trie.score[own] == best[trie.node[own]])
    return trie.before[begin + likeliest[np.searchsorted(likeliest, trie.first[a:b] - begin)]]


def token_counts(trie: Trie) -> np.ndarray:
    """Number of tokens in the likeliest segmentation of every node's prefix."""
    best, count = np.zeros(len(trie.first) - 1), np.zeros(len(trie.first) - 1, np.int64)
    for a, b in trie.levels:
        begin, own = trie.first[a], slice(trie.first[a], trie.first[b])
        total = best[trie.before[own]] + trie.score[own]
        best[a:b] = np.maximum.reduceat(total, trie.first[a:b] - begin)
        count[a:b] = count[_likeliest(trie, best, a, b)] + 1
    for a, b in pairwise(trie.chains.tolist()):
        best[a:b] = _chain_totals(trie, a, b, summed=False)
        tokens = [0]
        for i in np.maximum(_likeliest(trie, best, a, b) - a + 1, 0).tolist():
            tokens.append(tokens[i] + 1)
        count[a:b] = tokens[1:]
    return count


@dataclass
class LastPieces:
    """How likely each piece is the last one before its node: log-probability, and a range of whole numbers.

    Piece e has the range limits[e]..limits[e + 1].
    """

    log: np.ndarray
    limits: np.ndarray


def last_pieces(trie: Trie) -> LastPieces:
    total, log = np.zeros(len(trie.first) - 1), np.zeros(len(trie.piece))
    for a, b in trie.levels:
        own = slice(trie.first[a], trie.first[b])
        starts, node = trie.first[a:b] - trie.first[a], trie.node[own]
        each = total[trie.before[own]] + trie.score[own]
        total[a:b] = np.maximum.reduceat(each, starts)
        total[a:b] += np.log(np.add.reduceat(np.exp(each - total[node]), starts))
        log[own] = each - total[node]
    for a, b in pairwise(trie.chains.tolist()):
        own = slice(trie.first[a], trie.first[b])
        total[a:b] = _chain_totals(trie, a, b, summed=True)
        log[own] = total[trie.before[own]] + trie.score[own] - total[trie.node[own]]
    return LastPieces(log, np.r_[0, np.cumsum(np.rint(np.exp(log) * 2.0**36).astype(np.int64))])


def pick(trie: Trie, pieces: LastPieces, node: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Draw every node's last piece by its probability, given numbers from 0 up to 1."""
    low, high = pieces.limits[trie.first[node]], pieces.limits[trie.first[node + 1]]
    value = low + (level * (high - low)).astype(np.int64)
    # Most often the longest piece is drawn.
    chosen = trie.first[node + 1] - 1
    other = np.flatnonzero(value < pieces.limits[chosen])
    chosen[other] = np.searchsorted(pieces.limits, value[other], "right") - 1
    return chosen
