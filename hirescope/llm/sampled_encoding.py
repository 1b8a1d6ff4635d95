"""Sampled SentencePiece encodings without replacement, and their decoding.

A text's segmentations are ranked by log-probability plus Gumbel noise; the k
best are a sample without replacement. They are found by an A-star search
whose queue holds sets of segmentations: a set fixes the first choices, rules
out some pieces at the next one and leaves the rest open. The exact
probability mass of a set gives the exact distribution of its best perturbed
score, so the queue's top always holds the next sample. All noise is a hash of
the seed, the row's key and the place, and so repeats in any run.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hirescope.llm import text_arrays as ta
from hirescope.llm import unigram

# Departures this much less likely (as a logarithm) than the first ones can't be sampled before them.
_FAR = 60.0
_DECODED_ROWS = 256
_BITS = (1 << 64) - 1


def _uniform(key: np.ndarray, *place: int | np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 (both excluded) that depend on a key and a place."""
    for part in place:
        key = ta.mix(key + (np.atleast_1d(part).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return ((key >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def _mixed(key: int, *place: int) -> int:
    """The hash that `_uniform` makes of a single key, in plain integers."""
    for part in place:
        key = (key + (part + 1) * 0x9E3779B97F4A7C15) & _BITS
        key = (key ^ (key >> 30)) * 0xBF58476D1CE4E5B9 & _BITS
        key = (key ^ (key >> 27)) * 0x94D049BB133111EB & _BITS
        key ^= key >> 31
    return key


def _one_uniform(key: int, *place: int) -> float:
    return ((_mixed(key, *place) >> 11) + 0.5) * 2.0**-53


@dataclass
class Choices:
    """Pieces chosen for pre-tokens, each from its end backwards; pre-token i has bounds[i]..bounds[i + 1]."""

    piece: np.ndarray
    bounds: np.ndarray


def _draw_chain(trie: unigram.Trie, last: unigram.LastPieces, node: int, key: np.ndarray, *place: int) -> np.ndarray:
    """Draw a segmentation of the prefix that ends at a chain's node: a last piece for every node, then the way back."""
    start = int(trie.chains[np.searchsorted(trie.chains, node, "right") - 1])
    nodes = np.arange(start, node + 1)
    chosen = unigram.pick(trie, last, nodes, _uniform(key, *place, nodes - start))
    before, at, way = (trie.before[chosen] - start).tolist(), node - start, []
    while at >= 0:
        way.append(at)
        at = before[at]
    return chosen[way]


def _draw(trie: unigram.Trie, last: unigram.LastPieces, terminals: np.ndarray, keys: np.ndarray, sample: int) -> Choices:
    """Draw a segmentation of every pre-token by its probability."""
    active = np.flatnonzero(terminals < trie.chains[0])
    steps, node = [], terminals[active]
    counts = np.zeros(len(terminals), np.int64)
    long = {i: _draw_chain(trie, last, int(terminals[i]), keys[i : i + 1], sample)
            for i in np.flatnonzero(terminals >= trie.chains[0]).tolist()}
    for i, chosen in long.items():
        counts[i] = len(chosen)
    while len(active):
        chosen = unigram.pick(trie, last, node, _uniform(keys[active], sample * 64 + len(steps)))
        steps.append((active, chosen))
        counts[active] += 1
        node = trie.before[chosen]
        more = np.flatnonzero(node)
        active, node = active[more], node[more]
    bounds = np.r_[0, np.cumsum(counts)]
    pieces = np.zeros(bounds[-1], np.int64)
    for step, (owner, chosen) in enumerate(steps):
        pieces[bounds[owner] + step] = chosen
    for i, chosen in long.items():
        pieces[bounds[i] : bounds[i + 1]] = chosen
    return Choices(pieces, bounds)


class _Text:
    """The search for one text's samples."""

    def __init__(self, trie: unigram.Trie, pieces: unigram.LastPieces, draws: list[Choices], first: int, last: int, key: int):
        self.trie, self.pieces, self.draws, self.first, self.last, self.key = trie, pieces, draws, first, last, key

    def _drawn(self, turn: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn for the pre-tokens from `first` on, and where each pre-token's pieces begin and end."""
        bounds = self.draws[turn].bounds[first : self.last + 1]
        return self.draws[turn].piece[bounds[0] : bounds[-1]], bounds - bounds[0]

    def _complete(self, turn: int, parent: tuple, at: int, out: frozenset) -> tuple:
        """A random member of the set that follows `parent` up to choice `at` and avoids the pieces `out` there."""
        piece, bounds = parent
        own, chosen = int(np.searchsorted(bounds, at, "right")) - 1, []
        here = int(self.trie.node[piece[at]])
        while here:
            if chosen and here >= self.trie.chains[0]:
                chosen.extend(_draw_chain(self.trie, self.pieces, here, np.array([self.key], np.uint64), turn, at, 1))
                break
            a, b = self.trie.first[here : here + 2]
            log = self.pieces.log[a:b].copy()
            if not chosen:
                log[np.array(list(out)) - a] = -np.inf
            total = np.cumsum(np.exp(log - log.max()))
            pick = int(np.searchsorted(total, total[-1] * _one_uniform(self.key, turn, at, len(chosen)), "right"))
            chosen.append(a + pick)
            here = int(self.trie.before[a + pick])
        fresh, later = self._drawn(turn, self.first + own + 1)
        return np.concatenate([piece[:at], chosen, fresh]), np.concatenate([bounds[: own + 1], later + at + len(chosen)])

    def _others(self, piece: np.ndarray, out: frozenset) -> np.ndarray:
        """Log-probability of all pieces but the chosen one at each place, and but `out` at the first."""
        begin, end = self.trie.first[self.trie.node[piece]], self.trie.first[self.trie.node[piece] + 1]
        starts = np.cumsum(end - begin) - (end - begin)
        log = self.pieces.log[np.arange((end - begin).sum()) + np.repeat(begin - starts, end - begin)]
        log[piece - begin + starts] = -np.inf
        log[np.array(list(out), int) - begin[0]] = -np.inf
        return np.logaddexp.reduceat(log, starts)

    def _departures(self, piece: np.ndarray, logs: np.ndarray, fixed: int, out: frozenset, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Choices from `fixed` on where other segmentations leave a sample, and the log-probability of those that do.

        So little probability follows the sample for long that the best
        `wanted` lie early; later choices matter only if there are fewer, and
        very unlikely ones only if there are still fewer.
        """
        reached = np.cumsum(logs)
        ruled_out = float(np.exp(self.pieces.log[list(out)]).sum()) if out else 0.0
        for end in (int(np.searchsorted(-reached, _FAR - reached[fixed], "right")), len(logs)):
            rest = -np.expm1(logs[fixed:end])
            rest[0] -= ruled_out
            open_ = np.flatnonzero(rest > 1e-6)
            if len(open_) >= wanted:
                return open_ + fixed, (reached - logs)[fixed:end][open_] + np.log(rest[open_])
        # Too small to be told from rounding in `rest`.
        others = self._others(piece[fixed:], out)
        open_ = np.flatnonzero(others > -np.inf)
        return open_ + fixed, (reached - logs)[fixed:][open_] + others[open_]

    def samples(self, k: int) -> tuple[list[tuple], float]:
        """Up to k distinct (choices, log-probability), best first, and the next perturbed score."""
        found, queue = [], []
        top, sample, fixed, out = -math.log(-math.log(_one_uniform(self.key, 1 << 20))), self._drawn(0, self.first), 0, frozenset()
        while True:
            piece = sample[0]
            logs = self.pieces.log[piece]
            found.append((sample, float(logs.sum())))
            wanted = k + 1 - len(found)
            places, mass = self._departures(piece, logs, fixed, out, wanted)
            noise = -np.log(_uniform(np.array([_mixed(self.key, len(found))], np.uint64), places))
            with np.errstate(over="ignore"):
                bounded = -np.log(math.exp(-top) + np.exp(np.minimum(-mass, 700)) * noise)
            for i in np.argsort(-bounded)[:wanted]:
                at = int(places[i])
                ruled = (out if at == fixed else frozenset()) | {int(piece[at])}
                heapq.heappush(queue, (-float(bounded[i]), len(found), at, ruled, sample))
            if len(found) == k or not queue:
                return found, -queue[0][0] if queue else -math.inf
            top, turn, fixed, out, parent = heapq.heappop(queue)
            top = -top
            sample = self._complete(len(found), parent, fixed, out)


def _token_ids(trie: unigram.Trie, piece: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Token ids of chosen pieces: pre-tokens in order, each from its first piece on."""
    return trie.piece[piece[np.repeat(bounds[:-1] + bounds[1:] - 1, np.diff(bounds)) - np.arange(len(piece))]]


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Add the text of every row's token ids."""
    pieces = np.array(unigram.load(vocabulary).pieces, object)
    for whole in batches:
        # A slice at a time, so that few decoded texts are held at once.
        for first in range(0, whole.num_rows, _DECODED_ROWS):
            batch = whole.slice(first, _DECODED_ROWS)
            column = batch.column("ids")
            flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [b"".join(pieces[flat[a:b]]).decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:])]
            texts = [t if known else None for t, known in zip(texts, column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(docs: DataFrame, vocabulary: str, samples: int = 2, seed: int = 0, with_text: bool = False) -> DataFrame:
    """Up to `samples` distinct encodings of every text, likeliest draw first.

    Columns: doc_id, sample (from 1), ids (token ids), log_prob (of this
    segmentation among all of the text) and log_inclusion (the log-probability
    that a sample of this size holds it, given the noise of the others; 0 if
    all segmentations are in the sample). Departures from a drawn segmentation
    that have less than a millionth of the probability at that place are
    sampled after it only where too few others exist. A text with fewer
    segmentations gives fewer rows; null and empty texts give one row without tokens. The sample
    depends on the seed, doc_id and text only, so repeated rows give repeated
    results. An empty table gives an empty result. `vocabulary` is the path of
    a SentencePiece model that every executor can read. `with_text` adds the
    column `text` as `decode` does, but in the same pass over the data.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = unigram.load(vocabulary)
        for batch in batches:
            keys = ta.mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            for run in ta.runs(batch.column("text")):
                found = unigram.pre_tokens(run)
                trie = unigram.build(found.words, pieces)
                last = unigram.last_pieces(trie)
                own = keys[run.first : run.first + len(run.starts)]
                text_keys = own.tolist()
                counts = np.diff(found.bounds)
                place = np.arange(len(found.rows)) - np.repeat(found.bounds[:-1], counts)
                word_keys = ta.mix(np.repeat(own, counts) + place.astype(np.uint64))
                draws = [_draw(trie, last, trie.terminal[found.rows], word_keys, s) for s in range(samples)]
                row, number, ids, log_prob, inclusion = [], [], [], [], []
                for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    if a == b:
                        chosen, bound = [((np.zeros(0, int), np.zeros(1, int)), 0.0)], -math.inf
                    else:
                        chosen, bound = _Text(trie, last, draws, a, b, text_keys[i]).samples(samples)
                    for n, (sample, log) in enumerate(chosen, 1):
                        row.append(run.first + i)
                        number.append(n)
                        ids.append(_token_ids(trie, *sample))
                        log_prob.append(log)
                        gap = log - bound
                        inclusion.append(gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 700)))))
                offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), tokens,
                     pa.array(log_prob, pa.float64()), pa.array(inclusion, pa.float64())],
                    ["doc_id", "sample", "ids", "log_prob", "log_inclusion"],
                )

    narrow = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), F.col("text").cast("string").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
    if with_text:
        return narrow.mapInArrow(lambda batches: _decoded(encoded(batches), vocabulary), schema + ", text string")
    return narrow.mapInArrow(encoded, schema)


def decode(encodings: DataFrame, vocabulary: str) -> DataFrame:
    """Add the column `text`, decoded from the token ids in `ids`; null ids give a null text."""
    plain = encodings.drop("text")
    schema = StructType([*plain.schema.fields]).add("text", StringType())
    return plain.mapInArrow(lambda batches: _decoded(batches, vocabulary), schema)
