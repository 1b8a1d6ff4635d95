"""Word, shingle and byte-string hashing over whole batches of texts.

Texts are laid end to end in one byte array with a line feed after each, so
numpy hashes every word or byte string of a batch in a few passes. A string's
hash is a difference of prefix sums of `value[byte] * BASE**position`, scaled
back by `BASE**-start` (all modulo 2**64), then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes; a longer text is a run
# of its own.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20240501)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Separators for comparing wording only: all ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, RUN_BYTES + (1 << 16))
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.cumprod(have)
        if n <= 8 * RUN_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Run:
    """Some texts of a batch: rows first..first+len(starts), as one byte array."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[Run]:
    """Split a string column into runs of whole texts; null counts as empty."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = total[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        # Only this run's texts are copied, not the whole column.
        part = [t or b"" for t in column.slice(first, last - first).cast(pa.large_binary()).to_pylist()]
        ends = total[first:last] - before - 1
        yield Run(first, np.frombuffer(b"\n".join(part) + b"\n", np.uint8), ends - sizes[first:last] + 1, ends)
        first = last


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes starts[i]..ends[i] for every i."""
    scaled = (sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts]
    return mix(scaled + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    # Word range of each text: bounds[i]..bounds[i + 1].
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return string_hashes(self.sums, self.starts, self.ends)


def words(run: Run, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of a run, compared with A-Z in lower case."""
    gap = separators[run.data]
    gap[run.ends] = True
    change = np.flatnonzero(np.diff(np.r_[True, gap, True]))
    starts, ends = change[0::2], change[1::2]
    if len(starts) > len(ends):
        starts = starts[:-1]
    return Words(starts, ends, prefix_sums(LOWER[run.data]), np.searchsorted(starts, np.r_[run.starts, len(run.data)]))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words, and each text's range in them.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words gives none.
    """
    each = found.hashes()
    counts = np.diff(found.bounds)
    total = len(each)
    rolled = np.zeros(max(0, total - width + 1), np.uint64)
    for j in range(width):
        rolled += each[j : j + len(rolled)] * _PLACES[j]
    rolled = mix(rolled)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(n)]
    # Position of each text's first word, then consecutive starts.
    at = np.repeat(found.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    whole = counts >= width
    out = np.empty(bounds[-1], np.uint64)
    full = np.repeat(whole, n)
    out[full] = rolled[at[full]]
    for i in np.flatnonzero(~whole & (counts > 0)):
        own = each[found.bounds[i] : found.bounds[i + 1]]
        out[bounds[i]] = mix((own * _PLACES[: len(own)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]
    return out, bounds


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
