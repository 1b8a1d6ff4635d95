"""Groups of documents whose word n-grams overlap (Jaccard similarity join).

Overlaps are counted as a sparse matrix product of the document by n-gram
incidence matrix with itself, done only for blocks of rows that can reach the
threshold and by blocks of columns: after each column block, pairs are
discarded whose sizes no longer allow enough overlap.

Rows that agree on a group of n-grams belong to one block of rows. The hash range of
n-grams is cut into ranges, and the smallest hashes of a range form a key. A
small set has more ranges than similar sets can differ in, so that they agree
on a whole range. That range may be empty and give no key, so small sets are cut
again by other hashes. For larger sets the number of ranges is chosen. Either
way, similar sets miss each other with a probability below 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text_arrays as ta
from hirescope.llm.components import components, smallest_linked
from hirescope.llm.storage import stored

KEY_GRAMS = 3
# Largest probability that similar sets share no key.
MISSED = 1e-9
# Size of a column block, and of a tile of rows.
COLUMNS = 4096
TILE_ROWS = 1024
TILE_GRAMS = 1 << 20


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least percent / 100, in integer arithmetic."""

    percent: int

    def needed(self, n_a, n_b):
        """Smallest overlap with which sets of these sizes link."""
        return -(-(self.percent * (n_a + n_b)) // (100 + self.percent))

    @property
    def large_ranges(self) -> int:
        agree = (self.percent / 100) ** KEY_GRAMS
        return int(np.ceil(np.log(MISSED) / np.log(1 - agree)))

    def _repeats(self, low: int, high: int, differ: int, ranges: int) -> int:
        """How often to cut sets that share low..high n-grams and differ in up to `differ`.

        They miss each other in one cut if all they share falls into ranges
        that also hold a difference.
        """
        # Probability of each number of ranges with a difference, for `apart` differences.
        taken, apart, missed = np.eye(1, ranges + 1)[0], 0, 0.0
        share = np.arange(ranges + 1) / ranges
        for overlap in range(low, high + 1):
            while apart < min(differ, overlap * (100 - self.percent) // self.percent):
                taken = taken * share + np.r_[0, taken[:-1] * (1 - share[:-1])]
                apart += 1
            missed = max(missed, float(taken @ share**overlap))
        return int(np.ceil(np.log(MISSED) / np.log(missed))) if missed else 1

    @cache
    def bands(self) -> tuple[tuple[int, int, int, int], ...]:
        """(smallest size, largest size, ranges, cuts); a pair that can link shares a band.

        A band reaches below its predecessor's largest size by what the
        threshold allows. The last one has no end and uses KEY_GRAMS hashes a range.
        """
        out, low = [], 1
        while True:
            high = max(low, low * 3 // 2)
            differ = (100 - self.percent) * 2 * high // (100 + self.percent)
            reach = -(-self.percent * low // 100)
            if differ + 3 > self.large_ranges:
                return (*out, (reach, 1 << 62, self.large_ranges, 1))
            out.append((reach, high, differ + 3, self._repeats(reach, high, differ, differ + 3)))
            low = high + 1


def block_keys(grams: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Keys of a set of n-gram hashes, given sorted; similar sets share at least one."""
    keys = [np.zeros(0, np.uint64)]
    bands = threshold.bands()
    own_bands = [(i, *band[2:]) for i, band in enumerate(bands) if band[0] <= len(grams) <= band[1]]
    for cut in range(max((repeats for *_, repeats in own_bands), default=0)):
        if cut:
            grams = np.sort(ta.mix(grams + np.uint64(cut)))
        sums = np.r_[np.uint64(0), np.cumsum(ta.mix(grams ^ np.uint64(0x5851F42D4C957F2D)))]
        for i, ranges, repeats in own_bands:
            if cut < repeats:
                limits = (np.arange(1, ranges) * ((1 << 64) // ranges)).astype(np.uint64)
                at = np.r_[0, np.searchsorted(grams, limits), len(grams)]
                ends = np.minimum(at[1:], at[:-1] + KEY_GRAMS) if i == len(bands) - 1 else at[1:]
                own = np.flatnonzero(ends > at[:-1])
                keys.append(ta.mix(sums[ends[own]] - sums[at[own]] + (own + 1000 * i).astype(np.uint64)))
    return np.concatenate(keys)


def _gram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for run in ta.runs(column):
        values, bounds = ta.shingles(ta.words(run), width)
        for i in range(len(run.starts)):
            yield ta.distinct(values[bounds[i] : bounds[i + 1]])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _sketches(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Per row: doc_id, n_shingles, set_id (equal for equal sets) and its block keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for grams in _gram_sets(batch.column("text"), width):
                sizes.append(len(grams))
                ids.append(np.array([grams.sum(dtype=np.uint64), ta.mix(grams).sum(dtype=np.uint64)]).tobytes())
                keys.append(block_keys(grams, threshold))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), _lists(keys)],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, keys array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(list(_gram_sets(batch.column("text"), width)))], ["doc_id", "grams"]
            )

    return docs.mapInArrow(sets, "doc_id long, grams array<long>")


def similar_rows(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Which of the sets `first` reach the threshold with which of the sets `second`.

    Multiplies the two incidence matrices by blocks of columns and adds up the
    overlaps. After each block only rows stay that still have a partner they
    can reach it with. N-grams that no other set holds need no column.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    column = (np.cumsum(holders > 1) - 1)[column][shared]
    row = np.repeat(np.arange(len(sets)), sizes)[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    left = np.bincount(row, minlength=len(sets))
    needed = threshold.needed(sizes[first][:, None], sizes[second])
    count = np.zeros(needed.shape, np.float32)
    ends = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + COLUMNS + 1, COLUMNS))
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        open_ = count + np.minimum(left[first][:, None], left[second]) >= needed
        rows, others = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
        if not len(rows):
            break
        block = np.zeros((len(sets), min(COLUMNS, column[-1] + 1 - i * COLUMNS)), np.float32)
        block[row[a:b], column[a:b] - i * COLUMNS] = 1
        count[np.ix_(rows, others)] += block[first[rows]] @ block[second[others]].T
        left -= np.bincount(row[a:b], minlength=len(sets))
    return count >= needed


def _links(units: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) that connect the similar rows of every unit.

    `units` is sorted by unit; both sides of a unit are tiles of a bounded size.
    """

    def compare(ids: list[int], sides: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ids, sides = np.array(ids), np.array(sides)
        first = np.flatnonzero(sides == sides.min())
        second = np.flatnonzero(sides == sides.max())
        match = similar_rows(sets, first, second, threshold)
        low, other_low = smallest_linked(match, ids[first], ids[second])
        a, b = np.r_[low, other_low], np.r_[ids[first], ids[second]]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, ([], [], [])
        for batch in batches:
            units_, rows, sides = (batch.column(c).to_pylist() for c in ("unit", "row", "side"))
            for key, *values in zip(units_, rows, sides, _values(batch.column("grams"))):
                if key != unit:
                    if unit is not None:
                        yield compare(*held)
                    unit, held = key, ([], [], [])
                for part, value in zip(held, values):
                    part.append(value)
        if unit is not None:
            yield compare(*held)

    return units.mapInArrow(links, "a long, b long")


def _values(column: pa.Array) -> list[np.ndarray]:
    flat, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return [flat[i:j].copy() for i, j in zip(offsets[:-1], offsets[1:])]


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their sets of `width`-word
    shingles is at least percent / 100; component_id is the smallest doc_id
    that links reach. Words are runs of non-blank characters, with A-Z in
    lower case. A text with fewer words is one shingle. A null, empty or blank
    text has none and links with nothing. A row without a doc_id has neither
    group nor links; rows that share a doc_id count as one document. Repeated
    rows give repeated results; an empty table gives an empty one.

    Tables that grow with the documents are joined by shuffles, never broadcast.
    Spark would do so by the size of compressed files, and by counting one key
    for a whole list of them.
    """
    threshold = Threshold(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(_sketches(texts, width, threshold), "sketches")
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one row of the matrix, however many copies there are.
    rows = usable.groupBy("set_id").agg(F.min("doc_id").alias("row"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    rows = stored(rows, "rows")
    members = rows.select("row", F.explode("keys").alias("key"))
    lowest = members.groupBy("key").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b").select("key", "a")
    blocks = components(members.join(lowest.hint("merge"), "key").select("a", F.col("row").alias("b")).distinct())
    blocks = stored(blocks.select(F.col("node").alias("row"), F.col("component").alias("block")).join(rows.select("row", "n").hint("merge"), "row"), "blocks")

    # A large block is cut into tiles, and every two of its tiles make a unit of work.
    tiles = blocks.groupBy("block").agg(
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("n") / TILE_GRAMS)).cast("int").alias("tiles")
    )
    # Few blocks are large, so only these are sent to every task.
    cut = blocks.join(F.broadcast(tiles.where("tiles > 1")), "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    side = F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int")
    units = cut.withColumn("side", side).select(
        "row", "block", "side", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    )
    units = units.select(
        F.struct("block", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j")).alias("unit"), "row", "side"
    )
    sets = _sets(texts.join(blocks.select(F.col("row").alias("doc_id")).hint("merge"), "doc_id", "left_semi"), width)
    units = units.join(sets.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "row").hint("merge"), "row")
    # Stored, so that no task needs a second Python process to connect the links.
    links = stored(_links(units.repartition("unit").sortWithinPartitions("unit"), threshold), "similar")

    copies = usable.join(rows.select("set_id", "row").hint("merge"), "set_id").select(F.col("row").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(groups.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group, with all its columns.

    Documents without words and rows without a doc_id are all kept.
    """
    groups = similar_groups(docs, width, percent)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
