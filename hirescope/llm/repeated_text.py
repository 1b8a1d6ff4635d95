"""Removal of long byte strings that occur more than once in a corpus.

Every window of `min_bytes` bytes has an anchor: the byte string inside it with
the smallest hash. Equal windows have equal anchors, so only the pieces of text
around anchors that occur twice are compared, each anchor's pieces in one place.

There the pieces are sorted into a suffix array and its Burrows-Wheeler
transform. Common prefixes of neighbouring suffixes are derived breadth-first
in the order of their length: extending every interval of suffixes by one byte
to the left turns the boundaries at length n into those at length n + 1. After
`min_bytes` rounds, suffixes without a boundary between them share a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text_arrays as ta
from hirescope.llm.storage import stored

ANCHOR_BYTES = 32
# Pieces are sorted together in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
# Anchors with more pieces than this are compared window by window instead.
MAX_PIECES = 500_000
# Between pieces; no UTF-8 text holds this byte.
_GAP = 0xFF


def pieces(run: ta.Run, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a run by anchor: for each piece its text, first and last window start, anchor place and hash."""
    width = size - ANCHOR_BYTES + 1
    n = len(run.data) - ANCHOR_BYTES + 1
    if n < width:
        return (np.zeros(0, int),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(n)
    hashes = ta.string_hashes(ta.prefix_sums(run.data), at, at + ANCHOR_BYTES)
    # The place in the low bits settles ties in favour of the first.
    bits = np.uint64(n.bit_length())
    ranked = np.full(-(-n // width) * width, ~np.uint64(0))
    ranked[:n] = (hashes >> bits << bits) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(backward[: n - width + 1], forward[width - 1 : n])
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(run.starts)), run.ends - run.starts + 1)[: len(anchor)]
    inside = at[: len(anchor)] + size <= run.ends[text]
    code = np.where(inside, anchor, -1)
    change = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[change[1:], len(code)] - 1
    own = code[change] >= 0
    first = change[own]
    return text[first], first, last[own], code[first], hashes[code[first]]


def _suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the `length` bytes that follow, by multiplying the length compared."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    known = 8
    while True:
        order = np.argsort(key)
        ranks = np.cumsum(np.r_[1, key[order[1:]] != key[order[:-1]]])
        if known >= length or ranks[-1] == len(data):
            return order
        rank = np.empty(len(data), np.uint64)
        rank[order] = ranks
        # As many ranks of consecutive stretches as fit in one key.
        bits = int(ranks[-1]).bit_length()
        key = np.zeros(len(data), np.uint64)
        for i in range(parts := 64 // bits):
            key <<= np.uint64(bits)
            key[: max(0, len(data) - i * known)] |= rank[i * known :]
        known *= parts


def repeated_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Which positions of `data` start `size` bytes that also start elsewhere in it.

    Bytes with the value _GAP separate texts; no window may hold one.
    """
    n = len(data)
    order = _suffix_order(data, size)
    transform = data[order - 1]
    # Rank of each suffix's own continuation: the transform sorted by byte, in order.
    follow = np.argsort(transform, kind="stable").astype(np.int32)
    back = np.empty(n, np.int32)
    back[follow] = np.arange(n, dtype=np.int32)
    # Suffix k and k - 1 differ within the first bytes where boundary[k] is set.
    boundary = np.r_[True, data[order[1:]] != data[order[:-1]]]
    new = np.flatnonzero(boundary)
    # Where the continuations of k - 1 and k are neighbours, one boundary parts
    # them; else any boundary does that lies in the interval between them.
    near = np.r_[False, follow[1:] - follow[:-1] == 1]
    wide = np.flatnonzero(~boundary & ~near)
    for _ in range(1, size):
        if not len(new):
            break
        extended = back[new]
        extended = extended[near[extended] & ~boundary[extended]]
        parted = np.searchsorted(new, follow[wide - 1], "right") < np.searchsorted(new, follow[wide], "right")
        new = np.sort(np.r_[extended, wide[parted]])
        wide = wide[~parted]
        boundary[new] = True
    open_ = np.flatnonzero(~boundary)
    out = np.zeros(n, bool)
    out[order[open_]] = out[order[open_ - 1]] = True
    gaps = np.r_[0, np.cumsum(data == _GAP)]
    whole = np.zeros(n, bool)
    whole[: max(0, n - size + 1)] = gaps[size:] == gaps[: max(0, n - size + 1)]
    return out & whole


def _stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    change = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
    return change[0::2], change[1::2]


def marked_windows(found: list[tuple[int, int, bytes]], size: int) -> list[np.ndarray]:
    """For each distinct piece (anchor, anchor's place in it, bytes), which of its windows another piece holds.

    Pieces that are too many for one suffix array are divided: equal windows
    lie at the same distance from their anchor, so windows are split by that
    distance, and pieces by the bytes that all windows of a part have in common.
    """
    marks = [np.zeros(len(piece) - size + 1, bool) for _, _, piece in found]

    def windows(i: int, low: int, high: int) -> tuple[int, int]:
        lead = found[i][1]
        return max(0, low + lead), min(len(marks[i]), high + lead)

    todo = [(list(range(len(found))), ANCHOR_BYTES - size, 1)]
    while todo:
        own, low, high = todo.pop()
        if high - low == 1:
            for i in own:
                marks[i][low + found[i][1]] = True
            continue
        spans = [windows(i, low, high) for i in own]
        if sum(b - a + size for a, b in spans) <= 2 * BLOCK_BYTES:
            data = b"\xff".join(found[i][2][a : b + size - 1] for i, (a, b) in zip(own, spans)) + b"\xff"
            repeated, at = repeated_windows(np.frombuffer(data, np.uint8), size), 0
            for i, (a, b) in zip(own, spans):
                marks[i][a:b] |= repeated[at : at + b - a]
                at += b - a + size
            continue
        middle = (low + high) // 2
        for part in ((low, middle), (middle, high)):
            alike: dict[tuple[int, bytes], list[int]] = {}
            for i in own:
                anchor, lead, piece = found[i]
                a, b = windows(i, *part)
                if a < b:
                    alike.setdefault((anchor, piece[part[1] - 1 + lead : part[0] + lead + size]), []).append(i)
            todo += [(group, *part) for group in alike.values() if len(group) > 1]
    return marks


def _anchors(texts: DataFrame, size: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
            for run in ta.runs(batch.column("text")):
                text, _, _, _, anchors = pieces(run, size)
                found.append(anchors)
                counts.append(np.bincount(text, minlength=len(run.starts)))
            offsets = np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("place", "key", "n_bytes", "whole_sha256")), column],
                ["place", "key", "n_bytes", "whole_sha256", "anchors"],
            )

    return texts.mapInArrow(scan, "place long, key binary, n_bytes long, whole_sha256 string, anchors array<long>")


def _cut(texts: DataFrame, size: int) -> DataFrame:
    """Pieces of text around the wanted anchors: anchor, whether it is frequent, text key, start, the anchor's place in the piece, and bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "often", "key", "start", "lead", "piece"]
        for batch in batches:
            wanted, often = (batch.column(c).to_pylist() for c in ("anchors", "often"))
            for run in ta.runs(batch.column("text")):
                text, first, last, places, anchors = pieces(run, size)
                bounds, data = np.searchsorted(text, np.arange(len(run.starts) + 1)), run.data.tobytes()
                rows = []
                for i in range(len(run.starts)):
                    own = slice(bounds[i], bounds[i + 1])
                    hashes = anchors[own].view(np.int64)
                    chosen = np.flatnonzero(np.isin(hashes, wanted[run.first + i])) + bounds[i]
                    frequent = set(often[run.first + i])
                    start, key = int(run.starts[i]), batch.column("key")[run.first + i].as_py()
                    found = (x[chosen].tolist() for x in (first, last, places, anchors.view(np.int64)))
                    for a, b, place, anchor in zip(*found):
                        rows.append((anchor, anchor in frequent, key, a - start, place - a, data[a : b + size]))
                columns = list(zip(*rows)) or [()] * 6
                kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.mapInArrow(cut, "anchor long, often boolean, key binary, start long, lead long, piece binary")


_SPANS = "key binary, first long, last long"


def _spans(rows: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["key", "first", "last"])


def _compared(found: DataFrame, size: int) -> DataFrame:
    """Repeated spans (key, first, last byte excluded) among pieces with the same anchor."""

    def block(held: dict[tuple[int, int, bytes], list[tuple[bytes, int]]]) -> pa.RecordBatch:
        marks = marked_windows([(anchor, lead, piece) for anchor, lead, piece in held], size)
        rows = []
        for windows, places in zip(marks, held.values()):
            if len(places) > 1:
                windows[:] = True
            for a, b in zip(*_stretches(windows)):
                rows += [(key, start + int(a), start + int(b) + size - 1) for key, start in places]
        return _spans(rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, last = {}, 0, None
        columns = ("anchor", "lead", "piece", "key", "start")
        for batch in batches:
            for anchor, lead, piece, key, start in zip(*(batch.column(c).to_pylist() for c in columns)):
                if anchor != last and total >= BLOCK_BYTES:
                    yield block(held)
                    held, total = {}, 0
                last = anchor
                places = held.setdefault((anchor, lead, piece), [])
                total += 0 if places else len(piece) + 1
                places.append((key, start))
        if held:
            yield block(held)

    rows = found.where("NOT often").select("anchor", "lead", "piece", "key", "start")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _SPANS)


def _counted(found: DataFrame, size: int) -> DataFrame:
    """The same for frequent anchors: windows that occur twice, by counting their digests.

    Counts are added up before the shuffle, so no task gathers an anchor's pieces.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in ta.runs(batch.column("piece"), ta.RUN_BYTES // 4):
                n = np.maximum(run.ends - run.starts - size + 1, 0)
                piece = np.repeat(np.arange(len(n)), n)
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                begin = run.starts[piece] + offset
                hashes = ta.string_hashes(ta.prefix_sums(run.data), begin, begin + size).view(np.int64)
                rows = pa.array(piece + run.first)
                start = batch.column("start").to_numpy()[piece + run.first] + offset
                yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("key").take(rows), pa.array(start)], ["window", "key", "first"])

    rows = found.where("often").select("key", "start", "piece").mapInArrow(windows, "window long, key binary, first long")
    twice = rows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return rows.join(twice, "window").select("key", "first", (F.col("first") + size).alias("last"))


def _removed(texts: DataFrame) -> DataFrame:
    """Per text key: bytes removed, maximal runs removed, digest of the rest, and the rest as text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "spans"))):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, [s["first"] for s in spans], 1)
                np.add.at(depth, [s["last"] for s in spans], -1)
                gone = np.cumsum(depth[:-1]) > 0
                rest = data[~gone].tobytes()
                rows.append((key, int(gone.sum()), len(_stretches(gone)[0]), hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "gone", "runs", "sha256", "rest"])

    return texts.mapInArrow(remove, "key binary, gone long, runs long, sha256 string, rest string")


def _text_columns() -> list:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("place"), F.unhex(F.md5(text)).alias("key"), text.alias("text")]


def _analysed(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, DataFrame]:
    """One row for each document (place, key, n_bytes, whole_sha256), and what was removed by text key.

    Equal texts are analysed once; all of such a text is repeated.
    """
    texts = docs.select(*_text_columns())
    measured = texts.withColumns({"n_bytes": F.octet_length("text").cast("long"), "whole_sha256": F.sha2("text", 256)})
    scanned = stored(_anchors(measured, min_bytes), "anchors")
    distinct = stored(
        scanned.groupBy("key").agg(F.count("*").alias("copies"), F.min("place").alias("place"), F.first("anchors").alias("anchors")), "texts"
    )
    exploded = distinct.select("key", F.explode("anchors").alias("anchor"))
    repeated = exploded.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = exploded.join(repeated, "anchor").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("n") > MAX_PIECES, F.col("anchor"))).alias("often")
    )
    wanted = wanted.join(distinct.select("key", "place"), "key")
    chosen = stored(texts.join(wanted, ["place", "key"]).dropDuplicates(["place", "key"]), "chosen")
    found = stored(_cut(chosen, min_bytes), "pieces")
    spans = _compared(found, min_bytes).unionByName(_counted(found, min_bytes))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    removed = stored(_removed(chosen.select("key", "text").join(spans, "key")), "removed")
    return scanned.drop("anchors"), distinct.select("key", "copies").join(removed, "key", "left")


def repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Texts count as UTF-8 bytes. Removed is every byte of a string of
    `min_bytes` bytes that also starts anywhere else, in the same document or
    another; matches don't cross documents. n_spans counts the maximal removed
    runs, and kept_sha256 is the digest of the remaining bytes. Null and empty
    texts have nothing to remove. Repeated rows are documents of their own, so
    both lose what they share. An empty table gives an empty result.
    """
    scanned, removed = _analysed(docs, min_bytes)
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= min_bytes)
    return scanned.join(removed.drop("rest"), "key").select(
        F.when(F.col("place") != -1, F.col("place")).alias("doc_id"),
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("gone", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copied, 1).otherwise(F.coalesce("runs", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("sha256", "whole_sha256")).alias("kept_sha256"),
    )


def remove_repeated(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """The documents, with all their columns, without the bytes that `repeated_bytes` counts.

    A character that is cut in the middle goes too. Null texts stay null.
    """
    _, removed = _analysed(docs, min_bytes)
    _, key, text = _text_columns()
    # One column, under a name that the documents don't have.
    name = "_changed" + "_" * max(map(len, docs.columns))
    changed = removed.where("copies > 1 OR gone > 0").select(F.struct("key", "copies", "rest").alias(name))
    copied = (F.col(f"{name}.copies") > 1) & (F.octet_length(text) >= min_bytes)
    new = F.when(copied & F.col("text").isNotNull(), "").otherwise(F.coalesce(f"{name}.rest", "text"))
    return docs.join(changed, key == F.col(f"{name}.key"), "left").withColumn("text", new).select(*docs.columns)
