"""Find benchmark items that leaked into documents.

An item is contained in a document when most of its word shingles occur
there, however long the document is. Items are partitioned by size. Each gets
a MinHash sketch of its smallest shingle hashes, just long enough for its size
that a document can't contain the item without holding at least one of them.
Documents are searched for sketch values, and every hit is verified by the
exact share of the item's shingles found in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm import text_arrays as ta

# Items searched for in one pass over the documents; more items take more passes.
ITEM_BYTES_PER_PASS = 32 << 20
# Words as `text_arrays.PUNCTUATION` separates them.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A character of a script that is written without spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


class ItemIndex:
    """Shingle sets and sketches of some benchmark items."""

    def __init__(self, ids: list, texts: list[str], width: int, containment: float):
        self.ids, self.sets = [], []
        for run in ta.runs(pa.array(texts, pa.string())):
            found = ta.words(run, ta.PUNCTUATION)
            values, bounds = ta.shingles(found, width)
            for i, count in enumerate(np.diff(found.bounds)):
                if count >= width:
                    self.ids.append(ids[run.first + i])
                    self.sets.append(ta.distinct(values[bounds[i] : bounds[i + 1]]))
        sizes = np.array([len(s) for s in self.sets], int)
        # Items of 2**k to 2**(k+1)-1 shingles share a sketch length: one more
        # than the shingles that the largest of them may miss.
        top = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)).astype(int) - 1
        lengths = np.floor((1 - containment) * top + 1e-9).astype(int) + 1
        sketch = [s[:n] for s, n in zip(self.sets, lengths)]
        owner = np.repeat(np.arange(len(sketch)), [len(s) for s in sketch])
        values = np.concatenate([np.zeros(0, np.uint64), *sketch])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.first_bits = np.zeros(1 << 16, bool)
        self.first_bits[(self.values >> np.uint64(48)).astype(int)] = True

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items of which some sketch value is among a document's shingles."""
        likely = shingles[self.first_bits[(shingles >> np.uint64(48)).astype(np.int32)]]
        low, high = (np.searchsorted(self.values, likely, side) for side in ("left", "right"))
        hits = [self.owner[a:b] for a, b in zip(low[high > low], high[high > low])]
        return np.unique(np.concatenate(hits)) if hits else np.zeros(0, int)


def _search(docs: DataFrame, index: ItemIndex, width: int, containment: float, kinds: tuple[str, str]) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(index)
    item_type = pa.int64() if kinds[1] in ("bigint", "int") else pa.string()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = held.value
        for batch in batches:
            rows, found_items, shared, sizes = [], [], [], []
            for run in ta.runs(batch.column("text")):
                values, bounds = ta.shingles(ta.words(run, ta.PUNCTUATION), width)
                for i in range(len(run.starts)):
                    own = values[bounds[i] : bounds[i + 1]]
                    for item in items.candidates(own):
                        wanted = items.sets[item]
                        n = int(np.isin(wanted, own).sum())
                        if n >= containment * len(wanted) - 1e-9:
                            rows.append(run.first + i)
                            found_items.append(items.ids[item])
                            shared.append(n)
                            sizes.append(len(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(found_items, item_type),
                 pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                ["doc_id", "item_id", "n_shared", "n_shingles"],
            )

    schema = f"doc_id {kinds[0]}, item_id {'bigint' if item_type == pa.int64() else 'string'}, n_shared long, n_shingles long"
    return docs.mapInArrow(search, schema)


def _units(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _by_length(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, text, kind): whether an item is searched by 'words', by 'characters' or is too 'short'."""
    spread = F.regexp_replace("text", _UNSPACED, " $0 ")
    kind = F.when(_units(F.col("text")) >= width, "words").when(_units(spread) >= 2 * width, "characters").otherwise("short")
    return benchmark.select("item_id", F.col("text").cast("string").alias("text")).select("item_id", "text", F.coalesce(kind, F.lit("short")).alias("kind"))


def too_short(benchmark: DataFrame, width: int = 5) -> DataFrame:
    """The items (item_id, text) that `find_leaks` can't search for: null or very short ones."""
    return _by_length(benchmark, width).where("kind = 'short'").drop("kind")


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: doc_id, item_id, n_shared and n_shingles (the item's distinct
    shingles of `width` words, and how many the document holds) and
    containment, their ratio, at least `containment`. Case and punctuation
    don't matter. Items with fewer words, in scripts written without spaces,
    are searched by shingles of `2 * width` characters instead. Still shorter
    items and null ones match nothing; `too_short` lists them. Nor do null
    documents. Repeated documents are each reported; repeated items too, under
    their own ids. Empty tables give an empty result.

    The benchmark is searched in blocks of bounded size, each in one pass over
    all documents.
    """
    items = _by_length(benchmark, width)
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = narrow.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    sizes = {r.kind: r.size for r in items.groupBy("kind").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    spread = F.regexp_replace("text", _UNSPACED, " $0 ")
    searches = [("words", items, narrow, width)]
    if "characters" in sizes:
        searches.append(("characters", items.withColumn("text", spread), narrow.withColumn("text", spread), 2 * width))
    found = None
    for kind, wanted, texts, length in searches:
        passes = 1 + (sizes.get(kind) or 0) // ITEM_BYTES_PER_PASS
        for block in range(passes):
            part = wanted.where((F.col("kind") == kind) & (F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == block))
            rows = part.collect()  # one block: about ITEM_BYTES_PER_PASS
            index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], length, containment)
            leaks = _search(texts, index, length, containment, kinds)
            found = leaks if found is None else found.unionByName(leaks)
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, width, containment).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
