"""A trie of conversations: which beginnings they share, and what sharing saves.

The trie is built like a van Emde Boas tree, by cutting at half depth. Sequences
are cut in the middle, each cut prefix gets a name, and the halves above and
below are cut again, all at once; a lower half is named under its cut prefix.
Totals go the other way: each lower forest adds its sum to the nodes of the
upper half on the way to the root, for blocks of doubling height. So both take
a number of steps logarithmic in the longest conversation.

A node is known by its depth and the smallest conversation below it, whose turn
at that depth is the node's last one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import stored
from hirescope.llm.text_arrays import mix

# Halves are cut inside one task below this height, across tasks above it.
PIECE_BITS = 6
PIECE = 1 << PIECE_BITS
_NODE = ["depth", "name1", "name2"]


@dataclass(frozen=True)
class Trie:
    """`nodes`: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_words).

    `ends`: (conv_id, depth, member) for every conversation, with the node where it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, name1, name2, n_words): every turn with its place 1, 2, ... and a 120-bit name.

    Turns are ordered by `turn`, null first, then by role, the text's first 64
    characters and the name, so tied turns have a fixed order. Null roles and
    texts count as empty, repeated rows as repeated turns; rows without
    conv_id belong to no conversation. The rows are sorted across all tasks,
    so one very long conversation is spread over several.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("head"),
        *(F.conv(F.substring(digest, start, 15), 16, 10).cast("long").alias(name) for start, name in ((1, "name1"), (16, "name2"))),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
    )
    # The row's number tells equal rows apart, so that they too can be spread.
    order = ["conv_id", "turn", "role", "head", "name1", "name2", "row"]
    turns = stored(turns, "turns").withColumn("row", F.monotonically_increasing_id())
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", "name1", "name2", "n_words"
    )
    numbered = stored(ordered.mapInArrow(_number, "part int, conv_id long, name1 long, name2 long, n_words long, position long"), "numbered")
    # A conversation that starts in an earlier part goes on counting there: one row per part.
    last = F.max(F.struct("conv_id", "position"))
    parts = numbered.groupBy("part").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("part").collect()
    carried, before = [], (None, 0)
    for row in parts:
        seen = before[1] if before[0] == row.first else 0
        carried.append((row.part, row.first, seen))
        before = (row.last.conv_id, row.last.position + (seen if row.last.conv_id == row.first else 0))
    starts = F.broadcast(conversations.sparkSession.createDataFrame(carried, "part int, conv_id long, seen long"))
    position = F.col("position") + F.coalesce("seen", F.lit(0))
    return numbered.join(starts, ["part", "conv_id"], "left").select("conv_id", position.alias("position"), "name1", "name2", "n_words")


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the rows of each conversation in sorted rows."""
    last, seen = None, 0
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        if len(ids):
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            position = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
            if ids[0] == last:
                position[: starts[1] if len(starts) > 1 else None] += seen
            last, seen = ids[-1], position[-1]
            yield batch.append_column("position", pa.array(position))


def _name_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the turns' names in each piece by the names of the prefixes that they end."""
    for batch in batches:
        pieces = batch.column("turns")
        turns = pieces.flatten()
        sizes = pieces.value_lengths().to_numpy()
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.arange(len(turns)) - starts
        names = [turns.field(f"name{i}").to_numpy().astype(np.uint64) for i in (1, 2)]
        for level in range(PIECE_BITS):
            lower = np.flatnonzero(place >> level & 1)
            cut = starts[lower] + (place[lower] >> level << level) - 1
            for name in names:
                name[lower] = mix(mix(name[cut]) + name[lower])
        columns = [
            pa.array(np.repeat(batch.column("conv_id").to_numpy(), sizes)),
            turns.field("position"), *(pa.array(n.view(np.int64)) for n in names), turns.field("n_words"),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "position", "name1", "name2", "n_words"])


def name_prefixes(turns: DataFrame, longest: int) -> DataFrame:
    """Replace each turn's name by that of the whole prefix that it ends.

    The last prefixes of full pieces form shorter sequences, which are named
    the same way and then name what hangs below them.
    """
    piece = F.shiftright(F.col("position") - 1, PIECE_BITS)
    turn = F.struct("position", "name1", "name2", "n_words")
    pieces = turns.groupBy("conv_id", piece.alias("piece")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    schema = "conv_id long, position long, name1 long, name2 long, n_words long"
    named = pieces.select("conv_id", "turns").mapInArrow(_name_halves, schema)
    if longest <= PIECE:
        return named
    named = stored(named, "pieces")
    cuts = named.where(F.col("position") % PIECE == 0).withColumn("position", F.shiftright("position", PIECE_BITS))
    above = name_prefixes(cuts, longest >> PIECE_BITS).select(
        "conv_id", F.col("position").alias("piece"), F.col("name1").alias("above1"), F.col("name2").alias("above2")
    )
    under = [F.when(F.col(f"above{i}").isNull(), F.col(f"name{i}")).otherwise(F.xxhash64(f"above{i}", f"name{i}")).alias(f"name{i}") for i in (1, 2)]
    return named.withColumn("piece", piece).join(above, ["conv_id", "piece"], "left").select("conv_id", "position", *under, "n_words")


def _graft(totals: DataFrame, tops: DataFrame, level: int) -> DataFrame:
    """Add the sums of the lower halves of blocks of 2**(level + 1) depths to their upper halves.

    `tops` says which node a conversation passes at each depth. Its rows are
    looked up in stretches of bounded length.
    """
    height, place = 1 << level, F.col("depth") - 1
    stretch = min(level + 1, PIECE_BITS)
    lower = totals.where(place % (2 * height) == height).select(
        "conv_id", F.col("depth").alias("cut"), "leaves", "saved",
        F.explode(F.sequence(F.shiftright(place - height, stretch), F.shiftright(place - 1, stretch))).alias("stretch"),
    )
    upper = tops.withColumn("stretch", F.shiftright(place, stretch))
    sums = upper.join(lower, ["conv_id", "stretch"]).where((F.col("depth") < F.col("cut")) & (F.col("depth") >= F.col("cut") - height))
    grown = totals.unionByName(sums.select(F.col("top").alias("conv_id"), "depth", "leaves", "saved"))
    return stored(grown.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "totals")


def build_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """The trie of numbered turns; `conversations` (conv_id) names all conversations, also those without turns.

    Every conversation belongs to the root, at depth 0. Without conversations
    there is no root either, and the result is empty.
    """
    spark = turns.sparkSession
    conversations = conversations.select("conv_id").distinct()
    longest = turns.agg(F.max("position")).first()[0] or 0
    paths = stored(name_prefixes(turns, longest).withColumnRenamed("position", "depth"), "paths")
    nodes = stored(paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words")
    ), "nodes")
    # Below a node of one conversation there is nothing but its own turns, so only shared nodes are followed further.
    shared = nodes.where("n_convs > 1").select(*_NODE, F.col("conv_id").alias("top"))
    tops = stored(paths.join(shared, _NODE).select("conv_id", "depth", "top"), "tops")
    everyone = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    above = tops.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent_conv_id"))
    parent = F.when(F.col("depth") == 1, F.lit(everyone.conv_id)).otherwise(F.coalesce("parent_conv_id", "conv_id"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left").withColumn("parent_conv_id", parent)
    nodes = stored(nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_words"), "nodes")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone")
    )
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").na.fill(0, ["n_children", "lone"]), "nodes")

    totals = nodes.where("n_convs > 1").select(
        "conv_id", "depth",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"),
    )
    deepest = totals.agg(F.max("depth")).first()[0] or 0
    totals = reduce(lambda sums, level: _graft(sums, tops, level), range(max(0, deepest - 1).bit_length()), totals)
    nodes = nodes.join(totals, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_words"),
    )
    nodes = stored(nodes, "nodes")
    first = nodes.where("depth = 1").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_words").alias("saved")).first()
    root = [(everyone.conv_id, 0, None, everyone.n_convs, first.n, first.leaves or 1, first.saved or 0)] if everyone.n_convs else []

    lengths = conversations.join(turns.groupBy("conv_id").agg(F.max("position").alias("depth")), "conv_id", "left").na.fill(0, ["depth"])
    end = F.when(F.col("depth") == 0, F.lit(everyone.conv_id)).otherwise(F.coalesce("top", "conv_id"))
    ends = lengths.join(tops, ["conv_id", "depth"], "left").select(end.alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return Trie(nodes.unionByName(spark.createDataFrame(root, nodes.schema)), ends)


def conversation_trie(conversations: DataFrame) -> Trie:
    """The trie of a table of turns (conv_id, turn, role, text); other columns are ignored."""
    turns = numbered_turns(conversations)
    return build_trie(turns, turns)


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the digest of the ids that end at a node, ascending and joined by commas.

    Ids are joined in blocks of at most 65,536 neighbouring numbers, which then
    pass through the hash in order, so no node's ids are ever held together.
    """
    blocks = ends.groupBy("conv_id", "depth", F.shiftright("member", 16).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids")
    )
    ordered = blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "depth", "ends_sha256"]
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
