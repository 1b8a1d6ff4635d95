"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length one and rotated, and their coordinates are split
into blocks. Two vectors whose cosine is high lie close together, so in at
least one block they lie within that block's proportional share of the squared
distance. Each block is joined by itself: vectors are sorted into tiles, tiles
that are too far apart in the block are skipped, and the others are compared
by matrix products. What a block lets through is verified on whole vectors in
double precision, so the join misses nothing and links nothing below the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.components import components, smallest_linked
from hirescope.llm.storage import stored

BLOCKS = 4
TILE_ROWS = 4096
# Tiles are filled by tasks of about this many tiles, so that few stay partly empty.
_TILES_PER_TASK = 8
_STRIPE = 256
_TILE_DDL = "dims int, tile long, low array<double>, high array<double>, ids binary, copies binary, vectors binary"


@lru_cache(maxsize=8)
def _rotation(dims: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def _cuts(dims: int) -> np.ndarray:
    """Where blocks begin and end; short vectors have fewer blocks that hold anything."""
    return np.linspace(0, dims, BLOCKS + 1).round().astype(int)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the first rotated coordinate of every block, by which tiles are sorted."""
    for batch in batches:
        rows = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
        leads = [(_unit(v[None]) @ _rotation(len(v))[:, np.minimum(_cuts(len(v))[:-1], len(v) - 1)])[0].tolist() for v in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leads, pa.list_(pa.float64()))], [*batch.schema.names, "leads"])


def _tiles(rows: DataFrame, count: int, block: int) -> DataFrame:
    """Vectors of one block's neighbourhoods, packed into rows of at most TILE_ROWS vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def tile(dims: int) -> pa.RecordBatch:
            ids, copies, vectors = zip(*held.pop(dims))
            vectors = np.array(vectors, float)
            a, b = _cuts(dims)[block : block + 2]
            part = _unit(vectors) @ _rotation(dims)[:, a:b]
            columns = [[dims], [min(ids)], [part.min(0).tolist()], [part.max(0).tolist()],
                       [np.array(ids, np.int64).tobytes()], [np.array(copies, np.int64).tobytes()], [vectors.tobytes()]]
            kinds = [pa.int32(), pa.int64(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [x.split()[0] for x in _TILE_DDL.split(", ")])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("row", "copies", "embedding"))):
                group = held.setdefault(len(row[2]), [])
                group.append(row)
                if len(group) == TILE_ROWS:
                    yield tile(len(row[2]))
        for dims in list(held):
            yield tile(dims)

    lead = F.col("leads")[block]
    ordered = rows.select("row", "copies", "embedding", lead.alias("lead")).repartitionByRange(
        1 + count // (_TILES_PER_TASK * TILE_ROWS), "lead"
    ).sortWithinPartitions("lead")
    return ordered.drop("lead").mapInArrow(pack, _TILE_DDL).withColumn("block", F.lit(block))


@lru_cache(maxsize=2)
def _read_tile(file: str, block: int, dims: int, tile: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, numbers of copies and vectors of a stored tile."""
    store, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    own = [("block", "=", block), ("dims", "=", dims), ("tile", "=", tile)]
    row = pq.read_table(path, columns=["ids", "copies", "vectors"], filters=own, filesystem=store).to_pylist()[0]
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, dims)


def linked(x: np.ndarray, y: np.ndarray, block: int, min_cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Links between rows of two tiles that this block answers for.

    Yields stripes as (first row of x, rows, columns, matrix of links between
    them). A link belongs to the block where its vectors are closest, so that
    each is reported once.
    """
    dims = x.shape[1]
    x, y = _unit(x), _unit(y)
    rx, ry = x @ _rotation(dims), y @ _rotation(dims)
    cuts = _cuts(dims)
    part = slice(cuts[block], cuts[block + 1])
    budget = (2 - 2 * min_cosine) * (cuts[block + 1] - cuts[block]) / dims + 1e-5
    bx, by = rx[:, part].astype(np.float32), ry[:, part].astype(np.float32)
    half = ((by**2).sum(1) - np.float32(budget)) / 2
    for i in range(0, len(x), _STRIPE):
        own = bx[i : i + _STRIPE]
        near = own @ by.T >= half + (own**2).sum(1, keepdims=True) / 2
        rows = np.flatnonzero(near.any(1))
        if not len(rows):
            continue
        columns = np.flatnonzero(near[rows].any(0))
        match = x[i + rows] @ y[columns].T >= min_cosine
        if not match.any():
            continue
        apart = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            p, q = rx[i + rows, a:b], ry[columns, a:b]
            squared = (p**2).sum(1)[:, None] + (q**2).sum(1) - 2 * p @ q.T
            apart.append(squared.round(9) * dims / (b - a) if b > a else np.full(match.shape, np.inf))
        yield i, rows, columns, match & (np.argmin(apart, 0) == block)


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept.

    Vectors link when their cosine is at least `min_cosine`. n_links counts the
    other vectors linked directly, component_id is the smallest vec_id that
    links reach, and kept marks the vector with that id. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing;
    nor do vectors of different lengths. A row without a vec_id has no links
    and is not kept. Repeated rows count as one vector. An empty table gives
    an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).distinct()
    copies = usable.groupBy("embedding").agg(F.min("vec_id").alias("row"), F.count("*").alias("copies"))
    ddl = "embedding array<double>, row long, copies long, leads array<double>"
    distinct = stored(copies.mapInArrow(_leads, ddl), "vectors")
    count = distinct.count()
    tiles = _tiles(distinct, count, 0)
    for block in range(1, BLOCKS):
        tiles = tiles.unionByName(_tiles(distinct, count, block))
    tiles = stored(tiles, "tiles").withColumn("file", F.col("_metadata.file_path"))

    side = lambda name, *more: tiles.select("block", "dims", *(F.col(c).alias(f"{c}_{name}") for c in ("tile", *more)))
    gap = F.zip_with(
        F.zip_with("low_a", "high_b", lambda p, q: p - q),
        F.zip_with("low_b", "high_a", lambda p, q: p - q),
        lambda p, q: F.greatest(p, q, F.lit(0.0)),
    )
    distance = F.aggregate(gap, F.lit(0.0), lambda total, g: total + g * g)
    close = side("a", "low", "high", "file").join(side("b", "low", "high", "file"), ["block", "dims"]).where("tile_a <= tile_b").where(
        distance * F.col("dims") <= (2 - 2 * min_cosine) * F.size("low_a") + 1e-5
    ).select("block", "dims", "tile_a", "file_a", "tile_b", "file_b")
    close = stored(close, "tile-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (ids, n, x), (other_ids, other_n, y) = (
                    _read_tile(pair[f"file_{s}"], pair["block"], pair["dims"], pair[f"tile_{s}"]) for s in "ab"
                )
                out = [np.zeros((3, 0), np.int64)]
                for first, r, c, match in linked(x, y, pair["block"], min_cosine):
                    r = r + first
                    if pair["tile_a"] == pair["tile_b"]:
                        match &= r[:, None] < c
                    low_r, low_c = smallest_linked(match, ids[r], other_ids[c])
                    out.append(np.stack([ids[r], match @ other_n[c], low_r])[:, match.any(1)])
                    out.append(np.stack([other_ids[c], n[r] @ match, low_c])[:, match.any(0)])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, 1)], ["row", "links", "low"])

    # Pairs name their tiles, whose vectors each task reads from the stored table instead of a shuffle.
    pairs = close.count()
    tasks = max(1, min(pairs, 4 * vectors.sparkSession.sparkContext.defaultParallelism), pairs // 64)
    spread = close.repartitionByRange(tasks, "block", "tile_a", "tile_b").sortWithinPartitions("block", "tile_a", "tile_b")
    found = stored(spread.mapInArrow(compare, "row long, links long, low long"), "near")
    members = usable.join(distinct.select("embedding", "row", "copies"), "embedding").select("vec_id", "row", "copies")
    groups = components(
        found.select(F.col("row").alias("a"), F.col("low").alias("b")).unionByName(members.select(F.col("row").alias("a"), F.col("vec_id").alias("b")))
    ).withColumnRenamed("node", "vec_id")
    counts = members.join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
