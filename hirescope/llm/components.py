"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import stored

_LINKS = "a long, b long"
# Nodes with more than this share (one in so many) of all links are joined by broadcast.
_HOT = 200
# Links that a task connects at a time; this bounds its memory.
TASK_LINKS = 1 << 18


def spanning_links(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """(smallest node of the component, node) for the nodes that `pairs` connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(top, x) for x in parent if (top := root(x)) != x]


def smallest_linked(match: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the smallest id that links of `match` reach."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(match, columns, none).min(1))
        new_columns = np.minimum(columns, np.where(match, new_rows[:, None], none).min(0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _contract(links: DataFrame, at_once: int) -> DataFrame:
    """The same groups by fewer links: each task connects `at_once` of its links at a time."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for batch in batches)
        while some := list(islice(pairs, at_once)):
            columns = list(zip(*spanning_links(some))) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return links.mapInArrow(contract, _LINKS)


def _join_lowest(links: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """Join links with what `lowest` (a, low, degree) says of their node a.

    A node with more than one in _HOT of all links would fill a task. There are
    fewer than _HOT such nodes, so they are broadcast, and their links stay where
    they are; only the others' links are shuffled. Their join is never a broadcast:
    links compress so well that Spark takes millions of them for a small table.
    """
    hot = F.col("degree") * _HOT > total
    busy = F.broadcast(lowest.where(hot).select("a", "low"))
    return links.join(busy, "a").unionByName(
        links.join(busy.select("a"), "a", "left_anti").join(lowest.where(~hot).select("a", "low").hint("merge"), "a")
    )


def _progress(links: DataFrame) -> tuple[int, int]:
    """How many links there are, and how many nodes keep them from being stars around their smallest node."""
    ends = links.select(F.col("a").alias("node"), F.lit(0).alias("below")).unionByName(links.select(F.col("b").alias("node"), F.lit(1).alias("below")))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    astray = (F.col("below") > 1) | ((F.col("below") > 0) & (F.col("least") == 0))
    row = nodes.agg(F.sum("below").alias("total"), F.count_if(astray).alias("astray")).first()
    return row.total or 0, row.astray


def _star(links: DataFrame, larger: bool, total: int) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    With `larger`, only larger neighbours move; otherwise only smaller ones
    and the node itself. The minimum is aggregated before the shuffle and then
    joined, so a node with very many neighbours is not gathered in one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count("*").alias("degree"))
    moved = both.where("b > a") if larger else both
    moved = _join_lowest(moved, lowest, 2 * total).select(F.col("low").alias("a"), "b")
    if not larger:
        moved = moved.unionByName(lowest.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    `links` has the long columns a and b; their order doesn't matter, and
    repeated links and self-links are harmless. Each round connects the links
    within tasks, of which there is one per `task_links` links. Between tasks, two
    contraction steps alternate until every component is a star around its
    smallest node, which takes a number of rounds logarithmic in the size of the
    largest component.
    """
    links = stored(_contract(links.select("a", "b").where("a != b"), task_links).distinct(), "links")
    while (progress := _progress(links))[1]:
        # A step never adds links, so the number at its start serves both steps.
        total = progress[0]
        tasks = -(-total // task_links)
        links = _contract(links.coalesce(tasks), task_links)
        if tasks == 1:
            links = stored(links, "links")
            break
        links = stored(_star(stored(links.distinct(), "links"), larger=True, total=total), "links")
        links = stored(_star(links, larger=False, total=total), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
