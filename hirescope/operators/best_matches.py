"""Exact best matches between sparse vectors.

Queries and documents are dealt into parts, and each pair of parts is scored by
itself. So tasks need memory for two parts only, however many there are, and
each side is sent once for every part of the other one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.ranking import top_k
from hirescope.session import scratch_path

# Vectors of one part: a side is dealt into up to eight parts of at least _SMALL, then into more of at most _LARGE.
_SMALL, _LARGE = 1_000, 50_000
# Scores that a task holds at once.
_SCORES = 1_000_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _parts(vectors: DataFrame) -> int:
    n = vectors.count()
    return 1 + max(min(n // _SMALL, 7), n // _LARGE)


def _entries(vectors: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row number, term and value of every entry of the vectors."""
    terms = vectors.column("terms").combine_chunks()
    entries = terms.flatten()
    return pc.list_parent_indices(terms).to_numpy(), entries.field("term"), entries.field("value").to_numpy()


def _best_of_part(queries: pa.Table, documents: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries and of their k best documents, and the scores. Documents are ordered by id."""
    n, k = documents.num_rows, min(k, documents.num_rows)
    row, term, value = _entries(documents)
    term = term.dictionary_encode()
    code = term.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    row, value, ends = row[order], value[order], np.cumsum(np.bincount(code, minlength=len(term.dictionary)))
    starts = np.concatenate([[0], ends[:-1]])

    query, wanted, weight = _entries(queries)
    wanted = pc.fill_null(pc.index_in(wanted, value_set=term.dictionary), -1).to_numpy()
    query, wanted, weight = query[wanted >= 0], wanted[wanted >= 0], weight[wanted >= 0]
    found = []
    step = max(1, _SCORES // n)
    for first in range(0, queries.num_rows, step):
        scores = np.zeros((min(step, queries.num_rows - first), n))
        for i in range(*np.searchsorted(query, [first, first + step])):
            at = slice(starts[wanted[i]], ends[wanted[i]])
            scores[query[i] - first, row[at]] += weight[i] * value[at]
        # Millionths, then the place by id, in one number: so the k greatest settle ties too.
        ranks = np.floor(scores * 1e6 + 0.5) * n + np.arange(n - 1, -1, -1)
        best = np.argpartition(ranks, n - k, axis=1)[:, n - k :]
        millionths = np.take_along_axis(ranks, best, 1) // n
        at, place = np.nonzero(millionths > 0)
        found.append((at + first, best[at, place], millionths[at, place] / 1e6))
    return tuple(np.concatenate(column) for column in zip(*found))


def best_matches(queries: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """(query, rank, id, score) for the k documents with the highest sum of weight times value.

    `queries` has (query, term, weight), `documents` (id, term, value), each
    pair once and with positive numbers. Scores are rounded to six decimals;
    ties go to the smaller id, and scores of zero don't count.
    """
    entry = F.struct("term", "value")
    vectors = documents.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("terms"))
    # Of documents with equal terms, which score alike, only the k with the smallest ids can be among the best.
    offered = _stored(top_k(vectors, ["terms"], [F.col("id")], k).select("id", "terms"), "documents")
    asked = queries.withColumnRenamed("weight", "value").groupBy("query").agg(F.collect_list(entry).alias("terms"))
    asked = _stored(asked, "queries")
    left, right = _parts(asked), _parts(offered)

    def dealt(df: DataFrame, key: str, own: int, others: int, place: str) -> DataFrame:
        part = df.withColumn("own", F.pmod(F.xxhash64(key), F.lit(own))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return part.select(F.expr(place).cast("int").alias("pair"), key, "terms").repartition(left * right, "pair")

    asked = dealt(asked, "query", left, right, f"own * {right} + other")
    offered = dealt(offered, "id", right, left, f"other * {right} + own")
    schema = f"query {queries.schema['query'].dataType.simpleString()}, id {documents.schema['id'].dataType.simpleString()}, score double"

    def score(some: pa.Table, others: pa.Table) -> pa.Table:
        if not some.num_rows or not others.num_rows:
            return pa.table({"query": some.column("query")[:0], "id": others.column("id")[:0], "score": pa.array([], pa.float64())})
        others = others.sort_by("id")
        query, document, scores = _best_of_part(some, others, k)
        return pa.table({"query": some.column("query").take(query), "id": others.column("id").take(document), "score": scores})

    found = asked.groupBy("pair").cogroup(offered.groupBy("pair")).applyInArrow(score, schema)
    return top_k(found, ["query"], [F.desc("score"), F.col("id")], k)
