"""Compare recommendation methods: how often each recommends the job a user wants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import term_set
from hirescope.operators.ranking import top_k
from hirescope.operators.recommend import posting_terms, word2vec_keyword_vectors

# Skill strings whose vectors are compared in one pass over the postings; more take more passes.
SKILLS_PER_PASS = 20_000
# Postings that one matrix product scores.
_POSTINGS = 256


def _mean_vectors(terms: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """(key, terms, embedding): the unit-length mean vector of each key's terms, without zero vectors.

    `terms` has (key, term), each pair once; terms without a vector don't count.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    found = terms.join(vectors.select(F.col("keyword").alias("term"), array_to_vector("embedding").alias("vector")), "term")
    means = found.groupBy(key).agg(
        F.array_sort(F.collect_list("term")).alias("terms"), vector_to_array(Summarizer.mean(F.col("vector"))).alias("mean")
    )
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, v: total + v * v))
    return means.withColumn("length", length).where("length > 0").select(
        key, "terms", F.transform("mean", lambda v: v / F.col("length")).alias("embedding")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def nearest_postings(skills: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """(skills, rank, id, score): the k postings with the greatest cosine for each skill string.

    Both sides hold unit vectors in `embedding`. Skill strings are scored in
    blocks, each in one pass over the postings; a task keeps only its k best for
    each. Scores are rounded to six decimals; ties go to the smaller id.
    """
    spark = skills.sparkSession
    passes = 1 + skills.count() // SKILLS_PER_PASS
    best = spark.createDataFrame([], "skills string, id string, score double")
    for block in range(passes):
        part = skills.where(F.pmod(F.xxhash64("skills"), F.lit(passes)) == block).select("skills", "embedding")
        rows = part.collect()  # one block: about SKILLS_PER_PASS vectors
        if not rows:
            continue
        held = spark.sparkContext.broadcast(([r.skills for r in rows], np.array([r.embedding for r in rows])))

        def score(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            names, wanted = held.value
            # Ids ascend within a task, so a stable sort breaks ties by id.
            scores, ids = np.zeros((len(names), 0)), np.zeros((len(names), 0), object)
            for batch in batches:
                for start in range(0, batch.num_rows, _POSTINGS):
                    rows = batch.slice(start, _POSTINGS)
                    new = np.round(wanted @ _matrix(rows.column("embedding")).T, 6)
                    new_ids = np.broadcast_to(np.array(rows.column("id").to_pylist(), object), new.shape)
                    scores, ids = np.hstack([scores, new]), np.hstack([ids, new_ids])
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                    scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(names, object), scores.shape[1]), pa.string()),
                 pa.array(ids.ravel(), pa.string()), pa.array(scores.ravel(), pa.float64())],
                ["skills", "id", "score"],
            )

        ordered = postings.select("id", "embedding").sortWithinPartitions("id")
        best = best.unionByName(ordered.mapInArrow(score, "skills string, id string, score double"))
    return top_k(best, ["skills"], [F.desc("score"), F.col("id")], k).select("skills", "rank", "id", "score")


def word2vec_skill_match(latest: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """(user_id, rank, id, score): postings whose keywords' mean word vector is nearest to the user's skills'.

    Word vectors are learned from the keyword lists of `latest`. Of postings with
    equal keywords, which score alike, only the k with the smallest ids are scored.
    """
    offered = posting_terms(latest)
    lists = offered.groupBy("id").agg(F.collect_list("term").alias("keywords")).withColumn("snapshot_date", F.lit(None).cast("date"))
    vectors = word2vec_keyword_vectors(lists)
    users = profiles.where("skills IS NOT NULL").select("user_id", "skills")
    wanted = users.select("skills").distinct().select("skills", F.explode(term_set("skills")).alias("term"))
    postings = top_k(_mean_vectors(offered, vectors, "id"), ["terms"], [F.col("id")], k)
    ranked = nearest_postings(_mean_vectors(wanted, vectors, "skills"), postings, k)
    return users.join(ranked, "skills").select("user_id", "rank", "id", "score")


def compare_recommenders(latest: DataFrame, profiles: DataFrame, methods: dict[str, DataFrame]) -> DataFrame:
    """Per wanted job: its users, and each method's hits and precision.

    `methods` maps a method's name to its recommendations (user_id, id). One is
    a hit if the posting carries exactly the job name that the user wants.
    Users without a job name or skills are left out. Precision is NULL where a
    method recommended nothing.
    """
    users = profiles.where("job_name IS NOT NULL AND skills IS NOT NULL").select("user_id", "job_name")
    given = None
    for name, found in methods.items():
        rows = found.select("user_id", "id", F.lit(name).alias("method"))
        given = rows if given is None else given.unionByName(rows)
    # Count before the join, so that a posting recommended to very many users is one row per job.
    counted = given.join(users, "user_id").groupBy("job_name", "id", "method").agg(F.count("*").alias("n"))
    carried = latest.select("id", F.explode("job_names").alias("job_name"), F.lit(True).alias("hit")).distinct()
    judged = counted.join(carried, ["job_name", "id"], "left")
    sums = []
    for name in methods:
        own = F.col("method") == name
        sums += [F.sum(F.when(own & F.col("hit"), F.col("n"))).alias(f"{name}_hits"), F.sum(F.when(own, F.col("n"))).alias(f"{name}_given")]
    totals = users.groupBy("job_name").agg(F.count("*").alias("users"))
    columns = []
    for name in methods:
        hits = F.coalesce(f"{name}_hits", F.lit(0))
        columns += [hits.alias(f"{name}_hits"), (hits / F.col(f"{name}_given")).alias(f"{name}_precision")]
    return totals.join(judged.groupBy("job_name").agg(*sums), "job_name", "left").select("job_name", "users", *columns)
