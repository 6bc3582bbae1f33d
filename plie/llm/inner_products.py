"""Exact search for the vectors with the largest inner products.

Vectors are processed by falling length. Queries and candidates are rotated so that the first
coordinates carry most of their length. A candidate is ruled out once the partial product over these and
the Cauchy-Schwarz bound of the rest can't reach the query's k-th best score so far.
What is left gets its exact integer score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plie.llm.batches import runs
from plie.llm.corpus import packed_size, read_table
from plie.session import materialize

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096
# Share of the coordinates that the first partial product covers.
LEADING = 0.25


def rotation(sample: np.ndarray) -> np.ndarray:
    """An orthogonal matrix that turns the directions of most length in ``sample`` to the front."""
    return np.linalg.svd(sample, full_matrices=True)[2].T if len(sample) else np.eye(sample.shape[1])


def block_scores(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, others: np.ndarray, candidates: np.ndarray,
                 turn: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, candidate, score) of each query's k best candidates that reach its ``least`` score."""
    exact = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1] < 2.0 ** 53
    q, c = queries.astype(np.float64) @ turn, candidates.astype(np.float64) @ turn
    lead = max(1, int(LEADING * q.shape[1]))
    rest = np.linalg.norm(q[:, lead:], axis=1)[:, None] * np.linalg.norm(c[:, lead:], axis=1)[None]
    bound = q[:, :lead] @ c[:, :lead].T + rest
    # The slack covers rounding in the rotated products.
    may = bound >= (least - 1e-6 * (1 + np.abs(least)))[:, None]
    may &= ids[:, None] != others[None]
    for i in range(len(ids)):
        rows = np.flatnonzero(may[i])
        if exact:
            scores = (candidates[rows].astype(np.float64) @ queries[i].astype(np.float64)).astype(np.int64)
        else:
            scores = candidates[rows] @ queries[i]
        best = np.lexsort((others[rows], -scores))[:k]
        yield from ((int(ids[i]), int(others[rows[j]]), int(scores[j])) for j in best if scores[j] >= least[i])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, sample_rows: int = 5000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the largest inner product with each query.

    Both tables have vec_id (long) and vector (array of long). A query's own row is no candidate for it; ties go to the smaller vec_id;
    with fewer candidates, all are returned. Null vectors and ids, and vectors with null elements, take no part.
    Vectors meet only those of their own dimension. Rows given twice count once.

    Each block of queries meets each block of candidates in a task of bounded size. The first round scores only the longest
    vectors, which gives every query a lower bound for its k-th best score. The rotation comes from at most
    ``sample_rows`` vectors; it speeds up the search and changes no result.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors = materialize(vectors.where(usable).dropDuplicates(["vec_id"]).select("vec_id", "vector", F.size("vector").alias("dim"),
                          F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)).alias("norm")))
    queries = queries.where(usable).dropDuplicates(["vec_id"]).select("vec_id", "vector", F.size("vector").alias("dim"))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").toPandas()["vector"]
    turns = {n: rotation(np.stack([v for v in sample if len(v) == n]).astype(np.float64)) for n in {len(v) for v in sample}}
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(batches, "dim"):
            for at in range(0, len(run["vec_id"]), CANDIDATE_BLOCK):
                part = slice(at, at + CANDIDATE_BLOCK)
                yield pd.DataFrame([{"dim": run["dim"][0], "longest": run["norm"][part].max(), "ids": run["vec_id"][part].astype(np.int64).tobytes(),
                                     "data": np.stack(run["vector"][part]).astype(np.int64).tobytes()}])

    # Range partitions by falling length: the first block of a partition holds its longest vectors.
    candidates = materialize(vectors.repartitionByRange(max(1, vectors.count() // CANDIDATE_BLOCK), "dim", F.desc("norm")).sortWithinPartitions("dim", F.desc("norm"))
                             .mapInPandas(pack, "dim int, longest double, ids binary, data binary"))
    asked = materialize(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))

    def score(asked: DataFrame, candidates: DataFrame) -> DataFrame:
        """``asked`` has least: the score to reach, null if there is none yet."""
        def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for dim, ids, data, block in zip(batch["dim"], batch["ids"], batch["data"], batch["queries"]):
                    wanted = np.array([r["vec_id"] for r in block], np.int64)
                    least = np.array([-np.inf if r["least"] is None else r["least"] for r in block], np.float64)
                    turn = turns.get(dim, np.eye(dim))
                    found += block_scores(wanted, np.stack([r["vector"] for r in block]).astype(np.int64), least,
                                          np.frombuffer(ids, np.int64), np.frombuffer(data, np.int64).reshape(-1, dim), turn, k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        packed = asked.groupBy("dim", "block").agg(F.collect_list(F.struct("vec_id", "vector", "least")).alias("queries"))
        cells = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["dim", "block"])
        return cells.select("dim", "ids", "data", "queries").mapInPandas(meet, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    longest = candidates.groupBy("dim").agg(F.max_by(F.struct("longest", "ids", "data"), "longest").alias("first")).select("dim", "first.*")
    bounds = (score(asked.withColumn("least", F.lit(None).cast("long")), longest).withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))
    found = score(asked.join(materialize(bounds), "vec_id", "left"), candidates)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth of the ``embeddings``, scaled to integers, with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
