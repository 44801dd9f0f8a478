"""Exact nearest vectors by inner product, accumulated one term at a time.

Every dimension is a term. For a block of candidates, each term of a query adds its
weight times the candidates' weights to a dense array of scores, from which the best
are kept; the best of all partitions are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlens.llm.tables import saved

#: Vector components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
#: Queries sent to every task at a time; more are searched in further passes over the candidates.
QUERIES_IN_A_PASS = 20_000
#: Candidates scored together.
BLOCK = 2048


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `terms`, the integer components, of vectors without null or non-finite parts."""
    part = F.col("embedding").cast("array<double>")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(part, lambda x: F.floor(x * SCALE).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & part.isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("terms"))


def _matrix(terms: list, width: int) -> np.ndarray:
    """A row for each term and a column for each vector; short vectors end with zeros."""
    if all(len(x) == width for x in terms):
        return np.array(terms, dtype=np.int64).reshape(len(terms), width).T.copy()
    found = np.zeros((width, len(terms)), dtype=np.int64)
    for k, x in enumerate(terms):
        found[: min(width, len(x)), k] = x[:width]
    return found


def _scores(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Dense scores of one query: each of its terms scatters its weighted postings."""
    total = np.zeros(candidates.shape[1], dtype=np.int64)
    for term in np.flatnonzero(query):
        total += query[term] * candidates[term]
    return total


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The `k` rows with the highest inner product for each query row, its own id left out.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`; of equal scores the
    smaller `vec_id` comes first. Vectors that are null or hold null or non-finite
    parts take no part; an empty vector scores 0 everywhere. Every row is a candidate,
    so a repeated row is found twice; the query rows are searched once for each id.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    passes = -(-queries.count() // QUERIES_IN_A_PASS)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        terms = part.column("terms").to_pylist()
        width = max(map(len, terms), default=0)
        shared = spark.sparkContext.broadcast((part.column("vec_id").to_numpy(), _matrix(terms, width).T.copy()))
        found = found.unionByName(saved(usable.mapInArrow(_searcher(shared, k), "query_id long, vec_id long, score long"), "matches"))
        shared.destroy()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in ids]
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            candidates, of = _matrix(batch.column(1).to_pylist(), queries.shape[1]), batch.column(0).to_numpy()
            present = np.isin(ids, of)
            for row, (own, query) in enumerate(zip(ids, queries, strict=True)):
                scores, others = _scores(query, candidates), of
                if present[row]:
                    scores, others = scores[of != own], of[of != own]
                    if not len(scores):
                        continue
                least = np.partition(scores, -k)[-k] if len(scores) > k else scores.min()
                if len(best[row]) == k:
                    least = max(least, -best[row][-1][0])
                near = np.flatnonzero(scores >= least)
                more = [(-int(scores[at]), int(others[at])) for at in near[np.lexsort((others[near], -scores[near]))[:k]]]
                best[row] = sorted(best[row] + more)[:k]
        rows = [(int(own), vec_id, -score) for own, found in zip(ids, best, strict=True) for score, vec_id in found]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64"), preserve_index=False)

    return search
