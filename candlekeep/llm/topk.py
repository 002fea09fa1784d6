"""Exact top-k inner products by reading sorted lists only, without looking rows up one by one.

Vectors are scaled to whole numbers, so scores are exact. Candidates and queries are dealt
into blocks, and each pair of blocks is one bounded piece of work. There, every dimension is a
list of candidates sorted by their value. For a query the lists are read side by side, best
contribution first. What has been read gives each candidate a lower and an upper bound of its
score. Reading stops once candidates that no list has shown can't reach the k-th lower
bound; the few that still can get their final scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, table

K = 10
SCALE = 1024
QUERY_EVERY = 100
CANDIDATES = 4096
QUERIES = 256
FIRST_DEPTH = 1 / 16  # of a list, then twice as much each time
FOUND = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, x, size) with x as floor(scale * value). Rows without id, vector, or a finite value throughout are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", whole.alias("x"), F.size("embedding").alias("size")
    )


class SortedLists:
    """A block of candidates with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=0).astype(float)
        self.place = np.empty_like(self.order)
        np.put_along_axis(self.place, self.order, np.arange(len(ids))[:, None], axis=0)
        self.floats = values.astype(float)

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but `own_id`, ties to smaller ids."""
        n, others = len(self.ids), self.ids != own_id
        falling = query >= 0  # read from the largest value down, else from the smallest up
        weight = query.astype(float)
        worst = np.where(falling, self.sorted[0], self.sorted[-1])
        depth = max(k, int(n * FIRST_DEPTH))
        while depth < n:
            edge = np.where(falling, self.sorted[n - depth], self.sorted[depth - 1])
            shown = np.where(falling, self.place >= n - depth, self.place < depth)
            known = np.where(shown, self.floats, 0.0) @ weight
            lower = known + (~shown) @ (worst * weight)
            upper = known + (~shown) @ (edge * weight)
            bar = np.partition(lower[others], -k)[-k] if others.sum() >= k else -math.inf
            if edge @ weight < bar:  # nothing that no list has shown can qualify
                left = np.flatnonzero(others & (upper >= bar))
                break
            depth *= 2
        else:
            left = np.flatnonzero(others)
        scores = self.values[left] @ query
        first = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][first], scores[first]


def top_k(vectors: DataFrame, is_query, k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets `is_query`, its k best other rows.

    Ties go to the smaller vec_id. Vectors are compared with those of their own length only.
    A query with fewer than k others gets them all; with none, no row.
    """
    rows = landed(scaled_vectors(vectors, scale), "vectors")
    queries = rows.where(is_query)
    blocks, query_blocks = (max(1, math.ceil(x.count() / size)) for x, size in ((rows, CANDIDATES), (queries, QUERIES)))

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long")))
        )

    key = ["size", "block", "query_block"]
    candidates = dealt(rows, "block", blocks, "query_block", query_blocks)
    asked = dealt(queries, "query_block", query_blocks, "block", blocks)

    def search(block: pa.Table, asked_here: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked_here):
            matrix = lambda t: t["x"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            lists = SortedLists(block["vec_id"].to_numpy(), matrix(block))
            for query_id, query in zip(asked_here["vec_id"].to_pylist(), matrix(asked_here)):
                ids, scores = lists.best(query, query_id, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = candidates.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every vector whose id is divisible by QUERY_EVERY, among all others of the folder."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
