"""Approximate nearest neighbours by cosine, found with cross-polytope hashing.

A pseudo-rotation changes random signs of a vector and applies a fast Hadamard transform, three
times over. The signed axis that the turned vector then lies nearest to is its bucket. Every
table has a rotation of its own, and every vector is in one bucket of each table. A query looks
into the buckets of its PROBES nearest axes in each table. What it finds there is compared with it
exactly.

Vectors travel with their bucket, so a bucket is searched where it lies and sends only the best few
of each query on. Large buckets, such as those of a vector that is stored very often, are searched
in chunks. Work grows with the number of queries times the rows in the buckets they look into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, table

K = 5
QUERY_EVERY = 50
TABLES = 8
PROBES = 14  # finds 0.96 of the true neighbours among random vectors of 64 components
CHUNK = 4096
QUERIES_AT_ONCE = 256
ROTATIONS = 3
NEARLY = 1e-9  # of a cosine: more than matrix products are off
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x, size) of rows that have an id and a vector that points somewhere: finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & some).select(
        "vec_id", F.col("embedding").alias("x"), F.size("embedding").alias("size")
    )


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; rows are as long as a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.concatenate([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return x


def axis_nearness(x: np.ndarray, number: int) -> np.ndarray:
    """How near each row lies to every signed axis after rotation `number`: first the positive axes, then the negative."""
    size = 1 << (x.shape[1] - 1).bit_length()
    turned = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([number, size]).choice([-1.0, 1.0], (ROTATIONS, size))
    for flips in signs:
        turned = hadamard(turned * flips)
    return np.concatenate([turned, -turned], axis=1)


def matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Vectors of equal size as rows of doubles, scaled so that their largest component is one."""
    column = rows["x"].combine_chunks() if isinstance(rows, pa.Table) else rows.column("x")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows.num_rows, -1)
    return values / np.abs(values).max(axis=1, keepdims=True)


def with_buckets(vectors: DataFrame, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """`vectors` with `buckets`, their own in each table, and `probes`, for queries those to look into.

    A bucket's number is that of its table times the number of signed axes, plus its axis.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x, query = matrix(rows), rows.column("is_query").to_numpy(zero_copy_only=False)
                own, asked = [], []
                for number in range(tables):
                    near = axis_nearness(x, number)
                    first = number * near.shape[1]
                    own.append(first + near.argmax(axis=1))
                    asked.append(first + np.argsort(-near[query], axis=1)[:, :probes])
                looked = iter(np.concatenate(asked, axis=1).tolist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("x"), rows.column("size"), pa.array(np.stack(own, axis=1).tolist(), pa.list_(pa.int32())),
                     pa.array([next(looked) if q else None for q in query], pa.list_(pa.int32()))],
                    names=["vec_id", "x", "size", "buckets", "probes"])

    kind = vectors.schema["x"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, x {kind}, size int, buckets array<int>, probes array<int>")


def best_here(candidates: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """For each row of `asked` the k nearest candidates with another id, ties to smaller ids."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(candidates) and len(asked):
        ids, x, query_ids, queries = candidates["vec_id"].to_numpy(), matrix(candidates), asked["vec_id"].to_numpy(), matrix(asked)
        norms, query_norms = (np.sqrt((m * m).sum(axis=1)) for m in (x, queries))
        unit = x / norms[:, None]
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            rough = (queries[part] / query_norms[part, None]) @ unit.T
            rough[query_ids[part, None] == ids] = -np.inf
            bars = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -2.0)
            for query_id, query, norm, near, bar in zip(query_ids[part], queries[part], query_norms[part], rough, bars):
                left = np.flatnonzero(near >= max(bar - NEARLY, -2.0))
                score = (x[left] * query).sum(axis=1) / (norms[left] * norm)
                first = np.lexsort((ids[left], -score))[:k]
                found.append((np.full(len(first), query_id), ids[left][first], score[first]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def search(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows in the buckets that each row of `asked` looks into (`probes`)."""
    key = ["size", "bucket", "chunk"]
    dealt = rows.select("vec_id", "x", "size", F.explode("buckets").alias("bucket"))
    # One row for each bucket of more than CHUNK rows: at most as many as tables times signed axes for vectors of one size.
    large = F.broadcast(dealt.groupBy("size", "bucket").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).where("chunks > 1"))
    chunks = F.coalesce("chunks", F.lit(1).cast("long"))
    candidates = dealt.join(large, ["size", "bucket"], "left").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks))
    looking = asked.select("vec_id", "x", "size", F.explode("probes").alias("bucket")).join(large, ["size", "bucket"], "left")
    looking = looking.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))

    def run(here: pa.Table, asked_here: pa.Table) -> pa.Table:
        return best_here(here, asked_here, k)

    # Columns get names of their own on each side, as both come from the same table.
    there, looked = (df.select(*[F.col(c).alias(c) for c in [*key, "vec_id", "x"]]) for df in (candidates, looking))
    found = there.groupBy(*key).cogroup(looked.groupBy(*key)).applyInArrow(run, FOUND)
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query, k: int = K, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `vectors` (vec_id, embedding) that meets `is_query`, its k nearest others found.

    The score is the cosine; ties go to the smaller vec_id. Vectors that are null, zero or not finite
    throughout take no part, and vectors are compared with those of their own length only. Rows that
    repeat an id count as one. A query that finds fewer than k looks into all buckets, so it gets k
    unless there are fewer others. An empty table gives no rows.
    """
    marked = usable_vectors(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = landed(with_buckets(marked.select("vec_id", "x", "size", "is_query"), tables, probes), "hashed_vectors")
    asked = rows.where(F.col("probes").isNotNull())
    found = landed(search(rows, asked, k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    # Each vector is in one bucket of the first table, so its buckets together hold every vector once.
    axes = F.pow(2, F.ceil(F.log2("size")) + 1).cast("int")
    everywhere = short.withColumn("probes", F.sequence(F.lit(0), axes - 1))
    again = search(rows.withColumn("buckets", F.slice("buckets", 1, 1)), everywhere, k)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(again)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by QUERY_EVERY, among all others of the folder."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
