"""Read the stored and landed tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table `name` under the folder `root` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the plan stays
    declarative; callers select and filter after this call.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def spread(df: DataFrame, key: str = "page_id") -> DataFrame:
    """Spread rows over all cores by `key`, whatever files they come from.

    Decoding JSON bodies is CPU-bound, while a scan gives each row group to one task: a few large
    files would put all the parsing on as many cores. The number of tasks grows with the size of the
    input, which bounds what a task holds.
    """
    tasks = max(2 * df.sparkSession.sparkContext.defaultParallelism, 4 * df.rdd.getNumPartitions())
    return df.repartition(tasks, key)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows, else unchanged.

    The count runs on at most `max_rows + 1` rows, so the check is bounded; a larger side is
    left to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
