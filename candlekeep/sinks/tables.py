"""Write tables: clustered candle tables, partition-scoped upserts, quarantines and logs.

Parquet has no transactions here, so a stored candle table is laid out by
(market, interval_ms, day) and every change rewrites only the partitions it touches, with
dynamic partition overwrite. Rewritten partitions are range-partitioned and sorted by
symbol and start time, so series and time lookups read few row groups, and a hot
instrument is split across tasks by the range sampler instead of landing on one. A table
has a single writer; the commit of one write is not atomic across partitions.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekeep.schemas import BARS, BARS_COLUMNS
from candlekeep.sources.candle_pages import decoded_and_refused

CANDLE_PARTITIONS = ["market", "interval_ms", "day"]

REVISION_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
]

UPSERT_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("first_start_time", T.TimestampType()),
    T.StructField("last_start_time", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("line", T.StringType()),
])


def with_day(df: DataFrame) -> DataFrame:
    """Add `day`, the UTC calendar date of `start_time` (independent of the session zone)."""
    return df.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("start_time") / 86400).cast("int")))


def candle_table_schema(with_revision: bool = False) -> T.StructType:
    fields = list(BARS.fields) + (REVISION_FIELDS if with_revision else [])
    return T.StructType(fields + [T.StructField("day", T.DateType())])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_clustered(df: DataFrame, path: str, dynamic: bool = True) -> None:
    """Write candles partitioned by (market, interval_ms, day), sorted by symbol and start.

    With `dynamic` only the partitions present in `df` are replaced; others stay.
    """
    staged = df if "day" in df.columns else with_day(df)
    order = [*CANDLE_PARTITIONS, "symbol", "start_time"]
    (
        staged.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*CANDLE_PARTITIONS)
        .parquet(path)
    )


def read_candle_table(spark: SparkSession, path: str, with_revision: bool = False) -> DataFrame:
    """Read a clustered candle table with its declared schema and partition columns."""
    return spark.read.schema(candle_table_schema(with_revision)).option("basePath", path).parquet(path)


def touched_partitions(batch: DataFrame) -> DataFrame:
    b = batch if "day" in batch.columns else with_day(batch)
    return b.select(*CANDLE_PARTITIONS).distinct()


def upsert_candle_table(spark: SparkSession, path: str, batch: DataFrame, merge, with_revision: bool = False) -> None:
    """Merge `batch` into the clustered table at `path`, rewriting only touched partitions.

    `merge(stored, batch)` returns the new content of the touched partitions. The stored scan
    is pruned to the span of the batch's days, as a semi join on partition columns doesn't prune it,
    and rows are then narrowed to the batch's exact (market, interval_ms, day) partitions.
    """
    batch = batch if "day" in batch.columns else with_day(batch)
    stored = read_candle_table(spark, path, with_revision)
    span = batch.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    stored = stored.where(F.col("day").between(F.lit(span["first"]), F.lit(span["last"])))
    stored_touched = stored.join(touched_partitions(batch), CANDLE_PARTITIONS, "left_semi")
    merged = merge(stored_touched, batch)
    merged = merged if "day" in merged.columns else with_day(merged)
    write_clustered(merged, path, dynamic=True)


def upsert_log_row(batch: DataFrame, table_name: str, elapsed_s: float | None = None) -> DataFrame:
    """The one-row summary of an upsert batch: span of starts, row count and a text line."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    agg = batch.agg(
        F.min("start_time").alias("first_start_time"),
        F.max("start_time").alias("last_start_time"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "first_start_time",
        "last_start_time",
        "row_count",
        F.lit(elapsed_s).cast("double").alias("elapsed_s"),
        F.format_string(
            "%s: %d rows %s - %s", F.lit(table_name), F.col("row_count"),
            F.coalesce(F.date_format("first_start_time", fmt), F.lit("")),
            F.coalesce(F.date_format("last_start_time", fmt), F.lit("")),
        ).alias("line"),
    )


def append_upsert_log(spark: SparkSession, log_path: str, batch: DataFrame, table_name: str,
                      started: float) -> DataFrame:
    """Append the batch summary with the elapsed wall time since `started` and return it."""
    row = upsert_log_row(batch, table_name, time.time() - started)
    row.write.mode("append").parquet(log_path)
    return spark.read.schema(UPSERT_LOG).parquet(log_path)


def bars_columns(df: DataFrame) -> DataFrame:
    return df.select(*BARS_COLUMNS)


def land_decoded_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Decode pages in one pass, write them under `path` partitioned by `kind`, and read them back.

    `kind=candle` holds candle rows and `kind=refused` the refused pages (the quarantine).
    The read uses the declared schema, so a run that lands nothing reads back empty.
    """
    decoded = decoded_and_refused(pages)
    decoded.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path)
