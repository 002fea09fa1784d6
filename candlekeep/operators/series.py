"""Lookups over stored candle series: selection, time ranges, cursors, intervals, top-k.

A series is (market, symbol, interval_ms) with the symbol compared exactly, so symbols
stored in another case are series of their own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekeep.schemas import CANDLE_KEY, SERIES_KEY


def select_series(candles: DataFrame, market: str, symbol: str, interval_ms: int) -> DataFrame:
    """Every stored row of one series, duplicates included."""
    return candles.where(
        (F.col("market") == market) & (F.col("symbol") == symbol) & (F.col("interval_ms") == interval_ms)
    )


def time_range(df: DataFrame, column: str, lo: datetime, hi: datetime) -> DataFrame:
    """Rows with `lo <= column <= hi`, both ends inclusive.

    In a table clustered by the day of `start_time`, only the partitions of those days are read.
    """
    rows = df.where(F.col(column).between(F.lit(lo), F.lit(hi)))
    if column == "start_time" and "day" in df.columns:
        first, last = (F.date_from_unix_date(F.lit(int(t.timestamp() // 86400))) for t in (lo, hi))
        rows = rows.where(F.col("day").between(first, last))
    return rows


def latest_start(candles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latest and earliest start and row count of every series (partial aggregation, no sort)."""
    keys = list(keys or SERIES_KEY)
    return candles.groupBy(*keys).agg(
        F.max("start_time").alias("latest_start"),
        F.min("start_time").alias("earliest_start"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_intervals(candles: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Distinct (market, symbol, interval_ms) with whether the interval is a configured timeframe.

    The timeframes table is a small dimension; the optimizer broadcasts it while its size is
    under the broadcast threshold and shuffles otherwise, so no hint forces it.
    """
    lengths = timeframes.select("interval_ms").distinct().withColumn("is_timeframe", F.lit(True))
    return (
        candles.select(*SERIES_KEY).distinct()
        .join(lengths, "interval_ms", "left")
        .select(*SERIES_KEY, F.coalesce("is_timeframe", F.lit(False)).alias("is_timeframe"))
    )


def latest_candle_of_series(candles: DataFrame, market: str, symbol: str, interval_ms: int) -> DataFrame:
    """The one latest row of a series (ties to the greatest object_id); empty when none match."""
    return (
        select_series(candles, market, symbol, interval_ms)
        .orderBy(F.col("start_time").desc(), F.col("object_id").desc())
        .limit(1)
    )


def newest_candles(candles: DataFrame, k: int = 100) -> DataFrame:
    """The first `k` rows by start time descending (nulls last), ties by object_id, ranked 1..k.

    The sort with a limit runs as a per-partition top-k merged on one task, so only k rows
    per partition move; the rank is numbered over those k rows.
    """
    order = [F.col("start_time").desc_nulls_last(), F.col("object_id").asc_nulls_last()]
    top = candles.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def duplicate_keys(df: DataFrame, keys: list[str] | None = None, value: str = "c",
                   distinct_name: str = "distinct_closes") -> DataFrame:
    """Keys held by two or more rows, with the number of copies and of distinct `value`s."""
    keys = list(keys or CANDLE_KEY)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(value).alias(distinct_name))
        .where(F.col("copies") > 1)
    )
