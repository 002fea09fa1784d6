"""Lookups over the stored candle table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlekeep.operators import series
from candlekeep.plans.common import Tables
from candlekeep.schemas import BARS_COLUMNS


def select_series(spark: SparkSession, root: str, market: str = "spot", symbol: str = "QRXUSDZ",
                  interval_ms: int = 60_000) -> DataFrame:
    """Every stored row of one series (symbol compared exactly), duplicates included."""
    return series.select_series(Tables(spark, root).bars, market, symbol, interval_ms)


def time_range(spark: SparkSession, root: str,
               lo: datetime = datetime(2026, 1, 10, tzinfo=timezone.utc),
               hi: datetime = datetime(2026, 1, 12, tzinfo=timezone.utc)) -> DataFrame:
    """Stored candles whose start lies in `[lo, hi]`, both ends inclusive."""
    return series.time_range(Tables(spark, root).bars, "start_time", lo, hi)


def latest_start(spark: SparkSession, root: str) -> DataFrame:
    """Latest and earliest start and row count of every stored series."""
    return series.latest_start(Tables(spark, root).bars)


def distinct_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals present per market and symbol, marking configured timeframes."""
    t = Tables(spark, root)
    return series.distinct_intervals(t.bars, t.timeframes)


def latest_candle_of_series(spark: SparkSession, root: str, market: str = "spot", symbol: str = "QRXUSDZ",
                            interval_ms: int = 900_000) -> DataFrame:
    """The single latest stored candle of one series, or nothing."""
    return series.latest_candle_of_series(Tables(spark, root).bars, market, symbol, interval_ms).select(
        "object_id", "start_time", "o", "h", "l", "c", "v", "bv", "n"
    )


def newest_candles(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The `k` newest stored candles, ranked."""
    return series.newest_candles(Tables(spark, root).bars, k).select(
        "rank", "object_id", "market", "symbol", "interval_ms", "start_time"
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Candle keys stored more than once, with copies and distinct closes."""
    return series.duplicate_keys(Tables(spark, root).bars)


def bars_table(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).bars.select(*BARS_COLUMNS)


# Reference SQL (DuckDB, over views named after the tables) stating what each lookup returns.

SELECT_SERIES_SQL = """
SELECT * FROM bars WHERE market = 'spot' AND symbol = 'QRXUSDZ' AND interval_ms = 60000
"""

TIME_RANGE_SQL = """
SELECT * FROM bars
WHERE start_time BETWEEN TIMESTAMPTZ '2026-01-10 00:00:00+00' AND TIMESTAMPTZ '2026-01-12 00:00:00+00'
"""

LATEST_CANDLE_OF_SERIES_SQL = """
SELECT object_id, start_time, o, h, l, c, v, bv, n FROM bars
WHERE market = 'spot' AND symbol = 'QRXUSDZ' AND interval_ms = 900000
ORDER BY start_time DESC, object_id DESC LIMIT 1
"""

NEWEST_CANDLES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, object_id ASC) AS INTEGER) AS rank,
         object_id, market, symbol, interval_ms, start_time
  FROM bars
) WHERE rank <= 100
"""

DUPLICATE_KEYS_SQL = """
SELECT market, symbol, interval_ms, start_time, count(*) AS copies, count(DISTINCT c) AS distinct_closes
FROM bars GROUP BY market, symbol, interval_ms, start_time HAVING count(*) > 1
"""

LATEST_START_SQL = """
SELECT market, symbol, interval_ms, max(start_time) AS latest_start, min(start_time) AS earliest_start,
       count(*) AS rows
FROM bars GROUP BY market, symbol, interval_ms
"""

DISTINCT_INTERVALS_SQL = """
SELECT DISTINCT market, symbol, interval_ms,
       interval_ms IN (60000, 300000, 900000, 1800000, 3600000) AS is_timeframe
FROM bars
"""
