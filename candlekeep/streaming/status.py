"""Cursors and gaps of every series, kept current from each batch of candles instead of read from the candle table.

Stored candles change in value but never go away, so all that cursors and gaps need is which starts
each series has on each day. A batch reads the days that it touches, adds its starts and writes those
days again, as files of its own. A batch that is run again replaces them. `compact` sums up what was
written so far. A day of a series is one row, so a hot series is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.operators.gaps import missing_intervals
from candlekeep.schemas import SERIES_KEY
from candlekeep.sinks.revisions import BEFORE_ALL, finished_writes
from candlekeep.sinks.tables import with_day

DAYS = "market string, symbol string, interval_ms long, day date, starts array<long>, batch long"
DAY_KEY = [*SERIES_KEY, "day"]


def _starts_by_day(candles: DataFrame) -> DataFrame:
    rows = with_day(candles.select(*SERIES_KEY, "start_time"))
    return rows.groupBy(*DAY_KEY).agg(F.sort_array(F.collect_set(F.unix_micros("start_time"))).alias("starts"))


def read_days(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The starts of each series and day, as of the last batch or of the one before batch `before`."""
    held = max(finished_writes(spark, f"{path}/compacted"))
    later = [n for n in finished_writes(spark, f"{path}/batches") if n > held and (before is None or n < before)]
    rows = spark.read.schema(DAYS).parquet(f"{path}/compacted/{held}", *[f"{path}/batches/{n}" for n in later])
    return rows.groupBy(*DAY_KEY).agg(F.max_by("starts", "batch").alias("starts")) if later else rows.select(*DAY_KEY, "starts")


def _write(days: DataFrame, path: str, number: int) -> None:
    days.select(*DAY_KEY, "starts", F.lit(number).cast("long").alias("batch")).write.mode("overwrite").parquet(path)


def start_status(candles: DataFrame, path: str) -> None:
    """Begin with the candles already stored; the only time that a candle table is read."""
    _write(_starts_by_day(candles), f"{path}/compacted/{BEFORE_ALL}", BEFORE_ALL)


def add_to_status(candles: DataFrame, path: str, number: int) -> None:
    """Add the starts of batch `number` to the days that it touches."""
    spark, fresh = candles.sparkSession, _starts_by_day(candles)
    span = with_day(candles.select("start_time")).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    known = read_days(spark, path, before=number).where(F.col("day").between(F.lit(span["first"]), F.lit(span["last"])))
    both = fresh.join(known.withColumnRenamed("starts", "_known"), DAY_KEY, "left")
    none = F.array().cast("array<long>")
    _write(both.withColumn("starts", F.sort_array(F.array_union("starts", F.coalesce("_known", none)))), f"{path}/batches/{number}", number)


def compact_status(spark: SparkSession, path: str) -> None:
    """Write all days once more, so that readers needn't pick the newest of each."""
    batches = finished_writes(spark, f"{path}/batches")
    if batches and batches[-1] > max(finished_writes(spark, f"{path}/compacted")):
        _write(read_days(spark, path), f"{path}/compacted/{batches[-1]}", batches[-1])


def series_cursors(days: DataFrame) -> DataFrame:
    """(market, symbol, interval_ms, latest_start, candles): where each series stands and its number of distinct starts."""
    return days.groupBy(*SERIES_KEY).agg(
        F.timestamp_micros(F.max(F.element_at("starts", -1))).alias("latest_start"), F.sum(F.size("starts")).cast("long").alias("candles")
    )


def current_gaps(days: DataFrame) -> DataFrame:
    """The holes of every series, as `operators.gaps.find_gaps` finds them in the candle table."""
    # A day's starts, and the first of the next day that has any, side by side with the one after each.
    following = F.lead(F.get("starts", 0)).over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    chain = days.select(*SERIES_KEY, F.array_compact(F.concat("starts", F.array(following))).alias("starts"))
    after = F.slice("starts", F.lit(2), F.size("starts")).alias("after")
    pairs = chain.select(*SERIES_KEY, "starts", after).select(*SERIES_KEY, F.inline(F.arrays_zip("starts", "after")).alias("start", "end"))
    gap_start = F.col("start") + F.col("interval_ms") * 1000
    return pairs.where(gap_start < F.col("end")).select(
        *SERIES_KEY, F.timestamp_micros(gap_start).alias("gap_start"), F.timestamp_micros("end").alias("gap_end")
    )


def series_status(days: DataFrame) -> DataFrame:
    """Each series' cursor with its number of gaps and of the whole intervals that they miss."""
    gaps = missing_intervals(current_gaps(days)).groupBy(*SERIES_KEY).agg(
        F.count("*").alias("gaps"), F.sum("missing_intervals").alias("missing_intervals")
    )
    none = F.lit(0).cast("long")
    return series_cursors(days).join(gaps, SERIES_KEY, "left").select(
        *SERIES_KEY, "latest_start", "candles", F.coalesce("gaps", none).alias("gaps"),
        F.coalesce("missing_intervals", none).alias("missing_intervals"),
    )
