"""Interior holes of candle series and the request chunks that refill them.

For neighbours a, b of a series in start order (duplicates included) the range
`[a.start + interval, b.start)` is a gap when it is non-empty; equal or overlapping
neighbours and off-grid starts are not gaps, and nothing before the first or after the
last row is one.

Scale: sorting a whole series in one task would put a hot instrument (which may hold a
third of all rows) on one executor. Rows are therefore ordered within (series, day) buckets,
which bounds a task to one day of one series, and the pairs that straddle two buckets are
found from each bucket's first and last start, a table of two rows per series-day.
Overlapping neighbours are found the same way with the opposite predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _neighbours(candles: DataFrame, series: list[str], keep, bucket_ms: int) -> DataFrame:
    """Neighbour pairs `(_t, _next)` of each series in start order (epoch micros) that `keep` accepts.

    `keep(t, next, step)` is a predicate on the pair and the series' interval in micros.
    """
    rows = candles.select(*series, F.unix_micros("start_time").alias("_t")).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket_ms * 1000))
    )
    step = F.col("interval_ms") * 1000

    in_bucket = (
        rows.withColumn("_next", F.lead("_t").over(Window.partitionBy(*series, "_b").orderBy("_t")))
        .where(F.col("_next").isNotNull() & keep(F.col("_t"), F.col("_next"), step))
        .select(*series, "_t", "_next")
    )

    bounds = rows.groupBy(*series, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    across = (
        bounds.withColumn("_next", F.lead("_first").over(Window.partitionBy(*series).orderBy("_b")))
        .where(F.col("_next").isNotNull() & keep(F.col("_last"), F.col("_next"), step))
        .select(*series, F.col("_last").alias("_t"), "_next")
    )
    return in_bucket.unionByName(across)


def find_gaps(candles: DataFrame, keys: list[str] | tuple[str, ...] = ("market", "symbol"),
              bucket_ms: int = DAY_MS) -> DataFrame:
    """Gaps `[gap_start, gap_end)` of every series `(*keys, interval_ms)`.

    `keys=("market",)` pools all symbols of a market and interval, as an unfiltered lookup
    does, so one symbol's rows can hide another's holes.
    """
    series = [*keys, "interval_ms"]
    pairs = _neighbours(candles, series, lambda t, nxt, step: t + step < nxt, bucket_ms)
    return pairs.select(
        *series,
        F.timestamp_micros(F.col("_t") + F.col("interval_ms") * 1000).alias("gap_start"),
        F.timestamp_micros("_next").alias("gap_end"),
    )


def find_overlaps(candles: DataFrame, keys: list[str] | tuple[str, ...] = ("market", "symbol"),
                  bucket_ms: int = DAY_MS) -> DataFrame:
    """Neighbours of a series where the next candle starts before this one ends.

    The counterpart of `find_gaps`: a repeated start (`next_start == start_time`) or an
    off-grid start inside the previous candle is not a gap, but it means the stored series
    holds more than one candle for some instant. `overlap_ms` is how far they overlap.
    """
    series = [*keys, "interval_ms"]
    pairs = _neighbours(candles, series, lambda t, nxt, step: nxt < t + step, bucket_ms)
    return pairs.select(
        *series,
        F.timestamp_micros("_t").alias("start_time"),
        F.timestamp_micros("_next").alias("next_start"),
        F.expr("(_t + interval_ms * 1000 - _next) div 1000").alias("overlap_ms"),
        F.when(F.col("_next") == F.col("_t"), F.lit("duplicate")).otherwise(F.lit("overlap")).alias("kind"),
    )


def _check_chunking(size: int, overlap: int) -> int:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"need 0 <= overlap < size, got size={size}, overlap={overlap}")
    return size - overlap


def chunk_ranges(ranges: DataFrame, size: int = 500, overlap: int = 10,
                 start: str = "gap_start", end: str = "gap_end") -> DataFrame:
    """Cut each `[start, end)` range into chunks of `size` intervals overlapping by `overlap`.

    Chunk k starts at `start + (size - overlap) * i * k` while that is before `end` and ends
    at `min(chunk start + size * i, end)`; the last chunk may lie inside the one before, and
    an empty range gives no chunk. Adds `chunk_idx`, `from_time` and `to_time`.
    """
    step_n = _check_chunking(size, overlap)
    lo = F.unix_micros(start)
    hi = F.unix_micros(end)
    step = F.col("interval_ms") * 1000 * step_n
    n_chunks = F.when((hi > lo) & (F.col("interval_ms") > 0), F.ceil((hi - lo) / step)).otherwise(0)
    staged = ranges.withColumn("_n", n_chunks.cast("int")).where(F.col("_n") > 0)
    exploded = staged.withColumn("chunk_idx", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    chunk_lo = lo + step * F.col("chunk_idx")
    chunk_hi = F.least(chunk_lo + F.col("interval_ms") * 1000 * size, hi)
    return exploded.withColumn("chunk_idx", F.col("chunk_idx").cast("int")).withColumn(
        "from_time", F.timestamp_micros(chunk_lo)
    ).withColumn("to_time", F.timestamp_micros(chunk_hi)).drop("_n")


def chunk_count(size: int = 500, overlap: int = 10, start: str = "gap_start", end: str = "gap_end"):
    """Number of chunks `chunk_ranges` cuts a range into, as a column expression."""
    step_n = _check_chunking(size, overlap)
    span = F.unix_micros(end) - F.unix_micros(start)
    step = F.col("interval_ms") * 1000 * step_n
    return F.when((span > 0) & (F.col("interval_ms") > 0), F.ceil(span / step)).otherwise(0).cast("long")


def _whole_intervals():
    """Whole intervals inside a gap; none in a series whose candles have no length."""
    span = F.unix_millis("gap_end") - F.unix_millis("gap_start")
    return F.when(F.col("interval_ms") > 0, F.floor(span / F.col("interval_ms"))).otherwise(0).cast("long")


def gap_summary(gaps: DataFrame, size: int = 500, overlap: int = 10,
                keys: list[str] | tuple[str, ...] = ("market", "symbol")) -> DataFrame:
    """Per gap: gaps of its series, chunks to refill it, missing intervals and a readable label."""
    series = [*keys, "interval_ms"]
    fmt = "yyyy-MM-dd HH:mm:ss"
    return gaps.select(
        *series,
        "gap_start",
        F.count(F.lit(1)).over(Window.partitionBy(*series)).alias("gaps"),
        chunk_count(size, overlap).alias("chunks"),
        _whole_intervals().alias("missing_intervals"),
        F.concat_ws(" - ", F.date_format("gap_start", fmt), F.date_format("gap_end", fmt)).alias("label"),
    )


def missing_intervals(gaps: DataFrame) -> DataFrame:
    """Gap rows with the number of whole intervals each one misses."""
    return gaps.withColumn("missing_intervals", _whole_intervals())
