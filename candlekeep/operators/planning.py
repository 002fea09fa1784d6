"""Sync planning: which series to track, where each resumes, and which windows to request.

The service tracks the watched spot instruments of one source at each watched timeframe.
A series with stored candles resumes at its latest start and asks for the next window,
overlapping the last twenty intervals so recent revisions are picked up again; a series
with no rows is cold and probes consecutive windows from a default start three calendar
years back up to now. Every step is a join, aggregate or generated sequence over all
series at once; the driver only holds the scalar arguments.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlekeep.functions.text import is_blank, strip_space
from candlekeep.schemas import SERIES_KEY


def years_before(now: datetime, years: int) -> datetime:
    """`now` moved back by calendar years; 29 February maps to 28 February."""
    try:
        return now.replace(year=now.year - years)
    except ValueError:
        return now.replace(year=now.year - years, day=28)


def usable_watch_entries(watchlist: DataFrame, timeframes: DataFrame, source: str) -> DataFrame:
    """Watch entries of `source` with a non-blank trimmed symbol and an exact timeframe label."""
    entries = watchlist.where(F.col("source") == source).select(
        "entry_id", "source", strip_space(F.col("symbol")).alias("symbol"), F.col("timeframe").alias("label")
    ).where(~is_blank(F.col("symbol")))
    return entries.join(timeframes.select("label", "interval_ms"), "label", "inner")


def series_grid(watchlist: DataFrame, listings: DataFrame, timeframes: DataFrame, source: str,
                market: str = "spot") -> DataFrame:
    """One row per distinct watched (source, symbol, timeframe) whose symbol is listed for the source.

    `listings` are the stored instruments of `market`. Listing status is ignored; the symbol
    must equal a stored listing symbol exactly.
    """
    listed = listings.where(F.col("source") == source).select("symbol").distinct()
    return (
        usable_watch_entries(watchlist, timeframes, source)
        .join(listed, "symbol", "left_semi")
        .select("source", F.lit(market).alias("market"), "symbol", "label", "interval_ms")
        .distinct()
    )


def watchlist_problems(watchlist: DataFrame, listings: DataFrame, timeframes: DataFrame, source: str) -> DataFrame:
    """Watch entries the grid does not use, with the first reason that applies."""
    listed = listings.where(F.col("source") == source).select(F.col("symbol").alias("_listed")).distinct()
    labels = timeframes.select(F.col("label").alias("_label")).distinct()
    trimmed = strip_space(F.col("symbol"))
    staged = (
        watchlist.withColumn("_sym", trimmed)
        .join(labels, F.col("timeframe") == F.col("_label"), "left")
        .join(listed, F.col("_sym") == F.col("_listed"), "left")
    )
    base_reason = (
        F.when(F.col("source") != source, F.lit("other_source"))
        .when(is_blank(F.col("_sym")), F.lit("blank_symbol"))
        .when(F.col("_label").isNull(), F.lit("timeframe"))
        .when(F.col("_listed").isNull(), F.lit("not_listed"))
    )
    staged = staged.withColumn("_base", base_reason)
    first_use = F.row_number().over(Window.partitionBy("_sym", "timeframe").orderBy("entry_id"))
    usable = staged.where(F.col("_base").isNull()).withColumn("_rank", first_use).select("entry_id", "_rank")
    return (
        staged.join(usable, "entry_id", "left")
        .withColumn("reason", F.coalesce(F.col("_base"), F.when(F.col("_rank") > 1, F.lit("repeat"))))
        .where(F.col("reason").isNotNull())
        .select("entry_id", "source", "symbol", "timeframe", "reason")
    )


def resume_points(grid: DataFrame, candles: DataFrame, default_start: datetime) -> DataFrame:
    """Each grid series' latest stored start, or `default_start` (and `is_cold`) when it has none.

    Candles are first narrowed to grid series with a semi join, so the cursor aggregate
    reads only tracked series; the aggregate is partial, so a hot series costs one row per
    map task.
    """
    tracked = candles.select(*SERIES_KEY, "start_time").join(grid.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    latest = tracked.groupBy(*SERIES_KEY).agg(F.max("start_time").alias("_latest"))
    return grid.join(latest, SERIES_KEY, "left").select(
        "source", "market", "symbol", "interval_ms",
        F.coalesce(F.col("_latest"), F.lit(default_start)).alias("resume_time"),
        F.col("_latest").isNull().alias("is_cold"),
    )


def due_series(resume: DataFrame, now: datetime, min_age_hours: float | None) -> DataFrame:
    """Series whose resume point is at least `min_age_hours` old, and all cold series."""
    if min_age_hours is None:
        return resume
    cutoff = now - timedelta(hours=min_age_hours)
    return resume.where(F.col("is_cold") | (F.col("resume_time") <= F.lit(cutoff)))


def _shift(ts, intervals, interval_ms="interval_ms"):
    return F.timestamp_micros(F.unix_micros(ts) + F.col(interval_ms) * 1000 * intervals)


def incremental_windows(resume: DataFrame, overlap: int = 20, span: int = 970) -> DataFrame:
    """One request per known series: `[latest - overlap i, latest + (span - overlap) i]`, not capped at now."""
    return resume.where(~F.col("is_cold")).select(
        *SERIES_KEY,
        F.lit(0).alias("window_idx"),
        _shift(F.col("resume_time"), -overlap).alias("from_time"),
        _shift(F.col("resume_time"), span - overlap).alias("to_time"),
    )


def cold_start_windows(resume: DataFrame, default_start: datetime, now: datetime,
                       overlap: int = 20, span: int = 970) -> DataFrame:
    """Consecutive probe windows of each cold series, from the default start up to now.

    Probe k covers `[d - overlap i + span i k, that + span i]` for every k with `d + span i k < now`.
    """
    d_us = F.unix_micros(F.lit(default_start))
    now_us = F.unix_micros(F.lit(now))
    step = F.col("interval_ms") * 1000 * span
    n = F.when(now_us > d_us, F.ceil((now_us - d_us) / step)).otherwise(0).cast("int")
    cold = resume.where(F.col("is_cold")).withColumn("_n", n).where(F.col("_n") > 0)
    probes = cold.withColumn("window_idx", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    lo = d_us - F.col("interval_ms") * 1000 * overlap + step * F.col("window_idx")
    return probes.select(
        *SERIES_KEY,
        F.col("window_idx").cast("int").alias("window_idx"),
        F.timestamp_micros(lo).alias("from_time"),
        F.timestamp_micros(lo + step).alias("to_time"),
    )


def catch_up_windows(resume: DataFrame, now: datetime, overlap: int = 20, span: int = 970) -> DataFrame:
    """Windows covering a known series from `latest - overlap i` up to now.

    Window k starts at `from + (span - overlap) i k` while that is before now and ends at
    `min(start + span i, now)`; the last window may lie inside the one before.
    """
    lo = F.unix_micros("resume_time") - F.col("interval_ms") * 1000 * overlap
    hi = F.unix_micros(F.lit(now))
    step = F.col("interval_ms") * 1000 * (span - overlap)
    n = F.when(hi > lo, F.ceil((hi - lo) / step)).otherwise(0).cast("int")
    known = resume.where(~F.col("is_cold")).withColumn("_lo", lo).withColumn("_n", n).where(F.col("_n") > 0)
    win = known.withColumn("window_idx", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    start = F.col("_lo") + step * F.col("window_idx")
    return win.select(
        *SERIES_KEY,
        F.col("window_idx").cast("int").alias("window_idx"),
        F.timestamp_micros(start).alias("from_time"),
        F.timestamp_micros(F.least(start + F.col("interval_ms") * 1000 * span, hi)).alias("to_time"),
    )


def request_key(*cols: str):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def plan_sync_requests(due: DataFrame, default_start: datetime, now: datetime,
                       overlap: int = 20, span: int = 970) -> DataFrame:
    """The requests of one sync run: one window per known series, all probes per cold series.

    One pass over the resume points: a known series explodes to its single incremental
    window and a cold one to its probe windows, so the resume points (an aggregate over the
    stored candles) are computed once, not once per kind of window.
    """
    d_us = F.unix_micros(F.lit(default_start))
    now_us = F.unix_micros(F.lit(now))
    i_us = F.col("interval_ms") * 1000
    step = i_us * span
    n_probes = F.when(now_us > d_us, F.ceil((now_us - d_us) / step)).otherwise(0).cast("int")
    windows = F.when(
        F.col("is_cold"),
        F.when(n_probes > 0, F.sequence(F.lit(0), n_probes - 1)).otherwise(F.array().cast("array<int>")),
    ).otherwise(F.array(F.lit(0)))
    exploded = due.select(*SERIES_KEY, "resume_time", "is_cold", F.explode(windows).alias("window_idx"))
    cold_lo = d_us - i_us * overlap + step * F.col("window_idx")
    known_lo = F.unix_micros("resume_time") - i_us * overlap
    lo = F.when(F.col("is_cold"), cold_lo).otherwise(known_lo)
    hi = F.when(F.col("is_cold"), cold_lo + step).otherwise(F.unix_micros("resume_time") + i_us * (span - overlap))
    return exploded.select(
        request_key("market", "symbol", "interval_ms", "window_idx").alias("request_key"),
        *SERIES_KEY, "is_cold", F.col("window_idx").cast("int").alias("window_idx"),
        F.timestamp_micros(lo).alias("from_time"), F.timestamp_micros(hi).alias("to_time"),
    )


def request_urls(requests: DataFrame, timeframes: DataFrame, spot_base: str, futures_base: str,
                 limit: int = 1000) -> DataFrame:
    """Address each request: endpoint by market, upper-cased symbol, label, epoch-ms bounds, limit.

    A request with a blank symbol gets no url and the error 'empty symbol'.
    """
    base = F.when(F.col("market") == "spot", F.lit(spot_base)).when(F.col("market") == "futures", F.lit(futures_base))
    url = F.format_string(
        "%s?symbol=%s&interval=%s&startTime=%d&endTime=%d&limit=%d",
        base, F.upper("symbol"), F.col("label"), F.unix_millis("from_time"), F.unix_millis("to_time"), F.lit(limit),
    )
    blank = is_blank(F.col("symbol"))
    return requests.join(timeframes.select("label", "interval_ms"), "interval_ms", "left").select(
        "request_key",
        F.when(~blank, url).alias("url"),
        F.when(blank, F.lit("empty symbol")).alias("error"),
    )


def timeframe_spans(timeframes: DataFrame, span: int = 970, overlap: int = 20) -> DataFrame:
    """Each timeframe's request span, overlap and step in milliseconds."""
    return timeframes.select(
        "label", "interval_ms",
        (F.col("interval_ms") * span).alias("max_request_ms"),
        (F.col("interval_ms") * overlap).alias("overlap_ms"),
        (F.col("interval_ms") * (span - overlap)).alias("step_ms"),
    )
