"""Live runs: ask an exchange through the caller's function and keep a stored candle table current.

`fetch(request)` gets a dict with market, symbol, interval_ms, from_time and to_time, and returns an
HTTP status and a body; it may raise. At most `parallelism` calls run at a time, each followed by a
pause of `pause_s` seconds. Answers are written before they are decoded, refused ones count as
failures, and no failure keeps other requests from being sent or stored. Runs add their candles to
a table of `sinks.revisions` as one batch, so what is stored is never rewritten.

`context` can add columns to the requests that `fetch` then finds in them, such as a key or an
endpoint for each market.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.operators import planning
from candlekeep.operators.fetch import FetchFn, fetch_with
from candlekeep.operators.gaps import find_gaps
from candlekeep.plans.common import Tables
from candlekeep.plans.gaps import GAP_KEY, gap_chunks
from candlekeep.plans.settings import Settings
from candlekeep.plans.sync import default_start, validate
from candlekeep.schemas import BARS_COLUMNS, SERIES_KEY
from candlekeep.sinks.revisions import add_batch, next_batch, read_table
from candlekeep.sinks.tables import append_upsert_log, land_decoded_pages
from candlekeep.sources.candle_pages import CANDLE_ROW_COLUMNS

REQUEST = [*SERIES_KEY, "window_idx", "from_time", "to_time"]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ask_and_store(spark: SparkSession, run_dir: str, table: str, requests: DataFrame, timeframes: DataFrame, fetch: FetchFn,
                  context: Callable[[DataFrame], DataFrame] | None = None, **calls) -> tuple[DataFrame, DataFrame]:
    """Send requests, add the candles returned to `table`, and log the upsert.

    Returns one row per request sent, with `status`, `candles` and `error`, and the candles added.
    `calls` are arguments of `fetch_with`.
    """
    started = time.time()
    asked = context(requests) if context else requests
    extra = tuple(c for c in asked.columns if c not in requests.columns)
    labels = timeframes.select(F.col("label").alias("interval_label"), "interval_ms")
    page_id = F.xxhash64("request_key")
    pages = _written(
        fetch_with(asked, fetch, payload=extra, **calls).join(labels, "interval_ms", "left")
        .withColumns({"page_id": page_id, "request_id": page_id}), f"{run_dir}/pages")
    landed = land_decoded_pages(spark, pages, f"{run_dir}/decoded")
    batch = add_batch(landed.where(F.col("kind") == "candle").select(*CANDLE_ROW_COLUMNS), table, next_batch(spark, table))
    append_upsert_log(spark, f"{run_dir}/upsert_log", batch, table.rstrip("/").rpartition("/")[2], started)

    outcome = landed.groupBy("page_id").agg(F.count_if(F.col("kind") == "candle").alias("_n"), F.max("reason").alias("_refused"))
    candles = F.coalesce("_n", F.lit(0).cast("long"))
    error = F.coalesce("error", "_refused")
    sent = pages.join(outcome, "page_id", "left").select(
        "request_key", *REQUEST,
        F.when(error.isNotNull(), "failed").when(candles == 0, "empty").otherwise("written").alias("status"),
        candles.alias("candles"), error.alias("error"),
    )
    return sent, batch


def live_sync(t: Tables, table: str, fetch: FetchFn, settings: Settings, parallelism: int = 2, pause_s: float = 0.0,
              context: Callable[[DataFrame], DataFrame] | None = None, cursors: DataFrame | None = None) -> DataFrame:
    """One sync run of all due watched series. Returns one row per request sent.

    A series with candles asks for its next window. One without asks for window after window from the
    default start on, and stops after the first that returns candles or fails. `latest_start` is the
    series' latest candle after the run, null without any. With `cursors` (`streaming.status`), the
    candle table isn't read to see where series stand.
    """
    validate(settings)
    run_dir = t.run_dir("live_sync")
    grid = planning.series_grid(t.watchlist, t.spot_listings, t.timeframes, settings.source)
    stored = read_table(t.spark, table) if cursors is None else cursors.withColumnRenamed("latest_start", "start_time")
    resume = planning.resume_points(grid, stored, default_start(settings))
    due = _written(planning.due_series(resume, settings.now, settings.min_age_hours), f"{run_dir}/due")
    requests = planning.plan_sync_requests(due, default_start(settings), settings.now, settings.sync_overlap, settings.span_intervals)
    sent, batch = ask_and_store(t.spark, run_dir, table, requests, t.timeframes, fetch, context,
                                parallelism=parallelism, pause_s=pause_s, until_found=True)
    added = batch.groupBy(*SERIES_KEY).agg(F.max("start_time").alias("_added"))
    before = due.select(*SERIES_KEY, F.when(~F.col("is_cold"), F.col("resume_time")).alias("_before"))
    return sent.join(before, SERIES_KEY).join(added, SERIES_KEY, "left").select(
        *REQUEST, "status", "candles", F.greatest("_before", "_added").alias("latest_start"), "error"
    )


def live_backfill(t: Tables, table: str, fetch: FetchFn, settings: Settings, parallelism: int = 2, pause_s: float = 0.0,
                  context: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Refill the holes of all watched series. Returns one row per chunk asked for, with its error if it failed.

    Chunks are dealt out one by one, so the holes of a single series are fetched side by side.
    """
    validate(settings)
    run_dir = t.run_dir("live_backfill")
    grid = planning.series_grid(t.watchlist, t.spot_listings, t.timeframes, settings.source)
    candles = read_table(t.spark, table).select(*BARS_COLUMNS)
    watched = candles.join(grid.select(*SERIES_KEY), SERIES_KEY, "left_semi")
    chunks = gap_chunks(find_gaps(watched), settings).withColumnRenamed("chunk_idx", "window_idx")
    requests = chunks.withColumn("request_key", planning.request_key(*GAP_KEY, "window_idx"))
    sent, _ = ask_and_store(t.spark, run_dir, table, _written(requests, f"{run_dir}/chunks"), t.timeframes, fetch, context,
                            parallelism=parallelism, pause_s=pause_s, group_by=("request_key",))
    return sent
