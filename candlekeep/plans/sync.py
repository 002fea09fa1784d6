"""Sync jobs: track watched series, plan their requests, answer them from the landed archive, report.

The archive standing in for the exchange is the newest version of every candle decoded
from landed pages. A sync run plans one window per known series and all probe windows per
cold series, answers them with the binned range join, keeps only the first probe window
that returned candles for a cold series, and upserts the result into the stored candles.
"""

from __future__ import annotations

import time
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.functions.text import is_blank, strip_space
from candlekeep.operators import planning
from candlekeep.operators.fetch import fetch_ranges
from candlekeep.operators.gaps import find_gaps, missing_intervals
from candlekeep.operators.merge import check_keys, upsert
from candlekeep.operators.versions import latest_candle_versions
from candlekeep.plans.candles import candle_versions, merge_candles, pages_of_series, with_written_id
from candlekeep.plans.catalogue import bootstrap
from candlekeep.plans.candles import LATEST_VERSIONS_CTE
from candlekeep.sources.candle_pages import DECODED_PAGES_SQL
from candlekeep.sources.catalogue import catalogue_sql
from candlekeep.plans.common import Tables
from candlekeep.plans.settings import DEFAULT, Settings
from candlekeep.schemas import BARS_COLUMNS, CANDLE_KEY, CANDLE_VALUES, SERIES_KEY
from candlekeep.sinks.tables import (
    append_upsert_log, land_decoded_pages, read_candle_table, upsert_candle_table, with_day, write_clustered,
)
from candlekeep.sources.candle_pages import CANDLE_ROW_COLUMNS, decode_candles

RESUME_COLUMNS = ["source", "market", "symbol", "interval_ms", "resume_time", "is_cold"]
WINDOW_COLUMNS = [*SERIES_KEY, "window_idx", "from_time", "to_time"]


def validate(settings: Settings) -> None:
    """Raise on a configuration the planner cannot run with, before anything is written."""
    if not settings.source or not settings.source.strip():
        raise ValueError("source must be set")
    if not 0 <= settings.sync_overlap < settings.span_intervals:
        raise ValueError("need 0 <= sync_overlap < span_intervals")
    if not 0 <= settings.backfill_overlap < settings.backfill_chunk:
        raise ValueError("need 0 <= backfill_overlap < backfill_chunk")
    if settings.page_limit <= 0 or settings.lookback_years <= 0:
        raise ValueError("page_limit and lookback_years must be positive")


def default_start(settings: Settings):
    return planning.years_before(settings.now, settings.lookback_years)


def _grid(t: Tables, settings: Settings, listings: DataFrame | None = None, market: str = "spot") -> DataFrame:
    if listings is None:
        listings = t.spot_listings if market == "spot" else t.futures_listings
    return planning.series_grid(t.watchlist, listings, t.timeframes, settings.source, market)


def _resume(t: Tables, settings: Settings, candles: DataFrame | None = None,
            listings: DataFrame | None = None, market: str = "spot") -> DataFrame:
    return planning.resume_points(_grid(t, settings, listings, market),
                                  candles if candles is not None else t.bars, default_start(settings))


def planned_requests(t: Tables, settings: Settings, candles: DataFrame | None = None,
                     listings: DataFrame | None = None, market: str = "spot") -> DataFrame:
    """The requests of one sync run of `market` over `candles` (default: the folder's bars) and `listings`."""
    resume = _resume(t, settings, candles, listings, market)
    return planning.plan_sync_requests(resume, default_start(settings), settings.now,
                                       settings.sync_overlap, settings.span_intervals)


def timeframe_spans(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each timeframe's request span of 970 intervals, overlap of 20 and step."""
    return planning.timeframe_spans(Tables(spark, root).timeframes, settings.span_intervals, settings.sync_overlap)


def series_grid(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Watched, listed spot instruments of the source paired with their watched timeframes."""
    return _grid(Tables(spark, root), settings)


def watchlist_problems(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Watch-list entries the sync cannot use, with the reason."""
    t = Tables(spark, root)
    return planning.watchlist_problems(t.watchlist, t.spot_listings, t.timeframes, settings.source)


def resume_points(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each grid series' latest stored start, or the default start when it is cold."""
    return _resume(Tables(spark, root), settings).select(*RESUME_COLUMNS)


def due_series(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Grid series at least `min_age_hours` old, and all cold ones."""
    resume = _resume(Tables(spark, root), settings)
    return planning.due_series(resume, settings.now, settings.min_age_hours).select(*RESUME_COLUMNS)


def incremental_windows(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The next request window of every known series."""
    resume = _resume(Tables(spark, root), settings)
    return planning.incremental_windows(resume, settings.sync_overlap, settings.span_intervals).select(*WINDOW_COLUMNS)


def cold_start_windows(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """All probe windows of every cold series, from the default start up to now."""
    resume = _resume(Tables(spark, root), settings)
    return planning.cold_start_windows(resume, default_start(settings), settings.now,
                                       settings.sync_overlap, settings.span_intervals).select(*WINDOW_COLUMNS)


def catch_up_windows(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Windows covering each known series from its overlap point up to now."""
    resume = _resume(Tables(spark, root), settings)
    return planning.catch_up_windows(resume, settings.now, settings.sync_overlap,
                                     settings.span_intervals).select(*WINDOW_COLUMNS)


def plan_sync_requests(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The requests one sync run issues."""
    validate(settings)
    return planned_requests(Tables(spark, root), settings)


def request_urls(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The exchange address of every planned request."""
    t = Tables(spark, root)
    return planning.request_urls(planned_requests(t, settings), t.timeframes, settings.spot_base_url,
                                 settings.futures_base_url, settings.page_limit)


def sync_archive(t: Tables, series: DataFrame | None = None) -> DataFrame:
    """Newest decoded candle versions whose interval is a configured timeframe.

    With `series` (rows of market and symbol), only pages of those markets and upper-cased
    symbols are decoded: a request only ever matches candles of its own market and
    upper-cased symbol, so the answers are the same and the rest of the archive is never
    parsed. The symbol set is broadcast when its size is checked small, so no page body
    is shuffled.
    """
    pages = t.candle_pages if series is None else pages_of_series(t.candle_pages, series)
    lengths = t.timeframes.select("interval_ms").distinct()
    # The timeframes dimension is left to the optimizer's broadcast size threshold.
    return candle_versions(pages).join(lengths, "interval_ms", "left_semi")


def answer_requests(requests: DataFrame, archive: DataFrame, settings: Settings, work: str | None = None) -> DataFrame:
    """Candles returned for a run's requests, cold series keeping only their first non-empty probe.

    Returned rows carry the request's symbol and one row per candle key. The answers are
    read twice (for each cold series' first window and for the rows kept), so with a `work`
    folder they are written there once and read back instead of being joined again.
    """
    returned = fetch_ranges(requests, archive, ["request_key", "is_cold", "window_idx"], limit=settings.page_limit)
    if work is not None:
        returned.write.mode("overwrite").parquet(work)
        returned = returned.sparkSession.read.parquet(work)
    first = returned.groupBy(*SERIES_KEY).agg(F.min("window_idx").alias("_first"))
    kept = returned.join(first, SERIES_KEY).where(~F.col("is_cold") | (F.col("window_idx") == F.col("_first")))
    return kept.select(*CANDLE_KEY, *CANDLE_VALUES).dropDuplicates(CANDLE_KEY)


def sync_run(spark: SparkSession, t: Tables, candles: DataFrame, archive: DataFrame,
             settings: Settings, work: str | None = None) -> DataFrame:
    """The candles one sync run returns for the table `candles`."""
    return answer_requests(planned_requests(t, settings, candles), archive, settings, work)


def sync_once(spark: SparkSession, root: str, settings: Settings = DEFAULT, archive: DataFrame | None = None) -> DataFrame:
    """The stored candle table after one sync run answered from the landed archive.

    With `archive`, as kept by `streaming.archive.decoded_archive`, no page is parsed.
    """
    validate(settings)
    t = Tables(spark, root)
    run_dir = t.run_dir("sync_once")
    if archive is None:
        sync_archive(t, _grid(t, settings)).write.parquet(f"{run_dir}/archive")
        archive = spark.read.parquet(f"{run_dir}/archive")
    batch = sync_run(spark, t, t.bars, archive, settings, f"{run_dir}/answers")
    batch_path = f"{run_dir}/batch"
    batch.write.parquet(batch_path)
    return merge_candles(spark, run_dir, t.bars, spark.read.parquet(batch_path))


def futures_sync(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored candle table after one sync run of the watched futures instruments.

    As `sync_once`, with the series grid built from the futures listings and candles written
    under market 'futures'.
    """
    validate(settings)
    t = Tables(spark, root)
    run_dir = t.run_dir("futures_sync")
    archive_path = f"{run_dir}/archive"
    sync_archive(t, _grid(t, settings, market="futures")).write.parquet(archive_path)
    requests = planned_requests(t, settings, market="futures")
    batch = answer_requests(requests, spark.read.parquet(archive_path), settings, f"{run_dir}/answers")
    batch_path = f"{run_dir}/batch"
    batch.write.parquet(batch_path)
    return merge_candles(spark, run_dir, t.bars, spark.read.parquet(batch_path))


def catch_up_requests(t: Tables, settings: Settings, candles: DataFrame | None = None) -> DataFrame:
    """Requests of a catch-up run: every window from each known series' overlap point up to now,
    and all probe windows of each cold series."""
    resume = _resume(t, settings, candles)
    known = planning.catch_up_windows(resume, settings.now, settings.sync_overlap, settings.span_intervals)
    cold = planning.cold_start_windows(resume, default_start(settings), settings.now,
                                       settings.sync_overlap, settings.span_intervals)
    windows = known.withColumn("is_cold", F.lit(False)).unionByName(cold.withColumn("is_cold", F.lit(True)))
    return windows.select(
        planning.request_key("market", "symbol", "interval_ms", "window_idx").alias("request_key"),
        *SERIES_KEY, "is_cold", "window_idx", "from_time", "to_time",
    )


def catch_up_sync(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored candle table after one catch-up run answered from the landed archive.

    Unlike `sync_once`, which advances a known series by one page per run, a catch-up run
    requests every window from twenty intervals before the series' latest candle up to now,
    so one run brings every known series current; cold series keep their first probe window
    that returned candles. All windows of all series are answered by one range join.
    """
    validate(settings)
    t = Tables(spark, root)
    run_dir = t.run_dir("catch_up_sync")
    archive_path = f"{run_dir}/archive"
    sync_archive(t, _grid(t, settings)).write.parquet(archive_path)
    batch = answer_requests(catch_up_requests(t, settings), spark.read.parquet(archive_path), settings,
                            f"{run_dir}/answers")
    batch_path = f"{run_dir}/batch"
    batch.write.parquet(batch_path)
    return merge_candles(spark, run_dir, t.bars, spark.read.parquet(batch_path))


def sync_until_current(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Repeat sync runs against the landed archive until no watched series advances.

    The candle table is written once in clustered layout; each run then rewrites only the
    (market, interval, day) partitions its returned candles touch, so a run costs what it
    returns, not the size of the table. A run that moves no grid series' latest start is
    the fixed point.
    """
    validate(settings)
    t = Tables(spark, root)
    run_dir = t.run_dir("sync_until_current")
    table = f"{run_dir}/candles"
    write_clustered(with_day(t.bars.select(*BARS_COLUMNS)), table, dynamic=False)
    archive_path = f"{run_dir}/archive"
    sync_archive(t, _grid(t, settings)).write.parquet(archive_path)
    archive = spark.read.parquet(archive_path)
    for run in count():
        started = time.time()
        candles = read_candle_table(spark, table).select(*BARS_COLUMNS)
        resume = _resume(t, settings, candles)
        batch_path = f"{run_dir}/runs/{run}"
        sync_run(spark, t, candles, archive, settings, f"{run_dir}/answers/{run}").write.parquet(batch_path)
        batch = spark.read.parquet(batch_path)
        advanced = (
            batch.groupBy(*SERIES_KEY).agg(F.max("start_time").alias("_new"))
            .join(resume.select(*SERIES_KEY, "resume_time", "is_cold"), SERIES_KEY)
            .where(F.col("is_cold") | (F.col("_new") > F.col("resume_time")))
            .limit(1).count()
        )
        check_keys(batch, ["market", "symbol"])
        upsert_candle_table(
            spark, table, with_written_id(batch),
            lambda stored, b: upsert(stored.select(*BARS_COLUMNS), b, CANDLE_KEY),
        )
        append_upsert_log(spark, f"{run_dir}/upsert_log", batch, "bars", started)
        if not advanced:
            break
    return read_candle_table(spark, table).select(*[c for c in BARS_COLUMNS if c != "object_id"])


def ingest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per watched series and market: rows written, pages rejected and what the run amounted to."""
    t = Tables(spark, root)
    tf = t.timeframes.select("label", "interval_ms")
    grid = (
        t.watchlist.select("source", strip_space(F.col("symbol")).alias("symbol"), F.col("timeframe").alias("label"))
        .where(~is_blank(F.col("symbol")))
        .join(tf, "label")
        .select("source", "symbol", "label", "interval_ms").distinct()
    )
    # One narrow pass decodes every page; only compact rows (page keys, landed candles and
    # refused page ids) are joined and aggregated afterwards, so no page body is shuffled.
    landed = land_decoded_pages(spark, t.candle_pages, f"{t.run_dir('ingest_run_report')}/decoded")
    refused = landed.where(F.col("kind") == "refused").select("page_id", F.lit(True).alias("_refused")).distinct()
    nonempty = landed.where(F.col("kind") == "candle").select("page_id", F.lit(True).alias("_nonempty")).distinct()
    page_stats = (
        t.candle_pages.select("page_id", "market", "symbol", "interval_label").dropDuplicates(["page_id"])
        .join(refused, "page_id", "left").join(nonempty, "page_id", "left")
        .groupBy("market", "symbol", "interval_label").agg(
            F.count(F.lit(1)).alias("_pages"),
            F.count("_refused").alias("rejected"),
            F.count("_nonempty").alias("_nonempty"),
        )
    )
    versions = latest_candle_versions(landed.where(F.col("kind") == "candle").select(*CANDLE_ROW_COLUMNS))
    stored = t.bars.select(*CANDLE_KEY, *CANDLE_VALUES)
    same = [versions[c].eqNullSafe(stored[c]) for c in CANDLE_KEY + CANDLE_VALUES]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    changed = versions.join(stored, cond, "left_anti")
    written = changed.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("written"))
    with_pages = (
        grid.join(page_stats, (grid["symbol"] == page_stats["symbol"]) & (grid["label"] == page_stats["interval_label"]))
        .select(grid["source"], page_stats["market"], grid["symbol"], grid["interval_ms"],
                "_pages", "rejected", "_nonempty")
        .join(written, SERIES_KEY, "left")
        .withColumn("written", F.coalesce("written", F.lit(0)).cast("long"))
    )
    status = (
        F.when(F.col("rejected") == F.col("_pages"), F.lit("failed"))
        .when(F.col("written") > 0, F.lit("written"))
        .when(F.col("_nonempty") > 0, F.lit("fresh"))
        .otherwise(F.lit("empty"))
    )
    reported = with_pages.select("source", "market", "symbol", "interval_ms", "written",
                                 F.col("rejected").cast("long").alias("rejected"), status.alias("status"))
    idle = grid.join(reported.select("source", "symbol", "interval_ms").distinct(),
                     ["source", "symbol", "interval_ms"], "left_anti").select(
        "source", F.lit(None).cast("string").alias("market"), "symbol", "interval_ms",
        F.lit(0).cast("long").alias("written"), F.lit(0).cast("long").alias("rejected"), F.lit("empty").alias("status"),
    )
    return reported.unionByName(idle)


def series_health_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per watched series: resume point, cold or due, stored rows, gaps and missing intervals."""
    t = Tables(spark, root)
    resume = _resume(t, settings)
    due = planning.due_series(resume, settings.now, settings.min_age_hours).select(
        *SERIES_KEY, F.lit(True).alias("_due")
    )
    tracked = t.bars.join(resume.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    counts = tracked.groupBy(*SERIES_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    gap_stats = missing_intervals(find_gaps(tracked)).groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("_gaps"), F.sum("missing_intervals").alias("_missing")
    )
    return (
        resume.join(due, SERIES_KEY, "left").join(counts, SERIES_KEY, "left").join(gap_stats, SERIES_KEY, "left")
        .select(
            *RESUME_COLUMNS,
            F.coalesce("_due", F.lit(False)).alias("due"),
            F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("_gaps", F.lit(0)).cast("long").alias("gaps"),
            F.coalesce("_missing", F.lit(0)).cast("long").alias("missing_intervals"),
        )
    )


def service_startup(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bootstrap listings of sources with none stored, then plan the first sync run with them."""
    validate(settings)
    t = Tables(spark, root)
    listings = bootstrap(spark, t, t.run_dir("service_startup"))
    return planned_requests(t, settings, listings=listings)



# Reference SQL (DuckDB, over views named after the tables) stating what each planning job
# returns, for source 'vexa' and now = 2026-02-02 00:00:00 UTC.

_WS = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
_TRIMMED = "regexp_replace(symbol, '^" + _WS + "+|" + _WS + "+$', '', 'g')"

_LISTED_SYMBOLS = "SELECT symbol FROM spot_listings WHERE source = 'vexa'"


def _grid_cte(listed: str) -> str:
    """Planning WITH-list for watched symbols listed in the `listed` subquery."""
    return _GRID_TEMPLATE.replace("{listed}", listed)


_GRID_TEMPLATE = f"""
grid AS (
  SELECT DISTINCT w.source, 'spot' AS market, {_TRIMMED} AS symbol, t.label, t.interval_ms
  FROM watchlist w JOIN timeframes t ON w.timeframe = t.label
  WHERE w.source = 'vexa' AND {_TRIMMED} <> ''
    AND {_TRIMMED} IN ({{listed}})
),
resume AS (
  SELECT g.source, g.market, g.symbol, g.interval_ms,
         coalesce(max(b.start_time), TIMESTAMPTZ '2023-02-02 00:00:00+00') AS resume_time,
         max(b.start_time) IS NULL AS is_cold
  FROM grid g LEFT JOIN bars b
    ON b.market = g.market AND b.symbol = g.symbol AND b.interval_ms = g.interval_ms
  GROUP BY g.source, g.market, g.symbol, g.interval_ms
),
incremental AS (
  SELECT market, symbol, interval_ms, 0 AS window_idx,
         resume_time - to_milliseconds(20 * interval_ms) AS from_time,
         resume_time + to_milliseconds(950 * interval_ms) AS to_time
  FROM resume WHERE NOT is_cold
),
cold AS (
  SELECT market, symbol, interval_ms, CAST(k AS INTEGER) AS window_idx,
         TIMESTAMPTZ '2023-02-02 00:00:00+00' + to_milliseconds(970 * interval_ms * k - 20 * interval_ms) AS from_time,
         TIMESTAMPTZ '2023-02-02 00:00:00+00' + to_milliseconds(970 * interval_ms * (k + 1) - 20 * interval_ms) AS to_time
  FROM (SELECT *, unnest(range(CAST(ceil((epoch_ms(TIMESTAMPTZ '2026-02-02 00:00:00+00')
                                          - epoch_ms(TIMESTAMPTZ '2023-02-02 00:00:00+00'))
                                         / (970.0 * interval_ms)) AS BIGINT))) AS k
        FROM resume WHERE is_cold)
),
plan AS (
  SELECT market || '|' || symbol || '|' || interval_ms || '|' || window_idx AS request_key,
         market, symbol, interval_ms, is_cold, window_idx, from_time, to_time
  FROM (SELECT *, false AS is_cold FROM incremental UNION ALL SELECT *, true AS is_cold FROM cold)
)"""

_GRID_CTE = _grid_cte(_LISTED_SYMBOLS)

TIMEFRAME_SPANS_SQL = """
SELECT label, interval_ms, 970 * interval_ms AS max_request_ms, 20 * interval_ms AS overlap_ms,
       950 * interval_ms AS step_ms
FROM timeframes
"""

SERIES_GRID_SQL = "WITH" + _GRID_CTE + "\nSELECT source, market, symbol, label, interval_ms FROM grid"

RESUME_POINTS_SQL = "WITH" + _GRID_CTE + "\nSELECT * FROM resume"

DUE_SERIES_SQL = "WITH" + _GRID_CTE + """
SELECT * FROM resume WHERE is_cold OR resume_time <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
"""

INCREMENTAL_WINDOWS_SQL = "WITH" + _GRID_CTE + "\nSELECT * FROM incremental"

COLD_START_WINDOWS_SQL = "WITH" + _GRID_CTE + "\nSELECT * FROM cold"

CATCH_UP_WINDOWS_SQL = "WITH" + _GRID_CTE + """
SELECT market, symbol, interval_ms, CAST(k AS INTEGER) AS window_idx,
       lo + to_milliseconds(950 * interval_ms * k) AS from_time,
       least(lo + to_milliseconds(950 * interval_ms * k + 970 * interval_ms), TIMESTAMPTZ '2026-02-02 00:00:00+00') AS to_time
FROM (SELECT *, unnest(range(CAST(greatest(0, ceil((epoch_ms(TIMESTAMPTZ '2026-02-02 00:00:00+00') - epoch_ms(lo))
                                                 / (950.0 * interval_ms))) AS BIGINT))) AS k
      FROM (SELECT *, resume_time - to_milliseconds(20 * interval_ms) AS lo FROM resume WHERE NOT is_cold))
"""

PLAN_SYNC_REQUESTS_SQL = "WITH" + _GRID_CTE + "\nSELECT * FROM plan"

REQUEST_URLS_SQL = "WITH" + _GRID_CTE + """
SELECT request_key,
       CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '""" + _WS + """*') THEN NULL
            ELSE CASE market WHEN 'spot' THEN 'https://spot.invalid/api/v3/klines'
                             WHEN 'futures' THEN 'https://futures.invalid/fapi/v1/klines' END
                 || '?symbol=' || upper(symbol) || '&interval=' || t.label
                 || '&startTime=' || epoch_ms(from_time) || '&endTime=' || epoch_ms(to_time) || '&limit=1000'
       END AS url,
       CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '""" + _WS + """*') THEN 'empty symbol' END AS error
FROM plan p LEFT JOIN timeframes t USING (interval_ms)
"""

WATCHLIST_PROBLEMS_SQL = f"""
WITH staged AS (
  SELECT w.*, {_TRIMMED} AS sym,
         CASE WHEN source <> 'vexa' THEN 'other_source'
              WHEN {_TRIMMED} = '' THEN 'blank_symbol'
              WHEN timeframe IS NULL OR timeframe NOT IN (SELECT label FROM timeframes) THEN 'timeframe'
              WHEN {_TRIMMED} NOT IN (SELECT symbol FROM spot_listings WHERE source = 'vexa') THEN 'not_listed'
         END AS base
  FROM watchlist w
)
SELECT entry_id, source, symbol, timeframe, reason FROM (
  SELECT *, coalesce(base, CASE WHEN row_number() OVER (PARTITION BY base IS NULL, sym, timeframe
                                                        ORDER BY entry_id) > 1
                                 AND base IS NULL THEN 'repeat' END) AS reason
  FROM staged
) WHERE reason IS NOT NULL
"""

SERIES_HEALTH_REPORT_SQL = "WITH" + _GRID_CTE + ", " + """
gaps AS (
  SELECT market, symbol, interval_ms,
         (epoch_ms(nxt) - epoch_ms(start_time) - interval_ms) // interval_ms AS missing
  FROM (SELECT market, symbol, interval_ms, start_time,
               lead(start_time) OVER (PARTITION BY market, symbol, interval_ms ORDER BY start_time) AS nxt
        FROM bars)
  WHERE nxt IS NOT NULL AND start_time + to_milliseconds(interval_ms) < nxt
)
SELECT r.source, r.market, r.symbol, r.interval_ms, r.resume_time, r.is_cold,
       r.is_cold OR r.resume_time <= TIMESTAMPTZ '2026-02-01 00:00:00+00' AS due,
       (SELECT count(*) FROM bars b WHERE b.market = r.market AND b.symbol = r.symbol
          AND b.interval_ms = r.interval_ms) AS rows,
       (SELECT count(*) FROM gaps g WHERE g.market = r.market AND g.symbol = r.symbol
          AND g.interval_ms = r.interval_ms) AS gaps,
       CAST(coalesce((SELECT sum(missing) FROM gaps g WHERE g.market = r.market AND g.symbol = r.symbol
          AND g.interval_ms = r.interval_ms), 0) AS BIGINT) AS missing_intervals
FROM resume r
"""

SERVICE_STARTUP_SQL = "WITH" + catalogue_sql("spot") + "," + _grid_cte(
    _LISTED_SYMBOLS + " UNION SELECT symbol FROM spot_elements WHERE drop_reason IS NULL AND source = 'vexa'"
    " AND NOT EXISTS (SELECT 1 FROM spot_listings WHERE source = 'vexa')"
) + "\nSELECT * FROM plan"

# The archive answers of one sync run and the candle table after it; object_id of written
# rows is open, left null here.
_SYNC_RUN_SQL = """,
archive AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, upper(symbol), interval_ms, start_time
                                              ORDER BY fetched_at DESC, page_id DESC) AS dup
                 FROM versions WHERE interval_ms IN (SELECT interval_ms FROM timeframes))
  WHERE dup = 1
),
answers AS (
  SELECT * FROM (
    SELECT p.market, p.symbol, p.interval_ms, p.is_cold, p.window_idx, a.start_time,
           a.o, a.h, a.l, a.c, a.v, a.bv, a.n,
           row_number() OVER (PARTITION BY p.request_key ORDER BY a.start_time) AS rk
    FROM {requests} p JOIN archive a
      ON a.market = p.market AND a.interval_ms = p.interval_ms AND upper(a.symbol) = upper(p.symbol)
     AND a.start_time BETWEEN p.from_time AND p.to_time
  ) WHERE rk <= 1000
),
kept AS (
  SELECT * FROM answers s
  WHERE NOT is_cold OR window_idx = (SELECT min(window_idx) FROM answers x WHERE x.market = s.market
                                       AND x.symbol = s.symbol AND x.interval_ms = s.interval_ms)
),
returned AS (SELECT DISTINCT ON (market, symbol, interval_ms, start_time)
                    market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM kept)
SELECT object_id, market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM returned r WHERE r.market = b.market AND r.symbol = b.symbol
                    AND r.interval_ms = b.interval_ms AND r.start_time = b.start_time)
UNION ALL
SELECT CAST(NULL AS VARCHAR), * FROM returned
"""

SYNC_ONCE_SQL = "WITH" + _GRID_CTE + "," + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + _SYNC_RUN_SQL.replace(
    "{requests}", "plan")

# Catch-up windows of known series and probe windows of cold series, keyed like the plan.
_CATCH_UP_CTE = """,
catch_up AS (
  SELECT market, symbol, interval_ms, CAST(k AS INTEGER) AS window_idx,
         lo + to_milliseconds(950 * interval_ms * k) AS from_time,
         least(lo + to_milliseconds(950 * interval_ms * k + 970 * interval_ms),
               TIMESTAMPTZ '2026-02-02 00:00:00+00') AS to_time
  FROM (SELECT *, unnest(range(CAST(greatest(0, ceil((epoch_ms(TIMESTAMPTZ '2026-02-02 00:00:00+00') - epoch_ms(lo))
                                                   / (950.0 * interval_ms))) AS BIGINT))) AS k
        FROM (SELECT *, resume_time - to_milliseconds(20 * interval_ms) AS lo FROM resume WHERE NOT is_cold))
),
catch_up_plan AS (
  SELECT market || '|' || symbol || '|' || interval_ms || '|' || window_idx AS request_key,
         market, symbol, interval_ms, is_cold, window_idx, from_time, to_time
  FROM (SELECT *, false AS is_cold FROM catch_up UNION ALL SELECT *, true AS is_cold FROM cold)
)"""

FUTURES_SYNC_SQL = ("WITH" + _grid_cte("SELECT symbol FROM futures_listings WHERE source = 'vexa'").replace(
    "'spot' AS market", "'futures' AS market") + "," + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE
    + _SYNC_RUN_SQL.replace("{requests}", "plan"))

CATCH_UP_SYNC_SQL = ("WITH" + _GRID_CTE + _CATCH_UP_CTE + "," + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE
                     + _SYNC_RUN_SQL.replace("{requests}", "catch_up_plan"))

INGEST_RUN_REPORT_SQL = "WITH" + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + f""",
report_grid AS (
  SELECT DISTINCT w.source, {_TRIMMED} AS symbol, t.interval_ms, t.label
  FROM watchlist w JOIN timeframes t ON w.timeframe = t.label
  WHERE {_TRIMMED} <> ''
),
per_market AS (
  SELECT g.source, v.market, g.symbol, g.interval_ms,
         count(DISTINCT v.page_id) AS n_pages,
         count(DISTINCT CASE WHEN v.reason IS NOT NULL THEN v.page_id END) AS rejected,
         count(DISTINCT CASE WHEN v.reason IS NULL AND v.n_elements > 0 THEN v.page_id END) AS nonempty
  FROM report_grid g JOIN verdicts v ON v.symbol = g.symbol AND v.interval_label = g.label
  GROUP BY g.source, v.market, g.symbol, g.interval_ms
),
written AS (
  SELECT market, symbol, interval_ms, count(*) AS written FROM versions x
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.market = x.market AND b.symbol = x.symbol
                      AND b.interval_ms = x.interval_ms AND b.start_time = x.start_time
                      AND b.o IS NOT DISTINCT FROM x.o AND b.h IS NOT DISTINCT FROM x.h
                      AND b.l IS NOT DISTINCT FROM x.l AND b.c IS NOT DISTINCT FROM x.c
                      AND b.v IS NOT DISTINCT FROM x.v AND b.bv IS NOT DISTINCT FROM x.bv
                      AND b.n IS NOT DISTINCT FROM x.n)
  GROUP BY market, symbol, interval_ms
)
SELECT p.source, p.market, p.symbol, p.interval_ms, coalesce(w.written, 0) AS written, p.rejected,
       CASE WHEN p.rejected = p.n_pages THEN 'failed' WHEN coalesce(w.written, 0) > 0 THEN 'written'
            WHEN p.nonempty > 0 THEN 'fresh' ELSE 'empty' END AS status
FROM per_market p LEFT JOIN written w USING (market, symbol, interval_ms)
UNION ALL
SELECT g.source, CAST(NULL AS VARCHAR), g.symbol, g.interval_ms, 0, 0, 'empty'
FROM (SELECT DISTINCT source, symbol, interval_ms FROM report_grid) g
WHERE NOT EXISTS (SELECT 1 FROM per_market p WHERE p.source = g.source AND p.symbol = g.symbol
                    AND p.interval_ms = g.interval_ms)
"""
