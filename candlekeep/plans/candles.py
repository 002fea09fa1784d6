"""Jobs over landed candle pages: decoding, rejects, revisions, batch ingest and upsert logs.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
Jobs that change a table write the new table (and its quarantine and log) under a fresh
folder in the session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.operators.merge import check_keys, derived_id, upsert
from candlekeep.operators.versions import latest_candle_versions as newest_versions
from candlekeep.plans.common import Tables
from candlekeep.sources.tables import broadcast_if_small
from candlekeep.schemas import BARS_COLUMNS, CANDLE_KEY, CANDLE_VALUES
from candlekeep.sinks.tables import (
    append_upsert_log, land_decoded_pages, read_candle_table, with_day, write_clustered, write_parquet,
)
from candlekeep.sources.candle_pages import (
    CANDLE_ROW_COLUMNS, REJECT_COLUMNS, accepted_elements, build_candle_rows, candle_rows,
    DECODED_PAGES_SQL, check_pages, decode_candles, decoded_and_refused, epoch_conversions, page_verdicts, split_decoded,
    request_intervals,
)

VERSION_COLUMNS = [*CANDLE_KEY, *CANDLE_VALUES, "fetched_at", "page_id"]


def land_decoded(spark: SparkSession, pages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode pages in one pass, write candles and refused pages under `path`, return both read back.

    Rows are one per (page_id, pos) and rejects one per page. The refused pages under
    `path/kind=refused` are the quarantine table of the run.
    """
    return split_decoded(land_decoded_pages(spark, pages, path))


def landed_candles(landed: DataFrame) -> DataFrame:
    """Candle rows of a landed decode."""
    return landed.where(F.col("kind") == "candle").select(*CANDLE_ROW_COLUMNS)


def decode_candle_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed candle rows of every accepted page, one per (page_id, pos); rejected pages are quarantined."""
    t = Tables(spark, root)
    rows, _ = land_decoded(spark, t.candle_pages, f"{t.run_dir('decode_candle_pages')}/decoded")
    return rows.select(*CANDLE_ROW_COLUMNS)


def candle_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """One row per refused page with the first reason and the index of the failing element."""
    _, rejects = decode_candles(Tables(spark, root).candle_pages)
    return rejects.select(*REJECT_COLUMNS)


def pages_of_series(pages: DataFrame, series: DataFrame) -> DataFrame:
    """Pages whose market and upper-cased symbol are those of a row of `series`.

    Range requests match candles by market and upper-cased symbol, so an archive answering
    the requests of `series` needs only these pages decoded. The symbol set is broadcast
    when its size is checked small, so no page body is shuffled.
    """
    wanted = series.select("market", F.upper("symbol").alias("_usym")).distinct()
    return (
        pages.withColumn("_usym", F.upper("symbol"))
        .join(broadcast_if_small(wanted), ["market", "_usym"], "left_semi")
        .drop("_usym")
    )


def candle_versions(pages: DataFrame) -> DataFrame:
    """The newest version of every candle key among accepted pages."""
    rows, _ = decode_candles(pages)
    return newest_versions(rows)


def latest_candle_versions(spark: SparkSession, root: str) -> DataFrame:
    """For each candle key, the version from the most recently fetched accepted page."""
    return candle_versions(Tables(spark, root).candle_pages).select(*VERSION_COLUMNS)


def convert_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Open and close times of every accepted element, exact, truncated and rounded."""
    return epoch_conversions(Tables(spark, root).candle_pages)


def normalize_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each page's request bounds as a start and a length, rejecting unset or reversed bounds."""
    return request_intervals(Tables(spark, root).candle_pages)


def build_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored-shape candles of structurally sound pages, without price checks."""
    return build_candle_rows(Tables(spark, root).candle_pages)


def late_pages(spark: SparkSession, root: str, hours: float = 24.0) -> DataFrame:
    """Pages fetched strictly more than `hours` after the end of their request window."""
    pages = Tables(spark, root).candle_pages
    lag = (F.unix_micros("fetched_at") - F.unix_micros("to_time")) / F.lit(3_600_000_000.0)
    return (
        pages.select("page_id", "market", "symbol", "interval_label", "to_time", "fetched_at")
        .withColumn("lag_hours", lag)
        .where(F.col("lag_hours") > F.lit(float(hours)))
        .dropDuplicates(["page_id"])
    )


def replayed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Requests with more than one landed page row: deliveries, distinct pages, replays, fetch span, accepted.

    Page verdicts are computed in one narrow pass and only their compact rows
    (request_id, page_id, verdict) are aggregated and joined; no page body is shuffled.
    """
    pages = Tables(spark, root).candle_pages
    stats = (
        pages.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("page_id").alias("pages"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .where(F.col("deliveries") > 1)
    )
    accepted = (
        page_verdicts(check_pages(pages)).where(F.col("reason").isNull())
        .groupBy("request_id").agg(F.countDistinct("page_id").alias("accepted"))
    )
    return stats.join(accepted, "request_id", "left").select(
        "request_id", "deliveries", "pages", (F.col("deliveries") - F.col("pages")).alias("replays"),
        "first_fetch", "last_fetch", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
    )


def first_history_page(spark: SparkSession, root: str) -> DataFrame:
    """Candles of the earliest cold-start probe window that returned any, per series.

    Probe pages are decoded once and landed; the first window per series is then picked from
    the compact candle rows, so no page body is parsed twice or shuffled.
    """
    t = Tables(spark, root)
    probes = t.candle_pages.where(F.col("window_idx").isNotNull())
    landed = land_decoded_pages(spark, probes, f"{t.run_dir('first_history_page')}/decoded")
    series = ["market", "symbol", "interval_label"]
    rows = (
        landed.where(F.col("kind") == "candle")
        .select(*series, "window_idx", "page_id", "pos", "start_time", "interval_ms", *CANDLE_VALUES)
    )
    firsts = rows.groupBy(*series).agg(F.min("window_idx").alias("window_idx"))
    return rows.join(firsts, [*series, "window_idx"], "left_semi").select(
        "market", "symbol", "interval_label", "window_idx", "page_id", "pos", "start_time", "interval_ms",
        *CANDLE_VALUES,
    )


def with_written_id(batch: DataFrame) -> DataFrame:
    """Give written candles an id derived from their key and revision, so a replayed write repeats it."""
    order = [c for c in ("fetched_at", "page_id", "pos") if c in batch.columns]
    return batch.withColumn(
        "object_id",
        derived_id("market", "symbol", "interval_ms", F.unix_micros("start_time"), *order),
    )


def merge_candles(spark: SparkSession, run_dir: str, stored: DataFrame, batch: DataFrame,
                  table_name: str = "bars") -> DataFrame:
    """Upsert a one-row-per-key batch into stored candles and write table and log under `run_dir`.

    Every stored row of a batch key is replaced by the batch row, null measures included;
    other rows stay, duplicates included. Blank symbols fail the job before any write, and
    an empty batch leaves the table as it was. Returns the written table.
    """
    check_keys(batch, ["market", "symbol"])
    started = time.time()
    merged = upsert(stored.select(*BARS_COLUMNS), with_written_id(batch), CANDLE_KEY)
    write_clustered(with_day(merged), f"{run_dir}/candles", dynamic=False)
    append_upsert_log(spark, f"{run_dir}/upsert_log", batch, table_name, started)
    return read_candle_table(spark, f"{run_dir}/candles").select(*BARS_COLUMNS)


def ingest_pages(spark: SparkSession, run_dir: str, pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch ingest: quarantine refused pages, then upsert the newest version of every key."""
    landed = land_decoded_pages(spark, pages, f"{run_dir}/decoded")
    versions = f"{run_dir}/versions"
    write_parquet(newest_versions(landed_candles(landed)), versions)
    batch = spark.read.parquet(versions)
    return merge_candles(spark, run_dir, stored, batch)


def ingest_candle_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decode all landed pages, quarantine bad ones and upsert the newest candle versions into bars."""
    t = Tables(spark, root)
    return ingest_pages(spark, t.run_dir("ingest_candle_pages"), t.candle_pages, t.bars)


def upsert_log(spark: SparkSession, root: str) -> DataFrame:
    """The upsert log row of a batch ingest of all landed pages into bars."""
    t = Tables(spark, root)
    run_dir = t.run_dir("upsert_log")
    ingest_pages(spark, run_dir, t.candle_pages, t.bars)
    return spark.read.parquet(f"{run_dir}/upsert_log")


def upsert_candles_of_day(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Upsert the newest versions decoded from pages fetched on one UTC `day` into bars."""
    t = Tables(spark, root)
    lo = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    pages = t.candle_pages.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(lo + timedelta(days=1))))
    run_dir = t.run_dir("upsert_candles")
    rows, _ = decode_candles(pages)
    write_parquet(newest_versions(rows), f"{run_dir}/batch")
    return merge_candles(spark, run_dir, t.bars, spark.read.parquet(f"{run_dir}/batch"))


def write_clustered_bars(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite bars partitioned by market, interval and UTC day, sorted by symbol and start."""
    t = Tables(spark, root)
    path = f"{t.run_dir('write_clustered')}/candles"
    write_clustered(t.bars, path)
    return read_candle_table(spark, path).select(*BARS_COLUMNS, "day")


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

DECODE_CANDLE_PAGES_SQL = "WITH" + DECODED_PAGES_SQL + """
SELECT page_id, pos, fetched_at, market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM elements
"""

CANDLE_PAGE_REJECTS_SQL = "WITH" + DECODED_PAGES_SQL + """
SELECT page_id, market, symbol, interval_label, fetched_at, reason, bad_pos FROM verdicts WHERE reason IS NOT NULL
"""

LATEST_VERSIONS_CTE = """,
versions AS (
  SELECT market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n, fetched_at, page_id, pos
  FROM (SELECT *, row_number() OVER (PARTITION BY market, symbol, interval_ms, start_time
                                     ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rk
        FROM elements)
  WHERE rk = 1
)"""

LATEST_CANDLE_VERSIONS_SQL = "WITH" + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + """
SELECT market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n, fetched_at, page_id FROM versions
"""

CONVERT_EPOCHS_SQL = "WITH" + DECODED_PAGES_SQL + """
SELECT page_id, pos, open_ms, close_ms,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(open_ms) AS open_exact,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(close_ms) AS close_exact,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(open_ms - open_ms % 1000) AS open_sec,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds((close_ms + 500) - (close_ms + 500) % 1000) AS close_sec,
       open_ms AS back_ms
FROM elements
"""

LATE_PAGES_SQL = """
SELECT DISTINCT page_id, market, symbol, interval_label, to_time, fetched_at,
       (epoch_us(fetched_at) - epoch_us(to_time)) / 3600000000.0 AS lag_hours
FROM candle_pages
WHERE epoch_us(fetched_at) - epoch_us(to_time) > 24 * 3600000000
"""

NORMALIZE_INTERVALS_SQL = """
SELECT page_id, from_time AS start_time,
       CASE WHEN reason IS NULL THEN epoch_ms(to_time) - epoch_ms(from_time) END AS interval_ms, reason
FROM (SELECT DISTINCT page_id, from_time, to_time,
             CASE WHEN from_time IS NULL OR to_time IS NULL
                       OR from_time = TIMESTAMPTZ '1970-01-01 00:00:00+00'
                       OR to_time = TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'unset'
                  WHEN from_time > to_time THEN 'reversed' END AS reason
      FROM candle_pages)
"""

REPLAYED_PAGES_SQL = "WITH" + DECODED_PAGES_SQL + """
SELECT r.request_id, deliveries, pages, deliveries - pages AS replays, first_fetch, last_fetch,
       (SELECT count(DISTINCT v.page_id) FROM verdicts v WHERE v.request_id = r.request_id AND v.reason IS NULL)
         AS accepted
FROM (SELECT request_id, count(*) AS deliveries, count(DISTINCT page_id) AS pages,
             min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
      FROM candle_pages GROUP BY request_id HAVING count(*) > 1) r
"""

FIRST_HISTORY_PAGE_SQL = "WITH" + DECODED_PAGES_SQL + """,
firsts AS (
  SELECT market, symbol, interval_label, min(window_idx) AS window_idx FROM verdicts
  WHERE reason IS NULL AND window_idx IS NOT NULL AND n_elements > 0
  GROUP BY market, symbol, interval_label
)
SELECT e.market, e.symbol, e.interval_label, e.window_idx, page_id, pos, start_time, interval_ms,
       o, h, l, c, v, bv, n
FROM elements e JOIN firsts f
  ON e.market = f.market AND e.symbol = f.symbol AND e.interval_label = f.interval_label
 AND e.window_idx = f.window_idx
"""

# The stored table after merging the newest versions of `batch_versions` into bars: every
# stored row of a batch key is replaced by the batch row, other rows stay. Written rows get
# an open object_id, left null here.
MERGED_CTE = """,
merged AS (
  SELECT object_id, market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n,
         CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS BIGINT) AS page_id, CAST(NULL AS INTEGER) AS pos
  FROM bars b
  WHERE NOT EXISTS (SELECT 1 FROM {batch} x WHERE x.market = b.market AND x.symbol = b.symbol
                      AND x.interval_ms = b.interval_ms AND x.start_time = b.start_time)
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n, fetched_at, page_id, pos
  FROM {batch}
)"""

INGEST_CANDLE_PAGES_SQL = "WITH" + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + MERGED_CTE.format(batch="versions") + """
SELECT object_id, market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM merged
"""

STREAM_REVISIONS_SQL = "WITH" + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + MERGED_CTE.format(batch="versions") + """
SELECT market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n, fetched_at, page_id, pos FROM merged
"""

# The upsert log row of a batch ingest of all pages; elapsed_s is wall time and open.
UPSERT_LOG_SQL = "WITH" + DECODED_PAGES_SQL + LATEST_VERSIONS_CTE + """
SELECT 'bars' AS table_name, min(start_time) AS first_start_time, max(start_time) AS last_start_time,
       count(*) AS row_count, CAST(NULL AS DOUBLE) AS elapsed_s,
       'bars: ' || count(*) || ' rows ' || coalesce(strftime(min(start_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '')
         || ' - ' || coalesce(strftime(max(start_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '') AS line
FROM versions
"""
