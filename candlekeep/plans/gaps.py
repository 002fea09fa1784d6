"""Gap jobs: find holes in stored series, cut them into request chunks, refill them from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.operators import coverage
from candlekeep.operators import gaps as gap_ops
from candlekeep.operators.fetch import fetch_ranges as range_join
from candlekeep.plans.candles import LATEST_VERSIONS_CTE, candle_versions, merge_candles, pages_of_series
from candlekeep.sources.candle_pages import DECODED_PAGES_SQL
from candlekeep.plans.common import Tables
from candlekeep.plans.settings import DEFAULT, Settings
from candlekeep.schemas import CANDLE_KEY, CANDLE_VALUES
from candlekeep.sinks.tables import land_decoded_pages

GAP_KEY = ["market", "symbol", "interval_ms", "gap_start"]
CHUNK_KEY = [*GAP_KEY, "chunk_idx"]


def find_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Interior holes of every stored series (market, symbol, interval_ms)."""
    return gap_ops.find_gaps(Tables(spark, root).bars)


def find_gaps_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Holes per (market, interval_ms) with all symbols pooled.

    Equal starts never leave a hole, so symbols that share a start count once before sorting.
    """
    starts = Tables(spark, root).bars.select("market", "interval_ms", "start_time").distinct()
    return gap_ops.find_gaps(starts, keys=("market",))


def overlapping_candles(spark: SparkSession, root: str) -> DataFrame:
    """Stored neighbours of a series that overlap: a repeated start or one inside the previous candle."""
    return gap_ops.find_overlaps(Tables(spark, root).bars)


def gap_chunks(gaps: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return gap_ops.chunk_ranges(gaps, settings.backfill_chunk, settings.backfill_overlap).select(
        *GAP_KEY, "chunk_idx", "from_time", "to_time"
    )


def chunk_ranges(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Request chunks of 500 intervals overlapping by 10 for every stored gap."""
    return gap_chunks(gap_ops.find_gaps(Tables(spark, root).bars), settings)


def gap_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per gap: gaps of its series, chunks to refill it, missing intervals and a label."""
    gaps = gap_ops.find_gaps(Tables(spark, root).bars)
    return gap_ops.gap_summary(gaps, settings.backfill_chunk, settings.backfill_overlap)


def _backfill_rows(t: Tables, settings: Settings, work: str | None = None) -> DataFrame:
    gaps = gap_ops.find_gaps(t.bars)
    if work is not None:
        # The gaps are read three times (size check, chunks, page filter): write them once.
        gaps.write.mode("overwrite").parquet(f"{work}/gaps")
        gaps = t.spark.read.parquet(f"{work}/gaps")
    chunks = gap_chunks(gaps, settings)
    # Only pages of series with gaps can answer a chunk, so only those are decoded.
    archive = candle_versions(pages_of_series(t.candle_pages, gaps))
    return range_join(chunks, archive, CHUNK_KEY, limit=settings.page_limit)


def fetch_ranges(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archive candles answering every gap chunk, at most 1000 per chunk, earliest first."""
    return _backfill_rows(Tables(spark, root), settings)


def backfill(spark: SparkSession, t: Tables, settings: Settings = DEFAULT, run_dir: str | None = None) -> DataFrame:
    """Refill all interior gaps from the archive in independent chunks and upsert the repairs.

    The chunk answers are kept under `run_dir/answers`; the repaired table is returned.
    """
    run_dir = run_dir or t.run_dir("backfill_gaps")
    answers_path = f"{run_dir}/answers"
    _backfill_rows(t, settings, run_dir).write.mode("overwrite").parquet(answers_path)
    returned = spark.read.parquet(answers_path)
    # Overlapping chunks return some candles twice; the values are the same archive version.
    batch = returned.select(*CANDLE_KEY, *CANDLE_VALUES).dropDuplicates(CANDLE_KEY)
    batch_path = f"{run_dir}/batch"
    batch.write.mode("overwrite").parquet(batch_path)
    return merge_candles(spark, run_dir, t.bars, spark.read.parquet(batch_path))


def backfill_run_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per stored series with gaps, what one backfill run did.

    gaps and chunks count the gaps found and the request chunks cut from them,
    chunks_answered the chunks that returned any candle, candles_written the distinct
    candles upserted, and gaps_left the gaps of the series in the repaired table (a candle
    inside a long hole can split it in two).
    """
    t = Tables(spark, root)
    run_dir = t.run_dir("backfill_run_report")
    series = ["market", "symbol", "interval_ms"]
    found = gap_ops.find_gaps(t.bars)
    repaired = backfill(spark, t, settings, run_dir)
    answers = spark.read.parquet(f"{run_dir}/answers")
    per_series = found.groupBy(*series).agg(F.count(F.lit(1)).alias("gaps"))
    chunk_counts = gap_chunks(found, settings).groupBy(*series).agg(F.count(F.lit(1)).alias("chunks"))
    answered = answers.groupBy(*series).agg(
        F.countDistinct("gap_start", "chunk_idx").alias("chunks_answered"),
        F.countDistinct("start_time").alias("candles_written"),
    )
    left = gap_ops.find_gaps(repaired).groupBy(*series).agg(F.count(F.lit(1)).alias("gaps_left"))
    counts = ["chunks", "chunks_answered", "candles_written", "gaps_left"]
    return (
        per_series.join(chunk_counts, series, "left").join(answered, series, "left").join(left, series, "left")
        .select(*series, "gaps", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )


def backfill_gaps(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored candle table after refilling every gap the archive can fill."""
    return backfill(spark, Tables(spark, root), settings)


def explain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For every hole of a timeframe series, how many of its candles were received, had no data, were refused or never asked for."""
    t = Tables(spark, root)
    landed = land_decoded_pages(spark, t.candle_pages, f"{t.run_dir('explain_gaps')}/decoded")
    candles, refused = (landed.where(F.col("kind") == kind) for kind in ("candle", "refused"))
    gaps = gap_ops.find_gaps(t.bars.join(t.timeframes.select("interval_ms"), "interval_ms", "left_semi"))
    return coverage.explain_gaps(gaps, coverage.known_ranges(t.candle_pages, candles, refused, t.timeframes))


def gaps_after_backfill(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Holes that remain after a backfill from the archive."""
    return gap_ops.find_gaps(backfill(spark, Tables(spark, root), settings))


# Reference SQL (DuckDB, over views named after the tables) stating what each gap job returns.

_GAPS_CTE = """
gaps AS (
  SELECT market, symbol, interval_ms, start_time + to_milliseconds(interval_ms) AS gap_start, nxt AS gap_end
  FROM (SELECT market, symbol, interval_ms, start_time,
               lead(start_time) OVER (PARTITION BY market, symbol, interval_ms ORDER BY start_time) AS nxt
        FROM {table})
  WHERE nxt IS NOT NULL AND start_time + to_milliseconds(interval_ms) < nxt
)"""

_CHUNKS_CTE = """
chunks AS (
  SELECT market, symbol, interval_ms, gap_start, CAST(k AS INTEGER) AS chunk_idx,
         gap_start + to_milliseconds(490 * interval_ms * k) AS from_time,
         least(gap_start + to_milliseconds(490 * interval_ms * k + 500 * interval_ms), gap_end) AS to_time
  FROM (SELECT *, unnest(range(CAST(ceil((epoch_us(gap_end) - epoch_us(gap_start))
                                          / (490000.0 * interval_ms)) AS BIGINT))) AS k
        FROM gaps)
)"""

FIND_GAPS_SQL = "WITH" + _GAPS_CTE.format(table="bars") + "\nSELECT * FROM gaps"

FIND_GAPS_POOLED_SQL = """
SELECT market, interval_ms, start_time + to_milliseconds(interval_ms) AS gap_start, nxt AS gap_end
FROM (SELECT market, interval_ms, start_time,
             lead(start_time) OVER (PARTITION BY market, interval_ms ORDER BY start_time) AS nxt
      FROM bars)
WHERE nxt IS NOT NULL AND start_time + to_milliseconds(interval_ms) < nxt
"""

OVERLAPPING_CANDLES_SQL = """
SELECT market, symbol, interval_ms, start_time, nxt AS next_start,
       (epoch_us(start_time) + interval_ms * 1000 - epoch_us(nxt)) // 1000 AS overlap_ms,
       CASE WHEN nxt = start_time THEN 'duplicate' ELSE 'overlap' END AS kind
FROM (SELECT market, symbol, interval_ms, start_time,
             lead(start_time) OVER (PARTITION BY market, symbol, interval_ms ORDER BY start_time) AS nxt
      FROM bars)
WHERE nxt IS NOT NULL AND nxt < start_time + to_milliseconds(interval_ms)
"""

CHUNK_RANGES_SQL = "WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + "\nSELECT * FROM chunks"

GAP_SUMMARY_SQL = "WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + """
SELECT g.market, g.symbol, g.interval_ms, g.gap_start,
       count(*) OVER (PARTITION BY g.market, g.symbol, g.interval_ms) AS gaps,
       (SELECT count(*) FROM chunks c WHERE c.market = g.market AND c.symbol = g.symbol
          AND c.interval_ms = g.interval_ms AND c.gap_start = g.gap_start) AS chunks,
       CAST((epoch_ms(g.gap_end) - epoch_ms(g.gap_start)) // g.interval_ms AS BIGINT) AS missing_intervals,
       strftime(g.gap_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' - '
         || strftime(g.gap_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS label
FROM gaps g
"""

_ARCHIVE_ANSWERS_CTE = """,
answers AS (
  SELECT * FROM (
    SELECT q.market, q.symbol, q.interval_ms, q.gap_start, q.chunk_idx, a.start_time,
           a.o, a.h, a.l, a.c, a.v, a.bv, a.n,
           row_number() OVER (PARTITION BY q.market, q.symbol, q.interval_ms, q.gap_start, q.chunk_idx
                              ORDER BY a.start_time) AS rk
    FROM chunks q JOIN (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, upper(symbol), interval_ms, start_time
                                                  ORDER BY fetched_at DESC, page_id DESC) AS dup
                     FROM versions) WHERE dup = 1
    ) a ON a.market = q.market AND a.interval_ms = q.interval_ms AND upper(a.symbol) = upper(q.symbol)
       AND a.start_time BETWEEN q.from_time AND q.to_time
  ) WHERE rk <= 1000
)"""

FETCH_RANGES_SQL = ("WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + "," + DECODED_PAGES_SQL
                    + LATEST_VERSIONS_CTE + _ARCHIVE_ANSWERS_CTE + """
SELECT market, symbol, interval_ms, gap_start, chunk_idx, start_time, o, h, l, c, v, bv, n FROM answers
""")

_BACKFILLED_CTE = """,
repairs AS (SELECT DISTINCT ON (market, symbol, interval_ms, start_time)
                   market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM answers),
backfilled AS (
  SELECT object_id, market, symbol, interval_ms, start_time, o, h, l, c, v, bv, n FROM bars b
  WHERE NOT EXISTS (SELECT 1 FROM repairs r WHERE r.market = b.market AND r.symbol = b.symbol
                      AND r.interval_ms = b.interval_ms AND r.start_time = b.start_time)
  UNION ALL SELECT CAST(NULL AS VARCHAR), * FROM repairs
)"""

BACKFILL_GAPS_SQL = ("WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + "," + DECODED_PAGES_SQL
                     + LATEST_VERSIONS_CTE + _ARCHIVE_ANSWERS_CTE + _BACKFILLED_CTE + """
SELECT * FROM backfilled
""")

GAPS_AFTER_BACKFILL_SQL = ("WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + "," + DECODED_PAGES_SQL
                           + LATEST_VERSIONS_CTE + _ARCHIVE_ANSWERS_CTE + _BACKFILLED_CTE + ","
                           + _GAPS_CTE.replace("gaps AS", "remaining AS").format(table="backfilled") + """
SELECT * FROM remaining
""")

BACKFILL_RUN_REPORT_SQL = ("WITH" + _GAPS_CTE.format(table="bars") + "," + _CHUNKS_CTE + "," + DECODED_PAGES_SQL
                           + LATEST_VERSIONS_CTE + _ARCHIVE_ANSWERS_CTE + _BACKFILLED_CTE + ","
                           + _GAPS_CTE.replace("gaps AS", "remaining AS").format(table="backfilled") + """
SELECT g.market, g.symbol, g.interval_ms, count(*) AS gaps,
       (SELECT count(*) FROM chunks c WHERE c.market = g.market AND c.symbol = g.symbol
          AND c.interval_ms = g.interval_ms) AS chunks,
       (SELECT count(DISTINCT (a.gap_start, a.chunk_idx)) FROM answers a WHERE a.market = g.market
          AND a.symbol = g.symbol AND a.interval_ms = g.interval_ms) AS chunks_answered,
       (SELECT count(DISTINCT a.start_time) FROM answers a WHERE a.market = g.market
          AND a.symbol = g.symbol AND a.interval_ms = g.interval_ms) AS candles_written,
       (SELECT count(*) FROM remaining r WHERE r.market = g.market AND r.symbol = g.symbol
          AND r.interval_ms = g.interval_ms) AS gaps_left
FROM gaps g GROUP BY g.market, g.symbol, g.interval_ms
""")
