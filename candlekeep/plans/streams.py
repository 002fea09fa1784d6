"""Streaming jobs over a table folder: keep a copy of the stored candles current from landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlekeep.plans.candles import CANDLE_PAGE_REJECTS_SQL, DECODE_CANDLE_PAGES_SQL
from candlekeep.plans.common import Tables
from candlekeep.schemas import BARS_COLUMNS, CANDLE_VALUES, SERIES_KEY
from candlekeep.sinks.revisions import read_table, start_table
from candlekeep.sources.candle_pages import QUARANTINE, REJECT_COLUMNS
from candlekeep.sources.tables import table_path
from candlekeep.streaming.history import HISTORY_COLUMNS, changes, read_versions, stream_history
from candlekeep.streaming.ingest import run_to_end
from candlekeep.streaming.status import read_days, series_status, start_status


def stream_folder(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Start a candle table from the folder's bars and stream the folder's landed pages into it.

    The table of candle pages is what is streamed, be it one file or a folder of many.
    """
    return read_table(spark, _stream_run(spark, root, job) + "/candles")


def _stream_run(spark: SparkSession, root: str, job: str, with_status: bool = False) -> str:
    """Run the streaming ingest of the folder's pages to the end; returns the run folder."""
    t = Tables(spark, root)
    run_dir = t.run_dir(job)
    table = f"{run_dir}/candles"
    start_table(t.bars, table)
    status = f"{run_dir}/status" if with_status else None
    if status:
        start_status(t.bars, status)
    # A pattern that only the table matches: unlike a plain path, a stream accepts it for a single file too.
    run_to_end(spark, table_path(root, "[c]andle_pages"), table, f"{run_dir}/checkpoint", f"{run_dir}/quarantine",
               status_path=status)
    return run_dir


def stream_series_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest start, candles and gaps of every series after streaming every landed page, without reading the candle table."""
    return series_status(read_days(spark, f"{_stream_run(spark, root, 'stream_series_status', with_status=True)}/status"))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The refused pages of every streaming micro-batch, read back with the batch id.

    Each micro-batch replaces its own partition of the quarantine, so a replayed batch
    leaves one copy; a page refused in two batches (delivered twice) appears once per batch.
    """
    quarantine = f"{_stream_run(spark, root, 'stream_quarantine')}/quarantine"
    schema = T.StructType(list(QUARANTINE.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).option("basePath", quarantine).parquet(quarantine).select(
        "batch_id", *REJECT_COLUMNS
    )


def stream_candle_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored candle table after streaming every landed page into a copy of bars."""
    return stream_folder(spark, root, "stream_candle_pages").select(*BARS_COLUMNS)


def stream_revisions(spark: SparkSession, root: str) -> DataFrame:
    """As `stream_candle_pages`, keeping each candle's revision order columns."""
    out = stream_folder(spark, root, "stream_revisions")
    return out.select(*SERIES_KEY, "start_time", *CANDLE_VALUES, "fetched_at", "page_id", "pos")


def candle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each candle in the folder's landed pages, with the time in which it was the newest known."""
    run_dir = Tables(spark, root).run_dir("candle_history")
    stream_history(spark, table_path(root, "[c]andle_pages"), f"{run_dir}/history", f"{run_dir}/checkpoint")
    return changes(read_versions(spark, f"{run_dir}/history")).select(*HISTORY_COLUMNS)


CANDLE_HISTORY_SQL = """
WITH versions AS (
    SELECT *, {'o': o, 'h': h, 'l': l, 'c': c, 'v': v, 'bv': bv, 'n': n} AS held,
        lag(held) OVER (PARTITION BY market, symbol, interval_ms, start_time ORDER BY fetched_at, page_id, pos) AS before
    FROM (""" + DECODE_CANDLE_PAGES_SQL + """)
)
SELECT market, symbol, interval_ms, start_time, row_number() OVER candle AS version, fetched_at AS known_from,
    lead(fetched_at) OVER candle AS known_to, epoch_us(fetched_at) >= epoch_us(start_time) + interval_ms * 1000 AS closed,
    o, h, l, c, v, bv, n
FROM versions WHERE before IS NULL OR before IS DISTINCT FROM held
WINDOW candle AS (PARTITION BY market, symbol, interval_ms, start_time ORDER BY fetched_at, page_id, pos)
"""

# The single candle page file of a table folder lands as one micro-batch (id 0), so its
# quarantine is the page rejects with that batch id.
STREAM_QUARANTINE_SQL = """
SELECT CAST(0 AS BIGINT) AS batch_id, * FROM (
""" + CANDLE_PAGE_REJECTS_SQL + ")"
