"""A decoded copy of landed candle pages, so that no page is parsed twice.

Sync and backfill runs that answer requests from landed pages need their candles, not their text. The
stream's checkpoint knows which page files were decoded; each update decodes only the files that have
landed since, and adds their candles to a table of `sinks.revisions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekeep.schemas import BARS
from candlekeep.sinks.revisions import compact, finished_writes, read_table, start_table
from candlekeep.streaming.ingest import run_to_end

MERGED_BATCHES = 20  # read next to the compacted copy before they are merged into a new one


def decoded_archive(spark: SparkSession, landing: str, archive: str, file_glob: str | None = None) -> DataFrame:
    """The newest version of every candle in the page files of `landing`, after decoding those that are new.

    `archive` is the folder that keeps the candles, the refused pages and the progress between runs.
    """
    candles = f"{archive}/candles"
    if not finished_writes(spark, f"{candles}/compacted"):
        start_table(spark.createDataFrame([], BARS), candles)
    run_to_end(spark, landing, candles, f"{archive}/checkpoint", f"{archive}/quarantine", file_glob=file_glob)
    held = max(finished_writes(spark, f"{candles}/compacted"))
    if sum(n > held for n in finished_writes(spark, f"{candles}/batches")) > MERGED_BATCHES:
        compact(spark, candles)
    return read_table(spark, candles)
