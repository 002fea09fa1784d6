"""Structured Streaming ingest of landed candle pages into a stored candle table.

Pages are read as a file stream in landing order. Each micro-batch is decoded, its refused
pages become a partition of a quarantine table, and the newest version of each key is added to
the candle table as a batch of its own (`sinks.revisions`). Nothing stored is rewritten, so a
micro-batch costs what it brings, and a stop at any point loses no candle.

Every candle keeps its revision order (fetched_at, page_id, pos), and readers take the greatest.
Micro-batches may therefore arrive in any order, and a replayed older page never undoes a newer
version. A micro-batch that is run again after a failure replaces its own files. Progress lives
in the streaming checkpoint, which must be in a shared folder.

Gaps cannot be found on a stream (`lead` is not supported there); run the gap jobs on the
stored table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlekeep.schemas import CANDLE_PAGES
from candlekeep.sinks.revisions import add_batch
from candlekeep.sinks.tables import land_decoded_pages
from candlekeep.sources.candle_pages import CANDLE_ROW_COLUMNS, REJECT_COLUMNS
from candlekeep.streaming.status import add_to_status


def apply_pages(spark: SparkSession, pages: DataFrame, table_path: str, quarantine_path: str,
                batch_id: int = 0, status_path: str | None = None) -> None:
    """Add one batch of landed pages to the table at `table_path`, and its starts to the status at `status_path`.

    The batch is decoded once into a folder of its own beside the table; its refused pages go to
    the batch's partition of the quarantine and the table gets the landed candles, so the bodies
    are parsed once per batch.
    """
    landed = land_decoded_pages(spark, pages, f"{table_path.rstrip('/')}.batches/batch_id={batch_id}")
    (landed.where(F.col("kind") == "refused").select(*REJECT_COLUMNS)
     .write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}"))
    batch = add_batch(landed.where(F.col("kind") == "candle").select(*CANDLE_ROW_COLUMNS), table_path, batch_id)
    if status_path:
        add_to_status(batch, status_path, batch_id)


def stream_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str, quarantine_path: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None,
                  file_glob: str | None = None, status_path: str | None = None) -> StreamingQuery:
    """Start the streaming ingest of the page files landing in the folder `landing`.

    `trigger` is passed to `DataStreamWriter.trigger` (default: every 30 seconds, the
    service's poll period); `{"availableNow": True}` drains what has landed and stops.
    `file_glob` keeps only matching file names, for a landing folder shared with other tables.
    With `status_path`, cursors and gaps are kept current there (`streaming.status`).
    """
    reader = spark.readStream.schema(CANDLE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    pages = reader.parquet(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_pages(batch.sparkSession, batch, table_path, quarantine_path, batch_id, status_path)

    return (
        pages.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def run_to_end(spark: SparkSession, landing: str, table_path: str, checkpoint: str, quarantine_path: str,
               max_files_per_trigger: int | None = None, file_glob: str | None = None,
               status_path: str | None = None) -> None:
    """Process everything that has landed, then stop."""
    q = stream_ingest(spark, landing, table_path, checkpoint, quarantine_path,
                      trigger={"availableNow": True}, max_files_per_trigger=max_files_per_trigger,
                      file_glob=file_glob, status_path=status_path)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
