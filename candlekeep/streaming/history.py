"""Every version of each fetched candle, with the time at which it became known.

A backtest that reads today's candles knows more than a trader knew then: open candles are fetched
early and change later. The history keeps what each fetch said. Pages may land late and in any order,
and a late one can split a run of equal versions, so each batch adds all that it decodes to a folder
of its own. Which of these are changes is worked out on reading. A batch that runs again replaces its
own folder, so a stop between write and commit neither loses nor repeats a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.schemas import BARS, CANDLE_KEY, CANDLE_PAGES, CANDLE_VALUES, REVISION
from candlekeep.sinks.revisions import BEFORE_ALL, finished_writes
from candlekeep.sinks.tables import REVISION_FIELDS
from candlekeep.sources.candle_pages import decode_candles, distinct_candle_rows

COLUMNS = [*CANDLE_KEY, *REVISION, *CANDLE_VALUES]
HISTORY_COLUMNS = [*CANDLE_KEY, "version", "known_from", "known_to", "closed", *CANDLE_VALUES]
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in [*BARS.fields[1:], *REVISION_FIELDS])


def add_versions(pages: DataFrame, path: str, batch: int) -> None:
    """Add the candles of landed `pages` as batch `batch` of the history at `path`."""
    rows, _ = decode_candles(pages)
    rows.select(*COLUMNS).write.mode("overwrite").parquet(f"{path}/batches/{batch}")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions fetched so far, each page's once."""
    compacted = finished_writes(spark, f"{path}/compacted")
    held = max([BEFORE_ALL, *compacted])
    folders = [f"{path}/compacted/{held}"] if compacted else []
    folders += [f"{path}/batches/{n}" for n in finished_writes(spark, f"{path}/batches") if n > held]
    if not folders:
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    rows = spark.read.schema(SCHEMA).parquet(*folders)
    # A folder holds each page once, so only pages that were delivered to several batches can repeat.
    return (distinct_candle_rows(rows) if len(folders) > 1 else rows).select(*COLUMNS)


def compact_versions(spark: SparkSession, path: str) -> None:
    """Write all versions once more, sorted by series and start; readers then skip the batches that this copy holds."""
    batches = finished_writes(spark, f"{path}/batches")
    if batches and batches[-1] > max([BEFORE_ALL, *finished_writes(spark, f"{path}/compacted")]):
        rows = read_versions(spark, path)
        rows.repartitionByRange(*CANDLE_KEY).sortWithinPartitions(*CANDLE_KEY).write.mode("overwrite").parquet(
            f"{path}/compacted/{batches[-1]}")


def changes(versions: DataFrame) -> DataFrame:
    """One row per version that differs from the one fetched before it, with the span of time in which it was the newest."""
    candle = Window.partitionBy(*CANDLE_KEY).orderBy(*REVISION)
    values = F.struct(*CANDLE_VALUES)
    kept = versions.withColumn("_before", F.lag(values).over(candle)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)
    )
    end = F.unix_micros("start_time") + F.col("interval_ms") * 1000
    return kept.select(
        *CANDLE_KEY, F.row_number().over(candle).cast("long").alias("version"), F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(candle).alias("known_to"), (F.unix_micros("fetched_at") >= end).alias("closed"), *CANDLE_VALUES,
    )


def known_at(history: DataFrame, moment) -> DataFrame:
    """The candles as they were known at `moment`."""
    return history.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))


def stream_history(spark: SparkSession, landing: str, path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Add the versions of all page files that landed in `landing` since the last run, then stop."""
    reader = spark.readStream.schema(CANDLE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing).writeStream.foreachBatch(lambda pages, batch: add_versions(pages, path, batch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
