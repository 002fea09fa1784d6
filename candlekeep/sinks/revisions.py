"""A candle table that is only ever added to: one folder for each batch, and now and then a compacted copy.

Writing a batch never touches what is stored, so a run that dies at any point loses no candle. A
batch that is written again replaces its own folder. Reading picks the newest version of each key.
`compact` writes that result as a new copy, after which the batches it holds are no longer read.
Folders count once their write has finished. A table has one writer at a time; old copies and
batches are left for the owner to remove.

    <table>/compacted/<last batch held>   stored candles by market, interval and day
    <table>/batches/<batch>               new versions, with the order in which they were fetched
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.operators.merge import derived_id, upsert_newest
from candlekeep.operators.versions import latest_candle_versions
from candlekeep.schemas import BARS_COLUMNS, CANDLE_KEY, REVISION
from candlekeep.sinks.tables import REVISION_FIELDS, candle_table_schema, read_candle_table, with_day, write_clustered

STORED_COLUMNS = [*BARS_COLUMNS, *REVISION]
BEFORE_ALL = -1


def finished_writes(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the folders under `folder` whose write has finished, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(x.getPath().getParent().getName()) for x in found or [])


def start_table(starting: DataFrame, path: str) -> None:
    """Make a table of stored candles. They have no fetch order, so any fetched version replaces them."""
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVISION_FIELDS]
    write_clustered(with_day(starting.select(*BARS_COLUMNS, *unknown)), f"{path}/compacted/{BEFORE_ALL}", dynamic=False)


def next_batch(spark: SparkSession, path: str) -> int:
    return max([BEFORE_ALL, *finished_writes(spark, f"{path}/batches"), *finished_writes(spark, f"{path}/compacted")]) + 1


def add_batch(rows: DataFrame, path: str, number: int) -> DataFrame:
    """Add the newest version of each key among decoded candle `rows` as batch `number`, and return it read back."""
    newest = latest_candle_versions(rows).withColumn(
        "object_id", derived_id("market", "symbol", "interval_ms", F.unix_micros("start_time"), *REVISION)
    )
    newest.select(*STORED_COLUMNS).write.mode("overwrite").parquet(f"{path}/batches/{number}")
    return _batches(rows.sparkSession, path, [number])


def _batches(spark: SparkSession, path: str, numbers: list[int]) -> DataFrame:
    schema = candle_table_schema(with_revision=True)
    return spark.read.schema(schema).parquet(*[f"{path}/batches/{n}" for n in numbers]).select(*STORED_COLUMNS)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's candles with their fetch order: of each key that was fetched, the version fetched last."""
    held = max(finished_writes(spark, f"{path}/compacted"))
    stored = read_candle_table(spark, f"{path}/compacted/{held}", with_revision=True).select(*STORED_COLUMNS)
    later = [n for n in finished_writes(spark, f"{path}/batches") if n > held]
    return upsert_newest(stored, _batches(spark, path, later), CANDLE_KEY, REVISION) if later else stored


def compact(spark: SparkSession, path: str) -> None:
    """Write the table as it reads now, so that its batches needn't be merged again by every reader."""
    batches, held = finished_writes(spark, f"{path}/batches"), max(finished_writes(spark, f"{path}/compacted"))
    if batches and batches[-1] > held:
        write_clustered(with_day(read_table(spark, path)), f"{path}/compacted/{batches[-1]}", dynamic=False)
