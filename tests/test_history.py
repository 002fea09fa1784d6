"""The history of candle versions: landing order, batches, restarts and compaction change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlekeep.operators.versions import latest_candle_versions
from candlekeep.schemas import CANDLE_KEY, CANDLE_VALUES
from candlekeep.sources.candle_pages import decode_candles
from candlekeep.sources.tables import read_table
from candlekeep.streaming.history import add_versions, changes, compact_versions, known_at, read_versions, stream_history
from tests.frames import spark_rows


@pytest.fixture(scope="module")
def pages(spark, tables):
    return read_table(spark, f"{tables}/odd", "candle_pages")


def test_order_of_batches_replays_and_compaction_change_nothing(spark, pages, tmp_path):
    add_versions(pages, f"{tmp_path}/whole", 0)
    expected = spark_rows(changes(read_versions(spark, f"{tmp_path}/whole")))
    assert any(row[4] > 1 for row in expected)
    path = f"{tmp_path}/parts"
    parts = [pages.where(F.pmod(F.xxhash64("page_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    add_versions(parts[0], path, 0)
    add_versions(parts[1], path, 1)
    add_versions(parts[1], path, 1)  # run again after a stop
    compact_versions(spark, path)
    add_versions(parts[2].unionByName(parts[0]), path, 2)  # pages delivered twice
    assert spark_rows(changes(read_versions(spark, path))) == expected
    compact_versions(spark, path)
    assert spark_rows(changes(read_versions(spark, path))) == expected


def test_a_single_batch_is_read_without_a_shuffle(spark, pages, tmp_path):
    path = f"{tmp_path}/history"
    add_versions(pages.unionByName(pages), path, 0)  # every page delivered twice
    versions = read_versions(spark, path)
    assert "Exchange" not in versions._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(versions, ["page_id", "pos"]) == spark_rows(versions.select("page_id", "pos").distinct())
    add_versions(pages, path, 1)
    assert spark_rows(read_versions(spark, path)) == spark_rows(versions)


def test_a_moment_shows_what_was_fetched_by_then(spark, pages, tmp_path):
    add_versions(pages, f"{tmp_path}/history", 0)
    times = sorted(r.fetched_at for r in pages.select("fetched_at").distinct().collect())
    moment = F.lit(times[len(times) // 2])
    then = known_at(changes(read_versions(spark, f"{tmp_path}/history")), moment)
    newest = latest_candle_versions(decode_candles(pages.where(F.col("fetched_at") <= moment))[0])
    columns = [*CANDLE_KEY, *CANDLE_VALUES]
    assert spark_rows(then, columns) == spark_rows(newest, columns)


def test_a_second_run_adds_only_new_files(spark, pages, tmp_path):
    landing, path, checkpoint = (f"{tmp_path}/{x}" for x in ("landing", "history", "checkpoint"))
    half = F.col("fetched_at") < F.lit(dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc))
    for part in (~half, half):  # the newer pages land first
        pages.where(part).repartition(2).write.mode("append").parquet(landing)
        stream_history(spark, landing, path, checkpoint, max_files_per_trigger=1)
    add_versions(pages, f"{tmp_path}/whole", 0)
    assert spark_rows(changes(read_versions(spark, path))) == spark_rows(changes(read_versions(spark, f"{tmp_path}/whole")))
