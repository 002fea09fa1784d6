"""Streaming equals batch for any landing order and restart point; plans stay on the JVM.

Pages and candles here are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candlekeep.operators.gaps import find_gaps
from candlekeep.operators.merge import upsert
from candlekeep.operators.versions import latest_candle_versions
from candlekeep.plans import gaps, stored
from candlekeep.schemas import BARS_COLUMNS, CANDLE_KEY, CANDLE_PAGES
from candlekeep.sources.candle_pages import decode_candles
from candlekeep.sinks.revisions import finished_writes, read_table, start_table
from candlekeep.streaming.ingest import run_to_end
from candlekeep.streaming.status import add_to_status, compact_status, current_gaps, read_days, series_cursors, start_status
from tests.frames import spark_rows
from tests.test_semantics import MIN, OPEN, bars, element, minute, page

VALUE_COLUMNS = [c for c in BARS_COLUMNS if c != "object_id"]


def landed_pages():
    # Three fetches of overlapping windows: the later fetch revises candle 1, a replay of the
    # first page lands last, and one page is refused.
    first = page(1, [element(OPEN, price="1"), element(OPEN + MIN, price="1")], fetched=minute(10))
    second = page(2, [element(OPEN + MIN, price="2"), element(OPEN + 2 * MIN, price="2")], fetched=minute(20))
    bad = page(3, [element(OPEN + 3 * MIN, price="x")], fetched=minute(30))
    return [second, bad, first]


def batch_result(spark, start, pages):
    rows, _ = decode_candles(spark.createDataFrame(pages, CANDLE_PAGES))
    return upsert(start, latest_candle_versions(rows).withColumn("object_id", F.lit("")), CANDLE_KEY)


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_stream_restart_equals_batch(spark, stop_after):
    start = bars(spark, [("spot", "ABCUSDZ", MIN, minute(1), 9.0, 9), ("spot", "ABCUSDZ", MIN, minute(1), 8.0, 8),
                         ("spot", "OTHER", MIN, minute(1), 7.0, 7)])
    pages = landed_pages()
    run = tempfile.mkdtemp(prefix="candlekeep-stream-")
    table, landing = f"{run}/candles", f"{run}/landing"
    start_table(start, table)

    status = f"{run}/status"
    start_status(start, status)

    def land(k):
        spark.createDataFrame([pages[k]], CANDLE_PAGES).coalesce(1).write.parquet(f"{landing}/part={k}")

    for k in range(stop_after):
        land(k)
    if stop_after:
        run_to_end(spark, f"{landing}/*", table, f"{run}/checkpoint", f"{run}/quarantine", max_files_per_trigger=1, status_path=status)
    for k in range(stop_after, len(pages)):
        land(k)
    run_to_end(spark, f"{landing}/*", table, f"{run}/checkpoint", f"{run}/quarantine", max_files_per_trigger=1, status_path=status)

    got = read_table(spark, table)
    assert spark_rows(got, VALUE_COLUMNS) == spark_rows(batch_result(spark, start, pages), VALUE_COLUMNS)
    assert spark.read.parquet(f"{run}/quarantine").select("page_id").distinct().count() == 1
    revised = got.where((F.col("symbol") == "ABCUSDZ") & (F.col("start_time") == minute(1))).collect()
    assert [(r.o, r.page_id) for r in revised] == [(2.0, 2)]
    assert spark_rows(current_gaps(read_days(spark, status))) == spark_rows(find_gaps(got))


def test_status_equals_a_recount_after_any_batches(spark, tmp_path):
    pick, path = random.Random(6), f"{tmp_path}/status"
    starts = [("spot", s, MIN, minute(pick.randrange(4000)), None, None) for s in "ABA" for _ in range(60)]
    parts = [starts[k::5] for k in range(5)]
    start_status(bars(spark, parts[0]), path)
    for number, part in enumerate(parts[1:]):
        if number == 3:
            compact_status(spark, path)
        for _ in range(1 + number % 2):  # every other batch runs twice
            add_to_status(bars(spark, part), path, number)
        so_far = bars(spark, [r for p in parts[: number + 2] for r in p])
        days = read_days(spark, path)
        assert spark_rows(current_gaps(days)) == spark_rows(find_gaps(so_far))
        counted = so_far.groupBy("market", "symbol", "interval_ms").agg(F.max("start_time"), F.countDistinct("start_time")).collect()
        assert sorted(map(tuple, series_cursors(days).collect())) == sorted(map(tuple, counted))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_stays_on_the_jvm(spark, tables):
    plan = physical_plan(decode_candles(spark.read.schema(CANDLE_PAGES).parquet(f"{tables}/sf0.001/candle_pages.parquet"))[0])
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_range_fetch_is_an_equi_join(spark, tables):
    plan = physical_plan(gaps.fetch_ranges(spark, f"{tables}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_series_filter_reaches_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical_plan(stored.select_series(spark, f"{tables}/sf0.001"))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(symbol,QRXUSDZ)" in pushed and "EqualTo(interval_ms,60000)" in pushed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sync_until_current_is_a_fixed_point(spark, tables, folder):
    from candlekeep.plans import sync
    from candlekeep.plans.common import Tables
    from candlekeep.plans.settings import DEFAULT

    root = f"{tables}/{folder}"
    final = sync.sync_until_current(spark, root)
    t = Tables(spark, root)
    candles = final.withColumn("object_id", F.lit(""))
    once_more = sync.sync_run(spark, t, candles, sync.sync_archive(t), DEFAULT)
    after = upsert(candles, once_more.withColumn("object_id", F.lit("")), CANDLE_KEY)
    assert spark_rows(after, VALUE_COLUMNS) == spark_rows(candles, VALUE_COLUMNS)
    assert final.count() >= t.bars.count() - t.bars.groupBy(*CANDLE_KEY).count().where("count > 1").count()


def test_pages_are_decoded_once_for_all_syncs(spark, tables, tmp_path):
    from candlekeep.plans import candles, sync
    from candlekeep.streaming.archive import decoded_archive

    root, keep = f"{tables}/sf0.001", f"{tmp_path}/archive"
    want = candles.latest_candle_versions(spark, root)
    for _ in range(2):
        archive = decoded_archive(spark, f"{root}/[c]andle_pages.parquet", keep)
        assert finished_writes(spark, f"{keep}/candles/batches") == [0]  # the only decode there was
    assert spark_rows(archive.select(*want.columns)) == spark_rows(want)
    assert sync.sync_once(spark, root, archive=archive).count() >= stored.Tables(spark, root).bars.select(*CANDLE_KEY).distinct().count()
