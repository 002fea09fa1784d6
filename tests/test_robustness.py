"""One bad page, candle or field costs only itself, and streams read tables of many files. All inputs are made up."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from candlekeep.operators import gaps, series
from candlekeep.operators.fetch import fetch_ranges
from candlekeep.plans import candles, catalogue, streams
from candlekeep.plans.common import Tables
from candlekeep.schemas import BARS_COLUMNS, CANDLE_PAGES, CATALOGUE_SNAPSHOTS
from candlekeep.sinks.tables import write_clustered
from candlekeep.sources.candle_pages import PLAIN_PAGE, build_candle_rows, decode_candles
from tests.frames import spark_rows
from tests.test_catalogue import snap, spot
from tests.test_semantics import MIN, OPEN, bars, element, minute, page

GOOD = [element(OPEN)]


@pytest.mark.parametrize("body, reason", [
    (json.dumps(GOOD) + " <html>", "json"),
    (json.dumps(GOOD) + json.dumps(GOOD), "json"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "json"),
    ([element(OPEN, price="1.5\n")], "price"),
    ([element(OPEN, close_ms=2**63 - 1)], "close_time"),
    ([element(OPEN * 1_000_000)], "open_time"),
])
def test_a_bad_page_leaves_the_good_one(spark, body, reason):
    rows, rejects = decode_candles(spark.createDataFrame([page(1, body), page(2, GOOD)], CANDLE_PAGES))
    assert [r.page_id for r in rows.collect()] == [2]
    assert [(r.page_id, r.reason) for r in rejects.collect()] == [(1, reason)]


def test_build_candles_values(spark):
    pages = [page(1, [element(OPEN, price="2.5", close_ms=OPEN + MIN - 1), element(OPEN, price="n/a")]), page(2, [element(OPEN, close_ms=2**63 - 1)])]
    got = sorted(build_candle_rows(spark.createDataFrame(pages, CANDLE_PAGES)).collect(), key=lambda r: r.pos)
    assert [(r.page_id, r.pos, r.interval_ms, r.o, r.n) for r in got] == [(1, 0, MIN, 2.5, 1), (1, 1, MIN, None, 1)]


def test_candles_without_a_length(spark):
    stored = bars(spark, [("spot", "ABCUSDZ", length, minute(k), None, None) for length, k in ((0, 0), (0, 5), (MIN, 1))])
    (row,) = gaps.gap_summary(gaps.find_gaps(stored)).collect()
    assert (row.interval_ms, row.gaps, row.chunks, row.missing_intervals) == (0, 1, 0, 0)
    asked = spark.createDataFrame([("spot", "abcusdz", MIN, 1, minute(0), minute(9))],
                                  "market string, symbol string, interval_ms long, key int, from_time timestamp, to_time timestamp")
    assert [r.key for r in fetch_ranges(asked, stored, ["key"]).collect()] == [1]


def test_order_types_must_be_text(spark):
    folder = tempfile.mkdtemp(prefix="candlekeep-tests-")
    rows = [snap(i, "spot", {"symbols": [spot("ABCUSDZ", orderTypes=types)]}) for i, types in enumerate([[True], [{"a": 1}], ["LIMIT"]])]
    spark.createDataFrame(rows, CATALOGUE_SNAPSHOTS).write.parquet(f"{folder}/catalogue_snapshots.parquet")
    assert [r.snapshot_id for r in catalogue.decode_spot_catalogue(spark, folder).collect()] == [2]


def test_streams_read_a_folder_of_files(spark, tables):
    folder = tempfile.mkdtemp(prefix="candlekeep-tests-")
    for name, files in (("bars", 1), ("candle_pages", 4)):
        spark.read.parquet(f"{tables}/sf0.001/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    columns = [c for c in BARS_COLUMNS if c != "object_id"]
    expected = spark_rows(candles.ingest_candle_pages(spark, folder).select(*columns))
    assert spark_rows(streams.stream_candle_pages(spark, folder).select(*columns)) == expected
    assert streams.stream_revisions(spark, folder).where(F.col("page_id").isNotNull()).count() > 0
    refused = {r.page_id for r in candles.candle_page_rejects(spark, folder).collect()}
    assert {r.page_id for r in streams.stream_quarantine(spark, folder).collect()} == refused


def test_bootstrap_writes_nothing_when_every_source_has_listings(spark, tables, tmp_path):
    folder = str(tmp_path)
    t = Tables(spark, f"{tables}/sf0.001")
    t.spot_listings.write.parquet(f"{folder}/spot_listings.parquet")
    known = t.catalogue_snapshots.join(t.spot_listings.select("source").distinct(), "source", "left_semi")
    known.select(*[f.name for f in CATALOGUE_SNAPSHOTS]).write.parquet(f"{folder}/catalogue_snapshots.parquet")
    got = catalogue.bootstrap(spark, Tables(spark, folder), f"{folder}/run")
    assert got.count() == t.spot_listings.count()
    assert not (tmp_path / "run").exists()


def test_time_range_reads_only_its_days(spark, tmp_path):
    day = 24 * 60
    stored = bars(spark, [("spot", "ABCUSDZ", MIN, minute(k), None, None) for k in (0, 1, day, 2 * day, 3 * day)])
    write_clustered(stored, f"{tmp_path}/candles")
    clustered = spark.read.parquet(f"{tmp_path}/candles")
    got = series.time_range(clustered, "start_time", minute(1), minute(2 * day))
    assert sorted(r.start_time for r in got.collect()) == sorted(r.start_time for r in stored.collect())[1:4]
    assert len(got.inputFiles()) <= len(clustered.inputFiles())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]


def test_plain_pages_are_read_without_looking_up_types(spark):
    # All pages are made up. Spaces and numbers without quotes are plain; signs, exponents and odd items aren't.
    plain = [[], GOOD, [element(OPEN, price=2.5), element(OPEN + MIN, price="3")]]
    other = [[element(OPEN, price="-1")], [element(OPEN, price="1e3")], [element(float(OPEN))], [element(OPEN)[:11]], {"code": 1}]
    texts = [*map(json.dumps, plain), f" {json.dumps(GOOD, separators=(',', ':'))}\n", *map(json.dumps, other), json.dumps(GOOD)[:-1]]
    got = spark.createDataFrame([(t,) for t in texts], "body string").select(F.col("body").rlike(PLAIN_PAGE).alias("plain")).collect()
    assert [r.plain for r in got] == [True] * 4 + [False] * 6
    pages = spark.createDataFrame([page(k, t) for k, t in enumerate(texts)], CANDLE_PAGES)
    rows, rejects = decode_candles(pages)
    assert sorted((r.page_id, r.pos, r.o) for r in rows.collect()) == [
        (1, 0, 9436.06), (2, 0, 2.5), (2, 1, 3.0), (3, 0, 9436.06), (4, 0, -1.0), (5, 0, 1000.0)]
    assert sorted((r.page_id, r.reason) for r in rejects.collect()) == [(6, "open_time"), (7, "length"), (8, "not_array"), (9, "json")]
    assert sorted((r.page_id, r.o) for r in build_candle_rows(pages).collect()) == [
        (1, 9436.06), (2, 2.5), (2, 3.0), (3, 9436.06), (4, -1.0), (5, 1000.0), (6, 9436.06)]
