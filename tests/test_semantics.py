"""Edge semantics on small rows built here (all rows are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from candlekeep.operators import audit, gaps, listings, planning
from candlekeep.operators.merge import BlankKeyError, check_keys, upsert
from candlekeep.operators.versions import latest_candle_versions
from candlekeep.schemas import BARS, CANDLE_KEY, CANDLE_PAGES
from candlekeep.sources.candle_pages import decode_candles, epoch_conversions

UTC = timezone.utc
T0 = datetime(2026, 1, 5, tzinfo=UTC)
MIN = 60_000


def aware(d: datetime | None) -> datetime | None:
    """A collected timestamp (naive, in the local zone of this process) as an aware UTC time."""
    return None if d is None else d.astimezone(UTC)


def minute(k: int) -> datetime:
    return T0 + timedelta(minutes=k)


def bars(spark, rows):
    full = [(f"{i:024x}", m, s, iv, t, 1.0, 2.0, 0.5, 1.5, 10.0, bv, n)
            for i, (m, s, iv, t, bv, n) in enumerate(rows)]
    return spark.createDataFrame(full, BARS)


def test_find_gaps_example(spark):
    df = bars(spark, [("spot", "A", MIN, minute(k), None, None) for k in (0, 1, 1, 2, 5, 6, 10)])
    got = sorted((aware(r.gap_start), aware(r.gap_end)) for r in gaps.find_gaps(df).collect())
    assert got == [(minute(3), minute(5)), (minute(7), minute(10))]


def test_find_gaps_across_day_buckets(spark):
    day = 24 * 60
    df = bars(spark, [("spot", "A", MIN, minute(k), None, None) for k in (0, day - 1, day + 3, 2 * day + 3)])
    got = sorted((aware(r.gap_start), aware(r.gap_end)) for r in gaps.find_gaps(df).collect())
    assert got == [(minute(1), minute(day - 1)), (minute(day), minute(day + 3)), (minute(day + 4), minute(2 * day + 3))]


def test_pooled_gaps_hide_holes(spark):
    df = bars(spark, [("spot", "A", MIN, minute(0), None, None), ("spot", "A", MIN, minute(2), None, None),
                      ("spot", "B", MIN, minute(1), None, None)])
    assert gaps.find_gaps(df, keys=("market",)).count() == 0
    assert gaps.find_gaps(df).count() == 1


@pytest.mark.parametrize("span,expected", [
    (490, [(0, 490)]),
    (495, [(0, 495), (490, 495)]),
    (1200, [(0, 500), (490, 990), (980, 1200)]),
    (0, []),
])
def test_chunk_examples(spark, span, expected):
    df = spark.createDataFrame([(MIN, minute(0), minute(span))], "interval_ms long, gap_start timestamp, gap_end timestamp")
    got = [((aware(r.from_time) - T0) // timedelta(minutes=1), (aware(r.to_time) - T0) // timedelta(minutes=1))
           for r in gaps.chunk_ranges(df).orderBy("chunk_idx").collect()]
    assert got == expected


def test_chunking_rejects_overlap_not_below_size(spark):
    df = spark.createDataFrame([(MIN, minute(0), minute(5))], "interval_ms long, gap_start timestamp, gap_end timestamp")
    with pytest.raises(ValueError):
        gaps.chunk_ranges(df, size=10, overlap=10)


def element(open_ms, price="9436.06", n=12, close_ms=None, bv="94.3", count=1):
    close_ms = open_ms + MIN - 1 if close_ms is None else close_ms
    return [open_ms, price, price, price, price, "0.01", close_ms, bv, count, "0", "0", "0"]


def page(page_id, body, symbol="ABCUSDZ", status=200, fetched=minute(100)):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (page_id, page_id, "spot", symbol, "1m", None, minute(0), minute(10), fetched, status, text, None)


OPEN = int(T0.timestamp() * 1000)


@pytest.mark.parametrize("body,reason,bad_pos", [
    ([element(OPEN), element(OPEN + MIN)[:11]], "length", 1),
    ([element(OPEN, count="5")], "trade_count", 0),
    ([element(OPEN, price="NaN")], "price", 0),
    ([element(OPEN, price="1e400")], "price", 0),
    ([element(OPEN, price="0x1A")], "price", 0),
    ([element(OPEN, price=" 1.5")], "price", 0),
    ([element(OPEN, price="1.5d")], "price", 0),
    ([element(OPEN, price=None)], "price", 0),
    ([element(OPEN, bv=True)], "quote_volume", 0),
    ([[str(OPEN)] + element(OPEN)[1:]], "open_time", 0),
    ([element(OPEN, close_ms=OPEN - 5000)], "time_order", 0),
    ("[[1,2,", "json", None),
    ('{"code": -1121, "msg": "Invalid symbol."}', "not_array", None),
    ("null", "not_array", None),
])
def test_page_rejects(spark, body, reason, bad_pos):
    pages = spark.createDataFrame([page(1, body)], CANDLE_PAGES)
    rows, rejects = decode_candles(pages)
    assert rows.count() == 0
    (r,) = rejects.collect()
    assert (r.reason, r.bad_pos) == (reason, bad_pos)


def test_fetch_failures_and_blank_symbol(spark):
    pages = spark.createDataFrame([
        page(1, [element(OPEN)], status=429),
        page(2, None),
        page(3, [element(OPEN)], symbol=" \t"),
        page(4, []),
    ], CANDLE_PAGES)
    rows, rejects = decode_candles(pages)
    assert rows.count() == 0
    assert sorted((r.page_id, r.reason) for r in rejects.collect()) == [(1, "fetch"), (2, "fetch"), (3, "symbol")]


def test_decoded_values(spark):
    body = [[OPEN + 1999, 9436.06, "9436.5", "9430", "9431.25", "1e3", OPEN + MIN - 1, "94.36", 7, "0", "0", "0"]]
    (r,) = decode_candles(spark.createDataFrame([page(1, body)], CANDLE_PAGES))[0].collect()
    assert aware(r.start_time) == T0 + timedelta(seconds=1)
    assert r.interval_ms == MIN - 1000
    assert (r.o, r.h, r.l, r.c, r.v, r.bv, r.n) == (9436.06, 9436.5, 9430.0, 9431.25, 1000.0, 94.36, 7)


def test_convert_epochs_rounding(spark):
    body = [element(1591258320000, close_ms=1591258379999), element(1591258320000, close_ms=1591258349499)]
    got = sorted(epoch_conversions(spark.createDataFrame([page(1, body)], CANDLE_PAGES)).collect(), key=lambda r: r.pos)
    assert aware(got[0].close_sec) == datetime.fromtimestamp(1591258380, UTC)
    assert aware(got[1].close_sec) == datetime.fromtimestamp(1591258349, UTC)
    assert all(r.back_ms == r.open_ms for r in got)


def test_decoding_uses_all_cores_and_keeps_each_page_once(spark):
    # All rows in one of many partitions, as a scan gives them for a large row group.
    landed = spark.createDataFrame([page(k, [element(OPEN)]) for k in range(50)], CANDLE_PAGES).coalesce(1)
    rest = spark.createDataFrame([], CANDLE_PAGES).repartition(spark.sparkContext.defaultParallelism)
    rows, _ = decode_candles(landed.union(landed).coalesce(1).union(rest))
    tasks = [r.task for r in rows.select(F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 50
    assert len(set(tasks)) > 1


def test_latest_version_ignores_landing_order(spark):
    early = page(1, [element(OPEN, price="1")], fetched=minute(100))
    late = page(2, [element(OPEN, price="2")], fetched=minute(200))
    for order in ([early, late], [late, early], [late, early, late]):
        rows, _ = decode_candles(spark.createDataFrame(order, CANDLE_PAGES))
        (v,) = latest_candle_versions(rows).collect()
        assert (v.o, v.page_id) == (2.0, 2)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = bars(spark, [("spot", "A", MIN, minute(0), 5.0, 3), ("spot", "A", MIN, minute(0), 6.0, 4),
                          ("spot", "A", MIN, minute(1), 7.0, 5)])
    batch = bars(spark, [("spot", "A", MIN, minute(0), None, None), ("spot", "A", MIN, minute(2), 1.0, 1)])
    once = upsert(stored, batch, CANDLE_KEY)
    twice = upsert(once, batch, CANDLE_KEY)
    key = lambda r: (aware(r.start_time), r.bv is None, r.bv)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    got = sorted(once.collect(), key=key)
    assert [(aware(r.start_time), r.bv, r.n) for r in got] == [(minute(0), None, None), (minute(1), 7.0, 5), (minute(2), 1.0, 1)]


def test_blank_key_fails_before_write(spark):
    batch = bars(spark, [("spot", " ", MIN, minute(0), None, None)])
    with pytest.raises(BlankKeyError):
        check_keys(batch, ["market", "symbol"])


def test_delete_by_id_reports_malformed(spark):
    df = spark.createDataFrame([("ABCDEF0123456789abcdef01", 1), ("00000000000000000000aaaa", 2)], "object_id string, x int")
    ids = spark.createDataFrame([("abcdef0123456789ABCDEF01",), ("zz-not-an-id",), ("ffffffffffffffffffffffff",)], "object_id string")
    remaining, malformed = listings.delete_by_id(df, ids)
    assert [r.x for r in remaining.collect()] == [2]
    assert [r.object_id for r in malformed.collect()] == ["zz-not-an-id"]


def test_drop_field(spark):
    df = spark.createDataFrame([(1, (True, 2))], "id int, data struct<a:boolean, b:int>")
    assert listings.drop_field(df, "data.a").schema["data"].dataType.fieldNames() == ["b"]
    assert listings.drop_field(df, "data.zz").schema == df.schema
    assert listings.drop_field(df, "id").columns == ["data"]
    with pytest.raises(ValueError):
        listings.drop_field(df, "")


def test_blank_audit_is_depth_first_and_unicode(spark):
    df = spark.createDataFrame([(1, "x", ("\t", "y")), (2, " ", (None, "y")), (3, "x", ("a", "b"))],
                               "id int, s string, data struct<t:string, u:string>")
    got = sorted((r.id, r.blank_field) for r in audit.audit_blank_fields(df, ["id"]).collect())
    assert got == [(1, "data.t"), (2, "s")]


def test_symbol_parts(spark):
    df = spark.createDataFrame([(1, "ABCUSDZ", "ABC", "USDZ"), (2, "ABCUSDZ", "abc", "USDZ"), (3, "ABCUSDZ", "", "EUR")],
                               "id int, symbol string, base string, quote string")
    got = sorted((r.id, r.missing) for r in audit.audit_substrings(df, ["id"], "symbol", ["base", "quote"]).collect())
    assert got == [(2, "abc"), (3, "EUR")]


def test_cold_start_example(spark):
    d = datetime(2021, 1, 10, tzinfo=UTC)
    resume = spark.createDataFrame([("spot", "A", MIN, d, True)],
                                   "market string, symbol string, interval_ms long, resume_time timestamp, is_cold boolean")
    w = planning.cold_start_windows(resume, d, d + timedelta(minutes=970 * 2 + 1)).orderBy("window_idx").collect()
    assert [r.window_idx for r in w] == [0, 1, 2]
    assert (aware(w[0].from_time), aware(w[0].to_time)) == (datetime(2021, 1, 9, 23, 40, tzinfo=UTC), datetime(2021, 1, 10, 15, 50, tzinfo=UTC))


def test_due_boundary(spark):
    now = datetime(2026, 2, 2, tzinfo=UTC)
    resume = spark.createDataFrame(
        [("A", now - timedelta(hours=24), False), ("B", now - timedelta(hours=24) + timedelta(milliseconds=1), False),
         ("C", now, True)], "symbol string, resume_time timestamp, is_cold boolean")
    assert sorted(r.symbol for r in planning.due_series(resume, now, 24).collect()) == ["A", "C"]


def test_years_before_leap_day():
    assert planning.years_before(datetime(2024, 2, 29, tzinfo=UTC), 3) == datetime(2021, 2, 28, tzinfo=UTC)


def probe(page_id, window_idx, body, status=200, symbol="ABCUSDZ"):
    text = None if body is None else json.dumps(body)
    return (page_id, page_id, "spot", symbol, "1m", window_idx, minute(0), minute(10), minute(100 + page_id),
            status, text, None)


def test_first_history_page_keeps_first_window_with_candles(spark):
    import tempfile

    import duckdb

    from candlekeep.plans.candles import FIRST_HISTORY_PAGE_SQL, first_history_page
    from tests.frames import assert_same_rows

    pages = [
        probe(1, 0, []),
        probe(2, 1, None, status=429),
        probe(3, 2, [element(OPEN), element(OPEN + MIN)]),
        probe(3, 2, [element(OPEN), element(OPEN + MIN)]),
        probe(4, 3, [element(OPEN + 2 * MIN)]),
        probe(5, 1, [element(OPEN, price="x")]),
        probe(6, 0, [], symbol="OTHERZ"),
        probe(7, None, [element(OPEN)]),
    ]
    folder = tempfile.mkdtemp(prefix="candlekeep-probes-")
    spark.createDataFrame(pages, CANDLE_PAGES).coalesce(1).write.parquet(f"{folder}/candle_pages.parquet")
    got = first_history_page(spark, folder)
    assert sorted((r.page_id, r.pos, r.window_idx) for r in got.collect()) == [(3, 0, 2), (3, 1, 2)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW candle_pages AS SELECT * FROM read_parquet('{folder}/candle_pages.parquet')")
    assert_same_rows(got, con.sql(FIRST_HISTORY_PAGE_SQL).df())


def test_clustered_rewrite_replaces_only_touched_days(spark):
    import os
    import tempfile

    from candlekeep.sinks.tables import read_candle_table, with_day, write_clustered

    day = 24 * 60
    table = f"{tempfile.mkdtemp(prefix='candlekeep-clustered-')}/candles"
    first = bars(spark, [("spot", "A", MIN, minute(k), 1.0, 1) for k in (0, 1, day, day + 1)])
    write_clustered(with_day(first), table, dynamic=False)
    folders = sorted(os.listdir(f"{table}/market=spot/interval_ms={MIN}"))
    assert folders == ["day=2026-01-05", "day=2026-01-06"]
    second = bars(spark, [("spot", "A", MIN, minute(day + 5), 2.0, 2)])
    write_clustered(with_day(second), table, dynamic=True)
    got = sorted(((aware(r.start_time) - T0) // timedelta(minutes=1), r.bv) for r in read_candle_table(spark, table).collect())
    assert got == [(0, 1.0), (1, 1.0), (day + 5, 2.0)]
    back = read_candle_table(spark, table).select(*first.columns)
    assert sorted(map(tuple, back.where(F.col("bv") == 1.0).collect()), key=str) == \
        sorted(map(tuple, first.where(F.col("start_time") < minute(day)).collect()), key=str)


def test_ingest_quarantines_refused_pages_and_logs_the_batch(spark):
    import tempfile

    from candlekeep.plans.candles import ingest_pages

    run_dir = tempfile.mkdtemp(prefix="candlekeep-ingest-")
    stored = bars(spark, [("spot", "ABCUSDZ", MIN, minute(0), 5.0, 5)])
    pages = spark.createDataFrame([
        page(1, [element(OPEN, price="2"), element(OPEN + MIN, price="2")]),
        page(2, [element(OPEN, price="9"), element(OPEN + MIN)[:11]], fetched=minute(500)),
        page(3, "[[1,", fetched=minute(600)),
    ], CANDLE_PAGES)
    out = ingest_pages(spark, run_dir, pages, stored)
    assert sorted((aware(r.start_time), r.o) for r in out.collect()) == [(minute(0), 2.0), (minute(1), 2.0)]
    quarantine = spark.read.parquet(f"{run_dir}/decoded").where(F.col("kind") == "refused")
    assert sorted((r.page_id, r.reason) for r in quarantine.collect()) == [(2, "length"), (3, "json")]
    (log,) = spark.read.parquet(f"{run_dir}/upsert_log").collect()
    assert (log.table_name, log.row_count) == ("bars", 2)
    assert log.line == "bars: 2 rows 2026-01-05 00:00:00 - 2026-01-05 00:01:00"


def test_clustered_files_are_sorted_by_symbol_and_start(spark):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from candlekeep.sinks.tables import with_day, write_clustered

    table = f"{tempfile.mkdtemp(prefix='candlekeep-sorted-')}/candles"
    rows = [("spot", s, MIN, minute(k), 1.0, 1) for s in ("B", "A", "C") for k in (7, 3, 1500, 5, 2900)]
    write_clustered(with_day(bars(spark, rows)), table, dynamic=False)
    files = glob.glob(f"{table}/**/*.parquet", recursive=True)
    assert files
    for path in files:
        t = pq.read_table(path, columns=["symbol", "start_time"]).to_pylist()
        keys = [(r["symbol"], r["start_time"]) for r in t]
        assert keys == sorted(keys)
