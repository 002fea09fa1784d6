"""Live runs against an exchange made up for these tests, the append-only table, and why candles are missing."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlekeep.operators import coverage, gaps
from candlekeep.plans.common import Tables
from candlekeep.plans.live import live_backfill, live_sync
from candlekeep.plans.settings import Settings
from candlekeep.schemas import BARS_COLUMNS, CANDLE_PAGES, SPOT_LISTINGS, TIMEFRAMES, WATCHLIST
from candlekeep.sinks import revisions
from candlekeep.sources.candle_pages import decode_candles
from tests.frames import spark_rows
from tests.test_semantics import MIN, OPEN, aware, bars, element, minute, page

SYMBOLS = ["KNOWN", "COLD", "SILENT", "BROKEN", "UNREADABLE"]
VALUES = [c for c in BARS_COLUMNS if c != "object_id"]


@pytest.fixture
def service(spark, tmp_path):
    """Tables that watch one-minute candles of SYMBOLS, stored candles of KNOWN and BROKEN, and a folder for the calls made."""
    spark.createDataFrame([("1m", MIN)], TIMEFRAMES).write.parquet(f"{tmp_path}/timeframes.parquet")
    watched = [(i, "vexa", s, "1m", minute(0)) for i, s in enumerate(SYMBOLS)]
    spark.createDataFrame(watched, WATCHLIST).write.parquet(f"{tmp_path}/watchlist.parquet")
    listed = [(str(i), minute(0), "vexa", s, "TRADING", s, "USDZ", [], None) for i, s in enumerate(SYMBOLS)]
    spark.createDataFrame(listed, SPOT_LISTINGS).write.parquet(f"{tmp_path}/spot_listings.parquet")
    (tmp_path / "calls").mkdir()
    rows = [("spot", s, MIN, minute(k), None, None) for s in ("KNOWN", "BROKEN") for k in (0, 1, 900, 901)]
    revisions.start_table(bars(spark, rows), f"{tmp_path}/stored")
    return Tables(spark, str(tmp_path))


def exchange(folder: str, from_ms: int):
    """An exchange that has candles from `from_ms` on, and notes each call in a file."""

    def fetch(request: dict):
        start, end = (int(request[c].timestamp() * 1000) for c in ("from_time", "to_time"))
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as call:
            json.dump([request["symbol"], request["window_idx"], start], call)
        if request["symbol"] == "BROKEN":
            raise TimeoutError("no answer")
        if request["symbol"] == "UNREADABLE":
            return 200, "<html>"
        first = max(start, from_ms)
        times = [] if request["symbol"] == "SILENT" else range(first - first % 60_000, min(end, first + 300_000), 60_000)
        return 200, json.dumps([[t, "5", "5", "5", "5", "5", t + 59_999, "5", 5, "0", "0", "0"] for t in times])

    return fetch


def calls(t: Tables) -> list[tuple]:
    return sorted(tuple(json.loads(x.read_text())[:2]) for x in Path(t.root, "calls").iterdir())


def test_sync_stops_at_the_first_answer_and_outlives_failures(spark, service):
    # A year of minutes is three windows of 200,000; the exchange's history starts in the last.
    settings, history = Settings(lookback_years=1, span_intervals=200_000, now=minute(4000)), OPEN
    table = f"{service.root}/stored"
    report = live_sync(service, table, exchange(f"{service.root}/calls", history), settings, parallelism=2).collect()
    sent = {(r.symbol, r.window_idx): (r.status, r.candles) for r in report}
    assert sorted(sent) == calls(service)
    cold = sorted(k for s, k in sent if s == "COLD")
    assert cold == [0, 1, 2] and [sent["COLD", k][0] for k in cold] == ["empty", "empty", "written"]
    assert sent["BROKEN", 0] == ("failed", 0) and sent["UNREADABLE", 0] == ("failed", 0) and ("UNREADABLE", 1) not in sent
    assert {sent[k][0] for k in sent if k[0] == "SILENT"} == {"empty"} and sent["KNOWN", 0][0] == "written"
    errors = {r.symbol: r.error for r in report if r.error}
    assert errors == {"BROKEN": "TimeoutError: no answer", "UNREADABLE": "json"}

    after = revisions.read_table(spark, table)
    latest = {r.symbol: aware(r.t) for r in after.groupBy("symbol").agg(F.max("start_time").alias("t")).collect()}
    assert {r.symbol: aware(r.latest_start) for r in report if r.latest_start} == latest
    assert after.where("symbol = 'BROKEN'").count() == 4


def test_backfill_asks_for_each_chunk_once_and_keeps_the_others_when_one_fails(spark, service):
    table, settings = f"{service.root}/stored", Settings(now=minute(4000), backfill_chunk=500, backfill_overlap=10)
    report = live_backfill(service, table, exchange(f"{service.root}/calls", 0), settings, parallelism=3).collect()
    assert calls(service) == [("BROKEN", 0), ("BROKEN", 1), ("KNOWN", 0), ("KNOWN", 1)]
    assert Counter((r.symbol, r.status) for r in report) == {("BROKEN", "failed"): 2, ("KNOWN", "written"): 2}
    stored = revisions.read_table(spark, table).groupBy("symbol").count().collect()
    assert {r.symbol: r["count"] for r in stored} == {"BROKEN": 4, "KNOWN": 4 + 10}


def test_unfinished_writes_lose_and_change_nothing(spark, tmp_path):
    table = f"{tmp_path}/candles"
    start = bars(spark, [("spot", "ABCUSDZ", MIN, minute(k), None, None) for k in (0, 1, 1, 5)])
    revisions.start_table(start, table)
    rows = lambda *pages: decode_candles(spark.createDataFrame(list(pages), CANDLE_PAGES))[0]
    old, new = page(1, [element(OPEN + MIN, price="2")], fetched=minute(9)), page(2, [element(OPEN + MIN, price="3")], fetched=minute(20))
    revisions.add_batch(rows(new), table, 0)
    before = spark_rows(revisions.read_table(spark, table), VALUES)

    revisions.add_batch(rows(page(3, [element(OPEN)], fetched=minute(30))), table, 1)
    Path(table, "batches/1/_SUCCESS").unlink()  # as if the run had died while it wrote
    assert spark_rows(revisions.read_table(spark, table), VALUES) == before
    revisions.add_batch(rows(old), table, 1)  # the batch again; an older fetch doesn't undo a newer one
    assert revisions.next_batch(spark, table) == 2
    files = {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    assert spark_rows(revisions.read_table(spark, table), VALUES) == before
    revisions.compact(spark, table)
    assert spark_rows(revisions.read_table(spark, table), VALUES) == before
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())  # nothing stored was rewritten
    assert revisions.read_table(spark, table).where(F.col("start_time") == minute(1)).select("o").collect() == [(3.0,)]


def test_explained_gaps_match_a_count_slot_by_slot(spark):
    pick = random.Random(4)
    stored = [("spot", s, MIN, minute(k), None, None) for s in ("A", "b") for k in (0, 40, 41, 43, 200, 2600)]
    stored += [("spot", "A", MIN, minute(300).replace(second=30), None, None)]
    asked, names = [], CANDLE_PAGES.names
    for i in range(60):
        first, length = pick.randrange(0, 2500), pick.choice([0, 3, 90, 700])
        kind = pick.choice(["empty", "empty", "refused", "candle"])
        body = {"empty": [], "refused": {"code": 1}, "candle": [element(OPEN + first * MIN)]}[kind]
        fetched = first + pick.randrange(0, 2 * length + 2)
        made = dict(zip(names, page(i, body, symbol=pick.choice(["a", "A", "B"]), fetched=minute(fetched))))
        asked.append(tuple((made | {"from_time": minute(first), "to_time": minute(first + length)}).values()))
    pages = spark.createDataFrame(asked + asked[:5], CANDLE_PAGES)
    rows, refused = decode_candles(pages)
    known = coverage.known_ranges(pages, rows, refused, spark.createDataFrame([("1m", MIN)], TIMEFRAMES))
    found = gaps.find_gaps(bars(spark, stored))
    got = {(r.symbol, aware(r.gap_start)): r[5:] for r in coverage.explain_gaps(found, known, bin_intervals=50).select(
        "market", "symbol", "interval_ms", "gap_start", "gap_end", "missing", *coverage.OUTCOMES, "not_asked").collect()}

    starts = {(r.symbol.upper(), aware(r.start_time)) for r in rows.collect()}
    bad = {r.page_id for r in refused.collect()}
    landed = [dict(zip(names, p)) for p in asked]
    want = {}
    for gap in found.collect():
        start, end, counts = aware(gap.gap_start), aware(gap.gap_end), Counter()
        step = minute(1) - minute(0)
        for k in range((end - start) // step):
            slot = start + k * step
            over = [p["page_id"] in bad for p in landed if p["symbol"].upper() == gap.symbol.upper()
                    and p["from_time"] <= slot <= p["to_time"] and p["fetched_at"] >= slot + step]
            has = any(s == gap.symbol.upper() and slot <= t < slot + step for s, t in starts)
            counts["received" if has else "no_data" if False in over else "refused" if over else "not_asked"] += 1
        want[gap.symbol, start] = (sum(counts.values()), *[counts[c] for c in (*coverage.OUTCOMES, "not_asked")])
    assert got == want and all(any(x[i] for x in want.values()) for i in range(5))


def test_text_behind_a_page_refuses_it(spark):
    bodies = [json.dumps([element(OPEN)]) + end for end in ("", " ", ",0] <html>", "]", " {}")]
    pages = [page(i, [], fetched=minute(9)) for i in range(len(bodies))]
    at = CANDLE_PAGES.names.index("body")
    rows, refused = decode_candles(spark.createDataFrame([(*p[:at], b, *p[at + 1:]) for p, b in zip(pages, bodies)], CANDLE_PAGES))
    assert sorted(r.page_id for r in rows.collect()) == [0, 1]
    assert sorted((r.page_id, r.reason) for r in refused.collect()) == [(2, "json"), (3, "json"), (4, "json")]
