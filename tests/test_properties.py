"""Properties checked against brute force on small random series (made up for the tests)."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlekeep.operators import gaps
from tests.test_semantics import MIN, aware, bars, minute

series = st.lists(st.tuples(st.sampled_from(["A", "a"]), st.integers(0, 3000)), min_size=1, max_size=40)


def brute_force_gaps(rows):
    out = set()
    for sym in {s for s, _ in rows}:
        ts = sorted(k for s, k in rows if s == sym)
        for a, b in zip(ts, ts[1:]):
            if a + 1 < b:
                out.add((sym, a + 1, b))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series)
def test_gaps_match_brute_force(spark, rows):
    df = bars(spark, [("spot", s, MIN, minute(k), None, None) for s, k in rows])
    got = {(r.symbol, (aware(r.gap_start) - minute(0)) // timedelta(minutes=1),
            (aware(r.gap_end) - minute(0)) // timedelta(minutes=1))
           for r in gaps.find_gaps(df, bucket_ms=500 * MIN).collect()}
    assert got == brute_force_gaps(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spans=st.lists(st.integers(1, 3000), min_size=1, max_size=5, unique=True))
def test_chunks_cover_each_gap(spark, spans):
    df = spark.createDataFrame([(MIN, minute(0), minute(n)) for n in spans],
                               "interval_ms long, gap_start timestamp, gap_end timestamp")
    chunks = {}
    for r in gaps.chunk_ranges(df).collect():
        lo = (aware(r.from_time) - minute(0)) // timedelta(minutes=1)
        hi = (aware(r.to_time) - minute(0)) // timedelta(minutes=1)
        chunks.setdefault((aware(r.gap_end) - minute(0)) // timedelta(minutes=1), []).append((r.chunk_idx, lo, hi))
    for n in set(spans):
        got = sorted(chunks[n])
        assert [c[0] for c in got] == list(range(len(got)))
        assert got[0][1] == 0 and got[-1][2] == n
        for (_, lo, hi), (_, nlo, _) in zip(got, got[1:]):
            assert nlo == lo + 490 and nlo < hi
        assert all(hi == min(lo + 500, n) and lo < n for _, lo, hi in got)


def brute_force_overlaps(rows, span):
    out = Counter()
    for sym in {s for s, _ in rows}:
        ts = sorted(k for s, k in rows if s == sym)
        for a, b in zip(ts, ts[1:]):
            if b < a + span:
                out[(sym, a, b, (a + span - b) * MIN, "duplicate" if a == b else "overlap")] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series)
def test_overlaps_match_brute_force(spark, rows):
    # Three-minute candles at any minute, so neighbours overlap, repeat or leave holes.
    df = bars(spark, [("spot", s, 3 * MIN, minute(k), None, None) for s, k in rows])
    got = Counter((r.symbol, (aware(r.start_time) - minute(0)) // timedelta(minutes=1),
                   (aware(r.next_start) - minute(0)) // timedelta(minutes=1), r.overlap_ms, r.kind)
                  for r in gaps.find_overlaps(df, bucket_ms=500 * MIN).collect())
    assert got == brute_force_overlaps(rows, 3)


def test_overlaps_skip_rows_without_start_or_interval(spark):
    df = bars(spark, [("spot", "A", MIN, minute(0), None, None), ("spot", "A", MIN, None, None, None),
                      ("spot", "A", MIN, minute(0), None, None), ("spot", "A", None, minute(0), None, None),
                      ("spot", "A", None, minute(0), None, None)])
    got = [(r.interval_ms, r.overlap_ms, r.kind) for r in gaps.find_overlaps(df).collect()]
    assert got == [(MIN, MIN, "duplicate")]
