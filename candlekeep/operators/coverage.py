"""Why candles are missing: was a hole ever asked for, and what came back?

A slot is one missing interval of a gap. Everything known of a series is a range of slot starts: a
candle covers the slot that it starts in, and a page covers the slots that lay inside its request
and were over when it was fetched. Slots are counted as the lengths of unions of such ranges, so a
gap costs as much as there are ranges in it, however many slots it has.

Ranges and gaps are cut into bins of a fixed number of intervals. They are joined by series and bin,
and no task holds more than one bin of a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlekeep.schemas import SERIES_KEY

BIN_INTERVALS = 1000
OUTCOMES = ["received", "no_data", "refused"]  # a slot counts as the first that covers it
ARCHIVE_SERIES = ["market", "archive_symbol", "interval_ms"]


def _down(value: Column, step: Column) -> Column:
    """value / step rounded down, exactly."""
    return ((value - F.pmod(value, step)) / step).cast("long")


def _up(value: Column, step: Column) -> Column:
    return -_down(-value, step)


def known_ranges(pages: DataFrame, candles: DataFrame, refused: DataFrame, timeframes: DataFrame) -> DataFrame:
    """(market, archive_symbol, interval_ms, outcome, first, last): slot starts in epoch micros that something is known of.

    `pages` are landed pages, `candles` those decoded from them and `refused` the ids of refused ones. An
    exchange matches symbols in upper case, so ranges go by the upper-cased symbol.
    """
    symbol = F.upper("symbol").alias("archive_symbol")
    step = F.col("interval_ms") * 1000
    start = F.unix_micros("start_time")
    received = candles.where("interval_ms > 0").select(
        "market", symbol, "interval_ms", F.lit(0).alias("outcome"), (start - step + 1).alias("first"), start.alias("last")
    )
    lengths = timeframes.select(F.col("label").alias("interval_label"), "interval_ms")
    asked = (
        pages.select("page_id", "market", "symbol", "interval_label", "from_time", "to_time", "fetched_at")
        .join(lengths, "interval_label")
        .join(refused.select("page_id", F.lit(2).alias("_refused")).distinct(), "page_id", "left")
        .select("market", symbol, "interval_ms", F.coalesce("_refused", F.lit(1)).alias("outcome"), F.unix_micros("from_time").alias("first"),
                F.least(F.unix_micros("to_time"), F.unix_micros("fetched_at") - step).alias("last"))
    )
    # Overlapping polls often start alike; only the longest of those matters.
    return received.unionByName(asked).groupBy(*ARCHIVE_SERIES, "outcome", "first").agg(F.max("last").alias("last")).where("first <= last")


def explain_gaps(gaps: DataFrame, known: DataFrame, bin_intervals: int = BIN_INTERVALS) -> DataFrame:
    """Each gap with its number of missing slots, split into received, no_data, refused and not_asked.

    `gaps` come from `operators.gaps.find_gaps`, `known` from `known_ranges`. A gap shorter than an
    interval has zeros.
    """
    step, key = F.col("interval_ms") * 1000, [*SERIES_KEY, "gap_start"]
    width = step * bin_intervals
    gap = gaps.where("interval_ms > 0").withColumns({"_from": F.unix_micros("gap_start"), "archive_symbol": F.upper("symbol")})
    gap = gap.withColumn("missing", _down(F.unix_micros("gap_end") - F.col("_from"), step))
    bins = F.sequence(_down(F.col("_from"), width), _down(F.col("_from") + (F.col("missing") - 1) * step, width))
    pieces = gap.where("missing > 0").select(*key, "archive_symbol", "_from", "missing", F.explode(bins).alias("bin")).select(
        "*",
        F.greatest(F.lit(0), _up(F.col("bin") * width - F.col("_from"), step)).alias("_low"),
        F.least(F.col("missing"), _up((F.col("bin") + 1) * width - F.col("_from"), step)).alias("_end"),
    )
    ranges = known.withColumn("bin", F.explode(F.sequence(_down(F.col("first"), width), _down(F.col("last"), width))))
    slots = (
        pieces.join(ranges, [*ARCHIVE_SERIES, "bin"])
        .select(*key, "bin", "outcome", F.greatest("_low", _up(F.col("first") - F.col("_from"), step)).alias("low"),
                F.least("_end", _down(F.col("last") - F.col("_from"), step) + 1).alias("end"))
        .where("low < end").groupBy(*key, "bin", "outcome", "low").agg(F.max("end").alias("end"))
    )
    # Read by their first slot, a range adds what lies beyond the furthest end so far. Once for each outcome with those before it.
    before = Window.partitionBy(*key, "bin").orderBy("low", "end", "outcome").rowsBetween(Window.unboundedPreceding, -1)
    added = {}
    for level, name in enumerate(OUTCOMES):
        counts = F.col("outcome") <= level
        reached = F.greatest("low", F.coalesce(F.max(F.when(counts, F.col("end"))).over(before), F.lit(0)))
        added[name] = F.when(counts, F.greatest(F.lit(0), F.col("end") - reached)).otherwise(0)
    covered = slots.select(*key, *[x.alias(name) for name, x in added.items()]).groupBy(*key).agg(*[F.sum(n).alias(n) for n in OUTCOMES])
    upto = [F.coalesce(n, F.lit(0).cast("long")) for n in OUTCOMES]
    return gap.join(covered, key, "left").select(
        *key, "gap_end", "missing", upto[0].alias("received"), (upto[1] - upto[0]).alias("no_data"),
        (upto[2] - upto[1]).alias("refused"), (F.col("missing") - upto[2]).alias("not_asked"),
    )
