"""Answer range requests: from a candle archive with a binned range join, or with a user fetch function.

A range request asks for up to `limit` candles of one series whose start lies in
`[from_time, to_time]`, both ends inclusive; the symbol is matched upper-cased, as the
exchange does, but returned rows keep the request's symbol as written.

A range condition alone plans as a nested-loop join. Both sides are therefore given a time
bin of `bin_intervals` intervals of their series: a candle has one bin, and a request is
exploded to the few bins it covers (two for any request of up to `bin_intervals`
intervals). The join is then an equi-join on (market, interval_ms, upper symbol, bin) with
the range as a residual filter, which Spark runs as a hash or sort-merge join, and the
per-request limit is a ranked window that Spark cuts early with a group limit.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekeep.schemas import CANDLE_VALUES


def _bin(ms, interval_ms, bin_intervals: int):
    """The bin of a time; candles without a length share one."""
    return F.when(interval_ms > 0, F.floor(ms / (interval_ms * bin_intervals))).otherwise(0)


def fetch_ranges(requests: DataFrame, archive: DataFrame, request_keys: list[str],
                 limit: int = 1000, bin_intervals: int = 1000,
                 order: list[str] | None = None) -> DataFrame:
    """Archive candles answering each request, at most `limit` per request, earliest first.

    `requests` has `market`, `symbol`, `interval_ms`, `from_time`, `to_time` and the
    `request_keys` columns; `archive` has the candle key and values. When several archive
    rows share a start (the same candle stored under symbols that differ only in case),
    the one greatest in `order` (default: fetched_at, page_id when present) answers.
    Returns market, symbol (as requested), interval_ms, the `request_keys` columns,
    `start_time` and the candle values.
    """
    req_cols = list(dict.fromkeys(["market", "symbol", "interval_ms", *request_keys]))
    req = requests.select(
        *req_cols,
        F.upper("symbol").alias("_usym"),
        F.unix_millis("from_time").alias("_lo"),
        F.unix_millis("to_time").alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi"))
    req = req.withColumn(
        "_bin",
        F.explode(F.sequence(_bin(F.col("_lo"), F.col("interval_ms"), bin_intervals),
                             _bin(F.col("_hi"), F.col("interval_ms"), bin_intervals))),
    )
    if order is None:
        order = [c for c in ("fetched_at", "page_id") if c in archive.columns]
    arc = archive.select(
        F.col("market").alias("_m"),
        F.col("interval_ms").alias("_i"),
        F.upper("symbol").alias("_usym"),
        "start_time",
        *CANDLE_VALUES,
        *order,
        F.unix_millis("start_time").alias("_t"),
    ).withColumn("_bin", _bin(F.col("_t"), F.col("_i"), bin_intervals))
    joined = req.join(
        arc,
        (req["market"] == arc["_m"]) & (req["interval_ms"] == arc["_i"])
        & (req["_usym"] == arc["_usym"]) & (req["_bin"] == arc["_bin"])
        & arc["_t"].between(req["_lo"], req["_hi"]),
        "inner",
    )
    # One shuffle by request: the duplicate-start and rank windows both cluster on it.
    joined = joined.repartition(*req_cols)
    if order:
        per_start = Window.partitionBy(*req_cols, "start_time").orderBy(*[F.col(c).desc() for c in order])
        joined = joined.withColumn("_dup", F.row_number().over(per_start)).where(F.col("_dup") == 1)
    ranked = joined.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*req_cols).orderBy("start_time"))
    ).where(F.col("_rank") <= limit)
    return ranked.select(*req_cols, "start_time", *CANDLE_VALUES)


PAGE_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval_ms", T.LongType()),
    T.StructField("window_idx", T.IntegerType()),
    T.StructField("from_time", T.TimestampType()),
    T.StructField("to_time", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

FetchFn = Callable[[dict], tuple[int | None, str | None]]


def is_empty_page(status: int | None, body: str | None) -> bool:
    """Whether an answer is a good page without candles."""
    try:
        return status == 200 and body is not None and json.loads(body) == []
    except ValueError:
        return False


def fetch_with(requests: DataFrame, fetch: FetchFn, parallelism: int = 2,
               pause_s: float = 0.0, group_by: tuple[str, ...] = ("market", "symbol", "interval_ms"),
               payload: tuple[str, ...] = (), until_found: bool = False) -> DataFrame:
    """Answer planned requests with a caller-supplied function, at most `parallelism` at a time.

    `fetch(request)` receives one request as a dict (request_key, market, symbol,
    interval_ms, window_idx, from_time, to_time) and returns `(http_status, body)`; an
    exception becomes a page with a null status and the error text. Requests are
    hash-partitioned by series into `parallelism` tasks, so concurrency towards the source
    is bounded and a series' windows are fetched in order by one task, with `pause_s`
    seconds between calls. Columns named in `payload` are handed to `fetch` with the request
    but not returned. With `until_found`, a series sends its requests in order until one is
    answered with anything but an empty page, and the rest are never sent. Returns one landed
    page row per request sent (PAGE_SCHEMA), ready for `sources.candle_pages.decode_candles`
    once its `interval_label` is attached. Fetching has side effects, so callers should write
    the pages before decoding them; a task that is run again asks again.
    """
    cols = [f.name for f in PAGE_SCHEMA.fields if f.name not in ("fetched_at", "http_status", "body", "error")]
    ordered = (
        requests.select(*cols, *payload)
        .repartition(parallelism, *group_by)
        .sortWithinPartitions(*group_by, "window_idx")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, settled = True, None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                series = tuple(rec[c] for c in group_by)
                if series == settled:
                    continue
                if not first and pause_s > 0:
                    time.sleep(pause_s)
                first = False
                fetched_at = pd.Timestamp.now(tz="UTC")
                try:
                    status, body = fetch(rec)
                    error = None
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                if until_found and not (error is None and is_empty_page(status, body)):
                    settled = series
                kept = {c: rec[c] for c in cols}
                out.append({**kept, "fetched_at": fetched_at, "http_status": status, "body": body, "error": error})
            yield pd.DataFrame(out, columns=[f.name for f in PAGE_SCHEMA.fields])

    return ordered.mapInPandas(run, PAGE_SCHEMA)
