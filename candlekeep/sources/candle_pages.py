"""Decode landed candle responses into typed candle rows, page verdicts and rejects.

A landed page is one range response: a JSON array of 12-item arrays
`[open ms, open, high, low, close, volume, close ms, quote volume, trade count, ...]`.
A page is accepted only when its fetch succeeded and every element passes, checked in the
order length, open time, prices, quote volume, trade count, close time, symbol, time order;
the first failure rejects the whole page with that reason. Accepted elements become candles:
the start is the open time truncated to the second and the interval is the close time rounded
half up to the second minus that start, so a short candle lands in a series of its own.

Repeated deliveries of one page are identical copies, so pages are first spread over the
cluster by their id and each is kept once. Decoding itself is a narrow map: the body is parsed
once and every check is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekeep.functions.epochs import ms_in_calendar, ms_rounded_to_second, ms_truncated_to_second
from candlekeep.functions.numbers import (
    INTEGER_TYPES, computed_once, is_number_type, json_decimal, json_integer, parse_json_text,
)
from candlekeep.functions.text import is_blank
from candlekeep.sources.tables import spread

PAGE_COLUMNS = [
    "page_id", "request_id", "market", "symbol", "interval_label", "window_idx",
    "from_time", "to_time", "fetched_at", "http_status",
]

CANDLE_ROW_COLUMNS = [
    "page_id", "pos", "fetched_at", "market", "symbol", "interval_ms", "start_time",
    "o", "h", "l", "c", "v", "bv", "n",
]

REJECT_COLUMNS = ["page_id", "market", "symbol", "interval_label", "fetched_at", "reason", "bad_pos"]

QUARANTINE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval_label", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("bad_pos", T.IntegerType()),
])

INTEGER_POSITIONS = {"open": 0, "close": 6, "n": 8}
DECIMAL_POSITIONS = {"o": 1, "h": 2, "l": 3, "c": 4, "v": 5, "bv": 7}


# Pages as exchanges write them: elements of 12 items, all of them short plain numbers or texts of such numbers, with
# at most a space behind a comma and white space around the whole. Whatever else a page holds, it is left to the exact reading below. Nothing here
# backtracks, so the match is one pass over the text.
_GAP = r"[ \t\r\n]*+"
_WHOLE = r"(?:[1-9][0-9]{0,13}+|0)"
_DECIMAL = rf"{_WHOLE}(?:[.][0-9]{{1,20}}+)?+"
_PRICE = rf'(?:"{_DECIMAL}"|{_DECIMAL})'
_PLAIN_ELEMENT = r"\[" + ", ?+".join([_WHOLE, *[_PRICE] * 5, _WHOLE, _PRICE, _WHOLE, *[_PRICE] * 3]) + r"\]"
PLAIN_PAGE = rf"\A{_GAP}\[(?:{_PLAIN_ELEMENT}(?:, ?+{_PLAIN_ELEMENT})*+)?+\]{_GAP}\z"


def _plain_fields(items: Column) -> Column:
    """The fields of one element of a plain page, from its items as numbers. Whole ones have 14 digits at most, which a double holds."""
    return F.struct(
        *[F.struct(F.lit(True).alias("known"), F.get(items, k).cast("bigint").alias("value")).alias(name)
          for name, k in INTEGER_POSITIONS.items()],
        *[F.get(items, k).alias(name) for name, k in DECIMAL_POSITIONS.items()],
    )


def _plain_element(items: Column, blank: Column) -> Column:
    """As `_element` for an element of a plain page, where only the symbol and the order of times can be wrong."""
    whole = {name: F.get(items, k).cast("bigint") for name, k in INTEGER_POSITIONS.items()}
    reason = F.when(blank, F.lit("symbol")).when(
        ms_truncated_to_second(whole["open"]) > ms_rounded_to_second(whole["close"]), F.lit("time_order"))
    return F.struct(
        reason.alias("reason"), whole["open"].alias("open_ms"), whole["close"].alias("close_ms"),
        *[F.get(items, k).alias(name) for name, k in DECIMAL_POSITIONS.items()], whole["n"].alias("n"),
    )


def _read_bodies(pages: DataFrame) -> DataFrame:
    """Pages with `_is_json`, and with their elements as `_numbers` if they are plain, else as `_items` (null unless an array).

    Converting items of unknown types one by one is slow, so only pages that aren't plain pay for it.
    """
    columns = [c for c in pages.columns if c != "body"]
    plain = F.coalesce(F.col("body").rlike(PLAIN_PAGE), F.lit(False))
    split = pages.withColumn("_plain", plain).select(
        *columns, "_plain", F.when(F.col("_plain"), F.replace("body", F.lit('"'), F.lit(""))).alias("_simple"),
        F.when(~F.col("_plain"), F.col("body")).alias("_other"), F.col("body").isNull().alias("_no_body"),
    )
    parsed = split.select(
        *columns, "_plain", "_no_body", F.from_json("_simple", "array<array<double>>").alias("_numbers"), parse_json_text(F.col("_other")).alias("_v")
    )
    return parsed.select(
        *columns, "_no_body", (F.col("_plain") | F.col("_v").isNotNull()).alias("_is_json"), "_numbers",
        F.try_variant_get("_v", "$", "array<variant>").alias("_items"),
    )


def _fields(e: Column, is_integer: Callable[[Column], Column]) -> Column:
    """The fields of one page element, null unless it is an array of 12 items.

    Lambdas of higher-order functions are evaluated without common-subexpression
    elimination, so every item is converted once here and the checks only read the results.
    Items after the trade count are ignored and not converted.
    """
    return computed_once(F.try_variant_get(e, "$", "array<variant>"), lambda items: F.when(F.size(items) == 12, F.struct(
        *[json_integer(F.get(items, k), is_integer).alias(name) for name, k in INTEGER_POSITIONS.items()],
        *[json_decimal(F.get(items, k)).alias(name) for name, k in DECIMAL_POSITIONS.items()],
    )))


def _element(f: Column, blank: Column) -> Column:
    """Parsed fields and first failing check of one page element."""
    times = F.struct(ms_in_calendar(f["open"]["value"]).alias("open"), ms_in_calendar(f["close"]["value"]).alias("close"))
    any_bad_price = F.lit(False)
    for name in "ohlcv":
        any_bad_price = any_bad_price | f[name].isNull()

    def checked(t: Column) -> Column:
        reason = (
            F.when(f.isNull(), F.lit("length"))
            .when(t["open"].isNull(), F.lit("open_time"))
            .when(any_bad_price, F.lit("price"))
            .when(f["bv"].isNull(), F.lit("quote_volume"))
            .when(f["n"]["value"].isNull(), F.lit("trade_count"))
            .when(t["close"].isNull(), F.lit("close_time"))
            .when(blank, F.lit("symbol"))
            .when(ms_truncated_to_second(t["open"]) > ms_rounded_to_second(t["close"]), F.lit("time_order"))
        )
        return F.struct(
            reason.alias("reason"), t["open"].alias("open_ms"), t["close"].alias("close_ms"),
            *[f[name].alias(name) for name in DECIMAL_POSITIONS], f["n"]["value"].alias("n"),
        )

    return computed_once(times, checked)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each page once, spread over all cores. Copies of a page are equal, and are dropped before their elements multiply them."""
    return spread(pages, "page_id").dropDuplicates(["page_id"])


def check_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page with its verdict, however often it was delivered.

    Adds `elements` (parsed element structs, null unless the body is a JSON array),
    `reason` (null for an accepted page) and `bad_pos` (index of the first failing element).
    Pages are shuffled once by their id; the rest is one narrow projection per page.
    """
    read = _read_bodies(distinct_pages(pages.select(*PAGE_COLUMNS, "body")).withColumn("_blank", is_blank(F.col("symbol"))))
    blank = F.col("_blank")
    exact = F.transform("_items", lambda e: computed_once(_fields(e, lambda t: t.isin(INTEGER_TYPES)), lambda f: _element(f, blank)))
    staged = read.select(
        *PAGE_COLUMNS,
        (F.col("_no_body") | F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("_fetch_bad"),
        (~F.col("_is_json")).alias("_json_bad"),
        F.coalesce(F.transform("_numbers", lambda items: _plain_element(items, blank)), exact).alias("elements"),
    )
    first_bad = F.array_position(F.transform("elements", lambda x: x["reason"].isNotNull()), True)
    with_first = staged.withColumn("_first_bad", first_bad)
    reason = (
        F.when(F.col("_fetch_bad"), F.lit("fetch"))
        .when(F.col("_json_bad"), F.lit("json"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(F.col("_first_bad") > 0, F.element_at("elements", F.col("_first_bad").cast("int"))["reason"])
    )
    bad_pos = F.when(
        ~F.col("_fetch_bad") & ~F.col("_json_bad") & F.col("elements").isNotNull() & (F.col("_first_bad") > 0),
        (F.col("_first_bad") - 1).cast("int"),
    )
    return with_first.select(*PAGE_COLUMNS, "elements", reason.alias("reason"), bad_pos.alias("bad_pos"))


# Page verdicts gate generators rather than filters. A filter on the verdict would be pushed
# below the projection that parses the body, with the parse substituted into it, so Spark
# would parse every body once more for each reference; a generator's output cannot be
# pushed through, so each body is parsed exactly once.


def accepted_elements(checked: DataFrame) -> DataFrame:
    """Exploded elements of accepted pages: page columns plus `pos` and the element struct `e`."""
    return checked.select(
        *PAGE_COLUMNS,
        F.posexplode(F.when(F.col("reason").isNull(), F.col("elements"))).alias("pos", "e"),
    )


def page_verdicts(checked: DataFrame) -> DataFrame:
    """One compact row per page row: page columns, `reason`, `bad_pos` and `n_elements`.

    `n_elements` is the number of elements of a readable array body, else null.
    """
    verdict = F.struct(
        F.col("reason").alias("reason"),
        F.col("bad_pos").alias("bad_pos"),
        F.size("elements").alias("n_elements"),
    )
    return checked.select(*PAGE_COLUMNS, F.inline(F.array(verdict)))


def refused_pages(checked: DataFrame) -> DataFrame:
    """Page rows refused by decoding, with the first reason and failing element."""
    return page_verdicts(checked).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def candle_rows(elements: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed candle rows of exploded accepted elements, plus the page columns in `extra`."""
    e = F.col("e")
    start, end = ms_truncated_to_second(e["open_ms"]), ms_rounded_to_second(e["close_ms"])
    return elements.select(
        *extra,
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        "market",
        "symbol",
        (end - start).alias("interval_ms"),
        F.timestamp_millis(start).alias("start_time"),
        e["o"].alias("o"), e["h"].alias("h"), e["l"].alias("l"), e["c"].alias("c"), e["v"].alias("v"),
        e["bv"].alias("bv"), e["n"].alias("n"),
    )


def decode_candles(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed pages into candle rows and rejected pages.

    Returns `(rows, rejects)`. Rows keep `page_id`, `pos` and `fetched_at`, the order in which
    revisions of one candle are ranked. There is one row per (page_id, pos) or refused page.
    """
    checked = check_pages(pages)
    rows = candle_rows(accepted_elements(checked))
    rejects = refused_pages(checked)
    return rows, rejects


def decoded_and_refused(pages: DataFrame) -> DataFrame:
    """Candle rows of accepted pages and one row per refused page, from a single parse.

    `kind` is 'candle' for a candle row (candle columns set) and 'refused' for a refused page
    (`reason` and `bad_pos` set). Writing this once, partitioned by `kind`, lands both the
    candles and the quarantine with one pass over the bodies.
    """
    checked = check_pages(pages)
    # A refused page has no elements, so the outer explode gives it one row with a null
    # element; an accepted empty page gives such a row too and is dropped. The condition
    # reads the generated element, so it cannot be pushed into the parse.
    exploded = checked.select(
        *PAGE_COLUMNS, "reason", "bad_pos",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("elements"))).alias("pos", "e"),
    ).where(F.col("reason").isNotNull() | F.col("e").isNotNull())
    rows = candle_rows(exploded, extra=["interval_label", "window_idx", "reason", "bad_pos"])
    return rows.withColumn("kind", F.when(F.col("reason").isNull(), F.lit("candle")).otherwise(F.lit("refused")))


def split_decoded(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`(rows, rejects)` of a landed `decoded_and_refused` table, one row per page element or page."""
    rows = landed.where(F.col("kind") == "candle").select(*CANDLE_ROW_COLUMNS)
    rejects = landed.where(F.col("kind") == "refused").select(*REJECT_COLUMNS)
    return rows, rejects


def distinct_candle_rows(rows: DataFrame) -> DataFrame:
    """One row per (page_id, pos): copies of a page decode to identical rows."""
    return rows.dropDuplicates(["page_id", "pos"])


def build_candle_rows(pages: DataFrame) -> DataFrame:
    """Stored-shape candles of every structurally sound page, without price checks.

    A page qualifies when its body is a JSON array of 12-item arrays whose open and close
    times are numbers. Rows without a symbol, or whose truncated open is after the rounded
    close, are split off; a price that is not a plain number becomes null, and so do a
    missing or non-numeric quote volume or trade count.
    """
    read = _read_bodies(distinct_pages(pages.select("page_id", "market", "symbol", "body")))
    fields = read.select("page_id", "market", "symbol", F.coalesce(
        F.transform("_numbers", _plain_fields), F.transform("_items", lambda e: _fields(e, is_number_type))).alias("_fields"))
    sound = F.forall("_fields", lambda f: f.isNotNull() & f["open"]["known"] & f["close"]["known"])
    exploded = fields.select("page_id", "market", "symbol", F.posexplode(F.when(sound, F.col("_fields"))).alias("pos", "f"))
    start = ms_truncated_to_second(ms_in_calendar(F.col("f.open.value")))
    end = ms_rounded_to_second(ms_in_calendar(F.col("f.close.value")))
    return exploded.where(~is_blank(F.col("symbol")) & (start <= end)).select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        "market",
        "symbol",
        (end - start).alias("interval_ms"),
        F.timestamp_millis(start).alias("start_time"),
        *[F.col(f"f.{name}").alias(name) for name in DECIMAL_POSITIONS],
        F.col("f.n.value").alias("n"),
    )


def epoch_conversions(pages: DataFrame) -> DataFrame:
    """Open and close times of every accepted element: exact, truncated and rounded to the second."""
    elements = accepted_elements(check_pages(pages))
    e = F.col("e")
    return elements.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        e["open_ms"].alias("open_ms"),
        e["close_ms"].alias("close_ms"),
        F.timestamp_millis(e["open_ms"]).alias("open_exact"),
        F.timestamp_millis(e["close_ms"]).alias("close_exact"),
        F.timestamp_millis(ms_truncated_to_second(e["open_ms"])).alias("open_sec"),
        F.timestamp_millis(ms_rounded_to_second(e["close_ms"])).alias("close_sec"),
    ).withColumn("back_ms", F.unix_millis("open_exact"))


def request_intervals(pages: DataFrame) -> DataFrame:
    """Each page's request bounds as a start time and a length, with a reason for bad bounds.

    `unset` when either bound is missing or the epoch itself (an unset time), `reversed` when
    the start is after the end; equal bounds are valid with length 0.
    """
    epoch = F.timestamp_millis(F.lit(0))
    unset = (
        F.col("from_time").isNull() | F.col("to_time").isNull()
        | (F.col("from_time") == epoch) | (F.col("to_time") == epoch)
    )
    reason = F.when(unset, F.lit("unset")).when(F.col("from_time") > F.col("to_time"), F.lit("reversed"))
    length = F.unix_millis("to_time") - F.unix_millis("from_time")
    return (
        pages.select("page_id", "from_time", "to_time").dropDuplicates(["page_id"])
        .select(
            "page_id",
            F.col("from_time").alias("start_time"),
            F.when(reason.isNull(), length).alias("interval_ms"),
            reason.alias("reason"),
        )
    )


# Reference SQL (DuckDB) of page decoding, a WITH-list defining `pages` (one row per page),
# `verdicts` (page reason and first failing element) and `elements` (candles of accepted
# pages). Unicode white space is spelled out because `\s` is ASCII-only in DuckDB.

BLANK_SQL = r"regexp_full_match({0}, '[\x{{09}}-\x{{0D}}\x{{85}}\p{{Z}}]*')"

PLAIN_DECIMAL_SQL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

_INT_ITEM = "CASE WHEN json_type({e}, '$[{k}]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({e}, '$[{k}]') AS BIGINT) END"
_NUM_ITEM = (
    "CASE WHEN json_type({e}, '$[{k}]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CASE WHEN isfinite(TRY_CAST(json_extract({e}, '$[{k}]') AS DOUBLE)) "
    "THEN TRY_CAST(json_extract({e}, '$[{k}]') AS DOUBLE) END "
    "WHEN json_type({e}, '$[{k}]') = 'VARCHAR' "
    "THEN CASE WHEN regexp_full_match(json_extract_string({e}, '$[{k}]'), '" + PLAIN_DECIMAL_SQL + "') "
    "AND isfinite(TRY_CAST(json_extract_string({e}, '$[{k}]') AS DOUBLE)) "
    "THEN TRY_CAST(json_extract_string({e}, '$[{k}]') AS DOUBLE) END END"
)

DECODED_PAGES_SQL = f"""
pages AS (SELECT DISTINCT * FROM candle_pages),
page_checks AS (
  SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch'
                 WHEN NOT json_valid(body) THEN 'json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS page_reason
  FROM pages
),
raw_elements AS (
  SELECT page_id, market, symbol, interval_label, window_idx, fetched_at, unnest(arr) AS e,
         CAST(unnest(range(len(arr))) AS INTEGER) AS pos
  FROM (SELECT *, json_extract(body, '$[*]') AS arr FROM page_checks WHERE page_reason IS NULL)
),
typed AS (
  SELECT *, {_INT_ITEM.format(e="e", k=0)} AS open_ms, {_INT_ITEM.format(e="e", k=6)} AS close_ms,
         {_NUM_ITEM.format(e="e", k=1)} AS o, {_NUM_ITEM.format(e="e", k=2)} AS h,
         {_NUM_ITEM.format(e="e", k=3)} AS l, {_NUM_ITEM.format(e="e", k=4)} AS c,
         {_NUM_ITEM.format(e="e", k=5)} AS v, {_NUM_ITEM.format(e="e", k=7)} AS bv,
         {_INT_ITEM.format(e="e", k=8)} AS n,
         json_type(e) = 'ARRAY' AND json_array_length(e) = 12 AS size_ok
  FROM raw_elements
),
checked AS (
  SELECT *, open_ms - open_ms % 1000 AS open_sec, (close_ms + 500) - (close_ms + 500) % 1000 AS close_sec,
         CASE WHEN NOT size_ok THEN 'length'
              WHEN open_ms IS NULL THEN 'open_time'
              WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL THEN 'price'
              WHEN bv IS NULL THEN 'quote_volume'
              WHEN n IS NULL THEN 'trade_count'
              WHEN close_ms IS NULL THEN 'close_time'
              WHEN symbol IS NULL OR {BLANK_SQL.format("symbol")} THEN 'symbol'
              WHEN open_ms - open_ms % 1000 > (close_ms + 500) - (close_ms + 500) % 1000 THEN 'time_order'
         END AS reason
  FROM typed
),
verdicts AS (
  SELECT p.page_id, p.request_id, p.market, p.symbol, p.interval_label, p.window_idx, p.fetched_at,
         coalesce(p.page_reason, b.reason) AS reason, CASE WHEN p.page_reason IS NULL THEN b.pos END AS bad_pos,
         CASE WHEN p.page_reason IS NULL THEN json_array_length(p.body) END AS n_elements
  FROM page_checks p
  LEFT JOIN (SELECT page_id, arg_min(reason, pos) AS reason, min(pos) AS pos
             FROM checked WHERE reason IS NOT NULL GROUP BY page_id) b USING (page_id)
),
elements AS (
  SELECT c.page_id, c.pos, c.fetched_at, c.market, c.symbol, c.interval_label, c.window_idx,
         open_ms, close_ms, close_sec - open_sec AS interval_ms,
         TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(open_sec) AS start_time,
         o, h, l, c, v, bv, n
  FROM checked c JOIN verdicts USING (page_id) WHERE verdicts.reason IS NULL
)"""
