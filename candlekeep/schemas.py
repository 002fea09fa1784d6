"""Declared schemas of every table the library reads or writes.

Reading with a declared schema keeps column types stable whatever the files say and lets
Parquet prune columns; nothing is inferred.
"""

from pyspark.sql import types as T

TIMEFRAMES = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("interval_ms", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CATALOGUE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SPOT_DATA = T.StructType([
    T.StructField("base_asset_precision", T.DoubleType()),
    T.StructField("quote_precision", T.DoubleType()),
    T.StructField("quote_asset_precision", T.DoubleType()),
    T.StructField("base_commission_precision", T.DoubleType()),
    T.StructField("quote_commission_precision", T.DoubleType()),
    T.StructField("iceberg_allowed", T.BooleanType()),
    T.StructField("oco_allowed", T.BooleanType()),
    T.StructField("oto_allowed", T.BooleanType()),
    T.StructField("quote_order_qty_market_allowed", T.BooleanType()),
    T.StructField("allow_trailing_stop", T.BooleanType()),
    T.StructField("cancel_replace_allowed", T.BooleanType()),
    T.StructField("is_spot_trading_allowed", T.BooleanType()),
    T.StructField("is_margin_trading_allowed", T.BooleanType()),
])

FUTURES_DATA = T.StructType([
    T.StructField("contract_type", T.StringType()),
    T.StructField("delivery_date", T.TimestampType()),
    T.StructField("onboard_date", T.TimestampType()),
    T.StructField("maint_margin_percent", T.DoubleType()),
    T.StructField("required_margin_percent", T.DoubleType()),
    T.StructField("margin_asset", T.StringType()),
    T.StructField("underlying_type", T.StringType()),
    T.StructField("trigger_protect", T.DoubleType()),
    T.StructField("liquidation_fee", T.DoubleType()),
    T.StructField("market_take_bound", T.DoubleType()),
    T.StructField("max_move_order_limit", T.DoubleType()),
])

_LISTING_BASE = [
    T.StructField("object_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("order_types", T.ArrayType(T.StringType())),
]

LISTING_BASE_COLUMNS = [f.name for f in _LISTING_BASE]

SPOT_LISTINGS = T.StructType(_LISTING_BASE + [T.StructField("data", SPOT_DATA)])
FUTURES_LISTINGS = T.StructType(_LISTING_BASE + [T.StructField("data", FUTURES_DATA)])

CANDLE_KEY = ["market", "symbol", "interval_ms", "start_time"]
SERIES_KEY = ["market", "symbol", "interval_ms"]
CANDLE_VALUES = ["o", "h", "l", "c", "v", "bv", "n"]
REVISION = ["fetched_at", "page_id", "pos"]

BARS = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval_ms", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("bv", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

BARS_COLUMNS = [f.name for f in BARS]

CANDLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval_label", T.StringType()),
    T.StructField("window_idx", T.IntegerType()),
    T.StructField("from_time", T.TimestampType()),
    T.StructField("to_time", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "timeframes": TIMEFRAMES,
    "watchlist": WATCHLIST,
    "catalogue_snapshots": CATALOGUE_SNAPSHOTS,
    "spot_listings": SPOT_LISTINGS,
    "futures_listings": FUTURES_LISTINGS,
    "bars": BARS,
    "candle_pages": CANDLE_PAGES,
}
