"""Jobs over instrument catalogues and stored listings.

Catalogue responses are decoded into typed rows; stored listings are refreshed by
(source, symbol) with the newest decoded entry, bootstrapped for sources that have none,
audited, counted, and edited (field removal, deletion by id). Edited tables are written to
a fresh folder and read back, never over the table being read.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.operators import audit, listings
from candlekeep.plans.common import Tables
from candlekeep.plans.settings import DEFAULT, Settings
from candlekeep.schemas import FUTURES_LISTINGS, SPOT_LISTINGS
from candlekeep.sinks.tables import UPSERT_LOG, write_parquet
from candlekeep.sources.catalogue import (
    CATALOGUE_REJECTS_SQL, FUTURES_NUMERIC_STRINGS, LISTING_PREFIX, catalogue_rejects as decode_rejects,
    catalogue_sql, decode_catalogue, futures_number_checks,
)

LISTING_SCHEMAS = {"spot": SPOT_LISTINGS, "futures": FUTURES_LISTINGS}
LISTING_TABLES = {"spot": "spot_listings", "futures": "futures_listings"}


def _flat_columns(market: str) -> list[str]:
    schema = LISTING_SCHEMAS[market]
    return [f.name for f in schema.fields if f.name != "data"] + [f.name for f in schema["data"].dataType.fields]


def _decoded(t: Tables, market: str, job: str | None = None) -> DataFrame:
    rows, rejects = decode_catalogue(t.catalogue_snapshots, market)
    if job:
        write_parquet(rejects, f"{t.run_dir(job)}/rejects")
    return rows


def decode_spot_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listed spot symbol; refused responses go to a rejects table."""
    t = Tables(spark, root)
    rows = _decoded(t, "spot", "decode_spot_catalogue")
    return rows.select(*LISTING_PREFIX, *[c for c in _flat_columns("spot") if c not in LISTING_PREFIX and c != "object_id"])


def decode_futures_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per readable futures contract; dropped contracts go to a rejects table."""
    t = Tables(spark, root)
    rows = _decoded(t, "futures", "decode_futures_catalogue")
    return rows.select(*LISTING_PREFIX, *[c for c in _flat_columns("futures") if c not in LISTING_PREFIX and c != "object_id"])


def catalogue_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Refused catalogue responses and dropped elements of both markets."""
    return decode_rejects(Tables(spark, root).catalogue_snapshots)


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """The five futures numeric strings of every readable element, coerced or rejected."""
    return futures_number_checks(Tables(spark, root).catalogue_snapshots)


def _write_listings(spark: SparkSession, run_dir: str, df: DataFrame, market: str, batch: DataFrame | None) -> DataFrame:
    started = time.time()
    path = f"{run_dir}/{LISTING_TABLES[market]}"
    write_parquet(df.select(*_flat_columns(market)), path)
    if batch is not None:
        n = batch.count()
        name = LISTING_TABLES[market]
        spark.createDataFrame(
            [(name, None, None, n, time.time() - started, f"{name}: {n} rows")], UPSERT_LOG
        ).write.mode("append").parquet(f"{run_dir}/upsert_log")
    return spark.read.parquet(path).select(*_flat_columns(market))


def refresh(spark: SparkSession, t: Tables, market: str, job: str) -> DataFrame:
    """Upsert the newest decoded catalogue entry of every instrument into the stored listings."""
    stored = listings.flatten(getattr(t, LISTING_TABLES[market]))
    decoded = _decoded(t, market)
    merged = listings.refresh_listings(stored, decoded)
    return _write_listings(spark, t.run_dir(job), merged, market, listings.newest_catalogue_entries(decoded))


def refresh_listings(spark: SparkSession, root: str) -> DataFrame:
    """Spot listings after upserting the newest decoded spot catalogue entries."""
    return refresh(spark, Tables(spark, root), "spot", "refresh_listings")


def refresh_futures_listings(spark: SparkSession, root: str) -> DataFrame:
    """Futures listings after upserting the newest decoded futures catalogue entries."""
    return refresh(spark, Tables(spark, root), "futures", "refresh_futures_listings")


def bootstrap(spark: SparkSession, t: Tables, run_dir: str) -> DataFrame:
    """Spot listings with catalogues loaded for sources that had no stored row; written under `run_dir`.

    When every source has listings, nothing is decoded or written.
    """
    stored = listings.flatten(t.spot_listings)
    if listings.sources_without_listings(t.catalogue_snapshots.where(F.col("market") == "spot"), stored).isEmpty():
        return stored.select(*_flat_columns("spot"))
    decoded = _decoded(t, "spot")
    merged = listings.bootstrap_listings(stored, decoded)
    return _write_listings(spark, run_dir, merged, "spot", None)


def bootstrap_listings(spark: SparkSession, root: str) -> DataFrame:
    """Load a source's spot catalogue only when no listing of that source is stored."""
    t = Tables(spark, root)
    return bootstrap(spark, t, t.run_dir("bootstrap_listings"))


def load_catalogues(t: Tables, stored: dict[str, DataFrame], sources: DataFrame,
                    fetch: Callable[[str, str], DataFrame]) -> dict[str, DataFrame]:
    """Fill the listings of every source that has none, and return the listings of both markets.

    `stored` holds the spot and futures listings, as stored or as returned by an earlier load, and
    `sources` the (market, source) pairs to serve.
    `fetch(market, source)` returns the exchange's responses as rows like those of
    `catalogue_snapshots`. It is called only for pairs without stored rows, and what it raises stops
    the load before anything of that market is written. A table without new rows isn't written. Each
    catalogue loaded is logged with its number of instruments.
    """
    run_dir, out = t.run_dir("load_catalogues"), {}
    for market, listed in stored.items():
        started = time.time()
        flat = (listings.flatten(listed) if "data" in listed.columns else listed).select(*_flat_columns(market))
        pairs = sources.where(F.col("market") == market).select("source").distinct()
        missing = [r.source for r in listings.sources_without_listings(pairs, flat).sort("source").collect()]  # a few exchanges
        out[market] = flat
        if not missing:
            continue
        responses = reduce(DataFrame.unionByName, [fetch(market, source) for source in missing])
        write_parquet(responses, f"{run_dir}/responses/{market}")
        rows, _ = decode_catalogue(t.spark.read.schema(responses.schema).parquet(f"{run_dir}/responses/{market}"), market)
        write_parquet(listings.refresh_listings(flat.limit(0), rows), f"{run_dir}/loaded/{market}")
        loaded = t.spark.read.schema(flat.schema).parquet(f"{run_dir}/loaded/{market}")
        counts = {r.source: r["count"] for r in loaded.groupBy("source").count().collect()}
        name, elapsed = LISTING_TABLES[market], time.time() - started
        log = [(name, None, None, counts.get(x, 0), elapsed, f"{name}: {counts.get(x, 0)} rows of {x}") for x in missing]
        t.spark.createDataFrame(log, UPSERT_LOG).write.mode("append").parquet(f"{run_dir}/upsert_log")
        if counts:
            write_parquet(flat.unionByName(loaded), f"{run_dir}/{name}")
            out[market] = t.spark.read.schema(flat.schema).parquet(f"{run_dir}/{name}")
    return out


def select_watched_assets(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Base fields of the source's stored spot instruments that are on the watch list."""
    t = Tables(spark, root)
    return listings.select_watched_assets(t.spot_listings, t.watchlist, settings.source)


def count_assets(spark: SparkSession, root: str) -> DataFrame:
    """Stored instruments and distinct symbols per market and source."""
    t = Tables(spark, root)
    return listings.count_assets(t.spot_listings, t.futures_listings)


def drop_listing_field(spark: SparkSession, root: str, path: str = "data.oto_allowed") -> DataFrame:
    """Spot listings rewritten without one field; an absent field leaves them unchanged."""
    t = Tables(spark, root)
    out = listings.drop_field(t.spot_listings, path)
    target = f"{t.run_dir('drop_field')}/spot_listings"
    write_parquet(out, target)
    return listings.flatten(spark.read.parquet(target))


def delete_listings(spark: SparkSession, root: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spot listings rewritten without the rows of the given well-formed ids, and the malformed ids.

    The malformed ids are written next to the table as an error report.
    """
    t = Tables(spark, root)
    run_dir = t.run_dir("delete_by_id")
    remaining, malformed = listings.delete_by_id(t.spot_listings, ids)
    write_parquet(remaining, f"{run_dir}/spot_listings")
    write_parquet(malformed.withColumn("error", F.lit("malformed id")), f"{run_dir}/errors")
    return (
        listings.flatten(spark.read.schema(SPOT_LISTINGS).parquet(f"{run_dir}/spot_listings")),
        spark.read.parquet(f"{run_dir}/errors"),
    )


def _both_listings(t: Tables) -> tuple[DataFrame, DataFrame]:
    return t.spot_listings.withColumn("market", F.lit("spot")), t.futures_listings.withColumn("market", F.lit("futures"))


def audit_blank_fields(spark: SparkSession, root: str) -> DataFrame:
    """The first blank text field, depth-first, of every stored listing that has one."""
    t = Tables(spark, root)
    spot, futures = _both_listings(t)
    return audit.audit_blank_fields(spot.drop("market"), ["object_id"]).select(
        F.lit("spot").alias("market"), "object_id", "blank_field"
    ).unionByName(
        audit.audit_blank_fields(futures.drop("market"), ["object_id"]).select(
            F.lit("futures").alias("market"), "object_id", "blank_field"
        )
    )


def audit_symbol_parts(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose symbol does not contain their base and quote asset codes."""
    t = Tables(spark, root)
    spot, futures = _both_listings(t)
    both = spot.select("market", "object_id", "symbol", "base_asset", "quote_asset").unionByName(
        futures.select("market", "object_id", "symbol", "base_asset", "quote_asset")
    )
    return audit.audit_substrings(both, ["market", "object_id"], "symbol", ["base_asset", "quote_asset"])


def duplicate_listing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Instrument keys stored more than once in either listings table."""
    t = Tables(spark, root)
    return listings.duplicate_listing_keys(t.spot_listings, t.futures_listings)


# Reference SQL (DuckDB, over views named after the tables) stating what each job returns.

_SPOT_COLUMNS = ", ".join(c for c in _flat_columns("spot") if c not in ("object_id", "updated_at", "source", "symbol", "status", "base_asset", "quote_asset", "order_types"))
_FUTURES_COLUMNS = ", ".join(c for c in _flat_columns("futures") if c not in ("object_id", "updated_at", "source", "symbol", "status", "base_asset", "quote_asset", "order_types"))

DECODE_SPOT_CATALOGUE_SQL = "WITH" + catalogue_sql("spot") + f"""
SELECT snapshot_id, pos, updated_at, source, symbol, status, base_asset, quote_asset, order_types, {_SPOT_COLUMNS}
FROM spot_elements WHERE drop_reason IS NULL
"""

DECODE_FUTURES_CATALOGUE_SQL = "WITH" + catalogue_sql("futures") + f"""
SELECT snapshot_id, pos, updated_at, source, symbol, status, base_asset, quote_asset, order_types, {_FUTURES_COLUMNS}
FROM futures_elements WHERE drop_reason IS NULL
"""

COERCE_NUMBERS_SQL = "WITH" + catalogue_sql("futures") + ",\nfields AS (SELECT unnest(['" + "', '".join(
    name for name, _ in FUTURES_NUMERIC_STRINGS) + """']) AS field)
SELECT snapshot_id, pos, field, raw, value, value IS NOT NULL AS ok FROM (
  SELECT c.snapshot_id, c.pos, f.field, json_extract_string(c.e, '$.' || f.field) AS raw,
         CASE WHEN json_type(c.e, '$.' || f.field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CASE WHEN isfinite(TRY_CAST(json_extract(c.e, '$.' || f.field) AS DOUBLE))
                        THEN TRY_CAST(json_extract(c.e, '$.' || f.field) AS DOUBLE) END
              WHEN json_type(c.e, '$.' || f.field) = 'VARCHAR'
              THEN CASE WHEN regexp_full_match(json_extract_string(c.e, '$.' || f.field),
                                               '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(json_extract_string(c.e, '$.' || f.field) AS DOUBLE))
                        THEN TRY_CAST(json_extract_string(c.e, '$.' || f.field) AS DOUBLE) END END AS value
  FROM futures_checked c JOIN futures_snaps s USING (snapshot_id), fields f
  WHERE s.reason IS NULL
)
"""

COUNT_ASSETS_SQL = """
SELECT market, source, count(*) AS assets, count(DISTINCT symbol) AS symbols FROM (
  SELECT 'spot' AS market, source, symbol FROM spot_listings
  UNION ALL SELECT 'futures', source, symbol FROM futures_listings
) GROUP BY market, source
"""

DUPLICATE_LISTING_KEYS_SQL = """
SELECT market, source, symbol, count(*) AS copies, max(updated_at) AS latest_update FROM (
  SELECT 'spot' AS market, source, symbol, updated_at FROM spot_listings
  UNION ALL SELECT 'futures', source, symbol, updated_at FROM futures_listings
) GROUP BY market, source, symbol HAVING count(*) > 1
"""

SELECT_WATCHED_ASSETS_SQL = r"""
SELECT object_id, updated_at, source, symbol, status, base_asset, quote_asset, order_types
FROM spot_listings
WHERE source = 'vexa' AND symbol IN (
  SELECT regexp_replace(symbol, '^[\x{09}-\x{0D}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{85}\p{Z}]+$', '', 'g') AS s
  FROM watchlist WHERE NOT regexp_full_match(symbol, '[\x{09}-\x{0D}\x{85}\p{Z}]*')
)
"""

AUDIT_SYMBOL_PARTS_SQL = """
SELECT market, object_id, symbol, missing FROM (
  SELECT market, object_id, symbol,
         CASE WHEN base_asset <> '' AND NOT contains(symbol, base_asset) THEN base_asset
              WHEN quote_asset <> '' AND NOT contains(symbol, quote_asset) THEN quote_asset END AS missing
  FROM (SELECT 'spot' AS market, object_id, symbol, base_asset, quote_asset FROM spot_listings
        UNION ALL SELECT 'futures', object_id, symbol, base_asset, quote_asset FROM futures_listings)
) WHERE missing IS NOT NULL
"""

_BLANK = r"({0} IS NULL OR regexp_full_match({0}, '[\x{{09}}-\x{{0D}}\x{{85}}\p{{Z}}]*'))"


def _first_blank_sql(paths: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN {_BLANK.format(p)} THEN '{p}'" for p in paths) + " END"


AUDIT_BLANK_FIELDS_SQL = f"""
SELECT market, object_id, blank_field FROM (
  SELECT 'spot' AS market, object_id,
         {_first_blank_sql(audit.string_paths(SPOT_LISTINGS))} AS blank_field FROM spot_listings
  UNION ALL
  SELECT 'futures' AS market, object_id,
         {_first_blank_sql(audit.string_paths(FUTURES_LISTINGS))} AS blank_field FROM futures_listings
) WHERE blank_field IS NOT NULL
"""

SPOT_FLAT_COLUMNS_SQL = ", ".join(c if c in [f.name for f in SPOT_LISTINGS.fields] else f"data.{c} AS {c}"
                       for c in _flat_columns("spot"))

DROP_FIELD_SQL = "SELECT " + ", ".join(
    c if c in [f.name for f in SPOT_LISTINGS.fields] else f"data.{c} AS {c}"
    for c in _flat_columns("spot") if c != "oto_allowed"
) + " FROM spot_listings"


def _refresh_sql(market: str, only_new_sources: bool) -> str:
    """Stored listings after upserting the newest decoded entry per (source, symbol); object_id open."""
    table = LISTING_TABLES[market]
    schema = LISTING_SCHEMAS[market]
    top = [f.name for f in schema.fields]
    flat = ", ".join(c if c in top else f"data.{c} AS {c}" for c in _flat_columns(market))
    values = ", ".join(c for c in _flat_columns(market) if c != "object_id")
    new_only = f"AND source NOT IN (SELECT source FROM {table})" if only_new_sources else ""
    return "WITH" + catalogue_sql(market) + f""",
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, symbol
                                              ORDER BY updated_at DESC, snapshot_id DESC, pos DESC) AS rk
                 FROM {market}_elements WHERE drop_reason IS NULL {new_only})
  WHERE rk = 1
)
SELECT {flat} FROM {table} s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.source = s.source AND b.symbol = s.symbol)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS object_id, {values} FROM batch
"""


REFRESH_LISTINGS_SQL = _refresh_sql("spot", only_new_sources=False)
REFRESH_FUTURES_LISTINGS_SQL = _refresh_sql("futures", only_new_sources=False)
BOOTSTRAP_LISTINGS_SQL = _refresh_sql("spot", only_new_sources=True)


_CHANGE_KEYS = ("snapshot_id", "pos", "updated_at", "source", "symbol")


def _compared_fields(market: str) -> list[str]:
    return [c for c in LISTING_PREFIX + [c for c in _flat_columns(market) if c not in LISTING_PREFIX]
            if c not in _CHANGE_KEYS and c != "object_id"]


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue fields that changed between consecutive decoded entries of an instrument.

    Entries of one (market, source, symbol) are ordered by fetch time, then snapshot and
    position; each entry after the first gives one row per field whose value differs from
    the entry before it, such as a status change or a new margin requirement.
    """
    t = Tables(spark, root)
    out = None
    for market in ("spot", "futures"):
        rows, _ = decode_catalogue(t.catalogue_snapshots, market)
        fields = _compared_fields(market)
        order = Window.partitionBy("source", "symbol").orderBy("updated_at", "snapshot_id", "pos")
        staged = rows.select(
            "snapshot_id", "pos", "updated_at", "source", "symbol",
            F.lag("snapshot_id").over(order).alias("prev_snapshot_id"),
            F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in fields]).alias("_changed"),
        )
        changes = staged.where(F.col("prev_snapshot_id").isNotNull()).select(
            F.lit(market).alias("market"), "source", "symbol", "snapshot_id", "pos", "updated_at", "prev_snapshot_id",
            F.explode(F.filter("_changed", lambda x: x.isNotNull())).alias("field"),
        )
        out = changes if out is None else out.unionByName(changes)
    return out


def _listing_changes_sql(market: str) -> str:
    fields = _compared_fields(market)
    lagged = ", ".join(
        f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in fields)
    return f"""
SELECT '{market}' AS market, source, symbol, snapshot_id, pos, updated_at, prev_snapshot_id, field FROM (
  SELECT source, symbol, snapshot_id, pos, updated_at, lag(snapshot_id) OVER w AS prev_snapshot_id,
         unnest(list_filter([{lagged}], lambda x: x IS NOT NULL)) AS field
  FROM {market}_elements WHERE drop_reason IS NULL
  WINDOW w AS (PARTITION BY source, symbol ORDER BY updated_at, snapshot_id, pos)
) WHERE prev_snapshot_id IS NOT NULL"""


LISTING_CHANGES_SQL = ("WITH" + catalogue_sql("spot") + "," + catalogue_sql("futures")
                       + _listing_changes_sql("spot") + "\nUNION ALL" + _listing_changes_sql("futures") + "\n")
