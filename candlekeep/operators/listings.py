"""Instrument listings: selection, counts, catalogue refresh, field removal and deletion.

Stored listings keep the shared base fields inline and the market's own fields in the
`data` struct; `flatten` gives each `data` field a column of its own. The natural key is
(source, symbol), compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekeep.functions.text import is_blank, strip_space
from candlekeep.operators.merge import check_keys, derived_id, upsert
from candlekeep.operators.versions import newest_by
from candlekeep.schemas import LISTING_BASE_COLUMNS

LISTING_KEY = ["source", "symbol"]
ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def flatten(listings: DataFrame) -> DataFrame:
    """Base columns followed by every field of `data` as a column of its own."""
    if "data" not in listings.columns:
        return listings
    data_fields = [f.name for f in listings.schema["data"].dataType.fields]
    return listings.select(*[c for c in listings.columns if c != "data"], *[F.col(f"data.{f}").alias(f) for f in data_fields])


def watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct watch-list symbols trimmed of white space, non-empty, of any source."""
    sym = strip_space(F.col("symbol"))
    return watchlist.select(sym.alias("symbol")).where(~is_blank(F.col("symbol"))).distinct()


def select_watched_assets(listings: DataFrame, watchlist: DataFrame, source: str) -> DataFrame:
    """Base fields of `source`'s listings whose symbol is watched, whatever their status."""
    return (
        listings.where(F.col("source") == source)
        .join(watched_symbols(watchlist), "symbol", "left_semi")
        .select(*LISTING_BASE_COLUMNS)
    )


def count_assets(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Rows and distinct symbols per (market, source)."""
    both = spot.select(F.lit("spot").alias("market"), "source", "symbol").unionByName(
        futures.select(F.lit("futures").alias("market"), "source", "symbol")
    )
    return both.groupBy("market", "source").agg(
        F.count(F.lit(1)).alias("assets"), F.countDistinct("symbol").alias("symbols")
    )


def duplicate_listing_keys(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """(source, symbol) keys stored more than once per listings table."""
    both = spot.select(F.lit("spot").alias("market"), "source", "symbol", "updated_at").unionByName(
        futures.select(F.lit("futures").alias("market"), "source", "symbol", "updated_at")
    )
    return (
        both.groupBy("market", "source", "symbol")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("updated_at").alias("latest_update"))
        .where(F.col("copies") > 1)
    )


def newest_catalogue_entries(decoded: DataFrame) -> DataFrame:
    """One decoded catalogue row per (source, symbol): latest fetch, then snapshot, then position."""
    values = [c for c in decoded.columns if c not in LISTING_KEY + ["updated_at", "snapshot_id", "pos"]]
    return newest_by(decoded, LISTING_KEY, ["updated_at", "snapshot_id", "pos"], values)


def refresh_listings(stored_flat: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert the newest decoded entry of every instrument into flattened stored listings.

    Blank sources or symbols in the batch raise before anything is written.
    """
    batch = newest_catalogue_entries(decoded)
    check_keys(batch, LISTING_KEY)
    batch = batch.withColumn("object_id", derived_id("source", "symbol", "updated_at", "snapshot_id", "pos"))
    return upsert(stored_flat, batch, LISTING_KEY)


def sources_without_listings(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Decoded rows of sources that have no stored listing at all."""
    return decoded.join(stored.select("source").distinct(), "source", "left_anti")


def bootstrap_listings(stored_flat: DataFrame, decoded: DataFrame) -> DataFrame:
    """Load catalogues only for sources with no stored row; other sources stay as they are."""
    return refresh_listings(stored_flat, sources_without_listings(decoded, stored_flat))


def drop_field(df: DataFrame, path: str) -> DataFrame:
    """Remove a top-level column or a nested struct field; an absent path is a no-op."""
    if not path or not path.strip():
        raise ValueError("field path must not be empty")
    parts = path.split(".")
    if parts[0] not in df.columns:
        return df
    if len(parts) == 1:
        return df.drop(parts[0])
    dtype = df.schema[parts[0]].dataType
    for p in parts[1:-1]:
        if not isinstance(dtype, T.StructType) or p not in dtype.fieldNames():
            return df
        dtype = dtype[p].dataType
    if not isinstance(dtype, T.StructType) or parts[-1] not in dtype.fieldNames():
        return df
    return df.withColumn(parts[0], F.col(parts[0]).dropFields(".".join(parts[1:])))


def delete_by_id(df: DataFrame, ids: DataFrame, id_col: str = "object_id") -> tuple[DataFrame, DataFrame]:
    """Delete rows whose id is one of the well-formed `ids` (24 hex digits, any case).

    Returns `(remaining, malformed)`: unknown well-formed ids delete nothing, and malformed
    ids delete nothing and are returned for reporting.
    """
    given = ids.select(F.col(id_col).alias("_id")).distinct()
    ok = given.where(F.col("_id").rlike(ID_PATTERN)).select(F.lower("_id").alias("_lid"))
    malformed = given.where(F.col("_id").isNull() | ~F.col("_id").rlike(ID_PATTERN)).select(F.col("_id").alias(id_col))
    remaining = (
        df.withColumn("_lid", F.lower(F.col(id_col)))
        .join(ok, "_lid", "left_anti")
        .drop("_lid")
    )
    return remaining, malformed
