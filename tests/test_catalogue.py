"""Catalogue decoding on made-up responses, against the reference SQL and literal values."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest

from candlekeep.plans import catalogue
from candlekeep.schemas import CATALOGUE_SNAPSHOTS
from tests.frames import assert_same_rows

UTC = timezone.utc
FETCHED = datetime(2026, 1, 6, tzinfo=UTC)


def spot(symbol, **extra):
    e = {"symbol": symbol, "status": "TRADING", "baseAsset": "ABC", "quoteAsset": "USDZ",
         "baseAssetPrecision": 8, "orderTypes": ["LIMIT", "MARKET"], "icebergAllowed": True,
         "cancelReplaceAllowed": True, "somethingElse": {"x": 1}}
    e.update(extra)
    return e


def futures(symbol, **extra):
    e = {"symbol": symbol, "status": "TRADING", "baseAsset": "ABC", "quoteAsset": "USDZ",
         "contractType": "PERPETUAL", "deliveryDate": 4133404800000, "onboardDate": 1569398400000,
         "maintMarginPercent": "2.5000", "requiredMarginPercent": "5.0000", "triggerProtect": "0.0500",
         "liquidationFee": "0.012500", "marketTakeBound": "0.05", "maxMoveOrderLimit": 10000,
         "marginAsset": "USDZ", "underlyingType": "COIN"}
    e.update(extra)
    return e


def snap(sid, market, body, status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    return (sid, "vexa", market, FETCHED, 0, status, text)


SNAPSHOTS = [
    snap(1, "spot", {"symbols": [spot("ABCUSDZ"), spot(" "), spot(12345), spot("DEFUSDZ", status="trading ")]}),
    snap(1, "spot", {"symbols": [spot("ABCUSDZ"), spot(" "), spot(12345), spot("DEFUSDZ", status="trading ")]}),
    snap(2, "spot", {"symbols": [{"symbol": "GHIUSDZ"}]}),
    snap(3, "spot", {"symbols": [spot("JKLUSDZ", icebergAllowed="yes")]}),
    snap(4, "spot", '{"symbols": [{"symbol": "MNO', status=200),
    snap(5, "spot", '{"code": -1003, "msg": "Too many requests"}', status=429),
    snap(6, "spot", {"timezone": "UTC"}),
    snap(7, "futures", {"symbols": [
        futures("ABCUSDZ"), futures("DEFUSDZ", maintMarginPercent="n/a"), futures("GHIUSDZ", liquidationFee=None),
        futures("JKLUSDZ", deliveryDate=None, triggerProtect=0.05), futures("MNOUSDZ", marketTakeBound="1e400"),
        futures("PQRUSDZ", requiredMarginPercent=" 5"), futures("", maintMarginPercent="x"),
    ]}),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="candlekeep-catalogue-")
    spark.createDataFrame(SNAPSHOTS, CATALOGUE_SNAPSHOTS).coalesce(1).write.parquet(f"{root}/catalogue_snapshots.parquet")
    return root


def expected(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW catalogue_snapshots AS SELECT * FROM read_parquet('{root}/catalogue_snapshots.parquet')")
    return con.sql(sql).df()


@pytest.mark.parametrize("job,sql", [
    (catalogue.decode_spot_catalogue, catalogue.DECODE_SPOT_CATALOGUE_SQL),
    (catalogue.decode_futures_catalogue, catalogue.DECODE_FUTURES_CATALOGUE_SQL),
    (catalogue.catalogue_rejects, catalogue.CATALOGUE_REJECTS_SQL),
    (catalogue.coerce_numbers, catalogue.COERCE_NUMBERS_SQL),
])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), expected(folder, sql))


def test_rejects(spark, folder):
    got = sorted((r.snapshot_id, r.pos, r.reason) for r in catalogue.catalogue_rejects(spark, folder).collect())
    assert got == [
        (1, 1, "blank_symbol"), (3, None, "schema"), (4, None, "json"), (5, None, "fetch"), (6, None, "schema"),
        (7, 1, "number:maintMarginPercent"), (7, 2, "number:liquidationFee"), (7, 4, "number:marketTakeBound"),
        (7, 5, "number:requiredMarginPercent"), (7, 6, "blank_symbol"),
    ]


def test_values_and_defaults(spark, folder):
    rows = {(r.snapshot_id, r.pos): r for r in catalogue.decode_spot_catalogue(spark, folder).collect()}
    assert sorted(rows) == [(1, 0), (1, 2), (1, 3), (2, 0)]
    assert rows[(1, 2)].symbol == "12345"
    assert rows[(1, 3)].status == "trading "
    bare = rows[(2, 0)]
    assert (bare.status, bare.base_asset, bare.order_types, bare.base_asset_precision, bare.iceberg_allowed) == \
        ("", "", [], 0.0, False)
    assert rows[(1, 0)].cancel_replace_allowed is True
    fut = {r.symbol: r for r in catalogue.decode_futures_catalogue(spark, folder).collect()}
    assert sorted(fut) == ["ABCUSDZ", "JKLUSDZ"]
    assert fut["JKLUSDZ"].delivery_date.astimezone(UTC) == datetime(1970, 1, 1, tzinfo=UTC)
    assert fut["JKLUSDZ"].trigger_protect == 0.05


def test_bootstrap_loads_only_sources_without_listings(spark, folder):
    from candlekeep.schemas import SPOT_LISTINGS

    data = (8.0, 8.0, 8.0, 8.0, 8.0, True, True, True, True, True, True, True, False)
    stored = [("0123456789abcdef01234567", FETCHED, "orbix", "XYZUSDZ", "TRADING", "XYZ", "USDZ", ["LIMIT"], data)]
    spark.createDataFrame(stored, SPOT_LISTINGS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/spot_listings.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("catalogue_snapshots", "spot_listings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = catalogue.bootstrap_listings(spark, folder)
    assert_same_rows(got, con.sql(catalogue.BOOTSTRAP_LISTINGS_SQL).df(), ignore=("object_id",))
    assert sorted((r.source, r.symbol) for r in got.collect()) == [
        ("orbix", "XYZUSDZ"), ("vexa", "12345"), ("vexa", "ABCUSDZ"), ("vexa", "DEFUSDZ"), ("vexa", "GHIUSDZ")]
    again = catalogue.refresh_listings(spark, folder)
    assert_same_rows(again, con.sql(catalogue.REFRESH_LISTINGS_SQL).df(), ignore=("object_id",))
