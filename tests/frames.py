"""Order-insensitive comparison of Spark results with pandas frames from reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from candlekeep.schemas import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder, in a UTC session."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ("ts", int(ts.value // 1000))
    if isinstance(v, dt.datetime):
        ts = v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo is not None else v
        return ("ts", int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(x) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    recs = [tuple(_cell(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(recs, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = ()) -> None:
    """The Spark result has the expected columns, in order, and the same multiset of rows."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    cols = [c for c in expected.columns if c not in ignore]
    got, want = spark_rows(spark_df, cols), rows_of(expected, cols)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows against {len(want)} expected; unexpected {extra}; missing {missing}"
        )
