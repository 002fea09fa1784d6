"""Pick the newest revision of every candle key.

A candle can arrive many times: requests overlap by twenty intervals, the last candle of a
page is often still open and later arrives revised, and pages are re-delivered or land late.
The winner of a key is the version from the most recently fetched page, ties going to the
larger page id and then the larger position, so the result does not depend on landing
order and re-delivered pages change nothing.

This is a `max` over a struct that starts with the revision order, which Spark aggregates
partially on the map side; a hot key costs one row per map task, never a sort of its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekeep.schemas import CANDLE_KEY, CANDLE_VALUES, REVISION


def newest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the `values` of the row with the greatest `order` tuple."""
    win = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values])


def latest_candle_versions(candle_rows: DataFrame) -> DataFrame:
    """One row per candle key with the winning version's values and its revision order."""
    return newest_by(candle_rows, CANDLE_KEY, REVISION, CANDLE_VALUES)
