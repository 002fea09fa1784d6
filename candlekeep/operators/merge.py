"""Keyed upserts: replace every stored row of a batch key with the batch row, insert new keys.

An upsert sets every field, so a null in the batch erases a stored value; stored rows of
other keys, duplicates included, stay exactly as they were. The batch must hold one row per
key (pick winners with `operators.versions` first) and its keys must be non-blank, which is
checked before anything is written.

The merge is a left anti join of the target against the batch keys plus a union, so both
sides shuffle on the key once (or the batch keys are broadcast when Spark measures them
small). Written rows get a deterministic id derived from their key and revision, so
applying the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekeep.functions.text import is_blank


class BlankKeyError(ValueError):
    """A batch row has a blank key field; nothing was written."""


def derived_id(*cols: str | Column) -> Column:
    """A 24-hex-digit id derived from the given columns."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.substring(F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256), 1, 24)


def check_keys(batch: DataFrame, text_keys: list[str]) -> None:
    """Raise BlankKeyError when any batch row has a null or blank text key field."""
    cond = F.lit(False)
    for k in text_keys:
        cond = cond | is_blank(F.col(k))
    bad = batch.where(cond).limit(1).count()
    if bad:
        raise BlankKeyError(f"batch has a row with a blank key field among {text_keys}")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    Columns of the result are the target's; batch columns missing from it are dropped and
    target columns missing from the batch are null in written rows.
    """
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    cols = target.columns
    written = batch.select(*[
        F.col(c) if c in batch.columns else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in cols
    ])
    return kept.unionByName(written)


def upsert_newest(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert where a batch row replaces the stored version only if its `order` is greater.

    Both sides carry the `order` columns; stored rows with a null order (never revised)
    always lose to a batch row. Used by streaming, where micro-batches may arrive out of
    fetch order, so a replayed older page never undoes a newer version.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    touched = batch.select(*keys).distinct()
    stored_touched = target.join(touched, keys, "left_semi")
    kept = target.join(touched, keys, "left_anti")
    cols = target.columns
    candidates = stored_touched.unionByName(batch.select(*cols))
    winners = (
        candidates.groupBy(*keys)
        .agg(F.max(F.struct(order_struct.alias("_o"), *[F.col(c) for c in cols if c not in keys])).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols if c not in keys])
        .select(*cols)
    )
    return kept.unionByName(winners)
