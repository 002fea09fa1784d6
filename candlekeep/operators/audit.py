"""Data-quality audits: blank text fields and required substrings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlekeep.functions.text import is_blank


def string_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of string fields, depth-first through structs in field order; arrays are not entered."""
    out: list[str] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StringType):
            out.append(path)
        elif isinstance(f.dataType, T.StructType):
            out.extend(string_paths(f.dataType, path + "."))
    return out


def first_blank_field(df: DataFrame) -> Column:
    """Dotted path of the first null or white-space-only string field of a row, else null."""
    paths = string_paths(df.schema)
    if not paths:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(is_blank(F.col(p)), F.lit(p)) for p in paths])


def audit_blank_fields(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Rows that have a blank string field, with the dotted path of the first one."""
    return df.select(*id_cols, first_blank_field(df).alias("blank_field")).where(F.col("blank_field").isNotNull())


def first_missing_substring(text: Column, required: list[Column]) -> Column:
    """First required value that `text` does not contain (case-sensitive); empty values pass."""
    checks = [F.when((r != F.lit("")) & ~text.contains(r), r) for r in required]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def audit_substrings(df: DataFrame, id_cols: list[str], text: str, required: list[str]) -> DataFrame:
    """Rows whose `text` column lacks one of the `required` columns' values, with the first one."""
    missing = first_missing_substring(F.col(text), [F.col(r) for r in required])
    return df.select(*id_cols, text, missing.alias("missing")).where(F.col("missing").isNotNull())
