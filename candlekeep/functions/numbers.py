"""Strict number parsing for exchange JSON.

Exchange payloads carry prices either as JSON numbers or as numeric strings. A string is
accepted only when it is a plain decimal (optional sign, digits with an optional point,
optional exponent) that gives a finite double; padding, suffixes such as `1.5d`, hex,
`NaN`, infinities and overflow such as `1e400` are refused. Spark's own cast is more
lenient (it trims, accepts suffixes and overflows to infinity), so the text is guarded by a
pattern before the cast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with optional fraction or a leading point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Variant type names of JSON integers and of all JSON numbers.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    """The double itself when finite; null for NaN and infinities."""
    return F.when(_finite(x), x)


def plain_decimal_text(s: Column) -> Column:
    """Double of a string column when it is a plain finite decimal, else null.

    The pattern excludes NaN and infinity words, so only overflow (such as `1e400`) can
    make the cast infinite.
    """
    d = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def is_number_type(t: Column) -> Column:
    """True when a variant type name is a JSON number type."""
    cond = F.lit(False)
    for p in NUMBER_PREFIXES:
        cond = cond | t.startswith(p)
    return cond


def variant_type(v: Column) -> Column:
    """The variant type name of a JSON value (`STRING`, `BIGINT`, `DECIMAL(3,1)`, `VOID`, ...)."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = variant_type(v)
    cond = F.lit(False)
    for p in NUMBER_PREFIXES:
        cond = cond | t.startswith(p)
    return F.coalesce(cond, F.lit(False))


def is_json_integer(v: Column) -> Column:
    return F.coalesce(variant_type(v).isin(INTEGER_TYPES), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def json_number_or_decimal_text(v: Column) -> Column:
    """Double of a JSON value that is a finite number or a plain-decimal string, else null."""
    num = F.try_variant_get(v, "$", "double")
    from_num = F.when(is_json_number(v) & _finite(num), num)
    from_text = F.when(is_json_string(v), plain_decimal_text(F.try_variant_get(v, "$", "string")))
    return F.coalesce(from_num, from_text)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed a single time, however often `use` mentions it.

    Inside `transform` and its like, Spark computes an expression anew at every mention.
    """
    return F.get(F.transform(F.array(value), use), 0)


def json_decimal(v: Column) -> Column:
    """As `json_number_or_decimal_text`, for use inside `transform`: the value is read once."""
    text = F.try_variant_get(v, "$", "string")
    number = computed_once(F.schema_of_variant(v), lambda t: (
        F.when(t == "STRING", computed_once(text, lambda s: F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))))
        .when(is_number_type(t), F.try_variant_get(v, "$", "double"))
    ))
    return computed_once(number, lambda d: F.when(F.abs(d) < float("inf"), d))


def json_integer(v: Column, is_kind: Callable[[Column], Column]) -> Column:
    """Whether a JSON value's type is of a kind (`known`), and if so its whole part (`value`), for use inside `transform`."""
    return computed_once(F.coalesce(is_kind(F.schema_of_variant(v)), F.lit(False)), lambda known: F.struct(
        known.alias("known"), F.when(known, F.try_variant_get(v, "$", "bigint")).alias("value")
    ))


def parse_json_text(body: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else, else null.

    Spark's parser stops after the first value, so the text is parsed as the first of two array
    items. The second is the text's own hash, which the text can't end with itself: anything
    behind the value then breaks the array or hides the hash. The filter reads the array once.
    """
    seal = F.xxhash64(body)
    both = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), seal.cast("string"), F.lit("]"))), "$", "array<variant>"
    )
    whole = F.filter(F.array(both), lambda items: (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "bigint") == seal))
    return F.get(F.get(whole, 0), 0)
