"""Helpers that the text operators share: reading tables, words, Arrow batches and landed results.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Those are exactly the characters `bytes.split()` splits at, and
`bytes.lower()` lowers exactly A-Z, so UTF-8 bytes give both rules at C speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.session import new_run_dir
from candlekeep.sources.tables import table_path

# Texts handled at once inside a task, so that a batch of long texts stays small in memory.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def landed(df: DataFrame, job: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only its own tasks, and a result that is used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for null."""
    return text.encode().split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that one holds about SLICE_BYTES of `column`, or a single longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_texts(df: DataFrame, column: str, schema: str, rows: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Apply `rows` (a batch to named columns) to `df` in Arrow batches of bounded text size."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            made = rows(batch)
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def crc_remainder(column: str, modulus: int):
    """crc32 of an id written as text, modulo `modulus`: a fold that any engine can recompute."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def keep_rows(df: DataFrame, column: str, good: Callable[[str | None], bool]) -> DataFrame:
    """The rows of `df` whose text in `column` is `good`, with every column as it was."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            yield batch.filter(pa.array(map(good, batch.column(column).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
