"""Write tokenised texts in a shuffled training order, as binary shards that are read in sequence.

Texts are joined, each closed by an end token, and cut into sequences of equal length. A keyed
Feistel permutation gives every sequence its slot in the training order; results outside
the number of sequences are permuted again until they fall inside (cycle walking). So the
order needs no sort of random numbers, and any slot can be computed again from the key.

Slot s lies in shard s // SHARD_SEQUENCES at byte (s % SHARD_SEQUENCES) * stride. A reader
that stopped goes on from there.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, sliced, table
from candlekeep.llm.tokens import tokenizer_file, word_encoder
from candlekeep.llm.warc import open_folder
from candlekeep.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 49407
SEQUENCE = 1024
SHARD_SEQUENCES = 8192
ROUNDS = 4
ORDER_KEY = 20260101
SEQUENCES = "part int, nth long, doc_ids array<long>, ids binary"
INDEX = "slot long, shard long, byte_offset long, doc_ids array<long>, ids_crc32 long"


def permuted(index: np.ndarray, n: int, key: int = ORDER_KEY) -> np.ndarray:
    """The slot of each index below n: a permutation of 0 .. n - 1 chosen by `key`."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    secrets = [np.uint64(xxhash.xxh64_intdigest(f"{key}:{r}".encode()) | 1) for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for secret in secrets:
            mixed = (right + secret) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(31)) * secret
            left, right = right, left ^ (mixed >> np.uint64(33)) & mask
        return left << half | right

    slot = once(index.astype(np.uint64))
    while (outside := slot >= n).any():
        slot[outside] = once(slot[outside])
    return slot.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Sequences of exactly `length` ids, compressed, numbered within each task; the last one is filled up with END_ID.

    A null or empty text gives its end token. Ids take two bytes, so larger vocabularies are refused.
    """
    if (size := word_encoder(tokenizer).tokenizer.get_vocab_size()) > 1 << 16:
        raise ValueError(f"ids of a vocabulary of {size} don't fit two bytes")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        pack = zstandard.ZstdCompressor().compress
        coder = word_encoder(tokenizer)
        rest, rest_ids, rest_sizes = np.zeros(0, "<u2"), [], np.zeros(0, np.int64)

        def cut(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> pa.RecordBatch:
            """Sequences of `ids`, in which the text of each document ends at one of `ends`."""
            nonlocal nth
            starts = np.arange(0, len(ids), length)
            first = np.searchsorted(ends, starts, side="right").tolist()
            last = np.searchsorted(ends, starts + length - 1, side="right").tolist()
            columns = [
                pa.array([part] * len(starts), pa.int32()), pa.array(range(nth, nth + len(starts)), pa.int64()),
                pa.array([sorted(set(doc_ids[a : b + 1]) - {None}) for a, b in zip(first, last)], pa.list_(pa.int64())),
                pa.array([pack(ids[i : i + length].tobytes()) for i in starts.tolist()], pa.binary()),
            ]
            nth += len(starts)
            return pa.RecordBatch.from_arrays(columns, names=["part", "nth", "doc_ids", "ids"])

        for batch in sliced(batches, "text"):
            coded = [np.append(x, END_ID).astype("<u2") for x in coder.encode(batch.column("text").to_pylist())]
            ids = np.concatenate([rest, *coded])
            doc_ids = rest_ids + batch.column("doc_id").to_pylist()
            ends = np.cumsum(np.concatenate([rest_sizes, [len(x) for x in coded]]).astype(np.int64))
            full = len(ids) // length * length
            yield cut(ids[:full], doc_ids, ends)
            open_from = int(np.searchsorted(ends, full, side="right"))  # the first document that goes on after the cut
            rest, rest_ids, rest_sizes = ids[full:], doc_ids[open_from:], np.diff(ends[open_from:], prepend=full)
        if len(rest):
            yield cut(np.pad(rest, (0, length - len(rest)), constant_values=END_ID), rest_ids, np.cumsum(rest_sizes))

    return docs.select("doc_id", "text").mapInArrow(rows, SEQUENCES)


def with_slots(sequences: DataFrame, key: int = ORDER_KEY) -> DataFrame:
    """Number all sequences without a gap and add their `slot`. `sequences` must be written already."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sequences.groupBy("part").count()  # a row for each task that made sequences
    first = {r.part: r.first for r in sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")).collect()}
    total = sequences.count()
    parts = np.array(sorted(first), np.int64)
    starts = np.array([first[p] for p in parts.tolist()], np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = starts[np.searchsorted(parts, batch.column("part").to_numpy())] + batch.column("nth").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(permuted(index, total, key)), batch.column("doc_ids"), batch.column("ids")], names=["slot", "doc_ids", "ids"]
            )

    return sequences.mapInArrow(rows, "slot long, doc_ids array<long>, ids binary")


def write_shards(slotted: DataFrame, folder: str, shards: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write each range of `per_shard` slots as one file of fixed stride; returns where every sequence is.

    A task writes under a name of its own and moves the finished file into place, so an attempt
    that is repeated puts the same bytes there again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        unpack = zstandard.ZstdDecompressor().decompress
        out, shard, draft = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(draft, f"{root}/shard-{shard:08d}.bin")

        for batch in batches:
            slots, crc, offsets = batch.column("slot").to_numpy(), [], []
            for slot, packed in zip(slots.tolist(), batch.column("ids").to_pylist()):
                if slot // per_shard != shard:
                    finish()
                    shard, draft = slot // per_shard, f"{root}/{uuid.uuid4().hex}.part"
                    out = store.open_output_stream(draft)
                ids = unpack(packed)
                out.write(ids)
                crc.append(zlib.crc32(ids))
                offsets.append(slot % per_shard * len(ids))
            columns = [batch.column("slot"), pa.array(slots // per_shard), pa.array(offsets, pa.int64()), batch.column("doc_ids"), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in INDEX.split(", ")])
        finish()

    ranges = slotted.withColumn("shard", F.floor(F.col("slot") / per_shard)).repartitionByRange(shards, "shard")
    return ranges.sortWithinPartitions("slot").drop("shard").mapInArrow(write, INDEX)


def materialise(docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES,
                key: int = ORDER_KEY) -> DataFrame:
    """Write `docs` (doc_id, text) to `folder` in the training order of `key`; returns the index of all sequences.

    No rows make no shards. Repeated rows are written as often as they come.
    """
    sequences = landed(token_sequences(docs, tokenizer, length), "sequences")
    shards = max(1, -(-sequences.count() // per_shard))
    return landed(write_shards(with_slots(sequences, key), folder, shards, per_shard), "training_index")


def training_order(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Materialise every document of the folder under a new folder of the shared checkpoint folder."""
    tokenizer = tokenizer_file(TOKENIZER, tokenizer_folder)
    return materialise(table(spark, folder, "documents"), tokenizer, new_run_dir(spark, "training_order"))
