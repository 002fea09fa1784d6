"""Score texts with a smoothed n-gram model held as a weighted backoff automaton.

Every context of up to ORDER - 1 words that comes at least twice in the training texts is a
state, and so is the empty one, the root. An arc from a state reads the next word. When a state
has no arc for it, its failure arc leads to the context without its first word, at the price of
the share that the state sets aside for such words. Each text is walked once from left to right:
the walk carries its state and adds up the log-probabilities of the arcs that it takes.

States and arcs grow with the corpus, so no task holds them all. Texts are read in blocks of about
BLOCK_BYTES. Each block counts its own runs of up to ORDER words, the counts are added up over all
blocks by the hash of the run, and every block is told the sums of its own runs. These are all the
states and arcs that its texts can reach. A run comes at most once from each block and hashes
spread runs evenly, so frequent words make no task larger than the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.common import crc_remainder, landed, sliced, table, word_hashes

FOLDS = 10
ORDER = 3
BLOCK_BYTES = 5 << 20
SPARED_BITS = 8  # of a run's hash: 56 bits tell apart the runs of any corpus, but for one in thousands of the largest
ADDED = 0.1
END = b""  # no word is empty
MIX = np.uint64(0x9E3779B97F4A7C15)
# Factor and power of a count by which contexts of one word, and of more, are trusted. Chosen on held-out texts.
TRUST = ((0.3, 0.15), (0.5, 0.25))
NO_ARC = 1.0  # a logarithm of a probability is never positive
COUNTS = "part int, block long, runs binary, counts binary"
SUMS = "part int, block long, counts binary, tokens long, words long"
BLOCKS = "block long, texts binary"
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def passed_on(count: np.ndarray, length: int) -> np.ndarray:
    """The share that a state of `length` words, seen `count` times, leaves to where its failure arc leads.

    New followers get rarer as a context is seen more often, roughly by a power of its count.
    """
    factor, power = TRUST[min(length, len(TRUST)) - 1]
    return 1 / (1 + factor * count**power)


def to_bytes(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes: high bytes are mostly alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def from_bytes(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass
class Runs:
    """A block's distinct runs of n words: each is an arc from a context of n - 1 words."""

    key: np.ndarray  # hash of the run
    context: np.ndarray  # the place of the run without its last word among the runs of n - 1 words
    shorter: np.ndarray  # the place of the run without its first word there
    count: np.ndarray  # how often the block's training texts have it
    of_token: np.ndarray  # the run that each token ends, or -1 near the start of a text


def run_hashes(runs: list[Runs]) -> np.ndarray:
    """The hashes of a block's runs as blocks send them, all lengths in one."""
    return np.concatenate([r.key for r in runs]) >> np.uint64(SPARED_BITS)


def read_runs(rows: pa.Table, order: int) -> tuple[list[Runs], np.ndarray]:
    """The runs of 1 to `order` tokens in a block's texts, and where each text starts among its tokens."""
    found = [word_hashes([*(x or "").encode().lower().split(), END]) for x in rows["text"].to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    starts = np.cumsum(sizes) - sizes
    training = np.repeat(~rows["held_out"].to_numpy(), sizes)
    keys, word = np.unique(np.concatenate(found), return_inverse=True)
    before = np.arange(len(word)) - np.repeat(starts, sizes)
    nothing = np.zeros(len(keys), np.int64)
    runs = [Runs(keys, nothing, nothing, np.bincount(word[training], minlength=len(keys)), word)]
    for n in range(1, order):
        last, inside = runs[-1], np.flatnonzero(before >= n)
        pairs, place = np.unique(last.of_token[inside - 1] << 32 | word[inside], return_inverse=True)
        context, shorter = pairs >> 32, np.zeros(len(pairs), np.int64)
        shorter[place] = last.of_token[inside]
        of_token = np.full(len(word), -1)
        of_token[inside] = place
        count = np.bincount(place[training[inside]], minlength=len(pairs))
        runs.append(Runs(last.key[context] * MIX + keys[pairs & 0xFFFFFFFF], context, shorter, count, of_token))
    return runs, starts


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of one partition in blocks of about BLOCK_BYTES of text, the same ones whenever it is read."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in sliced(batches, "text"):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
        if size >= BLOCK_BYTES:
            yield block, pa.Table.from_batches(held)
            block, held, size = block + 1, [], 0
    if held:
        yield block, pa.Table.from_batches(held)


def merged_counts(docs: DataFrame, order: int, parts: int) -> DataFrame:
    """For each block, how often all training texts have each of its runs, in the order of their hashes.

    Each part covers an equal range of hashes. One row of each part, without a block, holds the number
    of training tokens and of different ones.
    """
    edges = np.array([k * 2 ** (64 - SPARED_BITS) // parts for k in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in read_blocks(batches):
            runs, _ = read_runs(rows, order)
            keys = run_hashes(runs)
            by_key = np.argsort(keys, kind="stable")
            counts = 2 * np.concatenate([r.count for r in runs]) + (np.arange(len(keys)) < len(runs[0].key))  # odd: a word
            keys, counts = keys[by_key], counts[by_key]
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            sent = [(part, block, to_bytes(np.diff(keys[a:b], prepend=np.uint64(0))), to_bytes(counts[a:b]))
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield as_rows(sent, COUNTS)

    def merge(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_bytes(x, np.uint64), dtype=np.uint64) for x in group["runs"].to_pylist()]
        counts = np.concatenate([from_bytes(x) for x in group["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts >> 1).astype(np.int64)
        words = np.zeros(len(distinct), bool)
        words[place[counts & 1 == 1]] = True
        part, ends = group["part"][0].as_py(), np.cumsum([len(x) for x in keys])
        rows = [(part, block, to_bytes(total[own]), None, None)
                for block, own in zip(group["block"].to_pylist(), np.split(place, ends[:-1]))]
        rows.append((part, None, None, int(total[words].sum()), int(np.count_nonzero(total[words]))))
        return pa.Table.from_batches([as_rows(rows, SUMS)])

    return docs.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(merge, SUMS)


def as_rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=names)


def automaton(runs: list[Runs], totals: list[np.ndarray], root: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The weights of the arcs that each run stands for, and of the failure arcs of its context.

    `root` holds the probabilities of single words. A longer arc mixes the frequency of its word after
    the context with the probability that the shorter context gives it. A last weight is for tokens that
    end no run of that length.
    """
    chance, arcs, failures = root, [np.log10(root)], [np.zeros(len(root))]
    for n in range(1, len(runs)):
        seen = totals[n - 1][runs[n].context]
        share = passed_on(np.maximum(seen, 1), n)
        chance = (1 - share) * totals[n] / np.maximum(seen, 1) + share * chance[runs[n].shorter]
        arcs.append(np.where(totals[n] > 0, np.log10(chance), NO_ARC))
        failures.append(np.log10(share))
    return [np.append(x, NO_ARC) for x in arcs], [np.append(x, 0.0) for x in failures]


def walk(arcs: list[list[float]], failures: list[list[float]], states: list[int]) -> float:
    """The log-probability of one text, read from left to right.

    The state is carried as its number of words. For each token, `arcs` and `failures` list the weights
    that the states of 0, 1, ... words before it have, and `states` the state that reading it leads to.
    """
    score, state = 0.0, 0
    for arc, failure, reached in zip(zip(*arcs), zip(*failures), states):
        while arc[state] == NO_ARC:
            score += failure[state]
            state -= 1
        score += arc[state]
        state = reached
    return score


def score_block(group: pa.Table, told: pa.Table, n_tokens: int, n_words: int, order: int) -> pa.Table:
    """Score the texts of a block with the sums it was told."""
    rows = pa.concat_tables([pa.ipc.open_stream(x).read_all() for x in group["texts"].to_pylist()])
    runs, starts = read_runs(rows, order)
    keys = run_hashes(runs)
    totals = np.zeros(len(keys), np.int64)
    totals[np.argsort(keys, kind="stable")] = np.concatenate([from_bytes(x) for x in told.sort_by("part")["counts"].to_pylist()])
    totals = np.split(totals, np.cumsum([len(r.key) for r in runs])[:-1])
    root = (totals[0] + ADDED) / (n_tokens + ADDED * (n_words + 1))
    arcs, failures = automaton(runs, totals, root)
    ends = np.append(starts[1:], len(runs[0].of_token))
    reached = np.zeros(ends[-1], np.int64)
    for n, (r, total) in enumerate(zip(runs[:-1], totals), 1):
        reached[np.append(total, 0)[r.of_token] > 1] = n
    scores = []
    for a, b in zip(starts.tolist(), ends.tolist()):
        at = [r.of_token[a:b] for r in runs]
        scores.append(walk([w[x].tolist() for w, x in zip(arcs, at)], [w[x].tolist() for w, x in zip(failures, at)], reached[a:b].tolist()))
    word = runs[0].of_token
    known = np.add.reduceat((totals[0] > 0)[word].astype(np.int64), starts)
    columns = [rows["doc_id"], rows["held_out"], ends - starts, known, np.full(len(rows), n_tokens), np.add.reduceat(arcs[0][word], starts), scores]
    return pa.table(columns, names=[c.split()[0] for c in SCORES.split(", ")])


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score each row of `docs` (doc_id, text, held_out), learning from the rows that aren't held out.

    base_score is that of single words with ADDED counts; score is the automaton's log10 probability of
    the text and its end. A null text is empty: one token, the end. Repeated rows count and are scored
    each time; no rows give none. With nothing to learn from, every token is unknown and certain, so
    scores are zero. `docs` is read twice and must give the same rows in the same partitions, as tables do.
    """
    docs = docs.select("doc_id", "held_out", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sums = landed(merged_counts(docs, order, math.ceil(size / BLOCK_BYTES) or 1), "merged_counts")
    n_tokens, n_words = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for block, rows in read_blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=small) as out:
                out.write_table(rows.combine_chunks())
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], names=["block", "texts"])

    def score(group: pa.Table, told: pa.Table) -> pa.Table:
        return score_block(group, told, n_tokens, n_words, order)

    told = sums.where(F.col("block").isNotNull()).select("block", "part", "counts")
    return docs.mapInArrow(deal, BLOCKS).groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, SCORES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder; a tenth of them is held out from learning."""
    docs = table(spark, folder, "documents")
    return score_texts(docs.select("doc_id", "text", (crc_remainder("doc_id", FOLDS) == 0).alias("held_out")))
