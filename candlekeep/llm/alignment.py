"""Align the tokens of two tokenizers over the same texts: which belong together, and how often.

Tokenizer A is byte-level BPE, tokenizer B a sentencepiece model that puts a space before a text;
A reads the same space. A token-byte incidence matrix has a row for each token, with ones at the
bytes it covers. The product of A's matrix with B's transposed links tokens that overlap. Where no
link crosses from one token to the next, both tokenizers end a token, and a group ends. A second
product, of token-group incidence matrices, links all tokens of a group. Matrices are kept in
compressed rows, and products are taken row by row: each one in a row of the left matrix adds a
row of the right one.

No token of either tokenizer reaches from a word into the white space after it, so groups don't
either. Each distinct word is therefore aligned once in a worker. Documents are read once, in
blocks. A block sends one row for each pair of token ids that it has linked. These are added up
over the corpus, and the block is told the sums of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.bpe import PIECES, SPACE, byte_letters
from candlekeep.llm.common import landed, sliced, table
from candlekeep.llm.language_model import from_bytes, to_bytes
from candlekeep.llm.tokens import WordIndex, ragged, tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
REMEMBERED_WORDS = 500_000
BLOCK_BYTES = 64 << 20  # of text
# Spaces at which both tokenizers always start a new token: after a character that isn't white space, before any other.
WORD_STARTS = re.compile(f"(?<=[^{SPACE}]) (?!\\Z)")
DOCUMENT, PAIR, WORDS = 0, 1, 2  # kinds of rows that a block writes
BLOCK = pa.schema([
    ("kind", pa.int32()), ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()), ("words", pa.binary()),
    ("pairs", pa.binary()), ("a", pa.int32()), ("b", pa.int32()), ("pair", pa.int32()), ("documents", pa.int64()),
])
BLOCK_TYPES = (
    "kind int, block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "words binary, pairs binary, a int, b int, pair int, documents long"
)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


class Incidence:
    """A matrix of zeros and ones in compressed rows: row i has ones at columns[starts[i]:starts[i + 1]]."""

    def __init__(self, row_sizes: np.ndarray, columns: np.ndarray) -> None:
        self.starts = np.concatenate([[0], np.cumsum(row_sizes)])
        self.columns = columns

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product with `other`, row by row: rows, columns and values of its nonzeros in order."""
        sizes = np.diff(other.starts)[self.columns]
        taken = other.columns[ragged(other.starts[self.columns], sizes)]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        cells, values = np.unique(rows << 32 | taken, return_counts=True)
        return cells >> 32, cells & 0xFFFFFFFF, values


def aligned(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of two token sequences over the same bytes, given the bytes of each token.

    Returns the group of each A token and of each B token, and the links between tokens that share a
    group as two arrays of token places.
    """
    if not len(a_sizes):
        return (np.zeros(0, np.int64),) * 4
    n = int(a_sizes.sum())
    covers = Incidence(a_sizes, np.arange(n))  # A tokens by bytes
    covered = Incidence(np.ones(n, np.int64), np.repeat(np.arange(len(b_sizes)), b_sizes))  # bytes by B tokens
    a, b, _ = covers.times(covered)
    first = np.flatnonzero(np.diff(a, prepend=-1))
    last = np.append(first[1:], len(a)) - 1
    a_group = np.cumsum(np.append(True, b[first[1:]] > b[last[:-1]])) - 1
    b_group = np.zeros(len(b_sizes), np.int64)
    b_group[b] = a_group[a]
    in_group = Incidence(np.ones(len(a_group), np.int64), a_group)  # A tokens by groups
    holds = Incidence(np.bincount(b_group), np.arange(len(b_group)))  # groups by B tokens
    return a_group, b_group, *in_group.times(holds)[:2]


class Aligner:
    """Aligns texts word by word, and remembers words and pairs of linked ids by number."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = byte_letters()
        spec = json.loads(byte_tokenizer)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"] for t in spec["added_tokens"]}  # plain text here
        ids = {bytes(letters[c] for c in name): i for name, i in vocabulary.items() if name not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokenizer's ids aren't in the order of its merges")
        self.a = Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ids.values()) + 1)
        for spelled, i in ids.items():
            self.a_bytes[i] = spelled
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the sentencepiece model has pieces that reach over several words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        every = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = np.array([[f"{i}{after}" for i in every] for after in ",|;"], object)  # ids by what follows them
        self.forget()

    def forget(self) -> None:
        self.index, self.pairs, self.groups = WordIndex(), WordIndex(), []
        self.sums = np.zeros((0, 4), np.int64)  # of each word: tokens of A and B, groups, links
        self.broken = np.zeros(0, bool)
        self.links = np.zeros(0, np.int32)  # numbers of the pairs linked, word after word
        self.link_starts = np.zeros(1, np.int64)

    def learn(self, fresh: list[str]) -> None:
        """Align new words, each with a space before it. Where a tokenizer changes the bytes, the word is broken."""
        spelled = [b" " + w.encode() for w in fresh]
        coded = [[self.a.encode_ordinary(" " + w) for w in fresh], self.b.encode(fresh, num_threads=1)]
        broken = np.zeros(len(fresh), bool)
        for tokens, token_bytes in zip(coded, (self.a_bytes, self.b_bytes)):
            if b"".join(map(token_bytes.__getitem__, chain.from_iterable(tokens))) != b"".join(spelled):
                broken |= [b"".join(map(token_bytes.__getitem__, ids)) != x for ids, x in zip(tokens, spelled)]
        for i in np.flatnonzero(broken):
            coded[0][i] = coded[1][i] = []
        (a_counts, a), (b_counts, b) = (
            (np.fromiter(map(len, c), np.int64, len(c)), np.fromiter(chain.from_iterable(c), np.int64)) for c in coded
        )
        a_group, b_group, left, right = aligned(self.a_sizes[a], self.b_sizes[b])
        word = np.repeat(np.arange(len(fresh)), a_counts)
        n_groups = np.bincount(word[np.flatnonzero(np.diff(a_group, prepend=-1))], minlength=len(fresh))
        n_links = np.bincount(word[left], minlength=len(fresh))

        side = np.concatenate([2 * a_group, 2 * b_group + 1])  # a group's A tokens come before its B tokens
        order = np.argsort(side, kind="stable")
        last = np.diff(side[order], append=-1) != 0
        written = self.written[np.where(last, 1 + side[order] % 2, 0), np.concatenate([a, b])[order]].tolist()
        ends = np.cumsum(a_counts + b_counts).tolist()
        self.groups += ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]
        numbers = map(self.pairs.__getitem__, (a[left] << 32 | b[right]).tolist())
        self.links = np.concatenate([self.links, np.fromiter(numbers, np.int32, len(left))])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(n_links)])
        self.sums = np.concatenate([self.sums, np.stack([a_counts, b_counts, n_groups, n_links], axis=1)])
        self.broken = np.concatenate([self.broken, broken])

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of each text by number; none for texts that are empty or that a tokenizer changes."""
        found = [WORD_STARTS.split(x) if x else [] for x in texts]
        numbers = [np.fromiter(map(self.index.__getitem__, x), np.int32, len(x)) for x in found]
        if self.index.fresh:
            self.learn(self.index.fresh)
            self.index.fresh = []
        return [n[:0] if self.broken[n].any() else n for n in numbers]

    def links_of(self, words: np.ndarray) -> np.ndarray:
        return self.links[ragged(self.link_starts[words], self.sums[words, 3])]


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner for each Python worker and pair of tokenizers, kept between tasks."""
    return Aligner(byte_tokenizer, piece_model)


def distinct(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each of `values` once, without sorting; `seen` is room for one number for each possible value."""
    places = np.arange(len(values))
    seen[values] = places
    return values[seen[values] == places]


class Block:
    """What a run of documents writes: a row for each, one for each pair it links, and one with the words' pairs."""

    def __init__(self, number: int, known: Aligner, digest: bool) -> None:
        self.number, self.known, self.digest, self.bytes = number, known, digest, 0
        self.documents = np.zeros(0, np.int64)  # with each pair
        self.used = np.zeros(0, bool)

    def rows(self, kind: int, n: int, **columns) -> pa.RecordBatch:
        columns |= {"kind": np.full(n, kind, np.int32), "block": np.full(n, self.number)}
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in BLOCK], schema=BLOCK)

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, known = batch.column("text").to_pylist(), self.known
        numbers = known.read(texts)
        self.documents = np.pad(self.documents, (0, len(known.pairs) - len(self.documents)))
        self.used = np.pad(self.used, (0, len(known.index) - len(self.used)))
        seen = np.zeros(max(len(known.pairs), len(known.index)), np.int64)
        sums, groups = np.zeros((len(texts), 4), np.int64), []
        for i, words in enumerate(numbers):
            sums[i] = known.sums[words].sum(axis=0)
            once = distinct(words, seen)
            self.used[once] = True
            self.documents[distinct(known.links_of(once), seen)] += 1
            text = "".join(map(known.groups.__getitem__, words.tolist()))[:-1]
            groups.append(hashlib.sha256(text.encode()).hexdigest() if self.digest and len(words) else text)
        self.bytes += sum(map(len, filter(None, texts)))
        return self.rows(DOCUMENT, len(texts), doc_id=batch.column("doc_id"), groups=groups, words=list(map(to_bytes, numbers)),
                         **dict(zip(["n_a", "n_b", "n_groups", "n_links"], sums.T)))

    def close(self) -> Iterator[pa.RecordBatch]:
        pairs, words = np.flatnonzero(self.documents), np.flatnonzero(self.used)
        ids = np.fromiter(self.known.pairs, np.int64, len(self.known.pairs))[pairs]
        yield self.rows(PAIR, len(pairs), a=ids >> 32, b=ids & 0xFFFFFFFF, pair=pairs, documents=self.documents[pairs])
        yield self.rows(WORDS, 1, words=[to_bytes(np.stack([words, self.known.sums[words, 3]]))], pairs=[to_bytes(self.known.links_of(words))])


def read_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, digest: bool, block_bytes: int) -> DataFrame:
    """The rows of all blocks of `docs`, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, block = aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32, None
        for batch in sliced(batches, "text"):
            if block and (block.bytes > block_bytes or len(known.index) > REMEMBERED_WORDS):
                yield from block.close()
                block = None
            if not block:
                if len(known.index) > REMEMBERED_WORDS:
                    known.forget()
                block, number = Block(number, known, digest), number + 1
            yield block.add(batch)
        if block:
            yield from block.close()

    return landed(docs.select("doc_id", "text").mapInArrow(run, BLOCK_TYPES), "aligned_blocks")


def link_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, count, best): in how many documents each pair of ids is linked, and whether that is most for its A id."""
    counts = blocks.where(F.col("kind") == PAIR).groupBy("a", "b").agg(F.sum("documents").alias("count"))
    # An A id has at most as many pairs as B has ids, so no window grows with the corpus.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def add_counts(block: pa.Table, told: pa.Table) -> pa.Table:
    """The documents of a block with the counts of their links added up."""
    kinds = block["kind"].to_numpy()
    own = block.filter(pa.array(kinds == WORDS))
    words, sizes = from_bytes(own["words"][0].as_py()).reshape(2, -1)
    order = np.argsort(told["pair"].to_numpy())
    at = np.searchsorted(told["pair"].to_numpy()[order], from_bytes(own["pairs"][0].as_py(), np.int32))
    ends = np.cumsum(sizes)
    totals = []  # of each word's links
    for name in ("best", "count"):
        running = np.append(0, np.cumsum(told[name].to_numpy()[order].astype(np.int64)[at]))
        totals.append(running[ends] - running[ends - sizes])
    totals, docs = np.stack(totals, axis=1), block.filter(pa.array(kinds == DOCUMENT))
    sums = np.zeros((len(docs), 2), np.int64)
    for i, packed in enumerate(docs["words"].to_pylist()):
        sums[i] = totals[np.searchsorted(words, from_bytes(packed, np.int32))].sum(axis=0)
    columns = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).columns
    return pa.table([*columns, *sums.T, docs["groups"]], names=[c.split()[0] for c in ALIGNED.split(", ")])


def align(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, digest: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of `docs` (doc_id, text): its tokens, groups and links under both tokenizers.

    `groups` is written as `a1,a2|b1;a3|b2,b3`, ids in decimal, or as the SHA-256 of that if `digest` is
    set. count_sum adds up, over the links of a text, in how many documents their pair of ids is
    linked; n_best counts the links whose pair is the most common one of its A id, ties included.
    Texts that are null or empty, or that a tokenizer doesn't keep byte for byte, have no tokens:
    zeros and an empty string. Repeated rows each count as a document of their own.
    """
    blocks = read_blocks(docs, byte_tokenizer, piece_model, digest, block_bytes)
    told = blocks.where(F.col("kind") == PAIR).select("block", "a", "b", "pair").join(link_counts(blocks), ["a", "b"])
    told = told.select(F.col("block").alias("told_block"), "pair", "count", "best")
    rows = blocks.where(F.col("kind") != PAIR).select("kind", "block", *[c.split()[0] for c in ALIGNED.split(", ") if c.split()[0] in blocks.columns], "words", "pairs")
    return rows.groupBy("block").cogroup(told.groupBy("told_block")).applyInArrow(add_counts, ALIGNED)


def align_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Align every document of the folder; groups are given by their SHA-256."""
    model = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER).read_bytes()
    found = align(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_folder), model, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
