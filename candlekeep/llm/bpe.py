"""Byte-pair encoding in linear time, and decoding by an offset table.

A text is cut into pieces by the tokenizer's pattern. A piece is covered from left to right by
its longest tokens (Aho-Corasick). A token may follow another only if merging their bytes
would really leave the two apart; that is looked up in a table of compatible pairs. When
nothing fits, the encoder takes a shorter token or steps back, and never tries a position twice.
The result is exactly what merging pairs by rank gives.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm.common import map_texts, table
from candlekeep.llm.tokens import WordIndex, ragged, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space in Unicode. A piece never goes on from other characters into white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED_WORDS = 600_000
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 600_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCoder:
    """Encoder and decoder for the content of a byte-level tokenizer file.

    Inside, a token goes by its rank: single bytes first, then tokens in the order of merging.
    """

    def __init__(self, content: str) -> None:
        spec, letters = json.loads(content), byte_letters()
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        names = [c for c in letters if c in vocabulary] + ["".join(m) for m in merges]
        rank = {name: i for i, name in enumerate(names)}
        self.ids = [vocabulary[name] for name in names]
        self.halves = [(i, i) for i in range(len(names) - len(merges))] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {(rank[a], rank[b]): rank[a + b] for a, b in merges}
        spelled = [bytes(letters[c] for c in name) for name in names]
        self.sizes = [len(x) for x in spelled]
        self.search = ahocorasick.Automaton()
        for i, x in enumerate(spelled):
            self.search.add_word(x.decode("latin-1"), i)
        self.search.make_automaton()
        self.prefix = [self.longest(x.decode("latin-1"), 0, len(x) - 1) if len(x) > 1 else None for x in spelled]
        self.apart: dict[tuple[int, int], bool] = {}

        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        by_id = dict(zip(self.ids, spelled)) | {i: content.encode() for content, i in self.special.items()}
        table_ = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table_), np.uint8)
        self.token_lengths = np.fromiter(map(len, table_), np.int64, len(table_))
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.forget()

    def forget(self) -> None:
        self.index, self.written, self.packed = WordIndex(), [], []
        self.piece_ids = lru_cache(REMEMBERED_PIECES)(self.encode_piece)

    def longest(self, text: str, start: int, end: int) -> int | None:
        """The longest token at `start` that ends by `end`."""
        return next(self.search.iter_long(text, start, end), (0, None))[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbours leaves exactly these two tokens.

        Undo the merges that made them, latest first: if some pair across the border could
        have merged earlier than that, it would have.
        """
        key, limit = (left, right), len(self.halves)
        if key in self.apart:
            return self.apart[key]
        while True:
            if self.merged.get((left, right), limit) < limit:
                answer = False
                break
            inner_left, inner_right = self.halves[left][1], self.halves[right][0]
            if inner_left != left and (left > right or inner_right == right):
                limit, left = left, inner_left
            elif inner_right != right:
                limit, right = right + 1, inner_right
            else:
                answer = True
                break
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        self.apart[key] = answer
        return answer

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        text, end = piece.decode("latin-1"), len(piece)
        greedy = [token for _, token in self.search.iter_long(text)]
        fitting = 1  # longest tokens that go together are final; only the rest may need steps back
        while fitting < len(greedy) and self.compatible(greedy[fitting - 1], greedy[fitting]):
            fitting += 1
        found = greedy[:fitting]
        if fitting == len(greedy):
            return [self.ids[t] for t in found]
        closed: set[int] = set()  # positions from which the rest can't be covered
        at, token = sum(self.sizes[t] for t in found), greedy[fitting]
        while at < end:
            stop = at + self.sizes[token]
            if stop not in closed and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = stop
                token = self.longest(text, at, end) if at < end else None
            elif self.prefix[token] is not None:
                token = self.prefix[token]
            else:
                closed.add(at)
                token = found.pop()
                at -= self.sizes[token]
        return [self.ids[t] for t in found]

    def cut(self, text: str) -> list[str]:
        """Words of a text, each with the white space before it; the names of special tokens stand alone."""
        if self.special_cut is None or not any(name in text for name in self.special):
            return SPACED_WORDS.findall(text)
        parts = self.special_cut.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else SPACED_WORDS.findall(part))]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of what `cut` returns."""
        if word in self.special:
            return [self.special[word]]
        return [i for piece in PIECES.findall(word) for i in self.piece_ids(piece.encode())]

    def encode(self, text: str | None) -> tuple[np.ndarray, str]:
        """The ids of a text, and the same written in decimal with commas. None for null or empty."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        numbers = list(map(self.index.__getitem__, self.cut(text or "")))
        for word in self.index.fresh:
            ids = self.encode_word(word)
            self.packed.append(array("i", ids).tobytes())
            self.written.append(",".join(map(str, ids)))
        self.index.fresh.clear()
        ids = np.frombuffer(b"".join(map(self.packed.__getitem__, numbers)), np.int32)
        return ids, ",".join(map(self.written.__getitem__, numbers))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special ones included: copy each token's bytes from where the table says."""
        spelled = self.token_bytes[ragged(self.token_starts[ids], self.token_lengths[ids])]
        return spelled.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(content: str) -> BytePairCoder:
    """One coder for each Python worker and tokenizer, kept between tasks."""
    return BytePairCoder(content)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode the text of each row of `docs` (doc_id, text); digests stand for ids and text.

    A null text counts as empty and has no ids; repeated rows each get their result.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        codec = coder(tokenizer)
        for text in batch.column("text").to_pylist():
            ids, written = codec.encode(text)
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(sha256(written))
            out["decoded_sha256"].append(sha256(codec.decode(ids)))
        return {"doc_id": batch.column("doc_id")} | out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs.select("doc_id", "text"), "text", schema, rows)


def bpe(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode every document of the folder."""
    return round_trip(table(spark, folder, "documents"), tokenizer_file(TOKENIZER, tokenizer_folder))
