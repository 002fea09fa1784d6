"""Token ids of whole texts at corpus speed, for tokenizers whose tokens never cross white space.

Texts repeat their words, so each distinct word is encoded once and its ids are looked up
afterwards. This gives the tokenizer's own ids for a whole text if it splits at white space
and drops it, as `word_bpe` vocabularies do.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np

REMEMBERED_WORDS = 400_000
JOINED_WORDS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


class WordIndex(dict):
    """Numbers words in order of appearance and keeps the new ones in `fresh`."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        self[word] = number = len(self)
        return number


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class WordEncoder:
    """Encodes texts word by word with a tokenizer given as the content of its file."""

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.forget()

    def forget(self) -> None:
        self.index = WordIndex()
        self.ids = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    def learn(self, fresh: list[bytes]) -> None:
        """Encode new words, many joined by spaces at once: offsets tell which word a token belongs to."""
        ids, lengths = [self.ids], [self.lengths]
        for i in range(0, len(fresh), JOINED_WORDS):
            text = b" ".join(fresh[i : i + JOINED_WORDS]).decode()
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in text.split(" ")])
            begins = np.fromiter((start for start, _ in coded.offsets), np.int64, len(coded.ids))
            ids.append(np.array(coded.ids, np.int32))
            lengths.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(ends)))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null or white space."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        found = [(x or "").encode().split() for x in texts]
        numbers = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in found]
        if self.index.fresh:
            self.learn(self.index.fresh)
            self.index.fresh = []
        starts = np.cumsum(self.lengths) - self.lengths
        return [self.ids[ragged(starts[n], self.lengths[n])] for n in numbers]


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(content)
