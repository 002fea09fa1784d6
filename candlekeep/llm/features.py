"""Hashed text features and a linear model over them, shared by the quality operators.

A text becomes three groups of hashed counts (words, word pairs, three-byte windows), each
divided by its number of items, and a few shares that describe repetition and symbols. The
model adds up weights, so scoring needs no sorting: look each item's weight up and average.
Models are fitted with numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, map_texts, sliced, word_hashes, words

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
GROUPS = 3
SHARES = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Share of sampled texts that must have an item for it to get a weight.
COMMON = 0.01
COUNTED = ["item", "texts", "squares", "marked_texts", "marked_squares"]


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a run of `window` words that the text holds twice or more, first one included."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = (keys ^ hashes[i : i + n]) * MIX
        keys ^= keys >> np.uint64(29)
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(sizes[group] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def symbols(text: str) -> int:
    """Characters that mark-up and tables are made of."""
    return sum(map(text.count, SYMBOLS))


def _buckets(keys: np.ndarray) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def text_features(text: str | None) -> tuple[list[np.ndarray], np.ndarray]:
    """The hashed items of each group and the shares of a text; all empty or zero for an empty text."""
    text = text or ""
    found = words(text)
    hashes = word_hashes(found)
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
    n = max(1, len(found))
    shares = np.array([
        repeated_words(hashes) / n,
        min(1.0, symbols(text) / n),
        len(set(found)) / n,
        min(1.0, len(raw) / n / 32),
        np.log1p(len(found)) / 10,
    ])
    return hashed_items(hashes, raw), shares


def hashed_items(hashes: np.ndarray, raw: np.ndarray) -> list[np.ndarray]:
    """The buckets of a text's words, word pairs and three-byte windows, from its word hashes and its bytes."""
    return [
        _buckets(hashes),
        _buckets(hashes[:-1] * np.uint64(3) ^ hashes[1:]),
        _buckets(raw[:-2] | raw[1:-1] << np.uint64(8) | raw[2:] << np.uint64(16)),
    ]


@dataclass
class ItemCounts:
    """What a set of texts holds: for each item the texts with it and the sum of its squared shares, and the number of texts."""

    texts: np.ndarray
    squares: np.ndarray
    n: int


def count_items(docs: DataFrame, marked: DataFrame) -> tuple[ItemCounts, ItemCounts]:
    """Count the items of all texts of `docs`, and of those whose doc_id is in `marked`, in one pass.

    `marked` is a bounded sample of ids. Each task adds up its own texts, so at most one row for
    each item and task is sent, and one for each item reaches the driver.
    """
    size = GROUPS * BUCKETS
    rows = docs.select("doc_id", "text").join(F.broadcast(marked.select("doc_id", F.lit(1).alias("mark"))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, squares = np.zeros((2, size + 1), np.int64), np.zeros((2, size + 1))  # the last place counts all texts
        for batch in batches:
            for part in sliced([batch], "text"):
                for text, mark in zip(part["text"].to_pylist(), part["mark"].to_pylist()):
                    text = text or ""
                    items = hashed_items(word_hashes(words(text)), np.frombuffer(text.encode(), np.uint8).astype(np.uint64))
                    texts[: 2 if mark else 1, size] += 1
                    for group, x in enumerate(items):
                        seen, counts = np.unique(x, return_counts=True)  # for most texts quicker than a count of every bucket
                        seen, square = seen + group * BUCKETS, (counts / max(1, len(x))) ** 2
                        for which in (0, 1) if mark else (0,):
                            texts[which, seen] += 1
                            squares[which, seen] += square
        item = np.flatnonzero(texts[0])
        columns = [item, texts[0][item], squares[0][item], texts[1][item], squares[1][item]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], COUNTED)

    names = [F.sum(name).alias(name) for name in COUNTED[1:]]
    schema = "item long, texts long, squares double, marked_texts long, marked_squares double"
    got = rows.mapInArrow(count, schema).groupBy("item").agg(*names).toArrow()
    out = []
    for name in ("texts", "squares", "marked_texts", "marked_squares"):
        column = np.zeros(size + 1)
        column[got["item"].to_numpy()] = got[name].to_numpy()
        out.append(column)
    return tuple(ItemCounts(texts[:-1], squares[:-1], int(texts[-1])) for texts, squares in (out[:2], out[2:]))


@dataclass
class LinearModel:
    """weights: one row of buckets for each group. scale and offset turn a sum into a log-odds."""

    weights: np.ndarray
    share_weights: np.ndarray
    bias: float
    scale: float = 1.0
    offset: float = 0.0

    def margin(self, text: str | None) -> float:
        items, shares = text_features(text)
        total = self.bias + float(shares @ self.share_weights)
        return total + sum(float(self.weights[g][x].mean()) for g, x in enumerate(items) if len(x))

    def probability(self, text: str | None) -> float:
        return float(sigmoid(self.scale * self.margin(text) + self.offset))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def chosen_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """(doc_id, label) of at most `max_rows` labelled documents, chosen by a hash of the id."""
    return (
        labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled documents as (doc_id, text, label), near copies once.

    `labels` has doc_id and the 0/1 column `column`; other values are left out, and of several
    rows of one document the larger counts. Rows are chosen by a hash of the id. Documents with
    the same smallest three-word shingle count as copies, or a group of them would lend its rare
    words a weight they don't deserve.
    """
    chosen = chosen_labels(labels, column, max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows rows at most

    def with_signature(batch: pa.RecordBatch) -> dict:
        signature = []
        for text in batch.column("text").to_pylist():
            found = words(text)
            shingles = map(b" ".join, zip(found, found[1:], found[2:]))
            signature.append(min(map(xxhash.xxh3_64_hexdigest, shingles), default=b" ".join(found).decode()))
        return {name: batch.column(name) for name in ("doc_id", "text", "label")} | {"signature": signature}

    marked = map_texts(rows, "text", "doc_id long, text string, label int, signature string", with_signature)
    return landed(marked.dropDuplicates(["signature"]).drop("signature"), "labelled_sample")


@dataclass
class Examples:
    """Texts as a sparse matrix: `column` and `value` of each entry, and where each row starts."""

    column: np.ndarray
    value: np.ndarray
    starts: np.ndarray
    shares: np.ndarray
    label: np.ndarray

    def only(self, columns: np.ndarray) -> Examples:
        """The same rows without the entries of columns that are False in `columns`."""
        stay = columns[self.column]
        starts = np.concatenate([[0], np.cumsum(stay)])[self.starts]
        return Examples(self.column[stay], self.value[stay], starts, self.shares, self.label)

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.value * weights[self.column])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        spread = np.repeat(errors, np.diff(self.starts))
        return np.bincount(self.column, self.value * spread, minlength=GROUPS * BUCKETS)


def examples(sample: DataFrame) -> Examples:
    """Bring the features of a bounded sample (text, label) to the driver."""

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"columns": [], "values": [], "shares": [], "label": batch.column("label")}
        for text in batch.column("text").to_pylist():
            items, shares = text_features(text)
            column, value = [], []
            for g, x in enumerate(items):
                seen, counts = np.unique(x, return_counts=True)
                column.append(seen + g * BUCKETS)
                value.append(counts / max(1, len(x)))
            out["columns"].append(np.concatenate(column).astype(np.int32).tobytes())
            out["values"].append(np.concatenate(value).astype(np.float32).tobytes())
            out["shares"].append(shares.tolist())
        return out

    got = map_texts(sample, "text", "columns binary, values binary, shares array<double>, label int", rows).toArrow()
    column = [np.frombuffer(x, np.int32) for x in got["columns"].to_pylist()]
    value = [np.frombuffer(x, np.float32) for x in got["values"].to_pylist()]
    return Examples(
        np.concatenate([np.zeros(0, np.int32), *column]), np.concatenate([np.zeros(0, np.float32), *value]),
        np.cumsum([0, *map(len, column)]), np.array(got["shares"].to_pylist(), float).reshape(-1, SHARES),
        got["label"].to_numpy().astype(float),
    )


def fit_linear(data: Examples, slope, steps: int = 100, rate: float = 0.05, decay: float = 1e-3,
               counts: ItemCounts | None = None, evidence: np.ndarray | None = None) -> LinearModel:
    """Minimise a loss by Adam on the whole sample. `slope(margins)` gives the loss's derivative for each row.

    Features are scaled to equal size first, so that one rate suits frequent and rare ones. Which are
    used, and their size, comes from `counts` of a larger set of texts, or from the sample. `evidence`
    is a weight for every item known beforehand: its mean over a text is one more share to learn from.
    """
    n = max(1, len(data.label))
    counts = counts or ItemCounts(
        np.bincount(data.column, minlength=GROUPS * BUCKETS),
        np.bincount(data.column, data.value.astype(float) ** 2, minlength=GROUPS * BUCKETS), n,
    )
    size = np.sqrt(counts.squares / max(1, counts.n))
    common = counts.texts >= max(3, COMMON * counts.n)  # rarer items would only let the model remember its examples
    inverse = np.where(common, 1 / np.maximum(size, 1e-4), 0) / 30
    evidence = np.zeros(GROUPS * BUCKETS) if evidence is None else evidence
    all_shares = np.column_stack([data.shares, data.times(evidence)])
    data = data.only(common)
    centre = all_shares.mean(0) if len(all_shares) else np.zeros(SHARES + 1)
    spread = all_shares.std(0) + 1e-3 if len(all_shares) else np.ones(SHARES + 1)
    shares = (all_shares - centre) / spread
    theta = np.zeros(GROUPS * BUCKETS + SHARES + 2)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(data.label) else 1):
        margins = data.times(theta[: GROUPS * BUCKETS] * inverse) + shares @ theta[GROUPS * BUCKETS : -1] + theta[-1]
        errors = slope(margins)
        gradient = np.concatenate([data.transposed_times(errors) * inverse, errors @ shares, [errors.sum()]])
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    share_weights = theta[GROUPS * BUCKETS : -1] / spread
    weights = theta[: GROUPS * BUCKETS] * inverse + share_weights[-1] * evidence
    bias = float(theta[-1] - centre @ share_weights)
    return LinearModel(weights.reshape(GROUPS, BUCKETS).astype(np.float32), share_weights[:-1], bias)


def calibrated(model: LinearModel, margins: np.ndarray, label: np.ndarray) -> LinearModel:
    """The model with its log-odds fitted (slope and offset, by short Newton steps) to labelled margins.

    Labels are drawn in a little from 0 and 1 by their number, so that separable rows keep finite odds.
    """
    positive, negative = label.sum(), (1 - label).sum()
    if not positive or not negative:
        return model
    target = np.where(label > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    centre, spread = margins.mean(), margins.std() + 1e-9
    x = np.column_stack([(margins - centre) / spread, np.ones(len(margins))])
    line = np.array([0.0, np.log(positive / negative)])
    for _ in range(100):
        p = sigmoid(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * line)
        line -= step * min(1.0, 0.5 / (np.abs(step).max() + 1e-12))  # rows that are well apart give flat slopes
    scale = max(line[0] / spread, 1e-3)
    return LinearModel(model.weights, model.share_weights, model.bias, float(scale), float(line[1] - scale * centre))
