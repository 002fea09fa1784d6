"""Quality rules: text statistics with fixed limits, then a calibrated classifier trained on labelled rows.

The classifier is a logistic regression on hashed word and character n-grams. Its
probability is calibrated on a part of the sample that the weights don't see, so a fixed
threshold means the same after every retraining.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm.common import map_texts, table, word_hashes, words
from candlekeep.llm.features import (
    Examples, LinearModel, calibrated, examples, fit_linear, labelled_sample, repeated_words, sigmoid, symbols,
)

SPACES = " \t\n\r\x0b\x0c"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_AT = 0.5
SAMPLE_ROWS = 3000
STATISTICS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text; zeros for null."""
    text = text or ""
    found = words(text)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(found),
        len(text) - sum(map(text.count, SPACES)),
        symbols(text),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes(found)),
    )


def fails_limits(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or too much of it said more than once."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def train_quality_model(sample: DataFrame) -> LinearModel:
    """Fit on four fifths of the labelled sample (text, label) and calibrate on the rest."""
    data = examples(sample)
    held = np.arange(len(data.label)) % 5 == 4
    weight = np.where(held, 0.0, 1.0) / max(1, (~held).sum())
    model = fit_linear(data, lambda margins: weight * (sigmoid(margins) - data.label))
    return calibrated(model, sample_margins(model, data)[held], data.label[held])


def sample_margins(model: LinearModel, data: Examples) -> np.ndarray:
    """The model's uncalibrated log-odds for rows that are already features."""
    return data.times(model.weights.ravel()) + data.shares @ model.share_weights + model.bias


def judge_quality(docs: DataFrame, model: LinearModel, keep_at: float = KEEP_AT) -> DataFrame:
    """Statistics and verdict for each row of `docs` (doc_id, text).

    kept is false if the text fails the limits, else whether the model's probability of good
    quality reaches `keep_at`. A null text counts as empty and fails; repeated rows each get
    their verdict.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = zip(*map(text_statistics, texts))
        failed = list(map(fails_limits, n_words, n_repeat_words))
        quality = list(map(model.probability, texts))
        return {
            "doc_id": batch.column("doc_id"), "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
            "kept": [not f and q >= keep_at for f, q in zip(failed, quality)], "good_probability": quality,
        }

    schema = f"{STATISTICS}, base_failed boolean, kept boolean, good_probability double"
    return map_texts(docs.select("doc_id", "text"), "text", schema, rows)


def quality_model(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """The model trained on at most SAMPLE_ROWS labelled documents."""
    return train_quality_model(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder."""
    docs = table(spark, folder, "documents")
    return judge_quality(docs, quality_model(docs, table(spark, folder, "labels")))


def passes_rules(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of `docs` that the quality rules keep, with all their columns."""
    from candlekeep.llm.common import keep_rows

    model = quality_model(docs, labels)

    def good(text: str | None) -> bool:
        n_words, *_, n_repeat_words = text_statistics(text)
        return not fails_limits(n_words, n_repeat_words) and model.probability(text) >= keep_at

    return keep_rows(docs, "text", good)
