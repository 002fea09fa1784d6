"""Toxicity severity: ordinal regression with cumulative links on sparse text features.

A text's features are its distinct words and the first letters of each, so an insult is
known in forms that the examples lack. One weight per feature serves every grade; grades
differ only in their thresholds: P(grade > k) = sigmoid(x . w - threshold k). The result is the
expected severity, the sum of those probabilities.

Labels say only toxic or not. The grades come from them in a fixed way: 0 for a clean text, 1
for a toxic text with up to the usual number of different telling features, 2 for one with more.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.common import keep_rows, map_texts, table
from candlekeep.llm.features import labelled_sample, sigmoid

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
SAMPLE_ROWS = 12_000
FEATURES = 4096
# Labels are scarce, so unseen insults get low odds; clean texts stay far below this.
TOXIC_AT = 0.35
MILD = 1.0


def text_terms(text: str | None) -> set[str]:
    """Distinct lower-case words of letters, and their stems marked with a star; none for null."""
    found = set(LETTERS.findall((text or "").lower()))
    return found.union(*({f"{w[:n]}*" for w in found if len(w) >= n} for n in STEMS))


@dataclass
class SeverityModel:
    """Weights shared by all grades, and one rising threshold for each step between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade is above 0, above 1 and so on."""
        score = sum(self.weights.get(term, 0.0) for term in text_terms(text))
        return sigmoid(score - self.thresholds)


def telling_terms(sample: DataFrame, limit: int = FEATURES) -> list[str]:
    """The `limit` terms whose presence says most about the label (chi-squared), ties by name."""

    def rows(batch: pa.RecordBatch) -> dict:
        counts: dict[str, list[int]] = {}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            for term in text_terms(text):
                counts.setdefault(term, [0, 0])[label] += 1
        return {"term": list(counts), "clean": [c for c, _ in counts.values()], "toxic": [t for _, t in counts.values()]}

    totals = sample.agg(
        F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")
    ).first()
    terms = map_texts(sample, "text", "term string, clean long, toxic long", rows)
    counted = terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    seen = F.col("clean") + F.col("toxic")
    apart = (F.col("toxic") * totals.clean - F.col("clean") * totals.toxic).cast("double")
    rest = totals.clean + totals.toxic - seen
    scored = counted.where((seen >= 3) & (rest > 0)).select("term", (apart * apart / (seen * rest)).alias("chi"))
    return [r.term for r in scored.orderBy(F.desc("chi"), "term").limit(limit).collect()]


def presence(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the terms each sampled text has (rows by terms) and its label."""
    place = {term: i for i, term in enumerate(terms)}

    def rows(batch: pa.RecordBatch) -> dict:
        found = [sorted(place[t] for t in text_terms(x) & place.keys()) for x in batch.column("text").to_pylist()]
        return {"found": found, "label": batch.column("label")}

    got = map_texts(sample, "text", "found array<int>, label int", rows).toArrow()
    matrix = np.zeros((got.num_rows, len(terms)), np.float32)
    for i, found in enumerate(got["found"].to_pylist()):
        matrix[i, found] = 1
    return matrix, got["label"].to_numpy()


def severity_grades(matrix: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels, by the number of terms that only toxic texts have."""
    only_toxic = (matrix[toxic == 0].sum(0) == 0) & (matrix[toxic == 1].sum(0) > 0)
    breadth = matrix[:, only_toxic].sum(1)
    usual = np.median(breadth[toxic == 1]) if (toxic == 1).any() else 0
    return np.where(toxic == 1, 1 + (breadth > usual), 0)


def fit_cumulative_links(x: np.ndarray, grade: np.ndarray, levels: int, steps: int = 300, rate: float = 0.5,
                         sparsity: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that minimise the loss of all steps between grades at once.

    A penalty on the weights' size keeps those at zero that other features explain better.
    Thresholds stay at MILD or above, so a text without telling features is never toxic.
    """
    n, above = max(1, len(grade)), (grade[:, None] > np.arange(levels - 1)).astype(np.float32)
    weights, thresholds = np.zeros(x.shape[1]), np.arange(levels - 1) + 1.0
    sizes, threshold_sizes = np.full(x.shape[1], 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(steps if len(grade) else 0):
        error = sigmoid((x @ weights.astype(np.float32))[:, None] - thresholds) - above
        slope, threshold_slope = x.T @ error.sum(1).astype(np.float32) / n, -error.sum(0) / n
        sizes, threshold_sizes = sizes + slope**2, threshold_sizes + threshold_slope**2
        pace = rate / np.sqrt(sizes)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        thresholds = np.maximum.accumulate(np.maximum(thresholds - rate * threshold_slope / np.sqrt(threshold_sizes), MILD))
    return weights, thresholds


def train_severity_model(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most `max_rows` documents that `labels.toxic` marks; without labels every text is clean."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    terms = telling_terms(sample)
    matrix, toxic = presence(sample, terms)
    if not (toxic == 1).any():
        return SeverityModel({}, np.array([50.0, 50.0]))
    weights, thresholds = fit_cumulative_links(matrix, severity_grades(matrix, toxic), levels=3)
    return SeverityModel({t: float(w) for t, w in zip(terms, weights) if w}, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, toxic_at: float = TOXIC_AT) -> DataFrame:
    """Expected severity (0 to 2), likeliest grade, and whether a text is toxic, for each row (doc_id, text).

    A null or empty text has no features and is clean; repeated rows each get their score.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        above = np.array([model.at_least(x) for x in batch.column("text").to_pylist()])
        return {
            "doc_id": batch.column("doc_id"), "severity": above.sum(1), "toxic_probability": above[:, 0],
            "grade": (above >= 0.5).sum(1), "toxic": above[:, 0] >= toxic_at,
        }

    schema = "doc_id long, severity double, toxic_probability double, grade int, toxic boolean"
    return map_texts(docs.select("doc_id", "text"), "text", schema, rows)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder."""
    docs = table(spark, folder, "documents")
    return score_severity(docs, train_severity_model(docs, table(spark, folder, "labels")))


def without_toxic(docs: DataFrame, labels: DataFrame, toxic_at: float = TOXIC_AT) -> DataFrame:
    """The rows of `docs` that aren't toxic, with all their columns."""
    model = train_severity_model(docs, labels)
    return keep_rows(docs, "text", lambda text: model.at_least(text)[0] < toxic_at)
