"""Quality classifier learned from trusted good texts and unlabelled web text.

Only good texts are trusted as examples; the rest of the web is a mixture of good and bad.
With the share of good texts in that mixture (the class prior), the risk on bad texts is the
risk on the mixture less the part that good texts explain. That difference is held at or
above zero, or a flexible model would drive it down by remembering its examples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.common import crc_remainder, map_texts, table
from candlekeep.llm.features import (
    ItemCounts, LinearModel, calibrated, chosen_labels, count_items, examples, fit_linear, labelled_sample, sigmoid,
)
from candlekeep.llm.quality_rules import sample_margins

FOLDS = 4
HELD_OUT_FOLD = 2
SAMPLE_ROWS = 3000
PRIOR_MARGIN = 0.02
UNLABELLED = -1
PREDICT_AT = 0.7


def risk_slope(positive: np.ndarray, unlabelled: np.ndarray, prior: float):
    """Derivative of the non-negative risk under the logistic loss, for rows marked positive or unlabelled."""
    good, mixed = positive / max(1, positive.sum()), unlabelled / max(1, unlabelled.sum())

    def slope(margins: np.ndarray) -> np.ndarray:
        p = sigmoid(margins)
        as_bad = np.logaddexp(0, margins)
        bad_part = (mixed - prior * good) * p
        if (mixed - prior * good) @ as_bad < 0:  # the estimate has gone below zero: step back up instead of further down
            return -bad_part
        return prior * good * (p - 1) + bad_part

    return slope


def estimate_prior(label: np.ndarray) -> float:
    """The share of good texts among labelled ones (1 good, 0 bad) less PRIOR_MARGIN; one half without any.

    A low estimate costs some confidence. A high one teaches that rare bad texts are good.
    """
    return float(np.clip(label.mean() - PRIOR_MARGIN, 0.05, 0.95)) if len(label) else 0.5


def goodness(good: ItemCounts, web: ItemCounts) -> np.ndarray:
    """For each item, the log of how often good texts have it over how often they would if they were like the web.

    An item that neither is expected in the good texts nor found there says nothing: zero.
    """
    return np.log((good.texts + 1) / (good.n * web.texts / max(1, web.n) + 1))


def train_pu_model(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> LinearModel:
    """Fit on the good ones of at most `max_rows` labelled texts against unlabelled web text, then calibrate.

    The items of all texts are counted. The counts choose the features and their scale, and say of
    each item, rare ones too, whether good texts have it less often than the web. How much that and
    each frequent item weigh is fitted on the labelled rows and as many unlabelled ones.

    A fifth of the labelled texts is kept from all of this. It sets slope and offset of the
    log-odds, so that a fixed threshold fits texts that the model hasn't seen.
    """
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    chosen = chosen_labels(labels, "quality", max_rows)
    web, good = count_items(docs, chosen.where(~kept_back & (F.col("label") == 1)))
    labelled = labelled_sample(docs, labels, "quality", max_rows)
    mixed = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("quality")), "quality", max_rows)
    data = examples(labelled.where(~kept_back).unionByName(mixed.withColumn("label", F.lit(UNLABELLED))))
    unseen = examples(labelled.where(kept_back))
    prior = estimate_prior(np.concatenate([data.label[data.label != UNLABELLED], unseen.label]))
    slope = risk_slope(data.label == 1, data.label == UNLABELLED, prior)
    model = fit_linear(data, slope, counts=web, evidence=goodness(good, web))
    return calibrated(model, sample_margins(model, unseen), unseen.label)


def score_quality(docs: DataFrame, model: LinearModel, predict_at: float = PREDICT_AT) -> DataFrame:
    """score (0 to 1, higher is better) and predicted (1 from `predict_at`) for each row; a null text is empty."""

    def rows(batch: pa.RecordBatch) -> dict:
        score = list(map(model.probability, batch.column("text").to_pylist()))
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score,
                "predicted": [int(x >= predict_at) for x in score]}

    return map_texts(docs, "text", "doc_id long, held_out boolean, score double, predicted int", rows)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a model that has seen no label of the held-out fold."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(crc_remainder("doc_id", FOLDS) != HELD_OUT_FOLD)
    marked = docs.select("doc_id", "text", (crc_remainder("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"))
    return score_quality(marked, train_pu_model(docs, labels))
