"""From raw documents to packed training rows: drop poor and toxic texts and near copies, then pack.

Each stage takes (spark, docs, folder) and works on all that the one before it kept. Stages
hand over Parquet, so a failed run can start again from the last stage that finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm.common import landed, table
from candlekeep.llm.packing import TOKENIZER, pack_documents
from candlekeep.llm.quality_rules import passes_rules
from candlekeep.llm.simhash import one_per_group
from candlekeep.llm.tokens import tokenizer_file
from candlekeep.llm.toxicity import without_toxic


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the text limits and the quality classifier."""
    return passes_rules(docs, table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that aren't toxic."""
    return without_toxic(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token ids in training rows of fixed capacity."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
