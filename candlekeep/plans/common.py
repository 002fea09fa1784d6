"""Shared set-up of the jobs in this package: UTC session, table reads, run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekeep.session import ensure_utc, new_run_dir
from candlekeep.sources.tables import read_table


class Tables:
    """Reads the tables of one table folder with their declared schemas, in a UTC session."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def run_dir(self, job: str) -> str:
        return new_run_dir(self.spark, job)
