"""Session conventions shared by every job: UTC times and a shared scratch folder.

All stored times are UTC instants, and labels, calendar days and offsets must be computed
in UTC whatever the cluster default is, so jobs pin the session time zone.

Jobs that write (merges, quarantines, logs, streaming state) put their tables in a fresh
folder under the cluster's shared checkpoint folder (`spark.checkpoint.dir`). Only a local
session with no such setting gets a folder of its own under the system temporary folder;
on a cluster the setting is required, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so date labels and calendar days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(CHECKPOINT_CONF, None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its state"
                )
            current = tempfile.mkdtemp(prefix="candlekeep-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/candlekeep/{job}/{uuid.uuid4().hex}"
