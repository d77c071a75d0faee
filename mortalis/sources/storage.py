"""Where jobs keep their outputs: the shared folder the cluster names in
``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    When the session names none (a local run), one is set below the session's
    warehouse folder, so that ``DataFrame.checkpoint`` and the jobs' outputs
    have a home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        base = spark.conf.get("spark.sql.warehouse.dir")
        current = base.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared root."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
