"""Folders for files that a job writes while it runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder under the session's checkpoint directory for model files.

    On a cluster this must be shared storage, so it comes from
    ``spark.checkpoint.dir``; a local session without one gets a temporary
    folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for model files")
        base = tempfile.mkdtemp(prefix="cancelscope-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/models-{uuid.uuid4().hex}"
