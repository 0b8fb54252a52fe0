"""Storage and join helpers of the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# a lookup table with at most this many values (8 bytes each, or a short text) is
# broadcast to every task
BROADCAST_VALUES = 4_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``.

    Only where that setting is missing (a single-machine session) a temporary
    folder is set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if folder:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
        return folder.rstrip("/")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder as Parquet and read back.

    Later stages read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, values: Column | int = 1, limit: int = BROADCAST_VALUES) -> DataFrame:
    """``df`` with a broadcast hint if its rows hold at most ``limit`` values in all.

    ``values`` says how many a row holds (for arrays, their length).  They are
    counted first, so give a stored or cheap table.  A larger one is returned
    as it is and joined by shuffle, where adaptive execution splits skewed keys.
    """
    held = df.agg(F.sum(values if isinstance(values, Column) else F.lit(values))).first()[0]
    return F.broadcast(df) if (held or 0) <= limit else df
