"""The feed as a stream, the running of a stream to its end, and the log of new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cancelscope.sources.scratch import scratch_dir
from cancelscope.sources.tables import FEED_TEXT_COLUMNS

FEED_SCHEMA = StructType(
    [
        StructField("source_row", LongType()),
        StructField("feed_file", StringType()),
        StructField("received_at", TimestampType()),
        *[StructField(c, StringType()) for c in FEED_TEXT_COLUMNS],
    ]
)
FILES_PER_BATCH = 200
# lines that one task writes of a day of arrival
LINES_PER_FILE = 500_000


def read_feed_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The feed's Parquet files as a stream of lines, as they arrive.

    The feed may be one file, several, or a folder that files land in.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{root.rstrip('/')}/order_feed*.parquet")
    )


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's checkpoint and outputs, under the checkpoint dir."""
    return f"{scratch_dir(spark)}/{name}"


def run_to_end(writer, checkpoint: str) -> None:
    """Starts the query on the files present, waits until it has consumed them."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def store_new_lines(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Adds the lines of a micro-batch that ``path`` doesn't hold yet, and returns them.

    Copies of a line have the same received_at, so each is looked for among the
    lines of its day of arrival only, however late it comes.  That takes no
    state, and a batch that is run again after a stop replaces what it wrote.
    A day with many lines is written by several tasks.
    """
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["source_row"]).withColumns(
        {"arrived": F.to_date("received_at"), "batch": F.lit(batch_id).cast("bigint")}
    )
    schema = lines.schema
    days = {r["arrived"]: r["count"] for r in batch.groupBy(F.to_date("received_at").alias("arrived")).count().collect()}
    if batch_id > 0:
        earlier = spark.read.schema(schema).parquet(path)
        earlier = earlier.where(F.col("arrived").isin(list(days)) & (F.col("batch") < batch_id)).select("source_row")
        lines = lines.join(earlier, "source_row", "left_anti")
    parts = 1 + max(days.values(), default=0) // LINES_PER_FILE
    dealt = lines.repartition("arrived", F.pmod(F.xxhash64("source_row"), F.lit(parts))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    dealt.partitionBy("batch", "arrived").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") == batch_id)
