"""Flags orders of the arriving feed that are likely to be cancelled."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import features
from cancelscope.operators.risk import RiskModel, fit_risk_model
from cancelscope.sources.tables import read_loaded_tables
from cancelscope.streaming.feed_stream import FILES_PER_BATCH, job_folder, read_feed_stream, run_to_end

# a missed cancellation costs as much as five false alarms
CUTOFF = 1 / 6
FLAG_SCHEMA = "order_id string, source_row bigint, received_at timestamp, score double, flagged int, batch bigint"
LINE_COLUMNS = (
    "source_row", "received_at", "gender", "city", "category", "payment_method", "order_date",
    "quantity", "price", "order_frequency", "loyalty_points",
)


def stored_model(spark: SparkSession, root: str, path: str) -> RiskModel:
    """The model kept in ``path``; if there is none yet, it is fitted to the loaded orders and kept."""
    try:
        row = spark.read.schema("model string").parquet(path).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    if row is None:
        tables = read_loaded_tables(spark, root)
        model = fit_risk_model(tables["orders"], tables["customers"])
        spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("append").parquet(path)
        return model
    return RiskModel.from_json(row["model"])


def flag_new_orders(batch: DataFrame, batch_id: int, model: RiskModel, path: str) -> None:
    """Scores the orders of a micro-batch that ``path`` doesn't hold yet, each at its first line.

    Earlier batches are read for their order ids only.  A batch that is run
    again after a stop replaces what it wrote.
    """
    first = (
        batch.where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(F.min_by(F.struct(*LINE_COLUMNS), "source_row").alias("line"))
        .select("order_id", "line.*")
    )
    if batch_id > 0:
        flagged = batch.sparkSession.read.schema(FLAG_SCHEMA).parquet(path)
        first = first.join(flagged.where(F.col("batch") < batch_id).select("order_id"), "order_id", "left_anti")
    scored = model.score(features.numeric_columns(first), ("order_id", "source_row", "received_at"))
    rows = scored.withColumns({"flagged": (F.col("score") >= CUTOFF).cast("int"), "batch": F.lit(batch_id).cast("bigint")})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def flag_risky_orders(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Learns from the loaded orders, then scores each order of the feed at its first line.

    The feed must arrive in the order of ``source_row``.  A later run with the
    same ``out`` goes on where the last one ended, with the same model.
    """
    out = out or job_folder(spark, "risk")
    model = stored_model(spark, root, f"{out}/model")

    def write(batch: DataFrame, batch_id: int) -> None:
        flag_new_orders(batch, batch_id, model, f"{out}/orders")

    run_to_end(read_feed_stream(spark, root, files_per_batch).writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return spark.read.schema(FLAG_SCHEMA).parquet(f"{out}/orders").drop("batch")
