"""Landing the feed: typed order lines, reloaded lines dropped, bad lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.casts import (
    decimal_text_ok,
    integer_text_ok,
    strict_bigint,
    strict_double,
)
from cancelscope.streaming.feed_stream import (
    FEED_SCHEMA,
    FILES_PER_BATCH,
    job_folder,
    read_feed_stream,
    run_to_end,
    store_new_lines,
)


def landing_verdicts(lines: DataFrame) -> DataFrame:
    """Typed lines with their landing verdict (``reason`` NULL when they land)."""
    blank_id = F.col("order_id").isNull() | (F.trim("order_id") == "")
    reason = (
        F.when(blank_id, F.lit("blank order_id"))
        .when(~integer_text_ok("quantity"), F.lit("quantity not an integer"))
        .when(~decimal_text_ok("price"), F.lit("price not a decimal number"))
    )
    return lines.select(
        "source_row",
        "order_id",
        "customer_id",
        "received_at",
        strict_bigint("quantity").alias("quantity"),
        strict_double("price").alias("price"),
        "delivery_status",
        F.col("quantity").alias("quantity_text"),
        F.col("price").alias("price_text"),
        reason.alias("reason"),
    )


def land_feed(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> str:
    """Lands the feed's new lines in ``out``; returns that folder (a new one if none is named).

    ``<out>/lines`` holds every line once: landed ones, and refused ones with
    the reason.  A later run with the same ``out`` goes on where the last ended.
    """
    out = out or job_folder(spark, "ingest")
    verdicts = landing_verdicts(read_feed_stream(spark, root, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_lines(batch, batch_id, f"{out}/lines")

    run_to_end(verdicts.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return out


LANDED_COLUMNS = ("source_row", "order_id", "customer_id", "received_at", "quantity", "price", "delivery_status")


def stream_ingest_feed(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Typed feed lines landed by the stream, each once (quarantined ones left out)."""
    # an empty feed leaves no file that says what the columns are
    schema = landing_verdicts(spark.createDataFrame([], FEED_SCHEMA)).schema
    lines = spark.read.schema(schema).parquet(f"{land_feed(spark, root, out, files_per_batch)}/lines")
    return lines.where("reason IS NULL").select(*LANDED_COLUMNS)


STREAM_INGEST_FEED_SQL = """
SELECT source_row, order_id, customer_id, received_at,
       CAST(trim(quantity) AS BIGINT) AS quantity, CAST(trim(price) AS DOUBLE) AS price, delivery_status
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY source_row) = 1)
WHERE order_id IS NOT NULL AND trim(order_id) <> ''
  AND coalesce(regexp_matches(trim(quantity), '^[+-]?[0-9]{1,18}$'), false)
  AND coalesce(regexp_matches(trim(price), '^[+-]?[0-9]+([.][0-9]+)?$'), false)
"""
