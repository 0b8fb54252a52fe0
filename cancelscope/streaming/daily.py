"""Daily order and cancellation counts from the arriving feed.

An order day D closes two days after it ends, at D + 3 days 00:00 UTC: a
line received before then is on time and counts towards the day, a line
received later is late and is counted apart (``n_late``).  Because lateness is
fixed by the line's own timestamps, a closed day's on-time counts can never
change.  Every micro-batch stores its new lines once and adds one row per
day to the running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import cancel_label
from cancelscope.streaming.feed_stream import FILES_PER_BATCH, job_folder, read_feed_stream, run_to_end, store_new_lines

CLOSE_AFTER_DAYS = 3
MICROS_PER_DAY = 86_400 * 1_000_000


def classified_lines(lines: DataFrame) -> DataFrame:
    """Lines with order day, label and on-time flag; lines without a day are left out."""
    day = F.to_date(parse_mdy_date("order_date"))
    close_at = (F.unix_date(day).cast("long") + F.lit(CLOSE_AFTER_DAYS)) * F.lit(MICROS_PER_DAY)
    return lines.select(
        "source_row",
        "received_at",
        day.alias("order_day"),
        cancel_label("delivery_status", "words").alias("cancelled"),
        (F.unix_micros("received_at") < close_at).alias("on_time"),
    ).where(F.col("order_day").isNotNull())


def day_counts(lines: DataFrame) -> DataFrame:
    """On-time lines, cancellations among them and late lines per order day."""
    return lines.groupBy("order_day").agg(
        F.count_if("on_time").alias("n_lines"),
        F.sum(F.when(F.col("on_time"), F.col("cancelled")).otherwise(0)).alias("n_cancelled"),
        F.count_if(~F.col("on_time")).alias("n_late"),
    )


def stream_daily_cancellations(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily counts once the stream has consumed the feed's files.

    ``<out>/lines`` keeps the lines, the late ones with ``on_time`` false, and
    ``<out>/days`` the counts that each micro-batch added.  A later run with
    the same ``out`` goes on where the last ended.
    """
    out = out or job_folder(spark, "daily")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new_lines(batch, batch_id, f"{out}/lines")
        day_counts(new).write.mode("overwrite").parquet(f"{out}/days/batch={batch_id}")

    lines = classified_lines(read_feed_stream(spark, root, files_per_batch))
    run_to_end(lines.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_lines", "n_cancelled", "n_late")]
    return spark.read.parquet(f"{out}/days").groupBy("order_day").agg(*sums)


STREAM_DAILY_CANCELLATIONS_SQL = """
WITH l AS (
  SELECT CAST(try_strptime(regexp_extract(order_date, '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE) AS d,
         received_at,
         CASE WHEN coalesce(lower(delivery_status) LIKE '%cancelled%', false)
                OR coalesce(lower(delivery_status) LIKE '%canceled%', false)
                OR coalesce(lower(delivery_status) LIKE '%failed%', false)
                OR coalesce(lower(delivery_status) LIKE '%rejected%', false) THEN 1 ELSE 0 END AS c
  FROM order_feed
  WHERE regexp_matches(order_date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  QUALIFY row_number() OVER (PARTITION BY source_row) = 1
), t AS (
  SELECT d, c, epoch_us(received_at) < (CAST(d - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000 AS on_time
  FROM l WHERE d IS NOT NULL
)
SELECT d AS order_day, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(c) FILTER (WHERE on_time), 0) AS BIGINT) AS n_cancelled,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS n_late
FROM t GROUP BY d
"""
