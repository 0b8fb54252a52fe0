"""Continuously maintained cancellation rate per city over the latest order versions.

A stateful step remembers the latest line of each order id.  When a newer line
of an order arrives it emits a retraction of the old version (-1 order, -label)
and the new version (+1, +label); a streaming aggregation sums these deltas per city.  Repeated and superseded lines never count
twice, and the state is checkpointed, so a restart resumes exactly.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cancelscope.functions.labels import cancel_label
from cancelscope.streaming.feed_stream import FILES_PER_BATCH, job_folder, read_feed_stream, run_to_end

DELTA_SCHEMA = "city string, d_orders long, d_cancelled long"
# keeps the state of all orders on disk rather than in executor memory
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# orders share a state by the hash of their id, so that a call handles many orders
ORDER_GROUPS = 1024
STATE_SCHEMA = "orders binary"
VERSION_COLUMNS = ["order_id", "ts", "source_row", "city", "label"]


def latest_version_deltas():
    """The stateful function: per group of orders, retract stored versions when newer
    lines arrive and emit the newest ones.  Built in a closure so that it ships to
    Python workers by value.

    Versions superseded within one micro-batch would add and retract each other,
    so only the net change is emitted, summed per city.  Each arriving chunk is
    reduced to the latest line of each order, so an order with very many lines
    keeps only one line in memory."""

    schema = pa.schema(
        [("order_id", pa.string()), ("ts", pa.int64()), ("source_row", pa.int64()), ("city", pa.string()), ("label", pa.int64())]
    )

    def latest(lines):
        return lines.sort_values(["order_id", "ts", "source_row"], kind="stable").drop_duplicates("order_id", keep="last")

    def step(key, batches, state):
        stored = pd.DataFrame(columns=VERSION_COLUMNS)
        if state.exists:
            stored = pa.ipc.open_stream(state.get[0]).read_pandas()
        fresh = None
        for pdf in batches:
            if not pdf.empty:
                lines = pdf[VERSION_COLUMNS]
                fresh = latest(lines if fresh is None else pd.concat([fresh, lines]))
        out = pd.DataFrame(columns=["city", "d_orders", "d_cancelled"])
        if fresh is not None:
            # a stored version comes last among equals and stays
            both = fresh.assign(new=True)
            if len(stored):
                both = latest(pd.concat([both, stored.assign(new=False)]))
            added = both[both["new"]]
            retracted = stored[stored["order_id"].isin(added["order_id"])]
            if len(added):
                changes = pd.concat([added.assign(n=1), retracted.assign(n=-1)]) if len(retracted) else added.assign(n=1)
                changes = changes.assign(c=changes["n"] * changes["label"])
                sums = changes.groupby("city", dropna=False)[["n", "c"]].sum().reset_index()
                out = sums.set_axis(["city", "d_orders", "d_cancelled"], axis=1)
                out["city"] = out["city"].astype(object).where(out["city"].notna(), None)
                table = pa.Table.from_pandas(both[VERSION_COLUMNS], schema, preserve_index=False)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, schema) as writer:
                    writer.write_table(table)
                state.update((sink.getvalue().to_pybytes(),))
        yield out

    return step


def city_rate_stream(lines: DataFrame) -> DataFrame:
    keyed = lines.where(F.col("order_id").isNotNull() & (F.col("order_id") != "")).select(
        F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias("orders"),
        "order_id",
        F.unix_micros("received_at").alias("ts"),
        "source_row",
        "city",
        cancel_label("delivery_status", "words").cast("long").alias("label"),
    )
    deltas = keyed.groupBy("orders").applyInPandasWithState(
        latest_version_deltas(), DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return deltas.groupBy("city").agg(
        F.sum("d_orders").alias("n_orders"), F.sum("d_cancelled").alias("n_cancelled")
    )


def stream_rate_by_city(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Rates per city once the stream has consumed the feed's files.

    State and rates are kept in ``out`` (a new folder if none is named); a
    later run with the same ``out`` goes on where the last ended.
    """
    out = out or job_folder(spark, "city-rates")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rates")

    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, STATE_STORE)
    try:
        rates = city_rate_stream(read_feed_stream(spark, root, files_per_batch))
        run_to_end(rates.writeStream.outputMode("complete").foreachBatch(write), f"{out}/_checkpoint")
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    rates = spark.read.parquet(f"{out}/rates").where(F.col("n_orders") > 0)
    return rates.select(
        "city",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("n_cancelled").cast("bigint").alias("n_cancelled"),
        (F.col("n_cancelled") / F.col("n_orders")).cast("double").alias("rate"),
    )


STREAM_RATE_BY_CITY_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(c) AS BIGINT) AS n_cancelled,
       sum(c) / count(*) AS rate
FROM (SELECT city, CASE WHEN coalesce(lower(delivery_status) LIKE '%cancelled%', false)
                          OR coalesce(lower(delivery_status) LIKE '%canceled%', false)
                          OR coalesce(lower(delivery_status) LIKE '%failed%', false)
                          OR coalesce(lower(delivery_status) LIKE '%rejected%', false) THEN 1 ELSE 0 END AS c
      FROM order_feed WHERE order_id IS NOT NULL AND order_id <> ''
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_row DESC) = 1)
GROUP BY city
"""
