"""Track record of customers and restaurants before each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import cancel_label
from cancelscope.operators.normalize import latest_order_lines


def earlier_counts(orders: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``<name>_orders`` and ``<name>_cancelled``: orders with the same ``key`` on earlier days.

    Orders are first counted per key and day, so a busy key has one row per day
    in the running sum.  A blank key has NULL counts.
    """
    known = orders.where(F.col("order_day").isNotNull() & (F.col(key) != ""))
    days = known.groupBy(key, "order_day").agg(F.count("*").alias("_n"), F.sum("cancelled").alias("_c"))
    before = Window.partitionBy(key).orderBy("order_day").rowsBetween(Window.unboundedPreceding, -1)
    running = days.select(
        F.col(key).alias("_key"),
        F.col("order_day").alias("_day"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias(f"{name}_orders"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("bigint").alias(f"{name}_cancelled"),
    )
    same = (F.col(key) == F.col("_key")) & (F.col("order_day") == F.col("_day"))
    return orders.join(running, same, "left").drop("_key", "_day")


def order_history(feed: DataFrame) -> DataFrame:
    """Per order (latest version): its customer's and its restaurant's orders and cancellations on earlier days."""
    lines = latest_order_lines(
        feed, ["order_id", "customer_id", "restaurant_name", "order_date", "delivery_status", "received_at", "source_row"]
    )
    orders = lines.select(
        "order_id",
        "customer_id",
        "restaurant_name",
        F.to_date(parse_mdy_date("order_date")).alias("order_day"),
        cancel_label("delivery_status", "words").alias("cancelled"),
    )
    both = earlier_counts(earlier_counts(orders, "customer_id", "customer"), "restaurant_name", "restaurant")
    return both.select(
        "order_id", "order_day", "customer_orders", "customer_cancelled", "restaurant_orders", "restaurant_cancelled"
    )
