"""Parquet table access.

A data root is a folder holding one ``<name>.parquet`` per table: the flat
feed ``order_feed`` and the loaded database ``diners``, ``restaurants`` and
``food_orders``.  Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twenty text columns of a feed line, in file order.
FEED_TEXT_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "order_id",
    "gender",
    "age",
    "city",
    "signup_date",
    "order_frequency",
    "last_order_date",
    "loyalty_points",
    "churned",
    "order_date",
    "restaurant_name",
    "dish_name",
    "category",
    "quantity",
    "price",
    "payment_method",
    "rating",
    "rating_date",
    "delivery_status",
)

# Columns that describe where and when a line arrived.
FEED_ARRIVAL_COLUMNS: tuple[str, ...] = ("source_row", "feed_file", "received_at")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data root."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The flat order feed: arrival columns plus twenty text columns."""
    return read_table(spark, root, "order_feed")


def read_loaded_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The loaded order database as ``customers``, ``restaurants`` and ``orders``."""
    return {
        "customers": read_table(spark, root, "diners"),
        "restaurants": read_table(spark, root, "restaurants"),
        "orders": read_table(spark, root, "food_orders"),
    }
