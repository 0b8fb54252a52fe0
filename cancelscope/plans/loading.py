"""Load jobs: build the order database from a feed, and merge a feed into it.

The build is strict: a cell that does not cast, or an order id on two
different lines, rejects the whole feed before anything is written.  The
merge is an upsert: the latest feed line of an order replaces the loaded
row, new customers and restaurant names are appended.

Both change all their tables at once.  Every load writes its rows aside, under
a load id of its own, and is published by adding one row to the table ``loads``.
Readers use views that show the rows of the last published load only, so a load
that stops halfway changes nothing for them.  Rows of earlier loads stay in the
tables ``<name>_loads``, in partitions that the owner may drop.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.casts import strict_bigint, strict_double
from cancelscope.operators import normalize, profile, validate
from cancelscope.operators.ordering import rank_by_value
from cancelscope.sources.scratch import scratch_dir
from cancelscope.sources.tables import read_feed, read_loaded_tables, read_table


class FeedRejected(ValueError):
    """The feed breaks the strict load rules; nothing was written."""


def check_strict_load(feed: DataFrame) -> None:
    """Raises :class:`FeedRejected` when any cell fails a strict cast or an
    order id sits on two distinct lines."""
    failures = profile.cast_failures(feed)
    n_bad = failures.count()
    repeated = (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("source_row").alias("n"))
        .where(F.col("n") > 1)
    )
    n_repeated = repeated.count()
    if n_bad or n_repeated:
        examples = [tuple(r) for r in failures.limit(5).collect()]
        raise FeedRejected(
            f"feed rejected: {n_bad} cell(s) fail strict casts (for example {examples}); "
            f"{n_repeated} order id(s) appear on more than one line"
        )


def fresh_database(spark: SparkSession, name: str) -> str:
    """Creates a database with a name of its own, stored under the checkpoint folder."""
    folder = scratch_dir(spark)
    database = f"{name}_{folder[-32:]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return database


class Load:
    """One load into a database of the session's catalog: stage all tables, then publish them.

    ``measured`` has, per staged table, its row count and the checks that were
    asked for, observed while the rows were written.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark, self.database, self.load_id = spark, database, uuid.uuid4().hex
        self.measured: dict[str, dict[str, int]] = {}

    def stage(self, name: str, df: DataFrame, checks: Sequence[Column] = ()) -> DataFrame:
        """Writes the rows of one table where readers don't see them yet, and reads them back."""
        observed = Observation()
        rows = df.observe(observed, F.count(F.lit(1)).alias("n"), *checks).withColumn("load_id", F.lit(self.load_id))
        rows.write.mode("append").partitionBy("load_id").saveAsTable(f"{self.database}.{name}_loads")
        self.measured[name] = observed.get
        return self.spark.table(f"{self.database}.{name}_loads").where(F.col("load_id") == self.load_id).drop("load_id")

    def publish(self) -> dict[str, DataFrame]:
        """Shows the staged tables to readers, all by writing one row."""
        loads = f"{self.database}.loads"
        number = 1
        if self.spark.catalog.tableExists(loads):
            number += self.spark.table(loads).agg(F.max("number")).first()[0]
        row = self.spark.createDataFrame([(number, self.load_id)], "number int, load_id string")
        row.coalesce(1).write.mode("append").saveAsTable(loads)
        for name in self.measured:
            self._show(name)
        return {name: self.spark.table(f"{self.database}.{name}") for name in self.measured}

    def _show(self, name: str) -> None:
        """Creates the view of a table at its first load; a plain table in its place is renamed."""
        place = f"{self.database}.{name}"
        if self.spark.catalog.tableExists(place):
            if self.spark.catalog.getTable(place).tableType == "VIEW":
                return
            self.spark.sql(f"ALTER TABLE {place} RENAME TO {place}_before_{self.load_id}")
        columns = ", ".join(f"`{c}`" for c in self.spark.table(f"{place}_loads").columns if c != "load_id")
        self.spark.sql(
            f"CREATE VIEW {place} AS SELECT {columns} FROM {place}_loads WHERE load_id = "
            f"(SELECT max_by(load_id, struct(number, load_id)) FROM {self.database}.loads)"
        )


def build_database(feed: DataFrame, database: str) -> Load:
    """Checks the feed and replaces customers, restaurants and orders of ``database``.

    A refused feed writes nothing.  The returned load has the tables' row counts
    and the field checks of the orders, without another scan.
    """
    check_strict_load(feed)
    load = Load(feed.sparkSession, database)
    restaurants = load.stage("restaurants", normalize.build_restaurants(feed))
    load.stage("customers", normalize.build_customers(feed))
    load.stage("orders", normalize.build_orders(feed, restaurants), validate.field_check_counts())
    load.publish()
    return load


def build_order_database(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Whole strict load of the clean export into ``database`` (a new one if none is named).

    Returns (table_name, n), the row count of each table.
    """
    load = build_database(read_table(spark, root, "order_export"), database or fresh_database(spark, "orders"))
    counts = [(name, load.measured[name]["n"]) for name in ("customers", "restaurants", "orders")]
    return spark.createDataFrame(counts, "table_name string, n bigint")


# --------------------------------------------------------------------- merge


def _non_blank(col: str):
    return F.col(col).isNotNull() & (F.trim(col) != "")


def new_restaurants(feed: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Feed restaurants whose exact name isn't loaded, numbered above the current
    maximum by first appearance in the feed."""
    top = restaurants.agg(F.coalesce(F.max("restaurant_id"), F.lit(0))).scalar()
    first_seen = (
        feed.where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(F.min("source_row").alias("_first"))
        .join(restaurants, on="restaurant_name", how="left_anti")
    )
    return rank_by_value(first_seen, ["_first", "restaurant_name"], "_n").select(
        (F.col("_n") + top).cast("bigint").alias("restaurant_id"), "restaurant_name"
    )


def merged_restaurants(feed: DataFrame, restaurants: DataFrame) -> DataFrame:
    """All loaded restaurants, repeated names included, and the feed's new ones."""
    return restaurants.select("restaurant_id", "restaurant_name").unionByName(new_restaurants(feed, restaurants))


def restaurant_ids(restaurants: DataFrame) -> DataFrame:
    """The smallest id of each restaurant name."""
    return (
        restaurants.where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(F.min("restaurant_id").alias("restaurant_id"))
    )


def merged_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Loaded customers plus feed customers they lack (the customer's first line)."""
    fresh = normalize.build_customers(feed).join(
        customers.select("customer_id").distinct(), on="customer_id", how="left_anti"
    )
    return customers.unionByName(fresh)


MERGED_COLUMNS = (
    "order_id",
    "customer_id",
    "restaurant_id",
    "order_date",
    "quantity",
    "price",
    "payment_method",
    "rating",
    "delivery_status",
)
# further columns of the orders table
DETAIL_COLUMNS = ("dish_name", "category", "rating_date")


def merge_orders(feed: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per non-blank order id: the latest feed line, else a loaded row.

    ``restaurants`` holds every name of the feed.
    """
    ids = restaurant_ids(restaurants)
    latest = normalize.latest_order_lines(
        feed.where(_non_blank("order_id")),
        ["order_id", "customer_id", "restaurant_name", "order_date", "quantity", "price",
         "payment_method", "rating", "delivery_status", "source_row", "received_at", *DETAIL_COLUMNS],
    )
    from_feed = latest.join(ids, on="restaurant_name", how="left").select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "order_date",
        strict_bigint("quantity").alias("quantity"),
        strict_double("price").alias("price"),
        "payment_method",
        strict_double("rating").alias("rating"),
        "delivery_status",
        *DETAIL_COLUMNS,
        F.lit("feed").alias("source"),
    )
    others = [c for c in (*MERGED_COLUMNS, *DETAIL_COLUMNS) if c != "order_id"]
    loaded = (
        orders.where(_non_blank("order_id"))
        .groupBy("order_id")
        .agg(F.min(F.struct(*others)).alias("o"))
        .select("order_id", *[F.col(f"o.{c}").alias(c) for c in others])
        .join(from_feed.select("order_id"), on="order_id", how="left_anti")
        .withColumn("source", F.lit("table"))
    )
    return from_feed.unionByName(loaded)


def merge_feed(feed: DataFrame, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Writes the merged customers, restaurants and orders to ``database``; returns the orders.

    ``tables`` may come from ``database`` itself.  Merging the same feed into the
    result again changes no customer, restaurant or order.
    """
    load = Load(feed.sparkSession, database)
    restaurants = load.stage("restaurants", merged_restaurants(feed, tables["restaurants"]))
    load.stage("customers", merged_customers(feed, tables["customers"]))
    load.stage("orders", merge_orders(feed, tables["orders"], restaurants))
    return load.publish()["orders"]


def merge_feed_into_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Upserts the feed into the loaded tables, written to ``database`` (a new one if
    none is named); returns the merged orders."""
    target = database or fresh_database(spark, "merged")
    merged = merge_feed(read_feed(spark, root), read_loaded_tables(spark, root), target)
    return merged.select(*MERGED_COLUMNS, "source")


MERGE_FEED_INTO_TABLES_SQL = """
WITH known AS (SELECT restaurant_name, min(restaurant_id) AS restaurant_id FROM restaurants
               WHERE restaurant_name IS NOT NULL GROUP BY 1),
fresh AS (SELECT restaurant_name,
                 (SELECT coalesce(max(restaurant_id), 0) FROM restaurants)
                   + row_number() OVER (ORDER BY first_row, restaurant_name) AS restaurant_id
          FROM (SELECT restaurant_name, min(source_row) AS first_row FROM order_feed
                WHERE restaurant_name IS NOT NULL GROUP BY 1) f
          WHERE restaurant_name NOT IN (SELECT restaurant_name FROM known)),
ids AS (SELECT * FROM known UNION ALL SELECT * FROM fresh),
latest AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL AND trim(order_id) <> ''
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_row DESC) = 1),
from_feed AS (
  SELECT l.order_id, l.customer_id, CAST(i.restaurant_id AS BIGINT) AS restaurant_id, l.order_date,
         CASE WHEN regexp_matches(trim(l.quantity), '^[+-]?[0-9]{1,18}$') THEN CAST(trim(l.quantity) AS BIGINT) END AS quantity,
         CASE WHEN regexp_matches(trim(l.price), '^[+-]?[0-9]+([.][0-9]+)?$') THEN CAST(trim(l.price) AS DOUBLE) END AS price,
         l.payment_method,
         CASE WHEN regexp_matches(trim(l.rating), '^[+-]?[0-9]+([.][0-9]+)?$') THEN CAST(trim(l.rating) AS DOUBLE) END AS rating,
         l.delivery_status, 'feed' AS source
  FROM latest l LEFT JOIN ids i ON l.restaurant_name = i.restaurant_name)
SELECT * FROM from_feed
UNION ALL
SELECT order_id, customer_id, restaurant_id, order_date, quantity, price, payment_method,
       rating, delivery_status, 'table'
FROM (SELECT * FROM food_orders WHERE order_id IS NOT NULL AND trim(order_id) <> ''
      QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS FIRST, restaurant_id NULLS FIRST, order_date NULLS FIRST,
                 quantity NULLS FIRST, price NULLS FIRST, payment_method NULLS FIRST,
                 rating NULLS FIRST, delivery_status NULLS FIRST) = 1) t
WHERE order_id NOT IN (SELECT order_id FROM from_feed)
"""
