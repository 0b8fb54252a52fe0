"""Normalize the flat order feed into customer, restaurant and order tables.

A feed line carries the customer's attributes, the restaurant's name and the
order itself.  The loader keeps the first line of each customer, numbers
restaurant names by first appearance and stores every line as an order with
the restaurant key in place of its name.  "First" means the smallest
``source_row``, the line number in arrival order, so the result does not
depend on how Spark partitions the feed.

Lines that share a ``source_row`` are copies of one line (a stretch of a
file loaded twice); they collapse wherever the result is per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.casts import strict_bigint, strict_double
from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import cancel_label
from cancelscope.operators.ordering import rank_by_value

CUSTOMER_COLUMNS = (
    "customer_id",
    "gender",
    "age",
    "city",
    "signup_date",
    "order_frequency",
    "last_order_date",
    "loyalty_points",
    "churned",
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "restaurant_id",
    "dish_name",
    "category",
    "order_date",
    "quantity",
    "price",
    "payment_method",
    "rating",
    "rating_date",
    "delivery_status",
)

# a restaurant table up to this size is sent to every task; what a row takes besides its name
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32


def distinct_lines(feed: DataFrame, key: str = "source_row") -> DataFrame:
    """One row per feed line: copies sharing ``key`` collapse to one."""
    return feed.dropDuplicates([key])


def build_customers(feed: DataFrame, order_by: str = "source_row") -> DataFrame:
    """One row per ``customer_id`` as written, attributes from its first line.

    ``order_frequency`` and ``loyalty_points`` become bigint (NULL when the
    text is not an integer).  A NULL id forms no row.  The first line is
    picked with ``min_by`` in a partially aggregated group-by, so a hot
    customer (a shared guest account) is reduced map-side before the shuffle.
    """
    attrs = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    first = (
        feed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by(F.struct(*attrs), F.col(order_by)).alias("a"))
    )
    return first.select(
        "customer_id",
        F.col("a.gender").alias("gender"),
        F.col("a.age").alias("age"),
        F.col("a.city").alias("city"),
        F.col("a.signup_date").alias("signup_date"),
        strict_bigint(F.col("a.order_frequency")).alias("order_frequency"),
        F.col("a.last_order_date").alias("last_order_date"),
        strict_bigint(F.col("a.loyalty_points")).alias("loyalty_points"),
        F.col("a.churned").alias("churned"),
    )


def build_restaurants(feed: DataFrame, order_by: str = "source_row", start: int = 1) -> DataFrame:
    """Distinct restaurant names numbered ``start``.. in order of first appearance.

    Names are compared exactly as written; NULL forms no row.  The names are
    reduced by a partially aggregated group-by over the feed, then numbered
    by ranges of first appearance in parallel (no single-task window).
    """
    first_seen = (
        feed.where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(F.min(order_by).alias("_first"))
    )
    ranked = rank_by_value(first_seen, ["_first", "restaurant_name"], "_n")
    return ranked.select(
        (F.col("_n") + F.lit(start - 1)).cast("bigint").alias("restaurant_id"),
        "restaurant_name",
    )


def typed_order_columns(lines: DataFrame) -> list:
    """The order columns of feed lines with numbers cast (unparsable text gives NULL)."""
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("restaurant_id"),
        F.col("dish_name"),
        F.col("category"),
        F.col("order_date"),
        strict_bigint("quantity").alias("quantity"),
        strict_double("price").alias("price"),
        F.col("payment_method"),
        strict_double("rating").alias("rating"),
        F.col("rating_date"),
        F.col("delivery_status"),
    ]


def build_orders(feed: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One order row per distinct feed line with ``restaurant_id`` for its name.

    The restaurants are measured first.  Up to ``BROADCAST_BYTES`` they go to
    every task, so the feed isn't shuffled by name; beyond that both sides
    are, and adaptive execution splits hot names.  A NULL name gets a NULL key.
    """
    held = restaurants.agg(F.sum(F.octet_length("restaurant_name") + ROW_BYTES)).first()[0] or 0
    side = F.broadcast(restaurants) if held <= BROADCAST_BYTES else restaurants
    joined = distinct_lines(feed).join(side, on="restaurant_name", how="left")
    return joined.select(F.col("source_row"), *typed_order_columns(joined))


def latest_order_versions(feed: DataFrame) -> DataFrame:
    """Latest line of each order and the number of distinct lines it appears on.

    The latest line has the greatest ``received_at``, ties broken by the
    greatest ``source_row``.  NULL and '' order ids are left out.  Copies of a
    line collapse first, so the second aggregate counts lines instead of
    keeping sets of them; both combine before their shuffle.
    """
    keyed = feed.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    lines = keyed.groupBy("order_id", "source_row").agg(
        F.max(F.struct("received_at", "delivery_status")).alias("v")
    )
    latest = lines.groupBy("order_id").agg(
        F.max(F.struct("v.received_at", "source_row", "v.delivery_status")).alias("l"),
        F.count("source_row").alias("n_lines"),
    )
    return latest.select(
        "order_id",
        F.col("l.source_row").alias("source_row"),
        F.col("l.received_at").alias("received_at"),
        F.col("l.delivery_status").alias("delivery_status"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )


def latest_order_lines(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The whole latest line (selected ``columns``) of each non-blank order id."""
    keyed = feed.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    others = [c for c in columns if c != "order_id"]
    latest = keyed.groupBy("order_id").agg(
        F.max_by(F.struct(*others), F.struct("received_at", "source_row")).alias("l")
    )
    return latest.select("order_id", *[F.col(f"l.{c}").alias(c) for c in others])


def customer_order_summary(feed: DataFrame) -> DataFrame:
    """Per customer: orders, cancellations and order-date range against the stated frequency.

    Orders are the latest versions; each is credited to the customer of its
    latest line.  ``stated_frequency`` is the order frequency the customer's
    first line claims, for comparison with ``n_orders``.
    """
    latest = latest_order_lines(
        feed, ["order_id", "customer_id", "order_date", "delivery_status", "source_row"]
    ).where(F.col("customer_id").isNotNull())
    per_customer = latest.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        F.sum(cancel_label("delivery_status", "words")).cast("bigint").alias("n_cancelled"),
        F.min(parse_mdy_date("order_date")).alias("first_order"),
        F.max(parse_mdy_date("order_date")).alias("last_order"),
    )
    stated = build_customers(feed).select(
        "customer_id", F.col("order_frequency").alias("stated_frequency")
    )
    return per_customer.join(stated, on="customer_id", how="left").select(
        "customer_id",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        "n_cancelled",
        "first_order",
        "last_order",
        "stated_frequency",
    )
