"""Make the order database keep its declared keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def judge_rows(rows: DataFrame, key: str) -> DataFrame:
    """The distinct ``rows`` with ``outcome`` and ``n``, how many rows are equal to each.

    One row per ``key`` is ``kept``, the smallest by its columns in their order,
    NULL first; further ones are a ``conflict``, and rows without a key have
    ``no_key``.  Rows that already have an outcome keep it.  Equal rows are
    counted before they meet the rest of their key.
    """
    if "outcome" not in rows.columns:
        rows = rows.withColumn("outcome", F.lit(None).cast("string"))
    columns = [c for c in rows.columns if c != "outcome"]
    distinct = rows.groupBy(*columns, "outcome").agg(F.count("*").alias("n"))
    row = F.struct(*columns)
    first = distinct.where("outcome IS NULL").groupBy(key).agg(F.min(row).alias("first"))
    outcome = (
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col(key).isNull(), "no_key")
        .when(row.eqNullSafe(F.col("first")), "kept")
        .otherwise("conflict")
    )
    return distinct.join(first, key, "left").select(*columns, outcome.alias("outcome"), "n")


def removed_rows(judged: DataFrame) -> DataFrame:
    """Removed rows with ``reason`` and ``n``, how many rows like this went for it.

    Of equal rows all but one are a ``repeat``, unless none of them could stay.
    """
    columns = [c for c in judged.columns if c not in ("outcome", "n")]
    lone = F.col("outcome").isin("kept", "conflict")
    reasons = F.array(
        F.struct(F.lit("repeat").alias("reason"), F.when(lone, F.col("n") - 1).otherwise(0).alias("n")),
        F.struct(
            F.col("outcome").alias("reason"),
            F.when(F.col("outcome") == "kept", 0).when(lone, 1).otherwise(F.col("n")).alias("n"),
        ),
    )
    return judged.select(*columns, F.inline(reasons)).where("n > 0")


def kept_rows(judged: DataFrame) -> DataFrame:
    return judged.where("outcome = 'kept'").drop("outcome", "n")


def settled_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders at the restaurant that keeps their restaurant's name, with the outcome
    ``no_parent`` where the customer or restaurant is missing.

    ``restaurants`` are those before the repair, ``customers`` may be either.
    """
    names = restaurants.where("restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL")
    smallest = names.groupBy("restaurant_name").agg(F.min("restaurant_id").alias("_kept_id"))
    moves = names.join(smallest, "restaurant_name").groupBy("restaurant_id").agg(F.min("_kept_id").alias("_kept_id"))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    joined = orders.join(moves, "restaurant_id", "left").join(known, "customer_id", "left")
    orphan = F.col("_kept_id").isNull() | F.col("_known").isNull()
    return joined.select(
        *[F.coalesce("_kept_id", c).alias(c) if c == "restaurant_id" else F.col(c) for c in orders.columns],
        F.when(orphan, "no_parent").alias("outcome"),
    )
