"""Repair job: an order database without broken keys or references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import repair
from cancelscope.plans.loading import Load, fresh_database
from cancelscope.sources.tables import read_loaded_tables

# why rows may go, for each table
REASONS = {
    "customers": ("repeat", "conflict"),
    "restaurants": ("repeat", "conflict"),
    "orders": ("repeat", "conflict", "no_parent"),
}


def repair_database(tables: dict[str, DataFrame], database: str) -> Load:
    """Writes the repaired ``tables`` to ``database`` and, beside each, ``<name>_removed``.

    All six are published together.  The removed rows have their ``reason`` and
    the number of equal rows that went for it.
    """
    customers, restaurants, orders = (tables[name] for name in ("customers", "restaurants", "orders"))
    spark = customers.sparkSession
    load = Load(spark, database)
    judged = {
        "customers": repair.judge_rows(customers, "customer_id"),
        "restaurants": repair.judge_rows(restaurants, "restaurant_name"),
        "orders": repair.judge_rows(repair.settled_orders(orders, customers, restaurants), "order_id"),
    }
    for name, rows in judged.items():
        rows.persist()
        load.stage(name, repair.kept_rows(rows))
        counts = [
            F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0)).alias(r)
            for r in (*REASONS[name], "no_key")
        ]
        load.stage(f"{name}_removed", repair.removed_rows(rows), counts)
        rows.unpersist()
    load.publish()
    return load


REPAIR_ORDER_DATABASE_SQL = """
WITH moves AS (
  SELECT restaurant_id, min(restaurant_id) OVER (PARTITION BY restaurant_name) AS kept_id FROM restaurants),
moved AS (
  SELECT o.* REPLACE (m.kept_id AS restaurant_id) FROM food_orders o
  JOIN (SELECT DISTINCT * FROM moves) m ON o.restaurant_id = m.restaurant_id
  WHERE o.customer_id IN (SELECT customer_id FROM diners)),
sizes AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM diners) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM diners)) AS n_distinct,
         (SELECT count(DISTINCT customer_id) FROM diners) AS n_keys
  UNION ALL
  SELECT 'restaurants', (SELECT count(*) FROM restaurants), (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurants)),
         (SELECT count(DISTINCT restaurant_name) FROM restaurants)
  UNION ALL
  SELECT 'orders', (SELECT count(*) FROM moved), (SELECT count(*) FROM (SELECT DISTINCT * FROM moved)),
         (SELECT count(DISTINCT order_id) FROM moved))
SELECT table_name, 'kept' AS outcome, n_keys AS n FROM sizes
UNION ALL SELECT table_name, 'repeat', n_rows - n_distinct FROM sizes
UNION ALL SELECT table_name, 'conflict', n_distinct - n_keys FROM sizes
UNION ALL SELECT 'orders', 'no_parent', (SELECT count(*) FROM food_orders) - (SELECT count(*) FROM moved)
"""


def repair_order_database(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Repairs the loaded tables into ``database`` (a new one if none is named).

    Returns (table_name, outcome, n): rows kept and rows removed for each reason.
    Rows without a key, if there are any, have the outcome ``no_key``.
    """
    load = repair_database(read_loaded_tables(spark, root), database or fresh_database(spark, "repaired"))
    counts = []
    for name, reasons in REASONS.items():
        removed = load.measured[f"{name}_removed"]
        counts.append((name, "kept", load.measured[name]["n"]))
        counts += [(name, reason, removed[reason]) for reason in reasons]
        if removed["no_key"]:
            counts.append((name, "no_key", removed["no_key"]))
    return spark.createDataFrame(counts, "table_name string, outcome string, n bigint")
