"""Validation of a loaded order database (customers, restaurants, orders).

Each check returns its findings as rows, so an empty result means the check
passed; checks never stop a job.  Dirty data is expected: repeated rows,
orphaned foreign keys, NULL keys and statuses outside the known set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delivery statuses the order database expects, in lower case.
KNOWN_STATUSES = ("delivered", "delayed", "cancelled", "canceled", "failed", "rejected")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n) for each table, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, out: str = "order_id") -> DataFrame:
    """Child rows (repeats kept) whose ``key`` matches no parent row; NULL keys count.

    The parent side is reduced to its distinct keys before the anti join, so
    a key repeated in the parent never multiplies work.
    """
    parents = parent.where(F.col(key).isNotNull()).select(key).distinct()
    return child.join(parents, on=key, how="left_anti").select(out)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, n) for keys held by two or more rows (NULL keys are not reported)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") > 1)
    )


def field_check_counts() -> list[Column]:
    """The aggregates of :func:`field_checks`, which can also be observed while orders are written."""
    return [
        F.count_if(F.col("price").isNull() | (F.col("price") <= 0)).cast("bigint").alias("bad_price"),
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0))
        .cast("bigint")
        .alias("bad_quantity"),
        F.count_if(F.col("payment_method").isNull()).cast("bigint").alias("null_payment_method"),
        F.count_if(F.col("delivery_status").isNull()).cast("bigint").alias("null_delivery_status"),
    ]


def field_checks(orders: DataFrame) -> DataFrame:
    """One row of counts: unusable price and quantity (NULL or <= 0), NULL payment and status."""
    return orders.agg(*field_check_counts())


def unexpected_values(
    df: DataFrame, col: str = "delivery_status", allowed: tuple[str, ...] = KNOWN_STATUSES
) -> DataFrame:
    """Distinct values as written whose lower case is not in ``allowed``; NULL is skipped."""
    return (
        df.where(F.col(col).isNotNull() & ~F.lower(F.col(col)).isin(*allowed))
        .select(col)
        .distinct()
    )


def _rows_where(condition: Column, n: str) -> Column:
    """Sum of the row counts ``n`` of the keys that meet a condition."""
    return F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0)).cast("bigint")


def _rows_per_value(df: DataFrame, col: str, n: str = "n") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(n))


def _link_violations(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row: parent rows with a NULL or shared key, child rows without key, orphans.

    Both tables are reduced to one row per key before they meet, so a hot
    key costs no more than another and each table is read once.
    """
    both = _rows_per_value(parent, key, "held").join(_rows_per_value(child, key, "used"), key, "full")
    no_key = F.col(key).isNull()
    return both.agg(
        _rows_where(no_key | (F.col("held") > 1), "held").alias("parent_key"),
        _rows_where(no_key, "used").alias("null_key"),
        _rows_where(~no_key & F.col("held").isNull(), "used").alias("orphans"),
    )


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of each declared rule of the order database, zero counts included."""
    customers, restaurants, orders = (
        tables["customers"],
        tables["restaurants"],
        tables["orders"],
    )
    named = F.col("restaurant_name").isNotNull()
    names = _rows_per_value(restaurants, "restaurant_name").agg(
        _rows_where(named & (F.col("n") > 1), "n").alias("shared"),
        _rows_where(~named, "n").alias("null_name"),
    )
    order_ids = _rows_per_value(orders, "order_id").agg(
        _rows_where(F.col("order_id").isNull() | (F.col("n") > 1), "n").alias("order_key")
    )
    # per one-row result: (column, table, rule)
    checks = [
        (
            _link_violations(customers, orders, "customer_id"),
            ("parent_key", "customers", "primary_key"),
            ("null_key", "orders", "not_null_customer_id"),
            ("orphans", "orders", "fk_customer"),
        ),
        (
            _link_violations(restaurants, orders, "restaurant_id"),
            ("parent_key", "restaurants", "primary_key"),
            ("null_key", "orders", "not_null_restaurant_id"),
            ("orphans", "orders", "fk_restaurant"),
        ),
        (names, ("shared", "restaurants", "unique_name"), ("null_name", "restaurants", "not_null_name")),
        (order_ids, ("order_key", "orders", "primary_key")),
    ]
    parts = [
        found.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(rule).alias("rule"),
                            F.col(column).alias("violations"),
                        )
                        for column, table, rule in rules
                    ]
                )
            )
        )
        for found, *rules in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check in one long result of (check_name, item, n)."""
    customers, restaurants, orders = (
        tables["customers"],
        tables["restaurants"],
        tables["orders"],
    )

    def rows(check: str, df: DataFrame, item: str, n) -> DataFrame:
        n_col = F.col(n) if isinstance(n, str) else F.lit(n)
        return df.select(
            F.lit(check).alias("check_name"),
            F.col(item).cast("string").alias("item"),
            n_col.cast("bigint").alias("n"),
        )

    counts = table_counts(
        {"customers": customers, "restaurants": restaurants, "orders": orders}
    )
    fields = field_checks(orders)
    field_rows = fields.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("item"), F.col(c).alias("n"))
                    for c in fields.columns
                ]
            )
        ).alias("f")
    ).select("f.item", "f.n")
    parts = [
        rows("row_count", counts, "table_name", "n"),
        rows("orphan_customer", orphan_rows(orders, customers, "customer_id"), "order_id", 1),
        rows("orphan_restaurant", orphan_rows(orders, restaurants, "restaurant_id"), "order_id", 1),
        rows("duplicate_customer_id", duplicate_keys(customers, "customer_id"), "customer_id", "n"),
        rows("duplicate_order_id", duplicate_keys(orders, "order_id"), "order_id", "n"),
        rows("field_check", field_rows, "item", "n"),
        rows("unexpected_status", unexpected_values(orders), "delivery_status", 1),
    ]
    return reduce(DataFrame.unionByName, parts)
