"""Jobs over the loaded order database: validation script and segment reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.operators import segments, validate
from cancelscope.sources.tables import read_loaded_tables

# Label rules written in SQL (lower-cased status contains a marker).
STEMS_SQL = (
    "CASE WHEN lower(delivery_status) LIKE '%cancel%' OR lower(delivery_status) LIKE '%fail%'"
    " OR lower(delivery_status) LIKE '%reject%' THEN 1 ELSE 0 END"
)
CANCEL_ONLY_SQL = "CASE WHEN lower(delivery_status) LIKE '%cancel%' THEN 1 ELSE 0 END"


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_loaded_tables(spark, root)


# ------------------------------------------------------------------ validation

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS n FROM diners
UNION ALL SELECT 'restaurants', CAST(count(*) AS BIGINT) FROM restaurants
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM food_orders
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each loaded table, repeats included."""
    return validate.table_counts(_tables(spark, root))


ORPHAN_ORDERS_BY_CUSTOMER_SQL = """
SELECT o.order_id FROM food_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM diners d WHERE d.customer_id = o.customer_id)
"""


def orphan_orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer id matches no customer row (NULL ids included)."""
    t = _tables(spark, root)
    return validate.orphan_rows(t["orders"], t["customers"], "customer_id")


ORPHAN_ORDERS_BY_RESTAURANT_SQL = """
SELECT o.order_id FROM food_orders o
WHERE o.restaurant_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
"""


def orphan_orders_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose restaurant id matches no restaurant row (NULL ids included)."""
    t = _tables(spark, root)
    return validate.orphan_rows(t["orders"], t["restaurants"], "restaurant_id")


DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n FROM diners
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""


def duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on two or more customer rows."""
    return validate.duplicate_keys(_tables(spark, root)["customers"], "customer_id")


DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM food_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids on two or more order rows."""
    return validate.duplicate_keys(_tables(spark, root)["orders"], "order_id")


ORDER_FIELD_CHECKS_SQL = """
SELECT
  CAST(count(*) FILTER (WHERE price IS NULL OR price <= 0) AS BIGINT) AS bad_price,
  CAST(count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS BIGINT) AS bad_quantity,
  CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_payment_method,
  CAST(count(*) FILTER (WHERE delivery_status IS NULL) AS BIGINT) AS null_delivery_status
FROM food_orders
"""


def order_field_checks(spark: SparkSession, root: str) -> DataFrame:
    """Counts of unusable price, quantity, payment method and status."""
    return validate.field_checks(_tables(spark, root)["orders"])


UNEXPECTED_STATUSES_SQL = """
SELECT DISTINCT delivery_status FROM food_orders
WHERE delivery_status IS NOT NULL
  AND lower(delivery_status) NOT IN ('delivered', 'delayed', 'cancelled', 'canceled', 'failed', 'rejected')
"""


def unexpected_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct statuses outside the known set, as written."""
    return validate.unexpected_values(_tables(spark, root)["orders"])


CONSTRAINT_REPORT_SQL = """
WITH
c AS (SELECT customer_id, count(*) AS n FROM diners GROUP BY customer_id),
r AS (SELECT restaurant_id, count(*) AS n FROM restaurants GROUP BY restaurant_id),
rn AS (SELECT restaurant_name, count(*) AS n FROM restaurants
       WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name),
o AS (SELECT order_id, count(*) AS n FROM food_orders GROUP BY order_id)
SELECT 'customers' AS table_name, 'primary_key' AS rule,
       CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM c
UNION ALL SELECT 'restaurants', 'primary_key',
       CAST(coalesce(sum(n) FILTER (WHERE restaurant_id IS NULL OR n > 1), 0) AS BIGINT) FROM r
UNION ALL SELECT 'restaurants', 'unique_name',
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM rn
UNION ALL SELECT 'restaurants', 'not_null_name',
       CAST(count(*) FILTER (WHERE restaurant_name IS NULL) AS BIGINT) FROM restaurants
UNION ALL SELECT 'orders', 'primary_key',
       CAST(coalesce(sum(n) FILTER (WHERE order_id IS NULL OR n > 1), 0) AS BIGINT) FROM o
UNION ALL SELECT 'orders', 'not_null_customer_id',
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM food_orders
UNION ALL SELECT 'orders', 'not_null_restaurant_id',
       CAST(count(*) FILTER (WHERE restaurant_id IS NULL) AS BIGINT) FROM food_orders
UNION ALL SELECT 'orders', 'fk_customer', CAST(count(*) AS BIGINT) FROM food_orders f
       WHERE f.customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM diners d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'orders', 'fk_restaurant', CAST(count(*) AS BIGINT) FROM food_orders f
       WHERE f.restaurant_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM restaurants x WHERE x.restaurant_id = f.restaurant_id)
"""


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every declared key, unique, not-null and foreign-key rule."""
    return validate.constraint_report(_tables(spark, root))


VALIDATION_REPORT_SQL = f"""
SELECT 'row_count' AS check_name, 'customers' AS item, CAST(count(*) AS BIGINT) AS n FROM diners
UNION ALL SELECT 'row_count', 'restaurants', CAST(count(*) AS BIGINT) FROM restaurants
UNION ALL SELECT 'row_count', 'orders', CAST(count(*) AS BIGINT) FROM food_orders
UNION ALL SELECT 'orphan_customer', order_id, 1 FROM ({ORPHAN_ORDERS_BY_CUSTOMER_SQL})
UNION ALL SELECT 'orphan_restaurant', order_id, 1 FROM ({ORPHAN_ORDERS_BY_RESTAURANT_SQL})
UNION ALL SELECT 'duplicate_customer_id', customer_id, n FROM ({DUPLICATE_CUSTOMER_IDS_SQL})
UNION ALL SELECT 'duplicate_order_id', order_id, n FROM ({DUPLICATE_ORDER_IDS_SQL})
UNION ALL SELECT 'field_check', 'bad_price', bad_price FROM ({ORDER_FIELD_CHECKS_SQL})
UNION ALL SELECT 'field_check', 'bad_quantity', bad_quantity FROM ({ORDER_FIELD_CHECKS_SQL})
UNION ALL SELECT 'field_check', 'null_payment_method', null_payment_method FROM ({ORDER_FIELD_CHECKS_SQL})
UNION ALL SELECT 'field_check', 'null_delivery_status', null_delivery_status FROM ({ORDER_FIELD_CHECKS_SQL})
UNION ALL SELECT 'unexpected_status', delivery_status, 1 FROM ({UNEXPECTED_STATUSES_SQL})
"""


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole validation script as one long result; no check stops the job."""
    return validate.validation_report(_tables(spark, root))


# -------------------------------------------------------------------- reports

RATE_BY_PAYMENT_SQL = f"""
SELECT payment_method, CAST(count(*) AS BIGINT) AS n_orders,
       ((2000 * sum({STEMS_SQL}) + count(*)) // (2 * count(*))) / 1000.0 AS cancellation_rate
FROM food_orders GROUP BY payment_method
ORDER BY cancellation_rate DESC, payment_method ASC NULLS FIRST
"""


def rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per payment method over all loaded orders."""
    return segments.rate_by_payment(_tables(spark, root)["orders"])


RATE_BY_CITY_SQL = f"""
SELECT d.city, CAST(count(*) AS BIGINT) AS n_orders,
       ((2000 * sum({STEMS_SQL}) + count(*)) // (2 * count(*))) / 1000.0 AS cancellation_rate
FROM food_orders o JOIN diners d ON o.customer_id = d.customer_id
GROUP BY d.city HAVING count(*) >= 50
ORDER BY cancellation_rate DESC, d.city ASC NULLS FIRST
"""


def rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per customer city, cities with at least 50 orders."""
    t = _tables(spark, root)
    return segments.rate_by_city(t["orders"], t["customers"])


RATE_BY_RESTAURANT_SQL = f"""
SELECT r.restaurant_name, CAST(count(*) AS BIGINT) AS n_orders,
       ((2000 * sum({STEMS_SQL}) + count(*)) // (2 * count(*))) / 1000.0 AS cancellation_rate
FROM food_orders o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
GROUP BY r.restaurant_name
ORDER BY cancellation_rate DESC, r.restaurant_name ASC NULLS FIRST
"""


def rate_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate per restaurant name."""
    t = _tables(spark, root)
    return segments.rate_by_restaurant(t["orders"], t["restaurants"])


HIGH_LOYALTY_SEGMENTS_SQL = f"""
SELECT d.city, r.restaurant_name, CAST(count(*) AS BIGINT) AS n_orders,
       sign(sum(CAST(round(o.price * 100) AS BIGINT)))
         * ((2 * abs(sum(CAST(round(o.price * 100) AS BIGINT))) + count(o.price)) // (2 * count(o.price)))
         / 100.0 AS avg_price,
       ((2000 * sum({CANCEL_ONLY_SQL.replace("delivery_status", "o.delivery_status")}) + count(*))
         // (2 * count(*))) / 1000.0 AS cancellation_rate
FROM food_orders o
JOIN diners d ON o.customer_id = d.customer_id
JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE d.loyalty_points > (SELECT avg(loyalty_points) FROM diners)
GROUP BY d.city, r.restaurant_name
HAVING count(*) >= 20
ORDER BY cancellation_rate DESC, d.city ASC NULLS FIRST, r.restaurant_name ASC NULLS FIRST
LIMIT 15
"""


def high_loyalty_segments(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 (city, restaurant) segments among above-average-loyalty customers."""
    t = _tables(spark, root)
    return segments.high_value_segments(t["orders"], t["customers"], t["restaurants"])


PRICE_BY_OUTCOME_SQL = f"""
SELECT CAST({STEMS_SQL} AS INTEGER) AS cancelled, CAST(count(*) AS BIGINT) AS n,
       sign(sum(CAST(round(price * 100) AS BIGINT)))
         * ((2 * abs(sum(CAST(round(price * 100) AS BIGINT))) + count(price)) // (2 * count(price)))
         / 100.0 AS avg_price,
       round(min(price), 2) AS min_price, round(max(price), 2) AS max_price
FROM food_orders GROUP BY 1 ORDER BY 1
"""


def price_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Order count and mean, lowest and highest price per stems label."""
    return segments.price_by_outcome(_tables(spark, root)["orders"])


def segment_report(spark: SparkSession, root: str) -> DataFrame:
    """The five analytic reports as one long table (section, segment, n, rate, avg_price)."""
    t = _tables(spark, root)
    orders, customers, restaurants = t["orders"], t["customers"], t["restaurants"]
    null_d = F.lit(None).cast("double")

    def rates(section: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(key).cast("string").alias("segment"),
            F.col("n_orders").alias("n"),
            F.col("cancellation_rate").alias("rate"),
            null_d.alias("avg_price"),
        )

    price = segments.price_by_outcome(orders).select(
        F.lit("price").alias("section"),
        F.col("cancelled").cast("string").alias("segment"),
        F.col("n"),
        null_d.alias("rate"),
        F.col("avg_price"),
    )
    high = segments.high_value_segments(orders, customers, restaurants).select(
        F.lit("high_value").alias("section"),
        F.concat(F.col("city"), F.lit(" / "), F.col("restaurant_name")).alias("segment"),
        F.col("n_orders").alias("n"),
        F.col("cancellation_rate").alias("rate"),
        F.col("avg_price"),
    )
    parts = [
        rates("payment", segments.rate_by_payment(orders), "payment_method"),
        rates("city", segments.rate_by_city(orders, customers), "city"),
        rates("restaurant", segments.rate_by_restaurant(orders, restaurants), "restaurant_name"),
        price,
        high,
    ]
    return reduce(DataFrame.unionByName, parts)
