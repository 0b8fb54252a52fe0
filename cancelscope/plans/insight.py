"""Jobs that explain cancellations: place names, customer histories, returning customers, rate changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import cancel_label
from cancelscope.operators import backtest, features, normalize, places, rate_drivers, retention, versions
from cancelscope.plans import sqltext as q
from cancelscope.sources.tables import read_feed, read_table

# an account that many customers order through
SHARED_ACCOUNT = "C0000000000"
DRIVER_DIMENSIONS = ("restaurant_name", "payment_method", "city", "weekday")

UNIFY_PLACE_NAMES_SQL = """
WITH names AS (
  SELECT kind, name, count(*) AS n_rows, trim(nfc_normalize(name), ' ') AS spelling
  FROM (SELECT 'city' AS kind, city AS name FROM order_feed UNION ALL SELECT 'city', city FROM diners
        UNION ALL SELECT 'restaurant', restaurant_name FROM order_feed
        UNION ALL SELECT 'restaurant', restaurant_name FROM restaurants)
  WHERE name IS NOT NULL GROUP BY kind, name),
best AS (
  SELECT kind, lower(spelling) AS place, spelling AS canonical FROM names
  WHERE lower(spelling) NOT IN ('', 'na') GROUP BY kind, spelling
  QUALIFY row_number() OVER (PARTITION BY kind, lower(spelling) ORDER BY sum(n_rows) DESC, spelling) = 1)
SELECT n.kind, n.name, b.canonical, n.n_rows
FROM names n LEFT JOIN best b ON n.kind = b.kind AND lower(n.spelling) = b.place
"""


def unify_place_names(spark: SparkSession, root: str) -> DataFrame:
    """One name for all written forms of each city and restaurant."""
    feed = read_feed(spark, root)
    return places.unify_names(
        {
            "city": [feed.select("city"), read_table(spark, root, "diners").select("city")],
            "restaurant": [
                feed.select("restaurant_name"),
                read_table(spark, root, "restaurants").select("restaurant_name"),
            ],
        }
    )


_KNOWN = {
    **{c: f"(CASE WHEN NOT {q.missing(c)} THEN {c} END)" for c in ("gender", "age", "city", "churned")},
    **{c: f"CAST({q.mdy_date(c)} AS DATE)" for c in ("signup_date", "last_order_date")},
    **{c: q.bigint(c) for c in ("order_frequency", "loyalty_points")},
}
_VALUES = ", ".join(versions.VERSION_COLUMNS)

CUSTOMER_HISTORY_SQL = f"""
WITH known AS (
  SELECT customer_id, source_row, received_at,
         {', '.join(f'last_value({_KNOWN[c]} IGNORE NULLS) OVER w AS {c}' for c in versions.VERSION_COLUMNS)}
  FROM {q.DISTINCT_LINES} WHERE customer_id <> ''
  WINDOW w AS (PARTITION BY customer_id ORDER BY source_row ROWS UNBOUNDED PRECEDING)),
marked AS (
  SELECT *, CASE WHEN lag(source_row) OVER w IS NULL
                   OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in versions.VERSION_COLUMNS)}
                 THEN 1 ELSE 0 END AS starts
  FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY source_row)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY customer_id ORDER BY source_row) AS INTEGER) AS version FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY customer_id, version) AS n_lines FROM numbered)
SELECT customer_id, version, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, {_VALUES}, n_lines
FROM sized WHERE starts = 1
"""


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's attributes and when it held."""
    return versions.customer_versions(read_feed(spark, root))


REORDER_AFTER_CANCELLATION_SQL = f"""
WITH orders AS (
  SELECT customer_id, CAST({q.mdy_date('order_date')} AS DATE) AS d, {q.label('words')} AS cancelled
  FROM {q.LATEST_ORDER_LINES}
  WHERE customer_id NOT IN ('', '{SHARED_ACCOUNT}') AND {q.mdy_date('order_date')} IS NOT NULL),
next_days AS (
  SELECT customer_id, d, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS later
  FROM (SELECT DISTINCT customer_id, d FROM orders)),
waits AS (
  SELECT cancelled, later IS NOT NULL AS returned, coalesce(later, (SELECT max(d) FROM orders)) - d AS days
  FROM orders JOIN next_days USING (customer_id, d)),
lengths AS (SELECT cancelled, days, count(*) AS n, count(*) FILTER (WHERE returned) AS r FROM waits GROUP BY 1, 2),
risks AS (
  SELECT cancelled, days, r, sum(n) OVER (PARTITION BY cancelled ORDER BY days DESC) AS n_at_risk FROM lengths)
SELECT CAST(cancelled AS INTEGER) AS cancelled, CAST(days AS INTEGER) AS days, CAST(n_at_risk AS BIGINT) AS n_at_risk,
       r AS n_returned, product(1 - r / n_at_risk) OVER (PARTITION BY cancelled ORDER BY days) AS still_away
FROM risks WHERE r > 0
"""


def reorder_after_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """How soon customers order again after cancelled and after other orders."""
    columns = ["order_id", "customer_id", "order_date", "delivery_status"]
    latest = normalize.latest_order_lines(read_feed(spark, root), columns)
    orders = latest.where(~F.col("customer_id").isin("", SHARED_ACCOUNT)).select(
        "customer_id",
        F.to_date(parse_mdy_date("order_date")).alias("order_day"),
        cancel_label("delivery_status", "words").alias("cancelled"),
    )
    return retention.days_until_next_order(orders.where("order_day IS NOT NULL"))


CANCELLATION_SPIKE_DRIVERS_SQL = f"""
WITH orders AS (
  SELECT CAST(date_trunc('month', {q.mdy_date('order_date')}) AS DATE) AS month, {q.label('words')} AS c,
         {q.filled('restaurant_name')} AS restaurant_name, {q.filled('payment_method')} AS payment_method,
         {q.filled('city')} AS city, dayname({q.mdy_date('order_date')}) AS weekday
  FROM {q.LATEST_ORDER_LINES} WHERE {q.mdy_date('order_date')} IS NOT NULL),
totals AS (SELECT month, count(*) AS n, sum(c) AS c FROM orders GROUP BY 1),
months AS (
  SELECT t.month, t.n, t.c / t.n AS r, b.month AS month0, b.n AS n0, b.c / b.n AS r0
  FROM totals t JOIN totals b ON b.month = t.month - INTERVAL 1 MONTH),
counts AS (
  SELECT month, dimension, value, count(*) AS n, sum(c) AS c
  FROM (UNPIVOT orders ON {', '.join(DRIVER_DIMENSIONS)} INTO NAME dimension VALUE value) GROUP BY 1, 2, 3),
pairs AS (
  SELECT m.month, c.dimension, c.value,
         CAST(coalesce(sum(c.n) FILTER (WHERE c.month = m.month), 0) AS BIGINT) AS n_orders,
         CAST(coalesce(sum(c.c) FILTER (WHERE c.month = m.month), 0) AS BIGINT) AS n_cancelled,
         CAST(coalesce(sum(c.n) FILTER (WHERE c.month = m.month0), 0) AS BIGINT) AS prev_orders,
         CAST(coalesce(sum(c.c) FILTER (WHERE c.month = m.month0), 0) AS BIGINT) AS prev_cancelled
  FROM months m JOIN counts c ON c.month IN (m.month, m.month0) GROUP BY 1, 2, 3)
SELECT p.*, round(r - r0, 9) AS rate_change,
       round((n_cancelled - r0 * n_orders) / n - (prev_cancelled - r0 * prev_orders) / n0, 9) AS contribution
FROM pairs p JOIN months USING (month)
"""


def cancellation_spike_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each restaurant, payment method, city and weekday adds to a month's change in cancellation rate."""
    columns = ["order_id", "order_date", "delivery_status", "restaurant_name", "payment_method", "city"]
    latest = normalize.latest_order_lines(read_feed(spark, root), columns)
    dated = latest.withColumn("order_day", F.to_date(parse_mdy_date("order_date"))).where("order_day IS NOT NULL")
    filled = features.fill_categories(features.time_features(dated), DRIVER_DIMENSIONS)
    orders = filled.withColumn("cancelled", cancel_label("delivery_status", "words"))
    return rate_drivers.monthly_rate_drivers(orders, DRIVER_DIMENSIONS)


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Would flagging risky orders have paid in each past month, knowing only what came before?"""
    return backtest.backtest(read_feed(spark, root))
