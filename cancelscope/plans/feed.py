"""Jobs over the flat order feed: normalization, profiling, features and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.functions.labels import cancel_label
from cancelscope.operators import association, features, history, normalize, profile, segments
from cancelscope.plans import sqltext as q
from cancelscope.sources.tables import read_feed

# ------------------------------------------------------------- normalization

BUILD_DINER_TABLE_SQL = f"""
SELECT customer_id, gender, age, city, signup_date, {q.bigint('order_frequency')} AS order_frequency,
       last_order_date, {q.bigint('loyalty_points')} AS loyalty_points, churned
FROM {q.FIRST_CUSTOMER_LINES}
"""


def build_diner_table(spark: SparkSession, root: str) -> DataFrame:
    """One customer row per feed customer id, attributes from its first line."""
    return normalize.build_customers(read_feed(spark, root))


BUILD_RESTAURANT_TABLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_row, restaurant_name) AS BIGINT) AS restaurant_id,
       restaurant_name
FROM (SELECT restaurant_name, min(source_row) AS first_row FROM order_feed
      WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name)
"""


def build_restaurant_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed restaurant names numbered by first appearance."""
    return normalize.build_restaurants(read_feed(spark, root))


BUILD_ORDER_TABLE_SQL = f"""
SELECT l.source_row, l.order_id, l.customer_id, r.restaurant_id, l.dish_name, l.category,
       l.order_date, {q.bigint('l.quantity')} AS quantity, {q.double('l.price')} AS price,
       l.payment_method, {q.double('l.rating')} AS rating, l.rating_date, l.delivery_status
FROM {q.DISTINCT_LINES} l LEFT JOIN ({BUILD_RESTAURANT_TABLE_SQL}) r
  ON l.restaurant_name = r.restaurant_name
"""


def build_order_table(spark: SparkSession, root: str) -> DataFrame:
    """One order row per distinct feed line, restaurant key in place of its name."""
    feed = read_feed(spark, root)
    return normalize.build_orders(feed, normalize.build_restaurants(feed))


FEED_CITY_RATES_SQL = f"""
SELECT d.city, CAST(count(*) AS BIGINT) AS n_orders,
       {q.ratio_half_up(f"sum({q.label('stems', 'l.delivery_status')})", 'count(*)')} AS cancellation_rate
FROM {q.DISTINCT_LINES} l JOIN {q.FIRST_CUSTOMER_LINES} d ON l.customer_id = d.customer_id
GROUP BY d.city HAVING count(*) >= 50
ORDER BY cancellation_rate DESC, d.city ASC NULLS FIRST
"""


def feed_city_rates(spark: SparkSession, root: str) -> DataFrame:
    """Normalize the feed, then rate per customer city (first-line city, >= 50 orders).

    Orders are the feed's distinct lines (the order table has one row per
    distinct line); the rate needs only each line's customer and status, so
    the restaurant dimension is not built.
    """
    feed = read_feed(spark, root)
    orders = normalize.distinct_lines(feed)
    customers = normalize.build_customers(feed)
    return segments.rate_by_city(orders, customers, min_orders=50, rule="stems")


LATEST_ORDER_VERSIONS_SQL = f"""
SELECT l.order_id, l.source_row, l.received_at, l.delivery_status, c.n_lines
FROM {q.LATEST_ORDER_LINES} l
JOIN (SELECT order_id, CAST(count(DISTINCT source_row) AS BIGINT) AS n_lines FROM order_feed
      WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY order_id) c ON l.order_id = c.order_id
"""


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Latest line of every order id and how many distinct lines carried it."""
    return normalize.latest_order_versions(read_feed(spark, root))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT l.customer_id, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum({q.label('words', 'l.delivery_status')}) AS BIGINT) AS n_cancelled,
       min({q.mdy_date('l.order_date')}) AS first_order, max({q.mdy_date('l.order_date')}) AS last_order,
       any_value(f.stated_frequency) AS stated_frequency
FROM {q.LATEST_ORDER_LINES} l
LEFT JOIN (SELECT customer_id, {q.bigint('order_frequency')} AS stated_frequency
           FROM {q.FIRST_CUSTOMER_LINES}) f ON l.customer_id = f.customer_id
WHERE l.customer_id IS NOT NULL
GROUP BY l.customer_id
"""


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: latest-version orders, cancellations, date range and stated frequency."""
    return normalize.customer_order_summary(read_feed(spark, root))


# ------------------------------------------------------------------ profiling

DESCRIBE_FEED_SHAPE_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       (SELECT CAST(count(*) AS BIGINT) FROM order_feed) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'order_feed') AS n_cols
FROM information_schema.columns c WHERE c.table_name = 'order_feed'
"""


def describe_feed_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names; fails without delivery_status."""
    return profile.describe_shape(read_feed(spark, root))


COERCE_FEED_TYPES_SQL = f"""
SELECT source_row, order_id,
  {q.bigint('quantity')} AS quantity, {q.bigint('order_frequency')} AS order_frequency,
  {q.bigint('loyalty_points')} AS loyalty_points, {q.double('price')} AS price,
  {q.double('rating')} AS rating,
  CAST((CASE WHEN NOT {q.missing('quantity')} AND NOT {q.int_ok('quantity')} THEN 1 ELSE 0 END)
     + (CASE WHEN NOT {q.missing('order_frequency')} AND NOT {q.int_ok('order_frequency')} THEN 1 ELSE 0 END)
     + (CASE WHEN NOT {q.missing('loyalty_points')} AND NOT {q.int_ok('loyalty_points')} THEN 1 ELSE 0 END)
     + (CASE WHEN NOT {q.missing('price')} AND NOT {q.dec_ok('price')} THEN 1 ELSE 0 END)
     + (CASE WHEN NOT {q.missing('rating')} AND NOT {q.dec_ok('rating')} THEN 1 ELSE 0 END)
     AS INTEGER) AS cast_errors
FROM order_feed
"""


def coerce_feed_types(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its numeric cells cast leniently and its cast-error count."""
    return profile.coerce_types(read_feed(spark, root))


FEED_CAST_FAILURES_SQL = f"""
SELECT DISTINCT source_row, column_name, value FROM (
  SELECT source_row, 'quantity' AS column_name, quantity AS value FROM order_feed WHERE NOT {q.int_ok('quantity')}
  UNION ALL SELECT source_row, 'order_frequency', order_frequency FROM order_feed WHERE NOT {q.int_ok('order_frequency')}
  UNION ALL SELECT source_row, 'loyalty_points', loyalty_points FROM order_feed WHERE NOT {q.int_ok('loyalty_points')}
  UNION ALL SELECT source_row, 'price', price FROM order_feed WHERE NOT {q.dec_ok('price')}
  UNION ALL SELECT source_row, 'rating', rating FROM order_feed
    WHERE NOT (coalesce(rating IN ('', 'NA'), false) OR {q.dec_ok('rating')})
)
"""


def feed_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every feed cell that a strict load would refuse, with its line and column."""
    return profile.cast_failures(read_feed(spark, root))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, blank, 'NA' and distinct counts of every text column of the feed."""
    return profile.field_profile(read_feed(spark, root))


def _profile_sql(columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
        f"CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT) AS n_blank, "
        f"CAST(count(*) FILTER (WHERE {c} = 'NA') AS BIGINT) AS n_na, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM order_feed"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


FEED_FIELD_PROFILE_SQL = _profile_sql(
    ["feed_file", "customer_id", "order_id", "gender", "age", "city", "signup_date",
     "order_frequency", "last_order_date", "loyalty_points", "churned", "order_date",
     "restaurant_name", "dish_name", "category", "quantity", "price", "payment_method",
     "rating", "rating_date", "delivery_status"]
)

# ------------------------------------------------------------------- features

CANCEL_LABELS_SQL = f"""
SELECT source_row, order_id, delivery_status,
  CAST({q.label('words')} AS INTEGER) AS words, CAST({q.label('stems')} AS INTEGER) AS stems,
  CAST({q.label('cancel_only')} AS INTEGER) AS cancel_only
FROM {q.DISTINCT_LINES}
"""


def cancel_labels(spark: SparkSession, root: str) -> DataFrame:
    """The 0/1 label of every distinct line under the three rules."""
    return features.cancel_labels(read_feed(spark, root))


PARSE_FEED_DATES_SQL = f"""
SELECT source_row, {q.mdy_date('order_date')} AS order_date, {q.mdy_date('signup_date')} AS signup_date,
       {q.mdy_date('last_order_date')} AS last_order_date, {q.mdy_date('rating_date')} AS rating_date
FROM {q.DISTINCT_LINES}
"""


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """The four month/day/year columns of every distinct line as dates."""
    lines = normalize.distinct_lines(read_feed(spark, root))
    return features.parse_dates(lines).select("source_row", *features.DATE_COLUMNS)


ORDER_TIME_FEATURES_SQL = f"""
SELECT source_row, CASE WHEN d IS NOT NULL THEN 0 END AS hour, dayname(d) AS weekday,
       strftime(d, '%b') AS month
FROM (SELECT source_row, {q.mdy_date('order_date')} AS d FROM {q.DISTINCT_LINES})
"""


def order_time_features(spark: SparkSession, root: str) -> DataFrame:
    """hour, weekday and month of every distinct line's order date."""
    lines = normalize.distinct_lines(read_feed(spark, root))
    return features.time_features(lines).select("source_row", "hour", "weekday", "month")


FILL_MISSING_CATEGORIES_SQL = f"""
SELECT source_row, gender, city, restaurant_name, category, payment_method, weekday, month
FROM (SELECT * FROM {q.BASE} QUALIFY row_number() OVER (PARTITION BY source_row) = 1)
"""


def fill_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categorical columns of every distinct line with NULL and 'NA' as Unknown."""
    lines = normalize.distinct_lines(read_feed(spark, root))
    with_time = features.time_features(lines)
    return features.fill_categories(with_time).select("source_row", *features.CATEGORY_COLUMNS)


IMPUTE_NUMERIC_MEDIANS_SQL = f"""
SELECT source_row, quantity, price, order_frequency, loyalty_points, rating, hour FROM {q.MODEL_TABLE}
"""


def impute_numeric_medians(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of every distinct line with NULLs replaced by exact column medians."""
    return features.impute_medians(read_feed(spark, root))


MODEL_FEATURE_TABLE_SQL = f"SELECT * FROM {q.MODEL_TABLE}"


def model_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned modelling table, one row per distinct feed line."""
    return features.model_feature_table(read_feed(spark, root))


# ----------------------------------------------------------------- feed rates

CLASS_BALANCE_SQL = f"""
SELECT CAST(cancelled AS INTEGER) AS cancelled, CAST(n AS BIGINT) AS n,
       {q.ratio_half_up('n', '(SELECT count(*) FROM order_feed)')} AS share
FROM (SELECT {q.label('words')} AS cancelled, count(*) AS n FROM order_feed GROUP BY 1)
ORDER BY cancelled
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Line count and share per words label over every feed line."""
    return segments.class_balance(read_feed(spark, root))


OUTCOME_BY_PAYMENT_CROSSTAB_SQL = f"""
SELECT payment_method, CAST(count(*) FILTER (WHERE c = 0) AS BIGINT) AS n_0,
       CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n_1, CAST(count(*) AS BIGINT) AS n,
       {q.ratio_half_up('count(*) FILTER (WHERE c = 1)', 'count(*)')} AS rate
FROM (SELECT {q.filled('payment_method')} AS payment_method, {q.label('words')} AS c FROM order_feed)
GROUP BY payment_method ORDER BY payment_method
"""


def outcome_by_payment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Payment method x words label line counts with the cancelled row share."""
    return segments.outcome_crosstab(read_feed(spark, root))


_WEEKDAY_VALUES = (
    "(VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), "
    "(4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS w(day_index, weekday)"
)
_WEEKDAY_COUNTS = f"""
SELECT w.day_index, w.weekday, CAST(coalesce(a.n, 0) AS BIGINT) AS n,
       CAST(coalesce(a.n_cancelled, 0) AS BIGINT) AS n_cancelled
FROM {_WEEKDAY_VALUES}
LEFT JOIN (SELECT dayname({q.mdy_date('order_date')}) AS weekday, count(*) AS n,
                  sum({q.label('words')}) AS n_cancelled
           FROM order_feed WHERE {q.mdy_date('order_date')} IS NOT NULL GROUP BY 1) a
  ON w.weekday = a.weekday
"""

RATE_BY_WEEKDAY_SQL = f"""
SELECT weekday, n, n_cancelled, {q.ratio_half_up('n_cancelled', 'n')} AS rate
FROM ({_WEEKDAY_COUNTS}) ORDER BY day_index
"""


def rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rate for Monday..Sunday of the feed's order dates."""
    return segments.rate_by_weekday(read_feed(spark, root))


RISKY_CITIES_TOP10_SQL = f"""
SELECT city, 1 AS cancelled, CAST(n AS BIGINT) AS n, n / total AS rate FROM (
  SELECT {q.filled('city')} AS city, count(*) AS total, sum({q.label('words')}) AS n
  FROM order_feed GROUP BY 1)
WHERE total >= 50 AND n > 0
ORDER BY rate DESC, city ASC LIMIT 10
"""


def risky_cities_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten riskiest feed cities with at least 50 lines."""
    return segments.risky_cities(read_feed(spark, root))


RATE_CHART_BARS_SQL = f"""
WITH bars AS (
  SELECT 'payment' AS chart, {q.filled('payment_method')} AS level, count(*) AS n,
         sum({q.label('words')}) AS n_cancelled
  FROM order_feed GROUP BY 2
  UNION ALL
  SELECT 'weekday', weekday, n, n_cancelled FROM ({_WEEKDAY_COUNTS})
), rated AS (
  SELECT chart, level, n, n_cancelled, CASE WHEN n > 0 THEN n_cancelled / n END AS rate FROM bars
)
SELECT chart, level, rate,
       CASE WHEN n > 0 THEN printf('%.1f%%', ((2000 * n_cancelled + n) // (2 * n)) / 10.0) END AS label,
       max(rate) OVER (PARTITION BY chart) * 1.25 AS axis_top
FROM rated ORDER BY chart, level
"""


def rate_chart_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar data of the payment and weekday charts: rate, percent label, axis top."""
    return segments.chart_bars(read_feed(spark, root))


PAYMENT_RATES_FEED_VS_TABLES_SQL = f"""
SELECT f.payment_method, f.rate AS flat_rate, t.rate AS table_rate, f.rate - t.rate AS diff,
       abs(f.rate - t.rate) < 0.0005 AS agree
FROM (SELECT payment_method, avg({q.label('stems')}) AS rate FROM order_feed GROUP BY 1) f
JOIN (SELECT payment_method, avg({q.label('stems')}) AS rate FROM {q.DISTINCT_LINES} GROUP BY 1) t
  ON f.payment_method IS NOT DISTINCT FROM t.payment_method
"""


def payment_rates_feed_vs_tables(spark: SparkSession, root: str) -> DataFrame:
    """Payment rates from the flat feed against those of the orders built from it."""
    feed = read_feed(spark, root)
    orders = normalize.build_orders(feed, normalize.build_restaurants(feed))
    label = cancel_label("delivery_status", "stems")
    flat = feed.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_f"), F.sum(label).alias("c_f")
    )
    table = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_t"), F.sum(label).alias("c_t")
    )
    both = flat.join(table, flat["payment_method"].eqNullSafe(table["payment_method"])).select(
        flat["payment_method"],
        (F.col("c_f") / F.col("n_f")).alias("flat_rate"),
        (F.col("c_t") / F.col("n_t")).alias("table_rate"),
    )
    diff = F.col("flat_rate") - F.col("table_rate")
    return both.select(
        "payment_method",
        "flat_rate",
        "table_rate",
        diff.alias("diff"),
        (F.abs(diff) < F.lit(0.0005)).alias("agree"),
    )




def _earlier_sql(key: str, what: str) -> str:
    earlier = f"PARTITION BY {key} ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
    return f"CASE WHEN d IS NOT NULL AND {key} <> '' THEN CAST(coalesce({what} OVER ({earlier}), 0) AS BIGINT) END"


ORDER_HISTORY_FEATURES_SQL = f"""
SELECT order_id, CAST(d AS DATE) AS order_day,
       {_earlier_sql('customer_id', 'count(d)')} AS customer_orders,
       {_earlier_sql('customer_id', 'sum(c)')} AS customer_cancelled,
       {_earlier_sql('restaurant_name', 'count(d)')} AS restaurant_orders,
       {_earlier_sql('restaurant_name', 'sum(c)')} AS restaurant_cancelled
FROM (SELECT order_id, customer_id, restaurant_name, {q.mdy_date('order_date')} AS d, {q.label('words')} AS c
      FROM {q.LATEST_ORDER_LINES})
"""


def order_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Earlier orders and cancellations behind each order's customer and restaurant."""
    return history.order_history(read_feed(spark, root))


ASSOCIATION_ATTRIBUTES = (*features.CATEGORY_COLUMNS, "age", "churned")


def outcome_association(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of each categorical attribute against cancellation."""
    lines = normalize.distinct_lines(read_feed(spark, root)).withColumns(features.time_feature_columns())
    filled = features.fill_categories(lines, ASSOCIATION_ATTRIBUTES)
    labelled = filled.withColumn("cancelled", cancel_label("delivery_status", "words"))
    return association.association(labelled, ASSOCIATION_ATTRIBUTES)
