"""SQL text for the feed's cleaning rules, used to state jobs' answers in SQL.

Each helper returns an expression over a column of the raw feed, equal to
the DataFrame rule of :mod:`cancelscope.functions`.
"""

from __future__ import annotations

from cancelscope.functions.labels import LABEL_RULES


def label(rule: str, col: str = "delivery_status") -> str:
    cond = " OR ".join(f"coalesce(lower({col}) LIKE '%{w}%', false)" for w in LABEL_RULES[rule])
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def int_ok(col: str) -> str:
    return f"coalesce(regexp_matches(trim({col}), '^[+-]?[0-9]{{1,18}}$'), false)"


def dec_ok(col: str) -> str:
    return f"coalesce(regexp_matches(trim({col}), '^[+-]?[0-9]+([.][0-9]+)?$'), false)"


def missing(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) IN ('', 'NA'))"


def bigint(col: str) -> str:
    return f"(CASE WHEN {int_ok(col)} THEN CAST(trim({col}) AS BIGINT) END)"


def double(col: str) -> str:
    return f"(CASE WHEN {dec_ok(col)} THEN CAST(trim({col}) AS DOUBLE) END)"


def mdy_date(col: str) -> str:
    pattern = "^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
    return (
        f"(CASE WHEN regexp_matches({col}, '{pattern}') THEN "
        f"CAST(try_strptime(regexp_extract({col}, '{pattern}', 1), '%m/%d/%Y') AS TIMESTAMP) END)"
    )


def filled(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {col} = 'NA' THEN 'Unknown' ELSE {col} END)"


def ratio_half_up(num: str, den: str, places: int = 3) -> str:
    scale = 10**places
    return f"(CASE WHEN ({den}) > 0 THEN ((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) / {float(scale)} END)"


DISTINCT_LINES = "(SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY source_row) = 1)"

FIRST_CUSTOMER_LINES = (
    "(SELECT * FROM order_feed WHERE customer_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) = 1)"
)

LATEST_ORDER_LINES = (
    "(SELECT * FROM order_feed WHERE order_id IS NOT NULL AND order_id <> '' "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_row DESC) = 1)"
)

# All feed lines with label, calendar features, filled categories and cast numbers.
BASE = f"""(SELECT source_row, order_id,
    {label('words')} AS cancelled,
    {filled('gender')} AS gender, {filled('city')} AS city,
    {filled('restaurant_name')} AS restaurant_name, {filled('category')} AS category,
    {filled('payment_method')} AS payment_method,
    coalesce(dayname({mdy_date('order_date')}), 'Unknown') AS weekday,
    coalesce(strftime({mdy_date('order_date')}, '%b'), 'Unknown') AS month,
    CAST({bigint('quantity')} AS DOUBLE) AS quantity, {double('price')} AS price,
    CAST({bigint('order_frequency')} AS DOUBLE) AS order_frequency,
    CAST({bigint('loyalty_points')} AS DOUBLE) AS loyalty_points,
    {double('rating')} AS rating,
    CASE WHEN {mdy_date('order_date')} IS NOT NULL THEN 0.0 END AS hour
  FROM order_feed)"""

MEDIANS = f"""(SELECT quantile_cont(quantity, 0.5) AS m_quantity, quantile_cont(price, 0.5) AS m_price,
    quantile_cont(order_frequency, 0.5) AS m_order_frequency,
    quantile_cont(loyalty_points, 0.5) AS m_loyalty_points,
    quantile_cont(rating, 0.5) AS m_rating, quantile_cont(hour, 0.5) AS m_hour FROM {BASE})"""

# The modelling table: one row per distinct line, numbers imputed with medians of all lines.
MODEL_TABLE = f"""(SELECT b.source_row, b.order_id, b.cancelled, b.gender, b.city, b.restaurant_name,
    b.category, b.payment_method, b.weekday, b.month,
    coalesce(b.quantity, m.m_quantity) AS quantity, coalesce(b.price, m.m_price) AS price,
    coalesce(b.order_frequency, m.m_order_frequency) AS order_frequency,
    coalesce(b.loyalty_points, m.m_loyalty_points) AS loyalty_points,
    coalesce(b.rating, m.m_rating) AS rating, coalesce(b.hour, m.m_hour) AS hour
  FROM (SELECT * FROM {BASE} QUALIFY row_number() OVER (PARTITION BY source_row) = 1) b,
       {MEDIANS} m)"""

# Every line (repeats kept) with the imputed price and the words label.
IMPUTED_PRICES = f"""(SELECT b.cancelled, coalesce(b.price, m.m_price) AS price
  FROM {BASE} b, {MEDIANS} m)"""

STANDIN_SCORES = f"""(SELECT cancelled,
    CASE WHEN price >= 0 THEN price / (price + 1500) WHEN price < 0 THEN 0.0 END AS s
  FROM {MODEL_TABLE})"""
