"""The monthly replay counts the right orders and learns from earlier lines only."""

from __future__ import annotations

from pyspark.sql import functions as F

from cancelscope.operators import backtest
from cancelscope.plans import insight
from cancelscope.plans import sqltext as q
from cancelscope.sources.tables import read_feed
from sqlcheck import assert_same_rows, duckdb_answer

DAY = q.mdy_date("order_date")
COUNTS_SQL = f"""
WITH firsts AS (
  SELECT order_id, date_trunc('month', {DAY}) AS month FROM order_feed WHERE order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1),
scored AS (
  SELECT month, count(*) AS n_orders, sum(c) AS n_cancelled
  FROM firsts JOIN (SELECT order_id, {q.label('words')} AS c FROM {q.LATEST_ORDER_LINES}) USING (order_id)
  WHERE month IS NOT NULL GROUP BY 1),
known AS (
  SELECT s.month, {DAY} AS d, {q.label('words')} AS c
  FROM scored s JOIN order_feed f ON f.received_at < CAST(s.month AS TIMESTAMPTZ) AND f.order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY s.month, order_id ORDER BY received_at DESC, source_row DESC) = 1)
SELECT month, count(*) AS n_train, CAST(sum(c) AS BIGINT) AS n_train_cancelled,
       any_value(n_orders) AS n_orders, CAST(any_value(n_cancelled) AS BIGINT) AS n_cancelled
FROM known JOIN scored USING (month) WHERE d < month GROUP BY month
"""


def test_each_month_has_its_own_training_and_scored_orders(spark, sf001):
    found = insight.backtest_by_month(spark, sf001).persist()
    counts = found.select("month", "n_train", "n_train_cancelled", "n_orders", "n_cancelled")
    assert_same_rows(counts, duckdb_answer(sf001, COUNTS_SQL))
    for r in found.collect():
        assert r.tp + r.fn == r.n_cancelled and r.tp + r.fp + r.fn + r.tn == r.n_orders
        assert r.cost == 5 * r.fn + r.fp
    mean = found.agg(F.sum(F.col("auc") * F.col("n_orders")) / F.sum("n_orders")).first()[0]
    assert mean > 0.52


def test_later_lines_change_no_earlier_score(spark, sf0001):
    feed = read_feed(spark, sf0001)
    early = feed.where("received_at < '2023-07-01'")
    columns = ["month", "n_train", "n_train_cancelled"]
    part, whole = (
        {tuple(r) for r in backtest.backtest(f).where("month <= '2023-06-01'").select(columns).collect()} for f in (early, feed)
    )
    assert part and part <= whole


def test_copies_count_once_and_newer_lines_replace_older(spark, sf0001):
    # made up for the test: one order with two versions, the first of them twice, and one with a single line
    line = read_feed(spark, sf0001).limit(1)
    made = [("a", 5, "2024-01-10", "Delivered"), ("a", 5, "2024-01-10", "Delivered"), ("a", 3, "2024-03-02", "Cancelled"), ("b", 9, "2024-01-11", "Failed")]
    values = spark.createDataFrame(made, "order_id string, source_row bigint, received_at string, delivery_status string")
    values = values.withColumn("received_at", F.col("received_at").cast("timestamp"))
    feed = line.drop(*values.columns).crossJoin(values)
    found = backtest.order_lines(feed).select("order_id", "source_row", F.col("until").cast("string"), "is_first", "outcome").collect()
    assert sorted(map(tuple, found)) == [("a", 3, None, True, 1), ("a", 5, "2024-04-01", False, 1), ("b", 9, None, True, 1)]
