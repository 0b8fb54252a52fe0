"""Place names, customer versions, returning customers, rate drivers and database repair."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cancelscope.operators import backtest, places, rate_drivers, retention, validate, versions
from cancelscope.plans import insight, repairing
from cancelscope.sources.tables import read_feed, read_loaded_tables
from cancelscope.streaming.feed_stream import FEED_SCHEMA


def test_written_forms_of_a_place_share_one_name(spark):
    # made-up names: case, outer spaces, decomposed accents, ties and missing ones
    written = ["Lima", "lima ", "LIMA", "Lima", "Café", "café", "Cafe", " na", "", None]
    rows = spark.createDataFrame([(w,) for w in written], "city string")
    found = {r.name: (r.canonical, r.n_rows) for r in places.unify_names({"city": [rows, rows.limit(0)]}).collect()}
    assert found == {
        "Lima": ("Lima", 2), "lima ": ("Lima", 1), "LIMA": ("Lima", 1), "Café": ("Café", 1),
        "café": ("Café", 1), "Cafe": ("Cafe", 1), " na": (None, 1), "": (None, 1),
    }


def _lines(spark, points):
    # made-up feed lines of one customer: only the points vary
    rows = [
        (i, datetime.datetime(2024, 1, 1) + datetime.timedelta(days=i), "C1", p, *["x"] * 4, *["1/2/2024"] * 2, "3")
        for i, p in enumerate(points)
    ]
    return spark.createDataFrame(
        rows,
        "source_row bigint, received_at timestamp, customer_id string, loyalty_points string, gender string, "
        "age string, city string, churned string, signup_date string, last_order_date string, order_frequency string",
    )


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_customer_versions_go_on_over_missing_values_and_blocks(spark, block_rows):
    lines = _lines(spark, ["5", "NA", "5", "7", None, "five", "7", "5"])
    found = versions.customer_versions(lines.unionAll(lines), block_rows).orderBy("version").collect()
    assert [(r.version, r.loyalty_points, r.n_lines, r.valid_from.day) for r in found] == [
        (1, 5, 3, 1), (2, 7, 4, 4), (3, 5, 1, 8),
    ]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_customer_versions_are_the_same_for_every_block_size(spark, sf0001):
    feed = read_feed(spark, sf0001)
    small, large = (versions.customer_versions(feed, n) for n in (7, 1_000_000))
    assert small.exceptAll(large).count() == large.exceptAll(small).count() == 0
    lines = feed.where("customer_id <> ''").select("source_row").distinct().count()
    assert large.agg(F.sum("n_lines")).first()[0] == lines


def test_returning_customers_by_hand(spark):
    orders = [("a", "2024-01-01", 1), ("a", "2024-01-01", 1), ("a", "2024-01-03", 1), ("b", "2024-01-02", 1),
              ("b", "2024-01-06", 0), ("c", "2024-01-05", 0)]
    df = spark.createDataFrame(orders, "customer_id string, order_day string, cancelled int")
    found = retention.days_until_next_order(df.withColumn("order_day", F.to_date("order_day"))).orderBy("days").collect()
    # waits 2, 2 and 4 days; one order is watched for 3 days
    assert [tuple(r)[:4] for r in found] == [(1, 2, 4, 2), (1, 4, 1, 1)]
    assert [r.still_away for r in found] == [0.5, 0.0]


def test_contributions_add_up_to_the_change(spark, sf0001):
    found = insight.cancellation_spike_drivers(spark, sf0001)
    sums = found.groupBy("month", "dimension").agg(F.sum("contribution").alias("s"), F.max("rate_change").alias("r"))
    rows = sums.collect()
    assert rows and all(abs(r.s - r.r) < 1e-6 for r in rows)


def test_a_month_after_a_gap_is_not_reported(spark):
    rows = [("2024-01-05", 1, "x"), ("2024-02-05", 0, "x"), ("2024-02-06", 1, "y"), ("2024-04-01", 1, "x")]
    orders = spark.createDataFrame(rows, "order_day string, cancelled int, city string")
    found = rate_drivers.monthly_rate_drivers(orders.withColumn("order_day", F.to_date("order_day")), ["city"])
    assert sorted((str(r.month), r.value, r.rate_change, r.contribution) for r in found.collect()) == [
        ("2024-02-01", "x", -0.5, -0.5), ("2024-02-01", "y", -0.5, 0.0),
    ]


def test_a_repaired_database_keeps_all_rules_and_accounts_for_each_row(spark, sf0001):
    before = read_loaded_tables(spark, sf0001)
    assert validate.constraint_report(before).agg(F.sum("violations")).first()[0] > 0
    spark.sql("CREATE DATABASE repaired_once")
    counts = repairing.repair_order_database(spark, sf0001, "repaired_once")
    after = {name: spark.table(f"repaired_once.{name}") for name in before}
    assert validate.constraint_report(after).agg(F.sum("violations")).first()[0] == 0
    totals = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("n").alias("n")).collect()}
    assert totals == {name: rows.count() for name, rows in before.items()}
    for name, rows in after.items():
        removed = spark.table(f"repaired_once.{name}_removed").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        assert rows.count() + removed == before[name].count()
        assert rows.columns == before[name].columns


def test_repair_moves_orders_and_removes_rows_without_key_or_parent(spark):
    orders = [("o1", "c1", 2), ("o1", "c1", 1), ("o2", "c9", 1), ("o3", "c1", 7), ("o4", None, 1), (None, "c1", 1)]
    tables = {
        "customers": spark.createDataFrame([("c1", "x"), ("c1", "y"), ("c1", "y"), (None, "z")], "customer_id string, city string"),
        "restaurants": spark.createDataFrame([(2, "a"), (1, "a"), (3, "b")], "restaurant_id bigint, restaurant_name string"),
        "orders": spark.createDataFrame(orders, "order_id string, customer_id string, restaurant_id bigint"),
    }
    spark.sql("CREATE DATABASE repaired_small")
    load = repairing.repair_database(tables, "repaired_small")
    # the two lines of o1 are equal once both are at the restaurant's first id
    assert [tuple(r) for r in spark.table("repaired_small.orders").collect()] == [("o1", "c1", 1)]
    assert load.measured["orders_removed"] == {"n": 5, "repeat": 1, "conflict": 0, "no_parent": 3, "no_key": 1}
    assert load.measured["customers_removed"] == {"n": 3, "repeat": 1, "conflict": 1, "no_key": 1}
    assert sorted(r.restaurant_id for r in spark.table("repaired_small.restaurants").collect()) == [1, 3]


def test_an_empty_feed_gives_empty_answers(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert versions.customer_versions(empty).collect() == []
    assert backtest.backtest(empty).collect() == []
