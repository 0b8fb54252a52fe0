"""Hand-sized inputs with answers worked out from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cancelscope.functions.dates import parse_mdy_date
from cancelscope.operators import distributions, features, normalize, sampling, segments, stumps
from cancelscope.sources.tables import FEED_TEXT_COLUMNS

# A made-up eight-line feed with the awkward cases: NA and blank cells, a
# time after the date, an impossible date, ISO text and status variants.
EDGE_FEED = [
    (1, "O1", "C1", "North", "100", "Zeta", "Card", "1", "10.0", "5", "1/1/2024", "Delivered"),
    (2, "O2", "C2", "South", "300", "Alpha", "Cash", "2", "20.0", "NA", "01/02/2024", "Cancelled"),
    (3, "O3", "C1", "South", "900", "Zeta", "Card", "1", "30.0", "", "1/3/2024 13:45", "CANCELED"),
    (4, "O4", "C3", "South", "500", "Alpha", "Wallet", "3", "40.0", "1", "2/30/2024", "Failed"),
    (5, "O5", "C3", "South", "500", "Alpha", "Wallet", "0", "50.0", "2", "3/1/2024", "Cancellation requested"),
    (6, "O6", "C4", "East", "300", "Mid", "", "1", "-5.0", "4", "3/2/2024", "Delayed"),
    (7, "O7", "C2", "South", "300", "Zeta", "Cash", "2", "70.0", "3", "3/3/2024", "Rejected"),
    (8, "O8", "C4", "East", "300", "Mid", "NA", "1", "80.0", "5", "2024-03-04", "NA"),
]
EDGE_COLS = (
    "source_row", "order_id", "customer_id", "city", "loyalty_points", "restaurant_name",
    "payment_method", "quantity", "price", "rating", "order_date", "delivery_status",
)


@pytest.fixture(scope="module")
def edge_feed(spark):
    rows = []
    for r in EDGE_FEED:
        given = dict(zip(EDGE_COLS, r))
        line = {c: given.get(c, "x") for c in FEED_TEXT_COLUMNS}
        line["order_frequency"] = "1"
        line["gender"] = "Female"
        rows.append((given["source_row"], "orders_20240101_00.csv", *[line[c] for c in FEED_TEXT_COLUMNS]))
    schema = "source_row long, feed_file string, " + ", ".join(f"{c} string" for c in FEED_TEXT_COLUMNS)
    return spark.createDataFrame(rows, schema).withColumn(
        "received_at", F.to_timestamp(F.lit("2024-03-05 00:00:00"))
    )


def test_first_line_wins_and_restaurants_by_appearance(edge_feed):
    cust = {r.customer_id: r for r in normalize.build_customers(edge_feed).collect()}
    assert len(cust) == 4 and cust["C1"].city == "North" and cust["C1"].loyalty_points == 100
    rest = {r.restaurant_name: r.restaurant_id for r in normalize.build_restaurants(edge_feed).collect()}
    assert rest == {"Zeta": 1, "Alpha": 2, "Mid": 3}


def test_labels_under_three_rules(edge_feed):
    lab = features.cancel_labels(edge_feed).orderBy("source_row").collect()

    def pick(rule):
        return [r.order_id for r in lab if r[rule] == 1]

    assert pick("words") == ["O2", "O3", "O4", "O7"]
    assert pick("stems") == ["O2", "O3", "O4", "O5", "O7"]
    assert pick("cancel_only") == ["O2", "O3", "O5"]


def test_weekdays_and_hour(edge_feed):
    t = features.time_features(edge_feed).orderBy("source_row").collect()
    assert [r.weekday for r in t] == [
        "Monday", "Tuesday", "Wednesday", None, "Friday", "Saturday", "Sunday", None,
    ]
    assert {r.hour for r in t if r.hour is not None} == {0}


def test_rating_median(edge_feed):
    imp = {r.source_row: r.rating for r in features.impute_medians(edge_feed).collect()}
    assert imp[2] == 3.5 and imp[3] == 3.5


def test_segment_rates(edge_feed):
    orders = normalize.build_orders(edge_feed, normalize.build_restaurants(edge_feed))
    customers = normalize.build_customers(edge_feed)
    pay = {r.payment_method: r.cancellation_rate for r in segments.rate_by_payment(orders).collect()}
    assert pay == {"Cash": 1.0, "Wallet": 1.0, "Card": 0.5, "": 0.0, "NA": 0.0}
    city = [tuple(r) for r in segments.rate_by_city(orders, customers, min_orders=1).collect()]
    assert city == [("South", 4, 1.0), ("North", 2, 0.5), ("East", 2, 0.0)]
    risky = [tuple(r) for r in segments.risky_cities(edge_feed, min_lines=1).collect()]
    assert risky == [("South", 1, 4, 0.8)]


def test_price_by_outcome(edge_feed):
    orders = normalize.build_orders(edge_feed, normalize.build_restaurants(edge_feed))
    got = [tuple(r) for r in segments.price_by_outcome(orders).collect()]
    assert got == [(0, 3, 28.33, -5.0, 80.0), (1, 5, 42.0, 20.0, 70.0)]


def test_dates_reject_bad_text(spark):
    df = spark.createDataFrame(
        [("1/5/2024",), ("01/02/2024",), (" 1/3/2024 13:45",), ("2/30/2024",), ("31/12/2023",), ("1/5/24",), ("TBD",), ("2024-03-04",), (None,)],
        "t string",
    )
    got = [r.d for r in df.select(parse_mdy_date("t").alias("d")).collect()]
    assert [x is not None for x in got] == [True, True, True, False, False, False, False, False, False]


@pytest.mark.parametrize(
    "values,q,d3,hinges,d4",
    [([1, 2, 3, 10], (1.75, 2.5, 4.75), 1, (1.5, 6.5), 0), ([1, 2, 3, 4, 7], (2.0, 3.0, 4.0), 0, (2.0, 4.0), 0)],
)
def test_quantiles_and_boxes(spark, values, q, d3, hinges, d4):
    df = spark.createDataFrame([(0, float(v)) for v in values], "g int, value double")
    s = distributions.numeric_summary(df, "value", "g").first()
    assert (s.q1, s.median, s.q3) == q
    assert distributions.iqr_outliers(df, "value", "g").first().n_outliers == d3
    b = distributions.box_stats(df, "value", "g").first()
    assert (b.lower_hinge, b.upper_hinge) == hinges and b.n_out == d4


SCORES = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.4), (1, 0.2), (0, 0.2), (0, 1 / 6), (0, 0.1)]


def _logit_rows(spark):
    rows = []
    for i in range(80):
        g, z = i // 40, (i // 20) % 2
        y = 1 if (i % 20) < (4 if g == 0 else 13) else 0
        rows.append((i, float(g), float(z), y, 1.0, i % 5))
    return spark.createDataFrame(rows, "i int, g double, z double, cancelled int, c double, fold int")


def test_split_is_exact_and_partition_free(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "source_row")
    a = sampling.train_test_split(df, "source_row", 0.7, 1)
    b = sampling.train_test_split(df.repartition(13), "source_row", 0.7, 1)
    train_a = {r.source_row for r in a.where("split = 'train'").collect()}
    train_b = {r.source_row for r in b.where("split = 'train'").collect()}
    assert len(train_a) == math.floor(0.7 * 1001) and train_a == train_b
    folds = sampling.assign_folds(df, "source_row", k=10, seed=1).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_best_split_matches_brute_force(spark):
    rows = [("A", 1)] * 3 + [("A", 0)] * 7 + [("B", 1)] * 8 + [("B", 0)] * 2 + [("C", 1)] * 5 + [("C", 0)] * 5
    df = spark.createDataFrame(rows, "payment_method string, cancelled int")
    got = {r.payment_method: r.side for r in stumps.best_factor_split(df, "payment_method").collect()}
    assert got == {"A": "left", "B": "right", "C": "left"}


def test_most_frequent_levels_ties_and_nulls(spark):
    rows = [
        ("Cash", "Lahore"),
        ("Card", "Lahore"),
        ("Card", None),
        ("Cash", None),
        (None, None),
        ("Wallet", "Karachi"),
    ]
    df = spark.createDataFrame(rows, "payment_method string, city string")
    modes = features.most_frequent_levels(df, ("payment_method", "city"))
    # Card and Cash tie at two lines each: the alphabetically first wins; NULLs never count.
    assert modes == {"payment_method": "Card", "city": "Lahore"}
    none = spark.createDataFrame([(None,), (None,)], "category string")
    assert features.most_frequent_levels(none, ("category",)) == {"category": None}


def test_restaurant_numbering_edges(spark):
    feed = spark.createDataFrame(
        [(5, "B"), (3, "A"), (9, "B"), (4, None), (7, "C")], "source_row bigint, restaurant_name string"
    )
    got = [tuple(r) for r in normalize.build_restaurants(feed, start=10).orderBy("restaurant_id").collect()]
    assert got == [(10, "A"), (11, "B"), (12, "C")]
    no_names = spark.createDataFrame([(1, None), (2, None)], "source_row bigint, restaurant_name string")
    assert normalize.build_restaurants(no_names).collect() == []


def test_split_cuts_the_hash_order_and_moves_no_rows(spark, capsys):
    df = spark.range(1000).withColumnRenamed("id", "source_row")
    split = sampling.train_test_split(df, "source_row", 0.7, 1)
    ordered = df.orderBy(sampling.seeded_hash("source_row", "split:1:"), "source_row").collect()
    train = {r.source_row for r in split.where("split = 'train'").collect()}
    assert train == {r.source_row for r in ordered[:700]} and split.count() == 1000
    split.explain()
    assert "Exchange" not in capsys.readouterr().out
    # the cut falls between copies of one key
    copies = df.where("source_row < 33").crossJoin(spark.range(3)).drop("id")
    assert sampling.train_test_split(copies, "source_row", 0.5, 1).where("split = 'train'").count() == 49
