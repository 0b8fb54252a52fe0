"""Cancellation rates by segment.

The loaded-database reports (payment, city, restaurant, high-loyalty
segments, price by outcome) read the order, customer and restaurant tables;
the feed reports (class balance, payment cross-tab, weekday, risky cities,
chart bars) read the flat feed.  Orders are always pre-aggregated to counts
per join key before they meet a dimension, so a hot key (a shared guest
account, one very large restaurant) is reduced map-side and the join only
sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.functions.labels import cancel_label
from cancelscope.functions.rounding import mean_of_cents_half_up, round_ratio_half_up
from cancelscope.operators.features import WEEKDAYS, fill_categories, time_feature_columns

RATE_PLACES = 3


def cents(price: Column) -> Column:
    """A two-decimal amount as whole cents (bigint)."""
    return F.round(price * F.lit(100)).cast("bigint")


def _order_counts(orders: DataFrame, keys: list[str], rule: str, with_price: bool = False):
    """Per key: order rows, cancelled rows and (optionally) price cents and count."""
    label = cancel_label("delivery_status", rule)
    aggs = [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(label).alias("n_cancelled"),
    ]
    if with_price:
        aggs += [F.sum(cents(F.col("price"))).alias("price_cents"), F.count("price").alias("n_price")]
    return orders.groupBy(*keys).agg(*aggs)


def _finish_rates(counts: DataFrame, keys: list[str], min_orders: int = 1) -> DataFrame:
    return (
        counts.where(F.col("n_orders") >= min_orders)
        .select(
            *keys,
            F.col("n_orders").cast("bigint").alias("n_orders"),
            round_ratio_half_up(F.col("n_cancelled"), F.col("n_orders"), RATE_PLACES).alias(
                "cancellation_rate"
            ),
        )
        .orderBy(F.desc("cancellation_rate"), *[F.asc_nulls_first(k) for k in keys])
    )


def rate_by_payment(orders: DataFrame, rule: str = "stems") -> DataFrame:
    """(payment_method, n_orders, cancellation_rate) over all order rows, highest first."""
    return _finish_rates(_order_counts(orders, ["payment_method"], rule), ["payment_method"])


def rate_by_city(
    orders: DataFrame, customers: DataFrame, min_orders: int = 50, rule: str = "stems"
) -> DataFrame:
    """Rate per customer city for cities with at least ``min_orders`` order-customer pairs.

    Every order pairs with every customer row of its id, so a customer held
    by k rows counts its orders k times, once under each row's city.
    """
    per_customer = _order_counts(orders.where(F.col("customer_id").isNotNull()), ["customer_id"], rule)
    paired = per_customer.join(customers.select("customer_id", "city"), on="customer_id")
    per_city = paired.groupBy("city").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("n_cancelled").alias("n_cancelled")
    )
    return _finish_rates(per_city, ["city"], min_orders)


def rate_by_restaurant(orders: DataFrame, restaurants: DataFrame, rule: str = "stems") -> DataFrame:
    """Rate per restaurant name as written; ids sharing a name form one row."""
    per_id = _order_counts(
        orders.where(F.col("restaurant_id").isNotNull()), ["restaurant_id"], rule
    )
    named = per_id.join(restaurants.select("restaurant_id", "restaurant_name"), on="restaurant_id")
    per_name = named.groupBy("restaurant_name").agg(
        F.sum("n_orders").alias("n_orders"), F.sum("n_cancelled").alias("n_cancelled")
    )
    return _finish_rates(per_name, ["restaurant_name"])


def high_value_segments(
    orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    min_orders: int = 20,
    k: int = 15,
    rule: str = "cancel_only",
) -> DataFrame:
    """Top ``k`` (city, restaurant) segments by rate among customers above mean loyalty.

    The mean is over customer rows, not orders, and is a scalar subquery.
    Orders are counted per (customer, restaurant) before pairing with the
    customers above the mean and the restaurant names.
    """
    mean_points = customers.agg(F.avg("loyalty_points")).scalar()
    loyal = customers.where(F.col("loyalty_points") > mean_points).select("customer_id", "city")
    per_pair = _order_counts(
        orders.where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()),
        ["customer_id", "restaurant_id"],
        rule,
        with_price=True,
    )
    joined = per_pair.join(loyal, on="customer_id").join(
        restaurants.select("restaurant_id", "restaurant_name"), on="restaurant_id"
    )
    seg = joined.groupBy("city", "restaurant_name").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_cancelled").alias("n_cancelled"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("n_price").alias("n_price"),
    )
    return (
        seg.where(F.col("n_orders") >= min_orders)
        .select(
            "city",
            "restaurant_name",
            F.col("n_orders").cast("bigint").alias("n_orders"),
            mean_of_cents_half_up(F.col("price_cents"), F.col("n_price")).alias("avg_price"),
            round_ratio_half_up(F.col("n_cancelled"), F.col("n_orders"), RATE_PLACES).alias(
                "cancellation_rate"
            ),
        )
        .orderBy(
            F.desc("cancellation_rate"),
            F.asc_nulls_first("city"),
            F.asc_nulls_first("restaurant_name"),
        )
        .limit(k)
    )


def price_by_outcome(orders: DataFrame, rule: str = "stems") -> DataFrame:
    """Per label value: rows, and mean, lowest and highest non-NULL price to 2 places."""
    labelled = orders.withColumn("cancelled", cancel_label("delivery_status", rule))
    agg = labelled.groupBy("cancelled").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents(F.col("price"))).alias("price_cents"),
        F.count("price").alias("n_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        F.col("cancelled").cast("int").alias("cancelled"),
        F.col("n").cast("bigint").alias("n"),
        mean_of_cents_half_up(F.col("price_cents"), F.col("n_price")).alias("avg_price"),
        F.round("min_price", 2).alias("min_price"),
        F.round("max_price", 2).alias("max_price"),
    ).orderBy("cancelled")


# ---------------------------------------------------------------- feed reports


def _feed_labelled(feed: DataFrame) -> DataFrame:
    return feed.withColumn("cancelled", cancel_label("delivery_status", "words"))


def class_balance(feed: DataFrame) -> DataFrame:
    """(cancelled, n, share) over every feed line, share rounded half up to 3 places."""
    per = _feed_labelled(feed).groupBy("cancelled").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()
    return per.select(
        F.col("cancelled").cast("int").alias("cancelled"),
        F.col("n").cast("bigint").alias("n"),
        round_ratio_half_up(F.col("n"), total, 3).alias("share"),
    ).orderBy("cancelled")


def outcome_crosstab(feed: DataFrame, by: str = "payment_method") -> DataFrame:
    """Level x label line counts with the row proportion cancelled."""
    filled = fill_categories(_feed_labelled(feed).select(by, "cancelled"), (by,))
    per = filled.groupBy(by).agg(
        F.count_if(F.col("cancelled") == 0).alias("n_0"),
        F.count_if(F.col("cancelled") == 1).alias("n_1"),
    )
    n = F.col("n_0") + F.col("n_1")
    return per.select(
        by,
        F.col("n_0").cast("bigint").alias("n_0"),
        F.col("n_1").cast("bigint").alias("n_1"),
        n.cast("bigint").alias("n"),
        round_ratio_half_up(F.col("n_1"), n, 3).alias("rate"),
    ).orderBy(by)


def _weekday_levels(feed: DataFrame) -> DataFrame:
    return feed.sparkSession.createDataFrame(
        [(i, d) for i, d in enumerate(WEEKDAYS)], "day_index int, weekday string"
    )


def weekday_counts(feed: DataFrame) -> DataFrame:
    """All seven weekdays with line and cancelled counts (0 for a day without lines)."""
    days = _feed_labelled(feed).withColumn("weekday", time_feature_columns()["weekday"])
    per = (
        days.where(F.col("weekday").isNotNull())
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("n_cancelled"))
    )
    return (
        _weekday_levels(feed)
        .join(F.broadcast(per), on="weekday", how="left")
        .select(
            "day_index",
            "weekday",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("n_cancelled"), F.lit(0)).cast("bigint").alias("n_cancelled"),
        )
    )


def rate_by_weekday(feed: DataFrame) -> DataFrame:
    """Monday..Sunday: lines, cancelled lines and the rate (NULL for an empty day)."""
    return (
        weekday_counts(feed)
        .select(
            "day_index",
            "weekday",
            "n",
            "n_cancelled",
            round_ratio_half_up(F.col("n_cancelled"), F.col("n"), 3).alias("rate"),
        )
        .orderBy("day_index")
        .drop("day_index")
    )


def risky_cities(feed: DataFrame, min_lines: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` cities by unrounded rate among cities with >= ``min_lines`` lines.

    ``n`` counts only the cancelled lines, and a city without any
    cancellation is left out.
    """
    filled = fill_categories(_feed_labelled(feed).select("city", "cancelled"), ("city",))
    per = filled.groupBy("city").agg(
        F.count(F.lit(1)).alias("total"), F.sum("cancelled").alias("n")
    )
    return (
        per.where((F.col("total") >= min_lines) & (F.col("n") > 0))
        .select(
            "city",
            F.lit(1).cast("int").alias("cancelled"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("n") / F.col("total")).cast("double").alias("rate"),
        )
        .orderBy(F.desc("rate"), F.asc("city"))
        .limit(k)
    )


def _percent_label(n_cancelled: Column, n: Column) -> Column:
    """100 * n_cancelled / n with one decimal, half up, and a percent sign; NULL when n is 0."""
    share = round_ratio_half_up(n_cancelled, n, 3)
    return F.when(share.isNotNull(), F.format_string("%.1f%%", share * F.lit(100.0)))


def chart_bars(feed: DataFrame) -> DataFrame:
    """Bars of the payment and weekday rate charts: rate, percent label, axis top."""
    filled = fill_categories(
        _feed_labelled(feed).select("payment_method", "cancelled"), ("payment_method",)
    )
    pay = filled.groupBy(F.col("payment_method").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("n_cancelled")
    ).select(F.lit("payment").alias("chart"), "level", "n", "n_cancelled")
    days = weekday_counts(feed).select(
        F.lit("weekday").alias("chart"), F.col("weekday").alias("level"), "n", "n_cancelled"
    )
    bars = pay.unionByName(days).withColumn(
        "rate", F.when(F.col("n") > 0, F.col("n_cancelled") / F.col("n")).cast("double")
    )
    tops = bars.groupBy("chart").agg((F.max("rate") * F.lit(1.25)).alias("axis_top"))
    return bars.join(tops, on="chart").select(
        "chart", "level", "rate", _percent_label(F.col("n_cancelled"), F.col("n")).alias("label"), "axis_top"
    ).orderBy("chart", "level")
