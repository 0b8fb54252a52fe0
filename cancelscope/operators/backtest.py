"""Replays the feed month by month: what would a model have known, and would acting on it have paid?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cancelscope.functions.dates import parse_mdy_date
from cancelscope.functions.labels import cancel_label
from cancelscope.operators import features
from cancelscope.operators.risk import RISK_NUMBERS, with_factors

TERMS = (*features.FACTOR_TERMS, *RISK_NUMBERS)
LEVELS = tuple(f"{t}_level" for t in TERMS)
# a value's rate counts as much as the overall rate once it has this many orders
PRIOR_ORDERS = 50.0
# scores have four decimals, so a month has at most 10,001 different ones
SCORE_PLACES = 4
MISS_COST = 5


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def _level(term: str) -> Column:
    """A term's value as text; numbers are grouped by size, two groups per doubling."""
    if term not in RISK_NUMBERS:
        return F.col(term)
    value = F.signum(term) * F.floor(2 * F.log2(1 + F.abs(F.col(term))))
    return F.coalesce(value.cast("int").cast("string"), F.lit("missing"))


def order_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines with an order id: label, order day, each term's level, and the months in which they count.

    A line is its order's latest from the month after its arrival (``since``) until
    the month after the next line's (``until``).  ``is_first`` marks the order's first
    line, and ``outcome`` is the label of its latest.
    """
    arrived = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    lines = with_factors(features.numeric_columns(feed.where(F.col("order_id") != ""))).select(
        "order_id",
        "source_row",
        "received_at",
        cancel_label("delivery_status", "words").alias("cancelled"),
        F.to_date(parse_mdy_date("order_date")).alias("order_day"),
        *[_level(t).alias(name) for t, name in zip(TERMS, LEVELS)],
        _next_month(arrived).alias("since"),
    )
    versions = Window.partitionBy("order_id").orderBy("received_at", "source_row")
    order = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = lines.withColumns(
        {
            "until": F.lead("since").over(versions),
            "next_row": F.lead("source_row").over(versions),
            "is_first": F.col("source_row") == F.min("source_row").over(order),
            "outcome": F.last("cancelled").over(order),
        }
    )
    # copies of a line follow each other; the last one stays
    return placed.where("next_row IS NULL OR next_row <> source_row").drop("received_at", "next_row")


def monthly_knowledge(lines: DataFrame, months: list) -> DataFrame:
    """(month, n_train, n_train_cancelled, base, <term>_weights) for each of ``months``, from earlier lines only.

    Each line is added in its first month and taken back when a newer one
    replaces it.  These changes are summed per level and month before they are
    spread over the later months, so one pass serves all months.
    """
    start = F.greatest("since", _next_month(F.col("order_day")))
    known = lines.where("order_day IS NOT NULL").withColumn("start", start)
    known = known.where(F.col("until").isNull() | (F.col("start") < F.col("until")))
    changes = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))
    )
    # after the terms comes one level that all lines have
    summed = (
        known.select("cancelled", F.array(*LEVELS, F.lit("")).alias("levels"), F.inline(changes))
        .where("at IS NOT NULL")
        .select("at", "n", "cancelled", F.posexplode("levels").alias("term", "level"))
        .groupBy("at", "term", "level")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("cancelled")).alias("c"))
    )
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m >= F.col("at"))
    counts = summed.select("term", "level", "n", "c", F.explode(later).alias("month")).groupBy("month", "term", "level").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c")
    )

    def of_term(place: int, value: Column) -> Column:
        return F.when(F.col("term") == place, value)

    entry = F.struct("level", F.struct("n", "c"))
    by_month = counts.where("n > 0").groupBy("month").agg(
        F.sum(of_term(len(TERMS), F.col("n"))).alias("n_train"),
        F.sum(of_term(len(TERMS), F.col("c"))).alias("n_train_cancelled"),
        *[F.map_from_entries(F.collect_list(of_term(i, entry))).alias(f"{t}_weights") for i, t in enumerate(TERMS)],
    )
    rate = (F.col("n_train_cancelled") + 0.5) / (F.col("n_train") + 1)

    def weight(_: Column, found: Column) -> Column:
        own = (found["c"] + PRIOR_ORDERS * rate) / (found["n"] + PRIOR_ORDERS)
        return F.log(own / (1 - own)) - F.log(rate / (1 - rate))

    return by_month.select(
        "month",
        "n_train",
        "n_train_cancelled",
        F.log(rate / (1 - rate)).alias("base"),
        *[F.transform_values(f"{t}_weights", weight).alias(f"{t}_weights") for t in TERMS],
    )


def backtest(feed: DataFrame, cutoff: float = 1 / 6) -> DataFrame:
    """Per month with orders and earlier knowledge: quality and cost of flagging its risky orders.

    An order is scored from its first line, by how often earlier orders with each
    of its values were cancelled; the outcome is that of its latest line.  A missed
    cancellation costs five false alarms.  ``cost_without`` is the lower cost of
    flagging all orders or none.
    """
    lines = order_lines(feed).persist()
    try:
        dated = lines.where("is_first AND order_day IS NOT NULL").select(
            F.trunc("order_day", "month").alias("month"), F.col("outcome").alias("cancelled"), *LEVELS
        )
        months = [r["month"] for r in dated.select("month").distinct().collect()]
        # one row per month, sent to all orders: joined by month, most orders would meet in few tasks
        known = F.broadcast(monthly_knowledge(lines, months))
        total = F.col("base")
        for term, level in zip(TERMS, LEVELS):
            total += F.coalesce(F.col(f"{term}_weights")[F.col(level)], F.lit(0.0))
        score = F.round(1 / (1 + F.exp(-total)), SCORE_PLACES)
        keys = ("month", "n_train", "n_train_cancelled")
        counts = (
            dated.join(known, "month")
            .groupBy(*keys, score.alias("score"))
            .agg(F.sum("cancelled").alias("pos"), F.sum(1 - F.col("cancelled")).alias("neg"))
        )
        lower = F.sum("neg").over(Window.partitionBy("month").orderBy("score")) - F.col("neg") / 2
        flagged = F.col("score") >= cutoff
        sums = {"tp": (flagged, "pos"), "fp": (flagged, "neg"), "fn": (~flagged, "pos"), "tn": (~flagged, "neg")}
        result = (
            counts.withColumn("wins", F.col("pos") * lower)
            .groupBy(*keys)
            .agg(
                F.sum("wins").alias("wins"),
                *[F.sum(F.when(which, F.col(n)).otherwise(0)).alias(name) for name, (which, n) in sums.items()],
            )
            .withColumns({"n_cancelled": F.col("tp") + F.col("fn"), "others": F.col("fp") + F.col("tn")})
            .select(
                *keys,
                (F.col("n_cancelled") + F.col("others")).alias("n_orders"),
                "n_cancelled",
                F.try_divide("wins", F.col("n_cancelled") * F.col("others")).cast("double").alias("auc"),
                *sums,
                (MISS_COST * F.col("fn") + F.col("fp")).alias("cost"),
                F.least(MISS_COST * F.col("n_cancelled"), F.col("others")).alias("cost_without"),
            )
        )
        # one row per month
        found = result.collect()
    finally:
        lines.unpersist()
    return feed.sparkSession.createDataFrame(found, result.schema)
