"""How soon customers order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_until_next_order(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of staying away, of orders (customer_id, order_day, cancelled).

    An order's wait ends at its customer's next later order day; without one the
    order is watched up to the latest day of all.  Per ``cancelled`` and number
    of days at which waits end: orders that waited or were watched that long,
    waits that end then, and the share of customers still away.

    Orders are counted per customer and day first.  All later steps work on one
    row per number of days or calendar day.
    """
    days = orders.groupBy("customer_id", "order_day").agg(
        F.count_if(F.col("cancelled") == 0).alias("kept"), F.count_if(F.col("cancelled") == 1).alias("lost")
    )
    later = F.lead("order_day").over(Window.partitionBy("customer_id").orderBy("order_day"))
    waits = days.withColumn("wait", F.date_diff(later, F.col("order_day")))
    counts = (
        waits.groupBy("wait", F.when(F.col("wait").isNull(), F.col("order_day")).alias("watched_from"))
        .agg(F.sum("kept").alias("kept"), F.sum("lost").alias("lost"))
        # the latest day has no later order, so it is among those watched
        .withColumn("last_day", F.max("watched_from").over(Window.partitionBy(F.lit(0))))
    )
    each = F.array(*[F.struct(F.lit(v).alias("cancelled"), F.col(c).alias("n")) for v, c in enumerate(("kept", "lost"))])
    lengths = (
        counts.select(
            "wait", F.coalesce("wait", F.date_diff("last_day", "watched_from")).alias("days"), F.inline(each)
        )
        .groupBy("cancelled", "days")
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("n_returned"),
        )
    )
    longer = Window.partitionBy("cancelled").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_returned > 0")
    up_to = Window.partitionBy("cancelled").orderBy("days")
    away = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(up_to)
    return at_risk.select("cancelled", "days", "n_at_risk", "n_returned", away.alias("still_away"))
