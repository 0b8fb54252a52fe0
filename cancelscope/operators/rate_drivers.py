"""Which values of which attribute moved the cancellation rate from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_rate_drivers(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Splits each month's change of the cancelled share over the values of each dimension.

    ``orders`` has ``order_day``, a 0/1 column ``cancelled`` and the dimensions,
    without NULL.  A value contributes by cancelling more than the month before
    did on average, and by how much of all orders it has; the contributions of a
    dimension add up to the change.  Months without orders in the month before
    are left out.
    """
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    month = F.to_date(F.trunc("order_day", "month"))
    counts = (
        orders.select(month.alias("month"), "cancelled", F.inline(values))
        .groupBy("month", "dimension", "value")
        .agg(F.count("*").alias("n"), F.sum("cancelled").alias("c"))
    )
    # each count serves its own month and the next one
    zero = F.lit(0).cast("bigint")
    twice = F.array(
        F.struct("month", F.col("n").alias("n_orders"), F.col("c").alias("n_cancelled"),
                 zero.alias("prev_orders"), zero.alias("prev_cancelled")),
        F.struct(F.add_months("month", 1).alias("month"), zero.alias("n_orders"), zero.alias("n_cancelled"),
                 F.col("n").alias("prev_orders"), F.col("c").alias("prev_cancelled")),
    )
    numbers = ("n_orders", "n_cancelled", "prev_orders", "prev_cancelled")
    both = (
        counts.select("dimension", "value", F.inline(twice))
        .groupBy("month", "dimension", "value")
        .agg(*[F.sum(c).alias(c) for c in numbers])
    )
    whole = Window.partitionBy("month", "dimension")
    totals = both.withColumns({f"all_{c}": F.sum(c).over(whole) for c in numbers})
    rate = F.col("all_n_cancelled") / F.col("all_n_orders")
    before = F.col("all_prev_cancelled") / F.col("all_prev_orders")
    contribution = (F.col("n_cancelled") - before * F.col("n_orders")) / F.col("all_n_orders") - (
        F.col("prev_cancelled") - before * F.col("prev_orders")
    ) / F.col("all_prev_orders")
    return totals.where("all_n_orders > 0 AND all_prev_orders > 0").select(
        "month", "dimension", "value", *numbers,
        F.round(rate - before, 9).alias("rate_change"), F.round(contribution, 9).alias("contribution"),
    )
