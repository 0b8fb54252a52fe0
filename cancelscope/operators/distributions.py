"""Distributions of a numeric column per group: summaries, IQR outliers, box plots.

Exact quantiles come from :mod:`cancelscope.operators.ordering`; the per-group
fences they produce are a table of one row per group, broadcast back to the
data for counting.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cancelscope.operators.ordering import exact_quantiles, rank_values


def _per_group(df: DataFrame, by: str, names: list[str], rows: list[tuple]) -> DataFrame:
    """A small table of a group and its numbers, with a broadcast hint."""
    fields = [df.select(by).schema.fields[0], *[StructField(c, DoubleType()) for c in names]]
    return F.broadcast(df.sparkSession.createDataFrame(rows, StructType(fields)))


def _quantiles(df: DataFrame, by: str, value: str, probs: dict[str, float]) -> DataFrame:
    """A row per group with the named type-7 quantiles."""
    found = exact_quantiles(df, [by], [value], list(probs.values()))
    groups = sorted({group for group, _, _ in found}, key=str)
    return _per_group(df, by, list(probs), [(*g, *[found[g, value, p] for p in probs.values()]) for g in groups])


def numeric_summary(df: DataFrame, value: str = "price", by: str = "cancelled") -> DataFrame:
    """Minimum, Q1, median, mean, Q3 and maximum per group (type-7 quantiles)."""
    quants = _quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    simple = df.groupBy(by).agg(
        F.min(value).cast("double").alias("min"),
        F.avg(value).cast("double").alias("mean"),
        F.max(value).cast("double").alias("max"),
    )
    return simple.join(quants, on=by).select(
        F.col(by), "min", "q1", "median", "mean", "q3", "max"
    ).orderBy(by)


def iqr_outliers(df: DataFrame, value: str = "price", by: str = "cancelled", k: float = 1.5) -> DataFrame:
    """Count per group strictly outside [Q1 - k IQR, Q3 + k IQR]; zero groups included."""
    quants = _quantiles(df, by, value, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    outside = (v < F.col("q1") - F.lit(k) * iqr) | (v > F.col("q3") + F.lit(k) * iqr)
    counted = (
        df.where(v.isNotNull())
        .join(quants, on=by)
        .groupBy(by, "q1", "q3")
        .agg(F.count_if(outside).cast("bigint").alias("n_outliers"))
    )
    return counted.select(by, "q1", "q3", "n_outliers").orderBy(by)


def box_stats(df: DataFrame, value: str = "price", by: str = "cancelled", coef: float = 1.5) -> DataFrame:
    """Tukey box-plot statistics per group: hinges, median, whisker ends, points beyond.

    Hinges sit at depth d = floor((n + 3) / 2) / 2 from each end (the mean of
    the values at ranks floor(d) and ceil(d)); whiskers reach the most
    extreme values within ``coef`` hinge spreads of the hinges.
    """

    def hinge_ranks(n: int, p: float) -> tuple[int, int]:
        depth = (n + 1) / 2 if p == 0.5 else math.floor((n + 3) / 2) / 2
        near, far = math.floor(depth), math.ceil(depth)
        return (n + 1 - far, n + 1 - near) if p > 0.5 else (near, far)

    found = rank_values(df, [by], [value], [0.25, 0.5, 0.75], hinge_ranks)
    rows = []
    for group in sorted({group for group, _, _ in found}, key=str):
        hinges = []
        for p in (0.25, 0.5, 0.75):
            n, values = found[group, value, p]
            hinges.append(sum(values[r] for r in hinge_ranks(n, p)) / 2)
        spread = hinges[2] - hinges[0]
        rows.append((*group, *hinges, hinges[0] - coef * spread, hinges[2] + coef * spread))
    hinges = _per_group(df, by, ["lower_hinge", "median", "upper_hinge", "_lo_fence", "_hi_fence"], rows)
    v = F.col(value)
    inside = (v >= F.col("_lo_fence")) & (v <= F.col("_hi_fence"))
    agg = (
        df.where(v.isNotNull())
        .join(hinges, on=by)
        .groupBy(by, "lower_hinge", "median", "upper_hinge")
        .agg(
            F.min(F.when(inside, v)).cast("double").alias("whisker_low"),
            F.max(F.when(inside, v)).cast("double").alias("whisker_high"),
            F.count_if(~inside).cast("bigint").alias("n_out"),
        )
    )
    return agg.select(
        by, "whisker_low", "lower_hinge", "median", "upper_hinge", "whisker_high", "n_out"
    ).orderBy(by)


def approx_quantiles(
    df: DataFrame,
    value: str = "price",
    by: str = "cancelled",
    probs: tuple[float, ...] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with rank error at most n / accuracy; exact n.

    One aggregation with ``percentile_approx``: a bounded sketch per group,
    no sort of the data.
    """
    agg = df.where(F.col(value).isNotNull()).groupBy(by).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("qs"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
    return agg.select(
        by,
        F.posexplode("qs").alias("i", "value"),
        "n",
    ).select(
        by,
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
        "n",
    ).orderBy(by, "p")
