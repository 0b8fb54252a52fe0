"""Chi-square tests of categorical attributes against cancellation."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def chi_square_tail(x: float, dof: int) -> float:
    """Chance that a chi-square variable with ``dof`` degrees of freedom is at least ``x``."""
    if x <= 0:
        return 1.0
    half, first = x / 2, (dof % 2) / 2
    terms = (math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in (first + i for i in range(dof // 2)))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


@F.pandas_udf(DoubleType())
def _tail(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else chi_square_tail(a, int(b)) for a, b in zip(x, dof)], dtype=float)


def association(rows: DataFrame, attributes: tuple[str, ...], label: str = "cancelled") -> DataFrame:
    """Per attribute: levels, Pearson chi-square against the 0/1 label, its p-value and Cramer's V.

    Rows are reduced to counts per attribute and level first.  With one level
    or one label there is nothing to test and the statistics are NULL.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level")) for a in attributes]))
    levels = (
        rows.select(cells.alias("cell"), label)
        .groupBy("cell.attribute", "cell.level")
        .agg(F.count("*").alias("n"), F.sum(label).cast("bigint").alias("pos"))
        .withColumn("neg", F.col("n") - F.col("pos"))
    )
    sums = levels.groupBy("attribute").agg(
        F.count("*").alias("levels"),
        F.sum("n").alias("total"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * F.col("pos") / F.col("n")).alias("pos_share"),
        F.sum(F.col("neg") * F.col("neg") / F.col("n")).alias("neg_share"),
    )
    # the sum of (observed - expected)^2 / expected, with the row and column totals multiplied out
    statistic = F.col("total") * (F.col("pos_share") / F.col("pos") + F.col("neg_share") / F.col("neg") - 1)
    testable = (F.col("levels") > 1) & (F.col("pos") > 0) & (F.col("neg") > 0)
    tested = sums.withColumn("chi_square", F.when(testable, F.greatest(statistic, F.lit(0.0))))
    return tested.select(
        "attribute",
        "levels",
        "chi_square",
        (F.col("levels") - 1).alias("dof"),
        F.round(_tail("chi_square", F.col("levels") - 1), 6).alias("p_value"),
        F.sqrt(F.col("chi_square") / F.col("total")).alias("cramers_v"),
    )
