"""Closed-form one-factor model steps: the best Gini split and the one-factor logit.

Both reduce the rows to one (n, cancelled) pair per level with a single
aggregation; the model step then works on that level table, whose size is
the number of levels, not the number of rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def level_counts(df: DataFrame, factor: str, label: str = "cancelled") -> list[tuple[str, int, int]]:
    """(level, n, n_cancelled) per level, sorted by level in code-point order."""
    rows = (
        df.groupBy(factor)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("a"))
        .collect()
    )
    return sorted(((r[factor], int(r["n"]), int(r["a"] or 0)) for r in rows), key=lambda t: t[0])


def _impurity(n: int, a: int) -> Fraction:
    """n * 2p(1 - p) with p = a / n, exactly."""
    return Fraction(2 * a * (n - a), n) if n else Fraction(0)


def best_factor_split(df: DataFrame, factor: str, label: str = "cancelled") -> DataFrame:
    """Best two-group Gini split of a factor's levels, one row per level.

    'left' is the group holding the code-point-first level.  Ties go to the
    split whose left group has fewer levels, then to the smaller sorted list
    of left levels.  gain = root impurity - summed impurity of the groups.
    """
    levels = level_counts(df, factor, label)
    first = levels[0][0] if levels else None
    n_all = sum(n for _, n, _ in levels)
    a_all = sum(a for _, _, a in levels)
    root = _impurity(n_all, a_all)

    # a best two-class split separates the levels by rate, equal rates together;
    # with one rate all splits are equal and the first level stands alone
    rates = sorted({Fraction(a, n) for _, n, a in levels})

    def candidates():
        if len(rates) == 1:
            yield levels[:1]
        for cut in rates[1:]:
            below = [lv for lv in levels if Fraction(lv[2], lv[1]) < cut]
            has_first = any(lv[0] == first for lv in below)
            yield below if has_first else [lv for lv in levels if lv not in below]

    best = None
    for left in candidates():
        names = {lv[0] for lv in left}
        right = [lv for lv in levels if lv[0] not in names]
        if not right:
            continue
        nl, al = sum(lv[1] for lv in left), sum(lv[2] for lv in left)
        nr, ar = sum(lv[1] for lv in right), sum(lv[2] for lv in right)
        key = (_impurity(nl, al) + _impurity(nr, ar), len(left), sorted(names))
        if best is None or key < best[0]:
            best = (key, names)
    rows = []
    if best is not None:
        gain = float(root - best[0][0])
        for name, n, a in levels:
            rows.append((name, "left" if name in best[1] else "right", n, a, gain))
    schema = StructType(
        [
            StructField(factor, StringType()),
            StructField("side", StringType()),
            StructField("n", LongType()),
            StructField("n_cancelled", LongType()),
            StructField("gain", DoubleType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def one_factor_logistic(df: DataFrame, factor: str, label: str = "cancelled") -> DataFrame:
    """Maximum-likelihood logit of the label on one factor, in closed form.

    The baseline is the code-point-first level.  The fitted probability of a
    level is its observed rate, so every estimate and its standard error
    come from the level counts.  Estimates involving a rate of 0 or 1 are NULL.
    """
    per = df.groupBy(F.col(factor).alias("level")).agg(
        F.sum(label).cast("double").alias("a"),
        (F.count(F.lit(1)) - F.sum(label)).cast("double").alias("b"),
    )
    base_level = per.agg(F.min("level")).scalar()
    base = per.where(F.col("level") == base_level).select(
        F.col("a").alias("a0"), F.col("b").alias("b0")
    )
    ll = F.when(F.col("a") > 0, F.col("a") * F.log(F.col("a") / (F.col("a") + F.col("b")))).otherwise(
        0.0
    ) + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("a") + F.col("b")))).otherwise(0.0)
    deviance = per.agg((F.lit(-2.0) * F.sum(ll)).alias("d")).scalar()
    n_levels = per.agg(F.count(F.lit(1))).scalar()
    a0 = base.select("a0").scalar()
    b0 = base.select("b0").scalar()
    ok0 = (a0 > 0) & (b0 > 0)
    ok = (F.col("a") > 0) & (F.col("b") > 0) & ok0
    logit0 = F.log(a0 / b0)
    rows = per.select(
        F.when(F.col("level") == base_level, F.lit("(Intercept)"))
        .otherwise(F.concat(F.lit(factor), F.col("level")))
        .alias("term"),
        F.when(
            F.col("level") == base_level, F.when(ok0, logit0)
        ).otherwise(F.when(ok, F.log(F.col("a") / F.col("b")) - logit0)).alias("estimate"),
        F.when(
            F.col("level") == base_level, F.when(ok0, F.sqrt(1.0 / a0 + 1.0 / b0))
        ).otherwise(
            F.when(ok, F.sqrt(1.0 / F.col("a") + 1.0 / F.col("b") + 1.0 / a0 + 1.0 / b0))
        ).alias("std_error"),
        deviance.alias("deviance"),
        (deviance + F.lit(2.0) * n_levels).alias("aic"),
    )
    return rows
