"""Global order statistics and ranks without a single-partition window.

Exact quantiles, row ranks and cumulative sums need a global order.  A
window with no partition key would pull every row into one task, so the ranking
helpers cut the value range into buckets first:

1. split the values into ranges (approximate quantiles of the
   data, or the top bits of a uniform hash),
2. total each bucket (a table of at most groups x buckets rows),
3. turn the totals into offsets with a window over that small table,
4. finish the order inside each bucket, in parallel, and add the offset.

Buckets hold about ``ROWS_PER_BUCKET`` rows each.

Exact quantiles don't need the order of all values.  They are found by narrowing
ranges: a sketch gives a range that must hold the wanted rank, the next pass
counts the values below the range and those inside it, and only the few inside
are looked at one by one.  No value outside a range is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# rows that one task puts in order; the number of buckets follows the data
ROWS_PER_BUCKET = 200_000
# a quantile sketch is off by at most (rows / accuracy) ranks
SKETCH_ACCURACY = 10_000
# values of one range that are counted one by one
VALUES_TO_LOOK_AT = 100_000


def value_splits(
    df: DataFrame, value: str, rows_per_bucket: int = ROWS_PER_BUCKET, n_buckets: int | None = None
) -> list[float]:
    """Bucketizer splits at approximate quantiles of ``value``.

    They are about ``rows_per_bucket`` rows apart, or cut the rows into ``n_buckets``.
    """
    if n_buckets is None:
        n_buckets = -(-df.count() // rows_per_bucket)
    if n_buckets <= 1:
        return [float("-inf"), 0.0, float("inf")]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(
        F.percentile_approx(F.col(value).cast("double"), probs, 10 * n_buckets).alias("q")
    ).first()
    inner = sorted({float(x) for x in (row["q"] or []) if x is not None})
    if not inner:
        # no values at all: one split point keeps the bucketing valid
        inner = [0.0]
    return [float("-inf"), *inner, float("inf")]


def with_value_bucket(
    df: DataFrame, value: str, splits: list[float], bucket: str = "_bucket"
) -> DataFrame:
    """Adds the bucket index of ``value``; equal values always share a bucket."""
    tmp = f"{bucket}_x"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket, handleInvalid="keep")
    out = b.transform(df.withColumn(tmp, F.col(value).cast("double")))
    return out.withColumn(bucket, F.col(bucket).cast("int")).drop(tmp)


def hash_bucket(h: Column, bits: int, hash_bits: int = 60) -> Column:
    """The top ``bits`` bits of a non-negative ``hash_bits``-bit hash."""
    return F.shiftright(h, hash_bits - bits).cast("int")


def bucket_bits_for(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, min_bits: int = 4) -> int:
    """Enough hash-prefix bits that a bucket holds about ``rows_per_bucket`` rows."""
    bits = min_bits
    while (n_rows >> bits) > rows_per_bucket and bits < 40:
        bits += 1
    return bits


def _bucket_offsets(
    bucketed: DataFrame, groups: list[str], bucket: str, sums: dict[str, Column]
) -> DataFrame:
    """Per (group, bucket): totals and the running total of earlier buckets."""
    totals = bucketed.groupBy(*groups, bucket).agg(
        *[expr.alias(f"_tot_{name}") for name, expr in sums.items()]
    )
    w = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return totals.select(
        *groups,
        bucket,
        *[F.col(f"_tot_{name}") for name in sums],
        *[
            F.coalesce(F.sum(f"_tot_{name}").over(w), F.lit(0)).alias(f"_off_{name}")
            for name in sums
        ],
    )


def global_row_number(
    df: DataFrame, order_cols: list[str], bucket: Column, name: str = "rank"
) -> DataFrame:
    """Adds a 1-based rank over the whole frame by ``order_cols``.

    ``bucket`` must be non-decreasing in ``order_cols`` (a prefix of the sort
    key, such as the top bits of a hash).  Ties in ``order_cols`` are not
    broken, so the columns should form a unique key.
    """
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, [], "_bucket", {"n": F.count(F.lit(1))}).select(
        "_bucket", F.col("_off_n").alias("_off")
    )
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    ranked = b.join(offsets, on="_bucket").withColumn(
        name, (F.row_number().over(w) + F.col("_off")).cast("bigint")
    )
    return ranked.drop("_bucket", "_off")


def rank_by_value(
    df: DataFrame, order_cols: list[str], name: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Adds a 1-based rank over the whole frame by ``order_cols`` (a unique key).

    The first order column must be numeric: its approximate quantiles cut the
    frame into value ranges, each numbered on its own task, so no task holds
    the whole frame.
    """
    splits = value_splits(df, order_cols[0], rows_per_bucket)
    bucketed = with_value_bucket(df, order_cols[0], splits, "_vbucket")
    return global_row_number(bucketed, order_cols, F.col("_vbucket"), name).drop("_vbucket")


def prefix_sums(
    df: DataFrame,
    value: str,
    sum_cols: list[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    splits: list[float] | None = None,
) -> DataFrame:
    """Adds ``<c>_below`` = sum of ``c`` over rows with a strictly smaller ``value``.

    Rows must have distinct values of ``value`` (for example the output of a
    group-by on it).
    """
    splits = splits or value_splits(df, value, rows_per_bucket)
    b = with_value_bucket(df, value, splits)
    offsets = _bucket_offsets(b, [], "_bucket", {c: F.sum(c) for c in sum_cols}).select(
        "_bucket", *[F.col(f"_off_{c}") for c in sum_cols]
    )
    w = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(offsets, on="_bucket")
    for c in sum_cols:
        out = out.withColumn(
            f"{c}_below", F.coalesce(F.sum(c).over(w), F.lit(0)) + F.col(f"_off_{c}")
        )
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


@dataclass
class _Range:
    """Values between which the wanted ranks of one group and column must lie; None is no limit."""

    ranks: tuple[int, ...]
    low: float | None = None
    high: float | None = None


def _cells_in_ranges(df: DataFrame, groups: list[str], ranges: dict[tuple, _Range]) -> DataFrame:
    """(at, inside, v): values up to the end of each range, numbered ``at``; those below it have no ``v``."""
    keys = df.select(*groups).schema.fields
    schema = StructType(
        [
            *[StructField(f"_g{i}", f.dataType) for i, f in enumerate(keys)],
            StructField("column", StringType()),
            StructField("at", IntegerType()),
            StructField("low", DoubleType()),
            StructField("high", DoubleType()),
        ]
    )
    rows = [(*group, column, at, r.low, r.high) for at, ((group, column, _), r) in enumerate(ranges.items())]
    table = df.sparkSession.createDataFrame(rows, schema)
    columns = sorted({column for _, column, _ in ranges})
    named = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]
    own = [F.col(g).alias(f"_own{i}") for i, g in enumerate(groups)]
    cells = df.select(*own, F.inline(F.array(*named))).where("v IS NOT NULL").withColumnRenamed("column", "_column")
    same = F.col("_column") == F.col("column")
    for i in range(len(groups)):
        same &= F.col(f"_own{i}").eqNullSafe(F.col(f"_g{i}"))
    inside = F.col("low").isNull() | (F.col("v") >= F.col("low"))
    return (
        cells.join(F.broadcast(table), same)
        .where("high IS NULL OR v <= high")
        .select("at", inside.alias("inside"), F.when(inside, F.col("v")).alias("v"))
    )


def _refine(df: DataFrame, groups: list[str], ranges: dict[tuple, _Range], margin: float) -> None:
    """Counts the values below and inside each range, and narrows it by a sketch of those inside."""
    cells = _cells_in_ranges(df, groups, ranges)
    sizes = {(r["at"], r["inside"]): r["n"] for r in cells.groupBy("at", "inside").agg(F.count("*").alias("n")).collect()}
    ends = []
    for at, r in enumerate(ranges.values()):
        below, inside = sizes.get((at, False), 0), sizes[at, True]
        ends.append(min(1.0, max(0.0, (min(r.ranks) - below) / inside - margin)))
        ends.append(max(0.0, min(1.0, (max(r.ranks) - below) / inside + margin)))
    sketches = cells.where("inside").groupBy("at").agg(F.percentile_approx("v", ends, SKETCH_ACCURACY).alias("q"))
    narrowed = list(ranges.values())
    for row in sketches.collect():
        narrowed[row["at"]].low, narrowed[row["at"]].high = row["q"][2 * row["at"] : 2 * row["at"] + 2]


def rank_values(
    df: DataFrame,
    groups: list[str],
    columns: list[str],
    probs: list[float],
    ranks: Callable[[int, float], tuple[int, ...]],
    margin: float = 3 / SKETCH_ACCURACY,
) -> dict[tuple, tuple[int, dict[int, float]]]:
    """Exact order statistics of several numeric columns at once, for a few groups.

    ``ranks(n, p)`` gives the wanted 1-based ranks among ``n`` values; they must
    lie within two of ``n * p``.  Returns ``{(group, column, p): (n, {rank: value})}``
    for each group with values; NULL is ignored.

    Two passes over ``df`` are enough up to some 10^8 values a column; every
    further factor of a thousand takes two more.
    """
    ends = [x for p in probs for x in (max(0.0, p - margin), min(1.0, p + margin))]
    sketches = []
    for i, c in enumerate(columns):
        value = F.col(c).cast("double")
        sketches += [F.count(value).alias(f"_n{i}"), F.percentile_approx(value, ends, SKETCH_ACCURACY).alias(f"_q{i}")]
    ranges, sizes = {}, {}
    for row in df.groupBy(*groups).agg(*sketches).collect():
        for i, c in enumerate(columns):
            n, quantiles = row[f"_n{i}"], row[f"_q{i}"]
            for j, p in enumerate(probs if n else []):
                key = (tuple(row[: len(groups)]), c, p)
                sizes[key] = n
                ranges[key] = _Range(ranks(n, p), *(quantiles[2 * j : 2 * j + 2] if n > VALUES_TO_LOOK_AT else ()))
    if not ranges:
        return {}
    # different values that a range may hold
    inside = max(sizes.values()) * 3 * margin
    while inside > VALUES_TO_LOOK_AT:
        _refine(df, groups, ranges, margin)
        inside *= 3 * margin
    keys, below = list(ranges), [0] * len(ranges)
    found: dict[tuple, dict[int, float]] = {k: {} for k in keys}
    counted = _cells_in_ranges(df, groups, ranges).groupBy("at", "v").agg(F.count("*").alias("n")).collect()
    for row in sorted(counted, key=lambda r: (r["at"], r["v"] is not None, r["v"] or 0.0)):
        key, start = keys[row["at"]], below[row["at"]]
        below[row["at"]] = start + row["n"]
        if row["v"] is not None:
            found[key].update({r: row["v"] for r in ranges[key].ranks if start < r <= start + row["n"]})
    if any(set(ranges[k].ranks) - set(found[k]) for k in keys):
        # a sketch was further off than expected: look at wider ranges
        return rank_values(df, groups, columns, probs, ranks, 10 * margin)
    return {k: (sizes[k], values) for k, values in found.items()}


def exact_quantiles(df: DataFrame, groups: list[str], columns: list[str], probs: list[float]) -> dict[tuple, float]:
    """Linear-interpolation quantiles (h = (n - 1) p + 1), exactly: ``{(group, column, p): value}``."""

    def around(n: int, p: float) -> tuple[int, ...]:
        j = math.floor((n - 1) * p + 1)
        return j, min(j + 1, n)

    out = {}
    for (group, column, p), (n, values) in rank_values(df, groups, columns, probs, around).items():
        h = (n - 1) * p + 1
        low, high = (values[r] for r in around(n, p))
        out[group, column, p] = low + (h - math.floor(h)) * (high - low)
    return out
