"""Reproducible sampling: an exact train/test split and near-equal folds.

Rows are ordered by a seeded MD5 hash of their key (first 60 bits), with the
key itself breaking ties, so the result depends only on the seed and the
rows, never on partitioning.  A split only needs the row at which it cuts this
order.  Folds need all ranks, which come from the bucketed global rank of
:mod:`cancelscope.operators.ordering`, bucketed on the hash's top bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cancelscope.operators.ordering import bucket_bits_for, global_row_number, hash_bucket

# about so many rows are put in order to find the one at which a split cuts
ROWS_TO_SORT = 10_000


def seeded_hash(key: str, salt: str) -> Column:
    """First 15 hex digits of md5(salt || key) as a non-negative bigint."""
    digest = F.md5(F.concat(F.lit(salt), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def train_test_split(
    df: DataFrame, key: str = "source_row", fraction: float = 0.7, seed: int = 1
) -> DataFrame:
    """Adds ``split``: exactly floor(fraction * n) rows 'train', the rest 'test'."""
    n = df.count()
    cut = math.floor(fraction * n)
    hashed = df.where(F.col(key).isNotNull()).withColumn("_h", seeded_hash(key, f"split:{seed}:"))
    bits = bucket_bits_for(n, ROWS_TO_SORT)
    # the bucket that holds the last training row, and the rows before this bucket
    wanted, before = -1, 0
    for r in sorted(hashed.groupBy(hash_bucket(F.col("_h"), bits).alias("bucket")).count().collect()):
        if before + r["count"] >= cut:
            wanted = r["bucket"]
            break
        before += r["count"]
    inside = hashed.where(hash_bucket(F.col("_h"), bits) == wanted).select("_h", key)
    last = inside.orderBy("_h", key).limit(cut - before + 1).collect()[max(0, cut - before - 1) :] if cut else []
    if len(last) == 2 and last[0] == last[1]:
        # the cut parts rows with the same key
        ranked = global_row_number(hashed, ["_h", key], hash_bucket(F.col("_h"), bucket_bits_for(n)), name="_rank")
        return ranked.withColumn("split", F.when(F.col("_rank") <= F.lit(cut), "train").otherwise("test")).drop("_h", "_rank")
    is_train = F.lit(False)
    if last:
        h, k = last[0]
        is_train = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(key) <= F.lit(k)))
    return hashed.withColumn("split", F.when(is_train, "train").otherwise("test")).drop("_h")


def assign_folds(df: DataFrame, key: str = "source_row", k: int = 10, seed: int = 1) -> DataFrame:
    """Adds ``fold`` in 0..k-1 with fold sizes differing by at most one."""
    n = df.count()
    hashed = df.withColumn("_h", seeded_hash(key, f"fold:{seed}:"))
    ranked = global_row_number(
        hashed, ["_h", key], hash_bucket(F.col("_h"), bucket_bits_for(n)), name="_rank"
    )
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop(
        "_h", "_rank"
    )
