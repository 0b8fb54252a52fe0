"""Mixing sources to target weights, with DataFrame functions only.

Each source gets a share of all words by its weight, but at most
``max_repeats`` times what it has; what it can't take goes to the others by
weight.  A document is taken ``floor(rate)`` times, where rate is its source's
target over its source's size, plus one more copy with probability equal to
the fraction.  That draw is a seeded hash of the document, so reruns agree.
Several seeds are tried per source in one aggregate, and the one whose draw
lands nearest to the target is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Adds ``target`` to a table with one row per source (source, source_size).

    Weights repeat along the sources in code point order, NULL last.  Sources
    are filled in the order in which they reach their cap; the windows run
    over this small table only.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    filling = everything.orderBy("_full_at", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    capped = (
        sizes.withColumn("_weight", F.get(cycle, place))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_before", F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_is_full", F.col("_full_at") * F.col("_open") <= F.col("_total") - F.col("_before"))
    )
    used = F.sum(F.when(F.col("_is_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    left = F.sum(F.when(F.col("_is_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    share = F.when(F.col("_is_full"), F.col("_cap")).otherwise(
        (F.col("_total") - used) * F.col("_weight") / left
    )
    return capped.select("source", "source_size", share.alias("target"))


def _drawn(seed: Column | int) -> Column:
    """Uniform number in [0, 1) from the document's id, size and a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64("id", "size", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    named = lookup(per_source).withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def plan_mix(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """(source, source_size, target, rate, seed) per source of a table (id, source, size)."""
    sizes = sized.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, max_repeats).withColumn(
            "rate", F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
        )
    )
    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_drawn(s) < fraction, F.col("size")).otherwise(0)) for s in range(SEEDS)]
    draws = _with_source(sized, targets).groupBy("source", "source_size", "target", "rate").agg(
        F.array(*extra).alias("extra")
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.transform("extra", lambda taken: F.abs(taken - wanted))
    seed = (F.array_position(misses, F.array_min(misses)) - 1).cast("int")
    return stored(draws.select("source", "source_size", "target", "rate", seed.alias("seed")))


def copies() -> Column:
    """How often the mix takes a document with columns id, size, rate and seed."""
    fraction = F.col("rate") - F.floor("rate")
    return (F.floor("rate") + (_drawn(F.col("seed")) < fraction).cast("int")).cast("int")


def mix_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Documents without words have no size; they are repeated like the others
    of their source.  NULL is a source of its own.  An empty table gives an
    empty one.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(doc_id).alias("id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
    )
    plan = plan_mix(stored(rows.select("id", "source", "size")), weights, max_repeats)
    taken = _with_source(rows, plan).withColumn("copies", copies()).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document: doc_id, size, source_size, target, taken, copies."""
    docs = read_table(spark, root, "documents")
    sized = stored(
        docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    )
    return _with_source(sized, plan_mix(sized)).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * copies()).cast("bigint").alias("taken"),
        copies().alias("copies"),
    )
