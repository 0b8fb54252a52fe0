"""Source divergence audit: which sources of a language use its terms differently.

Terms are counted by single-pass in-memory indexing: a task keeps postings
(which source has a term how often) until its memory is full, writes them as a
run in order of terms, and starts anew.  Runs are dealt by language and term, so
that each shard merges its runs into the frequencies of whole terms.

Each group (a source of a language) gives each kept term a smoothed share ``p``
in units of 1e-9, so a term that it lacks still has the share ``base``.  Two
shares differ by ``f(p, q) = (p - q)^2 / (p + q)``, rounded down.  The
divergence of two groups sums this over all terms, most of which one or both
lack: it is the value for two groups without any term, plus a correction for
the terms of each, plus one for the terms they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.llm.termblocks import counted_terms
from cancelscope.llm.wordspans import all_but, byte_classes
from cancelscope.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

CLASSES = byte_classes(all_but("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
# corrections of pairs that are computed at once, and sums of pairs that a task keeps
PAIRS_AT_ONCE = 1_000_000


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in counted_terms(batches, CLASSES, ("lang", "source")):
        yield run.select(["lang", "source", "term", "n", "texts"])


def term_postings(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, sources): who uses each term how often, of a table (lang, source, text).

    Only terms in at least ``min_docs`` documents of their language are kept.
    """
    runs = docs.mapInArrow(_index, "lang string, source string, term string, n bigint, texts bigint")
    return (
        runs.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("texts").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", "sources")
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), without overflow; NULL without terms."""
    wide = [c.cast("decimal(20,0)") for c in (n, total, terms)]
    part = F.call_function("div", F.lit(SCALE) * (wide[0] + 2), F.nullif(wide[1] + 2 * wide[2], F.lit(0)))
    return (part + 1).cast("bigint")


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _array_difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of the pair keys with exact sums of their values."""
    pairs, which = np.unique(np.concatenate(keys), axis=0, return_inverse=True)
    sums = np.zeros(len(pairs), np.int64)
    np.add.at(sums, which.ravel(), np.concatenate(values))
    return pairs, sums


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams postings and sums, per pair of groups, the corrections for their common terms."""
    keys, values, held = [], [], 0

    def out() -> pa.RecordBatch:
        pairs, sums = _summed(keys, values)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(sums)], ["a", "b", "value"])

    for batch in batches:
        lists = batch.column("groups")
        flat = lists.flatten()
        group, p, base = (flat.field(k).to_numpy() for k in ("id", "p", "base"))
        ends = np.repeat(np.cumsum(lists.value_lengths().to_numpy()), lists.value_lengths().to_numpy())
        # each posting meets the ones behind it in its list, one distance at a time
        here, step = np.arange(len(group)), 1
        while len(here := here[here + step < ends[here]]):
            for first in range(0, len(here), PAIRS_AT_ONCE):
                i = here[first : first + PAIRS_AT_ONCE]
                j = i + step
                more = _array_difference(p[i], p[j]) - _array_difference(p[i], base[j])
                more += _array_difference(base[i], base[j]) - _array_difference(base[i], p[j])
                pairs, sums = _summed([np.sort(np.stack([group[i], group[j]], axis=1), axis=1)], [more])
                keys.append(pairs)
                values.append(sums)
                held += len(pairs)
                if held >= 4 * PAIRS_AT_ONCE:
                    pairs, sums = _summed(keys, values)
                    keys, values, held = [pairs], [sums], len(pairs)
                    if held >= PAIRS_AT_ONCE:
                        yield out()
                        keys, values, held = [], [], 0
            step += 1
    if keys:
        yield out()


def divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    min_docs: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's terms differ from others of its language.

    Part ``pair`` ranks the other sources by divergence, the furthest first.
    Part ``term`` lists the ``top`` terms that the source uses most beyond the
    language as a whole.  Ties go by item.  Terms are runs of letters, A-Z
    lower-cased, that at least ``min_docs`` documents of the language have.

    NULL languages, sources and texts count as ''.  A group without kept terms
    still takes part; repeated rows are documents of their own.
    """
    rows = docs.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    )
    postings = stored(term_postings(rows, min_docs))
    single = postings.select("lang", "term", F.inline("sources"))
    terms = postings.groupBy("lang").agg(F.count("*").alias("terms"))
    used = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).withColumn("base", _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = stored(groups.withColumn("id", F.monotonically_increasing_id()))
    known = lookup(groups, 6)
    shares = single.join(known, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    common = (
        shares.groupBy("lang", "term")
        .agg(F.collect_list(F.struct("id", "p", "base")).alias("groups"))
        .select("groups")
        .mapInArrow(_common_terms, "a bigint, b bigint, value bigint")
        .groupBy("a", "b")
        .agg(F.sum("value").alias("value"))
    )
    other = groups.select("lang", F.col("id").alias("other"), F.col("source").alias("item"), F.col("base").alias("q"))
    other = lookup(other, 4)
    own = (
        shares.groupBy("lang", "id", "base", "p")
        .agg(F.count("*").alias("n"))
        .join(other, "lang")
        .where("id <> other")
        .groupBy("id", "other")
        .agg(F.sum(F.col("n") * (_difference(F.col("p"), F.col("q")) - _difference(F.col("base"), F.col("q")))).alias("value"))
    )
    corrections = common.select("a", "b", "value").unionByName(
        own.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "value")
    )
    corrections = corrections.groupBy("a", "b").agg(F.sum("value").alias("more"))
    pairs = (
        groups.join(other, "lang")
        .where("id <> other")
        .withColumns({"a": F.least("id", "other"), "b": F.greatest("id", "other")})
        .join(corrections, ["a", "b"], "left")
        .withColumn("value", F.coalesce(F.col("terms") * _difference(F.col("base"), F.col("q")), F.lit(0)) + F.coalesce("more", F.lit(0)))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    whole = single.groupBy("lang").agg(F.sum("n").alias("lang_total"))
    in_lang = postings.select("lang", "term", F.aggregate("sources", F.lit(0).cast("bigint"), lambda s, x: s + x["n"]).alias("lang_n"))
    typical = (
        shares.join(in_lang, ["lang", "term"])
        .join(lookup(whole, 2), "lang")
        .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of every source of ``documents`` within its language."""
    return divergence(read_table(spark, root, "documents").select("text", "lang", "source"))
