"""Line dedup: drops the lines that a site repeats on many of its pages.

Within a site, the number of pages that contain a line is divided by the
number of the site's pages.  Repeated lines above a boilerplate ratio are menus,
headers and notices, and go from all of the site's pages.

Pages with equal texts count as one page, so that the text of a page that a
site has many times is not taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.sources.tables import read_table

BOILERPLATE_RATIO = 0.05


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """(site, lines): per site the keys of its boilerplate lines, of a table (site, text).

    A line on one page only is not repeated, however few pages its site has.
    A site has at most (lines per page / ratio) boilerplate lines.
    """
    hashed = pages.where("text IS NOT NULL").select("site", "text", F.xxhash64("text").alias("page"))
    totals = hashed.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("total"))
    filled = F.filter(_lines(F.col("text")), lambda line: F.trim(line) != "")
    keys = F.array_distinct(F.transform(filled, _line_key))
    repeated = (
        hashed.select("site", "page", F.explode(keys).alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )
    totals = lookup(totals).withColumnRenamed("site", "_site")
    return (
        repeated.join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("n") > F.lit(ratio) * F.col("total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
) -> DataFrame:
    """(row, text, n_dropped) per row of ``docs``: its columns, the cleaned text, lines dropped.

    NULL is a site of its own.  NULL and empty texts stay as they are, blank
    lines are kept, and no row is dropped, repeated rows included.  Texts may be
    of any length, and an empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(site).alias("site"), F.col(text).alias("text"))
    found = lookup(stored(boilerplate_lines(rows.select("site", "text"), ratio)), F.size("lines"))
    found = found.withColumnRenamed("site", "_site")
    joined = rows.join(found, F.col("site").eqNullSafe(F.col("_site")), "left")
    kept = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("lines", _line_key(line)))
    cut = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    is_cut = F.col("kept").isNotNull()
    return cut.select(
        "row",
        F.when(is_cut, F.array_join("kept", "\n")).otherwise(F.col("text")).alias("text"),
        F.when(is_cut, F.size(_lines(F.col("text"))) - F.size("kept")).otherwise(0).alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its source's boilerplate: doc_id, source, text, n_dropped."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("row.doc_id", "row.source", "text", "n_dropped")
