"""The flat order CSV, read under either of its two missing-value rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.sources.tables import FEED_TEXT_COLUMNS

NUMBER_COLUMNS = ("order_frequency", "loyalty_points", "quantity", "price", "rating")


def read_order_csv(spark: SparkSession, path: str, missing: str = "raw") -> DataFrame:
    """One row of text columns per line of an order CSV with a header.

    ``missing`` is the rule for missing values: with ``raw`` every cell stays as
    in the file and none is NULL; with ``na`` a cell that is exactly NA is NULL,
    and so is an empty cell of a number column.  Cells may hold commas, doubled
    quotes and line breaks.  Columns are found by name; ``source_row`` is kept
    if the file has it.  Files are read whole, one per task, since a line break
    may belong to a cell.
    """
    if missing not in ("raw", "na"):
        raise ValueError(f"unknown missing-value rule {missing!r}")
    lines = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"')

    def cell(name: str):
        text = F.coalesce(F.col(name), F.lit(""))  # the reader gives NULL for an empty cell
        if missing == "raw":
            return text.alias(name)
        gone = text.isin("NA", "") if name in NUMBER_COLUMNS else text == "NA"
        return F.when(~gone, text).alias(name)

    keys = [F.col("source_row").cast("bigint")] if "source_row" in lines.columns else []
    return lines.select(*keys, *[cell(c) for c in FEED_TEXT_COLUMNS])
