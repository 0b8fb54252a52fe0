"""One name for every written form of a city or restaurant."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def unify_names(written: dict[str, list[DataFrame]]) -> DataFrame:
    """(kind, name, canonical, n_rows) of all names; ``written`` has one-column tables per kind.

    Names that differ only in case, outer spaces or Unicode form are one place,
    called by the spelling that most rows have (of equals, the first by code
    point).  A blank name or ``NA`` is no place and has a NULL ``canonical``.
    Rows are counted per written name first, so the rest works on names only.
    """
    parts = [df.toDF("name").select(F.lit(kind).alias("kind"), "name") for kind, dfs in written.items() for df in dfs]
    rows = reduce(DataFrame.unionAll, parts)
    names = rows.where(F.col("name").isNotNull()).groupBy("kind", "name").agg(F.count("*").alias("n_rows"))
    spelled = names.withColumn("spelling", F.trim(composed("name"))).withColumn("place", F.lower("spelling"))
    spellings = spelled.where(~F.col("place").isin("", "na")).groupBy("kind", "place", "spelling").agg(F.sum("n_rows").alias("n"))
    best = spellings.groupBy("kind", "place").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("canonical"))
    return spelled.join(best, ["kind", "place"], "left").select("kind", "name", "canonical", "n_rows")
