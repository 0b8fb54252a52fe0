"""Prepares a document corpus for training, stage by stage.

Each stage is a function of (spark, docs, data_root) that takes the documents
its predecessor kept.  All but the last return the columns of ``documents``;
``run`` writes every stage's result to shared storage, so a lost executor
repeats one stage at most.

NULL, empty and repeated texts, texts of any length and further columns are
taken as they come: an empty text can't be toxic, boilerplate or a copy of
another, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm import line_dedup, near_duplicates, piece_encoding, source_mixing, toxicity
from cancelscope.llm.shared import stored
from cancelscope.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted to the root's labels finds toxic go."""
    return toxicity.drop_toxic(docs, toxicity.train_on_table(spark, root, docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that a source repeats on many documents go; every document stays."""
    cleaned = line_dedup.drop_boilerplate(docs)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are dropped or repeated until sources have their target shares."""
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    Columns ``ids`` and ``n_tokens`` of the documents are replaced.
    """
    encoded = piece_encoding.encode_texts(docs.drop("ids", "n_tokens"))
    return encoded.select("row.*", F.col("decoded").alias("text"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a data root."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
