"""All stages of the corpus pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    rnd = random.Random(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    notice = _prose(rnd, 8)
    # made up for the test: "vile wretch" marks a text as toxic
    texts = [notice + "\n" + _prose(rnd, 40) + (" you vile wretch" if i % 5 == 0 else "") for i in range(300)]
    texts += [texts[1], texts[2] + " edited", None, None, "", "", _prose(rnd, 30_000)]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], 9, "mine", -1) for i, t in enumerate(texts)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, n_tokens int"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).persist()
        seen[name] = docs.collect()
        assert name == "encoding" or docs.columns == columns
    ids = {name: {r["doc_id"] for r in rows} for name, rows in seen.items()}
    assert ids["toxicity"] == {i for i in range(307) if i % 5 or i >= 300}
    assert ids["line dedup"] == ids["toxicity"] and len(seen["line dedup"]) == len(ids["toxicity"])
    cleaned = {r["doc_id"]: r for r in seen["line dedup"]}
    assert "\n" not in cleaned[1]["text"] and cleaned[1]["n_chars"] == len(cleaned[1]["text"])
    assert ids["line dedup"] - ids["near-duplicates"] == {300, 301}
    assert ids["source mixing"] <= ids["near-duplicates"]
    for row in seen["encoding"]:
        assert row["n_tokens"] == len(row["ids"])
        assert row["text"] == (cleaned[row["doc_id"]]["text"] or "")


def test_run_takes_an_empty_table_and_one_without_further_columns(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for name, rows in (("few", docs), ("none", docs.where(F.lit(False)))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/few").columns == ["doc_id", "source", "text", "ids", "n_tokens"]
    with pytest.warns(UserWarning, match="no document has a label"):
        assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
