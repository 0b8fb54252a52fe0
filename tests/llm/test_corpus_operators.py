"""Corpus operators against brute-force answers on small made-up rows.

The rows include NULL and empty texts, a very long one, copies, near copies,
ties and columns whose names clash with those that the operators use.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cancelscope.llm import (
    components,
    fingerprints,
    line_dedup,
    near_duplicates,
    piece_counts,
    piece_encoding,
    repeated_spans,
    source_mixing,
    toxicity,
    url_filter,
    vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, row string, id string, size int"


def _prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def _texts() -> list[str | None]:
    """Made-up texts; each group of near copies differs in a word or two."""
    rnd = random.Random(4)
    base = [_prose(rnd, 60) for _ in range(8)]
    near = [" ".join(["changed", *b.split()[1:]]) for b in base[:4]]
    shared = _prose(rnd, 50)
    odd = [None, "", "  \n", "one", "One  TWO three", "naïve ﬁ 漢字 \U0001f600 ▁x", "a" * 900, _prose(rnd, 4000)]
    return [*base, *near, base[0], base[0], *odd, base[6] + " " + shared, shared + base[7], (shared + " ") * 2]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], "r", "i", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library(docs, nothing):
    path = piece_encoding.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in piece_encoding.encode_texts(docs, path).collect():
        expected = library.encode(_texts()[row["row"]["doc_id"]] or "")
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected)
    assert piece_encoding.encode_texts(nothing, path).collect() == []


def test_token_counts_follow_greedy_longest_match(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(3, model.get_piece_size()) if not model.is_byte(i)}

    def tokens(word: str) -> int:
        word, n = "▁" + word, 0
        while word:
            size = next((k for k in range(min(len(word), 64), 0, -1) if word[:k] in pieces), 0)
            n += 1 if size else len(word[0].encode())
            word = word[size or 1 :]
        return n

    for row in piece_counts.count_tokens(docs, path).collect():
        words = WORD.findall(_texts()[row["row"]["doc_id"]] or "")
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(map(tokens, words)))
    assert piece_counts.count_tokens(nothing, path).collect() == []


def _shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("block_shingles", [3_000_000, 100])
def test_near_duplicates_equal_all_pairs(docs, nothing, block_shingles):
    sets = [_shingles(t, 5) for t in _texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: group.index(g) for g in group}
    found = near_duplicates.near_duplicates(docs, block_shingles=block_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), least[group[i]]) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicates(nothing).collect() == []


def test_one_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert set(ids.values()) == {1}
    assert {8, 9, 10, 11, 12, 13}.isdisjoint(ids) and {0, 1, 2, 3, 14, 15}.issubset(ids)


def test_one_of_each_group_stays_where_ids_are_equal_or_missing(spark):
    rnd = random.Random(6)
    first, second = _prose(rnd, 60), _prose(rnd, 60)
    rows = [(i, f"{t} {end}") for i, t in ((1, first), (None, second)) for end in ("x", "y", "z")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r["text"][:-2] for r in kept) == sorted([first, second])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    found = components.components(links.unionByName(spark.createDataFrame([(99, 98), (98, 98)], "u bigint, v bigint")))
    assert {(r["node"], r["component"]) for r in found.collect()} == {(n, 1) for n in range(1, 61)} | {(99, 98), (98, 98)}


def test_repeated_spans_equal_a_count_of_all_strings(docs, nothing):
    length = 60
    raw = [(t or "").encode() for t in _texts()]
    seen = Counter(b[k : k + length] for b in raw for k in range(len(b) - length + 1))
    for row in repeated_spans.drop_repeated_spans(docs, length=length, shard_bytes=3000).collect():
        text = raw[row["row"]["doc_id"]]
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s["last"] - s["first"] for s in row["removed"]) == gone.sum()
    assert repeated_spans.drop_repeated_spans(nothing).collect() == []


def test_a_passage_of_many_documents_is_dealt_to_many_tasks(spark, monkeypatch):
    length, rnd = 60, random.Random(9)
    passage = _prose(rnd, 40)
    texts = [f"{_prose(rnd, 12)} {passage} {_prose(rnd, 12)}" for _ in range(300)]
    search = repeated_spans._search_shard

    def bounded(length, shard_bytes):
        def run(batches):
            table = pa.Table.from_batches(batches)
            pieces = table.filter(pc.is_valid(table["piece"])) if table.num_rows else table
            around = Counter(pieces.column(0).to_pylist())
            assert max(around.values(), default=0) * length <= shard_bytes
            yield from search(length, shard_bytes)(iter(table.to_batches()))

        return run

    monkeypatch.setattr(repeated_spans, "_search_shard", bounded)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    found = repeated_spans.drop_repeated_spans(table, length=length, shard_bytes=6000).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["row"]["doc_id"]]
        gone = {k + i for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for i in range(length)}
        assert bytes(row["kept"]).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_mix_takes_near_the_targets_and_reruns_agree(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 5), f"s{i % 4}", "r", "i", 7) for i in range(4000)]
    many = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_documents(many)
    assert mixed.columns == many.columns
    words = F.sum(source_mixing.word_count(F.col("text"))).alias("n")
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(words).collect()}
    # weights 5, 2, 1, 5 of 12000 words
    expected = {"s0": 12000 * 5 / 13, "s1": 12000 * 2 / 13, "s2": 12000 / 13, "s3": 12000 * 5 / 13}
    assert all(abs(taken[s] - expected[s]) < 0.02 * expected[s] for s in expected)
    again = source_mixing.mix_documents(many.repartition(7))
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in again.collect())
    assert max(Counter(r["doc_id"] for r in source_mixing.mix_documents(docs).collect()).values()) <= 3
    assert source_mixing.mix_documents(nothing).collect() == []


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size bigint")
    targets = {r["source"]: r["target"] for r in source_mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": pytest.approx(800.0), None: 270.0}


def test_toxicity_on_held_out_texts(spark, nothing):
    rnd = random.Random(7)
    # made up for the test: "vile" words mark a text as toxic
    texts = [_prose(rnd, 30) + (" you vile wretch" if i % 4 == 0 else "") for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    scored = toxicity.score_texts(table, toxicity.train(table, labels)).where("row.doc_id >= 300").collect()
    assert all((r["score"] >= toxicity.TOXIC_FROM) == (r["row"]["doc_id"] % 4 == 0) for r in scored)
    untrained = toxicity.train(nothing, labels.limit(0))
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert [r["score"] for r in toxicity.score_texts(odd, untrained).collect()] == [0.5, 0.5]


def test_without_labels_no_document_is_dropped_as_toxic(docs, nothing):
    untrained = toxicity.train(docs, nothing.select("doc_id", F.lit(1).alias("toxic")))
    with pytest.warns(UserWarning, match="no document has a label"):
        assert toxicity.drop_toxic(docs, untrained).count() == len(_texts())


def _without_boilerplate(rows, ratio):
    """{id: (text, dropped lines)} by comparing every line with every distinct page of its site."""
    pages = {}
    for _, text, site in rows:
        if text is not None:
            pages.setdefault(site, set()).add(text)
    out = {}
    for i, text, site in rows:
        kept = []
        for line in (text or "").split("\n"):
            n = sum(any(line.strip(" ") == other.strip(" ") for other in page.split("\n")) for page in pages.get(site, ()))
            if not (line.strip(" ") and n > 1 and n > ratio * len(pages[site])):
                kept.append(line)
        out[i] = (text and "\n".join(kept), len((text or "").split("\n")) - len(kept))
    return out


def test_lines_on_many_pages_of_a_site_go(spark, nothing):
    rnd = random.Random(5)
    notice, menu = _prose(rnd, 25), ["Home", " Home ", "About us", "\t", ""]
    rows = [(i, f"{notice}\nstory {i}", "short pages") for i in range(40)]
    rows += [(100 + i, "\n".join(rnd.choices([*menu, "a", "b", _prose(rnd, 4)], k=6)), ("x", "y", None)[i % 3]) for i in range(60)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "only page", "z"), (203, "same\ntext", "w"), (204, "same\ntext", "w")]
    rows += [(205, "two\npages", "v"), (206, "two\nothers", "v"), (207, " \n".join(_prose(rnd, 9) for _ in range(3000)), "x")]
    for ratio in (0.05, 0.3):
        wide = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, source string, site string, n int")
        got = {r["row"]["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_boilerplate(wide, ratio=ratio).collect()}
        assert got == _without_boilerplate(rows, ratio)
        assert got[7] == ("story 7", 1) and got[202] == ("only page", 0) and got[205] == ("pages", 1)
        assert got[203] == got[204] == ("same\ntext", 0)
    assert line_dedup.drop_boilerplate(nothing).collect() == []


def test_url_rules(spark):
    cases = {
        "https://www.Example.ORG/es/x?q": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/dex": ("a.com", "/dex", None, "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "http://casinoroyale.net": ("casinoroyale.net", "", None, "allow"),
        "no scheme/org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    for r in url_filter.filter_urls(pages).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["page"]["url"]]


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    rng = np.random.default_rng(3)
    points = rng.integers(-20, 20, (600, 5))
    points[100:300] = points[0]  # many equal vectors, so many ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (7, points[7].tolist())]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    found = vector_search.top_neighbours(table, F.col("id") % 50 == 0).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 600, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, scores[i]) for i in best]
    few = vector_search.top_neighbours(table.where("id < 3"), F.col("id") == 0).collect()
    assert len(few) == 2
    assert vector_search.top_neighbours(table.where("id < 0"), F.col("id") == 0).collect() == []


def test_fingerprints_follow_the_share_of_terms(spark, docs):
    terms = fingerprints.lexicon(docs, max_share=0.5)
    marks = {r["row"]["doc_id"]: r["fingerprint"] for r in fingerprints.add_fingerprints(docs, terms).collect()}
    assert marks[0] == marks[12] == marks[13]
    assert marks[14] == marks[15] == ""
    assert fingerprints.likeness(marks[0], marks[8]) > 0.6
    assert fingerprints.likeness(marks[0], marks[1]) < 0.2
    assert fingerprints.likeness(None, "") == 1.0 and fingerprints.likeness(marks[0], "") == 0.0
