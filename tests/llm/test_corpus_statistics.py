"""Benchmark passages, phrases and source divergence against brute-force answers.

All texts are made up for the tests; they include NULL and empty texts, a very
long one, repeated rows, ties and columns with clashing names.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cancelscope.llm import decontamination, phrases, source_divergence, termblocks

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, items string, n int, term string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def passages(docs, items, window):
    """{doc_id: (words, hit words, item ids)} by comparing every window with every place."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    patterns = defaultdict(set)
    for name, text in items:
        words = word.findall(lowered(text))
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            patterns[tuple(words[at : at + size])].add(name)
    out = {}
    for doc_id, text in docs:
        words, hit, found = word.findall(lowered(text)), set(), set()
        for size in {len(p) for p in patterns}:
            for at in range(len(words) - size + 1):
                names = patterns.get(tuple(words[at : at + size]))
                if names:
                    found |= names
                    hit.update(range(at, at + size))
        out[doc_id] = (len(words), len(hit), found)
    return out


def best_phrases(docs, min_count, top):
    """Rows (lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 80 * frequent[p[i : i + size]]:
                        covered.add(p[i : i + size])
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min(
                    (2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(rows)


def source_differences(docs, min_docs, top):
    """Rows (lang, source, part, item, value, rank) by comparing every term of every pair."""
    groups, with_term, counts = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        groups[lang].add(source)
        with_term[lang].update(set(words))
        counts[lang, source].update(words)

    def f(p, q):
        return (p - q) ** 2 // (p + q)

    rows = []
    for lang, sources in groups.items():
        kept = [t for t, d in with_term[lang].items() if d >= min_docs]

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(of[s][t], whole[t]), t) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most]
                rows += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def _texts() -> list[str | None]:
    rnd = random.Random(8)
    words = ["the", "of", "New", "york", "Äpfel", "don't", "x1", "漢字", "a", "b-c", "ti\tme"]
    texts = [
        "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", ", ", "\n", "  "]) for _ in range(rnd.randint(1, 60)))
        for _ in range(120)
    ]
    return [*texts, None, "", " ..\n", texts[0], texts[0], " ".join(rnd.choice(words) for _ in range(30_000)), "end"]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, ("en", "en", "de", None)[i % 4], ("s", "t", "u", None, "v")[i % 5], "r", "i", 1, "t") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(5)


@pytest.mark.parametrize("item_words", [1_000_000, 60])
def test_benchmark_passages_equal_a_search_by_hand(spark, docs, rows, item_words):
    words = re.findall(r"\w+", rows[2][1] + " " + rows[7][1])
    items = [
        (3, " ".join(words[:25])), (12, "York! " + " ".join(words[3:16]).upper()), (12, "of the New"), (None, "ti me, of x1"),
        (4, None), (5, ""), (6, "end"), (7, " ".join(words[5:15])), (8, "never seen here"),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_passages(docs, benchmark, item_words=item_words).collect()
    expected = passages([r[:2] for r in rows], [(None if i is None else str(i), t) for i, t in items], 10)
    assert len(found) == len(rows) + 1
    for row in found:
        n_hit = sum(s["last"] - s["first"] + 1 for s in row["spans"])
        n_words, hit, names = expected[row["row"]["doc_id"]]
        assert (row["n_words"], n_hit) == (n_words, hit)
        assert row["items"] == sorted(names, key=lambda x: (x is None, x or ""))
        assert row["row"]["items"] == "i"
        ends = [x for s in row["spans"] for x in (s["first"], s["last"] + 1)]
        assert ends == sorted(set(ends))
    nothing = decontamination.benchmark_passages(docs, benchmark.limit(0)).where("size(spans) + size(items) > 0")
    assert nothing.count() == 0
    assert decontamination.benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_patterns_with_one_hash_are_all_compared():
    words = np.arange(1, 60, dtype=np.uint64)
    table = decontamination.PatternTable(words, np.arange(9, 59), np.arange(50), 10)
    # made up: all patterns of a bucket get the same hash
    table.whole[:] = 7
    table._keys = lambda w, ends: (table._slots(decontamination._run_hash(w, ends, 2)), np.full(len(ends), 7, np.uint64))
    ends, patterns = table.find(words, np.array([0, 30, 59]))
    assert sorted(ends) == [*range(9, 30), *range(39, 59)]
    assert (table.ends[patterns] == ends).all()


def test_phrases_equal_a_count_of_every_phrase(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "PART_WORDS", 10_000)
    found = phrases.collocations(docs, min_count=6, top=40)
    expected = best_phrases([(r[2], r[1]) for r in [*rows, rows[1]]], 6, 40)
    assert sorted(map(tuple, found.collect())) == expected
    assert {r[0] for r in expected} == {"en", "de", "und"}
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_short_words_of_many_texts_stay_apart():
    texts = [chr(97 + i % 26) + " " + chr(97 + (i + 1) % 26) for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": [str(i) for i in range(400)]})
    runs = termblocks.counted_terms(iter([batch]), phrases.CLASSES, ("lang",))
    found = sorted((row["lang"], row["term"], row["n"], row["texts"]) for run in runs for row in run.to_pylist())
    assert found == sorted((str(i), word, 1, 1) for i, text in enumerate(texts) for word in text.split())


def test_a_full_trie_writes_runs_and_loses_no_count():
    rnd = np.random.default_rng(2)
    trie, expected, taken = phrases.BurstTrie(2, burst=9), Counter(), Counter()

    def take(left):
        rows, counts = trie.take(left)
        assert len(set(map(tuple, rows.tolist()))) == len(rows)
        taken.update(dict(zip(map(tuple, rows.tolist()), counts.tolist())))

    for _ in range(300):
        rows = np.stack([rnd.integers(0, 2, 20), *(rnd.integers(0, 9, (2, 20)) << 60)], axis=1).astype(np.uint64)
        expected.update(map(tuple, rows.tolist()))
        trie.add(rows, np.ones(20, np.int64))
        if trie.entries > 150:
            take(70)
            assert trie.entries <= 70
    take(0)
    assert taken == expected and trie.entries == 0


def test_divergence_equals_a_comparison_of_every_term(docs, rows):
    found = source_divergence.divergence(docs, min_docs=5, top=4)
    expected = source_differences([(r[2], r[3], r[1]) for r in [*rows, rows[1]]], 5, 4)
    assert sorted(map(tuple, found.collect())) == expected
    without_terms = source_divergence.divergence(docs, min_docs=1000).collect()
    assert {r["part"] for r in without_terms} == {"pair"} and {r["value"] for r in without_terms} == {0}
    assert source_divergence.divergence(docs.limit(0)).count() == 0
