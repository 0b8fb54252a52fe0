"""Phrase collocations: word sequences that occur together more than their parts suggest.

Phrases are counted length by length.  A phrase can only be frequent if both
phrases without its last and without its first word are, so a bit map of the
frequent shorter phrases, of limited size, leaves out most others; counts stay
exact, as the map never rules out a frequent phrase.

A task counts in a burst trie: a shallow trie over word ids (hashes of words)
whose leaves are tables of phrases.  A table that grows too large is burst by
the next word.  When the trie is full, whole subtrees are written out as sorted
runs.  Spark deals the runs to parts, and each part merges its own into totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.llm.termblocks import counted_terms
from cancelscope.llm.wordhash import mix, slices
from cancelscope.llm.wordspans import byte_classes, find_words
from cancelscope.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# a phrase goes when a longer one has at least this percentage of its occurrences
COVERED_PERCENT = 80

CLASSES = byte_classes(" \t", breaks=".,;:!?\n\x0b\x0c\r")
# the trie branches by this many leading bits of a word id
BRANCH_BITS = 6
# entries of a branch before it bursts, and of a trie before it writes runs
BURST_ENTRIES = 60_000
TRIE_ENTRIES = 500_000
# postings of single words that a task keeps before it writes a run
TERM_POSTINGS = 500_000
# runs are merged in parts of about this many words of text
PART_WORDS = 1_000_000
# the bit map has this many bits (16 MB) at most
MAX_MAP_BITS = 27
# values of phrase counts that are sent to every task at most; they are larger than plain numbers
BROADCAST_COUNTS = 1_000_000
# parts that a language's phrases are dealt to before the best are chosen
RANK_PARTS = 256


class BurstTrie:
    """Counts of phrases of ``size`` words, under a trie over the leading bits of their word ids.

    A phrase is a row: a language number, then its word ids.  A branch holds
    tables of rows; one with too many different rows bursts into branches for
    the next word.
    """

    def __init__(self, size: int, depth: int = 1, burst: int = BURST_ENTRIES) -> None:
        self.size, self.depth, self.burst = size, depth, burst
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        self.branches: dict[int, BurstTrie] = {}
        self.entries = 0
        self.is_open = depth == 1

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        if not self.is_open:
            self.tables.append((phrases, counts))
            self.entries += len(counts)
            if self.entries <= self.burst:
                return
            phrases, counts = _merged(self.tables)
            self.tables, self.entries = [(phrases, counts)], len(counts)
            if 2 * len(counts) <= self.burst or self.depth > self.size:
                self.burst = max(self.burst, 2 * len(counts))
                return
            self.tables, self.entries, self.is_open = [], 0, True
        heads = (phrases[:, self.depth] >> np.uint64(64 - BRANCH_BITS)).astype(np.uint8)
        order = np.argsort(heads, kind="stable")
        bounds = np.searchsorted(heads[order], np.arange((1 << BRANCH_BITS) + 1))
        phrases, counts = phrases[order], counts[order]
        for head in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[head], bounds[head + 1])
            branch = self.branches.get(head)
            if branch is None:
                branch = self.branches[head] = BurstTrie(self.size, self.depth + 1, self.burst)
            self.entries -= branch.entries
            branch.add(phrases[part], counts[part])
            self.entries += branch.entries

    def all_tables(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return self.tables + [table for branch in self.branches.values() for table in branch.all_tables()]

    def take(self, left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Removes the largest subtrees until ``left`` entries stay; their merged phrases and counts."""
        taken = []
        for head in sorted(self.branches, key=lambda head: self.branches[head].entries, reverse=True):
            if self.entries <= left:
                break
            branch = self.branches.pop(head)
            self.entries -= branch.entries
            taken += branch.all_tables()
        return _merged(taken or [(np.zeros((0, self.size + 1), np.uint64), np.zeros(0, np.int64))])


def _phrase_hash(phrases: np.ndarray) -> np.ndarray:
    value = np.zeros(len(phrases), np.uint64)
    for k in range(phrases.shape[1]):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + phrases[:, k] + np.uint64(1))
    return value


def _merged(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in order of their hashes, with summed counts."""
    phrases = np.concatenate([t[0] for t in tables])
    counts = np.concatenate([t[1] for t in tables])
    if not len(counts):
        return phrases, counts
    order = np.argsort(_phrase_hash(phrases))
    phrases = phrases[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
    return phrases[first], np.add.reduceat(counts[order], first)


def _map_slots(lang_keys: np.ndarray, ids: list[np.ndarray], bits: int) -> np.ndarray:
    """The bit of each phrase, given by its first, second, ... ids; ``_map_slot`` says the same in Spark."""
    slot = lang_keys
    for k, words in enumerate(ids):
        slot = slot ^ (words >> np.uint64(9 * k))
    return (slot & np.uint64((1 << bits) - 1)).astype(np.int64)


def _map_slot(lang: Column, ids: Column, size: int, bits: int) -> Column:
    slot = F.crc32(lang.cast("binary"))
    for k in range(size):
        slot = slot.bitwiseXOR(F.shiftrightunsigned(ids[k], 9 * k))
    return slot.bitwiseAND(F.lit((1 << bits) - 1))


def _frequent_map(phrases: DataFrame, size: int) -> np.ndarray:
    """A packed bit map in which every given phrase of ``size`` words has its bit set."""
    bits = min(MAX_MAP_BITS, max(15, (16 * phrases.count()).bit_length()))
    slot = _map_slot(F.col("lang"), F.col("ids"), size, bits) + 1
    rows = (
        phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    packed = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows:
        held = np.frombuffer(row["bits"], np.uint8)
        packed[(row["bucket"] - 1) * len(held) :][: len(held)] = held
    return packed


def _in_map(packed: np.ndarray, lang_keys: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
    slots = _map_slots(lang_keys, ids, len(packed).bit_length() + 2)
    return (packed[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _runs(langs: list[str], phrases: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row (lang, part, ids, counts) for each language and part of the phrases: packed ids and counts."""
    part = (_phrase_hash(phrases[:, 1:]) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((part, phrases[:, 0]))
    phrases, counts, part = phrases[order], counts[order], part[order]
    fresh = np.append(True, (phrases[1:, 0] != phrases[:-1, 0]) | (part[1:] != part[:-1]))[: len(part)]
    first = np.flatnonzero(fresh)
    spans = list(zip(first.tolist(), np.append(first, len(part))[1:].tolist()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([langs[int(phrases[a, 0])] for a, _ in spans], pa.string()),
            pa.array(part[first]),
            pa.array([phrases[a:b, 1:].tobytes() for a, b in spans], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        names=["lang", "part", "ids", "counts"],
    )


def _counter(size: int, shorter: np.ndarray, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``size`` words whose parts are in the map ``shorter``; writes runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, langs = BurstTrie(size), {}
        for part in slices(batches, "text"):
            found = find_words(part.column("text"), CLASSES)
            if len(found.hashes) < size:
                continue
            own = np.array([langs.setdefault(x, len(langs)) for x in part.column("lang").to_pylist()], np.uint64)
            keys = np.array([zlib.crc32(x.encode()) for x in langs], np.uint64)
            lang = own[found.text_of_word()]
            inner = [found.hashes[k : len(found.hashes) - size + 2 + k] for k in range(size - 1)]
            likely = _in_map(shorter, keys[lang[: len(inner[0])].astype(np.int64)], inner)
            in_piece = found.pieces[: len(found.pieces) - size + 1] == found.pieces[size - 1 :]
            begin = np.flatnonzero(in_piece & likely[:-1] & likely[1:])
            phrases = np.stack([lang[begin], *(found.hashes[begin + k] for k in range(size))], axis=1)
            trie.add(*_merged([(phrases, np.ones(len(begin), np.int64))]))
            if trie.entries > TRIE_ENTRIES:
                yield _runs(list(langs), *trie.take(TRIE_ENTRIES // 2), parts)
        yield _runs(list(langs), *trie.take(), parts)

    return run


def _merger(size: int, min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges the runs of each part, which follow each other, and keeps the frequent phrases."""

    def total(lang: str, tables: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        phrases, counts = _merged(tables)
        phrases, counts = phrases[counts >= min_count], counts[counts >= min_count]
        offsets = pa.array(np.arange(len(counts) + 1) * size, pa.int32())
        ids = pa.ListArray.from_arrays(offsets, pa.array(phrases.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), ids, pa.array(counts)], ["lang", "ids", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tables = None, []
        for batch in batches:
            for lang, part, ids, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if (lang, part) != now and tables:
                    yield total(now[0], tables)
                    tables = []
                now = lang, part
                tables.append((np.frombuffer(ids, np.uint64).reshape(-1, size), np.frombuffer(counts, np.int64)))
        if tables:
            yield total(now[0], tables)

    return run


def frequent_phrases(docs: DataFrame, size: int, shorter: DataFrame, min_count: int, parts: int) -> DataFrame:
    """(lang, ids, a): the phrases of ``size`` words with at least ``min_count`` occurrences, of a table (lang, text).

    ``shorter`` has those of one word less.  Runs are dealt to ``parts`` parts
    by the hash of the whole phrase, as one prefix could have too many phrases.
    """
    runs = docs.mapInArrow(
        _counter(size, _frequent_map(shorter, size - 1), parts), "lang string, part bigint, ids binary, counts binary"
    )
    dealt = runs.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return dealt.mapInArrow(_merger(size, min_count), "lang string, ids array<bigint>, a bigint")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in counted_terms(batches, CLASSES, ("lang",), TERM_POSTINGS):
        yield run.select(["lang", "id", "term", "n"])


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the lowest-scoring cut of each phrase as ``cut`` (score, k, l, r)."""
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("ids") - 1),
        lambda k: F.struct(
            k.alias("k"), F.slice("ids", F.lit(1), k).alias("front"), F.slice("ids", k + 1, F.size("ids") - k).alias("back")
        ),
    )
    left = counts.select("lang", F.col("ids").alias("front"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("ids").alias("back"), F.col("a").alias("r"))
    # decimals keep products beyond 64 bits exact
    score = F.expr("CAST((CAST(a AS decimal(20,0)) * 2000000) DIV (CAST(l AS decimal(20,0)) + r) AS bigint)")
    return (
        phrases.select("lang", "ids", "a", F.inline(cuts))
        .join(left, ["lang", "front"])
        .join(right, ["lang", "back"])
        .groupBy("lang", "ids", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )


def _covered(phrases: DataFrame, percent: int) -> DataFrame:
    """(lang, ids, most): the greatest count of a longer phrase around each phrase inside it."""
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("ids") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("ids") - n + 1), lambda at: F.slice("ids", at, n)),
        )
    )
    longer = phrases.where(F.size("ids") > 2).select("lang", "a", F.explode(inner).alias("ids"))
    return longer.groupBy("lang", "ids").agg(F.max("a").alias("most"))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
    top: int = TOP, covered_percent: int = COVERED_PERCENT, max_words: int = MAX_WORDS,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of 2 to ``max_words`` words.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    ``n`` all words of the language.  The score is 2,000,000 * a / (l + r),
    rounded down; a million means that the parts occur only together.
    Phrases with fewer than ``min_count`` occurrences, or mostly found inside a
    longer frequent phrase, are left out.  Ties go by count, then by phrase.

    NULL texts have no words; NULL languages count as ``und``.  Repeated rows
    count each time, texts may be of any length, and no words give no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = rows.mapInArrow(_words, "lang string, id bigint, term string, n bigint")
    words = stored(words.groupBy("lang", "id").agg(F.min("term").alias("word"), F.sum("n").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("total"))
    parts = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // PART_WORDS
    level = words.where(F.col("a") >= min_count)
    spelled = level.select("id", "word").distinct()
    level = counts = level.select("lang", F.array("id").alias("ids"), "a")
    for size in range(2, max_words + 1):
        level = stored(frequent_phrases(rows, size, level, min_count, parts))
        counts = counts.unionByName(level)
    phrases = counts.where(F.size("ids") > 1)
    known = lookup(counts, F.size("ids") + 2, BROADCAST_COUNTS)
    scored = _scored(phrases, known)
    scored = scored.join(_covered(phrases, covered_percent), ["lang", "ids"], "left").where(
        F.expr(f"most IS NULL OR 100 * CAST(most AS decimal(20,0)) < {int(covered_percent)} * CAST(a AS decimal(20,0))")
    )
    text_of = (
        scored.select("lang", "ids", "a", "cut", F.posexplode("ids").alias("at", "id"))
        .join(lookup(spelled, 3), "id")
        .groupBy("lang", "ids", "a", "cut")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    )
    best = text_of.select(
        "lang", F.array_join(F.col("spelled")["word"], " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score",
        F.pmod(F.xxhash64("ids"), F.lit(RANK_PARTS)).alias("part"),
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        best = best.where(F.col("rank") <= top)
    return best.join(lookup(totals, 2), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, root, "documents").select("text", "lang"))
