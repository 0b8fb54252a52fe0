"""Benchmark decontamination: finds benchmark passages in documents.

Every run of ``WINDOW`` words of a benchmark item is a pattern; an item with
fewer words is one pattern.  Documents are searched for all patterns at once
by the method of Wu and Manber, with words as symbols:

- a shift table says for each block of two words how far a search may jump,
  as no pattern can end sooner;
- where it says zero, the patterns that end with this block form a bucket,
  ordered by the hash of the whole pattern;
- a pattern found there is compared word by word.

A task moves many search positions, spread over its texts, at the same time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.shared import stored
from cancelscope.llm.wordhash import mix, slices
from cancelscope.llm.wordspans import all_but, byte_classes, find_words
from cancelscope.sources.tables import read_table

WINDOW = 10
BLOCK = 2
TABLE_BITS = 18
# benchmark words that one search of the documents takes; more words take more searches
ITEM_WORDS = 1_000_000
# neighbouring places that one search position covers
STRIDE = 256

CLASSES = byte_classes(all_but("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _run_hash(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that end at ``ends``."""
    value = np.zeros(len(ends), np.uint64)
    for k in range(size - 1, -1, -1):
        value = mix(value * _STEP + words[ends - k])
    return value


class PatternTable:
    """Patterns of one length, ready to be searched for.

    ``words`` are the words of all items; the patterns end at ``ends``, and
    ``items`` says whose they are.  Equal patterns are kept once.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray, items: np.ndarray, size: int) -> None:
        self.size, self.block = size, min(BLOCK, size)
        furthest = size - self.block
        self.shift = np.full(1 << TABLE_BITS, furthest + 1, np.uint8)
        for back in range(furthest, -1, -1):
            self.shift[self._slots(_run_hash(words, ends - back, self.block))] = back
        slots, whole = self._keys(words, ends)
        order = np.lexsort((items, whole, slots))
        slots, whole, ends, items = slots[order], whole[order], ends[order], items[order]
        rows = self._rows(words, ends)
        fresh = np.ones(len(ends), bool)
        fresh[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        self.words, self.ends, self.whole = words, ends[fresh], whole[fresh]
        self.buckets = np.searchsorted(slots[fresh], np.arange((1 << TABLE_BITS) + 1)).astype(np.int32)
        self.items, self.item_bounds = items, np.append(np.flatnonzero(fresh), len(ends))

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _rows(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words[ends[:, None] - np.arange(self.size)]

    def _keys(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._slots(_run_hash(words, ends, self.block)), _run_hash(words, ends, self.size)

    def _stops(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places where the shift table lets no pattern be ruled out."""
        slots = np.zeros(len(words), np.int64)
        slots[self.block - 1 :] = self._slots(_run_hash(words, np.arange(self.block - 1, len(words)), self.block))
        begin, end = bounds[:-1] + self.size - 1, bounds[1:]
        counts = np.maximum(0, -((begin - end) // STRIDE))
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(begin, counts) + number * STRIDE
        until = np.minimum(at + STRIDE, np.repeat(end, counts))
        found = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shift[slots[at]]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]
        return np.concatenate(found)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, pattern number) of every occurrence within the texts of ``bounds``."""
        if len(words) < self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = self._stops(words, bounds)
        slots, whole = self._keys(words, ends)
        # binary search for the whole hash inside each bucket
        low, high = self.buckets[slots], self.buckets[slots + 1]
        last = high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.whole[np.minimum(middle, len(self.whole) - 1)] < whole)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at, pattern = [], []
        while len(ends):
            # different patterns may share a hash: go on while it stays the same
            same = (low < last) & (self.whole[np.minimum(low, len(self.whole) - 1)] == whole)
            ends, low, last, whole = ends[same], low[same], last[same], whole[same]
            equal = (self._rows(words, ends) == self._rows(self.words, self.ends[low])).all(axis=1)
            at.append(ends[equal])
            pattern.append(low[equal])
            ends, low, last, whole = ends[~equal], low[~equal] + 1, last[~equal], whole[~equal]
        return np.concatenate(at or [ends]), np.concatenate(pattern or [ends])

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``patterns``, item) for each item that has the pattern."""
        first, counts = self.item_bounds[patterns], np.diff(self.item_bounds)[patterns]
        which = np.repeat(np.arange(len(patterns)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return which, self.items[first[which] + inner]


def pattern_tables(words: np.ndarray, bounds: np.ndarray, items: np.ndarray, window: int = WINDOW) -> list[PatternTable]:
    """Tables for the texts of ``bounds``, one for each length of pattern."""
    sizes = np.minimum(np.diff(bounds), window)
    tables = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == size)
        counts = np.diff(bounds)[own] - size + 1
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ends = np.repeat(bounds[own], counts) + inner + size - 1
        tables.append(PatternTable(words, ends, np.repeat(items[own], counts), size))
    return tables


def _to_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = find_words(part.column("text"), CLASSES)
        lists = pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("item"), lists], names=["item", "words"])


def _searcher(
    tables: list[PatternTable], names: list[str | None]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what the tables find to the spans and items found before."""
    sorted_names = pa.array(names, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = find_words(part.column("text"), CLASSES)
            owner, bounds, n = texts.text_of_word(), texts.bounds, part.num_rows
            # one place more per text, so that a span can close after the last word
            steps = np.zeros(len(texts.hashes) + n, np.int64)
            pairs = [np.zeros((0, 2), np.int64)]
            for table in tables:
                ends, patterns = table.find(texts.hashes, bounds)
                text = owner[ends]
                np.add.at(steps, ends - table.size + 1 + text, 1)
                np.add.at(steps, ends + 1 + text, -1)
                seen = np.unique(np.stack([text, patterns], axis=1), axis=0)
                which, item = table.items_of(seen[:, 1])
                pairs.append(np.stack([seen[which, 0], item], axis=1))
            before = part.column("spans")
            if len(before.flatten()):
                text = np.repeat(np.arange(n), np.diff(before.offsets.to_numpy()))
                begin = bounds[text] + text
                np.add.at(steps, begin + before.flatten().field("first").to_numpy(), 1)
                np.add.at(steps, begin + before.flatten().field("last").to_numpy() + 1, -1)
            hit = np.concatenate([[False], np.cumsum(steps) > 0, [False]])
            first = np.flatnonzero(hit[1:-1] & ~hit[:-2])
            last = np.flatnonzero(hit[1:-1] & ~hit[2:])
            places = bounds[:-1] + np.arange(n)
            text = np.searchsorted(places, first, side="right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(first - places[text], pa.int32()), pa.array(last - places[text], pa.int32())], ["first", "last"]
            )
            found = np.unique(np.concatenate(pairs), axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    part.column("text"),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), spans),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(found[:, 0], np.arange(n + 1)), pa.int32()),
                        sorted_names.take(pa.array(found[:, 1])),
                    ),
                    part.column("items"),
                ],
                names=["row", "text", "n_words", "spans", "new_items", "items"],
            )

    return run


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = WINDOW, item_words: int = ITEM_WORDS,
) -> DataFrame:
    """(row, n_words, spans, items) per row of ``docs``: its other columns, and what it shares with the benchmark.

    ``spans`` are the runs of words, counted from 0, that lie in occurrences of
    benchmark patterns; ``items`` are the distinct ids, as strings in order, of
    the items they belong to.  Rows with one id are one item; those without an
    id count as one item, NULL.  NULL, empty and wordless texts have no words,
    and an empty benchmark finds nothing.  Texts may be of any length.

    The hashed words of at most about ``item_words`` benchmark words (or of one
    longer item) are sent to the tasks.  A larger benchmark is searched for
    part by part, each in a further pass over the documents.
    """
    listed = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    listed = stored(listed.mapInArrow(_to_hashes, "item string, words array<bigint>").where("size(words) > 0"))
    total = listed.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = max(1, -(-total // item_words))
    others = [c for c in docs.columns if c != text]
    found = docs.select(
        F.struct(*others).alias("row"),
        F.col(text).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("CAST(array() AS array<struct<first:int,last:int>>)").alias("spans"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    schema = found.withColumn("new_items", F.col("items")).select("row", "text", "n_words", "spans", "new_items", "items").schema
    for part in range(parts):
        own = listed.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).toArrow()
        ids = own.column("item").to_pylist()
        names = sorted(set(ids), key=lambda name: (name is None, name or ""))
        number = {name: i for i, name in enumerate(names)}
        lists = own.column("words").combine_chunks()
        words = lists.flatten().to_numpy().view(np.uint64)
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        tables = pattern_tables(words, bounds, np.array([number[i] for i in ids], np.int64), window)
        found = found.mapInArrow(_searcher(tables, names), schema).withColumn(
            "items", F.array_sort(F.array_union("items", "new_items"))
        ).select("row", "text", "n_words", "spans", "items")
        if part + 1 < parts:
            found = stored(found)
    return found.drop("text")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of ``benchmark``, and from which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
