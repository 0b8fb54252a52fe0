"""Token counts by greedy longest match, without building the pieces.

The vocabulary is a trie with failure links.  Where the next character leads
nowhere, the longest piece read so far and those after it are popped; the
node's failure link says where matching goes on, and a stored number how many
tokens that pops.  So each word is counted in one pass over its characters.

A word is matched with a leading ``▁``, as word-initial pieces are written.  A
character outside the vocabulary counts as many tokens as it has UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.piece_encoding import SPACE, default_model
from cancelscope.llm.wordhash import slices
from cancelscope.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# distinct words whose counts a task remembers
REMEMBERED_WORDS = 200_000


def utf8_length(char: str) -> int:
    return len(char.encode("utf-8", "replace"))


class LongestMatch(dict):
    """Maps a word to its number of tokens; counts are computed when first asked for."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        pieces = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        cost: list[int] = [0]
        # single characters first, so that matching can always go on from the root
        for piece in [*sorted({c for p in pieces for c in p}), *sorted(pieces)]:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][char]
            cost[node] = 1 if piece in pieces else utf8_length(piece)
        self.fail = [0] * len(cost)
        self.popped = cost
        queue = deque((0, c, n) for c, n in self.next[0].items())
        while queue:
            parent, char, node = queue.popleft()
            if not cost[node]:
                at, popped = self.fail[parent], self.popped[parent]
                while char not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][char], popped
            queue.extend((node, c, n) for c, n in self.next[node].items())

    def __missing__(self, word: str) -> int:
        follow, fail, popped = self.next, self.fail, self.popped
        total, node = 0, 0
        for char in SPACE + word:
            while node and char not in follow[node]:
                total += popped[node]
                node = fail[node]
            if char in follow[node]:
                node = follow[node][char]
            else:
                total += utf8_length(char)
        while node:
            total += popped[node]
            node = fail[node]
        self[word] = total
        return total


_counters: dict[str, LongestMatch] = {}


def _counter(path: str) -> LongestMatch:
    """One automaton per worker process and model, over the model's text pieces."""
    if path not in _counters:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ids = range(model.get_piece_size())
        _counters[path] = LongestMatch(model.id_to_piece(i) for i in ids if not any(s(i) for s in special))
    return _counters[path]


def _per_slice(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for part in slices(batches, "text"):
            if len(counter) > REMEMBERED_WORDS:
                counter.clear()
            words = [WORD.findall(t or "") for t in part.column("text").to_pylist()]
            tokens = [sum(map(counter.__getitem__, own)) for own in words]
            counts = pa.array([len(own) for own in words], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), counts, pa.array(tokens, pa.int64())], names=["row", "n_words", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """(row, n_words, n_tokens) per row of ``docs``: its other columns as a struct, and the counts.

    ``model`` is the path of a sentencepiece model that every executor can
    read; its text pieces are the vocabulary.  NULL and blank texts have 0 of
    both.  Repeated rows stay repeated.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    zero = F.lit(None).cast("bigint")
    schema = rows.select("row", zero.alias("n_words"), zero.alias("n_tokens")).schema
    return rows.mapInArrow(_per_slice(model or default_model()), schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs).select("row.doc_id", "n_words", "n_tokens")
