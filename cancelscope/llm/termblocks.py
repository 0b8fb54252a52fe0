"""Counts terms per group in memory, block by block.

A block gathers postings from slices of text as arrays.  When it is full, they
are sorted by term and group, merged, and handed on as a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cancelscope.llm.wordhash import mix, slices
from cancelscope.llm.wordspans import WordSpans, find_words

# postings that a task keeps before it writes a run
BLOCK_POSTINGS = 2_000_000

_SPREAD = np.uint64(0xD6E8FEB86659FD93)


class TermBlock:
    """Postings (group, term, occurrences), one per text and term."""

    def __init__(self) -> None:
        self.postings: list[tuple[np.ndarray, ...]] = []
        self.texts: list[np.ndarray] = []
        self.text_size = self.size = 0

    def add(self, found: WordSpans, group_of_text: np.ndarray) -> None:
        owner = found.text_of_word()
        # short words have hashes of small numbers, so text numbers are spread first
        keys = found.hashes ^ mix((owner.astype(np.uint64) + np.uint64(1)) * _SPREAD)
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
        n = np.diff(np.append(first, len(keys)))
        word = order[first]
        starts = found.starts[word]
        self.postings.append(
            (group_of_text[owner[word]], found.hashes[word], n, starts + self.text_size, found.ends[word] - starts)
        )
        self.texts.append(np.frombuffer(found.lowered, np.uint8))
        self.text_size += len(found.lowered)
        self.size += len(word)

    def run(self, rows: int = 100_000) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """(group, term, hash, occurrences, texts) in order of term hash and group."""
        group, hashes, n, start, length = (np.concatenate(column) for column in zip(*self.postings))
        text = np.concatenate(self.texts)
        order = np.lexsort((group, hashes))
        group, hashes = group[order], hashes[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])))
        sums, texts = np.add.reduceat(n[order], first), np.diff(np.append(first, len(order)))
        for at in range(0, len(first), rows):
            part = slice(at, at + rows)
            own = order[first[part]]
            ends = np.cumsum(length[own])
            places = np.arange(ends[-1]) + np.repeat(start[own] - ends + length[own], length[own])
            terms = pa.Array.from_buffers(
                pa.string(), len(own), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text[places])]
            )
            yield group[first[part]], terms, hashes[first[part]], sums[part], texts[part]


def counted_terms(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, keys: tuple[str, ...], limit: int = BLOCK_POSTINGS
) -> Iterator[pa.RecordBatch]:
    """Batches (the group's ``keys``, term, id, n, texts) of the terms in a column ``text``."""
    groups: dict[tuple, int] = {}

    def out(block: TermBlock) -> Iterator[pa.RecordBatch]:
        columns = [pa.array([group[k] for group in groups], pa.string()) for k in range(len(keys))]
        for group, terms, hashes, n, texts in block.run():
            own = [column.take(pa.array(group)) for column in columns]
            counts = [pa.array(hashes.view(np.int64)), pa.array(n), pa.array(texts)]
            yield pa.RecordBatch.from_arrays([*own, terms, *counts], names=[*keys, "term", "id", "n", "texts"])

    block = TermBlock()
    for part in slices(batches, "text"):
        own = zip(*(part.column(key).to_pylist() for key in keys))
        group_of_text = np.array([groups.setdefault(group, len(groups)) for group in own])
        found = find_words(part.column("text"), classes)
        if len(found.hashes):
            block.add(found, group_of_text)
        if block.size >= limit:
            yield from out(block)
            block = TermBlock()
    if block.size:
        yield from out(block)
