"""Vectorised words of Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z is
lower-cased.  Words are not built as strings: each one becomes a 64-bit hash,
computed for a whole slice of texts at once from prefix sums of a polynomial
over the bytes.  Equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# text bytes handled at once; the working arrays take about 60 times as much
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1

_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: one hash per word, and where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the n + 1 offsets of its texts; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` has about ``limit`` bytes.

    A single longer text is a slice of its own, so memory follows the longest
    text and not the number of rows.
    """
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def words(texts: pa.Array, first_bytes: int | None = None) -> Words:
    """The lower-cased word hashes of every text, in reading order.

    With ``first_bytes`` only that many bytes of a word count, so that
    inflected forms of a stem share a hash.
    """
    data, at = text_bytes(texts)
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    inside = ~_IS_SPACE[data]
    # a word starts after white space or at the start of a text
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = at[:-1][at[:-1] < at[1:]]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = at[1:][at[:-1] < at[1:]] - 1
    closes[lasts] = inside[lasts]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    if first_bytes is not None:
        end = np.minimum(end, start + first_bytes)
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * up, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, at))


def shingles(found: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a text with fewer words (but some) is one run."""
    hashes, at = found
    counts = np.diff(at)
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(out_counts)])
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - at[:-1], out_counts)
    length = np.repeat(np.minimum(counts, size), out_counts)
    value = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        step = np.where(length > k, padded[first + k], np.uint64(0))
        value = (value ^ step) * _BASE + (value >> np.uint64(29))
    return Words(mix(value), bounds)


def distinct_per_text(found: Words) -> Words:
    """Each text's distinct hashes in increasing order."""
    owner = found.text_of_word()
    order = np.argsort(found.hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, hashes = owner[order], found.hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[fresh], minlength=len(found.bounds) - 1)
    return Words(hashes[fresh], np.concatenate([[0], np.cumsum(counts)]))
