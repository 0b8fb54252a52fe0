"""Words of Arrow text columns where the caller says which bytes separate words.

Each word has a 64-bit hash, its place among the bytes and the number of its
piece.  Pieces end at the bytes classed as breaks and at the end of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cancelscope.llm.wordhash import mix, powers, text_bytes

WORD, SEPARATOR, BREAK = 0, 1, 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordSpans(NamedTuple):
    """Words in reading order; ``bounds`` says where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    lowered: bytes

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def strings(self, of: np.ndarray) -> list[bytes]:
        """The lower-cased UTF-8 bytes of the words with these numbers."""
        return [self.lowered[a:b] for a, b in zip(self.starts[of].tolist(), self.ends[of].tolist())]


def byte_classes(separators: str, breaks: str = "") -> np.ndarray:
    """A class for each byte value; all characters outside ASCII belong to words."""
    classes = np.full(256, WORD, np.uint8)
    classes[list(separators.encode("ascii"))] = SEPARATOR
    classes[list(breaks.encode("ascii"))] = BREAK
    return classes


def all_but(kept: str) -> str:
    """The ASCII characters other than ``kept``."""
    return "".join(c for c in map(chr, range(128)) if c not in kept)


def find_words(texts: pa.Array, classes: np.ndarray) -> WordSpans:
    """All words of a text column with A-Z lower-cased; NULL has none."""
    data, at = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if len(data) == 0:
        return WordSpans(none.astype(np.uint64), np.zeros(len(at), np.int64), none, none, none, b"")
    lowered, kinds = _LOWER[data], classes[data]
    inside = kinds == WORD
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    # a word starts or ends where the kind of byte changes, or the text
    opens = inside & np.append(True, ~inside[:-1] | first[1:-1])
    closes = inside & np.append(~inside[1:] | first[1:-1], True)
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, at)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(bounds))
    pieces = np.cumsum(kinds == BREAK)[starts] + owner
    return WordSpans(hashes, bounds, starts, ends, pieces, lowered.tobytes())
