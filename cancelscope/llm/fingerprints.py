"""I-Match fingerprints: hashes of a text's telling terms under random lexicons.

Terms that nearly all documents share, and those that hardly any has, say
little about whether two texts are versions of each other.  The *lexicon* keeps
the terms within a band of inverse document frequency.  A text's fingerprint is
the hash of its distinct lexicon terms in sorted order, taken for ``LEXICONS``
random subsets of the lexicon: an edit changes only the hashes of subsets that
hold an edited term.

A subset that leaves two terms of a short text leaves hundreds of a long one,
where no hash would survive an edit.  So subsets come in sizes that halve from
level to level, and a text uses the two levels that leave it a few terms.  The
share of equal hashes then follows the share of terms in common at any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cancelscope.llm.wordhash import Words, distinct_per_text, mix, slices, words

LEXICONS = 64
# share of documents that hold a term of the lexicon
MIN_SHARE, MAX_SHARE = 1e-4, 0.1
# a term of fewer documents ties no two texts together
MIN_DOCUMENTS = 2
# the first of a text's two levels leaves it one to two times so many terms on average
TERMS_LEFT = 0.5

_SEEDS = np.random.default_rng(10).integers(1, 1 << 63, LEXICONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        terms, n = np.unique(distinct_per_text(words(part.column("text"))).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])


def lexicon(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Sorted hashes of the terms that between ``min_share`` and ``max_share`` of all documents hold.

    Counts cover every document.  The lexicon's size does not follow the
    corpus: it has at most (mean distinct terms of a document / min_share)
    terms, so it can be sent to every task.
    """
    total = docs.count()
    counts = docs.select(F.col(text).alias("text")).mapInArrow(_count_terms, "term bigint, n bigint")
    kept = counts.groupBy("term").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= max(MIN_DOCUMENTS, min_share * total)) & (F.col("n") <= max_share * total)
    )
    terms = kept.select("term").toArrow()["term"].to_numpy()
    return np.sort(terms.view(np.uint64))


def telling_terms(found: Words, terms: np.ndarray) -> Words:
    """Each text's distinct terms that are in the lexicon, or all of them if none is."""
    found = distinct_per_text(found)
    owner, n = found.text_of_word(), len(found.bounds) - 1
    kept = np.zeros(len(owner), dtype=bool)
    if len(terms):
        kept = terms[np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)] == found.hashes
    kept |= (np.bincount(owner[kept], minlength=n) == 0)[owner]
    counts = np.bincount(owner[kept], minlength=n)
    return Words(found.hashes[kept], np.concatenate([[0], np.cumsum(counts)]))


def fingerprints(texts: pa.Array, terms: np.ndarray) -> list[str]:
    """Fingerprint of each text: the first level, then the hashes of both levels in hexadecimal.

    Texts without words have the empty fingerprint.  A subset without any term
    of the text leaves zeros.
    """
    found = telling_terms(words(texts), terms)
    counts = np.diff(found.bounds)
    filled = np.flatnonzero(counts)
    out = [""] * len(counts)
    if not len(filled):
        return out
    counts = counts[filled]
    level = np.maximum(0, np.floor(np.log2(counts / TERMS_LEFT))).astype(np.int64)
    text = np.repeat(np.arange(len(filled)), counts)
    # the subset of level n holds a term with a chance of one in 2 ** n
    limit = np.repeat(np.uint64((1 << 64) - 1) >> level.astype(np.uint64), counts)
    hashes = np.zeros((2, LEXICONS, len(filled)), np.uint64)
    for k, seed in enumerate(_SEEDS):
        drawn = found.hashes * seed
        held = np.flatnonzero(drawn <= limit)
        value = mix(drawn[held]) >> np.uint64(16)
        for deeper, kept in enumerate((slice(None), drawn[held] <= limit[held] >> np.uint64(1))):
            np.add.at(hashes[deeper, k], text[held[kept]], value[kept])
    # 16 bits of each hash; zero says that the subset holds no term
    hashes = np.where(hashes > 0, hashes % np.uint64(65535) + np.uint64(1), np.uint64(0)).transpose(2, 0, 1)
    raw = hashes.astype(">u2").reshape(len(filled), -1)
    for at, first, row in zip(filled.tolist(), level.tolist(), raw):
        out[at] = f"{first:02d}{row.tobytes().hex()}"
    return out


def likeness(a: str | None, b: str | None) -> float:
    """Share of equal hashes at the levels that two fingerprints share, from 0 to 1.

    Equal fingerprints have 1, also empty ones.  Texts without a common level
    differ in length by more than half and have 0.
    """
    a, b = a or "", b or ""
    if a == b:
        return 1.0
    if not a or not b or abs(int(a[:2]) - int(b[:2])) > 1:
        return 0.0
    levels = [np.frombuffer(bytes.fromhex(x[2:]), ">u2").reshape(2, LEXICONS) for x in (a, b)]
    step = int(a[:2]) - int(b[:2])
    if step:
        levels = [levels[0][:1], levels[1][1:]] if step > 0 else [levels[0][1:], levels[1][:1]]
    either = (levels[0] != 0) | (levels[1] != 0)
    return float(((levels[0] == levels[1]) & either).sum() / max(1, either.sum()))


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series(map(likeness, a, b), dtype=float)


def _per_slice(terms: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(terms.value, np.uint64)
        for part in slices(batches, "text"):
            marks = pa.array(fingerprints(part.column("text"), held), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("row"), marks], names=["row", "fingerprint"])

    return run


def add_fingerprints(docs: DataFrame, terms: np.ndarray, text: str = "text", keep_text: bool = False) -> DataFrame:
    """(row, fingerprint) per row of ``docs``: its columns as a struct, and the text's fingerprint.

    The struct leaves out the text unless ``keep_text`` is set.  NULL counts as
    the empty text.  Equal texts have equal fingerprints.
    """
    kept = docs.columns if keep_text else [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.col("text").alias("fingerprint")).schema
    shared = docs.sparkSession.sparkContext.broadcast(terms.tobytes())
    return rows.mapInArrow(_per_slice(shared), schema)
