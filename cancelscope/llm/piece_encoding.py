"""SentencePiece encoding and decoding of whole texts in vectorised merge rounds.

A BPE model encodes a word by joining, again and again, the neighbouring pair
of symbols whose joint piece ranks best, leftmost first.  Here the symbols of
many words lie in one flat numpy array.  Each round finds the best pair of
every word at once, joins it and compacts the array, until no word has a pair
left.  Each distinct word is encoded once per task and then looked up.

The ids equal those of the sentencepiece library for models of its BPE kind
with byte fallback and identity normalisation; other models are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.wordhash import slices
from cancelscope.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# distinct words whose ids a task remembers
REMEMBERED_WORDS = 150_000
# longer words are first cut where no piece can reach across
LONG_WORD = 100
NO_PAIR = np.iinfo(np.int32).max
# a run of spaces and the text up to the next one; no piece reaches beyond it
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class PieceModel:
    """Pieces of a sentencepiece BPE model, ready for merge rounds."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        n = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(n)]
        plain = [
            not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
            for i in range(n)
        ]
        self.byte_id = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(library.is_byte(int(i)) for i in self.byte_id):
            raise ValueError("the model has no byte fallback")
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError("the model normalises text")
        if any(SPACE in p.lstrip(SPACE) for p, ok in zip(names, plain) if ok):
            raise ValueError("the model has pieces that reach over a space")

        self.surface = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(names, plain)]
        for b, i in enumerate(self.byte_id):
            self.surface[i] = bytes([b])
        self.surface[library.unk_id()] = b" \xe2\x81\x87 "

        # symbols: every plain piece has its id, a character outside the vocabulary n + code point
        self.size = n
        self.id_of = {p: i for i, (p, ok) in enumerate(zip(names, plain)) if ok}
        self.char_id = np.arange(n, n + 0x110000, dtype=np.int32)
        for p, i in self.id_of.items():
            if len(p) == 1:
                self.char_id[ord(p)] = i
        scores = np.array([-library.get_score(i) for i in range(n)])
        rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)

        pairs, joined = [], []
        self.linked_chars = set()
        for p, i in self.id_of.items():
            for k in range(1, len(p)):
                self.linked_chars.add(p[k - 1 : k + 1])
                left, right = self._symbol(p[:k]), self._symbol(p[k:])
                if left is not None and right is not None:
                    pairs.append((left << 32) | right)
                    joined.append(i)
        order = np.argsort(np.array(pairs, np.int64))
        self.pairs = np.append(np.array(pairs, np.int64)[order], np.iinfo(np.int64).max)
        self.joined = np.append(np.array(joined, np.int32)[order], 0)
        self.rank = rank
        # pieces that may at once join on into a piece of the same or better rank:
        # of these only the leftmost pair of a word is joined in a round
        self.careful = np.zeros(n, dtype=bool)
        for pair, i in zip(pairs, joined):
            for part in (pair >> 32, pair & 0xFFFFFFFF):
                if part < n and rank[i] <= rank[part]:
                    self.careful[part] = True

    def _symbol(self, part: str) -> int | None:
        return int(self.char_id[ord(part)]) if len(part) == 1 else self.id_of.get(part)

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joint piece of each pair and its rank (``NO_PAIR`` where there is none)."""
        key = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, key)
        piece = self.joined[at]
        return piece, np.where(self.pairs[at] == key, self.rank[piece], NO_PAIR).astype(np.int32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as int32 bytes; a word is text without a space piece inside."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(w) for w in words], np.int64)
        symbol, word = self.char_id[points], np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        piece = np.zeros(len(symbol), np.int32)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        fresh = np.flatnonzero(word[:-1] == word[1:])
        while len(symbol):
            # pairs that the last round made: (i, i + 1) for i in fresh
            piece[fresh], rank[fresh] = self._join(symbol[fresh], symbol[fresh + 1])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            # words without a pair are finished and leave the array
            over = best == NO_PAIR
            if over.any():
                done_symbols.append(symbol[over])
                done_words.append(word[over])
                symbol, word, piece, rank, best = (x[~over] for x in (symbol, word, piece, rank, best))
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == best)
            new_word = np.diff(word[hits], prepend=-1) != 0
            # overlapping pairs in a row: the first, third, ... are joined
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            chosen = hits[new_word | ((place % 2 == 0) & ~self.careful[piece[hits]])]
            symbol[chosen] = piece[chosen]
            keep = np.ones(len(symbol), dtype=bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbol, word, piece, rank = (x[keep] for x in (symbol, word, piece, rank))
            at = moved[chosen]
            rank[at] = NO_PAIR
            touched = np.zeros(len(symbol) + 1, dtype=bool)
            touched[at] = touched[at - 1] = True
            fresh = np.flatnonzero(touched[: len(symbol) - 1])
            fresh = fresh[word[fresh] == word[fresh + 1]]
        symbols = np.concatenate(done_symbols) if done_symbols else symbol
        owners = np.concatenate(done_words) if done_words else word
        order = np.argsort(owners, kind="stable")
        ids, owners = self._with_bytes(symbols[order], owners[order])
        ends = np.cumsum(np.bincount(owners, minlength=len(words))) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _with_bytes(self, symbols: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary as the pieces of their UTF-8 bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        if not len(strange):
            return symbols.astype(np.int32), owners
        spelt = [chr(c).encode("utf-8", "replace") for c in (symbols[strange] - self.size).tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[strange] = [len(s) for s in spelt]
        is_byte = np.repeat(symbols >= self.size, counts)
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[is_byte] = self.byte_id[np.frombuffer(b"".join(spelt), np.uint8)]
        return ids, np.repeat(owners, counts)

    def parts(self, word: str) -> list[str]:
        """A long word cut between characters that no piece has side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.linked_chars]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; the space put before the text is taken off again."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class TextEncoder:
    """Encodes whole texts, looking up words met before."""

    def __init__(self, model: PieceModel, remembered: int = REMEMBERED_WORDS):
        self.model, self.remembered = model, remembered
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as int32 bytes; NULL and empty texts have none."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.ids) > self.remembered:
            self.ids.clear()
        new = set().union(*split).difference(self.ids)
        long = [w for w in new if len(w) > LONG_WORD]
        short = list(new.difference(long))
        if short:
            self.ids.update(zip(short, self.model.encode_words([SPACE + w for w in short])))
        for w in long:
            self.ids[w] = b"".join(self.model.encode_words(self.model.parts(SPACE + w)))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


_models: dict[str, PieceModel] = {}


def _piece_model(path: str) -> PieceModel:
    """One model per worker process and path."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _per_slice(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # words are remembered for one task only: worker processes live on
        encoder = TextEncoder(_piece_model(path))
        for part in slices(batches, "text"):
            raw = encoder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, raw)]) // 4
            ids = np.frombuffer(b"".join(raw), np.int32)
            values = ids.tolist()
            texts = [encoder.model.decode(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), lists, pa.array(texts, pa.string())], names=["row", "ids", "decoded"]
            )

    return run


def encode_texts(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """(row, ids, decoded) per row of ``docs``: its other columns as a struct, ids, decoded text.

    ``model`` is the path of a sentencepiece model that every executor can
    read.  NULL and empty texts have no ids and decode to the empty text.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.lit(None).cast("array<int>").alias("ids"), F.col("text").alias("decoded")).schema
    return rows.mapInArrow(_per_slice(model or default_model()), schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and SHA-256 of its ids and of its decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs).select(
        "row.doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
