"""Removes every span of text that also occurs elsewhere in the corpus.

A byte is removed if it is covered by a string of ``length`` bytes that starts
anywhere else too, in another document or in the same one.  The strings are
found with a Burrows-Wheeler transform per shard of the corpus:

1. *Anchors* say which strings can be equal.  The anchor of a string is the
   least hash among its blocks of ``BLOCK`` bytes, so equal strings have equal
   anchors, and neighbouring strings mostly share one.  Anchors that occur once
   are done with; that is most of the corpus.
2. The text around each repeated anchor is sent to the anchor's shard.  There
   its suffixes are sorted and transformed.  Starting from the empty string,
   intervals of the suffix order are extended backwards by one byte, breadth
   first.  Round l finds the neighbours in suffix order that have just l bytes
   in common; the search stops at ``length``.  Neighbours without a value by
   then have at least that many in common: they start repeated strings.
3. The repeated strings go back to their documents, which drop their bytes.

Of copies of a whole text one is searched, in two places, and of equal pieces of
text around an anchor two.  So large groups of copies cost no more than pairs.

A task holds all pieces around an anchor, some 280 bytes each.  Anchors that
occur too often for that are *crowded*, for example where a passage that many
documents share borders on their own text.  Strings around them are told apart
by a 64-bit hash of the whole string, and Spark counts the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.llm.wordhash import mix, powers, slices, text_bytes
from cancelscope.sources.tables import read_table

LENGTH = 200
BLOCK = 48
# bytes of text whose suffixes a task sorts at once (the last anchor may bring as much again)
SHARD_BYTES = 1 << 21
PLACE = np.uint64((1 << 28) - 1)


def window_anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with an anchor at the same place: (first start, last start + 1, hash).

    ``data`` holds several texts that begin at the offsets ``at``; strings do
    not reach from one into the next.
    """
    block = min(BLOCK, length)
    width = length - block + 1
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty.view(np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    hashed = mix((sums[block:] - sums[:-block]) * down[: len(data) - block + 1])
    n = len(hashed)
    # the place breaks ties, so that each repeat of a block is an anchor of its own
    placed = (hashed & ~PLACE) | np.arange(n, dtype=np.uint64)
    # least hash of every ``width`` neighbours: a running minimum from both sides of each chunk
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = placed
    chunks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(chunks, axis=1).ravel()
    behind = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    least = np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])
    whole = np.ones(starts, dtype=bool)
    for end in at[1:-1].tolist():
        whole[max(0, end - length + 1) : end] = False
    opens = whole.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    closes = whole.copy()
    closes[:-1] &= (least[1:] != least[:-1]) | ~whole[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return first, last, hashed[(least[first] & PLACE).astype(np.int64)]


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each string of ``length`` bytes that begins at ``starts``."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * down[starts])


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """All suffixes sorted by their first ``depth`` symbols at least.

    Also returns flags for the places where a suffix differs from the one
    before within the first symbols, and how many symbols those are.
    """
    n = len(text)
    symbols, code = np.unique(text, return_inverse=True)
    bits = int(len(symbols)).bit_length()
    known = min(63 // bits, depth)
    key = np.zeros(n, np.int64)
    padded = np.concatenate([code.astype(np.int64) + 1, np.zeros(known, np.int64)])
    for k in range(known):
        key = (key << bits) | padded[k : n + k]
    order = np.argsort(key)
    key = key[order]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = key[1:] != key[:-1]
    first_fresh, first_known = fresh.copy(), known
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    width = int(n + 1).bit_length()
    while known < depth:
        # a suffix's rank is one more than the place where its group of equal prefixes starts
        starts = np.flatnonzero(fresh)
        sizes = np.diff(starts, append=n)
        rank[order] = np.repeat(starts + 1, sizes)
        places = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(places):
            break
        suffix = order[places]
        key = rank[suffix]
        steps = min(63 // width, 3)
        for k in range(1, steps):
            key = (key << width) | rank[np.minimum(suffix + k * known, n)]
        by = np.argsort(key)
        order[places] = suffix[by]
        key = key[by]
        fresh[places[1:]] = key[1:] != key[:-1]
        known *= steps
    return order, first_fresh, first_known


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Flags per symbol of ``text``: the ``length`` symbols from here start elsewhere too.

    The last symbol must be 0 and occur only there.  The common prefixes of
    neighbours in suffix order are found by increasing length, by backward
    extension over the Burrows-Wheeler transform.
    """
    n = len(text)
    order, apart, known = suffix_order(text, length)
    transform = text[order - 1]
    # backward extension by its own symbol leads from each place to this one
    extended = np.empty(n, np.int64)
    extended[np.argsort(transform, kind="stable")] = np.arange(n)
    opening = text[order]
    # apart[i]: the suffixes at places i - 1 and i have fewer symbols in common than the round's length
    apart = np.append(apart, True)
    low = np.flatnonzero(apart[:-1])
    high = np.append(low[1:], n)
    for _ in range(known, length):
        sizes = high - low
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(low)), sizes)
        places = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        target = np.sort((owner << 32) | extended[places])
        owner, target = target >> 32, target & 0xFFFFFFFF
        edge = np.ones(len(target), dtype=bool)
        edge[1:] = (owner[1:] != owner[:-1]) | (opening[target[1:]] != opening[target[:-1]])
        begins = np.flatnonzero(edge)
        low = target[begins]
        high = low + np.diff(begins, append=len(target))
        # an interval leads on to unknown borders only if its own was unknown
        new = ~apart[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        apart[high] = True
    flags = np.zeros(n, dtype=bool)
    flags[order] = ~(apart[:-1] & apart[1:])
    return flags


def _find_anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, at = text_bytes(part.column("text"))
            first, _, anchors = window_anchors(data, at, length)
            bounds = pa.array(np.searchsorted(first, at), pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(anchors.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_key"), lists], names=["id", "text_key", "anchors"]
            )

    return run


def _cut_pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text around each wanted anchor: all strings that have it, as one piece.

    Around crowded anchors the strings' hashes take the place of the piece, and
    the rows are dealt by where they lie.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, at = text_bytes(part.column("text"))
            first, last, anchors = window_anchors(data, at, length)
            # an anchor wanted in one text of the slice is worth a look in all of them
            wanted, crowded = (
                np.isin(anchors, part.column(c).flatten().to_numpy().view(np.uint64)) for c in ("anchors", "crowded")
            )
            raw = data.tobytes()
            for kept, is_crowded in ((wanted, False), (crowded, True)):
                begin, end = first[kept], last[kept]
                owner = np.searchsorted(at, begin, side="right") - 1
                text_key, start = part.column("text_key").take(pa.array(owner)), begin - at[owner]
                if is_crowded:
                    sizes = end - begin
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    starts = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], sizes)
                    hashes = pa.array(string_hashes(data, starts, length).view(np.int64))
                    shard = np.frombuffer(b"".join(text_key.to_pylist()), np.int64)[::2] ^ start
                    pieces = pa.nulls(len(begin), pa.binary())
                    strings = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes)
                else:
                    shard = anchors[kept].view(np.int64)
                    ends = (end + length - 1).tolist()
                    pieces = pa.array([raw[a:b] for a, b in zip(begin.tolist(), ends)], pa.binary())
                    strings = pa.nulls(len(begin), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard), text_key, part.column("copied").take(pa.array(owner)),
                        pa.array(start, pa.int64()), pieces, strings,
                    ],
                    names=["shard", "text_key", "copied", "start", "piece", "strings"],
                )

    return run


def _repeats_in(pieces: dict[bytes, list[tuple[bytes, int, bool]]], length: int) -> pa.RecordBatch:
    """Spans (text_key, first, last) covered by repeated strings, of pieces and where they lie."""
    parts, starts, size = [], [], 0
    for piece, places in pieces.items():
        symbols = np.frombuffer(piece, np.uint8).astype(np.uint16) + 1
        starts.append(size)
        for _ in range(2 if len(places) > 1 or places[0][2] else 1):
            parts += [symbols, np.array([257], np.uint16)]
            size += len(symbols) + 1
    flags = repeated_starts(np.concatenate([*parts, np.zeros(1, np.uint16)]), length)
    keys, firsts, lasts = [], [], []
    for (piece, places), begin in zip(pieces.items(), starts):
        # strings that reach over the end of the piece belong to none
        inner = np.flatnonzero(np.diff(flags[begin : begin + len(piece) - length + 1], prepend=False, append=False))
        for a, b in inner.reshape(-1, 2).tolist():
            for key, start, _ in places:
                keys.append(key)
                firsts.append(start + a)
                lasts.append(start + b + length - 1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, pa.binary()), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64()),
            pa.nulls(len(keys), pa.bool_()), pa.nulls(len(keys), pa.list_(pa.int64())),
        ],
        names=["text_key", "first", "last", "copied", "strings"],
    )


def _search_shard(length: int, shard_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches rows sorted by anchor, some anchors at a time; rows with hashes pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[bytes, list[tuple[bytes, int, bool]]] = {}
        held, current = 0, None
        for batch in batches:
            hashed = batch.filter(pc.is_valid(batch.column("strings")))
            if hashed.num_rows:
                first, strings = hashed.column("start"), hashed.column("strings")
                last = pc.add(first, pc.add(pc.list_value_length(strings), length - 1)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [hashed.column("text_key"), first, last, hashed.column("copied"), strings],
                    names=["text_key", "first", "last", "copied", "strings"],
                )
            whole = batch.filter(pc.is_valid(batch.column("piece")))
            for anchor, key, copied, start, piece in zip(*(c.to_pylist() for c in whole.columns[:5])):
                if anchor != current:
                    if held > shard_bytes:
                        yield _repeats_in(pieces, length)
                        pieces, held = {}, 0
                    current = anchor
                places = pieces.setdefault(piece, [])
                held += 2 * len(piece) if not places else 0
                places.append((key, start, copied))
        if pieces:
            yield _repeats_in(pieces, length)

    return run


def _crowded_spans(hashed: DataFrame, length: int) -> DataFrame:
    """(text_key, spans) of the repeated strings among (text_key, first, copied, strings).

    Equal lists of strings are looked at once, so a passage costs its length
    and not that of all its copies.
    """
    lists = stored(
        hashed.groupBy("strings")
        .agg(((F.count("*") > 1) | F.bool_or("copied")).alias("twice"))
        .withColumn("list_key", F.xxhash64("strings"))
    )
    each = lists.select("list_key", "twice", F.posexplode("strings").alias("at", "string"))
    counts = each.groupBy("string").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"))
    repeated = lookup(stored(counts.where("n > 1").select("string")))
    places = each.join(repeated, "string").groupBy("list_key").agg(F.array_sort(F.collect_list("at")).alias("at"))
    # neighbouring strings make one span
    opens = F.filter("at", lambda x, i: ~F.get("at", i - 1).eqNullSafe(x - 1))
    closes = F.filter("at", lambda x, i: ~F.get("at", i + 1).eqNullSafe(x + 1))
    runs = stored(places.select("list_key", F.arrays_zip(opens.alias("a"), closes.alias("b")).alias("runs")))
    # a text may have one list at very many places
    lies = hashed.groupBy("text_key", F.xxhash64("strings").alias("list_key")).agg(F.collect_list("first").alias("firsts"))
    found = lies.join(lookup(runs, 2 * F.size("runs")), "list_key")

    def moved(first: Column) -> Column:
        return F.transform(
            "runs", lambda run: F.struct((first + run["a"]).alias("first"), (first + run["b"] + length).alias("last"))
        )

    return found.select("text_key", F.flatten(F.transform("firsts", moved)).alias("spans"))


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the overlapping and touching spans of each text."""
    for batch in batches:
        spans = batch.column("spans")
        values = spans.flatten()
        # texts are set apart, so that one pass serves them all
        apart = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy()) << 32
        first, last = (values.field(c).to_numpy() + apart for c in ("first", "last"))
        order = np.argsort(first)
        first, last = first[order], np.maximum.accumulate(last[order])
        opens = np.ones(len(first), dtype=bool)
        opens[1:] = first[1:] > last[:-1]
        first, last = first[opens], last[np.append(opens[1:], True)[: len(last)]]
        bounds = np.searchsorted(first, np.arange(len(spans) + 1) << 32)
        merged = pa.StructArray.from_arrays([pa.array(x & 0xFFFFFFFF) for x in (first, last)], names=["first", "last"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), merged)],
            names=["text_key", "spans"],
        )


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(text_key, spans) per text with repeated strings, of a table (id, text, text_key).

    ``text_key`` has 16 bytes that tell texts apart.
    ``spans`` are structs (first, last) of byte offsets, ``last`` exclusive,
    in reading order and apart from each other.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    found = stored(
        docs.select("id", "text_key", "text").mapInArrow(
            _find_anchors(length), f"id {id_type}, text_key binary, anchors array<bigint>"
        )
    )
    anchors = found.select("text_key", F.explode("anchors").alias("anchor"))
    most = shard_bytes // (4 * length)
    repeated = stored(
        anchors.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > most).alias("many"))
    )
    # crowded anchors are few, as each has many places; looked up apart, none of them fills a task of the join
    crowded, others = lookup(repeated.where("many")), repeated.where("NOT many")
    rest = anchors.join(crowded.select("anchor"), "anchor", "left_anti")
    wanted = anchors.join(crowded, "anchor").unionByName(rest.join(others, "anchor")).groupBy("text_key").agg(
        F.collect_set(F.when(~F.col("many"), F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("many"), F.col("anchor"))).alias("crowded"),
    )
    one = found.groupBy("text_key").agg(F.min("id").alias("_id"), (F.count("*") > 1).alias("copied"))
    wanted = stored(wanted.join(one, "text_key")).withColumnRenamed("text_key", "_key")
    same = (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
    pieces = (
        docs.join(lookup(wanted, F.size("anchors") + F.size("crowded")), same)
        .select("text_key", "copied", "anchors", "crowded", "text")
        .mapInArrow(
            _cut_pieces(length),
            "shard bigint, text_key binary, copied boolean, start bigint, piece binary, strings array<bigint>",
        )
    )
    shards = pieces.repartition("shard").sortWithinPartitions("shard")
    searched = stored(
        shards.mapInArrow(
            _search_shard(length, shard_bytes),
            "text_key binary, first bigint, last bigint, copied boolean, strings array<bigint>",
        )
    )
    spans = searched.where("strings IS NULL").groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    hashed = searched.where("strings IS NOT NULL")
    if not hashed.isEmpty():
        spans = spans.unionByName(_crowded_spans(hashed, length))
    spans = spans.groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return spans.mapInArrow(_merge_spans, "text_key binary, spans array<struct<first:bigint,last:bigint>>")


def _drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    removed = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))
    for part in slices(batches, "text"):
        data, at = text_bytes(part.column("text"))
        kept, runs = [], []
        for k, spans in enumerate(part.column("spans")):
            text = data[at[k] : at[k + 1]]
            if not spans.is_valid:
                kept.append(text.tobytes())
                runs.append([])
                continue
            first = spans.values.field("first").to_numpy()
            last = spans.values.field("last").to_numpy()
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, last, -1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(text[~gone].tobytes())
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            runs.append([{"first": a, "last": b} for a, b in edges.tolist()])
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(kept, pa.binary()), pa.array(runs, removed)], names=["row", "kept", "removed"]
        )


def drop_repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(row, kept, removed) per row of ``docs``.

    ``row`` has its columns but the text, ``kept`` the remaining bytes and
    ``removed`` the spans taken out, as byte offsets (first, last exclusive).
    A cut may fall inside a character, so ``kept`` is binary.  NULL counts as
    the empty text, and texts shorter than ``length`` bytes stay whole.  Of
    repeated rows each has its text removed.
    """
    others = [c for c in docs.columns if c != text]
    rows = docs.select(
        F.struct(*others).alias("row"),
        F.col(doc_id).alias("id"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key"),
    )
    spans = stored(repeated_spans(rows, length, shard_bytes)).withColumnRenamed("text_key", "_key")
    found = rows.join(lookup(spans, 2 * F.size("spans")), F.col("text_key") == F.col("_key"), "left")
    schema = rows.select(
        "row", F.lit(b"").alias("kept"), F.lit(None).cast("array<struct<first:bigint,last:bigint>>").alias("removed")
    ).schema
    return found.select("row", "text", "spans").mapInArrow(_drop_spans, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and spans removed of every document, and SHA-256 of what remains."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return drop_repeated_spans(docs).select(
        "row.doc_id",
        (F.octet_length("kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
