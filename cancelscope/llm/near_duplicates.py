"""MinHash near-duplicates with sequential Bayesian verification.

Two documents are linked if the Jaccard similarity of their word shingle sets
reaches a threshold; linked documents form groups.

1. Every document gets a MinHash signature, cut into bands.  Documents that
   agree in any band are candidates.  At the threshold a pair fails to agree
   in any band with a probability of about 3 in a million.
2. Candidates are gathered into clusters (the components of the band
   matches).  No link leads out of a cluster, and its size follows the data,
   so a large one is dealt out in blocks.
3. Within a block, signatures are compared a batch of hashes at a time.  Once
   the posterior chance of reaching the threshold falls below ``MISS``, a pair
   is dropped.  What survives is confirmed on the full shingle sets, unless its
   two documents are already in one group.
4. For clusters of several blocks the groups are completed: all documents
   outside the cluster's largest group meet all of the cluster.

Documents with equal shingle sets are one node throughout, so copies cost no
comparisons, and pairs are never written out: only links that join groups are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.components import components
from cancelscope.llm.shared import lookup, stored
from cancelscope.llm.wordhash import Words, distinct_per_text, mix, shingles, slices, words
from cancelscope.sources.tables import read_table

BANDS, ROWS = 32, 5
THRESHOLD_PERCENT = 80
# a pair is dropped once its chance of reaching the threshold is below this
MISS = 1e-7
BATCH = 16
# shingles of the documents that are compared in one block
BLOCK_SHINGLES = 3_000_000

_rng = np.random.default_rng(20)
_MULTIPLIERS = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Words:
    """The distinct shingle hashes of every text."""
    return distinct_per_text(shingles(words(texts), size))


def set_keys(sets: Words) -> np.ndarray:
    """One hash per set; 0 for the empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hashes), dtype=np.uint64)])
    totals = sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]
    counts = np.diff(sets.bounds)
    return np.where(counts > 0, mix(totals + counts.astype(np.uint64)), np.uint64(0)).view(np.int64)


def signatures(sets: Words) -> np.ndarray:
    """MinHash signatures of the non-empty sets, one row each."""
    starts = sets.bounds[:-1][np.diff(sets.bounds) > 0]
    out = np.empty((len(starts), len(_MULTIPLIERS)), np.uint64)
    if len(starts):
        for k, multiplier in enumerate(_MULTIPLIERS):
            out[:, k] = np.minimum.reduceat(sets.hashes * multiplier, starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of every signature."""
    bands = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + bands[:, :, k])
    return key.view(np.int64)


def _to_bands(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            counts = np.diff(sets.bounds)
            ends = np.concatenate([[0], np.cumsum(counts > 0)]) * BANDS
            keys = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(band_keys(signatures(sets)).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_key"), pa.array(set_keys(sets)), pa.array(counts, pa.int64()), keys],
                names=["id", "text_key", "node", "n_shingles", "bands"],
            )

    return run


def _to_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            lists = pa.ListArray.from_arrays(
                pa.array(sets.bounds, pa.int32()), pa.array(sets.hashes.view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("cluster"), lists], names=["node", "cluster", "shingles"]
            )

    return run


def fewest_matches(threshold: float, miss: float = MISS) -> list[int]:
    """Per number of hashes compared (in batches): matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n hashes follows
    Beta(m + 1, n - m + 1), which exceeds t with the probability that a
    binomial(n + 1, t) is at most m.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        m, chance = 0, (1 - threshold) ** (n + 1)
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


class Groups:
    """Groups of one block's documents, joined link by link."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.marks = (signatures(Words(np.concatenate(sets), bounds)) >> np.uint64(32)).astype(np.uint32)
        self.group = np.arange(len(sets))
        self.fewest = fewest_matches(percent / 100)

    def linked(self, i: int, j: int) -> bool:
        """Whether the full sets of two documents reach the threshold."""
        common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        return 100 * common >= self.percent * (len(self.sets[i]) + len(self.sets[j]) - common)

    def survivors(self, i: int, others: np.ndarray) -> np.ndarray:
        """Of ``others`` those that may still be linked with ``i``, the likeliest first."""
        small, large = np.minimum(self.sizes[others], self.sizes[i]), np.maximum(self.sizes[others], self.sizes[i])
        others = others[100 * small >= self.percent * large]
        matches = np.zeros(len(others), np.int64)
        for step, fewest in enumerate(self.fewest):
            if not len(others):
                break
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches = matches + (self.marks[others, part] == self.marks[i, part]).sum(axis=1)
            kept = matches >= fewest
            others, matches = others[kept], matches[kept]
        return others[np.argsort(-matches, kind="stable")]

    def join(self, i: int, others: np.ndarray) -> None:
        """Joins the group of ``i`` with that of every linked document among ``others``."""
        for j in self.survivors(i, others[self.group[others] != self.group[i]]).tolist():
            if self.group[i] != self.group[j] and self.linked(i, j):
                self.group[self.group == self.group[j]] = self.group[i]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bool], list[np.ndarray]]]:
    """Nodes, guest flags and sets of one block after the other, of rows sorted by block."""
    key, nodes, guests, sets = None, [], [], []
    for batch in batches:
        bounds = batch.column("shingles").offsets.to_numpy()
        values = batch.column("shingles").values.to_numpy().view(np.uint64)
        rows = zip(batch.column("block").to_pylist(), batch.column("node").to_pylist(), batch.column("guest").to_pylist())
        for k, (block, node, guest) in enumerate(rows):
            if block != key:
                if len(nodes) > 1:
                    yield nodes, guests, sets
                key, nodes, guests, sets = block, [], [], []
            if not nodes or (nodes[-1], guests[-1]) != (node, guest):
                nodes.append(node)
                guests.append(guest)
                sets.append(values[bounds[k] : bounds[k + 1]].copy())
    if len(nodes) > 1:
        yield nodes, guests, sets


def _to_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, guests, sets in _blocks(batches):
            groups, guest = Groups(sets, percent), np.array(guests)
            # guests come to meet the block's own documents; without guests all meet all
            hosts = np.flatnonzero(~guest)
            for i in np.flatnonzero(guest) if guest.any() else range(1, len(nodes)):
                groups.join(i, hosts if guest.any() else np.arange(i))
            first = np.array(nodes)[groups.group]
            moved = first != np.array(nodes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(nodes)[moved]), pa.array(first[moved])], names=["u", "v"]
            )

    return run


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that join the groups within each block of (block, node, guest, shingles)."""
    dealt = members.repartition("block").sortWithinPartitions("block", "guest", "node")
    return dealt.mapInArrow(_to_links(percent), "u bigint, v bigint")


def _completed(members: DataFrame, links: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links between the groups of clusters that were dealt out in several blocks.

    Everything outside a cluster's largest group visits each of its blocks.
    """
    found = components(links)
    grouped = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("cluster", "component").count()
    largest = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = grouped.join(largest, "cluster").where("component <> largest")
    blocks = members.groupBy("cluster").agg(F.max("n_blocks").alias("n_blocks"))
    turns = outside.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / F.lit(block_shingles)).cast("int").alias("n_turns")
    )
    turn = F.pmod(F.xxhash64("node", F.lit(7)), F.col("n_turns")).cast("int")
    guests = outside.drop("n_blocks").join(turns, "cluster").join(blocks, "cluster").select(
        "cluster", "node", "shingles", turn.alias("turn"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("place")
    )
    hosts = members.join(turns, "cluster").select(
        "cluster", "node", "shingles", F.explode(F.sequence(F.lit(0), F.col("n_turns") - 1)).alias("turn"), "place"
    )
    meeting = guests.withColumn("guest", F.lit(True)).unionByName(hosts.withColumn("guest", F.lit(False)))
    return _links(meeting.withColumn("block", F.xxhash64("cluster", "turn", "place")), percent)


def set_groups(
    docs: DataFrame, size: int, percent: int = THRESHOLD_PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> tuple[DataFrame, DataFrame]:
    """Shingle sets and their groups, of a table (id, text).

    The first table has (id, text_key, node, n_shingles) per document, where
    equal sets share a node.  The second has (node, component) for the nodes
    that are linked with others.
    """
    rows = docs.select("id", "text", F.xxhash64("text").alias("text_key"))
    id_type = rows.schema["id"].dataType.simpleString()
    banded = stored(
        rows.mapInArrow(
            _to_bands(size), f"id {id_type}, text_key bigint, node bigint, n_shingles bigint, bands array<bigint>"
        )
    )
    keys = banded.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    matches = keys.join(shared.select("band", "first"), "band").where("node <> first")
    clusters = stored(
        components(matches.select(F.col("node").alias("u"), F.col("first").alias("v"))).withColumnRenamed("component", "cluster")
    )

    # one document of each clustered node brings the shingle set
    chosen = banded.join(lookup(clusters), "node").groupBy("node", "cluster").agg(
        F.min(F.struct("id", "text_key")).alias("one")
    )
    chosen = lookup(stored(chosen.select("node", "cluster", F.col("one.id").alias("_id"), F.col("one.text_key").alias("_key"))))
    same = (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
    members = rows.join(chosen, same).select("node", "cluster", "text")
    members = stored(members.mapInArrow(_to_sets(size), "node bigint, cluster bigint, shingles array<bigint>"))
    n_blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / F.lit(block_shingles)).cast("int").alias("n_blocks")
    )
    members = members.join(lookup(n_blocks), "cluster").withColumn(
        "place", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    )
    blocks = members.withColumn("block", F.xxhash64("cluster", "place")).withColumn("guest", F.lit(False))
    links = stored(_links(blocks, percent))
    large = members.where("n_blocks > 1")
    if not large.isEmpty():
        # dealt out anew, most groups of a large cluster meet across its blocks
        again = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_blocks"))
        anew = large.withColumn("block", F.xxhash64("cluster", again)).withColumn("guest", F.lit(False))
        links = stored(links.unionByName(_links(anew, percent)))
        links = stored(links.unionByName(_completed(large, links, percent, block_shingles)))
    return banded.drop("bands"), stored(components(links))


def _with_first(
    docs: DataFrame, doc_id: str, text: str, size: int, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """(doc_id, text_key, n_shingles, first) per document.

    ``first`` is the document that comes first in a group of several, by id and
    then by text: a struct (no_id, id, text_key).  Elsewhere it is NULL.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sets, groups = set_groups(rows, size, percent, block_shingles)
    grouped = sets.join(lookup(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))
    filled = grouped.where("n_shingles > 0")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    names = filled.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    # only groups of several documents need a look-up
    named = stored(names.where("n > 1").drop("n"))
    first = F.when(F.col("n_shingles") > 0, F.col("first")).alias("first")
    return grouped.join(lookup(named), "component", "left").select(F.col("id").alias("doc_id"), "text_key", "n_shingles", first)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
    percent: int = THRESHOLD_PERCENT, block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id) per document.

    ``component_id`` is the least doc_id of the document's group, its own if
    it is linked with none.  NULL and blank texts have no shingles and are
    linked with nothing.  A document without id takes part; it is named by the
    least id of its group, if there is one.
    """
    found = _with_first(docs, doc_id, text, size, percent, block_shingles)
    return found.select("doc_id", "text_key", "n_shingles", F.coalesce("first.id", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """The rows of ``docs``, but of each group only the document with the least id.

    Among equal ids, or where all are NULL, the hash of the text decides.  Of
    rows repeated with id and text one stays.  Documents without words stay.
    """
    found = _with_first(docs, doc_id, text, size, percent)
    is_first = F.col("first").isNull() | (
        F.col("doc_id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    )
    copies = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.bool_or(~is_first).alias("_dropped"), (F.count("*") > 1).alias("_repeated")
    )
    marked = lookup(stored(copies.where("_dropped OR _repeated")))
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key"))
    kept = docs.select(F.struct("*").alias("row"), doc_id, text).join(marked, same, "left").where("_dropped IS NOT TRUE")
    once = kept.where("_repeated IS NOT TRUE").select("row.*")
    repeated = kept.where("_repeated").groupBy("_id", "_key").agg(F.first("row").alias("row")).select("row.*")
    return once.unionByName(repeated)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by sets of four-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), size=4)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
