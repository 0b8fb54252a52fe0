"""Toxicity scores from a sparse logistic regression trained online.

A text's features are its words, their stems (the first bytes of a word),
neighbouring word pairs and pairs with one word between them.  Each is hashed
to one of ``2**BITS`` slots and counts once per text.
Follow-the-regularised-leader (FTRL-proximal) fits one weight per slot: every
slot has a learning rate of its own, and L1 regularisation leaves nearly all
weights at zero.  The few others are sent to every task that scores texts.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.llm.wordhash import mix, slices, words
from cancelscope.sources.tables import read_table

BITS = 22
STEM_BYTES = (4, 5, 6)
# the fit uses about this many labelled texts at most, chosen by a hash of their id
TRAINING_TEXTS = 20_000
# features of fewer training texts are left out
MIN_TEXTS = 3
PASSES = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1
TOXIC_FROM = 0.3


class Model(NamedTuple):
    """Non-zero weights by slot, the weight of the constant term, and whether there were labelled texts to fit."""

    slots: np.ndarray
    weights: np.ndarray
    constant: float
    fitted: bool = True


def feature_keys(texts: pa.Array, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct ``text number << BITS | slot`` of all features, in increasing order.

    With ``wanted``, a flag per slot, other slots are left out.  NULL and
    blank texts have no features.
    """
    found = words(texts)
    hashes, owner = found.hashes, found.text_of_word()
    kinds = [(hashes, owner)]
    for n in STEM_BYTES:
        kinds.append((mix(words(texts, first_bytes=n).hashes + np.uint64(n)), owner))
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        kinds.append((mix(hashes[:-gap] * np.uint64(3 + 2 * gap) + hashes[gap:])[same], owner[gap:][same]))
    keys = []
    for hashed, text in kinds:
        slot = (hashed >> np.uint64(64 - BITS)).astype(np.int64)
        if wanted is not None:
            kept = wanted[slot]
            slot, text = slot[kept], text[kept]
        keys.append((text << BITS) | slot)
    return np.unique(np.concatenate(keys))


def fit(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> Model:
    """FTRL-proximal over (feature slots, label 0 or 1), in the given order.

    ``examples`` is used up: its slots are replaced to save memory.
    """
    # only slots that enough texts have get a place in the arrays below
    texts = np.zeros(1 << BITS, np.int32)
    for slots, _ in examples:
        texts[slots] += 1
    kept = np.flatnonzero(texts >= MIN_TEXTS)
    size = len(kept)
    place = np.full(1 << BITS, -1, np.int32)
    place[kept] = np.arange(size)
    for i, (slots, label) in enumerate(examples):
        own = place[slots]
        examples[i] = (np.append(own[own >= 0], np.int32(size)), label)
    # the last slot is the constant term, which is not regularised
    z, n, l1 = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, L1)
    l1[size] = 0.0

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        rate = (BETA + np.sqrt(n)) / ALPHA + L2
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / rate, 0.0)

    for _ in range(passes):
        for slots, label in examples:
            old_z, old_n = z[slots], n[slots]
            w = weights(old_z, old_n, l1[slots])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            new_n = old_n + gradient * gradient
            z[slots] = old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / ALPHA * w
            n[slots] = new_n
    w = weights(z, n, l1)
    used = np.flatnonzero(w[:size])
    return Model(kept[used], w[used], float(w[size]))


def score(texts: pa.Array, model: Model, table: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each text; ``table`` has the weight of every slot."""
    keys = feature_keys(texts, table != 0)
    total = np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.constant, -35, 35)))


def _to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        keys = feature_keys(part.column("text"))
        bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS)
        slots = pa.array((keys & ((1 << BITS) - 1)).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), slots)
        yield pa.RecordBatch.from_arrays(
            [part.column("draw"), part.column("label"), lists], names=["draw", "label", "slots"]
        )


def _common_slots(examples: DataFrame) -> np.ndarray:
    """A flag for every slot: whether at least ``MIN_TEXTS`` of the examples have it."""
    slot = F.col("slot") + 1
    rows = (
        examples.select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.count("*").alias("texts"))
        .where(F.col("texts") >= MIN_TEXTS)
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    common = np.zeros(1 << BITS, bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        common[(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    return common


def _keep_slots(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    packed = np.packbits(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in batches:
            lists = batch.column("slots")
            slots = lists.flatten().to_numpy()
            kept = wanted[slots]
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            bounds = np.append(0, np.cumsum(kept))[ends]
            fewer = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots[kept]))
            yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("label"), fewer], ["draw", "label", "slots"])

    return run


def _to_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        bounds = batch.column("slots").offsets.to_numpy()
        slots = batch.column("slots").values.to_numpy()
        labels = batch.column("label").to_pylist()
        examples += [(slots[a:b].copy(), y) for a, b, y in zip(bounds, bounds[1:], labels)]
    model = fit(examples)
    yield pa.RecordBatch.from_pylist(
        [{"slots": model.slots.tolist(), "weights": model.weights.tolist(), "constant": model.constant}],
        schema=pa.schema({"slots": pa.list_(pa.int32()), "weights": pa.list_(pa.float64()), "constant": pa.float64()}),
    )


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    label: str = "toxic", max_texts: int = TRAINING_TEXTS,
) -> Model:
    """Fits the model on the texts of ``docs`` that ``labels`` marks 0 or 1.

    Of more than ``max_texts`` labels a hashed sample of about that size is
    used, so the fit fits in one task at any corpus size.  Without labels the
    model has no weights and scores every text 0.5.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").withColumn("draw", F.xxhash64("id"))
    share = min(1.0, max_texts / max(1, known.count()))
    sample = known.where(F.pmod("draw", F.lit(1_000_000)) < F.lit(round(1_000_000 * share)))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = "draw bigint, label int, slots array<int>"
    examples = stored(texts.join(lookup(sample), "id").select("draw", "label", "text").mapInArrow(_to_features, schema))
    # rare features go before all examples meet in the task that fits the model
    fitted = (
        examples.mapInArrow(_keep_slots(_common_slots(examples)), schema)
        .repartition(1)
        .sortWithinPartitions("draw", "label", "slots")
        .mapInArrow(_to_model, "slots array<int>, weights array<double>, constant double")
        .first()
    )
    if fitted is None:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0, fitted=False)
    return Model(np.array(fitted["slots"], np.int64), np.array(fitted["weights"]), fitted["constant"])


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[model.slots] = model.weights
        for part in slices(batches, "text"):
            scores = pa.array(score(part.column("text"), model, table))
            yield pa.RecordBatch.from_arrays([part.column("row"), scores], names=["row", "score"])

    return run


def score_texts(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """(row, score) per row of ``docs``: its columns as a struct, and how likely it is toxic.

    The struct leaves out the text unless ``keep_text`` is set.  NULL and
    blank texts get the score of the constant term.
    """
    kept = docs.columns if keep_text else [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.lit(None).cast("double").alias("score")).schema
    return rows.mapInArrow(_scorer(model), schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids that is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_table(spark: SparkSession, root: str, docs: DataFrame) -> Model:
    """Fits the model on the labels of a data root that are not held out."""
    labels = read_table(spark, root, "labels")
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``TOXIC_FROM``, unchanged.

    A model that had no labelled texts can't tell; then all rows stay, with a warning.
    """
    if not model.fitted:
        warnings.warn("no document has a label to fit the toxicity model on: all documents are kept", stacklevel=2)
        return docs
    return score_texts(docs, model, keep_text=True).where(F.col("score") < TOXIC_FROM).select("row.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and decision for every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_texts(docs, train_on_table(spark, root, docs)).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
