"""Exact top-k search by inner product: ball trees with branch and bound.

Vectors are first made integers, so scores are exact and ties are real ties.

1. Pivots from a bounded sample divide the vectors into cells; a large cell is
   dealt out to several shards.  Every vector is indexed, whatever the sample.
2. Each query searches one shard near it.  Its k-th best score so far is a
   floor that all other shards share: only shards that can reach the floor are
   visited at all.
3. Within a shard a ball tree is searched best first: a node's upper bound is
   the query's inner product with the ball's centre plus the query's length
   times the radius.  Nodes below the k-th best score are never opened.

Of equal vectors only the k + 1 least ids can be among anyone's k best, so no
more are searched, and equal queries are searched once.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancelscope.llm.shared import lookup, stored
from cancelscope.sources.tables import read_table

NEIGHBOURS = 10
SCALE = 1024
QUERY_EVERY = 100
# pivots are fitted to about this many vectors, chosen by a hash of their id
SAMPLE = 20_000
MAX_CELLS = 1024
# vectors in one ball tree, and queries that search it in one task
SHARD_ROWS, BLOCK_QUERIES = 20_000, 20_000
LEAF_ROWS = 64
# covers rounding errors of the bounds; scores are integers
SLACK = 0.5


class Cells(NamedTuple):
    """Pivots of all cells with the cells' radius, least id and number of shards."""

    pivots: np.ndarray
    radius: np.ndarray
    least_id: np.ndarray
    shards: np.ndarray


def matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """An array column of equally long vectors as float64 rows."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dimension)


def nearest(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Number of the nearest pivot of each point."""
    return np.argmax(points @ pivots.T - (pivots * pivots).sum(axis=1) / 2, axis=1)


def choose_pivots(points: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """At most ``n`` pivots: the points' own centres of gravity after a few k-means rounds."""
    pivots = np.unique(points[:: max(1, len(points) // n)], axis=0)
    for _ in range(rounds):
        cell = nearest(points, pivots)
        used, cell = np.unique(cell, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, cell, points)
        pivots = sums / np.bincount(cell)[:, None]
    return pivots


class BallTree:
    """Balls around ever smaller halves of a set of points, searched best first."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        # in id order, equal points are split into runs of neighbouring ids
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.centres, self.radii, self.least, self.spans, self.children = [], [], [], [], []
        self._add(0, len(ids))
        self.centres, self.radii, self.least = map(np.array, (self.centres, self.radii, self.least))

    def _add(self, first: int, last: int) -> int:
        points, node = self.points[first:last], len(self.radii)
        centre = points.mean(axis=0)
        distance = np.linalg.norm(points - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(distance.max())
        self.least.append(self.ids[first:last].min())
        self.spans.append((first, last))
        self.children.append(())
        if last - first > LEAF_ROWS:
            # halves along the line between two points that lie far apart
            far = points[distance.argmax()]
            other = points[np.linalg.norm(points - far, axis=1).argmax()]
            order = first + np.argsort(points @ (other - far), kind="stable")
            self.ids[first:last], self.points[first:last] = self.ids[order], self.points[order]
            middle = (first + last) // 2
            self.children[node] = (self._add(first, middle), self._add(middle, last))
        return node

    def search(self, query: np.ndarray, k: int, floor: tuple[float, int]) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the ``k`` best points no worse than ``floor`` (score, id), best first."""
        reach = np.linalg.norm(query) * self.radii + SLACK
        bounds = self.centres @ query + reach
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < floor[0]:
                break
            if -bound < floor[0] + 2 * SLACK and self.least[node] > floor[1]:
                continue  # at best a tie with a greater id
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            first, last = self.spans[node]
            found = self.points[first:last] @ query
            good = found >= floor[0]
            scores = np.concatenate([scores, found[good]])
            ids = np.concatenate([ids, self.ids[first:last][good]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(ids) == k:
                floor = max(floor, (scores[-1], ids[-1]), key=lambda x: (x[0], -x[1]))
        return scores, ids


def _assign(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), pivots.shape[1])
            cell = nearest(points, pivots)
            away = np.linalg.norm(points - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], names=[*batch.schema.names, "cell", "away"]
            )

    return run


def _search_shard(k: int, dimension: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, visits: pa.Table) -> pa.Table:
        queries, scores, ids = [], [], []
        if rows.num_rows and visits.num_rows:
            tree = BallTree(rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks(), dimension))
            points = matrix(visits["vector"].combine_chunks(), dimension)
            floors = zip(visits["floor"].to_pylist(), visits["floor_id"].to_pylist())
            for query, point, floor in zip(visits["query"].to_pylist(), points, floors):
                found, names = tree.search(point, k, floor)
                queries.append(np.full(len(names), query))
                scores.append(found)
                ids.append(names)
        joined = [np.concatenate([*x, np.zeros(0)]).astype(np.int64) for x in (queries, scores, ids)]
        return pa.table(joined, names=["query", "score", "vec_id"])

    return run


def _to_visits(cells: Cells) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per query and shard that may hold better vectors than the query's floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, 1024) for a in range(0, batch.num_rows, 1024)):
                points = matrix(part.column("vector"), cells.pivots.shape[1])
                bounds = points @ cells.pivots.T + np.linalg.norm(points, axis=1)[:, None] * cells.radius + SLACK
                floor = part.column("floor").to_numpy()[:, None]
                tied = (bounds < floor + 2 * SLACK) & (cells.least_id > part.column("floor_id").to_numpy()[:, None])
                row, cell = np.nonzero((bounds >= floor) & ~tied & (cells.shards > 0))
                n = cells.shards[cell]
                row, cell = np.repeat(row, n), np.repeat(cell, n)
                place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                taken = part.select(["query", "vector", "home", "floor", "floor_id"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell * (1 << 32) + place)], names=[*taken.schema.names, "shard"]
                )

    return run


def _search(rows: DataFrame, visits: DataFrame, k: int, dimension: int) -> DataFrame:
    """(query, score, vec_id) of visits (query, vector, shard, floor, floor_id) to the shards of ``rows``.

    Where many queries visit a shard, they come in blocks, each with its own copy of the shard.
    """
    blocks = visits.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(BLOCK_QUERIES)).cast("int").alias("blocks"))
    blocks = lookup(stored(blocks))
    visits = visits.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int"))
    hosts = rows.join(blocks, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector"
    )
    visits = visits.select("shard", "block", "query", "vector", "floor", "floor_id")
    return hosts.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInArrow(
        _search_shard(k, dimension), "query bigint, score bigint, vec_id bigint"
    )


def integer_vector(vector: Column, scale: float = SCALE) -> Column:
    """``floor(scale * x)`` of every component; NULL if a component is NULL or not finite."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint")))


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of all other rows for each query.

    ``vectors`` has columns id and vector (array of integers); ``is_query``
    says which rows are queries.  Ties go to the smaller id.  Rows without id
    or vector take no part, repeated rows count once, and shorter vectors are
    filled with zeros.  Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    known = vectors.where("id IS NOT NULL AND vector IS NOT NULL")
    total, dimension = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimension = max(1, dimension or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dimension) - F.size("vector")))
    known = known.select("id", filled.alias("vector"), is_query.alias("is_query"))
    # of equal vectors, the first k + 1 ids
    alike = Window.partitionBy("vector").orderBy("id")
    first = known.withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= k + 1)
    first = first.select("id", "vector").distinct()
    queries = known.where("is_query").select("id", "vector").distinct()
    searched = queries.groupBy("vector").agg(F.min("id").alias("id"))

    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = known.where(draw < F.lit(int(1_000_000 * min(1.0, SAMPLE / max(1, total))))).select("vector").toArrow()
    points = matrix(sample["vector"].combine_chunks(), dimension) if sample.num_rows else np.zeros((1, dimension))
    pivots = choose_pivots(points, min(MAX_CELLS, max(1, total * 4 // SHARD_ROWS, int(total**0.5) // 8)))

    placed = stored(first.mapInArrow(_assign(pivots), "id bigint, vector array<bigint>, cell int, away double"))
    per_cell = placed.groupBy("cell").agg(F.count("*"), F.max("away"), F.min("id")).collect()  # at most MAX_CELLS
    cells = Cells(pivots, np.zeros(len(pivots)), np.zeros(len(pivots), np.int64), np.zeros(len(pivots), np.int64))
    for cell, n, away, least in per_cell:
        cells.radius[cell], cells.least_id[cell], cells.shards[cell] = away, least, -(-n // SHARD_ROWS)
    shards = spark.createDataFrame([(i, int(n)) for i, n in enumerate(cells.shards)], "cell int, shards int")

    def with_shard(rows: DataFrame, column: str) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.greatest("shards", F.lit(1)))
        return rows.join(F.broadcast(shards), "cell").withColumn(column, F.col("cell") * F.lit(1 << 32) + place)

    rows = with_shard(placed, "shard").select("shard", "id", "vector")
    asked = searched.select("id", "vector").mapInArrow(
        _assign(pivots), "id bigint, vector array<bigint>, cell int, away double"
    )
    asked = stored(with_shard(asked, "home").select(F.col("id").alias("query"), "vector", "home"))
    # the least possible floor: any score, any id
    open_floor = asked.select(
        "query", "vector", F.col("home").alias("shard"), F.lit(float("-inf")).alias("floor"), F.lit((1 << 63) - 1).alias("floor_id")
    )
    at_home = stored(_search(rows, open_floor, k + 1, dimension))
    worst = at_home.groupBy("query").agg(
        F.count("*").alias("n"), F.max(F.struct((-F.col("score")).alias("minus"), "vec_id")).alias("last")
    )
    worst = worst.where(F.col("n") > k).select(
        "query", (-F.col("last.minus")).cast("double").alias("floor"), F.col("last.vec_id").alias("floor_id")
    )
    floored = asked.join(worst, "query", "left").select(
        "query",
        "vector",
        "home",
        F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
        F.coalesce("floor_id", F.lit((1 << 63) - 1)).alias("floor_id"),
    )
    schema = "query bigint, vector array<bigint>, home bigint, floor double, floor_id bigint, shard bigint"
    visits = stored(floored.mapInArrow(_to_visits(cells), schema).where("shard <> home"))
    found = at_home.unionByName(_search(rows, visits, k + 1, dimension))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = found.join(searched.withColumnRenamed("id", "query"), "query").select("vector", "vec_id", "score")
    own = queries.withColumnRenamed("id", "query_id").join(answers, "vector").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return own.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector")
    )
    return top_neighbours(vectors, F.col("id") % QUERY_EVERY == 0)
