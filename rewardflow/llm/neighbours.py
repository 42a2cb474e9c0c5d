"""Nearest neighbours of query vectors, found in learned partitions.

The index is learned from a sample (Dong et al., "Learning Space Partitions for Nearest
Neighbor Search"): its neighbour graph is cut into partitions of equal size with few edges
between them, and a small classifier learns which partitions a vector's neighbours lie in.
The classifier then places every vector, and sends a query to its most probable partitions,
where all vectors are compared with it exactly. How many partitions that takes is measured
on sampled vectors that the classifier hasn't seen: few where vectors form groups, most of
them where they lie evenly, since then nothing tells where the neighbours are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardflow.llm.storage import Scratch
from rewardflow.llm.vectors import matrix, sound_vectors

#: Most vectors that the partitions are learned from, whatever the size of the table.
SAMPLE = 8192
#: Most partitions, and the least number of sampled vectors in each.
PARTITIONS, LEAST_MEMBERS = 32, 64
#: The share of true neighbours that a search should find.
RECALL = 0.97
#: Most candidates and queries that are compared at a time.
BLOCK = 8192


@dataclass(frozen=True)
class Partitions:
    """A linear classifier of vectors into partitions, and how many a query should visit."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    visits: int

    def ranked(self, rows: np.ndarray) -> np.ndarray:
        """The partitions of each vector, the most probable one first."""
        return np.argsort(-self._scores(rows), axis=1, kind="stable")

    def _scores(self, rows: np.ndarray) -> np.ndarray:
        return _with_one((rows - self.centre) / self.scale) @ self.weights


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _neighbours(rows: np.ndarray, count: int) -> np.ndarray:
    """The nearest other rows of each row, in blocks."""
    lengths, found = np.square(rows).sum(axis=1), []
    for start in range(0, len(rows), 256):
        far = lengths - 2 * rows[start : start + 256] @ rows.T
        far[np.arange(len(far)), start + np.arange(len(far))] = np.inf
        found.append(np.argpartition(far, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def _halves(members: np.ndarray, graph: np.ndarray, rnd: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Two equal halves of some vertices with few edges between them, split at the median of
    the slowest mode of a random walk on their part of the graph."""
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    start, end = np.repeat(np.arange(len(members)), graph.shape[1]), place[graph[members]].ravel()
    start, end = start[end >= 0], end[end >= 0]
    start, end = np.concatenate([start, end]), np.concatenate([end, start])
    degree = np.bincount(start, minlength=len(members)) + 1
    mode = rnd.standard_normal(len(members))
    for _ in range(60):
        mode -= (mode * degree).sum() / degree.sum()
        mode = (mode + np.bincount(start, mode[end], len(members))) / degree
        mode /= np.abs(mode).max() or 1
    order = np.argsort(mode, kind="stable")
    return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


def _fit_classifier(rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weights of a softmax classifier whose probabilities come close to ``shares``."""
    rows = _with_one(rows)
    weights = speed = np.zeros((rows.shape[1], shares.shape[1]))
    step = 4 / np.square(rows).sum(axis=1).mean()
    for _ in range(150):
        scores = rows @ (weights + 0.9 * speed)
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - step * (rows.T @ (chances - shares) / len(rows) + 1e-4 * weights)
        weights = weights + speed
    return weights


def learn_partitions(rows: np.ndarray, neighbours: int, recall: float = RECALL) -> Partitions:
    """Learn partitions from a sample of vectors, to find ``neighbours`` of each query."""
    centre = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
    scale = float(np.sqrt(np.square(rows - centre).mean())) if len(rows) else 1.0
    levels = max(0, int(np.log2(max(1, min(PARTITIONS, len(rows) // LEAST_MEMBERS)))))
    if not levels or not scale:
        return Partitions(centre, scale or 1.0, np.zeros((rows.shape[1] + 1, 1)), 1)
    rows, rnd = (rows - centre) / scale, np.random.default_rng(0)
    graph = _neighbours(rows, neighbours)
    parts = [np.arange(len(rows))]
    for _ in range(levels):
        parts = [half for part in parts for half in _halves(part, graph, rnd)]
    label = np.empty(len(rows), np.int64)
    for k, part in enumerate(parts):
        label[part] = k
    shares = np.eye(len(parts))[label[graph]].mean(axis=1)
    unseen = rnd.random(len(rows)) < 0.25
    weights = _fit_classifier(rows[~unseen], shares[~unseen])
    # In which place of an unseen vector's ranking the partitions of its neighbours stand.
    scores = _with_one(rows) @ weights
    places = np.argsort(np.argsort(-scores[unseen], axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(places, scores.argmax(axis=1)[graph[unseen]], axis=1)
    visits = int(np.quantile(needed, recall, method="higher")) + 1
    return Partitions(centre, scale, weights, visits)


def _place(vectors: DataFrame, model: Partitions, visits: int) -> DataFrame:
    """Each vector with the ``visits`` partitions it goes to, and its number in its task."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            if batch.num_rows:
                parts = model.ranked(matrix(batch["vector"]))[:, :visits].astype(np.int32)
                rows = np.repeat(np.arange(batch.num_rows), parts.shape[1])
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(parts.ravel()), pa.array(seen + rows)], [*taken.schema.names, "part", "number"])
                seen += batch.num_rows

    return vectors.mapInArrow(place, "id long, vector array<double>, part int, number long")


def _nearest(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest candidates of each query; of equally near ones the smaller ids."""
    rows, ids = matrix(candidates["vector"].combine_chunks()), candidates["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    found = []
    for query, vector in zip(queries["id"].to_pylist(), matrix(queries["vector"].combine_chunks())):
        far = np.sqrt(np.square(rows - vector).sum(axis=1))
        far[ids == query] = np.inf
        near = np.flatnonzero(far <= np.partition(far, count - 1)[count - 1]) if len(far) > count else np.arange(len(far))
        near = near[np.argsort(far[near], kind="stable")][:count]
        near = near[far[near] < np.inf]
        found.append(pa.table({"query_id": np.full(len(near), query), "vec_id": ids[near], "score": far[near]}))
    return pa.concat_tables(found)


def nearest_neighbours(
    vectors: DataFrame, id_column: str, column: str, is_query, count: int, scratch: Scratch, sample: int = SAMPLE, block: int = BLOCK
) -> DataFrame:
    """The ``count`` nearest other vectors of each query by Euclidean distance.

    ``is_query`` is a condition on ``vectors``; queries are candidates for each other. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double precision.
    Equally near vectors are ranked by id. Vectors that are null, zero, of an uncommon length
    or not finite throughout take no part, nor do rows without id. Repeated rows are
    candidates each, and query once. About one in 33 neighbours may be missed (``RECALL``).

    The partitions are learned from at most ``sample`` vectors, all of which go through the
    driver. A partition of any size is compared in blocks of about ``block`` vectors.
    """
    known = sound_vectors(vectors.filter(F.col(id_column).isNotNull()), column).filter(F.exists(column, lambda c: c != 0))
    known = scratch.save(
        known.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    )
    drawn = known.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"].combine_chunks()
    model = learn_partitions(matrix(drawn), count)

    placed = scratch.save(_place(known.select("id", "vector"), model, 1), "candidates")
    queries = known.filter("query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = scratch.save(_place(queries, model, model.visits), "queries")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / block).alias(name))

    sizes = F.broadcast(blocks(placed, "blocks").join(blocks(queries, "query_blocks"), "part"))  # a row for each partition
    every = F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))
    left = placed.join(sizes, "part").select("id", "vector", "part", F.expr("pmod(xxhash64(number, id), blocks)").alias("block"), every.alias("query_block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    right = queries.join(sizes, "part").select("id", "vector", "part", every.alias("block"), F.expr("pmod(xxhash64(id), query_blocks)").alias("query_block"))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _nearest(queries, candidates, count)

    keys = ["part", "block", "query_block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
