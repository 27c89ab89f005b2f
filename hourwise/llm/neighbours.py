"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again at the median of their difference to two
random members. All vectors are then led down all trees, and those of one leaf meet. A query visits leaves
of all trees in one order, the leaf behind the narrowest margins first. How many it visits is set for each
table: so many that a sample of queries meets nearly all of its true neighbours, which are found by comparing
the sample with the whole table. Among the vectors met, the nearest are chosen by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.plans.warehouse import materialize

#: The forest is fitted on about so many vectors at most; more of them would only move the medians a little.
SAMPLE = 20_000
TREES = 24
#: Expected vectors in a leaf, and leaves that a query visits at least.
LEAF, VISITS = 128, 240
#: Visits are set so that as many queries as this meet this share of their true neighbours.
TRIALS, RECALL = 200, 0.95


class Forest:
    """Trees of equal depth; node i of a tree has the children 2 * i + 1 and 2 * i + 2."""

    def __init__(self, sample: np.ndarray, count: int, trees: int = TREES, leaf: int = LEAF) -> None:
        random = np.random.default_rng(5)
        self.depth = max(0, min(int(np.ceil(np.log2(max(count / leaf, 1)))), int(np.log2(max(len(sample) / 4, 1)))))
        inner = 2**self.depth - 1
        self.normals = np.zeros((trees, inner, sample.shape[1]), np.float32)
        self.borders = np.zeros((trees, inner), np.float32)
        for tree in range(trees):
            node = np.zeros(len(sample), int)
            for i in range(inner):
                own = np.flatnonzero(node == i)
                pair = sample[random.choice(own, 2)] if len(own) else sample[:2]
                normal = pair[0] - pair[-1]
                if not normal.any():
                    normal = random.normal(size=sample.shape[1])
                normal = normal / np.linalg.norm(normal)
                side = sample[own] @ normal
                border = np.median(side) if len(own) else 0.0
                self.normals[tree, i], self.borders[tree, i] = normal, border
                node[own] = 2 * i + 1 + (side > border)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.normals)), np.int32)
        for tree, (normals, borders) in enumerate(zip(self.normals, self.borders, strict=True)):
            node = found[:, tree]
            for _ in range(self.depth):
                node[:] = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) > borders[node])
        return found

    def costs(self, vector: np.ndarray) -> np.ndarray:
        """For each leaf of each tree, the squared margins on the way there that lie between it and the vector."""
        margins = self.normals @ vector - self.borders
        found = np.zeros((len(margins), 1), np.float32)
        for level in range(self.depth):
            own = margins[:, 2**level - 1 : 2 ** (level + 1) - 1]
            found = np.stack([found + np.maximum(own, 0) ** 2, found + np.minimum(own, 0) ** 2], 2).reshape(len(margins), -1)
        return found

    def search(self, vector: np.ndarray, visits: int = VISITS) -> tuple[np.ndarray, np.ndarray]:
        """The trees and leaves to visit, the cheapest of all trees."""
        costs = self.costs(vector)
        best = np.argpartition(costs, visits - 1, axis=None)[:visits] if visits < costs.size else np.arange(costs.size)
        trees, leaves = np.divmod(best, costs.shape[1])
        return trees, leaves + 2**self.depth - 1

    def visits(self, vector: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many leaves a search for `vector` must visit to meet each of the others."""
        costs = self.costs(vector)
        leaves = self.leaves(others) - (2**self.depth - 1)
        reached = costs[np.arange(len(costs)), leaves].min(1)
        return np.searchsorted(np.sort(costs, axis=None), reached, "right")


def _valid(vectors: DataFrame) -> DataFrame:
    """(vec_id, key, vector): all vectors that have a direction, as doubles; key is equal for equal ones."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for number, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                values = values.values if values.is_valid else None
                if number is None or values is None or not len(values) or values.null_count:
                    continue
                vector = values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                if np.isfinite(vector).all() and vector.any():
                    ids.append(number)
                    found.append(vector.tobytes())
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(found, pa.binary())})

    return vectors.select("vec_id", "embedding").mapInArrow(check, "vec_id long, vector binary").select("vec_id", F.xxhash64("vector").alias("key"), "vector")


def _distinct(valid: DataFrame, ids: int) -> DataFrame:
    """(key, vector, ids): each different vector with the least of its numbers, `ids` at most.

    Copies of one vector are thinned out within each batch first, so a vector that a third of all rows hold
    makes no large group.
    """

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, number = batch.column("key").to_numpy(), batch.column("vec_id").to_numpy()
            order = np.lexsort((number, key))
            place = np.arange(len(order))
            new = np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(order)]
            yield batch.take(pa.array(order[place - np.maximum.accumulate(np.where(new, place, 0)) < ids]))

    thin = valid.mapInArrow(least, "vec_id long, key long, vector binary")
    return thin.groupBy("key").agg(F.first("vector").alias("vector"), F.slice(F.array_sort(F.collect_set("vec_id")), 1, ids).alias("ids"))


def _unit(batch: pa.RecordBatch, size: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float64).reshape(-1, size)
    return vectors / np.abs(vectors).max(1, keepdims=True) / np.linalg.norm(vectors / np.abs(vectors).max(1, keepdims=True), axis=1, keepdims=True)


def _true_neighbours(different: DataFrame, keys: np.ndarray, targets: np.ndarray, count: int) -> DataFrame:
    """(query, vector): the `count` nearest other vectors to each target, by comparing it with all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, places, vectors = np.zeros((len(keys), 0)), np.zeros((len(keys), 0), int), []
        for batch in filter(len, batches):
            own = targets @ _unit(batch, targets.shape[1]).T
            own[keys[:, None] == batch.column("key").to_numpy()] = -np.inf
            best = np.argsort(-own, axis=1)[:, :count]
            known = np.unique(best)
            scores = np.concatenate([scores, np.take_along_axis(own, best, 1)], 1)
            places = np.concatenate([places, len(vectors) + np.searchsorted(known, best)], 1)
            vectors += batch.column("vector").take(pa.array(known)).to_pylist()
            best = np.argsort(-scores, axis=1)[:, :count]
            scores, places = np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)
            known, at = np.unique(places, return_inverse=True)
            vectors, places = [vectors[x] for x in known], at.reshape(places.shape)
        query, column = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int64()), "score": scores[query, column], "vector": pa.array([vectors[x] for x in places[query, column]], pa.binary())})

    found = different.select("key", "vector").mapInArrow(compare, "query long, score double, vector binary")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).select("query", "vector")


def _needed_visits(forest: Forest, different: DataFrame, asked: DataFrame, size: int, count: int) -> int:
    """How many leaves queries must visit on this table to meet RECALL of their true neighbours."""
    sample = different.join(asked.select("key").distinct(), "key", "left_semi").orderBy("key").select("key", "vector").limit(TRIALS).toArrow()
    if not len(sample):
        return VISITS
    batch = sample.combine_chunks().to_batches()[0]
    targets = _unit(batch, size)
    near = _true_neighbours(different, batch.column("key").to_numpy(), targets, count).toArrow()
    if not len(near):
        return VISITS
    query, others = near.column("query").to_numpy(), _unit(near.combine_chunks().to_batches()[0], size).astype(np.float32)
    needed = np.concatenate([forest.visits(targets[x].astype(np.float32), others[query == x]) for x in np.unique(query)])
    return max(VISITS, int(np.quantile(needed, RECALL, method="higher")))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` vectors found nearest to each query by cosine.

    vectors has vec_id and embedding; queries has the vec_id of those rows to search for. Rank 1 is the
    nearest, ties go to the smaller vec_id, and a query never finds itself. Vectors that are null, empty
    or zero, or that hold nulls or non-finite numbers take no part. Vectors of different lengths have no cosine,
    so each length is searched by itself, with a forest of its own; a table holds few lengths.
    """
    valid = materialize(_valid(vectors))
    lengths = [x.n for x in valid.select(F.octet_length("vector").alias("n")).distinct().orderBy("n").collect()]
    return reduce(DataFrame.union, (_nearest(valid.where(F.octet_length("vector") == n), queries, n // 8, count) for n in lengths or [8]))


def _nearest(valid: DataFrame, queries: DataFrame, size: int, count: int) -> DataFrame:
    """`nearest` among valid vectors of one size."""
    different = materialize(_distinct(valid, count + 1))
    total = different.count()
    share = min(1.0, SAMPLE / max(total, 1))
    drawn = different.where(F.pmod("key", F.lit(1 << 20)) < int(share * (1 << 20))).orderBy("key").select("vector").limit(SAMPLE).toArrow()
    sample = _unit(drawn.combine_chunks().to_batches()[0], size) if len(drawn) else np.zeros((0, size))
    forest = Forest(sample.astype(np.float32), total)
    asked = valid.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), "key")
    asked = materialize(asked)
    visits = _needed_visits(forest, different, asked, size, count)

    def cells(trees: np.ndarray, leaves: np.ndarray, rows: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row for each cell (leaf of a tree) with its share of a batch."""
        cell = trees.astype(np.int64) << 32 | leaves
        order = np.argsort(cell, kind="stable")
        names, first = np.unique(cell[order], return_index=True)
        keys, unit = batch.column("key").to_numpy(), _unit(batch, size)
        parts = np.split(rows[order], first[1:]) if len(names) else []
        return pa.RecordBatch.from_pydict({"cell": names, "keys": pa.array([keys[x].tobytes() for x in parts], pa.binary()), "vectors": pa.array([unit[x].tobytes() for x in parts], pa.binary())})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leaves = forest.leaves(_unit(batch, size).astype(np.float32))
            trees = np.tile(np.arange(leaves.shape[1]), len(leaves))
            yield cells(trees, leaves.ravel(), np.repeat(np.arange(len(leaves)), leaves.shape[1]), batch)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [forest.search(x, visits) for x in _unit(batch, size).astype(np.float32)]
            trees, leaves = (np.concatenate(x) for x in zip(*found, strict=True))
            yield cells(trees, leaves, np.repeat(np.arange(len(found)), [len(x) for x, _ in found]), batch)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        read = lambda table, name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        keys, own = read(left, "keys", np.int64), read(right, "wanted", np.int64)
        if not len(keys) or not len(own):
            return pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        vectors, wanted = read(left, "vectors", np.float64).reshape(-1, size), read(right, "targets", np.float64).reshape(-1, size)
        found = []
        for at in range(0, len(own), 256):
            scores = wanted[at : at + 256] @ vectors.T
            kept = min(len(keys), count + 1)
            border = np.partition(scores, len(keys) - kept, axis=1)[:, len(keys) - kept]
            row, column = np.nonzero(scores >= border[:, None] - 1e-12)  # with all ties
            found.append((own[at + row], keys[column], scores[row, column]))
        return pa.table(dict(zip(("query", "key", "score"), (np.concatenate(x) for x in zip(*found, strict=True)), strict=True)))

    schema = "cell long, keys binary, vectors binary"
    sought = different.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector").mapInArrow(search, schema)
    sought = sought.select(F.col("cell").alias("aim"), F.col("keys").alias("wanted"), F.col("vectors").alias("targets"))
    near = different.select("key", "vector").mapInArrow(index, schema).groupBy("cell").cogroup(sought.groupBy("aim")).applyInArrow(compare, "query long, key long, score double")
    near = near.groupBy("query", "key").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = near.withColumn("place", F.rank().over(best)).where(F.col("place") <= count + 1)
    own = different.select(F.col("key").alias("query"), F.col("vector").alias("target"))
    exact = near.join(own, "query").join(different, "key").mapInArrow(_exact, "query long, ids array<long>, score double")
    several = exact.select("query", F.explode("ids").alias("vec_id"), "score")
    found = asked.join(several, F.col("key") == F.col("query")).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines of the original vectors, each first scaled by a power of two, so that no square overflows or vanishes."""
    scaled = lambda x: np.ldexp(x, -np.frexp(np.abs(x).max())[1])
    for batch in batches:
        scores = []
        for a, b in zip(batch.column("target").to_pylist(), batch.column("vector").to_pylist(), strict=True):
            a, b = scaled(np.frombuffer(a, np.float64)), scaled(np.frombuffer(b, np.float64))
            scores.append(float(a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b))))
        yield pa.RecordBatch.from_pydict({"query": batch.column("query"), "ids": batch.column("ids"), "score": pa.array(scores, pa.float64())})
