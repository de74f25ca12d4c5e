"""Nearest vectors by cosine, through vantage-point trees over shards of the vectors.

A tree parts its vectors by their angle to one of them, the vantage point: the nearer
half goes to one side, the rest to the other.  Angles obey the triangle inequality, so
a side in which nothing can be nearer than what is found already is passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsight.sources.catalog import stage_table

#: Vectors in one tree and below one leaf, and queries that a task takes along at once.
SHARD, LEAF, BLOCK = 1 << 14, 256, 1 << 16
#: Vectors that a task compares with its queries at most, tree by tree.
SLICE = 1 << 20
#: How far the pruning is relaxed.  On vectors without any structure in 64 dimensions, 3 finds 99 % of the nearest.
FACTOR = 3.0
_CLOSE = 1e-9


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = FACTOR, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query its ``k`` nearest vectors by cosine: ``query_id``, ``rank`` from 1, the vector's id and ``score``.

    A side of a tree is passed over when ``factor`` times the least angle it can hold
    is more than the angle of the last one found.  Factor 1 never misses any; larger
    ones compare less.  Scores are exact cosines of the original vectors in double
    precision, and equal ones are in the order of their ids.

    ``queries`` has the same two columns.  A vector with the query's own id is never
    its neighbour, and vectors of different lengths are never neighbours.  Rows with a
    null id, and vectors that are null, empty, zero or have null or non-finite
    components take no part.  Repeated rows count once.  An id that has several
    vectors is searched for by all of them, and is found at most once, by its nearest.
    With an empty table on either side the result is empty; other columns play no part.

    Queries are taken in blocks and vectors in slices, and a task compares one block
    with one slice, so no task's work or memory grows with a table.  Of equal vectors,
    only those with the ``k + 1`` smallest ids can be among the nearest, so only they
    are indexed.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    index = _usable(vectors, id_column, vector_column).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    index, asked = stage_table(index, "indexed-vectors"), stage_table(_usable(queries, id_column, vector_column).distinct(), "query-vectors")
    blocks = max(1, math.ceil(asked.count() / BLOCK))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(math.ceil(index.count() / SLICE), math.ceil(parts / blocks))

    def dealt(rows: DataFrame, own: int, other: int, kind: int) -> DataFrame:
        mine, all_others = F.pmod(F.xxhash64("id", "vector"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        placed = rows.select(mine.alias("mine"), all_others.alias("theirs"), "id", "vector")
        cell = F.col("mine") * slices + F.col("theirs") if kind == 0 else F.col("theirs") * slices + F.col("mine")
        return placed.select(cell.alias("cell"), F.size("vector").alias("size"), F.lit(kind).alias("kind"), "id", "vector")

    cells = dealt(asked, blocks, slices, 0).union(dealt(index, slices, blocks, 1)).repartitionById(blocks * slices, "cell").sortWithinPartitions("cell", "size", "kind", "id")
    found = cells.mapInArrow(_searcher(k, factor), "query_id long, vector long, score double").groupBy("query_id", "vector").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vector")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vector").alias(id_column), "score")


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors in double precision, where the vector has a direction."""
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)  # null or not finite if a component is
    return rows.where(F.col("id").isNotNull() & (squares > 0) & (squares < float("inf")))


def _searcher(k: int, factor: float):
    """Rows come by cell and vector length: first the queries, then the vectors, which make a tree whenever there are enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, queries, shard, search = None, [], [], None
        for key, kind, ids, vectors in _stretches(batches):
            if key != cell:
                yield from _finished(search, shard)
                cell, queries, shard, search = key, [], [], None
            if kind == 0:
                queries.append((ids, vectors))
                continue
            if search is None and queries:
                search = Search(*_joined(queries), k, factor)
                queries = []
            shard.append((ids, vectors))
            if search is None:
                shard = []
            elif sum(len(x) for x, _ in shard) >= SHARD:
                search.through(*_joined(shard))
                shard = []
        yield from _finished(search, shard)

    return run


def _stretches(batches: Iterator[pa.RecordBatch]):
    """Rows of one cell, vector length and kind that follow each other in a batch."""
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("cell", "size", "kind")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))).tolist()
        for a, b in zip(edges, [*edges[1:], batch.num_rows], strict=True):
            cell, size, kind = keys[:, a].tolist()
            part = batch.slice(a, b - a)
            yield (cell, size), kind, part.column("id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(-1, size)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([vectors for _, vectors in parts])


def _finished(search: "Search | None", shard: list) -> Iterator[pa.RecordBatch]:
    if search is not None:
        if shard:
            search.through(*_joined(shard))
        query, place = np.nonzero(np.isfinite(search.best))
        yield pa.record_batch([pa.array(search.asked[query]), pa.array(search.found[query, place]), pa.array(search.best[query, place])], names=["query_id", "vector", "score"])


@dataclass
class Side:
    """One side of a node: the least and greatest angle of its vectors to the vantage point, and what is below."""

    least: float
    most: float
    below: "Node | np.ndarray"


@dataclass
class Node:
    point: np.ndarray
    sides: tuple[Side, Side]


def vantage_tree(units: np.ndarray, rows: np.ndarray) -> Node | np.ndarray:
    """The tree over these rows of the unit vectors; a leaf is the rows themselves."""
    if len(rows) <= LEAF:
        return rows
    point = units[rows[0]]
    angle = np.arccos(np.clip(units[rows] @ point, -1, 1))
    by = np.argsort(angle, kind="stable")
    parts = by[: len(by) // 2], by[len(by) // 2 :]
    return Node(point, tuple(Side(float(angle[part[0]]), float(angle[part[-1]]), vantage_tree(units, rows[part])) for part in parts))


class Search:
    """Queries with the nearest vectors found so far, which go through one tree after the other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float) -> None:
        self.asked, self.given, self.k, self.factor = ids, vectors, k, factor
        self.given_norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.given_units = vectors / self.given_norms[:, None]
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def through(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with these vectors."""
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        self.home = np.full(len(self.asked), -1)
        tree, everyone = vantage_tree(self.units, np.arange(len(ids))), np.arange(len(self.asked))
        self._descend(tree, everyone)
        self._visit(tree, everyone)

    def _angles(self, node: Node, queries: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(self.given_units[queries] @ node.point, -1, 1))

    def _descend(self, below: Node | np.ndarray, queries: np.ndarray) -> None:
        """Take each query to the leaf on its side of every vantage point, for a first reach."""
        if not len(queries):
            return
        if isinstance(below, np.ndarray):
            self.home[queries] = below[0]
            self._compare(below, queries)
            return
        near = self._angles(below, queries) <= below.sides[0].most
        self._descend(below.sides[0].below, queries[near])
        self._descend(below.sides[1].below, queries[~near])

    def _visit(self, below: Node | np.ndarray, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if isinstance(below, np.ndarray):
            self._compare(below, queries[self.home[queries] != below[0]])
            return
        angle = self._angles(below, queries)
        for side in below.sides:
            gap = np.maximum(side.least - angle, angle - side.most)
            reach = np.arccos(np.clip(self.best[queries, -1], -1, 1))
            self._visit(side.below, queries[self.factor * gap <= reach + _CLOSE])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        """Queries against a leaf: a matrix product finds the likely ones, whose cosines are then taken pair by pair."""
        if not len(queries):
            return
        rough = self.given_units[queries] @ self.units[rows].T
        rough[self.asked[queries][:, None] == self.ids[rows]] = -np.inf
        least = self.best[queries, -1]
        if len(rows) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero((rough >= least[:, None] - _CLOSE) & (rough > -np.inf))
        if not len(query):
            return
        query, row = queries[query], rows[row]
        cosine = (self.given[query] * self.vectors[row]).sum(axis=1) / (self.given_norms[query] * self.norms[row])
        hit = np.unique(query)
        query = np.append(np.repeat(hit, self.k), query)
        vector, cosine = np.append(self.found[hit], self.ids[row]), np.append(self.best[hit], cosine)
        by = np.lexsort((vector, -cosine, query))
        query, vector, cosine = query[by], vector[by], cosine[by]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.found[query[top], place[top]], self.best[query[top], place[top]] = vector[top], cosine[top]
