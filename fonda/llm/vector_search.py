"""Exact search for the vectors with the greatest inner products, over one cover tree.

A sample of the vectors makes the tree's nodes: each new node is the sampled
vector farthest from all nodes so far, and hangs below the nearest node of a
coarser level. Every vector, query or not, goes to the cell of its nearest node,
and a node's covering radius reaches over all vectors in the cells below it.

The queries of a cell are first compared with their own cell. Then they walk down
the tree together: a node is left out with all that is below it if, by the radii
of both sides, none of its vectors can reach the worst of the group's k-th best
scores so far. What remains is compared exactly, so the sample decides how much
work there is, never what is found. Vectors without any structure leave little
to prune, and every query then meets every vector.

Large cells are split in blocks. Queries travel to the blocks and pass in batches,
so a task holds one block and one batch, however many queries or vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fonda.llm.words import lists
from fonda.session import checkpoint_dir

#: Vectors of the table for each node of the tree, the most nodes, and the most numbers in all of them.
PER_NODE, MOST_NODES, MOST_NUMBERS = 4096, 4096, 1 << 22
#: Vectors of a cell that one task holds at a time.
BLOCK = 16384
#: Rows that numpy works on at once.
ROWS = 1024


@dataclass
class CoverTree:
    """Nodes, each with its parent, the radius of its cell, and that of all cells below it."""

    nodes: np.ndarray
    parents: np.ndarray
    cells: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> CoverTree:
        """The tree of some vectors, in which equal ones are one node. Its cells are empty."""
        apart = np.linalg.norm(vectors - vectors[0], axis=1)
        order, levels, parents, top = [0], [np.inf], [-1], max(apart.max(), 1e-9)
        while len(order) < len(vectors) and apart.max() > 0:
            new = int(apart.argmax())
            level = np.floor(np.log2(apart[new] / top))
            distance = np.linalg.norm(vectors[order] - vectors[new], axis=1)
            parents.append(int(np.where(np.array(levels) > level, distance, np.inf).argmin()))
            order.append(new)
            levels.append(level)
            apart = np.minimum(apart, np.linalg.norm(vectors - vectors[new], axis=1))
        return cls(vectors[order], np.array(parents), np.full(len(order), -np.inf), np.full(len(order), -np.inf))

    def fill(self, cells: dict[int, float]) -> None:
        """Set the cells' radii, and from them the covering radii."""
        self.cells[list(cells)] = list(cells.values())
        self.radii = self.cells.copy()
        # Children come after their parents.
        for i in range(len(self.nodes) - 1, 0, -1):
            up = self.parents[i]
            self.radii[up] = max(self.radii[up], np.linalg.norm(self.nodes[i] - self.nodes[up]) + self.radii[i])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest node of each vector, and its distance."""
        near = (self.nodes**2).sum(1) - 2 * vectors @ self.nodes.T
        cell = near.argmin(1)
        return cell, np.linalg.norm(vectors - self.nodes[cell], axis=1)

    def within_reach(self, group: int, radius: float, worst: float) -> np.ndarray:
        """Cells in which a vector may score ``worst`` or more with a query that lies
        within ``radius`` of node ``group``."""
        query = self.nodes[group]
        length = np.linalg.norm(query)

        def reach(nodes: np.ndarray, radii: np.ndarray) -> np.ndarray:
            far = length * radii + radius * (np.linalg.norm(self.nodes[nodes], axis=1) + radii)
            score = self.nodes[nodes] @ query + far
            # Rounding must not cut off a vector that just reaches it.
            return (score + 1e-9 * np.abs(score) + 1e-6 >= worst) & (radii >= 0)

        found, front = [], np.array([0])
        while len(front):
            front = front[reach(front, self.radii[front])]
            found.append(front[reach(front, self.cells[front])])
            front = np.flatnonzero(np.isin(self.parents, front))
        return np.concatenate(found)


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _fit(vectors: DataFrame) -> CoverTree | None:
    """The cover tree of a bounded sample, which doesn't depend on the partitions."""
    rows, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    if not rows:
        return None
    most = max(1, min(MOST_NODES, MOST_NUMBERS // max(width, 1), ceil(rows / PER_NODE)))
    sample = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(most).toPandas()["v"]
    return CoverTree.of(np.stack(sample).astype(np.float64))


def _in_cells(vectors: DataFrame, tree: CoverTree) -> DataFrame:
    """Vectors with their ``cell`` and the ``distance`` to its node."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                piece = batch.slice(a, ROWS)
                cell, distance = tree.nearest(_matrix(piece["v"]))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=names)

    names = [*vectors.columns, "cell", "distance"]
    schema = ", ".join(f"{n} {k}" for n, k in vectors.dtypes)
    return vectors.mapInArrow(place, f"{schema}, cell int, distance double")


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    size = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if size < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def best(found: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k greatest scores, and ties to the smaller id."""
    k = min(k, found.shape[1])
    least = -np.partition(-found, k - 1, axis=1)[:, k - 1 : k]
    row, column = np.nonzero(found >= least)
    order = np.lexsort((ids[column], -found[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _compare(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query, id, score): each query's k best in each block of the cells that it names in ``cells``."""
    # One row per cell, of which there are at most MOST_NODES.
    blocks = vectors.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    held = vectors.join(F.broadcast(blocks), "cell").select(
        "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(0).alias("side"), "id", "v"
    )
    asked = (
        queries.select("id", "v", F.explode("cells").alias("cell"))
        .join(F.broadcast(blocks), "cell")
        .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("side"), "id", "v")
    )
    kind = dict(queries.dtypes)["id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, parts = None, None, []
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy() for c in ("cell", "block", "side")])
            change = (np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist()
            for a, b in zip([0, *change], [*change, batch.num_rows]):
                if a == b:
                    continue
                if key != tuple(keys[a, :2]):
                    key, block, parts = tuple(keys[a, :2]), None, []
                piece = batch.slice(a, b - a)
                if not keys[a, 2]:
                    parts.append(piece)
                    continue
                if block is None and parts:
                    ids = pa.concat_arrays([p["id"] for p in parts])
                    block, parts = (ids, ids.to_numpy(zero_copy_only=False), np.concatenate([_matrix(p["v"], np.int64) for p in parts])), []
                if block is None:
                    continue
                for c in range(0, piece.num_rows, ROWS):
                    some = piece.slice(c, ROWS)
                    found = scores(_matrix(some["v"], np.int64), block[2])
                    row, column = best(found, block[1], k)
                    yield pa.RecordBatch.from_arrays(
                        [some["id"].take(pa.array(row)), block[0].take(pa.array(column)), pa.array(found[row, column])], names=["query", "id", "score"]
                    )

    met = held.union(asked).repartition("cell", "block").sortWithinPartitions("cell", "block", "side")
    return met.mapInArrow(search, f"query {kind}, id {kind}, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _naming(choose: Callable[[int], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Queries with the cells that are chosen for the cell they lie in."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            cells = batch["cell"].to_pylist()
            known |= {c: choose(c) for c in set(cells) - set(known)}
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], lists([known[c] for c in cells], pa.int32())], names=["id", "v", "cells"])

    return name


def top_inner_products(vectors: DataFrame, asked: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` greatest inner products.

    ``vector`` holds whole numbers. Queries are the rows for which ``asked`` is
    true; they are compared with all rows but those of their own id. Ties go to
    the smaller id. A query has fewer results if there are fewer other vectors.

    Rows whose id or vector is null, or whose vector has a null component, take
    no part. A shorter vector counts as if zeros followed. Of rows that share an
    id, the one with the greatest vector counts. Scores are exact as long as they
    fit 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    kind = vectors.schema[id].dataType.simpleString()
    fine = F.col(id).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = vectors.where(fine).select(F.col(id).alias("id"), F.col(vector).cast("array<long>").alias("v"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.groupBy("id").agg(F.max("v").alias("v"), F.max("asked").alias("asked")).checkpoint()
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))
    rows = rows.withColumn("v", F.concat("v", zeros))
    tree = _fit(rows)
    if tree is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id} {kind}, score long")
    placed = _in_cells(rows, tree).checkpoint()
    tree.fill(dict(placed.groupBy("cell").agg(F.max("distance")).collect()))
    # Of equal vectors only the least ids can be among the best. One more than k, as a query finds itself.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    held = placed.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "v", "cell").checkpoint()
    queries = placed.where("asked").select("id", "v", "cell", "distance")

    named = f"id {kind}, v array<long>, cells array<int>"
    near = _ranked(_compare(queries.mapInArrow(_naming(lambda c: np.array([c])), named), held, k + 1), k + 1).checkpoint()
    worst = near.where(F.col("rank") == k + 1).select(F.col("query").alias("id"), F.col("score").alias("worst"))
    groups = queries.join(worst, "id", "left").groupBy("cell").agg(F.max("distance"), F.min(F.coalesce("worst", F.lit(-(2**63)))))
    group = {cell: (radius, least) for cell, radius, least in groups.collect()}

    def others(cell: int) -> np.ndarray:
        cells = tree.within_reach(cell, *group[cell])
        return cells[cells != cell]

    far = _compare(queries.mapInArrow(_naming(others), named), held, k + 1)
    found = near.select("query", "id", "score").union(far).where("query <> id")
    return _ranked(found, k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id), "score")
