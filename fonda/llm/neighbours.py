"""Near-duplicate embeddings, found by searching a flat neighbour graph.

Vectors of one direction are joined into one that counts for all of them, so a graph never
has to tell them apart. Vectors are dealt to overlapping clusters, each vector to
its nearest few centres, and every cluster builds a graph of its own: a vector
keeps those near neighbours that no kept neighbour is much closer to (robust
pruning). The adjacency lists of all clusters are united. The search enters each
cluster at its medoid, walks greedily towards the query, and widens from there
over all graph neighbours within a range. What it finds is verified by the exact
cosine, so links can be missed but never made up; ``recall`` measures how many are.

A large cluster is split into blocks, and any two of its vectors meet in one
pair of blocks, so no task holds more than two blocks. Links are counted where
they are found; tasks return sums and a spanning forest, no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.llm.words import broadcast_if_small, lists, runs
from fonda.operators.components import connected_components
from fonda.session import checkpoint_dir

#: Clusters that a vector is dealt to at least, and vectors in a block of a cluster.
OVERLAP, BLOCK = 4, 1024
#: Vectors of the table for each centre, so that clusters don't grow with the table.
PER_CENTRE = 512
#: Most centres, which are vectors of the table and are sent to every task.
MOST_CENTRES = 20_000
#: Neighbours considered and kept by a vector, and how much closer a kept one must be to rule out another.
CONSIDERED, KEPT, CLOSER = 48, 16, 1.2
#: Vectors that the greedy walk keeps in view.
BEAM = 16
#: How far below the wanted cosine the search may go to find its way.
MARGIN = 0.1
_KEYS = ["cluster", "low", "high"]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _divided(numbers: Column, by: Column) -> Column:
    """All components divided by one number, which is worked out once a vector."""
    return F.zip_with(numbers, F.array_repeat(by, F.size(numbers)), lambda x, length: x / length)


def _unit_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Vectors of length 1 in double precision; those that can't be compared are left out."""
    numbers = F.col(vector).cast("array<double>")
    largest = F.array_max(F.transform(numbers, F.abs))
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (largest > 0)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (
        vectors.where(fine & F.col(id).isNotNull())
        .select(F.col(id).alias("id"), _divided(numbers, largest).alias("v"))
        .select("id", _divided(F.col("v"), length).alias("v"))
    )


def _direction(v: str) -> Column:
    """A vector of length 1 as whole numbers, equal for vectors that only differ in
    length: their components differ in the last bits, as numbers are rounded."""
    return F.transform(v, lambda x: F.rint(x * 2**40).cast("long"))


def nearest(near: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest cosines of each row, the greatest first."""
    most = min(most, near.shape[1])
    first = np.argpartition(-near, most - 1, axis=1)[:, :most]
    return np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)


def far_apart(centres: np.ndarray, least: float) -> np.ndarray:
    """The centres without those that link with an earlier one, so that a large
    group of near copies isn't torn between centres of its own."""
    kept = np.ones(len(centres), bool)
    for i in range(len(centres)):
        if kept[i]:
            kept[i + 1 :] &= centres[i + 1 :] @ centres[i] < least
    return centres[kept]


def overlap(centres: int) -> int:
    """How many clusters a vector is dealt to. Among more centres two near vectors
    have fewer of their nearest in common, so the number grows with the logarithm:
    of random pairs with a cosine of 0.9, about 99% then share a cluster."""
    return max(OVERLAP, ceil(0.6 * log2(centres)))


def _dealt(units: DataFrame, centres: np.ndarray, kind: str) -> DataFrame:
    """Each vector with its nearest few centres, the nearest first."""
    most = overlap(len(centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2048):
                piece = batch.slice(a, 2048)
                own = _matrix(pa.chunked_array([piece.column(1)]))
                same = own.shape[1] == centres.shape[1]
                near = nearest(own @ centres.T, most) if same else np.zeros((len(own), 1), int)
                yield pa.RecordBatch.from_arrays([*piece.columns, lists(list(near), pa.int32())], names=["id", "v", "copies", "clusters"])

    return units.select("id", "v", "copies").mapInArrow(deal, f"id {kind}, v array<double>, copies long, clusters array<int>")


def _in_blocks(dealt: DataFrame) -> DataFrame:
    members = dealt.withColumn("cluster", F.explode("clusters"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # One row a centre, and centres are at most MOST_CENTRES.
    placed = members.join(F.broadcast(sizes), "cluster").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other", "blocks")
    )


def _by_cluster(members: DataFrame, *columns: str) -> DataFrame:
    return members.repartition(*_KEYS).sortWithinPartitions(*_KEYS, "id").select(*_KEYS, "id", "v", *columns)


def robust_pruned(near: np.ndarray) -> list[np.ndarray]:
    """Neighbours that each vector keeps, given all cosines: from the nearest on,
    one is kept unless a kept one is CLOSER times nearer to it than the vector."""
    n = len(near)
    rows = np.arange(n)[:, None]
    apart = np.maximum(1 - near, 0)
    np.fill_diagonal(apart, np.inf)
    width = min(CONSIDERED, n - 1)
    if width < 1:
        return [np.zeros(0, np.int64)] * n
    candidates = np.argpartition(apart, width - 1, axis=1)[:, :width]
    candidates = np.take_along_axis(candidates, np.argsort(apart[rows, candidates], axis=1, kind="stable"), 1)
    distance = apart[rows, candidates]
    open_, kept = np.ones(candidates.shape, bool), np.zeros(candidates.shape, bool)
    for _ in range(KEPT):
        first = np.argmax(open_, axis=1)[:, None]
        some = np.take_along_axis(open_, first, 1)
        np.put_along_axis(kept, first, some | np.take_along_axis(kept, first, 1), 1)
        chosen = np.take_along_axis(candidates, first, 1)
        between = np.where(candidates == chosen, 0, apart[chosen, candidates])
        open_ &= ~(some & (CLOSER * between <= distance))
        np.put_along_axis(open_, first, False, 1)
    return [c[k] for c, k in zip(candidates, kept)]


def _graph(members: DataFrame, kind: str) -> DataFrame:
    """The united adjacency lists of all clusters, with links in both directions."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, _KEYS):
            vectors = _matrix(group["v"])
            kept = robust_pruned(vectors @ vectors.T)
            a = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
            b = np.concatenate(kept).astype(np.int64)
            # The way back is kept for the nearest KEPT of those that chose a vector.
            order = np.lexsort((-(vectors[a] * vectors[b]).sum(1), b))
            a, b = a[order], b[order]
            back = np.arange(len(b)) - np.searchsorted(b, b) < KEPT
            a, b = np.append(a, b[back]), np.append(b, a[back])
            ids = group["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["id", "next"])

    edges = _by_cluster(members).mapInArrow(build, f"id {kind}, next {kind}")
    return edges.distinct().groupBy("id").agg(F.collect_list("next").alias("graph"))


def greedy_walks(near: np.ndarray, graph: np.ndarray, entry: int) -> np.ndarray:
    """The BEAM vectors nearest to each vector that greedy walks from ``entry`` find.

    ``near`` has all cosines and ``graph`` a row of neighbours for each vector,
    filled up with the vector itself. All walks take their steps together, and a
    walk that has been to every vector in its view is over.
    """
    n = len(near)
    found = np.full((n, BEAM), entry)
    seen, cosines = np.zeros(n * n, bool), near.reshape(-1)
    seen[entry::n] = True
    walk, view, value, done = np.arange(n), found, np.full((n, BEAM), -np.inf), np.ones((n, BEAM), bool)
    value[:, 0], done[:, 0] = near[:, entry], False
    while len(walk):
        row = np.arange(len(walk))
        best = np.argmax(np.where(done, -np.inf, value), axis=1)
        done[row, best] = True
        new = graph[view[row, best]]
        pairs = walk[:, None] * n + new
        fresh = ~seen[pairs]
        seen[pairs[fresh]] = True
        more = np.full(new.shape, -np.inf)
        more[fresh] = cosines[pairs[fresh]]
        view = np.concatenate([view, new], axis=1)
        value = np.concatenate([value, more], axis=1)
        done = np.concatenate([done, ~fresh], axis=1)
        order = np.argsort(-value, axis=1, kind="stable")[:, :BEAM]
        view, value, done = (np.take_along_axis(x, order, 1) for x in (view, value, done))
        over = done.all(axis=1)
        if over.any():
            found[walk[over]] = view[over]
            walk, view, value, done = (x[~over] for x in (walk, view, value, done))
    return found


def in_range(near: np.ndarray, graph: np.ndarray, start: np.ndarray, least: float) -> np.ndarray:
    """Widen each vector's search from its row of ``start`` over graph neighbours
    within MARGIN of the range; a matrix of which vectors are found."""
    open_ = near >= least - MARGIN
    frontier = np.zeros(near.shape, bool)
    np.put_along_axis(frontier, start, True, 1)
    frontier &= open_
    reached = frontier.copy()
    while frontier.any():
        query, node = np.nonzero(frontier)
        frontier = np.zeros(near.shape, bool)
        frontier[query[:, None], graph[node]] = True
        frontier &= open_ & ~reached
        reached |= frontier
    return reached & (near >= least)


def _padded(graph: pa.ChunkedArray, ids: pa.ChunkedArray) -> np.ndarray:
    """Adjacency lists as a matrix of places in ``ids``, each row filled up with its
    own place; neighbours from elsewhere are left out."""
    rows = graph.combine_chunks()
    place = pc.index_in(rows.flatten(), value_set=ids.combine_chunks())
    inside = place.is_valid()
    row, place = (x.filter(inside).to_numpy() for x in (pc.list_parent_indices(rows), place))
    sizes = np.bincount(row, minlength=len(ids))
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    padded = np.repeat(np.arange(len(ids))[:, None], max(1, sizes.max()), axis=1)
    padded[row, column] = place
    return padded


def _search(members: DataFrame, least: float, kind: str) -> DataFrame:
    """Per block pair and vector with links: another linked vector, and the number of links."""
    from fonda.llm.similarity_join import spanning_parents

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, _KEYS):
            vectors, own, copies = _matrix(group["v"]), group["own"].to_numpy(), group["copies"].to_numpy()
            near = vectors @ vectors.T
            graph = _padded(group["graph"], group["id"])
            medoid = int(np.argmax(near.sum(1)))
            # A query is a vector of the graph itself, so its own place is one more start.
            start = np.column_stack([greedy_walks(near, graph, medoid), np.arange(len(near))])
            found = in_range(near, graph, start, least)
            found |= found.T
            np.fill_diagonal(found, False)
            if group["low"][0] != group["high"][0]:
                found &= own[:, None] != own
            # A pair that shares several clusters counts in the first of them.
            a, b = np.nonzero(found)
            clusters, cluster = _matrix(group["clusters"]), group["cluster"][0].as_py()
            for s in range(0, len(a), 65536):
                i, j = a[s : s + 65536], b[s : s + 65536]
                both = (clusters[i][:, :, None] == clusters[j][:, None, :]).any(2)
                found[i, j] = np.where(both, clusters[i], np.iinfo(np.int32).max).min(1) == cluster
            some = np.flatnonzero(found.any(1))
            if len(some):
                ids = group["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some)), ids.take(pa.array(spanning_parents(found)[some])), pa.array(found[some] @ copies, pa.int64())],
                    names=["id", "other", "links"],
                )

    return _by_cluster(members, "clusters", "own", "graph", "copies").mapInArrow(search, f"id {kind}, other {kind}, links long")


def near_duplicates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept), one row per input row.

    Two vectors link when they are found and their cosine is at least ``least``.
    ``component_id`` is the least id reachable over links, and the row with that
    id is ``kept``. Null and zero vectors and those with a null, infinite or NaN
    component link with nothing. All vectors must have the same length. Rows
    that share an id count once. Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    kind = vectors.schema[id].dataType.simpleString()
    units = _unit_vectors(vectors, id, vector).dropDuplicates(["id"]).checkpoint()
    distinct = units.groupBy(_direction("v").alias("key")).agg(
        F.min_by("v", "id").alias("v"), F.min("id").alias("id"), F.count("*").alias("copies")
    ).checkpoint()
    n = distinct.count()
    centres = distinct.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(min(MOST_CENTRES, ceil(n / PER_CENTRE))).toPandas()["v"]
    if not n:
        links = units.select("id", F.col("id").alias("other"), F.lit(0).cast("long").alias("links"))
    else:
        members = _in_blocks(_dealt(distinct, far_apart(np.stack(centres), least), kind)).checkpoint()
        links = _search(members.join(_graph(members, kind), "id", "left"), least, kind).checkpoint()
    components = connected_components(links, "id", "other")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        distinct.join(components, "id", "left")
        .join(totals, "id", "left")
        .select("id", "key", "copies", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    # Only vectors with copies are looked up by direction.
    copied = broadcast_if_small(labels.where("copies > 1").drop("id").checkpoint(), weight="size(key)")
    found = labels.where("copies = 1").select("id", "component", "links").union(units.withColumn("key", _direction("v")).join(copied, "key").select("id", "component", "links"))
    rows = vectors.select(F.col(id).alias("id"))
    component = F.coalesce("component", "id")
    return rows.join(found.withColumnRenamed("id", "a"), F.col("id") == F.col("a"), "left").select(
        F.col("id").alias(id),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def recall(
    vectors: DataFrame, found: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9
) -> float:
    """Share of the true links of some queries that were found, by comparing the
    queries with all vectors. ``queries`` has the ids, of which a few hundred do."""
    units = _unit_vectors(vectors, id, vector).dropDuplicates(["id"])
    asked = units.join(queries.select(F.col(id).alias("id")).distinct(), "id", "left_semi").toPandas()
    if not len(asked):
        return 1.0
    ids, wanted = asked["id"].to_numpy(), np.stack(asked["v"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = wanted @ _matrix(pa.chunked_array([batch.column(1)])).T >= least
            total += (near & (ids[:, None] != batch.column(0).to_numpy(zero_copy_only=False))).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array([total.sum()], pa.int64())], names=["n"])

    true = units.mapInArrow(count, "n long").agg(F.sum("n")).first()[0]
    got = found.join(queries.select(id).distinct(), id, "left_semi").dropDuplicates([id]).agg(F.sum("n_links")).first()[0]
    return got / true if true else 1.0
