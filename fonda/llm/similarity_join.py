"""Jaccard similarity join of documents on word n-grams, by prefix filtering.

All shingles get one global order, rare ones first. Two sets that are similar
enough then share a shingle within their short prefixes, so only documents that
meet on a prefix shingle are compared:

1. Exact copies of a shingle set are joined into one representative.
2. Representatives meet on their prefix shingles. Shingles with the same list
   of documents count once, by the first of them.
3. The length, positional and suffix filters drop documents that can't match
   anybody in their group. The suffix filter compares how the sets spread over
   a few cells, which bounds their overlap from above.
4. The suffix filter is repeated with sketches that have more cells for larger
   sets, since a few cells hardly tell two long documents apart.
5. The remaining documents bring their whole sets, and each pair is verified in
   the group of its first common shingle only.

Groups are dealt to tasks in blocks, and pairs never leave a task: a block
returns how many links each document has and a spanning forest of them. No pair
is left out, however large a group is. Frequencies only set the order, never
the result, so they are kept in a fixed number of counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.llm.words import WHITE_SPACE, broadcast_if_small, lists, runs, shingle_sets, text_slices
from fonda.operators.components import connected_components
from fonda.session import checkpoint_dir

#: Counters of shingle frequencies, and how many of them a row carries.
COUNTERS, PER_ROW = 1 << 18, 1 << 12
#: Cells of the first suffix filter, and shingles per cell at most in the second.
CELLS, PER_CELL = 32, 8
#: Documents of a group that a task compares with as many others.
BLOCK = 512
#: Shingles that the documents of a bundle of groups have together, about.
BUNDLE = 6_000_000
_LEVEL_BIT = np.uint64(58)


def shingle_frequencies(documents: DataFrame, text: str, width: int) -> np.ndarray:
    """How often shingles fall on each of COUNTERS counters, over all documents.

    Tasks send their counters as rows, which are summed over 64 tasks at a time
    until one set remains; the driver gets COUNTERS numbers whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for piece in text_slices(batches, 0):
            for shingles in shingle_sets(piece.column(0), width, WHITE_SPACE):
                np.add.at(total, (shingles & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        parts = total.reshape(-1, PER_ROW)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()), lists(list(parts), pa.int64())],
            names=["task", "part", "counts"],
        )

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([r.values.to_numpy() for r in rows["counts"]], axis=0)
        return pa.table({"task": rows["task"][:1], "part": rows["part"][:1], "counts": lists([total], pa.int64())})

    schema = "task long, part int, counts array<long>"
    texts = documents.select(text)
    found = texts.mapInArrow(count, schema)
    tasks = texts.rdd.getNumPartitions()
    while tasks > 1:
        found = found.withColumn("task", F.expr("task div 64")).groupBy("task", "part").applyInArrow(add, schema)
        tasks = -(-tasks // 64)
    frequencies = np.zeros((COUNTERS // PER_ROW, PER_ROW), np.int64)
    for row in found.collect():
        frequencies[row["part"]] += row["counts"]
    return frequencies.ravel()


def _levels(frequencies: np.ndarray) -> np.ndarray:
    """Frequency classes 0 (rare) to 31, in half powers of two over the mean."""
    mean = max(frequencies.mean(), 1)
    return np.clip(2 * np.log2(np.maximum(frequencies, 1) / mean), 0, 31).astype(np.uint64) << _LEVEL_BIT


def _ordered(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as positive numbers whose natural order has rare ones first."""
    level = levels[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
    return np.sort(level | (shingles >> np.uint64(64 - 58))).astype(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """How a set spreads over cells, whose number is a power of two and grows with the set."""
    cells = 1 << max(len(shingles) // PER_CELL, 1).bit_length()
    return np.minimum(np.bincount(shingles & (cells - 1), minlength=cells), 255).astype(np.uint8).tobytes()


def _describe(documents: DataFrame, id: str, text: str, width: int, levels: np.ndarray, least: tuple[int, int]) -> DataFrame:
    """Set size, fingerprint, prefix, cell sizes and sketch of every document."""
    num, den = least

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, 1):
            sets = [_ordered(s, levels) for s in shingle_sets(piece.column(1), width, WHITE_SPACE)]
            prefixes = [s[: len(s) - -(-num * len(s) // den) + 1] for s in sets]
            # Cutting off large counts can only bring two sets closer, so no match is lost.
            cells = [np.minimum(np.bincount(s & (CELLS - 1), minlength=CELLS), 32767) for s in sets]
            with np.errstate(over="ignore"):
                prints = [[(s * odd ^ (s >> 29)).sum() for s in sets] for odd in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(map(len, sets), pa.int64()), *(pa.array(p, pa.int64()) for p in prints), lists(prefixes, pa.int64()), lists(cells, pa.int16()), pa.array(map(_sketch, sets), pa.binary())],
                names=["id", "n", "print1", "print2", "prefix", "cells", "sketch"],
            )

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(id, text).mapInArrow(
        describe, f"id {kind}, n long, print1 long, print2 long, prefix array<long>, cells array<smallint>, sketch binary"
    )


def _whole_sets(texts: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """The documents' whole sets in place of their texts."""
    kind = ", ".join(f"{c} {k}" for c, k in texts.drop("text").dtypes)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, 2):
            sets = [_ordered(s, levels) for s in shingle_sets(piece.column(2), width, WHITE_SPACE)]
            yield pa.RecordBatch.from_arrays([*piece.columns[:2], pa.array([s.astype("<i8").tobytes() for s in sets], pa.binary())], names=["id", "bundles", "shingles"])

    return texts.select("id", "bundles", "text").mapInArrow(whole, f"{kind}, shingles binary")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal groups of over BLOCK members so that any two of them meet once.

    Members get one of k blocks; a member goes to the k block pairs (low, high)
    that its own block is part of.
    """
    k = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), k).cast("int")
    return (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), k - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other")
    )


def _sorted_by_pair(members: DataFrame) -> DataFrame:
    keys = ["token", "low", "high"]
    return members.repartition(*keys).sortWithinPartitions(*keys, "id")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _comparable(n: np.ndarray, at: np.ndarray, own: np.ndarray, split: bool, least: tuple[int, int]) -> np.ndarray:
    """Which two members the length and positional filters let pass. ``split`` is
    for two different blocks; members of one block meet in another group."""
    num, den = least
    rest = n - at
    needed = -(-num * (n[:, None] + n) // (num + den))
    passes = (np.minimum.outer(n, n) * den >= num * np.maximum.outer(n, n)) & (np.minimum.outer(rest, rest) >= needed)
    if split:
        passes &= own[:, None] != own
    np.fill_diagonal(passes, False)
    return passes


def _candidates(members: DataFrame, least: tuple[int, int]) -> DataFrame:
    """The members that may match somebody, by all three filters."""
    num, den = least
    schema = members.drop("cells").schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["token", "low", "high"]):
            n, at, own = (group[c].to_numpy() for c in ("n", "pos", "own"))
            passes = _comparable(n, at, own, group["low"][0] != group["high"][0], least)
            if passes.any():
                cells = _matrix(group["cells"])
                i, j = np.nonzero(np.triu(passes))
                apart = np.concatenate([np.abs(cells[i[a : a + 65536]].astype(np.int32) - cells[j[a : a + 65536]]).sum(1) for a in range(0, len(i), 65536)] or [i])
                both = n[i] + n[j]
                near = (both - apart) // 2 >= -(-num * both // (num + den))
                chosen = np.unique(np.concatenate([i[near], j[near]]))
                yield from group.drop_columns(["cells"]).take(chosen).to_batches()

    return _sorted_by_pair(members).select(*schema.names, "cells").mapInArrow(keep, schema)


def _bundled(members: DataFrame) -> DataFrame:
    """One row per document and bundle, with the document's groups in the bundle.

    Near copies share many shingles, and each gives a group of much the same
    documents. Groups are bundled by the earliest group that a member is in, so
    that a document's set is sent once for most of its groups; large bundles are
    split. A pair counts in its first group only, so a group is left out if all
    its members have the same first group and that one isn't split.
    """
    keys = ["token", "low", "high"]
    group = F.struct(*keys)
    first = members.groupBy("id").agg(F.min(group).alias("first"))
    found = members.join(first, "id").groupBy(*keys).agg(F.min("first").alias("a"), F.max("first").alias("b"), F.sum("n").alias("weight"))
    elsewhere = (F.col("a") == F.col("b")) & (F.col("a") < group) & (F.col("a.low") == F.col("a.high"))
    left = found.where(~elsewhere).withColumn("bundle", F.xxhash64("a"))
    together = members.join(left, keys).select("bundle", "id", "n").distinct().groupBy("bundle").agg(F.sum("n").alias("together"))
    split = F.when(F.max("together") > BUNDLE, F.ceil(F.sum("weight") / BUNDLE)).otherwise(1)
    parts = left.join(together, "bundle").groupBy("bundle").agg(split.alias("parts"))
    placed = left.join(parts, "bundle").select(*keys, "bundle", F.pmod(F.xxhash64(*keys), "parts").alias("part"))
    return (
        members.join(placed, keys)
        .groupBy("bundle", "part", "id", "n", "copies")
        .agg(F.collect_list(F.struct(*keys, "pos", "own")).alias("groups"))
    )


def _compared(bundle: pa.Table, least: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of a bundle, for the members that may match somebody: their places
    among all memberships, their rows, their positions, and which two may match."""
    n, nested = bundle["n"].to_numpy(), bundle["groups"].combine_chunks()
    row = np.repeat(np.arange(len(n)), nested.value_lengths().to_numpy())
    token, low, high, pos, own = (x.to_numpy() for x in nested.flatten().flatten())
    order = np.lexsort((row, high, low, token))
    key = np.stack([token, low, high])[:, order]
    for members in np.split(order, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1):
        passes = _comparable(n[row[members]], pos[members], own[members], low[members[0]] != high[members[0]], least)
        used = np.flatnonzero(passes.any(1))
        if len(used):
            yield members[used], row[members[used]], pos[members[used]], passes[np.ix_(used, used)]


def least_apart(sketches: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For pairs i, j of sketched sets, how many elements are in one of the two only, at least.

    A sketch with more cells than the other is folded to as many."""
    sizes = np.array([len(s) for s in sketches])
    cells, apart = np.minimum(sizes[i], sizes[j]), np.zeros(len(i), np.int64)
    for m in np.unique(cells):
        pairs = np.flatnonzero(cells == m)
        used, place = np.unique(np.concatenate([i[pairs], j[pairs]]), return_inverse=True)
        folded = np.stack([sketches[u].reshape(-1, m).sum(0, dtype=np.int32) for u in used])
        one, other = np.split(place, 2)
        step = max((1 << 21) // int(m), 1)
        for a in range(0, len(pairs), step):
            apart[pairs[a : a + step]] = np.abs(folded[one[a : a + step]] - folded[other[a : a + step]]).sum(1)
    return apart


def _narrowed(bundles: DataFrame, sketches: DataFrame, least: tuple[int, int]) -> DataFrame:
    """The bundles without the memberships whose matches are all ruled out by sketches."""
    num, den = least

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in runs(batches, ["bundle", "part"]):
            n, kept = bundle["n"].to_numpy(), [np.zeros(0, np.int64)]
            cells = [np.frombuffer(s.as_py(), np.uint8) for s in bundle["sketch"]]
            for members, rows, _, passes in _compared(bundle, least):
                i, j = np.nonzero(np.triu(passes))
                both = n[rows[i]] + n[rows[j]]
                near = (both - least_apart(cells, rows[i], rows[j])) // 2 >= -(-num * both // (num + den))
                kept.append(members[np.unique(np.concatenate([i[near], j[near]]))])
            chosen, nested = np.sort(np.concatenate(kept)), bundle["groups"].combine_chunks()
            if len(chosen):
                ends = np.cumsum(nested.value_lengths().to_numpy())
                number = np.bincount(np.searchsorted(ends, chosen, side="right"), minlength=len(n))
                groups = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(number)), pa.int32()), nested.flatten().take(pa.array(chosen)))
                left = bundle.drop_columns(["groups", "sketch"]).append_column("groups", groups)
                yield from left.filter(pa.array(number > 0)).to_batches()

    dealt = bundles.join(sketches, "id").repartition("bundle", "part").sortWithinPartitions("bundle", "part", "id")
    return dealt.select("bundle", "part", "id", "n", "copies", "groups", "sketch").mapInArrow(
        narrow, bundles.select("bundle", "part", "id", "n", "copies", "groups").schema
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets, by products of 0/1 matrices.

    Elements in one set only can't be common and are left out.
    """
    flat = np.concatenate(sets)
    values, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    column = (np.cumsum(common) - 1)[column] * common[column] - ~common[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, int(common.sum()), 4096):
        lo, hi = np.searchsorted(column, [a, a + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[lo:hi], column[lo:hi] - a] = 1
        total += has @ has.T
    return total


def spanning_parents(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric 0/1 matrix, the node that reached it first
    in a breadth-first walk of its component, or itself."""
    parent = np.full(len(linked), -1)
    for root in range(len(linked)):
        if parent[root] >= 0:
            continue
        parent[root] = root
        queue = [root]
        while queue:
            node = queue.pop()
            new = np.flatnonzero(linked[node] & (parent < 0))
            parent[new] = node
            queue.extend(new.tolist())
    return parent


def _verify(bundles: DataFrame, least: tuple[int, int]) -> DataFrame:
    """Per group and document with links: another linked document, and the number of links."""
    num, den = least
    kind = bundles.schema["id"].dataType.simpleString()

    def links(bundle: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per group with links: the linked rows, their parents in a spanning forest, their links."""
        n, copies = bundle["n"].to_numpy(), bundle["copies"].to_numpy()
        sets = [np.frombuffer(s.as_py(), "<i8") for s in bundle["shingles"]]
        for _, rows, at, passes in _compared(bundle, least):
            common = _overlaps([sets[i] for i in rows])
            both = n[rows][:, None] + n[rows]
            linked = passes & (common * den >= num * (both - common))
            linked &= _overlaps([sets[i][:p] for i, p in zip(rows, at)]) == 0
            some = np.flatnonzero(linked.any(1))
            if len(some):
                yield rows[some], rows[spanning_parents(linked)[some]], (linked @ copies[rows])[some]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in runs(batches, ["bundle", "part"]):
            found = list(links(bundle))
            if found:
                one, other, number = (np.concatenate(x) for x in zip(*found))
                ids = bundle["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(one)), ids.take(pa.array(other)), pa.array(number, pa.int64())], names=["id", "other", "links"]
                )

    dealt = bundles.repartition("bundle", "part").sortWithinPartitions("bundle", "part", "id")
    columns = ["bundle", "part", "id", "n", "copies", "groups", "shingles"]
    return dealt.select(*columns).mapInArrow(verify, f"id {kind}, other {kind}, links long")


def similar_documents(
    documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, least: tuple[int, int] = (9, 10)
) -> DataFrame:
    """(id, n_shingles, component_id, n_links), one row per input row.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    document's set holds its distinct shingles of ``width`` words, or its whole
    sequence when it has fewer. Two documents link when their sets' Jaccard
    similarity is at least the fraction ``least``. ``component_id`` is the least
    id reachable over links and ``n_links`` the number of directly linked rows.

    A null text is empty; empty documents link with nothing. Rows that share an
    id are one node of the link graph. Rows with a null id are compared like
    others but can't name a component, so they keep a null one when alone.
    Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts, name = rows, "{}"
    if not rows.where("id is null").isEmpty():
        # Rows without an id go by their texts, and come after all others.
        own = F.when(F.col("id").isNull(), F.sha2(F.coalesce("text", F.lit("")), 256)).otherwise("")
        rows, name = rows.withColumn("id", F.struct(own.alias("own"), "id")), "{}.id"
        texts = rows.where("id.id is not null").union(rows.where("id.id is null").dropDuplicates(["id"]))
    levels = _levels(shingle_frequencies(rows, "text", width))
    described = _describe(rows, "id", "text", width, levels, least).checkpoint()
    same_set = ["n", "print1", "print2"]
    sets = (
        described.where("n > 0")
        .groupBy(*same_set)
        .agg(F.min(F.struct("id", "prefix", "cells", "sketch")).alias("one"), F.count("*").alias("copies"))
        .select(*same_set, "one.*", "copies")
    )
    tokens = sets.select("id", "n", "copies", F.posexplode("prefix").alias("pos", "token"))
    num, den = least
    same = Window.partitionBy("token")
    shared = tokens.select(
        "*",
        F.count("*").over(same).alias("size"),
        F.bit_xor(F.xxhash64("id")).over(same).alias("who"),
        F.min("n").over(same).alias("least_n"),
        F.max("n").over(same).alias("most_n"),
    ).where((F.col("size") > 2) | ((F.col("size") == 2) & (F.col("least_n") * den >= F.col("most_n") * num)))
    shared = shared.checkpoint()
    first = shared.groupBy("size", "who", "least_n", "most_n").agg(F.min("token").alias("token")).select("token")
    members = shared.drop("who", "least_n", "most_n").join(first, "token", "left_semi").join(sets.select("id", "cells"), "id")
    bundles = _bundled(_candidates(_in_blocks(members), least).checkpoint())
    bundles = _narrowed(bundles, sets.select("id", "sketch"), least)
    wanted = bundles.groupBy("id").agg(F.collect_list(F.struct("bundle", "part", "n", "copies", "groups")).alias("bundles")).checkpoint()
    weight = "aggregate(bundles, 1L, (total, b) -> total + 2 + size(b.groups))"
    texts = texts.join(broadcast_if_small(wanted, 1_000_000, weight), "id")
    whole = _whole_sets(texts, width, levels).select("id", "shingles", F.inline("bundles"))
    links = _verify(whole, least).checkpoint()
    components = connected_components(links, "id", "other")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        sets.select(*same_set, "id", "copies")
        .join(components, "id", "left")
        .join(totals, "id", "left")
        .select(
            *same_set,
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = described.select("id", *same_set).join(labels, same_set, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        F.col(name.format("id")).alias(id),
        F.col("n").alias("n_shingles"),
        F.col(name.format("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
