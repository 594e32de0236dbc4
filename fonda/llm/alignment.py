"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes into tokens. Every token points to the
farthest token of the other tokenizer that it overlaps; following the pointers,
all tokens between two common cuts come to the same last token. Pointers are
doubled (each takes over the pointer of the token that it points to), so long
chains need few steps, and a batch of texts takes each step at once.

Linked are tokens that overlap. How often two tokens are linked is counted over
all documents. The most frequent pairs make a small table that every task gets;
links of rare pairs are joined by a shuffle, so no corpus has too many pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.llm.words import lists, text_slices, utf8
from fonda.session import scratch_path

#: How byte-level tokenizers split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the faster tokenizer has no stack for.
LONG_SPACE = re.compile(r"\s{100000}")
#: Most pairs in the table that every task gets.
FREQUENT = 1_000_000


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    bytes stand for themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE tokenizer, and the bytes of each of its tokens."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte, special = byte_of_letter(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        # Merges are listed by the ids of what they make, so ids serve as ranks.
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def patient(self):
        """The same tokenizer in another library: slower, but fit for very long white space."""
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(self.path)
        found.encode_special_tokens = True
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self.patient.encode(" " + t, add_special_tokens=False).ids if LONG_SPACE.search(t) else self.encoding.encode_ordinary(" " + t)
            for t in texts
        ]


class PieceTokens:
    """A sentencepiece tokenizer, which puts a space before a text, and its tokens' bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.pieces = [
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, map(self.processor.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@functools.cache
def tokenizers(byte_path: str, piece_path: str) -> list[tuple]:
    """Both tokenizers, once per Python worker, each with its pieces as an Arrow array
    and their lengths."""
    found = [ByteTokens(byte_path), PieceTokens(piece_path)]
    return [(t, pa.array(t.pieces, pa.large_binary()), np.array([len(p) for p in t.pieces])) for t in found]


def last_tokens(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For tokens that end at the sorted places ``a`` and ``b``: the token of ``b``
    that ends each one's group, first for all of ``a``, then for all of ``b``."""
    over_a, over_b = np.searchsorted(b, a), np.searchsorted(a, b)
    # Tokens that end together: that of b is the last.
    back = np.where(a[over_b] > b, over_b, len(a) + np.arange(len(b)))
    points = np.concatenate([len(a) + over_a, back])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points - len(a)
        points = further


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens of ``a`` and ``b``, given where they end."""
    first = np.searchsorted(b, np.append(0, a[:-1]), "right")
    many = np.searchsorted(b, a) - first + 1
    left = np.repeat(np.arange(len(a)), many)
    return left, np.arange(len(left)) + np.repeat(first - np.cumsum(many) + many, many)


@functools.cache
def _written(most: int) -> pa.Array:
    """All ids as text, followed by each of the marks ``,|;``."""
    return pa.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], pa.large_string())


def _group_digests(a: np.ndarray, b: np.ndarray, last: np.ndarray, docs: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2``.

    ``a`` and ``b`` are ids, ``last`` the group of each token, and ``docs`` tells
    where each document's tokens begin when both are sorted by group."""
    n = len(a)
    order = np.argsort(2 * last + (np.arange(len(last)) >= n), kind="stable")
    group, second = last[order], order >= n
    mark = np.zeros(len(order), np.int64)
    ends = np.append(group[1:] != group[:-1], True)
    mark[ends] = 2
    mark[:-1][~second[:-1] & second[1:]] = 1
    written = _written(max(a.max(), b.max()) + 1).take(pa.array(3 * np.concatenate([a, b])[order] + mark))
    places = np.frombuffer(written.buffers()[1], np.int64)[docs].tolist()
    text = memoryview(written.buffers()[2])
    return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(places, places[1:])]


def _aligned(texts: pa.Array, byte_path: str, piece_path: str) -> list[pa.Array]:
    """Columns n_a, n_b, n_groups, n_links, groups_sha256, pairs and times of some texts."""
    plain = [t or "" for t in texts.to_pylist()]
    data, places = utf8(pa.array([" " + t for t in plain], pa.large_string()))
    found, same = [], np.array([t != "" for t in plain])
    for tokenizer, pieces, sizes in tokenizers(byte_path, piece_path):
        ids = tokenizer.encode(plain)
        many = np.array([len(i) for i in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, many.sum())
        ends = np.append(0, np.cumsum(sizes[flat]))[np.append(0, np.cumsum(many))]
        joined = np.frombuffer(pieces.take(pa.array(flat)).buffers()[2] or b"", np.uint8)
        if not np.array_equal(joined, data):
            same &= [np.array_equal(joined[a:b], data[c:d]) for a, b, c, d in zip(ends, ends[1:], places, places[1:])]
        found.append((flat, many, sizes))
    kept = [flat[np.repeat(same, many)] for flat, many, _ in found]
    counts = [np.where(same, many, 0) for _, many, _ in found]
    (a, b), (ends_a, ends_b) = kept, [np.cumsum(sizes[ids]) for ids, (_, _, sizes) in zip(kept, found)]
    if not len(a):
        none = pa.array(np.zeros(len(plain), np.int64))
        empty = lists([np.zeros(0)] * len(plain), pa.int64())
        return [none, none, none, none, pa.array([""] * len(plain)), empty, empty.cast(pa.list_(pa.int32()))]
    last = last_tokens(ends_a, ends_b)
    docs = [np.append(0, np.cumsum(c)) for c in counts]
    left, right = links(ends_a, ends_b)
    doc = np.repeat(np.arange(len(plain)), counts[0])[left]
    # A document's pairs: each once, with the number of its links.
    span = len(found[1][2])
    coded, times = np.unique((doc * len(found[0][2]) + a[left]) * span + b[right], return_counts=True)
    of_doc, pair = np.divmod(coded, len(found[0][2]) * span)
    cuts = pa.array(np.searchsorted(of_doc, np.arange(len(plain) + 1)), pa.int32())
    final = np.append(0, np.cumsum(last[len(a) :] == np.arange(len(b))))
    return [
        *map(pa.array, counts),
        pa.array(np.diff(final[docs[1]])),
        pa.array(np.bincount(doc, minlength=len(plain))),
        pa.array(_group_digests(a, b, last, docs[0] + docs[1])),
        pa.ListArray.from_arrays(cuts, pa.array(pair)),
        pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32())),
    ]


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    The arguments are paths, the same on every machine, of a byte-level BPE file
    (tokens a) and a sentencepiece model (tokens b). Both read a space and then
    the text. Groups lie between places where both end a token. A link is a pair
    of overlapping tokens; its count is how many links of all documents have its
    two ids. ``n_best`` links have the highest count of their id of b, and
    ``count_sum`` adds up the counts. ``groups_sha256`` digests the groups' ids.

    A text that is null or empty, or that one of the tokenizers changes, has no
    tokens: its numbers are 0 and its digest is ''. Repeated rows give a row and
    count each; other columns are ignored.
    """
    spark = documents.sparkSession
    kind = documents.schema[id].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, 2):
            found = _aligned(piece.column(2), byte_tokenizer, piece_tokenizer)
            yield pa.RecordBatch.from_arrays([*piece.columns[:2], *found], names=names)

    schema = f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    names = [c.split()[0] for c in schema.split(", ")]
    path = scratch_path(spark, f"aligned-{uuid.uuid4().hex}")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    rows.mapInArrow(align, schema).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)

    linked = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = linked.groupBy("pair").agg(F.sum("times").alias("n")).checkpoint()
    token = F.expr(f"pair % {len(tokenizers(byte_tokenizer, piece_tokenizer)[1][2])}")
    highest = counts.groupBy(token.alias("b")).agg(F.max("n").alias("most"))
    ranked = counts.join(highest, token == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()
    frequent = ranked.where(F.col("n") >= least_frequent(ranked, FREQUENT))
    known = linked.join(F.broadcast(frequent), "pair")
    rare = linked.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(ranked, "pair")
    sums = known.union(rare.select(*known.columns)).groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    )
    return aligned.join(sums, "row", "left").select(
        F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )


def least_frequent(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` of the counts ``n`` reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    power = max(sizes, default=0) + 1
    while power and sum(n for p, n in sizes.items() if p >= power - 1) <= most:
        power -= 1
    return 2**power
