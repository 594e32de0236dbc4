"""How document filters interact: what each of them removes, in every order.

A document fails some of five filters, and so survives some of their 32 subsets.
Bit s of its survival word is set if it survives the filters whose bits are set
in s. Adding up the bits of all words gives the survivors of every subset, and
from these follows what any order of the filters keeps and removes at each step,
without running the filters again.

The bits are added by carry-save addition: three words become their sum and a
carry word that counts twice, for all 32 bits at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.session import checkpoint_dir

#: Letters of the filters; the place of a letter is its bit.
FILTERS = "ABCDE"
_ALL = 2 ** len(FILTERS) - 1
#: For each set of failed filters, the subsets of filters that such a document survives.
SURVIVAL = np.array([sum(1 << s for s in range(_ALL + 1) if not s & failed) for failed in range(_ALL + 1)], np.uint32)

_steps = [(order, i + 1, sum(1 << FILTERS.index(x) for x in order[:i]), FILTERS.index(order[i])) for order in map("".join, permutations(FILTERS)) for i in range(len(FILTERS))]
#: Every step of every order: the order, the step's number, the filters before it and its own.
ORDERS, STEPS, BEFORE, FILTER = (np.array(x) for x in zip(*_steps))


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: under 200 words; under half of its
    words distinct; over 2% capitals A-Z; any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [
        F.size(words) < 200,
        2 * F.size(F.array_distinct(words)) < F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 1:
            a, b, c = np.append(words, np.zeros(-len(words) % 3, np.uint32)).reshape(3, -1)
            carries.append(a & b | (a ^ b) & c)
            words = a ^ b ^ c
        counts += weight * (words[0] >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, part and subset of filters: the surviving documents, and the good and toxic ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch["part"].dictionary_encode()
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        words = SURVIVAL[batch["failed"].to_numpy()[order]]
        good, toxic = (batch[c].to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic"))
        cuts = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1)).tolist()
        counts = [
            np.concatenate([bit_counts(words[a:b][kind[a:b]]) for a, b in zip(cuts, cuts[1:])])
            for kind in (np.ones(len(words), bool), good, toxic)
        ]
        part = parts.dictionary.take(pa.array(np.repeat(np.arange(len(cuts) - 1), 32)))
        subset = np.tile(np.arange(32, dtype=np.int32), len(cuts) - 1)
        yield pa.RecordBatch.from_arrays([part, *map(pa.array, [subset, *counts])], names=["part", "subset", "alive", "good", "toxic"])


def _effects(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders, from the survivors of each subset of one part."""
    alive, good, toxic = rows.sort_values("subset")[["alive", "good", "toxic"]].to_numpy().T
    own = 1 << FILTER
    after = BEFORE | own
    removed = alive[BEFORE] - alive[after]
    return pd.DataFrame({
        "part": rows["part"].iloc[0],
        "filter_order": ORDERS,
        "step": STEPS,
        "kept": alive[after],
        "removed": removed,
        "redundant": alive[0] - alive[own] - removed,
        "unique_fails": alive[_ALL ^ own] - alive[_ALL],
        "good_lost": good[BEFORE] - good[after],
        "toxic_lost": toxic[BEFORE] - toxic[after],
        "shapley": np.bincount(FILTER, removed).astype(np.int64)[FILTER],
    })


def _failed(documents: DataFrame, id: str, text: str, part: str) -> DataFrame:
    """(id, part, failed): the filters that each document fails, as bits."""
    whole = F.coalesce(text, F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(whole))]
    rows = documents.select(
        F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
    ).checkpoint()
    # Joined on ids, so that a text with many copies doesn't gather in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["id", "digest"], "left").select("id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def audit_filters(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What each filter removes from each part of the documents, in all 120 orders.

    The filters are those of :func:`text_failures` and E, a text equal to that of
    a smaller id. One row per part, order and step, with counts of documents:
    kept after the step; removed by it; redundant, which fail its filter but went
    before; unique_fails, which fail no other filter; good_lost and toxic_lost,
    removed ones with that label; shapley, removed by the filter in all orders
    together.

    A null text is empty and fails A only, or E too. A null part counts as ''.
    Rows without an id copy nothing. Repeated rows count each; of a repeated id,
    no row is a copy of the other. An id is good or toxic if any of its labels
    says 1. Without documents there are no rows; other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    marks = labels.groupBy(F.col(id).alias("id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = _failed(documents, id, text, part).join(marks, "id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    counts = marked.mapInArrow(_survivors, "part string, subset int, alive long, good long, toxic long")
    totals = counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("alive", "good", "toxic")])
    return totals.groupBy("part").applyInPandas(
        _effects,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
