"""Benchmark decontamination: short test items found inside long documents.

A plain MinHash signature can't find a short item in a long document, since
their Jaccard similarity is tiny however much of the item is there. Here each
item has a sketch of its own size: of n shingles, of which a leak may lack m, the
m + 1 with the least hashes. A document that holds enough of the item holds one
of them at least, so looking up the sketches finds all candidates. Only their
texts are read again, to count exactly how much of the whole item they hold.

Items are parted by size: those with fewer words than a shingle are looked up by
shingles of just their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.llm.words import LOW_BITS, PUNCTUATION, broadcast_if_small, lists, shingle_sets, text_slices
from fonda.session import checkpoint_dir

#: Item shingles up to this many (8 bytes each) are sent to every task, which then
#: returns matching shingles only; beyond it all shingles are joined by a shuffle.
MOST_SENT = 2_000_000


def _shingles(table: DataFrame, id: str, text: str, width: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, shingles): each row's sorted distinct shingles, or the wanted ones of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, 1):
            sets = list(shingle_sets(piece.column(1), width, PUNCTUATION, low))
            if wanted is not None:
                sets = [s[wanted[np.minimum(np.searchsorted(wanted, s), len(wanted) - 1)] == s] if len(s) else s for s in sets]
            rows = [i for i, s in enumerate(sets) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [piece.column(0).take(pa.array(rows, pa.int64())), lists([sets[i].view(np.int64) for i in rows], pa.int64())],
                names=["id", "shingles"],
            )

    low = None
    if wanted is not None:
        low = np.zeros(int(LOW_BITS) + 1, bool)
        low[(wanted & LOW_BITS).astype(np.int64)] = True
    kind = table.schema[id].dataType.simpleString()
    return table.select(id, F.lower(text).alias("text")).mapInArrow(cut, f"id {kind}, shingles array<long>")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    document_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    width: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """(document_id, item_id, n_shared, n_shingles, containment) of every leak.

    A leak is a document that holds at least the share ``least`` of an item's
    distinct shingles of ``width`` words. Case and ASCII punctuation don't count.
    An item of fewer words is one shingle, which a document has where these words
    stand in a row. Null and empty texts have no shingles and match nothing. Repeated
    rows and rows that share an id count once, with the shingles of all of them.
    """
    checkpoint_dir(documents.sparkSession)
    words = F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x7F&&[^0-9A-Za-z]]+"), ""))
    sizes = items.groupBy(F.col(item_id).alias("item")).agg(F.least(F.max(words), F.lit(width)).alias("width"))
    sized = items.join(sizes, items[item_id].eqNullSafe(sizes["item"])).select("item", F.col(text).alias("text"), "width").checkpoint()
    # At most one pass for each length up to that of a shingle.
    widths = [r[0] for r in sized.where("width > 0").select("width").distinct().orderBy("width").collect()] or [width]
    rows = documents.select(F.col(document_id).alias("document"), F.col(text).alias("text"))
    leaks = [_leaks(rows, sized.where(F.col("width") == w), w, least) for w in widths]
    return reduce(DataFrame.union, leaks).select(
        F.col("document").alias(document_id),
        F.col("item").alias(item_id),
        "n_shared",
        "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def _lookup(documents: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """(document, item, n, shingle) for all shingles of ``index`` that documents hold."""
    wanted = None
    if index.count() <= MOST_SENT:
        found = index.select("shingle").distinct().toPandas()["shingle"].to_numpy(np.int64)
        wanted = np.sort(found.view(np.uint64)) if len(found) else np.zeros(1, np.uint64)
    held = _shingles(documents, "document", "text", width, wanted).select(F.col("id").alias("document"), F.explode("shingles").alias("shingle"))
    return held.distinct().join(broadcast_if_small(index), "shingle")


def _leaks(documents: DataFrame, items: DataFrame, width: int, least: float) -> DataFrame:
    """(document, item, n_shared, n_shingles) for items that are parted in shingles of one width."""
    of_items = _shingles(items, "item", "text", width).select(F.col("id").alias("item"), F.explode("shingles").alias("shingle")).distinct()
    sizes = of_items.groupBy("item").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("shingle")).alias("all"))
    missing = F.col("n") - F.ceil(F.col("n") * least - 1e-9)
    index = sizes.select("item", "n", F.posexplode("all").alias("rank", "shingle"), missing.alias("missing")).checkpoint()
    sketches = index.where("rank <= missing").select("item", "n", "shingle").checkpoint()
    candidates = _lookup(documents, sketches, width).select("document", "item").distinct().checkpoint()
    likely = documents.join(broadcast_if_small(candidates.select("document").distinct().checkpoint()), "document", "left_semi")
    named = index.join(broadcast_if_small(candidates.select("item").distinct().checkpoint()), "item", "left_semi")
    held = _lookup(likely, named.select("item", "n", "shingle").checkpoint(), width).join(candidates, ["document", "item"], "left_semi")
    counts = held.groupBy("document", "item").agg(F.count("*").alias("n_shared"), F.first("n").alias("n_shingles"))
    return counts.where(F.col("n_shared") >= F.col("n_shingles") * least - 1e-9)
