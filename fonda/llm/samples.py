"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.llm.words import text_slices


def labelled_sample(documents: DataFrame, labels: DataFrame, id: str, text: str, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` texts of each label 0 and 1, with each label's weight.

    The rows with the least hashes of their id are taken, so the sample doesn't
    depend on how the tables are partitioned. ``weight`` restores the labels'
    shares in ``labels``. Null labels and labels of missing texts are left out.
    """
    known = labels.select(id, F.col(label).cast("int").alias("label")).where(f"label in (0, 1) and {id} is not null")
    counts = dict(known.groupBy("label").count().collect())
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64(id), id).limit(rows) for v in (0, 1)]
    chosen = picked[0].union(picked[1]).withColumnRenamed(id, "_id")
    texts = documents.select(F.col(id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "_id").toPandas()
    found = found.drop_duplicates("_id").sort_values("_id", ignore_index=True)
    taken = found["label"].value_counts()
    found["weight"] = [counts[v] / taken[v] for v in found["label"]]
    return found


def scored(text: Column, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """A column of the scores that a numpy function gives to whole texts."""

    @F.arrow_udf("double")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0)
            parts = [score(piece.column(0)) for piece in pieces]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return apply(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
