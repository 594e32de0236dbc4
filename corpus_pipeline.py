"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it kept. ``run`` writes
every stage's result as Parquet and reads it again, so a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.llm import contamination, packing, repeated_lines, similarity_join, toxicity
from fonda.llm.jobs import tokenizer_file, training_rows
from fonda.llm.words import broadcast_if_small
from fonda.session import scratch_path
from fonda.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. One that has no labels
    to learn from scores 0.5 and rejects nothing."""
    model = toxicity.fit_toxicity(docs, training_rows(read_table(spark, sf_dir, "labels"), 5, 0))
    return docs.where(model.score(F.col("text")) <= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long line runs.

    A document that has no word left was a copy as a whole, and goes."""
    cut = repeated_lines.remove_repeated_runs(docs)
    whole_copy = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    changed = F.size("removed_lines") > 0
    kept = cut.where(~F.coalesce(whole_copy, F.lit(False)))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(ids.distinct().checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates."""
    groups = similarity_join.similar_documents(docs, width=5, least=(4, 5))
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, contamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
