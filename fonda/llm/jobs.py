"""Jobs of this package: each takes (spark, root) and returns the result.

``root`` is the folder or URI that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.llm import (
    alignment,
    contamination,
    filter_audit,
    neighbours,
    packing,
    perspectives,
    quality,
    repeated_lines,
    secrets,
    similarity_join,
    token_counts,
    toxicity,
    vector_search,
)
from fonda.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of shingles found."""
    return contamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def _fold(parts: int) -> Column:
    """A fixed part number of each document, to hold some documents out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def training_rows(labels: DataFrame, parts: int, held_out: int) -> DataFrame:
    """The labels of documents outside the held-out part."""
    return labels.where(_fold(parts) != held_out)


def _classified(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third is held out of training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit_quality(documents, training_rows(labels, 3, 1))
    return _classified(documents, model.score(F.col("text")), _fold(3) == 1)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth is held out of training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.fit_toxicity(documents, training_rows(labels, 5, 0))
    return _classified(documents, model.score(F.col("text")), _fold(5) == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by word three-gram similarity of at least 0.9."""
    return similarity_join.similar_documents(read_table(spark, root, "documents"))


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return perspectives.rotate_perspectives(read_table(spark, root, "conversations"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    count = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return read_table(spark, root, "documents").select("doc_id", count.alias("n_tokens"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the later copies of line runs of 50 words or more."""
    return repeated_lines.remove_repeated_runs(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(secrets.PATTERNS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.listed(fixed), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans")
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings grouped by cosine similarity of at least 0.9."""
    return neighbours.near_duplicates(read_table(spark, root, "embeddings"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten greatest inner products of every hundredth embedding with all others,
    over components in whole 1,024ths. Vectors with a component that is null or no
    finite number take no part."""
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.align_tokens(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
