"""The corpus operators applied to whole tables: each function takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import bpe, clusters, divergence, jaccard_join, languages, licences, mixing, packing, passages, quality, threshold_search, toxicity, tree_search
from airshed.llm.tables import fold

#: A text counts as toxic, or as of quality, from this score on.
THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _word_tokenizer())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), _word_tokenizer())


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector with all others."""
    return threshold_search.exact_neighbours(_table(spark, tables_dir, "embeddings"), "id % 20 = 0")


def near_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 95 % of the 20 nearest vectors of every twentieth vector."""
    return tree_search.near_neighbours(_table(spark, tables_dir, "embeddings"), "id % 20 = 0")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licences.stated_licences(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, and how tight they are."""
    found = clusters.centroid_clusters(_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of each source differs from the others of its language."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.words_taken(mixing.mixed_sources(_table(spark, tables_dir, "documents")))
