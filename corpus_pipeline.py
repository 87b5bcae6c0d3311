"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, as a table, and writes its own.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import jaccard_join, languages, packing, passages, quality
from airshed.llm.tables import stored, texts_where


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letter or no discernible language."""
    return texts_where(docs, "text", languages.fit_languages(docs).accepts)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of quality."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return texts_where(docs, "text", lambda texts: model.scores(texts) >= 0.3)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_id``: its ``doc_id``, or a number above all of them where that is null or repeated."""
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    above = max(0, docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    same = docs["doc_id"].eqNullSafe(shared["doc_id"])
    numbered = stored(docs.join(shared, same, "left_semi").withColumn("row_id", F.monotonically_increasing_id() + above), "rows-of-shared-ids")
    return docs.join(shared, same, "left_anti").withColumn("row_id", F.col("doc_id")).unionByName(numbered)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = with_row_ids(docs)
    groups = jaccard_join.similar_groups(rows, width=5, percent=80, id_col="row_id").join(rows.select("row_id", "doc_id"), "row_id")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("least"))
    return rows.join(first.select("least.row_id"), "row_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; drop documents that consist of nothing else."""
    rows = with_row_ids(docs)
    kept = passages.without_passages(rows, passages.repeated_passages(rows, id_col="row_id"), id_col="row_id")
    return kept.withColumn("n_chars", F.length("text").cast("long")).where(r"text rlike '\\S'").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 4096 token ids, with the documents they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = with_row_ids(docs)
    return packing.packed_sequences(rows, packing.pack_documents(rows, tokenizer, id_col="row_id"), tokenizer, id_col="row_id", owner_col="doc_id")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
