"""Prepare a document table for training: five stages, each written before the next reads it.

The stages keep good documents, one of each family of near copies, no passage
that occurs twice and no benchmark text, and pack what is left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm import decontamination, ngram_join, quality, substring_dedup
from feedwatch.llm.queries import QUALITY_LIMIT, packed
from feedwatch.llm.tables import if_small, read, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids ``rejected``; rows without a doc_id stay."""
    return docs.join(if_small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    features = stored(quality.statistics(docs), "statistics")
    trees = quality.train(features, read(spark, sf_dir, "labels"))
    return _without(docs, quality.score(features, trees).where(F.col("score") < QUALITY_LIMIT))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each family of near copies: the one with the smallest doc_id.

    Rows without a doc_id come last, and of rows with the same doc_id one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns), "row_key")
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    families = ngram_join.similar_documents(rows.select(F.col("row_key").alias("doc_id"), "text"))
    first = (families.select(F.col("doc_id").alias("row_key"), "component_id")
             .join(rows.select("row_key", order.alias("order")), "row_key")
             .groupBy("component_id").agg(F.min("order").alias("first")).select("first.row_key"))
    return rows.join(if_small(stored(first, "first-rows")), "row_key", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every document stays."""
    return substring_dedup.with_texts_cut(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a benchmark has contaminated."""
    found = decontamination.benchmark_overlap(docs, read(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
