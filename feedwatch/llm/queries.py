"""The operators applied to whole stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import (archives, chat_format, decontamination, fill_in_middle, language, neighbours, ngram_join, packing,
               prefix_trie, quality, simhash, substring_dedup, url_filter)
from .tables import read, stored

QUALITY_LIMIT = 0.3
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ARCHIVE_DATE = "2024-01-01T00:00:00Z"  # pages have no fetch time of their own


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents that share at least three quarters of their five-word shingles."""
    return ngram_join.similar_documents(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("predicted").alias("lang_pred"), "score", "accepted")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and assistant texts of every conversation, read back from the formatted text."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ends in zip(formatted, spans):
            turns = [chat_format.read_turn(text[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            said = "".join(t for role, t in turns if role == "assistant")
            whole = "".join(f"{role}\n{t}\n" for role, t in turns)
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                         hashlib.sha256(said.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    done = chat_format.format_conversations(conversations)
    return (done.withColumn("d", digests("formatted", "spans"))
            .select("conv_id", "d.*", F.length("formatted").cast("long").alias("formatted_chars")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by URL rules and by the links between hosts."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A place in a training sequence of 1024 tokens for every piece of every document."""
    return packed(read(spark, tables_dir, "documents"), tokenizer_dir)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; the tokenizer's folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word passages of benchmark items."""
    found = decontamination.benchmark_overlap(read(spark, tables_dir, "documents"),
                                              read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds of the labelled ones."""
    features = stored(quality.statistics(read(spark, tables_dir, "documents")), "statistics")
    trees = quality.train(features, read(spark, tables_dir, "labels").where(_fold(5) != 0))
    return quality.score(features, trees).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list what they hold."""
    folder = new_run_dir(spark, "llm-archives")
    archives.write_archives(read(spark, tables_dir, "pages"), folder, ARCHIVE_DATE)
    return archives.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return neighbours.nearest(read(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words without passages of 35 words or more that occur elsewhere too."""
    kept = substring_dedup.remove_repeats(read(spark, tables_dir, "documents"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce(F.concat_ws(" ", words), F.lit("")), 256).alias("kept_sha256"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined conv_ids; rows are sorted by node and conv_id."""
    def row(node: str, total) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [total.hexdigest()]})

    current = total = None
    for batch in batches:
        for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if node != current:
                if total:
                    yield row(current, total)
                current, total = node, hashlib.sha256(str(conv_id).encode())
            else:
                total.update(f",{conv_id}".encode())
    if total:
        yield row(current, total)


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations have in common from their first turn on, with digests of those that end alike."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = (ends.where("conv_id is not null").select("node", "conv_id").repartition("node")
               .sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node string, ends_sha256 string"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of documents whose SimHash fingerprints are at most three bits apart."""
    return simhash.similar_fingerprints(read(spark, tables_dir, "documents"))


def documents_with_moved_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text rebuilt from that."""
    done = fill_in_middle.restored(fill_in_middle.rearranged(read(spark, tables_dir, "documents")))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       "output_sha256", F.col("text_sha256").alias("restored_sha256"))
