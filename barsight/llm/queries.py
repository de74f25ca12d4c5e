"""The operators of this package over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.decontamination import find_benchmark_text
from barsight.llm.katz import katz_scores
from barsight.llm.lexical_search import search_documents
from barsight.llm.perspectives import rotate_perspectives
from barsight.llm.piece_tokens import encode_pieces
from barsight.llm.quality import learn_quality, quality_score
from barsight.llm.repeated_bytes import remove_repeated_bytes
from barsight.llm.repeated_passages import remove_repeated_passages
from barsight.llm.simhash import simhash_groups
from barsight.llm.vantage_trees import nearest_vectors

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _remainder(column: str, divisor: int) -> Column:
    """Deals rows over folds by a checksum of their id."""
    return F.crc32(F.col(column).cast("string")) % divisor


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def run_language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by a Katz model learned from nine tenths of them."""
    docs = _table(spark, tables, "documents", "doc_id", "text")
    return katz_scores(docs, _remainder("doc_id", 10) == 0).drop("text")


def run_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and which items."""
    found = find_benchmark_text(_table(spark, tables, "documents", "doc_id", "text"), _table(spark, tables, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def run_dialogue_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every dialogue from the side of each participant."""
    return rotate_perspectives(_table(spark, tables, "conversations", "conv_id", "turn", "role", "text"))


def run_near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it is in."""
    groups = simhash_groups(_table(spark, tables, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables, "documents", "doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = learn_quality(docs, _table(spark, tables, "labels", "doc_id", "quality").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into pieces and back; digests of the ids and of the decoded text."""
    pieces = encode_pieces(_table(spark, tables, "documents", "doc_id", "text"), piece_model())
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has; a digest of the words that stay."""
    kept = remove_repeated_passages(_table(spark, tables, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def run_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document has; a digest of the bytes that stay."""
    kept = remove_repeated_bytes(_table(spark, tables, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, tables, "documents", "doc_id", "text"), _table(spark, tables, "benchmark", "item_id", "text"))


def run_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, tables, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
