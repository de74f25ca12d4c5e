"""Prepare a corpus for training: drop junk, near duplicates, repeated passages and benchmark leaks, then encode.

``STAGES`` lists the steps.  Each takes the session, the documents that the step
before kept and the folder of tables, and returns a table; ``run`` applies them in
turn and keeps every step's result as Parquet in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.decontamination import find_benchmark_text
from barsight.llm.piece_tokens import encode_pieces
from barsight.llm.quality import learn_quality, quality_score
from barsight.llm.queries import piece_model
from barsight.llm.repeated_passages import remove_repeated_passages
from barsight.llm.simhash import simhash_groups
from barsight.sources.catalog import stage_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, learned from all labels, finds more likely good than not."""
    model = learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates one row, that with the smallest id; rows without an id come last.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    rows = stage_table(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    groups = simhash_groups(rows.select(key.alias("__key"), "text"), "__key")
    kept = groups.where("__key = component_id").select("__key.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages of 50 words stay only where they stand first; documents of which nothing is left go."""
    kept = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return _counted(kept, docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.where("not contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's piece ids, with what they decode to."""
    return encode_pieces(docs, piece_model())


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables), name.lower().replace(" ", "-"))
    return docs
