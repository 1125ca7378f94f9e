"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps. Its result is
written as Parquet in the shared checkpoint folder and read back as the next one's input,
so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.llm import line_dedup, mixing, quality, queries, simhash
from catalog_atlas.llm.text import word_count
from catalog_atlas.session import checkpointed
from catalog_atlas.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, "text", "lang")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; those that held nothing else go."""
    cut = line_dedup.dedup_lines(docs, "doc_id", "text", removed="_removed")
    left = cut.where((F.col("_removed") == 0) | (word_count(F.col("text")) > 0)).drop("_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, "doc_id", "text", shingle_words=3, distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: 150 % of the words, weighted by source."""
    return mixing.mix(docs, word_count(F.col("text")), F.col("doc_id"), F.col("source"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1024 tokens."""
    return queries.packed(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("source mix", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
