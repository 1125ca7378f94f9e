"""Each corpus operator applied to its whole table with production parameters.

Every function takes the session and the folder of the tables and returns all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_atlas.llm import html_text, line_dedup, mixing, packing, quality, simhash, token_files, topk, toxicity, url_filter, warc
from catalog_atlas.llm.text import word_count
from catalog_atlas.session import checkpointed, scratch_dir
from catalog_atlas.sources.tables import read_table

SEQUENCE_TOKENS, END_TOKEN = 1024, 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.3


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, with weights 3, 1 and 2 by source."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     mixing.ticket(F.col("doc_id")).alias("ticket")))
    taken = mixing.times_taken(sizes, mixing.mix_sizes(sizes), "times")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts, distances from natural language and the verdict for every document."""
    found = quality.quality_report(read_table(spark, tables_dir, "documents"), "doc_id", "text", "lang")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, "base_failed", "kept", "character_distance", "word_distance")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    found = url_filter.judge_urls(read_table(spark, tables_dir, "pages"), "page_id", "url", URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back through the index."""
    folder = scratch_dir(spark, "warc")
    pages = warc.with_originals(read_table(spark, tables_dir, "pages"))
    index = checkpointed(warc.write_archives(pages, folder))
    found = warc.read_records(index, folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the later copies of repeated runs of whole lines with 50 words or more."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"), "doc_id", "text", removed="n_removed_lines")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three of four labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, "doc_id", "text", known).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 1024 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in order of their ids, then read every document back."""
    folder = scratch_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    index = token_files.write_token_files(docs, "doc_id", "text", packing.default_tokenizer(), END_TOKEN, folder)
    return token_files.read_token_files(index, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents cut and packed with the production tokenizer and sequence length."""
    pieces = packing.token_pieces(docs, "doc_id", "text", packing.default_tokenizer(), SEQUENCE_TOKENS, END_TOKEN)
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])
