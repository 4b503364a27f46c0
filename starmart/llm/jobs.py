"""The corpus operators applied to whole stored tables, each with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import alignment, boilerplate, language, main_text, maxent, phrase_index, pieces, simhash, token_files, warc
from starmart.session import shared_path
from starmart.sources.tables import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and in which items."""
    found = phrase_index.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has remainder 2 (CRC-32 of its digits, modulo 4) are
    held out of learning, so their predictions measure accuracy.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    models = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(models, docs, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's log probability of every document, beside that of plain word frequencies.

    Documents whose id has remainder 0 (CRC-32 of its digits, modulo 10) are
    held out of learning, so their scores measure the model.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    model, counts = maxent.train(docs.filter(~held_out))
    return maxent.scored(docs, model, counts, keep={"held_out": held_out})


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """The two most probable segmentations of every document into pieces, as ids and scores.

    The pieces' probabilities are learned from all documents first.
    """
    docs = read_table(spark, folder, "documents")
    return pieces.encoded(docs, n=2, scores=pieces.piece_scores(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed web archives in the shared folder and report what they hold."""
    path = shared_path(spark, "llm", "archives", unique=True)
    warc.write_archives(warc.with_revisits(read_table(spark, folder, "pages")), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to flat files in the shared folder and count them per document by scanning those."""
    path = shared_path(spark, "llm", "tokens", unique=True)
    token_files.write_tokens(read_table(spark, folder, "documents"), path)
    return token_files.count_tokens(spark, path)


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.without_shared_lines(docs, min_sites=10)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers fall together in every document."""
    return alignment.described(alignment.aligned(read_table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extracted(read_table(spark, folder, "pages"))
