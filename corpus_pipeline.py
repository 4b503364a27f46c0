"""Turning raw documents into clean, encoded training text, stage by stage.

Each stage takes the documents that the one before has kept and returns them
with the same columns; the last returns their piece ids. ``run`` stores every
stage's result in the session's shared folder, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import boilerplate, language, phrase_index, pieces, simhash
from starmart.llm.rows import stored
from starmart.sources.tables import read_table


def readable_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like one of the languages their labels name.

    Texts without letters and texts that look like noise in every language go.
    """
    models = language.train(docs)
    found = _packed(docs).withColumn("found", language.identified(models, docs, F.col("text")))
    return _unpacked(docs, found.filter("found.accepted"))


def shared_lines_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more sites share; ``n_chars`` follows the text."""
    cleaned = boilerplate.without_shared_lines(docs, min_sites=10, removed_column="removed lines").drop("removed lines")
    if "n_chars" in cleaned.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_distance=2, id_column="row_id").select(
        F.col("doc_id").alias("row_id"), "component_id")
    ids = rows.select("row_id", F.col("row")["doc_id"].alias("doc_id"))
    kept = groups.join(ids, "row_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("row_id"))
    return _unpacked(docs, rows.join(kept, "row_id", "left_semi"))


def benchmark_passages_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of any benchmark item.

    Shorter items, such as a one-word answer, stand in too many clean texts to tell anything.
    """
    rows = _numbered(docs)
    found = phrase_index.contamination(
        rows, read_table(spark, folder, "benchmark"), window=10, id_column="row_id", short_items=False)
    return _unpacked(docs, rows.join(found.filter("n_hit > 0").select(F.col("doc_id").alias("row_id")), "row_id", "left_anti"))


def encoded_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every remaining document."""
    return pieces.encoded(docs, n=2, scores=pieces.piece_scores(docs))


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that no column of its own can clash with what a stage adds."""
    return docs.select(F.struct("*").alias("row"), "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """Packed rows with a number of their own.

    Rows read from files are told apart by file and place, which needs no copy
    of the texts; other rows are numbered in a stored copy.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.select(F.struct("*").alias("row"), "text", place.alias("row_id"))
    except AnalysisException:
        return stored(_packed(docs).withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def _unpacked(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col("row")[name].alias(name) for name in docs.columns])


STAGES = [
    ("language", readable_language),
    ("shared lines", shared_lines_removed),
    ("near duplicates", near_duplicates_removed),
    ("benchmark passages", benchmark_passages_removed),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the stored ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
