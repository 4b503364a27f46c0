"""Flat token files: document after document as 16-bit token ids, with nothing but an end id between them.

Such files have no index. Documents are found again by searching whole blocks
for the end id; a running sum over the blocks then gives every document that
crosses from one block into the next its true start and length.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.rows import FILE_PARTS, PART_BYTES, gathered, map_rows

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 50256
#: How ids are stored; vocabularies of more than 65,536 ids need "<u4".
ID_TYPE = "<u2"
BLOCK_TOKENS = 1 << 18
#: Runs of white space from this length on are encoded apart: the splitting pattern steps back through a whole run
#: and overflows its stack on very long ones.
LONG_RUN = 100_000
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class TextEncoder:
    """Encodes texts with a byte-level vocabulary, given as token bytes and ids; special tokens are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.run = tiktoken.Encoding("run", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return self.words.encode_ordinary(text)
        ids: list[int] = []
        done = 0
        for run in BLANKS.finditer(text):
            # The last blank before a word goes with that word.
            end = run.end() - (run.end() < len(text))
            if end - run.start() >= LONG_RUN:
                ids += self.words.encode_ordinary(text[done:run.start()]) + self.run.encode_ordinary(text[run.start():end])
                done = end
        return ids + self.words.encode_ordinary(text[done:])


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def write_tokens(docs: DataFrame, path: str, rank_file: str | None = None, end_id: int = END_ID,
                 id_type: str = ID_TYPE, text_column: str = "text", part_bytes: int = PART_BYTES, file_parts: int = FILE_PARTS) -> None:
    """Tokenize every whole text and write flat token files to a new folder.

    A file is closed at ``file_parts`` parts of about ``part_bytes``, between two documents.

    Null and empty texts are documents without tokens. The end id is the
    separator of Spark's text writer, so the files may lie in any storage.
    """
    with open(rank_file or default_ranks(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if end_id in ranks.values():
        raise ValueError(f"{end_id} is a token of the vocabulary and cannot end documents")
    if max(end_id, *ranks.values()) > np.iinfo(id_type).max:
        raise ValueError(f"The vocabulary has ids too large for {id_type}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array(end_id, id_type).tobytes()

    def encode(rows):
        encoder = TextEncoder(shared.value)
        documents = (np.array(encoder.encode(text or ""), id_type).tobytes() for (text,) in rows)
        return ((part,) for part in gathered(documents, end, part_bytes))

    tokens = map_rows(docs.select(F.col(text_column)), encode, {"tokens": "binary"}, batch_rows=1)
    tokens.select(F.col("tokens").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", end.decode("latin-1")).option("maxRecordsPerFile", file_parts).text(path)


def ends_in_blocks(tokens: np.ndarray, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS):
    """Each block's number, size and the places of end ids in it.

    A last document without an end id is taken to end with the file.
    """
    for number, start in enumerate(range(0, len(tokens), block_tokens)):
        block = tokens[start:start + block_tokens]
        ends = np.flatnonzero(block == end_id)
        if start + len(block) == len(tokens) and block[-1] != end_id:
            ends = np.append(ends, len(block))
        yield number, len(block), ends


def count_tokens(spark: SparkSession, path: str, end_id: int = END_ID, id_type: str = ID_TYPE,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find all documents in a folder of flat token files; each task holds one file at a time.

    Returns ``file``, ``document`` (its place in the file), ``first_token``
    and ``n_tokens``, the end id not counted. An empty file has no documents.
    """
    def search(rows):
        for file, content in rows:
            for number, size, ends in ends_in_blocks(np.frombuffer(content, id_type), end_id, block_tokens):
                yield file, number, size, ends.tolist()

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
    blocks = map_rows(files, search, {"file": "string", "block": "long", "size": "long", "ends": "array<long>"})
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0))).withColumn(
        "last_end", F.col("offset") + F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).select(
        "file", "offset", "ends",
        F.coalesce(F.max("last_end").over(earlier) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"))
    found = placed.select("*", F.posexplode("ends").alias("nth", "end"))
    first = F.when(F.col("nth") == 0, F.col("open_since")).otherwise(F.col("offset") + F.expr("ends[nth - 1]") + 1)
    return found.select("file", (F.col("documents") + F.col("nth")).alias("document"), first.alias("first_token"),
                        (F.col("offset") + F.col("end") - first).alias("n_tokens"))
