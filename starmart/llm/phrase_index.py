"""A distributed positional inverted index, and the benchmark decontamination built on it.

The index is cut into segments of a few thousand documents' words. A segment
lists its distinct terms and, for each, the positions where it stands, so a
phrase is found inside one segment without moving any text: the list of its
rarest term is shifted to the phrase's start and cut down with the lists of
the other terms, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_rows, stored
from starmart.llm.words import ALPHANUMERIC, word_blocks

#: Phrases sent to the executors at once; a larger set takes several passes over the index.
PHRASES_PER_PASS = 500_000
#: Candidate positions followed at once inside a segment.
CANDIDATES_AT_ONCE = 1 << 20


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the postings of every word of every document and return them, one row per segment.

    ``doc_ids`` and ``first_word`` list the segment's documents; ``terms``
    (sorted word hashes), ``first_posting`` and ``positions`` are packed
    arrays. Texts that are null have no words but are listed.
    """
    def segments(rows):
        for block in word_blocks(rows, ALPHANUMERIC):
            order = np.argsort(block.hashes, kind="stable")
            terms, first = np.unique(block.hashes[order], return_index=True)
            yield ([key[0] for key in block.keys], block.first.tolist(), terms.tobytes(),
                   np.append(first, len(order)).astype(np.int32).tobytes(), order.astype(np.int32).tobytes())

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    columns = {"doc_ids": "array<long>", "first_word": "array<int>",
               "terms": "binary", "first_posting": "binary", "positions": "binary"}
    index = map_rows(rows, segments, columns, batch_rows=4)
    return stored(index.withColumn("segment", F.monotonically_increasing_id()), "phrase-index")


@dataclass
class Phrases:
    """Phrases as rows of ``terms``, of which the first ``lengths`` count; ``items`` names each one's item."""

    items: list[int | None]
    terms: np.ndarray
    lengths: np.ndarray


def phrases(items: DataFrame, words: int, per_pass: int = PHRASES_PER_PASS,
            id_column: str = "item_id", text_column: str = "text", short_items: bool = True) -> Iterator[Phrases]:
    """Every run of ``words`` words of the items, in sets of at most ``per_pass``.

    A shorter item is one phrase, or none without ``short_items``.
    """
    def windows(rows):
        for block in word_blocks(rows, ALPHANUMERIC):
            for (item,), start, end in zip(block.keys, block.first, block.first[1:]):
                for at in range(start, max(end - words, start) + 1 if end > start else start):
                    yield item, block.hashes[at:min(at + words, end)].tobytes()

    rows = map_rows(items.select(F.col(id_column).cast("long"), F.col(text_column)), windows,
                    {"item": "long", "terms": "binary"}, batch_rows=10_000).distinct()
    if not short_items:
        rows = rows.filter(F.length("terms") == 8 * words)

    def packed(chunk):
        terms = np.zeros((len(chunk), words), np.uint64)
        lengths = np.array([len(row.terms) // 8 for row in chunk])
        for line, row in zip(terms, chunk):
            line[:len(row.terms) // 8] = np.frombuffer(row.terms, np.uint64)
        return Phrases([row.item for row in chunk], terms, lengths)

    chunk = []
    for row in rows.toLocalIterator():
        chunk.append(row)
        if len(chunk) == per_pass:
            yield packed(chunk)
            chunk = []
    if chunk:
        yield packed(chunk)


def find(wanted: Phrases, terms: np.ndarray, first: np.ndarray, positions: np.ndarray,
         slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and word positions of all matches in one segment.

    With ``slop`` 0 the words stand exactly side by side. Otherwise each word
    may stand up to ``slop`` places from where the rarest word puts it.
    """
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    used = np.arange(wanted.terms.shape[1]) < wanted.lengths[:, None]
    at = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
    present = np.flatnonzero(((terms[at] == wanted.terms) | ~used).all(axis=1))
    at, used = at[present], used[present]
    counts = np.where(used, first[at + 1] - first[at], np.iinfo(np.int64).max)
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    listed = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(first)) << 32 | positions
    rarest = counts.min(axis=1, initial=np.iinfo(np.int64).max) if len(present) else np.zeros(0, np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    cuts = np.flatnonzero(np.diff(np.cumsum(rarest) // CANDIDATES_AT_ONCE)) + 1
    for group in np.split(np.arange(len(present)), cuts):
        size = rarest[group]
        phrase = np.repeat(group, size)
        column = by_rarity[phrase, 0]
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size)
        start = positions[first[at[phrase, column]] + nth] - column
        for rank in range(1, by_rarity.shape[1]):
            column = by_rarity[phrase, rank]
            low = (at[phrase, column] << 32) + np.maximum(start + column - slop, 0)
            next_one = np.minimum(np.searchsorted(listed, low), len(listed) - 1)
            near = (listed[next_one] >= low) & (listed[next_one] <= (at[phrase, column] << 32) + start + column + slop)
            keep = near | ~used[phrase, column]
            phrase, start = phrase[keep], start[keep]
        found.append((present[phrase], start))
    return tuple(np.concatenate(part) for part in zip(*found))


def matches(index: DataFrame, wanted: Phrases, slop: int = 0) -> DataFrame:
    """Documents of ``index`` that hold any of the phrases.

    Returns ``segment`` and ``doc_no`` (the place in the segment's list), the
    matched stretches of words as ``starts`` and ``ends`` (from the text's
    first word, end excluded) and the distinct ``item_ids``.
    """
    def search(rows):
        for segment, first_word, terms, first, positions in rows:
            first_word = np.array(first_word)
            phrase, start = find(wanted, np.frombuffer(terms, np.uint64), np.frombuffer(first, np.int32).astype(np.int64),
                                 np.frombuffer(positions, np.int32).astype(np.int64), slop)
            end = start + wanted.lengths[phrase]
            doc = np.searchsorted(first_word, start, "right") - 1
            whole = (start >= 0) & (end <= first_word[np.minimum(doc + 1, len(first_word) - 1)])
            order = np.flatnonzero(whole)[np.lexsort((end[whole], start[whole]))]
            phrase, start, end, doc = phrase[order], start[order], end[order], doc[order]
            docs, begin = np.unique(doc, return_index=True)
            for doc_no, own in zip(docs, np.split(np.arange(len(doc)), begin[1:])):
                reach = np.maximum.accumulate(end[own])
                fresh = np.concatenate([[True], start[own][1:] > reach[:-1]])
                last = np.concatenate([fresh[1:], [True]])
                items = {wanted.items[p] for p in np.unique(phrase[own])} - {None}
                yield (segment, int(doc_no), (start[own][fresh] - first_word[doc_no]).tolist(),
                       (reach[last] - first_word[doc_no]).tolist(), sorted(items))

    columns = {"segment": "long", "doc_no": "int", "starts": "array<int>", "ends": "array<int>", "item_ids": "array<long>"}
    return map_rows(index.select("segment", "first_word", "terms", "first_posting", "positions"), search, columns)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0,
                  id_column: str = "doc_id", text_column: str = "text", short_items: bool = True,
                  per_pass: int = PHRASES_PER_PASS) -> DataFrame:
    """Find benchmark passages in every document.

    Words are runs of digits, letters (A-Z in lower case) and characters
    beyond ASCII. A passage is ``window`` words in a row of an item's text, or
    the whole of a shorter item unless ``short_items`` is false. Returns a row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``spans`` (those
    stretches as ``start`` and ``end``) and ``item_ids``, sorted. Null and
    empty texts have no words; items without words match nothing; the passages
    of an item without an id count as hits but are not listed. Repeated rows
    get a row each. All phrases are searched, in as many passes as it takes.
    """
    index = build_index(docs, id_column, text_column)
    found = [matches(index, wanted, slop) for wanted in phrases(benchmark, window, per_pass, short_items=short_items)]
    documents = index.select("segment", "first_word", F.posexplode("doc_ids").alias("doc_no", "doc_id")).select(
        "segment", "doc_no", "doc_id", F.expr("first_word[doc_no + 1] - first_word[doc_no]").cast("long").alias("n_words"))
    if not found:
        none = "CAST(array() AS array<struct<start: int, end: int>>)"
        return documents.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.expr(none).alias("spans"),
                                F.expr("CAST(array() AS array<bigint>)").alias("item_ids"))
    hits = reduce(DataFrame.unionByName, found).groupBy("segment", "doc_no").agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    covered = F.expr("""aggregate(spans, struct(0L AS words, 0 AS upto),
        (a, s) -> struct(a.words + greatest(s.end - greatest(s.start, a.upto), 0), greatest(a.upto, s.end)), a -> a.words)""")
    return documents.join(hits, ["segment", "doc_no"], "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("item_ids", F.array()).alias("item_ids"))
