"""Near duplicates by SimHash fingerprints that meet in the middle.

Two 64-bit fingerprints that differ in two bits or fewer have a common
variant one flip away from each. So every distinct fingerprint emits itself
and its 64 one-bit variants, and fingerprints that emit the same variant are
compared. A variant is reached by at most 65 fingerprints, so one long word
of flags holds a whole group, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.rows import map_rows, stored

SEED = 42
#: One flip on either side meets at distances of up to two bits.
LARGEST_DISTANCE = 2


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint: a bit is set if set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    spans = zip((ends - lengths).tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``simhash`` (long) of every row; repeated rows stay repeated."""
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return map_rows(rows, lambda rows: ((doc_id, simhash(text, shingle_words)) for doc_id, text in rows),
                    {"doc_id": "long", "simhash": "long"}, batch_rows=10_000)


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all fingerprints at most ``max_distance`` bits apart.

    Each group of one variant is linked as a star: around the variant itself
    if that is a fingerprint, else around one member. All members of a group
    are within two bits of each other, so a star loses no connection.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {LARGEST_DISTANCE}")
    variants = distinct.select("simhash", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")).select(
        F.expr("if(bit < 0, simhash, simhash ^ shiftleft(1L, bit))").alias("variant"),
        F.expr("if(bit < 0, 0L, shiftleft(1L, bit))").alias("flips"),
        F.expr("if(bit < 0, 1, 0)").alias("itself"),
    )
    groups = variants.groupBy("variant").agg(
        F.bit_or("flips").alias("flips"), F.max("itself").alias("itself"), F.count("*").alias("members"))
    members = groups.filter("members > 1").select(
        F.expr("if(itself = 1, variant, variant ^ (flips & -flips))").alias("a"),
        F.explode(F.expr("transform(filter(sequence(0, 63), b -> (flips & shiftleft(1L, b)) != 0),"
                         " b -> variant ^ shiftleft(1L, b))")).alias("b"),
    )
    return members.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id reachable
    over such links. Null and empty texts have fingerprint zero and are linked
    like any other. A row without a doc_id gets the component of its
    fingerprint, or null if no row there has an id. An empty table gives an
    empty result.
    """
    marked = stored(fingerprints(docs, shingle_words, id_column, text_column), "simhash")
    distinct = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-simhash")
    roots = connected_components(linked_fingerprints(distinct, max_distance))
    placed = distinct.join(roots, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    placed = stored(placed, "placed-simhash")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join can split the rows of a fingerprint with very many copies.
    components = stored(placed.join(smallest, "root").select("simhash", "component_id"), "simhash-components")
    return marked.join(components, "simhash", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
