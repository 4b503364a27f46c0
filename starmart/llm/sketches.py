"""Threshold-scaled fingerprints of documents.

A fingerprint keeps every shingle hash below a fixed share of the hash range,
by default the whole range.
Long texts so get long fingerprints and short ones short fingerprints, and the
share of one that lies in the other estimates containment, however unequal the
documents. Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

import base64

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_rows
from starmart.llm.words import NOT_SPACE, hash_words

#: Share of all shingle hashes that is kept: all, as a half-copied text of a dozen words shares only one or two.
KEPT = 1
SHINGLE_WORDS = 5
HASH_BYTES = 5


def _encoded(hashes: np.ndarray, kept: float) -> str:
    """Distinct hashes under the threshold, sorted, as text; if none is, the smallest hash alone."""
    hashes = np.unique(hashes)
    below = hashes[hashes < np.uint64(int(kept * 2**64) - 1)] if kept < 1 else hashes
    chosen = below if len(below) else hashes[:1]
    return base64.b64encode(chosen.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()).decode()


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS, kept: float = KEPT) -> list[str]:
    """The fingerprint of each text over its runs of ``shingle_words`` words, A-Z in lower case.

    A shorter text is one shingle. Texts without words, null ones too, have
    the empty fingerprint. Equal texts have equal fingerprints.
    """
    hashes, first = hash_words(texts, NOT_SPACE)
    out = []
    for start, end in zip(first, first[1:]):
        own = hashes[start:end]
        width = min(shingle_words, len(own))
        mixed = np.zeros(max(len(own) - width + 1, 0) if width else 0, np.uint64)
        for place in range(width):
            mixed = (mixed ^ own[place:place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        out.append(_encoded(mixed, kept))
    return out


def _hashes(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(packed, ((0, 0), (8 - HASH_BYTES, 0))).view(">u8").ravel().astype(np.uint64)


def merged(parts: list[str], kept: float = KEPT) -> str:
    """The fingerprint of all shingles of several texts together, from the texts' own fingerprints."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *map(_hashes, parts)])
    return _encoded(hashes << np.uint64(64 - 8 * HASH_BYTES), kept)


def containment(one: str, other: str) -> float:
    """Share of the smaller fingerprint that lies in the larger one, from 0 to 1; equal ones give 1."""
    if one == other:
        return 1.0
    a, b = _hashes(one), _hashes(other)
    return len(np.intersect1d(a, b)) / min(len(a), len(b)) if len(a) and len(b) else 0.0


def fingerprinted(docs: DataFrame, texts: dict[str, str], keep: dict[str, Column]) -> DataFrame:
    """Fingerprint several text columns of each row and compare the others with the first.

    ``texts`` names the fingerprint of each text column, the main one first.
    Returns the columns of ``keep``, the fingerprints, and ``near_<name>``,
    the containment between the main fingerprint and that of ``name``.
    Every row gives a row, repeated ones too.
    """
    main, *others = texts.values()

    def run(rows):
        for *kept, values in rows:
            own = fingerprints(values)
            yield *kept, *own, *(containment(own[0], other) for other in own[1:])

    kept = [column.alias(name) for name, column in keep.items()]
    types = dict(docs.select(*kept).dtypes)
    columns = {name: {"bigint": "long"}.get(types[name], types[name]) for name in keep}
    columns |= dict.fromkeys(texts.values(), "string") | {f"near_{name}": "double" for name in others}
    return map_rows(docs.select(*kept, F.array(*texts).alias("texts")), run, columns)
