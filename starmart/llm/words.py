"""Splitting texts into words and hashing each word, many texts at a time in numpy.

A word's hash is a polynomial over its bytes. Running sums over a whole block
give every word's hash in a few array steps, with no Python work for a word.
Two different words share a 64-bit hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: ASCII white space parts words; all other bytes belong to them.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Digits, a-z and everything beyond ASCII belong to words.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isdigit() or chr(b).islower() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept, and made anew only for a longer block."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


@dataclass
class WordBlock:
    """``hashes`` of all words of some texts; text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    keys: list[tuple]
    hashes: np.ndarray
    first: np.ndarray


def hash_words(texts: list[str | None], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all ``texts`` in order, and where each text's words start (one entry more than texts)."""
    parts = [(text or "").encode().lower() for text in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    inside = np.concatenate([[False], in_word[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data))[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(INVERSE, len(data))[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    text_starts = np.cumsum([0] + [len(part) + 1 for part in parts])
    return hashes, np.searchsorted(starts, text_starts)


def word_blocks(rows: Iterable[tuple], in_word: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Hash the words of rows ``(*keys, text)``, in blocks of about ``block_bytes``; a longer text is a block alone."""
    keys: list[tuple] = []
    texts: list[str | None] = []
    size = 0
    for *key, text in rows:
        length = len(text or "") + 1
        if keys and size + length > block_bytes:
            yield WordBlock(keys, *hash_words(texts, in_word))
            keys, texts, size = [], [], 0
        keys.append(tuple(key))
        texts.append(text)
        size += length
    if keys:
        yield WordBlock(keys, *hash_words(texts, in_word))
