"""Adding up counts of numeric keys inside a task before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Keys held in a task before they are added up, and after that passed on if still many.
HELD_KEYS = 1 << 22


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def added_up(parts: Iterable[tuple[np.ndarray, np.ndarray]], held: int = HELD_KEYS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Combine a stream of (keys, counts) into few large parts, holding at most about ``held`` keys."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for keys, counts in parts:
        waiting.append((keys, counts))
        size += len(keys)
        if size > held:
            total = summed(*map(np.concatenate, zip(*waiting)))
            waiting, size = [total], len(total[0])
            if size > held // 2:
                yield total
                waiting, size = [], 0
    if waiting:
        yield summed(*map(np.concatenate, zip(*waiting)))
