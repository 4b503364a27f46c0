"""The n best segmentations of texts into the pieces of a SentencePiece model, and back to text.

All ways to cut a text into pieces form a lattice. A forward pass finds the
best score up to every place; the search then runs backwards from the end and
always follows the path whose score so far plus that forward score is highest.
As the forward scores are exact, paths come out best first.

A path's score is the sum of its pieces' scores, so these must be log
probabilities. Some models hold merge ranks instead; ``piece_scores`` learns
log probabilities for such a model from how it cuts a corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush, nsmallest
from itertools import chain, count, islice

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_arrays, map_rows

SPACE = "▁"
#: Models give this score or less to pieces that are not to be chosen; single characters stay, as nothing can replace them.
NEVER = -1e8
#: A character that no piece holds costs this much more than the worst piece.
UNKNOWN_COST = 10.0
#: Segmentations kept for parts of texts that come again; emptied when full.
REMEMBERED = 1_200_000
#: The space behind a word; further spaces belong to the next word.
WORD_END = f"(?<=[^ {SPACE}]) "
#: Words encoded at once.
COUNTED_TOGETHER = 10_000
#: Added to every piece's count, so that pieces a corpus never uses stay possible.
UNUSED_COUNT = 0.5

#: Where a piece starts, its score, and its ids (several for a character written as bytes).
Arc = tuple[int, float, tuple[int, ...]]

#: A part's best piece ids and their score, and how much worse its second choice is.
Part = tuple[tuple[int, ...], float, float]


class PieceLattice:
    """The pieces of a model file, with what is needed to search segmentations and to read ids back.

    ``scores`` holds the log probability of every piece id, in place of the scores in the file.
    """

    def __init__(self, model_file: str, scores: Sequence[float] | None = None):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i) if scores is None else float(scores[i])) for i in ids
                       if (model.get_score(i) > NEVER or len(model.id_to_piece(i)) == 1) and not (
                           model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown_score = min(score for _, score in self.pieces.values() if score > NEVER) - UNKNOWN_COST
        self.bytes_of = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.longest = max(map(len, self.pieces))
        #: All pieces as a tree: a character leads to the score and ids of the piece that ends with it (None if there is
        #: none) and to the characters that may follow. Spaces are plain ones here and in parts of texts: texts in Latin
        #: letters then take one byte a character and are cut faster.
        self.tree: dict[str, tuple[float, tuple[int, ...] | None, dict]] = {}
        for piece, (i, score) in self.pieces.items():
            *start, last = piece.replace(SPACE, " ")
            onward = self.tree
            for char in start:
                onward = onward.setdefault(char, (0.0, None, {}))[2]
            onward[last] = score, (i,), onward[last][2] if last in onward else {}
        # Marks character pairs that stand inside a piece. Texts can be cut between all others.
        self.joined = np.zeros(1 << 22, bool)
        for piece in self.pieces:
            codes = np.frombuffer(piece.replace(SPACE, " ").encode("utf-32-le"), np.uint32)
            self.joined[self._pair(codes)] = True
        self.remembered: dict[str, Part] = {}

    @staticmethod
    def _pair(codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(10)

    def parts(self, text: str | None) -> list[str]:
        """Cut a text where no piece can reach across, so that parts are segmented one by one."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        cuts = (np.flatnonzero(~self.joined[self._pair(codes)]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def lattice(self, part: str) -> tuple[list[float], list[list[Arc]]]:
        """The best score up to every place in ``part``, and the pieces that end there."""
        size, tree, longest = len(part), self.tree, self.longest
        best = [0.0] + [float("-inf")] * size
        arriving: list[list[Arc]] = [[] for _ in best]
        for start in range(size):
            reached, onward = best[start], tree
            for end, char in enumerate(part[start:start + longest], start + 1):
                if char not in onward:
                    break
                score, own, onward = onward[char]
                if own:
                    arriving[end].append((start, score, own))
                    if reached + score > best[end]:
                        best[end] = reached + score
            char = part[start]
            if char not in tree or not tree[char][1]:
                unknown = tuple(self.byte_ids.get(byte, 0) for byte in char.encode())
                arriving[start + 1].append((start, self.unknown_score, unknown))
                best[start + 1] = max(best[start + 1], reached + self.unknown_score)
        return best, arriving

    def search(self, part: str) -> Iterator[tuple[float, tuple[int, ...], float]]:
        """Scores and piece ids of all segmentations of ``part``, best first, each with the score of the one after it.

        That score is known before its path is followed, as forward scores are exact.
        """
        best, arriving = self.lattice(part)
        size = len(part)
        # A path waits with its part behind ``place``; what lies before is always continued the best way.
        order = count()
        paths = [(-best[size], 0, size, 0.0, None)]
        while paths:
            total, _, place, behind, path = heappop(paths)
            while place:
                onward = None
                for start, score, own in arriving[place]:
                    reached = best[start] + score
                    if onward is None and reached == best[place]:
                        onward = start, behind + score, (own, path)
                    else:
                        heappush(paths, (-(reached + behind), next(order), start, behind + score, (own, path)))
                place, behind, path = onward
            ids: list[int] = []
            while path:
                ids.extend(path[0])
                path = path[1]
            yield -total, tuple(ids), -paths[0][0] if paths else float("-inf")

    def best_two(self, part: str) -> Part:
        """The first segmentation that ``search`` finds for a part and its lead over the second, remembered for the next time."""
        if len(self.remembered) >= REMEMBERED:
            self.remembered.clear()
        best, ids, second = next(self.search(part))
        self.remembered[part] = choices = ids, best, best - second
        return choices

    def encode(self, text: str | None, n: int = 1) -> tuple[list[list[int]], list[float]]:
        """Ids and scores of the ``n`` best segmentations of a whole text, best first."""
        found = self.n_best(text, n)
        return [ids for _, ids in found], [score for score, _ in found]

    def n_best(self, text: str | None, n: int) -> list[tuple[float, list[int]]]:
        """Scores and ids of the ``n`` best segmentations of a whole text, best first."""
        parts, known = self.parts(text), self.remembered
        if not parts:
            return [(0.0, [])]
        options = [option or known.get(part) or self.best_two(part) for part, option in zip(parts, map(known.get, parts))]
        firsts, scores, gaps = zip(*options)
        ids, found = list(chain.from_iterable(firsts)), []
        for score, swaps in self.ranked(parts, scores, gaps, n):
            swapped = ids
            for at in sorted(swaps, reverse=True):
                start = sum(map(len, firsts[:at]))
                swapped = [*swapped[:start], *swaps[at], *swapped[start + len(firsts[at]):]]
            found.append((score, swapped))
        return found

    def ranked(self, parts: list[str], scores: Sequence[float], gaps: Sequence[float],
               n: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
        """Scores of the ``n`` best segmentations of all parts together, and the parts where they swap the first choice.

        Parts do not depend on each other, so only the ``n - 1`` parts whose
        second choice is cheapest can be swapped in the ``n`` best.
        """
        best = sum(scores)
        cheapest = [gaps.index(min(gaps))] if n == 2 else nsmallest(n - 1, range(len(gaps)), key=gaps.__getitem__)
        found: list[tuple[float, tuple]] = [(0.0, ())]
        for at in cheapest:
            choices = list(islice(self.search(parts[at]), n))
            found = nsmallest(n, ((loss + choices[0][0] - score, swaps + ((at, ids),) if rank else swaps)
                                        for loss, swaps in found for rank, (score, ids, _) in enumerate(choices)))
        return [(best - loss, dict(swaps)) for loss, swaps in found]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_scores(docs: DataFrame, model_file: str | None = None, text_column: str = "text") -> np.ndarray:
    """The log probability of every piece id: its share of the pieces into which the model's own encoder cuts all texts.

    Pieces of such models end where a word ends, so every distinct word is
    encoded once, with the space before it, and counts as often as it stands
    in the texts.
    """
    path = model_file or default_model()
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    size = sentencepiece.SentencePieceProcessor(model_file=path).vocab_size()

    def run(rows):
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        used = np.zeros(size, np.int64)
        while chunk := list(islice(rows, COUNTED_TOGETHER)):
            words, times = zip(*chunk)
            # The encoder gives nothing for the lone space that ends a text.
            cut = [own or [model.piece_to_id(SPACE)] for own in model.encode(list(words), num_threads=1)]
            np.add.at(used, np.fromiter(chain.from_iterable(cut), np.int64), np.repeat(times, list(map(len, cut))))
        met = np.flatnonzero(used)
        yield met, used[met]

    words = docs.filter(F.col(text_column) != "").select(F.explode(F.split(text_column, WORD_END, -1)).alias("word"))
    found = map_arrays(words.groupBy("word").agg(F.count("*").alias("times")), run, {"piece": "long", "used": "long"})
    counts = np.full(size, UNUSED_COUNT)
    for row in found.groupBy("piece").agg(F.sum("used").alias("used")).collect():
        counts[row.piece] += row.used
    return np.log(counts / counts.sum())


def encoded(docs: DataFrame, model_file: str | None = None, n: int = 2, id_column: str = "doc_id",
            text_column: str = "text", scores: Sequence[float] | None = None) -> DataFrame:
    """Encode every whole text and decode it again, with the pieces' ``scores`` (see ``piece_scores``) or else the model's.

    Returns ``doc_id``, the best segmentation's ``piece_ids``, those of the
    next ones as ``piece_ids_2`` to ``piece_ids_<n>`` (null if there are no
    more), the ``scores`` of all these, and ``restored``: whether the best ids
    read back as the text. Null and empty texts have no pieces. The special
    character that stands for spaces reads back as a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceLattice(model_file or default_model(), scores))

    def run(rows):
        lattice = shared.value
        for doc_id, text in rows:
            ids, totals = lattice.encode(text, n)
            yield doc_id, *ids, *[None] * (n - len(ids)), totals, lattice.decode(ids[0]) == (text or "")

    lists = {"piece_ids" if rank == 1 else f"piece_ids_{rank}": "array<int>" for rank in range(1, n + 1)}
    return map_rows(docs.select(F.col(id_column).cast("long"), F.col(text_column)), run,
                    {"doc_id": "long", **lists, "scores": "array<double>", "restored": "boolean"}, batch_rows=200)
