"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes without a gap, each in its own places. All
tokens of both are sorted by where they start. A running maximum of their ends
then shows where a new group begins: at a token that starts where everything
before it has ended. Inside a group, every token overlaps the latest one of the
other side, which gives all pairs of overlapping tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.counts import added_up
from starmart.llm.rows import small_batches, stored
from starmart.llm.token_files import TextEncoder

#: Characters of text that are aligned in one go; a longer text goes alone.
BLOCK_CHARS = 1 << 19
#: Links held in a task before those of the same two ids are added up.
HELD_LINKS = 1 << 19
#: How ids are packed; vocabularies of more than 65,536 ids need "<u4".
ID_TYPE = "<u2"
PACKED = ["a_ids", "a_closes", "b_ids", "b_closes"]
#: Rows of tokens sent to Python at a time.
BATCH_ROWS = 500
DESCRIBED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones for themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + at): byte for at, byte in enumerate(others)}


def byte_level_vocabulary(file: str) -> dict[bytes, int]:
    """The tokens of a byte-level tokenizer file as bytes, without the special ones."""
    tokenizer = Tokenizer.from_file(file)
    special = tokenizer.get_added_tokens_decoder()
    alphabet = byte_alphabet()
    return {bytes(map(alphabet.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if i not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What every piece id of a model stands for."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.vocab_size())]


class Groups(NamedTuple):
    """Every pair of overlapping tokens by their places on either side, and which of them end together.

    Two tokens end together only where their group ends.
    """

    a_places: np.ndarray
    b_places: np.ndarray
    linked: np.ndarray


def coalesced(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Groups:
    """Group two runs of adjoining intervals over the same stretch, and pair those that overlap inside a group."""
    ends = np.concatenate([np.cumsum(a_lengths), np.cumsum(b_lengths)])
    starts = ends - np.concatenate([a_lengths, b_lengths])
    order = np.lexsort((np.arange(len(ends)) >= len(a_lengths), starts))
    reached = np.maximum.accumulate(ends[order])
    inside = np.zeros(len(order), bool)
    inside[1:] = starts[order][1:] < reached[:-1]
    # Each token meets the latest one of the other side, but the first of a group still has no partner there.
    b_latest = np.cumsum(order >= len(a_lengths)) - 1
    a_latest = np.arange(len(order)) - b_latest - 1
    a_places, b_places = a_latest[inside], b_latest[inside]
    return Groups(a_places, b_places, ends[a_places] == ends[b_places + len(a_lengths)])


class Aligner:
    """Two tokenizers: a byte-level vocabulary and a SentencePiece model, given as the content of its file."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.encoder = TextEncoder(vocabulary)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token
        self.b_bytes = piece_bytes(self.model)
        self.a_lengths, self.b_lengths = (np.fromiter(map(len, own), np.int64) for own in (self.a_bytes, self.b_bytes))

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each text its token ids, first those of A, and for each of them whether it ends a group."""
        sides: tuple[list[list[int]], list[list[int]]] = [], []
        for text in texts:
            spaced = " " + text if text else ""
            a, b = (self.encoder.encode(spaced), self.model.encode(text)) if text else ([], [])
            same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == spaced.encode()
            sides[0].append(a if same else [])
            sides[1].append(b if same else [])
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int32) for side in sides)
        # Texts lie end to end on both sides, so a group never reaches from one text into the next.
        groups = coalesced(self.a_lengths[a_ids], self.b_lengths[b_ids])
        columns = []
        for side, ids, places in zip(sides, (a_ids, b_ids), (groups.a_places, groups.b_places)):
            closes = np.zeros(len(ids), bool)
            closes[places[groups.linked]] = True
            cuts = np.cumsum([len(own) for own in side])[:-1]
            columns += [np.split(ids, cuts), np.split(closes, cuts)]
        return zip(*columns)


def default_files() -> tuple[str, str]:
    """The two tokenizers in the folder that the environment variable TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned(docs: DataFrame, files: tuple[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with both tokenizers and group their tokens; the result is stored.

    Both read the text with a space before it. Returns ``doc_id`` and, packed
    to save room, the token ids ``a_ids`` and ``b_ids`` and a bit for each that
    tells whether it is the last of its group (``a_closes``, ``b_closes``). A
    group ends wherever tokens of both sides end. ``token_lists`` unpacks them.
    Null and empty texts have no tokens, and neither has a text that one of the
    tokenizers changes. Repeated rows get a row each; other columns are left
    out. Very long texts are handled whole, one at a time.
    """
    a_file, b_file = files or default_files()
    vocabulary = byte_level_vocabulary(a_file)
    with open(b_file, "rb") as file:
        model = file.read()
    if max(*vocabulary.values(), sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()) > np.iinfo(ID_TYPE).max:
        raise ValueError(f"The vocabularies have ids too large for {ID_TYPE}")
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for ids, texts in blocks(batches):
            packed = [(a.astype(ID_TYPE).tobytes(), np.packbits(a_closes).tobytes(), b.astype(ID_TYPE).tobytes(), np.packbits(b_closes).tobytes())
                      for a, a_closes, b, b_closes in aligner.align(texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(column, pa.binary()) for column in zip(*packed))], ["doc_id", *PACKED])

    return stored(docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} binary" for name in PACKED)), "aligned")


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts, as many at a time as make up about ``BLOCK_CHARS``."""
    ids: list[int | None] = []
    texts: list[str | None] = []
    size = 0
    for doc_id, text in (row for batch in batches for row in zip(*batch.columns)):
        ids.append(doc_id.as_py())
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


class TokenLists(NamedTuple):
    """Some rows of ``aligned`` as flat arrays; ``a_ends`` and ``b_ends`` tell where each row's tokens end."""

    a_ids: np.ndarray
    a_closes: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_closes: np.ndarray
    b_ends: np.ndarray

    @property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all token pairs that end together: the last tokens of every group."""
        return self.a_ids[self.a_closes], self.b_ids[self.b_closes]


def token_lists(batch: pa.RecordBatch) -> TokenLists:
    """The packed rows of ``aligned`` as arrays."""
    columns = []
    for ids, closes in (PACKED[:2], PACKED[2:]):
        own = batch.column(ids).to_pylist()
        counts = [len(packed) // np.dtype(ID_TYPE).itemsize for packed in own]
        bits = [np.unpackbits(np.frombuffer(packed, np.uint8), count=n) for packed, n in zip(batch.column(closes).to_pylist(), counts)]
        columns += [np.frombuffer(b"".join(own), ID_TYPE), np.concatenate(bits).astype(bool), np.cumsum(counts)]
    return TokenLists(*columns)


def link_counts(tokens: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all texts (``a_id``, ``b_id``, ``n_links``).

    Of two tokens that end together, one is the end of the other. So a
    vocabulary's tokens have at most as many partners as they have bytes, and
    the table stays below some million rows, however many texts there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (joined(*token_lists(batch).links) for batch in batches if len(batch))
        for codes, counts in added_up(((code, np.ones(len(code), np.int64)) for code in pairs), HELD_LINKS):
            yield pa.RecordBatch.from_arrays([pa.array(codes >> 32), pa.array(codes & 0xFFFFFFFF), pa.array(counts)], ["a_id", "b_id", "n"])

    return tokens.mapInArrow(run, "a_id long, b_id long, n long").groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))


def joined(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pairs of ids as single numbers."""
    return a_ids.astype(np.int64) << 32 | b_ids


class IdWriter:
    """Writes token groups as ``a1,a2|b1;a3|b2,b3``, with decimal ids."""

    def __init__(self) -> None:
        self.digits = np.empty((0, 1), np.uint8)

    def learn(self, n_ids: int) -> None:
        """Have the digits of all ids below ``n_ids`` ready."""
        if n_ids > len(self.digits):
            n_ids = max(n_ids, 2 * len(self.digits))
            self.digits = np.array([str(i) for i in range(n_ids)], "S").view(np.uint8).reshape(n_ids, -1)

    def write(self, lists: TokenLists) -> Iterator[bytes]:
        """The groups of every row."""
        self.learn(int(max(lists.a_ids.max(initial=0), lists.b_ids.max(initial=0))) + 1)
        a_last, b_last = np.flatnonzero(lists.a_closes), np.flatnonzero(lists.b_closes)
        a_group, b_group = np.cumsum(lists.a_closes) - lists.a_closes, np.cumsum(lists.b_closes) - lists.b_closes
        a_places = np.arange(len(lists.a_ids)) + np.append(0, b_last + 1)[a_group]
        b_places = np.arange(len(lists.b_ids)) + a_last[b_group] + 1
        signs = np.zeros((len(a_places) + len(b_places), self.digits.shape[1] + 1), np.uint8)
        signs[a_places, :-1], signs[b_places, :-1] = self.digits[lists.a_ids], self.digits[lists.b_ids]
        signs[:, -1] = ord(",")
        signs[a_places[a_last], -1], signs[b_places[b_last], -1] = ord("|"), ord(";")
        used = signs != 0
        written = signs[used].tobytes()
        sizes = np.concatenate([[0], np.cumsum(used.sum(1))])
        ends = sizes[lists.a_ends + lists.b_ends].tolist()
        return (written[start:end - 1] if end > start else b"" for start, end in zip([0, *ends], ends))


def described(tokens: DataFrame) -> DataFrame:
    """Sum up the groups of every row of ``aligned``, and hold its links against those of all rows.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links to the token that its b token most often ends with in all texts, ties
    included), ``count_sum`` (how often its links occur in all texts, added up)
    and ``groups_sha256``, a digest of the written groups. A row without tokens
    has zeros and an empty digest.
    """
    with small_batches(tokens.sparkSession, BATCH_ROWS):
        counted = link_counts(tokens).toPandas()
    codes = joined(counted["a_id"].to_numpy(), counted["b_id"].to_numpy())
    order = np.argsort(codes)
    codes, counts = codes[order], counted["n_links"].to_numpy(np.int64)[order]
    best = np.zeros(int((codes & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(best, codes & 0xFFFFFFFF, counts)
    shared = tokens.sparkSession.sparkContext.broadcast((codes, counts, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = shared.value
        writer = IdWriter()
        for batch in batches:
            if not len(batch):
                continue
            lists = token_lists(batch)
            a_linked, b_linked = lists.links
            own = counts[np.searchsorted(codes, joined(a_linked, b_linked))] if len(codes) else np.zeros(0, np.int64)
            usual = own == best[b_linked]
            group_ends = np.append(0, np.cumsum(lists.a_closes))[lists.a_ends]
            n_groups = np.diff(group_ends, prepend=0)
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(values))[group_ends], prepend=0) for values in (usual, own))
            digests = [sha256(text).hexdigest() if text else "" for text in writer.write(lists)]
            numbers = np.diff(lists.a_ends, prepend=0), np.diff(lists.b_ends, prepend=0), n_groups, n_groups, n_best, count_sum
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in numbers), pa.array(digests, pa.string())],
                [column.split()[0] for column in DESCRIBED.split(", ")])

    with small_batches(tokens.sparkSession, BATCH_ROWS):
        return stored(tokens.mapInArrow(run, DESCRIBED), "alignment")
