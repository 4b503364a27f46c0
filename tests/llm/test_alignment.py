"""Token groups of two tokenizers against plain loops over byte offsets."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import alignment

TEXTS = [None, "", " ", "a", "the cat sat", "the cat sat", "Überraschung! 你好 \U0001f600", "x▁y", "tabs\tand\r\nlines  ", "<|endoftext|></s><0x41>",
         "\0", "naïve café " * 3000, " " * 150_000 + "end", "internationalisation of antidisestablishmentarianism"]


def token_bytes():
    """What the ids of both tokenizers stand for, read from the bytes that single characters give."""
    a_file, b_file = alignment.default_files()
    vocabulary = {i: token for token, i in alignment.byte_level_vocabulary(a_file).items()}
    return vocabulary, alignment.piece_bytes(sentencepiece.SentencePieceProcessor(model_file=b_file))


def by_offsets(texts):
    """Groups and links of each text, found by walking over the places where tokens of both sides end."""
    a_file, b_file = alignment.default_files()
    a_tokenizer, b_tokenizer = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a_tokenizer.encode_special_tokens = True
    a_bytes, b_bytes = token_bytes()
    for text in texts:
        whole = " " + text if text else ""
        sides = a_tokenizer.encode(whole, add_special_tokens=False).ids, b_tokenizer.encode(text or "")
        if any(b"".join(own[i] for i in ids) != whole.encode() for own, ids in zip((a_bytes, b_bytes), sides)):
            sides = [], []
        groups, group, reached = [], ([], []), [0, 0]
        places = [iter(side) for side in sides]
        while any(len(side) > sum(len(g[n]) for g in groups) + len(group[n]) for n, side in enumerate(sides)):
            n = int(reached[1] < reached[0])
            token = next(places[n])
            group[n].append(token)
            reached[n] += len((a_bytes, b_bytes)[n][token])
            if reached[0] == reached[1]:
                groups.append(group)
                group = [], []
        yield sides, groups


def test_groups_equal_those_found_by_offsets(spark, documents):
    docs = documents([(i, text, None, None) for i, text in enumerate(TEXTS)])
    found = {row.doc_id: row for row in alignment.described(alignment.aligned(docs)).collect()}
    expected = list(by_offsets(TEXTS))
    links = [[(a[-1], b[-1]) for a, b in groups] for _, groups in expected]
    counts = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(found) == len(TEXTS)
    for i, ((a, b), groups) in enumerate(expected):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(found[i])[1:] == (
            len(a), len(b), len(groups), len(groups), sum(counts[pair] == best[pair[1]] for pair in links[i]),
            sum(counts[pair] for pair in links[i]), sha256(written.encode()).hexdigest() if groups else ""), TEXTS[i]
    assert found[7].n_a == 0 and found[12].n_groups > 0


def test_texts_do_not_depend_on_their_neighbours(documents, monkeypatch):
    docs = documents([(i, text, None, None) for i, text in enumerate(TEXTS[:10])] + [(None, "no id", None, None)]).coalesce(1)
    whole = sorted(alignment.aligned(docs).collect(), key=str)
    assert sorted(alignment.aligned(docs.repartition(7)).collect(), key=str) == whole


def test_no_texts(documents):
    assert alignment.described(alignment.aligned(documents([]))).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_intervals_are_paired_inside_groups(seed):
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.append(rng.integers(1, 40, rng.integers(0, 25)), 40)) for _ in range(2)]
    a, b = ([*zip([0, *own[:-1].tolist()], own.tolist())] for own in cuts)
    found = alignment.coalesced(*(np.diff(own, prepend=0) for own in cuts))
    pairs = [(i, j, end == last) for i, (start, end) in enumerate(a) for j, (first, last) in enumerate(b) if start < last and first < end]
    assert sorted(zip(*(column.tolist() for column in found))) == pairs
