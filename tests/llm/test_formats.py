"""Exact round trips through archives, token files, pieces and chats, and phrase search against brute force."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter
from itertools import chain, islice

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from starmart.llm import chat, phrase_index, pieces, token_files, warc
from starmart.session import shared_path


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://a/{i}?q=ü x", f"<p>page {i % 7}</p>" * 50) for i in range(40)]
    rows += [(50, None, None), (51, "u", ""), (51, "u", ""), (None, "u", "<p>alone</p>"), (52, "u", "é\r\n\r\n" * 9)]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, payload int")
    path = shared_path(spark, "test-archives", unique=True)
    warc.write_archives(warc.with_revisits(pages), path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    newest = {}
    for page_id, _, html in rows:
        newest[html or ""] = max(newest.get(html or "", -1), page_id or -1)
    html = {page_id: text or "" for page_id, _, text in rows}
    for record in found:
        text = html[record.page_id]
        assert record.payload_bytes == len(text.encode())
        if record.page_id is None or newest[text] == record.page_id:
            assert (record.record_type, record.refers_to, record.payload.decode()) == ("response", None, text)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", newest[text], None)
    assert {r.url for r in found if r.page_id == 3} == {"http://a/3?q=ü x"}


def test_long_partitions_make_several_archives(spark):
    rows = [(i, "u", random.Random(i).randbytes(400).hex()) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    path = shared_path(spark, "test-archives", unique=True)
    warc.write_archives(warc.with_revisits(pages).coalesce(1), path, part_bytes=4000, file_parts=3)
    assert spark.read.format("binaryFile").load(path).count() > 3
    assert sorted((r.page_id, r.payload.decode()) for r in warc.read_archives(spark, path).collect()) == [(i, h) for i, _, h in rows]


def test_archive_without_pages(spark):
    path = shared_path(spark, "test-archives", unique=True)
    warc.write_archives(warc.with_revisits(spark.createDataFrame([], "page_id long, url string, html string")), path)
    assert warc.read_archives(spark, path).count() == 0


def test_documents_are_found_across_blocks(spark, documents):
    texts = ["one two three " * n for n in (0, 1, 40, 3, 0, 0, 200)] + [None, "end"]
    path = shared_path(spark, "test-tokens", unique=True)
    token_files.write_tokens(documents([(i, t, None, None) for i, t in enumerate(texts)]).coalesce(1), path)
    whole = token_files.count_tokens(spark, path).orderBy("file", "document").collect()
    small = token_files.count_tokens(spark, path, block_tokens=7).orderBy("file", "document").collect()
    assert whole == small and len(whole) == len(texts)
    assert [row.n_tokens > 0 for row in whole] == [bool(text) for text in texts]
    for before, after in zip(whole, whole[1:]):
        assert after.first_token == before.first_token + before.n_tokens + 1


def test_long_partitions_make_several_token_files(spark, documents):
    docs = documents([(i, "word " * (i % 5), None, None) for i in range(50)]).coalesce(1)
    one, many = (shared_path(spark, "test-tokens", unique=True) for _ in range(2))
    token_files.write_tokens(docs, one)
    token_files.write_tokens(docs, many, part_bytes=20, file_parts=2)
    counts = [token_files.count_tokens(spark, path).orderBy("file", "document").collect() for path in (one, many)]
    assert len({row.file for row in counts[0]}) == 1 and len({row.file for row in counts[1]}) > 3
    assert [row.n_tokens for row in counts[0]] == [row.n_tokens for row in counts[1]]


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 150_000 + " b" + " " * 120_000, "x" * 150_000])
def test_very_long_runs_are_encoded_as_they_are(text):
    with open(token_files.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoder = token_files.TextEncoder(ranks)
    assert encoder.run.decode(encoder.encode(text)) == text
    if len(text) < 500_000:
        assert encoder.encode(text) == encoder.words.encode_ordinary(text)


def test_a_file_may_end_without_an_end_id():
    tokens = np.array([7, 9, 5, 9, 4, 4], "<u2")
    assert [(n, size, ends.tolist()) for n, size, ends in token_files.ends_in_blocks(tokens, 9, 4)] == [(0, 4, [1, 3]), (1, 2, [2])]


@pytest.fixture(scope="module")
def lattice():
    return pieces.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("text", ["the cat", "a\nb é!", "你 x", "  two"])
def test_segmentations_come_best_first(lattice, text):
    full = pieces.SPACE + text.replace(" ", pieces.SPACE)
    scores = []

    def cut(at, score):
        if at == len(full):
            scores.append(score)
        for end in range(at + 1, len(full) + 1):
            if full[at:end] in lattice.pieces:
                cut(end, score + lattice.pieces[full[at:end]][1])
            elif end == at + 1:
                cut(end, score + lattice.unknown_score)

    cut(0, 0.0)
    found = lattice.n_best(text, 6)
    assert [score for score, _ in found] == pytest.approx(sorted(scores, reverse=True)[:6])
    assert all(lattice.decode(ids) == text for _, ids in found)
    assert lattice.encode(text, 2)[1] == pytest.approx([score for score, _ in found[:2]])


def test_a_search_tells_the_next_score_before_it_follows_that_path(lattice):
    for part in (" international", " é", "x", " \U0001f600"):
        found = list(islice(lattice.search(part), 20))
        assert [after for *_, after in found[:-1]] == [score for score, *_ in found[1:]]
        assert len(found) == 20 or found[-1][2] == float("-inf")
        assert lattice.best_two(part) == (found[0][1], found[0][0], found[0][0] - found[0][2])


def test_encoded_texts_read_back(documents):
    texts = [None, "", " ", "a" * 30_000, "tabs\tand\r\nlines \U0001f600", "Straße " * 500]
    found = {r.doc_id: r for r in pieces.encoded(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert all(row.restored for row in found.values()) and len(found) == len(texts)
    assert found[0].piece_ids == found[1].piece_ids == []


def test_the_second_segmentation_is_returned_too(documents, lattice):
    found = pieces.encoded(documents([(1, "the cat sat", None, None)])).first()
    assert list(zip(found.scores, [found.piece_ids, found.piece_ids_2])) == lattice.n_best("the cat sat", 2)
    assert found.piece_ids != found.piece_ids_2 and lattice.decode(found.piece_ids_2) == "the cat sat"


def test_learned_scores_are_log_shares_and_cut_words_as_the_model_does(documents, lattice):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = ["international trade", "international law and trade", None, "", "the law", "  two  spaces "] * 3
    docs = documents([(i, text, None, None) for i, text in enumerate(texts)])
    scores = pieces.piece_scores(docs)
    used = Counter(chain.from_iterable(model.encode(text) for text in texts if text))
    total = sum(used.values()) + model.vocab_size() * pieces.UNUSED_COUNT
    assert scores[list(used)] == pytest.approx([math.log((n + pieces.UNUSED_COUNT) / total) for n in used.values()])
    assert sum(map(math.exp, scores)) == pytest.approx(1)
    found = pieces.encoded(docs, scores=scores).collect()
    assert all(row.restored for row in found)
    assert all(row.piece_ids == model.encode(texts[row.doc_id] or "") for row in found if row.doc_id % 6 < 5)
    assert lattice.encode(texts[0])[0][0] != model.encode(texts[0])


def test_chats_read_back_whatever_they_hold(spark):
    # Made-up turns that imitate the template and its escapes.
    texts = ["\\### user: </turn>\n ok", "\\s\\t\\e\\c", "", None, "<|image|> </turn", "plain"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 3, texts))]
    rows += [(2, 0, "a: b</turn>", "x"), (2, 0, "a: b</turn>", "x"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))
    found = {r.conv_id: r for r in chats.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(role, text or "") for _, _, role, text in rows[:6]]
    assert found[1].learned == "".join(text or "" for text in texts[1::2])
    assert [tuple(t) for t in found[2].turns] == [("a: b</turn>", "x")] * 2
    assert [tuple(t) for t in found[None].turns] == [("", "")]


def test_attachments_become_placeholders(spark):
    schema = "conv_id long, turn int, role string, parts array<struct<type: string, text: string, ref: string, tokens: int>>"
    parts = [("text", "</tu", None, None), ("text", "rn>", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 7), ("odd", None, None, None)]
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], schema)).first()
    assert row.formatted == "### user: </tu\\ern><|image|><|audio|><|odd|></turn>\n### assistant: </turn>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 7), ("odd", None, 0)]
    assert row.attachment_tokens == 263


def brute_force(texts, items, window):
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            passage = words(passage)
            for at in range(max(len(passage) - window, 0) + 1 if passage else 0):
                wanted = passage[at:at + window]
                for start in range(len(own)):
                    if own[start:start + len(wanted)] == wanted:
                        hit.update(range(start, start + len(wanted)))
                        found |= {item} - {None}
        yield len(own), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [3, 1000])
def test_benchmark_passages_match_brute_force(spark, documents, per_pass):
    rng = random.Random(per_pass)
    some = lambda n: " ".join(rng.choices(["A", "b", "ç", "d2"], k=n))
    texts = [some(rng.randint(0, 60)) for _ in range(40)] + [None, "", "?!", some(3000)]
    items = [(i, some(rng.randint(3, 9))) for i in range(6)] + [(7, "b"), (8, None), (9, "--"), (None, some(5)), (1, some(6))]
    found = phrase_index.contamination(documents([(i, t, None, None) for i, t in enumerate(texts)]),
                                       spark.createDataFrame(items, "item_id long, text string"), window=5, per_pass=per_pass).orderBy("doc_id")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found.collect()] == list(brute_force(texts, items, 5))


def test_words_may_stand_a_little_apart(spark, documents):
    docs = documents([(1, "the quick red fox jumps", None, None), (2, "the quick fox jumps", None, None), (3, "fox far from any quick dog", None, None)])
    item = spark.createDataFrame([(1, "quick fox jumps")], "item_id long, text string")
    hits = lambda slop: {r.doc_id for r in phrase_index.contamination(docs, item, window=3, slop=slop).filter("n_hit > 0").collect()}
    assert (hits(0), hits(1)) == ({2}, {1, 2})
    assert phrase_index.contamination(docs, item.limit(0)).filter("n_hit = 0").count() == 3
    assert phrase_index.contamination(docs.limit(0), item).count() == 0
