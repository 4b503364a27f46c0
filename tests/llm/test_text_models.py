"""Language identification, the language model and fingerprints on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, maxent, sketches

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["sch", "ür", "ge", "nd"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(documents):
    rng = random.Random(1)
    return documents([(i, sentence(rng, lang, 60), lang, "s") for i in range(60) for lang in SYLLABLES])


def test_languages_of_unseen_and_odd_texts(documents, labelled):
    rng = random.Random(2)
    models = language.train(labelled.unionByName(documents([(1, None, "xa", "s"), (2, "words", None, "s")])))
    rows = [(i, sentence(rng, lang, 5 + i), lang, "s") for i, lang in enumerate(["xa", "yb"] * 10)]
    rows += [(90, None, "xa", "s"), (91, "", "xa", "s"), (92, "12 + 3!", "xa", "s"), (93, "qwxz jjqv " * 30, "xa", "s")]
    docs = documents(rows)
    found = docs.select("*", language.identified(models, docs, F.col("text")).alias("found")).collect()
    for row in found:
        assert 0 <= row.found.score <= 1
        if row.doc_id < 90:
            assert (row.found.language, row.found.accepted) == (row.lang, True)
        elif row.doc_id < 93:
            assert tuple(row.found) == ("und", 0.0, False)
        else:
            assert not row.found.accepted


def test_probabilities_after_a_context_sum_to_one():
    packed, counts = np.unique(language.sequences("abracadabra abba " * 3), return_counts=True)
    levels = language.kneser_ney(packed, counts)
    for context in (packed[3] >> np.uint64(16), np.uint64(5)):
        every = (np.uint64(context) << np.uint64(16)) + np.arange(1 << 16, dtype=np.uint64)
        assert np.exp(language.log_probs(levels, every)).sum() == pytest.approx(1)


def test_rare_sequences_keep_their_share_when_a_model_lists_few(documents, labelled, monkeypatch):
    texts = [row.text for row in labelled.filter("lang = 'xa'").collect()]
    packed, counts = np.unique(np.concatenate([language.sequences(text) for text in texts]), return_counts=True)
    whole = language.kneser_ney(packed, counts)
    monkeypatch.setattr(language, "LEAST_SHARE", 2.0**-7)
    short = language.train(labelled.filter("lang = 'xa'"))
    assert len(short.levels[-1].keys) < len(packed) / 2
    for context in np.unique(packed >> np.uint64(16))[::9]:
        every = (context << np.uint64(16)) + np.arange(1 << 16, dtype=np.uint64)
        assert np.exp(language.log_probs(short.levels, every).astype(float)).sum() == pytest.approx(1, abs=1e-3)
    listed = np.isin(packed, short.levels[-1].keys)
    lost = (language.log_probs(whole, packed) - language.log_probs(short.levels, packed)[:, 0]) / np.log(2)
    assert np.abs(lost[listed]).max() < 0.5
    assert np.average(lost[~listed], weights=counts[~listed]) < 3
    assert all(short.identify(text)[2] for text in texts)


def test_no_labels_means_no_language(documents):
    docs = documents([(1, "text", None, "s")])
    models = language.train(docs)
    assert docs.select(language.identified(models, docs, F.col("text"))).first()[0].language == "und"


def test_base_scores_are_exact_and_the_model_beats_them(documents, labelled):
    rng = random.Random(3)
    model, counts = maxent.train(labelled)
    texts = [sentence(rng, lang, 80) for lang in ["xa", "yb"] * 5] + ["never seen at all", "", None, "KA ka"]
    docs = documents([(i, text, None, None) for i, text in enumerate(texts)])
    seen = Counter(word for row in labelled.collect() for word in [*row.text.encode().lower().split(), b"\n"])
    total, distinct = sum(seen.values()), len(seen)
    for row in maxent.scored(docs, model, counts).collect():
        words = [*(texts[row.doc_id] or "").encode().lower().split(), b"\n"]
        expected = sum(math.log10((seen[word] + 0.1) / (total + 0.1 * (distinct + 1))) for word in words)
        assert row.base_score == pytest.approx(expected)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(word in seen for word in words), total)
        if row.doc_id < 10:
            assert row.score > row.base_score
    assert maxent.scored(docs.limit(0), model, counts).count() == 0
    empty, none = maxent.train(labelled.limit(0))
    assert maxent.scored(docs, empty, none).first().base_score == 0


def test_probabilities_of_all_words_after_a_history_sum_to_one():
    rng = np.random.default_rng(3)
    words, n = rng.integers(10, 2**63, 400).astype(np.uint64), rng.integers(1, 50, 400)
    classes = rng.integers(1, maxent.BRANCHES, 400)
    model = maxent.new_model(words, n, classes, int(n.sum()), 400, np.zeros(maxent.BRANCHES**2))
    model.weights[:] = rng.normal(size=model.weights.shape)
    tops = np.arange(maxent.BRANCHES)
    for text in (words[:4], words[7:9], words[:1]):  # what follows the words before the last one
        key = maxent.histories(model.find(text)[1], text, np.array([0, len(text)]))[-1:]

        def follow(met):
            rows = maxent.weight_rows(np.repeat(key, len(met), axis=0), met, len(model.weights))
            return maxent.branch_probabilities(model, model.weights, rows, met).astype(float)

        leaves = (follow(np.zeros(1, np.int64)).T * follow(1 + tops)).ravel()
        own = (n + maxent.SMOOTHING) / model.leaf_mass[maxent.branches(classes, words, 2)[2]]
        seen = leaves[maxent.branches(classes, words, 2)[2]] * own
        unseen = leaves * maxent.SMOOTHING / model.leaf_mass
        assert seen.sum() + unseen.sum() == pytest.approx(1, abs=1e-5)


def test_the_tree_and_its_weights_grow_with_the_vocabulary():
    assert [maxent.tree_depth(distinct) for distinct in (0, 10**5, 10**7, 10**10)] == [2, 2, 3, 4]
    assert maxent.table_rows(8 * 10**6) == 2 * maxent.table_rows(10**6)


def test_groups_of_any_size_are_added_up():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(50, 4)).astype(np.float32)
    for sizes in ([1], [1, 1], [2, 1, 3], [4, 1, 300, 2, 5, 3]):
        order, begin = rng.integers(0, 50, sum(sizes)), np.cumsum([0, *sizes[:-1]])
        expected = [rows[part].sum(axis=0) for part in np.split(order, begin[1:])]
        assert maxent.sums_of_groups(rows, order, begin) == pytest.approx(np.array(expected), abs=1e-4)


def test_histories_stop_at_the_start_of_a_text():
    rng = np.random.default_rng(4)
    words, classes = rng.integers(10, 2**63, 12).astype(np.uint64), rng.integers(0, 9, 12)
    together = maxent.histories(classes, words, np.array([0, 5, 12]))
    assert (together[5:] == maxent.histories(classes[5:], words[5:], np.array([0, 7]))).all()


def test_fingerprints_estimate_containment():
    rng = random.Random(5)
    words = [f"w{rng.random()}" for _ in range(6000)]
    whole, part, other = " ".join(words), " ".join(words[:1500]), " ".join(f"v{i}" for i in range(3000))
    a, b, c = sketches.fingerprints([whole, part, other])
    assert sketches.containment(a, b) == pytest.approx(1, abs=0.05)
    assert sketches.containment(a, c) == 0
    assert len(a) / len(b) == pytest.approx(4, rel=0.3)
    first, second = sketches.fingerprints([" ".join(words[:3004]), " ".join(words[3000:])])
    assert sketches.merged([first, second]) == a


def test_half_copied_short_texts_are_alike():
    for size in range(12, 60):
        words = [f"w{size}.{place}" for place in range(size)]
        edited = words[:size // 2] + [f"v{size}.{place}" for place in range(size - size // 2)]
        whole, half = sketches.fingerprints([" ".join(words), " ".join(edited)])
        assert sketches.containment(whole, half) == pytest.approx((size // 2 - 4) / (size - 4))


def test_fingerprints_of_odd_texts():
    null, empty, one, upper, blank = sketches.fingerprints([None, "", "one", "ONE", " \t\n"])
    assert null == empty == blank == "" and one == upper != ""
    assert sketches.containment(null, empty) == 1 and sketches.containment(null, one) == 0


def test_marks_alone_are_no_letters():
    assert not any(map(language.has_letters, [None, "", "12 -!", "\u0301\u0302 \u0903"]))
    assert language.has_letters("1\u0301é") and language.has_letters("你")
