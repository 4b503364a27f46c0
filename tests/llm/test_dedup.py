"""Near duplicates, shared lines and connected components on small made-up rows."""

from __future__ import annotations

import random

import pytest
import xxhash

from starmart.llm import boilerplate, simhash
from starmart.llm.components import connected_components


def plain_simhash(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "one two", "A b C d e f a b c", "é ü ß " * 400, "x" * 50_000])
def test_fingerprint_matches_a_vote_bit_by_bit(text):
    assert simhash.simhash(text, 3) & (1 << 64) - 1 == plain_simhash(text, 3)


def test_linked_fingerprints_connect_exactly_the_near_ones(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << rng.randrange(64)
            value ^= 1 << rng.randrange(64) if rng.random() < 0.6 else 0
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    for distance in (0, 1, 2):
        links = simhash.linked_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "simhash long"), distance)
        roots = {row.node: row.root for row in connected_components(links).collect()}
        parent = {v: v for v in values}

        def top(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance:
                    parent[top(a)] = top(b)
        groups, found = {}, {}
        for v in values:
            groups.setdefault(top(v), set()).add(v)
            found.setdefault(roots.get(signed(v), signed(v)), set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)] + [(100, 100), (150, 100)]
    edges = spark.createDataFrame(chain + star, "a long, b long")
    roots = {row.node: row.root for row in connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 160), 100)}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents([(5, text, "en", "a"), (3, text.upper(), None, None), (3, text, "en", "b"), (7, None, "en", "a"),
                      (6, "", None, None), (None, text, "en", "a"), (9, "something else entirely", "en", "a")])
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 3), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shared_lines_go_but_one_text_keeps_them(documents):
    rows = [(i, f"Own line {i}\n  Accept cookies\n\nfew sites {i % 2}", "en", f"site{i}") for i in range(12)]
    rows += [(50, None, "en", "site1"), (51, "", None, None), (52, "Accept cookies", "en", None), (52, "Accept cookies", "en", None)]
    found = boilerplate.without_shared_lines(documents(rows), min_sites=7)
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "removed_lines"]
    texts = found.collect()
    assert len(texts) == len(rows)
    keepers = {r.text for r in texts if r.text and "Accept" in r.text}
    assert len(keepers) == 1
    for r in texts:
        if r.doc_id < 12:
            assert f"Own line {r.doc_id}" in r.text and f"\n\nfew sites {r.doc_id % 2}" in r.text
    assert [r.text for r in texts if r.doc_id == 50] == [None]


def test_lines_near_the_threshold_are_counted_exactly(documents):
    rows = [(site, "nine\nten" if site < 9 else "ten", "en", f"s{site}") for site in range(10)]
    shared = boilerplate.shared_lines(documents(rows), min_sites=10)
    expected = documents([(0, "ten", "", "")]).select(boilerplate.line_hash(boilerplate.F.col("text"))).first()[0]
    assert [row.line for row in shared.collect()] == [expected]
