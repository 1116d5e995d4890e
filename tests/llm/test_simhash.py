"""Fingerprints and groups equal a brute-force search over all pairs."""

import random
import re

import xxhash

from restock.llm.components import connected_components
from restock.llm.simhash import link_fingerprints, near_duplicates


def slow_print(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    words = ["the", "Tion", "é,", "of it", "a", "END.", "x\x1fy"]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", *base]
    for t in base:  # near copies: one word changed at either end
        texts += [t + " again", "new " + t, t.upper(), t.replace(" ", "\n")]
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()}
    prints = {i: slow_print(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    roots = slow_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == roots


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {0, -1, -(1 << 63), (1 << 63) - 1, *(rng.getrandbits(63) for _ in range(20))}
    for p in list(prints):  # chains and dense groups, sign bit included
        for _ in range(6):
            p ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            prints.add(p)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    for bits in (0, 1, 2):
        links = link_fingerprints(frame, bits)
        found = {r.node: r.root for r in connected_components(links).collect()}
        expected = slow_roots(sorted(prints), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
        assert {p: found.get(p, p) for p in prints} == expected


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(500).selectExpr("id + 1 AS x", "id AS y")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0
