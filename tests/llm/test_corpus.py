"""Packing, decontamination, fingerprints, languages, scores and licences on small invented corpora."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.llm.decontamination import find_contained_items
from restock.llm.language_id import identify_languages, learn_profiles
from restock.llm.licenses import TEXTS, find_licenses, full_texts, known_licenses
from restock.llm.lm_scoring import count_trigrams, score_documents
from restock.llm.packing import bucket_edges, pack_batches
from restock.llm.queries import target_likeness
from restock.llm.winnowing import fingerprint_edits

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("seed", range(8))
def test_bucket_edges_are_optimal(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(1, 60), 9, replace=False))
    counts, buckets = rng.integers(1, 20, 9), int(rng.integers(1, 6))

    def padding(edges):
        return sum(n * (min(e for e in edges if e >= x) - x) for x, n in zip(lengths, counts))

    best = min(padding([*c, lengths[-1]]) for k in range(buckets) for c in combinations(lengths[:-1], k))
    edges = bucket_edges(lengths, counts, buckets)
    assert len(edges) <= buckets and padding(edges) == best


def test_batches_hold_every_token_within_budget(spark):
    rows = [(i, n) for i, n in enumerate([None, 0, -1, 1, 250, 100, 100, *range(1, 400, 7)])] + [(4, 250)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int")
    got = pack_batches(docs, "n_tokens", max_tokens=100, batch_tokens=400, buckets=4).toPandas()
    assert got["n_tokens"].sum() == sum(max(n or 0, 0) for _, n in rows)
    empty = got[got["padded_tokens"].isna()]
    assert sorted(empty["doc_id"]) == [0, 1, 2] and empty["batch"].isna().all()
    assert (got["n_tokens"] <= got["padded_tokens"].fillna(100)).all() and got["n_tokens"].max() == 100
    for edge, rows_in in got.dropna().groupby("padded_tokens"):
        sizes = rows_in.groupby("batch").size().sort_index().tolist()
        assert all(s == 400 // edge for s in sizes[:-1]) and sizes[-1] <= 400 // edge
        assert sorted(rows_in["batch"].unique()) == list(range(len(sizes)))
    assert pack_batches(docs.limit(0), "n_tokens").count() == 0


def test_contained_items_match_brute_force(spark):
    rng = random.Random(1)
    words = [a + b for a in "bdfgklmnprst" for b in "aeiou"]

    def prose(n):
        return rng.choices(words, k=n)

    items = [(i, prose(rng.randint(6, 60))) for i in range(30)] + [(30, ["ba", "be"]), (31, []), (32, ["the"] * 20)]
    docs = []
    for i in range(120):
        text = prose(rng.randint(0, 400))
        item = rng.choice(items)[1]
        part = item[:max(1, int(len(item) * rng.choice([0.5, 0.8, 0.9, 1])))]
        at = rng.randint(0, len(text))
        docs.append((i, text[:at] + part + text[at:]))
    docs += [(200, ["ba", "be"]), (201, ["the"] * 50), (202, [])]

    def share(text, item):
        k = min(5, len(item))  # shorter items are one shingle of their own words
        own, held = ({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} for w in (item, text))
        return len(own & held) / len(own)

    expected = {(d, i): share(t, x) for d, t in docs for i, x in items if x and share(t, x) >= 0.8 - 1e-9}
    assert len(expected) > 40
    doc_rows = spark.createDataFrame([(d, ", ".join(t).title(), 0) for d, t in docs] + [(300, None, 0), (200, "Ba be", 0)], DOCS + ", item int")
    item_rows = spark.createDataFrame([(i, " ".join(x)) for i, x in items] + [(40, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_contained_items(doc_rows, item_rows).collect()}
    assert got == pytest.approx(expected)
    assert find_contained_items(doc_rows.limit(0), item_rows).count() == 0
    assert find_contained_items(doc_rows, item_rows.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    texts = {i * i * 37 + 5: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 30))) for _ in range(rng.randint(0, 60))) for i in range(70)}
    texts |= {7: None, 8: "", 9: "one", 10 ** 15: "x" * 500, 11: "same words in both of these", 12: "same words in both of these"}
    got = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame([(*x, 0) for x in texts.items()], DOCS + ", n_chars int")).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) or edited != text
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        shared = re.findall(r"\S{1,16}", text[:len(text) - half])[:-1]
        if len(shared) >= 6:
            assert got[i].near_edited > 0
    assert got[11].fingerprint == got[12].fingerprint and got[11].near_next == 1
    single = fingerprint_edits(spark.createDataFrame([(1, "a b c d")], DOCS)).first()
    assert single.near_next == 1
    assert fingerprint_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_passages_without_spaces_match_at_any_offset(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏", k=200))
    rows = [(i, "".join(rng.choices("abcdefgh", k=i)) + passage) for i in range(18)]
    got = fingerprint_edits(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert min(r.near_next for r in got) > 0.7


def test_languages_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = docs.where("doc_id % 3 = 0")
    profiles = learn_profiles(docs.where("doc_id % 3 != 0"))
    found = identify_languages(held_out, profiles).join(docs, "doc_id").toPandas()
    assert len(found) == held_out.count() and (found["lang"] == found["lang_pred"]).mean() > 0.98
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, "漢字", 0), (4, "漢字", 0)], DOCS + ", score int")
    got = [(r.doc_id, r.lang_pred == "und", r.score) for r in identify_languages(odd, profiles).orderBy("doc_id").collect()]
    assert got == [(1, True, 0), (2, True, 0), (3, True, 0), (4, False, 0), (4, False, 0)]
    assert [r.lang_pred for r in identify_languages(odd, profiles.limit(0)).collect()] == ["und"] * 5


def test_target_like_text_scores_lower(spark):
    rng = random.Random(8)
    good = ["".join(rng.choices("aeio nrst", k=300)) for _ in range(80)]
    bad = ["".join(rng.choices("XQZ#$% 01", k=300)) for _ in range(80)]
    rows = [(i, t, True if i < 40 else None) for i, t in enumerate(good)] + [(100 + i, t, False) for i, t in enumerate(bad)]
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", True), (502, "é", None)], DOCS + ", good boolean")
    counts = count_trigrams(docs, "good")
    got = {r.doc_id: r for r in score_documents(docs, counts).collect()}
    assert max(got[i].score for i in range(40, 80)) < min(got[100 + i].score for i in range(80))
    assert got[500].score is None and got[501].score is None and got[501].n_bytes == 0 and got[502].n_bytes == 2
    assert score_documents(docs, counts.limit(0)).where("score = 0").count() == 161


def test_every_good_document_counts_for_the_target(spark, scratch):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "sha2(string(doc_id), 256) AS text").write.parquet(f"{scratch}/documents.parquet")
    ids.selectExpr("doc_id", "1 AS quality").union(ids.selectExpr("doc_id", "1")).write.parquet(f"{scratch}/labels.parquet")
    got = target_likeness(spark, scratch)
    assert got.count() == 20_000 and got.where("score != 0").count() == 0


def test_byte_model_is_a_distribution():
    from restock.llm.lm_scoring import _losses
    codes = np.array([97 << 16 | 98 << 8 | 99, 97 << 16 | 98 << 8 | 100, 98 << 16 | 99 << 8 | 97])
    seen, pair, context = _losses(codes, np.array([3.0, 1.0, 2.0]))
    after = {int(c & 0xFF): p for c, p in zip(codes[:2], np.exp(-seen[:2]))}
    total = sum(after.get(b, np.exp(-(pair[98, b] + context[97 << 8 | 98]))) for b in range(256))
    assert total == pytest.approx(1)


def test_licences_in_any_spelling(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + TEXTS["MIT"].upper().replace(",", " ;").replace("\n", "  \n")
    rows = [(1, "Some prose.\nlicensed under the apache licence, version 2.0\nMore."), (2, mit), (3, "Released under the MIT License. Not alone."),
            (4, None), (5, ""), (6, "MIT License (MIT)"), (7, "This work is LICENSED under CC-BY-NC 4.0!\n" * 2)]
    found = find_licenses(spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", license string"), known_licenses(spark))
    assert sorted(map(tuple, found.collect())) == [(1, "Apache-2.0", False, 1), (2, "MIT", True, 0), (7, "CC-BY-NC-4.0", False, 2)]
    assert find_licenses(spark.createDataFrame([], DOCS), known_licenses(spark)).count() == 0


def test_whole_licence_texts(spark):
    texts = full_texts()
    assert {"Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0",
            "CC-BY-SA-4.0"} <= set(texts)
    rows = [(name, "\n\n" + " \r\n".join(text.upper().split("\n"))) for name, text in texts.items()]
    bsd = "Copyright (c) 2021, Someone\nAll rights reserved.\n\n" + TEXTS["BSD-3-Clause"].partition("\n")[2]
    apache = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Someone")
    docs = spark.createDataFrame([*rows, ("bsd", bsd), ("apache", apache)], "doc_id string, text string")
    found = find_licenses(docs, known_licenses(spark)).where("whole_text")
    assert {r.doc_id: r.license for r in found.collect()} == {n: n for n in texts} | {"bsd": "BSD-3-Clause", "apache": "Apache-2.0"}


def test_licences_as_people_copy_them(spark):
    body = TEXTS["MIT"].partition("\n")[2]
    copied = {
        "no year": "MIT License\n\nCopyright (c) Meta Platforms, Inc. and affiliates.\n\n" + body,
        "title with name": "The MIT License (MIT)\n\nCopyright (c) 2015 Someone\n\n" + body,
        "sign only": "# MIT License\n© Someone\n" + body,
        "other line breaks": "The MIT License\n" + body.replace("\n", " ").replace("The above", "\nThe above").replace(
            "copyright notice and", "\ncopyright notice and"),
        "one word less": body.replace("free of charge", "free"),
    }
    docs = spark.createDataFrame(list(copied.items()), "doc_id string, text string")
    found = find_licenses(docs, known_licenses(spark)).where("whole_text").collect()
    assert {r.doc_id: r.license for r in found} == {name: "MIT" for name in copied if name != "one word less"}


def test_licences_match_brute_force(spark):
    """Known texts and single lines of a corpus, compared pair by pair as plain words."""
    rng = random.Random(6)
    names = {"A": "alpha terms apply to all files", "B": "beta terms, version 2", "C": "gamma\nterms on two lines"}
    lines = ["Alpha terms apply to ALL files!", "beta terms version 2", "gamma", "terms on two lines", "other prose here", ""]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 3)))) for i in range(80)]
    rows += [(i, text) for i, text in enumerate(names.values(), 100)] + rows[:3]

    def plain(text):
        return " ".join(re.findall(r"[a-z0-9]+", text.lower()))

    want = {}
    for i, text in rows:
        for name, known in names.items():
            n = sum(plain(line) == plain(known) for line in text.split("\n"))
            if n or plain(text) == plain(known):
                whole, before = want.get((i, name), (False, 0))
                want[i, name] = whole or plain(text) == plain(known), before + n
    known = known_licenses(spark, names).where(F.col("license").isin(*names))
    found = find_licenses(spark.createDataFrame(rows, DOCS), known).collect()
    assert {(r.doc_id, r.license): (r.whole_text, r.n_lines) for r in found} == want


def test_short_items_inside_long_documents(spark):
    items = spark.createDataFrame([(1, "blue moon"), (2, "One."), (3, "four words in all"), (4, "five words are in this"), (5, "")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "a " * 500 + "Blue, moon " + "b " * 500), (2, "blue a moon"), (3, "one"), (4, "FOUR words in all!"),
                                  (5, "words in all four"), (6, "so five words are in this text"), (7, None)], DOCS)
    found = find_contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1), (3, 2, 1), (4, 3, 1), (6, 4, 1)]


def test_languages_match_brute_force(spark):
    """Ranks and distances worked out by hand-made counting, ties included."""
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("ab ab ba", "x"), ("ba ca ab", "x"), ("cd dc cd", "y"), ("dd cc", "y")])]
    texts = ["ab cd", "dc", "zz", "ab", "ba ba cd", "ad", "AB-ab"]

    def ranked(parts, size):
        counts = Counter()
        for part in parts:
            padded = " " + " ".join(re.findall("[a-z]+", part.lower())) + " "
            counts.update(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i:i + n] != " ")
        def code(g):
            return sum(ord(c) << 21 * k for k, c in enumerate(reversed(g)))
        return sorted(counts, key=lambda g: (-counts[g], code(g)))[:size]

    size = 6
    profiles = {lang: ranked([t for _, t, own in rows if own == lang], size) for lang in "xy"}
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), DOCS), learn_profiles(docs, size=size), size=size)
    for r in found.collect():
        own = ranked([texts[r.doc_id]], size)
        away = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        assert r.lang_pred == best and r.score == pytest.approx(1 - away[best] / (size * len(own)))
