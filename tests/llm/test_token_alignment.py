"""Alignments and pair counts equal a plain alignment of whole token lists."""

import os
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from restock.llm.token_alignment import align_tokens, aligner, rate_links
from restock.llm.token_counts import byte_values

FOLDER = os.environ["TOKENIZER_DIR"]


def vocabularies():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def slow_alignment(text, a, b):
    """Ids of both whole texts, cut at every byte where both end a token."""
    byte_of = byte_values()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i1, j1 = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[i:i1], ids_b[j:j1]))
        i, j = i1, j1
    return ids_a, ids_b, groups


TEXTS = [None, "", " ", "  two  spaces ", "Hello world, it's 2024!", "naïve café — œuvre", "数字と漢字のテスト", "tab\tnew\nline\r\n",
         "emoji 😀👩‍👩‍👧", "<|endoftext|> and <s> </s> <0x41>", "already ▁marked", "\0 zero", "the the the cat", "a" * 300,
         "antidisestablishmentarianism floccinaucinihilipilification", "x" + " " * 5000 + "y", "word " * 3000]


def test_matches_plain_alignment(spark, data_dir):
    spec, model = vocabularies()
    a, b = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    real = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").limit(60).collect()
    texts = TEXTS + [r.text for r in real] + ["the the the cat"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    aligned = align_tokens(docs, spec, model).checkpoint()
    got = {r.doc_id: r for r in rate_links(aligned).collect()}
    want = {i: slow_alignment(t or "", a, b) for i, t in enumerate(texts)}
    pairs = {i: [(x[-1], y[-1]) for x, y in groups] for i, (_, _, groups) in want.items()}
    count = Counter(p for links in pairs.values() for p in links)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    for i, (ids_a, ids_b, groups) in want.items():
        r = got[i]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), len(groups), len(groups))
        assert r.count_sum == sum(count[p] for p in pairs[i])
        assert r.n_best == sum(count[p] == highest[p[1]] for p in pairs[i])
    assert got[TEXTS.index("already ▁marked")].n_a == 0


def test_more_windows_than_are_remembered(monkeypatch):
    tool = aligner(*vocabularies())
    text = " ".join(f"w{i}x{i * 7}" for i in range(300))
    whole = tool.align(text)
    monkeypatch.setattr("restock.llm.token_alignment.MAX_WINDOWS", 10)
    assert tool.align(text) == whole and not tool.known
    assert tool.align(text) == whole


def test_windows_are_remembered_by_the_bytes_of_their_ids():
    tool = aligner(*vocabularies())
    tool.known, tool.older = {}, {}
    a, b = tool.encode("cat antidisestablishmentarianism cat")
    tool.align("cat antidisestablishmentarianism cat")
    assert len(tool.known) == 2 and sum(map(len, tool.known)) == 4 * (len(a) - 1 + len(b) - 1)


def test_repeated_rows_and_empty_tables(spark):
    spec, model = vocabularies()
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "other")], "doc_id long, text string")
    rows = rate_links(align_tokens(docs, spec, model)).collect()
    assert len(rows) == 3 and sorted(r.count_sum for r in rows)[1:] == [4, 4]
    assert rate_links(align_tokens(docs.limit(0), spec, model)).count() == 0
