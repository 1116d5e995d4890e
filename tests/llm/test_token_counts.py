"""Token counts equal those of the tokenizer library, whole or chunk by chunk."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from restock.llm.token_counts import compiled, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")

ODD = ["", " ", "\n\n x", "a" * 5000, "don't we'll 's's ''s", "x  \t\n y   ", "é漢字 🙂🙂 ñandú", "a<|endoftext|> b<|endoftext|>",
       "12345 6,789.00", "THE!! END??###", "   z", "=" * 300 + " token = \"5aad00\"", "ab " * 4000]


@pytest.fixture(scope="module")
def spec():
    with open(PATH, encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"]), max_size=80),
                 st.text("ab eth'nsr \n.1", max_size=120)), st.integers(1, 9))
def test_counts_equal_the_library(spec, library, text, size):
    counter = compiled(spec)
    assert counter.count(text) == library(text)
    chunks = [text[i:i + size] for i in range(0, len(text), size)] or [""]
    assert counter.total([counter.state_map(c) for c in chunks]) == library(text)


def test_state_maps_keep_only_the_ends_of_a_chunk(spec, library):
    head, n, tail = compiled(spec).state_map("ing " + "many words " * 1000 + "to rea")
    assert (head, tail) == ("ing", " rea")
    assert n == library(" " + "many words " * 1000 + "to")


def test_table_of_odd_rows(spark, spec, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(0, "", "x"), (50, None, None), (12, ODD[12], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    for chunk_chars in (1 << 18, 64):
        got = count_tokens(docs, spec, chunk_chars=chunk_chars).collect()
        assert sorted(map(tuple, got)) == sorted((i, len((t or "").encode()), library(t or "")) for i, t, _ in rows)
    assert count_tokens(docs.limit(0), spec).count() == 0


@pytest.mark.parametrize("words", ["много разных слов ", "πολλές λέξεις, ", "كلمات كثيرة ", "天地玄黃，宇宙洪荒。", "たくさんの言葉、", "cut! at? "])
def test_chunks_of_any_script_keep_only_short_ends(spec, library, words):
    text = words * 2000
    head, n, tail = compiled(spec).state_map(text)
    assert len(head) < 30 and len(tail) < 30 and n > 2000
    chunks = [text[i:i + 997] for i in range(0, len(text), 997)]
    assert compiled(spec).total([compiled(spec).state_map(c) for c in chunks]) == library(text)
