"""Alignment of two tokenizers' tokens on the same texts, and how often their tokens stand for each other.

A byte-level BPE vocabulary A and a SentencePiece vocabulary B both mark the
space before a word. A text is tokenised whole by both. Wherever a marked token
of A and one of B start at the same byte, the tokens before them end together,
so the text is cut there into small windows of token ids. The same few windows
come back all over a corpus, so each is aligned once and then remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restock.llm.token_counts import byte_values

# The byte-level split of words; possessive, so that long runs need no backtracking.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Longer runs of white space overflow the stack of the fast encoder; the tokenizer's own library reads those texts.
WIDE_SPACE = regex.compile(r"\s{2000}")
SPACE_MARK = "▁"

MAX_WINDOWS = 150_000  # a Python worker remembers up to twice as many windows, about 150 MB
MAX_TOKENS = 64  # longer windows hardly come back
DOCS_PER_BATCH = 256

LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the windows aligned so far."""

    def __init__(self, spec_a: str, model_b: bytes):
        spec = json.loads(spec_a)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("the first vocabulary must be byte-level and without a normaliser")
        added = {t["content"] for t in spec.get("added_tokens", [])}
        byte_of = byte_values()
        vocab = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.text_a = {i: t for t, i in vocab.items()}
        self.slow_a = Tokenizer.from_str(spec_a)
        self.slow_a.encode_special_tokens = True
        # Ranks are ids: byte-level vocabularies number their tokens in the order of the merges that make them.
        self.fast_a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=vocab, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.text_b = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(SPACE_MARK, " ").encode() for p, is_byte in pieces]
        ids_a, ids_b = range(max(self.text_a) + 1), range(len(self.text_b))
        self.bytes_a, self.bytes_b = [len(self.text_a.get(i, b"")) for i in ids_a], [len(t) for t in self.text_b]
        self.size_a, self.size_b = np.array(self.bytes_a), np.array(self.bytes_b)
        self.space_a = np.array([self.text_a.get(i, b"").startswith(b" ") for i in ids_a])
        self.space_b = np.array([t.startswith(b" ") for t in self.text_b])
        # Each id as it is written at the start of its part of a group, and after others.
        self.first_a, self.later_a = [f";{i}" for i in ids_a], [f",{i}" for i in ids_a]
        self.first_b, self.later_b = [f"|{i}" for i in ids_b], [f",{i}" for i in ids_b]
        self.known: dict[bytes, tuple[str, tuple[int, ...]]] = {}
        self.older: dict[bytes, tuple[str, tuple[int, ...]]] = {}

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of A and B for a whole text with a space before it; none if either does not give the text back."""
        spaced = " " + text
        a = (self.slow_a.encode(spaced, add_special_tokens=False).ids if WIDE_SPACE.search(spaced)
             else self.fast_a.encode_ordinary(spaced))
        b = self.b.encode(text, num_threads=1)
        # A writes bytes and has no normaliser, so only B can lose any.
        return (a, b) if b"".join(map(self.text_b.__getitem__, b)) == spaced.encode() else ([], [])

    def _window(self, a: list[int], b: list[int]) -> tuple[str, tuple[int, ...]]:
        """Groups of a window as text, each after a semicolon, and a code for the two tokens that end each of them."""
        bytes_a, bytes_b, first_b, later_b = self.bytes_a, self.bytes_b, self.first_b, self.later_b
        text, of_b, links, ahead, names_a, rest = "", "", [], 0, self.first_a, iter(b)
        for token in a:
            text += names_a[token]
            names_a = self.later_a
            ahead += bytes_a[token]  # how far the tokens of a reach beyond those of b
            while ahead > 0:
                last = next(rest)
                of_b += (later_b if of_b else first_b)[last]
                ahead -= bytes_b[last]
            if not ahead:
                text += of_b
                links.append(token << 32 | last)
                of_b, names_a = "", self.first_a
        return text, tuple(links)

    def _anchors(self, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in both lists at which tokens marked with a space start at the same byte, and both ends."""
        sizes_a, sizes_b = self.size_a[ids_a], self.size_b[ids_b]
        at_a, at_b = np.flatnonzero(self.space_a[ids_a]), np.flatnonzero(self.space_b[ids_b])
        start_a, start_b = (sizes_a.cumsum() - sizes_a)[at_a], (sizes_b.cumsum() - sizes_b)[at_b]
        place = np.searchsorted(start_b, start_a).clip(max=len(start_b) - 1)
        shared = start_b[place] == start_a
        return np.append(at_a[shared], len(ids_a)), np.append(at_b[place[shared]], len(ids_b))

    def align(self, text: str | None) -> tuple[int, int, str, list[int]]:
        """Number of A and B tokens, groups as text, and the code of every link."""
        a, b = self.encode(text) if text else ([], [])
        if not a:
            return 0, 0, "", []
        ids_a, ids_b = np.array(a, np.int32), np.array(b, np.int32)
        cuts_a, cuts_b = self._anchors(ids_a, ids_b)
        # A window's key is the bytes of its ids, those of B negated: all windows are laid out in a row and cut apart.
        row = np.empty(len(a) + len(b), np.int32)
        row[np.arange(len(a)) + cuts_b[:-1].repeat(np.diff(cuts_a))] = ids_a
        row[np.arange(len(b)) + cuts_a[1:].repeat(np.diff(cuts_b))] = ~ids_b
        packed, ends = row.tobytes(), (row.itemsize * (cuts_a + cuts_b)).tolist()
        keys = list(map(packed.__getitem__, map(slice, ends, ends[1:])))
        cuts_a, cuts_b = cuts_a.tolist(), cuts_b.tolist()
        windows = list(map(self.known.get, keys))
        for w in [w for w, found in enumerate(windows) if found is None]:
            i, j, k, m = cuts_a[w], cuts_a[w + 1], cuts_b[w], cuts_b[w + 1]
            windows[w] = self.older.get(keys[w]) or self._window(a[i:j], b[k:m])
            if j - i + m - k <= MAX_TOKENS:
                self.known[keys[w]] = windows[w]
        if len(self.known) > MAX_WINDOWS:  # windows seen since the last time stay, others go
            self.older, self.known = self.known, {}
        return len(a), len(b), "".join([w[0] for w in windows])[1:], list(chain.from_iterable([w[1] for w in windows]))


@lru_cache(maxsize=1)
def aligner(spec_a: str, model_b: bytes) -> Aligner:
    """This process's aligner for two vocabularies, built once."""
    return Aligner(spec_a, model_b)


def align_tokens(docs: DataFrame, spec_a: str, model_b: bytes, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every text.

    ``spec_a`` is the content of a ``tokenizers`` JSON file of a byte-level BPE
    vocabulary, ``model_b`` that of a SentencePiece model. A reads a space and
    the text, B the text, before which it puts a space itself. ``groups`` lists
    ids between places where both end a token, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` counts the pairs of tokens that end together. Texts that are null
    or empty, or that a vocabulary does not give back byte by byte, have no
    tokens: zeros, '' and an empty list. Repeated rows stay, other columns are
    ignored, and an empty table gives an empty result.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(spec_a, model_b)
        for batch in batches:
            for part in (batch.slice(i, DOCS_PER_BATCH) for i in range(0, batch.num_rows, DOCS_PER_BATCH)):
                n_a, n_b, groups, links = zip(*map(tool.align, part.column(1).to_pylist()))
                pairs = [np.unique(np.array(codes, np.int64), return_counts=True) for codes in links]
                codes, times = np.concatenate([p for p, _ in pairs]), np.concatenate([n for _, n in pairs])
                values = pa.StructArray.from_arrays(
                    [pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)), pa.array(times.astype(np.int32))],
                    fields=list(LINKS.value_type))
                offsets = np.cumsum([0, *(len(p) for p, _ in pairs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array([len(codes) for codes in links], pa.int64()), pa.array(groups),
                     pa.ListArray.from_arrays(offsets, values)], names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
              "links array<struct<a: int, b: int, times: int>>")
    return rows.mapInArrow(aligned, schema).withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is its number of links in the whole table. ``count_sum`` adds
    the counts of a text's links; ``n_best`` is how many of them have the highest
    count of any pair with the same B token. ``aligned`` is read twice, so store it.

    The counts are sent to every executor. Of two tokens that end together one is
    a suffix of the other, so there are at most as many pairs as the tokens of both
    vocabularies have bytes: some hundred thousand, however large the corpus.
    """
    counts = (aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))).toArrow()
    a, b, n = (counts.column(c).to_numpy() for c in ("a", "b", "n"))
    codes = a.astype(np.int64) << 32 | b
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    order = codes.argsort()
    table = aligned.sparkSession.sparkContext.broadcast((codes[order], n[order], (n == highest[b])[order]))
    kept = [c for c in aligned.columns if c != "links"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, best = table.value
        for batch in batches:
            links = batch.column(batch.schema.get_field_index("links"))
            a, b, times = (f.to_numpy() for f in links.flatten().flatten())
            place = np.searchsorted(codes, a.astype(np.int64) << 32 | b)
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            sums = [np.concatenate(([0], np.cumsum(x)))[ends] for x in (times, times * best[place], times * n[place])]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                                              *(pa.array(np.diff(s).astype(np.int64)) for s in sums)],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(rated, f"{schema}, n_links long, n_best long, count_sum long")

