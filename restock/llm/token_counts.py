"""Exact token counts of byte-pair tokenizers through compiled finite-state transducers.

A tokenizer file becomes a deterministic transducer that reads one byte at a
time. Each transition is annotated with the change in the number of emitted
tokens, so the sum along a path is the token count of the word read, without
any merging at run time. States and transitions are compiled when a text first
needs them and kept in the Python worker, in tables of bounded size.

A long text is cut into chunks that are read in parallel. Wherever a space follows
a visible character, or punctuation a letter of a script without spaces, a new word
begins whatever came before, so all states meet there: a chunk's state map is the text before its first such place,
a count, and the text after its last one. Maps compose associatively, which
lets a prefix scan join them pairwise into the count of the whole text.
"""

from __future__ import annotations

import json

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The byte-level split of words, as its public pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes that byte-level vocabularies write as themselves; the others follow from code point 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]

# Bounds of a Python worker's tables; with both full it takes about 500 MB.
MAX_STATES = 200_000
MAX_PIECES = 500_000


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    rest = [b for b in range(256) if b not in PRINTABLE]
    return {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Counts the tokens of texts for one byte-level BPE tokenizer given as JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE tokenizers without a prefix space are supported")
        byte_of = byte_values()
        added = {t["content"] for t in spec.get("added_tokens", [])}
        self.token = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in added}
        self.text = {i: t for t, i in self.token.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {tuple(self.token[bytes(map(byte_of.__getitem__, side))] for side in pair): r
                     for r, pair in enumerate(pairs)}
        self.prefixes = {t[:k] for t in self.token for k in range(1, len(t))}
        self.words = regex.compile(WORDS)
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.adjacent: dict[tuple[int, int], bool] = {}
        self.known: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        """Start the state tables anew; state 0 is the start of a word."""
        self.states = [(b"", ((-1, 0),))]
        self.ids = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _merge(self, word: bytes) -> list[int]:
        """The tokenizer's merges applied to a short word, used only to compile transitions."""
        parts = [self.token[word[i:i + 1]] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[i:i + 2] = [self.token[self.text[parts[i]] + self.text[parts[i + 1]]]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can come right after ``before`` (-1: at the start) in an encoding."""
        found = self.adjacent.get((before, token))
        if found is None:
            if len(self.adjacent) > 4 * MAX_STATES:
                self.adjacent.clear()
            pair = [token] if before < 0 else [before, token]
            found = self.adjacent[before, token] = self._merge(b"".join(self.text[t] for t in pair)) == pair
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state and change in the token count.

        A state is the longest end of the input that a longer token could still
        start with and, for each place in it, the token that ends there with
        its count relative to the present one. The encoding of a prefix ends
        with the one token whose predecessor can stand before it.
        """
        tail, ends = self.states[state]
        tail += bytes([byte])
        token, more = next((self.token[tail[i:]], ends[i][1] + 1) for i in range(len(tail))
                           if tail[i:] in self.token and self._follows(ends[i][0], self.token[tail[i:]]))
        ends = (*ends, (token, more))
        cut = next(i for i in range(len(tail) + 1) if i == len(tail) or tail[i:] in self.prefixes)
        key = tail[cut:], tuple((t, n - more) for t, n in ends[cut:])
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        move = self.moves[state][byte] = self.ids[key], more
        return move

    def _read(self, text: str) -> int:
        """Run the transducer over every word of ``text``."""
        if len(self.states) > MAX_STATES:
            self._clear()
        total = 0
        for word in self.words.findall(text):
            state = 0
            for byte in word.encode("utf-8", "replace"):
                state, more = self.moves[state].get(byte) or self._compile(state, byte)
                total += more
        return total

    def _piece(self, piece: str) -> int:
        """Tokens of a space and ``piece``, remembered unless it is long."""
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        total = self._read(" " + piece)
        if len(piece) < 40:
            self.known[piece] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string counts as one token.

        A single space before other text always starts a word, so the pieces
        between spaces are counted one by one, most of them from memory.
        """
        if self.special and self.special.search(text):
            pieces = self.special.split(text)
            return len(pieces) - 1 + sum(map(self.count, filter(None, pieces)))
        if WIDE_SPACE.search(text):
            return self._read(text)
        first, *pieces = text.split(" ")
        known = self.known.get
        return self._read(first) + sum([known(p) or self._piece(p) for p in pieces])

    def state_map(self, chunk: str) -> tuple[str, int, str | None]:
        """(text before the first sure word start, tokens after it, text after the last one or None)."""
        first = SURE_START.search(chunk)
        if not first:
            return chunk, 0, None
        start, last = first.end() - 1, LAST_SURE_START.search(chunk).end() - 1
        return chunk[:start], self.count(chunk[start:last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The state map of two neighbouring chunks read as one."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def total(self, maps: list[tuple]) -> int:
        """Join neighbouring maps pairwise until one is left, and close both of its ends."""
        while len(maps) > 1:
            joined = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = joined + maps[2 * len(joined):]
        head, n, tail = maps[0]
        return self.count(head) + n + self.count(tail or "")


WIDE_SPACE = regex.compile(r" (?:[\s\x1c-\x1f]|\Z)")
# Words hold spaces only at their start. In scripts that have none, punctuation ends a word. Only Thai letters, kana,
# ideographs and Hangul that were always classed as letters count.
_SURE = r"[^\s\x1c-\x1f] |[\u0e01-\u0e30\u3041-\u3096\u30a1-\u30fa\u3400-\u4db5\u4e00-\u9fa5\uac00-\ud7a3][,.!?:;、。，．！？：；「」『』（）]"
SURE_START = regex.compile(_SURE)
LAST_SURE_START = regex.compile(f"(?r){_SURE}")
_compiled: dict[str, Transducer] = {}


def compiled(spec: str) -> Transducer:
    """This process's transducer for a tokenizer file's text, compiled once."""
    if spec not in _compiled:
        _compiled.clear()
        _compiled[spec] = Transducer(spec)
    return _compiled[spec]


def count_tokens(docs: DataFrame, spec: str, *, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 1 << 18) -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every whole text.

    ``spec`` is the content of a ``tokenizers`` JSON file; it is a few MB at most
    and travels with the function. A null text counts as empty, an empty one has
    0 tokens, repeated rows give repeated results, other columns are ignored, and
    an empty table gives an empty result. Texts longer than ``chunk_chars`` code
    points are counted chunk by chunk on any executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.pandas_udf("long")
    def whole(texts: pd.Series) -> pd.Series:
        return texts.map(compiled(spec).count).astype("int64")

    @F.pandas_udf("head string, n long, tail string")
    def chunk_map(chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compiled(spec).state_map(c) for c in chunks], columns=["head", "n", "tail"])

    @F.pandas_udf("long")
    def joined(maps: pd.Series) -> pd.Series:
        return maps.map(lambda row: compiled(spec).total([(m["head"], m["n"], m["tail"]) for m in row]))

    short = (rows.where(F.length("text") <= chunk_chars)
             .select("id", F.octet_length("text").cast("long").alias("n_bytes"), whole("text").alias("n_tokens")))
    chunks = (rows.where(F.length("text") > chunk_chars)
              .select("id", F.xxhash64("text").alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"),
                      F.expr(f"explode(transform(sequence(0, (length(text) - 1) div {chunk_chars}), "
                             f"i -> struct(i AS i, substring(text, i * {chunk_chars} + 1, {chunk_chars}) AS chunk)))").alias("c"))
              .repartition("id", "c.i")
              .select("id", "digest", "n_bytes", "c.i", chunk_map("c.chunk").alias("m")))
    long = (chunks.groupBy("id", "digest", "n_bytes")
            .agg(F.array_sort(F.collect_set(F.struct("i", "m.head", "m.n", "m.tail"))).alias("maps"),
                 F.count_if(F.col("i") == 0).cast("int").alias("copies"))
            .select("id", "n_bytes", joined("maps").alias("n_tokens"), "copies")
            .select("id", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))
    return short.unionByName(long).withColumnRenamed("id", id_col)
