"""Near duplicates by SimHash: fingerprints of word shingles linked within a few differing bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected_components

BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text; 0 when it has no words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A bit is set when more than half of the shingles' hashes have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(words) - k + 1
    for i in range(0, n, BLOCK):
        spans = zip(starts[i:min(i + BLOCK, n)].tolist(), (ends[i + k - 1:min(i + BLOCK, n) + k - 1] - 1).tolist())
        hashes = np.array([digest(line[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` at most ``max_bits`` (0 to 2) apart.

    Each fingerprint is entered in a table under every word that differs from it
    by at most one bit of either half. Two fingerprints at most two bits apart
    meet under such a word, and those that meet are never further apart. An entry
    holds 65 fingerprints at most, one for each bit and the word itself, so they
    are kept as a mask of bits and a dense group of near copies costs no pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = ", ".join(f"shiftleft(1L, {i})" for i in range(64))
    # Each small row becomes 65, so the rows are spread over all tasks first. Dealing them by fp would change nothing
    # where they already are, in few partitions.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ball = prints.repartition(parts).select("fp", F.expr(f"explode(array(0L, {masks}))").alias("flip"))
    met = (ball.groupBy(F.expr("fp ^ flip").alias("word"))
           .agg(F.bit_or("flip").alias("flips"), F.max(F.expr("flip = 0")).alias("itself"))
           .where(F.expr("bit_count(flips) + int(itself) > 1"))
           .select("word", F.expr(f"filter(array(0L, {masks}), m -> if(m = 0, itself, (flips & m) != 0))").alias("flips")))
    links = met.select(F.expr("word ^ flips[0]").alias("a"), F.explode("flips").alias("flip"), "word").select(
        "a", F.expr("word ^ flip").alias("b"))
    return links.where(F.expr(f"a != b AND bit_count(a ^ b) <= {max_bits}"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits; a document without near copies has
    its own. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Repeated rows stay, other columns are ignored, and an empty table
    gives an empty result. Equal fingerprints are merged before the search, so
    large groups of copies cost one row in it.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words), na_action=None).astype("int64")

    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col).cast("binary")).alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(link_fingerprints(first.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    least = roots.join(first, "fp").groupBy("root").agg(F.min("first").alias("least"))
    groups = (first.join(roots.join(least, "root").select("fp", "least"), "fp", "left")
              .select("fp", F.coalesce("least", "first").alias("component_id")))
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
