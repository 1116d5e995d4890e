"""Cross-entropy difference scores: which documents read more like the target than like the corpus.

Two n-gram models, one of target text and one of the whole background, are
counted over the same vocabulary, the 256 byte values, and smoothed alike. A
document's score is the mean over its bytes of the target's loss less the
background's loss; the lower, the more it resembles the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
#: Weight of the lower-order estimate, in observations.
PRIOR = 2.0
BLOCK = 1 << 20


def _trigrams(text: bytes | None) -> Iterator[np.ndarray]:
    """Codes of the byte trigrams of a text, which starts after two line breaks, block by block."""
    a = np.frombuffer(b"\n\n" + (text or b""), np.uint8)
    for i in range(0, len(a) - 2, BLOCK):
        part = a[i:i + BLOCK + 2].astype(np.int32)
        yield part[:-2] << 16 | part[1:-1] << 8 | part[2:]


def count_trigrams(docs: DataFrame, is_target: str, *, text_col: str = "text") -> DataFrame:
    """``code``, ``target``, ``background``: how often each byte trigram occurs in either text.

    ``is_target`` is a condition on ``docs``. Every row counts for the background.
    There are at most 2**24 codes, whatever the size of the corpus.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((2, 1 << 24), np.int64)
        for frame in frames:
            for text, target in zip(frame["text"], frame["target"]):
                for codes in _trigrams(text):
                    found, times = np.unique(codes, return_counts=True)
                    n[1, found] += times
                    if target:
                        n[0, found] += times
        seen = np.flatnonzero(n[1])
        yield pd.DataFrame({"code": seen.astype("int32"), "target": n[0, seen], "background": n[1, seen]})

    return (docs.select(F.col(text_col).cast("binary").alias("text"),
                        F.coalesce(F.expr(is_target), F.lit(False)).alias("target"))
            .mapInPandas(count, "code int, target long, background long")
            .groupBy("code").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))


def _losses(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss of each seen trigram, and of a byte after each two-byte context where the trigram is unseen.

    Each order's estimate is mixed with the next lower one; the lowest is uniform.
    """
    byte = np.bincount(codes & 0xFF, n, 256)
    byte = (byte + PRIOR / 256) / (byte.sum() + PRIOR)
    pair = np.bincount(codes & 0xFFFF, n, 1 << 16).reshape(256, 256)
    pair = (pair + PRIOR * byte) / (pair.sum(1, keepdims=True) + PRIOR)
    context = np.bincount(codes >> 8, n, 1 << 16)
    seen = (n + PRIOR * pair.reshape(-1)[codes & 0xFFFF]) / (context[codes >> 8] + PRIOR)
    return -np.log(seen), -np.log(pair), np.log((context + PRIOR) / PRIOR)


def score_documents(docs: DataFrame, counts: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``target_loss``, ``background_loss`` and ``score``, in nats per byte.

    ``score`` is ``target_loss - background_loss``; below 0 the document is more
    like the target. All three are null for null or empty texts. Repeated rows
    stay and other columns are ignored. With no target text all scores compare
    against the uniform model. ``counts`` is collected; it has at most 2**24 rows,
    of which real text fills a small part.
    """
    table = counts.orderBy("code").toPandas()
    codes = table["code"].to_numpy("int32")
    models = [_losses(codes, table[c].to_numpy("float64")) for c in ("target", "background")]
    seen = np.stack([np.append(m[0], 0) for m in models]).astype("float32")
    pairs = np.stack([m[1].reshape(-1) for m in models]).astype("float32")
    contexts = np.stack([m[2] for m in models]).astype("float32")

    def losses(text: bytes | None) -> tuple:
        total = np.zeros(2)
        for c in _trigrams(text):
            at = np.searchsorted(codes, c)
            known = np.append(codes, -1)[at] == c
            total += np.where(known, seen[:, at], pairs[:, c & 0xFFFF] + contexts[:, c >> 8]).sum(1, dtype="float64")
        n = len(text or b"")
        return (n, *(total / n), (total[0] - total[1]) / n) if n else (0, None, None, None)

    @F.pandas_udf("n_bytes long, target_loss double, background_loss double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([losses(t) for t in texts], columns=["n_bytes", "target_loss", "background_loss", "score"])

    return docs.select(F.col(id_col), score(F.col(text_col).cast("binary")).alias("s")).select(id_col, "s.*")
