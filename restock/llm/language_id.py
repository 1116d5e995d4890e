"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent 1- to 3-grams by rank. A document
is compared with each profile by the out-of-place distance: for each of its own
most frequent n-grams, how far its rank there is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
#: Distinct (language, n-gram) counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Texts whose n-grams are held at once before their counts are added up.
COUNTED_TEXTS = 256


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text with their counts, in the order of their codes.

    Letters are lower-cased and everything between two words counts as one blank.
    A code packs the code points of an n-gram, 21 bits each. Both arrays are empty
    when the text is null or has no letter.
    """
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    a = np.where(letter, points, 32)[keep]
    if len(a) < 2:
        return a[:0], a[:0]
    pairs = a[:-1] << 21 | a[1:]
    return np.unique(np.concatenate((a[a != 32], pairs, pairs[:-1] << 21 | a[2:])), return_counts=True)


def learn_profiles(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> DataFrame:
    """``lang``, ``gram``, ``place``: the ``size`` most frequent n-grams of each language, from 0.

    All labelled rows are counted; rows without a label are ignored. Ties go to
    the smaller code, so the profiles do not depend on how rows are spread.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, pd.Series] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for i in range(0, len(texts), COUNTED_TEXTS):
                    grams = [ngrams(t) for t in texts.iloc[i:i + COUNTED_TEXTS]]
                    new = pd.Series(np.concatenate([n for _, n in grams]), np.concatenate([g for g, _ in grams]))
                    held[lang] = pd.concat([held.get(lang, new[:0]), new]).groupby(level=0).sum()
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from _counts(held)
                held = {}
        yield from _counts(held)

    counts = (labelled.where(F.col(lang_col).isNotNull())
              .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("place", place).where(F.col("place") <= size).selectExpr("lang", "gram", "place - 1 AS place")


def _counts(held: dict[str, pd.Series]) -> Iterator[pd.DataFrame]:
    for lang, n in held.items():
        yield pd.DataFrame({"lang": lang, "gram": n.index.astype("int64"), "n": n.to_numpy("int64")})


def identify_languages(docs: DataFrame, profiles: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       size: int = PROFILE_SIZE) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``n_grams`` of every whole text.

    ``score`` is 1 for a document ranked just like the language's profile and 0
    for one that shares no frequent n-gram with any language. ``lang_pred`` is
    ``und`` with score 0 if the text is null or has no letter, or if there are no
    profiles; ties go to the first language by name. ``n_grams`` counts the distinct
    n-grams that the score rests on; few say little. Repeated rows stay and other
    columns are ignored. The profiles are collected: ``size`` rows per language.
    """
    table = profiles.toPandas()
    langs = np.array(sorted(table["lang"].unique()), dtype=object)
    known = np.unique(table["gram"].to_numpy("int64"))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int32)  # the last row stands for unknown n-grams
    ranks[np.searchsorted(known, table["gram"].to_numpy("int64")), np.searchsorted(langs, table["lang"])] = table["place"]

    def nearest(text: str | None) -> tuple[str, float, int]:
        grams, n = ngrams(text)
        if not len(grams) or not len(langs):
            return UNDETERMINED, 0.0, len(grams)
        top = grams[np.argsort(-n, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        places = ranks[at]
        away = np.where(places < 0, size, np.abs(places - np.arange(len(top))[:, None])).sum(0)
        best = int(away.argmin())
        return langs[best], 1 - float(away[best]) / (size * len(top)), len(grams)

    @F.pandas_udf("lang_pred string, score double, n_grams int")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score", "n_grams"])

    return docs.select(F.col(id_col), identify(F.col(text_col)).alias("found")).select(id_col, "found.*")
