"""Column expressions shared by operators that read whole texts inside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null and for texts without any."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def indices(size: Column, width: int) -> Column:
    """0-based starts of all windows of ``width`` in an array of ``size``; one start if it is shorter, none if empty."""
    return F.when(size > 0, F.sequence(F.lit(0), F.greatest(size - width, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def shingle_hashes(words: Column, width: int) -> Column:
    """A hash for each run of ``width`` words; one for the whole sequence if it is shorter."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        indices(F.size(h), width), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(width)))))
