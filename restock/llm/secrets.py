"""Secrets in texts: three strict patterns, and more by how random a string reads.

Two character Markov models, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long string with a digit in it
is reported when its characters follow each other more like those of the random
strings, by the mean log-likelihood ratio of its transitions.
"""

from __future__ import annotations

import json
import math
import string
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.expressions import let
from restock.llm.tables import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN, ACCESS, HEX, RANDOM = range(4)
PATTERNS = {
    ASSIGN: r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"(AKIA[A-Z0-9]{14,})",
    HEX: r"(?<![0-9a-f])([0-9a-f]{16,})",
    RANDOM: r"(?<![A-Za-z0-9+/_=-])((?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,})",
}
SHORTEST_VALUE = 12
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_][A-Za-z0-9+/_=-]{9,}"
#: The characters of generated keys and tokens. Each alphabet has as many samples as any other.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "lower case with digits": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
SAMPLES = 2_000
SAMPLE_LENGTH = 40
SPAN = "struct<start: int, rank: int, end: int, value: string>"
BLOCK = 256


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def running_totals(numbers: Column) -> Column:
    """Running totals of an array of ints, from sums of blocks so that long arrays stay cheap."""
    return let(numbers, lambda n: let(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(n) / BLOCK).cast("int")), lambda j: _sum(F.slice(n, j * BLOCK + 1, F.lit(BLOCK)))),
        lambda sums: F.transform(n, lambda _, i: _sum(F.slice(sums, F.lit(1), F.floor(i / BLOCK).cast("int")))
                                 + _sum(F.slice(n, i - i % BLOCK + 1, i % BLOCK + 1)))))


def matches(text: Column, rank: int) -> Column:
    """Array of (start, rank, end, value) of the pattern's matches; ``value`` is its group.

    Positions are running totals of the lengths of the matches and of the text between them.
    """
    pattern = F.lit(PATTERNS[rank])
    hits, values = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(1))
    found = let(hits, lambda h: let(
        running_totals(F.zip_with(h, F.slice(F.split(text, PATTERNS[rank], -1), F.lit(1), F.size(h)),
                                  lambda hit, gap: F.length(hit) + F.length(gap))),
        lambda ends: let(values, lambda v: F.transform(h, lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
            F.get(v, i).alias("value"))))))
    return F.when(text.rlike(PATTERNS[rank]), found).otherwise(F.array()).cast(f"array<{SPAN}>")


def strict_and_loose(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``strict`` spans, ``loose`` candidates that touch none of them, and one ``ordinary`` identifier."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict = F.concat(F.filter(matches(text, ASSIGN), lambda s: F.length(s["value"]) >= SHORTEST_VALUE),
                      matches(text, ACCESS), matches(text, HEX))
    found = docs.select(F.col(id_col).alias("id"), strict.alias("strict"), matches(text, RANDOM).alias("loose"),
                        F.regexp_extract(text, ORDINARY, 0).alias("ordinary"))
    return found.withColumn("loose", F.filter("loose", lambda c: ~F.exists(
        "strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))


def random_strings() -> list[str]:
    """``SAMPLES`` random strings of each alphabet, the same ones on every call."""
    rng = Random(0)
    return ["".join(rng.choices(letters, k=SAMPLE_LENGTH)) for letters in ALPHABETS.values() for _ in range(SAMPLES)]


def labelled_samples(found: DataFrame) -> DataFrame:
    """``value`` and ``secret``: random strings of all alphabets against ordinary identifiers without a digit run.

    The values of strict spans are no samples: nearly all are hexadecimal, and a
    model of them takes strings of other alphabets for ordinary. Identifiers that
    are candidates themselves, long and with a digit, are none either.
    """
    return (found.sparkSession.createDataFrame([(value, True) for value in random_strings()], "value string, secret boolean")
            .unionByName(found.select(F.col("ordinary").alias("value"), F.lit(False).alias("secret"))
                         .where(r"value != '' AND NOT value RLIKE '[0-9]{3}' AND (length(value) < 20 OR NOT value RLIKE '[0-9]')")))


def transitions(value: Column) -> Column:
    """Codes of all pairs of neighbouring ASCII characters: 128 times the first plus the second."""
    return let(F.transform(F.split(value, ""), lambda c: F.ascii(c) % 128), lambda a: F.transform(
        F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0))), lambda c, i: F.get(a, i) * 128 + c))


def log_ratios(samples: DataFrame, sample_rows: int) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each of the 128 * 128 transitions.

    At most ``sample_rows`` distinct values of each label are read, those with the
    smallest hashes. Each character's successors are smoothed by one observation
    spread over all characters as often as they occur.
    """
    logs = {}
    for secret in (True, False):
        sample = samples.where(F.col("secret") == secret).select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(sample_rows)
        rows = sample.select(F.explode(transitions(F.col("value"))).alias("code")).groupBy("code").count().collect()
        counts = [0] * 128 * 128
        for row in rows:
            counts[row["code"]] = row["count"]
        before = [sum(counts[a * 128:(a + 1) * 128]) for a in range(128)]
        share = [(sum(counts[b::128]) + 1 / 64) / (sum(before) + 2) for b in range(128)]
        logs[secret] = [math.log((n + share[code % 128]) / (before[code // 128] + 1)) for code, n in enumerate(counts)]
    return [round(a - b, 4) for a, b in zip(logs[True], logs[False])]


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = 50_000, threshold: float = 0.5) -> DataFrame:
    """``id_col`` and ``spans``, an array of (start, rank, end, value), for every whole text.

    ``rank`` is the kind's place in ``KINDS``. ``samples`` has columns ``value`` and
    ``secret``; by default random strings and identifiers from the texts themselves
    serve, at most ``sample_rows`` of each. A candidate needs a mean
    log-likelihood ratio above ``threshold``. Without samples of either label only
    strict spans are found. Null and empty texts have none, repeated rows stay, and
    other columns are ignored.
    """
    found = stored(strict_and_loose(docs, id_col=id_col, text_col=text_col), "secret_spans")
    samples = labelled_samples(found) if samples is None else samples
    if len({r["secret"] for r in samples.select("secret").distinct().collect()} & {True, False}) < 2:
        return found.select(F.col("id").alias(id_col), F.col("strict").alias("spans"))
    ratios = F.from_json(F.lit(json.dumps(log_ratios(samples, sample_rows))), "array<double>")

    def mean_ratio(codes: Column) -> Column:
        return F.aggregate(codes, F.lit(0.0), lambda total, c: total + F.get(ratios, c)) / F.size(codes)

    random = F.filter("loose", lambda s: let(transitions(s["value"]), mean_ratio) > threshold)
    return found.select(F.col("id").alias(id_col), F.concat("strict", random).alias("spans"))
