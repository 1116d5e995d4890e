"""Strict spans equal a plain reading of their patterns; the models add spans and leave prose alone.

All texts, credentials and personal data here are made up for these tests.
"""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from restock.llm import pii, secrets
from restock.llm.spans import span_list

KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "5f367f08b1a810c7777ad785b0be4201"
SECRET_TEXTS = [
    None, "", "plain prose only", f'token = "{HEX}" and {KEY}.', f"é🙂 API_KEY: '{KEY}' Secret=short token:abcdefghijklmnop",
    "password: token: abcdefghijkl", "token=password=abcdefghijkl", f"x{HEX}{HEX}g {HEX[:15]} AKIAAKIA {KEY.lower()}",
    f"passwd={HEX}\npasswd={HEX}\n" * 400, "a" * 40 + " apikey==== 'x' api_key=ABCDEF/+=.-_123"]
PERSONAL_TEXTS = [
    None, "", "no data", "Mail é🙂 a.b@c.de, or x@y and @z.com; a@b.c_d@e.f a@b@c.d.", "ip 1.2.3.4.5 300.1.1.1 0001.02.3.4 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 378282246310005 12", "call +1 (487) 555-7209 or +12 3 or ++49-30-1234567- now",
    "+1234567890123456789 " + "9" * 3000, "a" * 3000 + "@" + "b.c" * 10]


def plain_secrets(text):
    found = []
    for m in re.finditer(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] * (len(m[1]) >= 12)
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def plain_personal(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def checked(d):
        doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(d))]
        return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m[0])) <= 19 and checked(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_strict_secrets(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(SECRET_TEXTS)], "doc_id long, text string, start int")
    got = {r.doc_id: sorted((s.start, s.rank, s.end) for s in r.spans if s.rank < 3) for r in secrets.find_secrets(docs).collect()}
    assert got == {i: plain_secrets(t or "") for i, t in enumerate(SECRET_TEXTS)}
    assert secrets.find_secrets(docs.limit(0)).count() == 0
    assert secrets.find_secrets(docs.union(docs)).count() == 2 * len(SECRET_TEXTS)


def test_markov_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "get user name order item count total price index value cache table session client buffer".split()

    def odd(n=28):
        return "".join(rng.choices(letters, k=n)) + "7"

    def ordinary():
        return "_".join(rng.choices(words, k=5)) + "_2"

    samples = spark.createDataFrame([(odd(), True) for _ in range(300)] + [(ordinary(), False) for _ in range(300)],
                                    "value string, secret boolean")
    texts = [(i, f"see {odd() if i % 2 else ordinary()} here") for i in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), samples).collect()
    right = [bool(r.spans) == bool(r.doc_id % 2) for r in found]
    assert np.mean(right) > 0.97


def test_default_samples_cover_the_alphabets_of_secrets(spark):
    rng = random.Random(6)
    words = "get user name order item count total price index value cache table session client buffer".split()
    alphabets = ["0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_letters + string.digits,
                 string.ascii_letters + string.digits + "+/"]
    rows = [(kind, "see " + "".join(rng.choices(letters, k=length - 1)) + "7") for length in (24, 40)
            for kind, letters in enumerate(alphabets) for _ in range(100)]
    rows += [(9, "{0} then {0}_2".format("_".join(rng.choices(words, k=5)))) for _ in range(400)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    share = found["spans"].map(len).gt(0).groupby(found["doc_id"]).mean()
    assert share.loc[:3].min() > 0.95 and share[9] < 0.02


def test_strict_personal_data(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(PERSONAL_TEXTS)], "doc_id long, text string, spans int")
    got = {r.doc_id: sorted((s.start, s.rank, s.end) for s in r.spans if s.strict) for r in pii.find_personal_data(docs).collect()}
    assert got == {i: plain_personal(t or "") for i, t in enumerate(PERSONAL_TEXTS)}
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_weak_supervision_adds_likely_spans_only(spark):
    rng = random.Random(2)

    def number(n):
        return "".join(rng.choices("0123456789", k=n))

    rows = [(i, f"phone +1 ({number(3)}) {number(3)}-{number(4)}") for i in range(300)]
    rows += [(1000 + i, f"call ({number(3)}) {number(3)}-{number(4)} today") for i in range(60)]
    rows += [(2000 + i, f"invoice no {number(5)} {number(4)} {number(2)} paid") for i in range(60)]
    found = {r.doc_id: len(r.spans) for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(n == 1 for i, n in found.items() if i < 1000)
    assert np.mean([found[i] for i in found if 1000 <= i < 2000]) > 0.9
    assert np.mean([found[i] for i in found if i >= 2000]) < 0.1


def test_reliabilities_follow_agreement():
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1]])
    truth = pii.reliabilities(votes, np.array([50.0, 50.0, 50.0, 50.0]))
    assert truth[:2].min() > 0.9 and truth[2:].max() < 0.1  # the third labeler guesses


def test_redaction_changes_only_personal_data(spark):
    docs = spark.createDataFrame([(1, "mail a@b.com or 1.2.3.4 é", "x"), (2, None, "x"), (3, "clean text", "x")],
                                 "doc_id long, text string, spans string")
    got = [tuple(r) for r in pii.redact_personal_data(docs).orderBy("doc_id").collect()]
    assert got == [(1, "mail <email> or <ip> é", "x"), (2, None, "x"), (3, "clean text", "x")]


@pytest.mark.parametrize("spans, expected", [([], ""), ([(5, 1, 9), (5, 0, 7), (1, 1, 2)], "b:1:2,a:5:7,b:5:9")])
def test_span_list(spark, spans, expected):
    row = spark.createDataFrame([(spans,)], "s array<struct<start: int, rank: int, end: int>>")
    from pyspark.sql import functions as F
    got = row.select(span_list(F.col("s"), ("a", "b")).alias("t"), F.sha2(span_list(F.col("s"), ("a", "b")), 256).alias("h")).first()
    assert (got.t, got.h) == (expected, hashlib.sha256(expected.encode()).hexdigest())


def test_running_totals(spark):
    from pyspark.sql import functions as F
    rows = [(n, [i % 7 for i in range(n)]) for n in (0, 1, 255, 256, 257, 1000)]
    for r in spark.createDataFrame(rows, "n int, a array<int>").select("a", secrets.running_totals(F.col("a")).alias("t")).collect():
        assert r.t == np.cumsum(r.a).tolist()
