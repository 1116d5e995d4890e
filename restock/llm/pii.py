"""Personal data in texts: strict patterns, and more spans by weak supervision.

Every span that passes a strict pattern is personal data. Looser candidates are
judged without hand-labelled examples: three labelers (format, gazetteer and
context) vote on all spans or abstain, expectation-maximisation estimates from
their agreement how reliable each is, and a logistic classifier learns from the
resulting probabilities which kinds of spans to keep.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates beyond the strict patterns: addresses spelled out, and numbers without a country code.
SPELLED_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)+")
LOCAL_PHONE = re.compile(r"(?<![A-Za-z0-9+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,5}){2,4}(?![A-Za-z0-9.-]*[0-9])")

# Gazetteers: common top-level domains, first digits of card issuers, and calling codes.
DOMAINS = frozenset("com org net edu gov info biz io co uk de fr es it nl eu ch at be us ca au".split())
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "35", "36", "38", "6011", "65")
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "39", "4", "5", "6", "7", "8", "9")
UNROUTED = ("0.", "10.", "127.", "192.168.", "255.")

# Words shortly before a span that speak for each kind, and words that speak against any.
CUES = tuple(re.compile(p, re.I) for p in (
    r"e-?mail|contact|write to|mailto", r"\bip\b|address|host|login", r"card|visa|credit|payment|carte|tarjeta",
    r"phone|\btel|call|mobile|fax|whatsapp"))
AGAINST = re.compile(r"version|isbn|order|invoice|article|section|figure|sku|part no|serial|date", re.I)
CUE_CHARS = 40

SPAN = "start: int, rank: int, end: int, strict: boolean, cell: int"


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    odd = digits[-1::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank, end) of all spans that pass the strict patterns, kind by kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, EMAIL, end))
        at = text.find("@", max(end, at + 1))
    for m in IP_ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            found.append((m.start(), IP, m.end()))
    for m in CARD_NUMBER.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), CARD, m.end()))
    if "+" in text:
        found += [(m.start(), PHONE, m.end()) for m in PHONE_NUMBER.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of the looser patterns that touch no strict span."""
    found = [(m.start(), PHONE, m.end()) for m in LOCAL_PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    if "at)" in text or "at]" in text:
        found += [(m.start(), EMAIL, m.end()) for m in SPELLED_EMAIL.finditer(text)]
    if not found or not taken:
        return found
    taken = sorted((a, b) for a, _, b in taken)
    starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken])
    return [s for s in found if not (i := int(np.searchsorted(starts, s[2]))) or ends[i - 1] <= s[0]]


def votes(text: str, start: int, rank: int, end: int) -> tuple[int, int, int]:
    """The votes of the format, gazetteer and context labelers: 1 for, -1 against, 0 abstains."""
    span, digits = text[start:end], digits_of(text[start:end])
    before = text[max(0, start - CUE_CHARS):start]
    context = 1 if CUES[rank].search(before) else -1 if AGAINST.search(before) else 0
    if rank == EMAIL:
        last = re.split(r"[^A-Za-z0-9-]+", span)[-1].lower()
        return (1 if 2 <= len(last) <= 10 and last.isalpha() else -1), (1 if last in DOMAINS else 0), context
    if rank == IP:
        return (-1 if re.search(r"(?:^|\.)0[0-9]", span) else 1), (-1 if span.startswith(UNROUTED) else 0), context
    if rank == CARD:
        return (1 if len(digits) in (13, 15, 16, 19) else -1), (1 if digits.startswith(ISSUERS) else -1), context
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    regular = groups[-2:] == [3, 4] or len(groups) > 3 and set(groups[1:]) == {2}
    plus = span.startswith("+")
    return (1 if regular else -1), (1 if plus and digits.startswith(CALLING_CODES) else 0), context


def cell(text: str, start: int, rank: int, end: int) -> int:
    """A small number that holds a span's kind, votes and shape; there are 4 * 27 * 20 * 8 of them."""
    a, b, c = votes(text, start, rank, end)
    span = text[start:end]
    digits = min(len(digits_of(span)), 19)
    marks = min(sum(not x.isalnum() for x in span), 7)
    return (((rank * 3 + a + 1) * 3 + b + 1) * 3 + c + 1) * 160 + digits * 8 + marks


def all_spans(text: str | None) -> list[dict]:
    text = text or ""
    strict = strict_spans(text)
    return [{"start": s[0], "rank": s[1], "end": s[2], "strict": ok, "cell": cell(text, *s)}
            for ok, spans in ((True, strict), (False, loose_spans(text, strict))) for s in spans]


@cache
def _read_cells(cells: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Votes (one column per labeler) and classifier inputs of span cells."""
    c = np.array(cells)
    rest, digits, marks = c // 160, c % 160 // 8, c % 8
    vote = np.stack([rest // 9 % 3, rest // 3 % 3, rest % 3], 1) - 1
    kind = np.eye(4)[rest // 27]
    return vote, np.column_stack([kind, vote, digits / 10, marks / 4, kind * digits[:, None] / 10])


def reliabilities(vote: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans are real, given labelers' votes and how many spans cast them.

    Expectation-maximisation over one hidden truth per span; each labeler has
    its own rate of voting for real and for false spans. Rates are smoothed by a
    few imagined votes, so that labelers who never disagree stay comparable.
    """
    truth = np.clip(0.5 + 0.2 * vote.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((truth @ n + 1) / ((1 - truth) @ n + 1)) * np.ones(len(n))
        for j in range(vote.shape[1]):
            yes, no = vote[:, j] == 1, vote[:, j] == -1
            real = (truth @ (n * yes) + 4) / (truth @ (n * (yes | no)) + 5)
            false = ((1 - truth) @ (n * yes) + 1) / ((1 - truth) @ (n * (yes | no)) + 5)
            odds += yes * np.log(real / false) + no * np.log((1 - real) / (1 - false))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def fit_accepted(cells: pd.DataFrame, threshold: float) -> list[int]:
    """The cells whose spans the classifier accepts, learned from counts ``n`` per ``cell``."""
    if cells.empty:
        return []
    codes, n = tuple(cells["cell"]), cells["n"].to_numpy(float)
    vote, x = _read_cells(codes)
    truth, w = reliabilities(vote, n), np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (truth - p)) - w
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return [c for c, ok in zip(codes, x @ w > np.log(threshold / (1 - threshold))) if ok]


def _spans(text_col: str) -> Column:
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(all_spans, na_action=None)

    return F.pandas_udf(find, f"array<struct<{SPAN}>>")(F.col(text_col)).alias("spans")


def _accepted(spans: DataFrame, threshold: float) -> list[int]:
    counts = spans.select(F.explode("spans.cell").alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    return fit_accepted(counts.orderBy("cell").toPandas(), threshold)


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.8) -> DataFrame:
    """``id_col`` and ``spans``, an array of (start, rank, end, strict, cell), for every whole text.

    ``rank`` is the kind's place in ``KINDS``. Strict spans are always kept, others
    if the classifier gives them more than ``threshold``. Null and empty texts have
    no spans, repeated rows stay, and other columns are ignored. Only counts per
    cell reach the driver; there are 17,280 cells at most.
    """
    found = docs.select(F.col(id_col), _spans(text_col)).checkpoint()
    accepted = F.lit(_accepted(found, threshold)).cast("array<int>")
    return found.withColumn("spans", F.filter("spans", lambda s: s["strict"] | F.array_contains(accepted, s["cell"])))


def redact_personal_data(docs: DataFrame, *, text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, as in ``<email>``.

    The spans are those of ``find_personal_data``; where they overlap, they are
    replaced together, by the kind that starts first. Nulls stay null, texts
    without personal data stay as they are, and no row or other column changes.
    """
    accepted = frozenset(_accepted(docs.select(_spans(text_col)), threshold))

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _redacted(t, accepted), na_action="ignore")

    return docs.withColumn(text_col, redact(F.col(text_col)))


def _redacted(text: str, accepted: frozenset[int]) -> str:
    parts, end = [], 0
    for s in sorted((s for s in all_spans(text) if s["strict"] or s["cell"] in accepted),
                    key=lambda s: (s["start"], s["rank"])):
        if s["start"] >= end:
            parts += [text[end:s["start"]], f"<{KINDS[s['rank']]}>"]
        end = max(end, s["end"])
    return "".join(parts) + text[end:] if parts else text
