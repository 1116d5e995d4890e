"""Column functions agree with plain-Python statements of their rules on generated inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from restock.functions import lenient_amount, mixed_date, sentence_case

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

digits = st.text(alphabet="0123456789", min_size=1, max_size=11)
amount_text = st.one_of(
    st.builds(lambda sign, i, f, pad: f"{' ' * pad}{sign}{i}{'.' + f if f else ''}{' ' * pad}",
              st.sampled_from(["", "-", "+"]), digits, st.text(alphabet="0123456789", max_size=4),
              st.integers(0, 2)),
    st.sampled_from(["", "N/A", "33,44", "1.2.3", "abc", " "]),
)


def expected_amount(text):
    t = text.strip(" ")
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except Exception:
        return None
    return value if abs(value) < Decimal("100000000") else None


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_lenient_amount_rounds_half_away_from_zero(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(lenient_amount("v")).collect()]
    assert got == [expected_amount(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.integers(-10**10, 10**10).map(str), st.dates(dt.date(1900, 1, 1), dt.date(2200, 1, 1))
                          .map(lambda d: d.isoformat())), min_size=1, max_size=40))
def test_mixed_date_rule(spark, texts):
    def expected(t):
        if t.lstrip("+-").isdigit():
            return dt.date(1970, 1, 1) + dt.timedelta(days=int(t) // 86400)
        return dt.date.fromisoformat(t)

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(mixed_date("v")).collect()] == [expected(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet="abcXYZ éÈœŒàÇ\t", max_size=12), min_size=1, max_size=40))
def test_sentence_case_rule(spark, texts):
    def expected(t):
        s = t.strip(" ")
        return s[:1].upper() + s[1:].lower()

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(sentence_case("v")).collect()] == [expected(t) for t in texts]
