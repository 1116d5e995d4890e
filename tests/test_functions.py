import datetime as dt
from decimal import Decimal

import pytest

from restock.functions import (
    collection_form,
    jitter_factor,
    lenient_amount,
    mixed_date,
    sentence_case,
    strict_decimal,
    strict_timestamp,
    target_stock,
    whole_units,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_sentence_case(spark):
    df = one_col(spark, ["  ŒUF sac XL 3 ", " éTAGÈRE HAUTE ", "lamp", "", None, "a\tB"])
    got = [r[0] for r in df.select(sentence_case("v")).collect()]
    assert got == ["Œuf sac xl 3", "Étagère haute", "Lamp", "", None, "A\tb"]


def test_lenient_amount(spark):
    df = one_col(spark, ["", "x", "100000000", "0.004", "0.005", " 1.5 ", "33,44", "N/A", "-5.00", None])
    got = [r[0] for r in df.select(lenient_amount("v")).collect()]
    assert got == [None, None, None, Decimal("0.00"), Decimal("0.01"), Decimal("1.50"), None, None,
                   Decimal("-5.00"), None]


def test_strict_decimal_fails_on_text(spark):
    with pytest.raises(Exception, match="malformed price"):
        one_col(spark, ["12.5", "abc"]).select(strict_decimal("v", what="price")).collect()


def test_strict_timestamp(spark):
    df = one_col(spark, ["2025-03-03T10:00:00", "2025-03-03 10:00:00.123456", None])
    got = [r[0] for r in df.select(strict_timestamp("v")).collect()]
    assert got == [dt.datetime(2025, 3, 3, 10), dt.datetime(2025, 3, 3, 10, 0, 0, 123456), None]
    for bad in ["yesterday", "2025-03-03", "2025-03-03T10:00:00Z", "2025-03-03T10:00:00.1234567"]:
        with pytest.raises(Exception, match="malformed"):
            one_col(spark, [bad]).select(strict_timestamp("v")).collect()
    with pytest.raises(Exception, match="malformed"):
        one_col(spark, ["2025-03-03 10:00:00"]).select(strict_timestamp("v", separators="T")).collect()


def test_mixed_date(spark):
    df = one_col(spark, ["1704067200", "20240102", "1741046400", "1741089599", "2025-03-04", "-1", None])
    got = df.select(mixed_date("v"), collection_form("v")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 1, 1), dt.date(1970, 8, 23), dt.date(2025, 3, 4),
                                   dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(1969, 12, 31), None]
    assert [r[1] for r in got] == ["epoch", "epoch", "epoch", "epoch", "iso", "epoch", None]
    for bad in ["x", "2025-3-4", " 123"]:
        with pytest.raises(Exception, match="malformed collection date"):
            one_col(spark, [bad]).select(mixed_date("v")).collect()


def test_mixed_date_ignores_session_zone(spark):
    df = one_col(spark, ["1741046400", "2025-03-04"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(mixed_date("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 3, 4)]


def test_whole_units_and_target_stock(spark):
    df = one_col(spark, [-0.2, 2.0, 2.01], "double")
    got = df.select(whole_units("v").alias("d")).select("d", target_stock("d")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (2, 3), (3, 5)]


def test_jitter_factor_matches_md5_rule(spark):
    import hashlib

    df = spark.createDataFrame([("PROD_000000007", 3)], "product_id string, offset int")
    got = df.select(jitter_factor(42, "product_id", "offset", 1)).first()[0]
    h = int(hashlib.md5(b"42|PROD_000000007|3|1").hexdigest()[:8], 16)
    assert got == pytest.approx(0.85 + 0.30 * h / 2**32, abs=1e-15)
    assert 0.85 <= got < 1.15


def test_click_durations_ignore_session_zone(spark):
    import datetime as dt

    from restock.operators.clicks import micros, seconds_between

    # Made-up times around the 2025-03-09 daylight-saving jump in New York.
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 15, 0, 500000))],
                               "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(seconds_between("a", "b"), micros("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == 6300.5
    assert row[1] == int((dt.datetime(2025, 3, 9, 1, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


@pytest.mark.parametrize("text", ["2025-03-03T10:00:00.123Z", "2025-03-03T10:00:0 ", "2025-03-03T10:00:00.12 ", "2025-03-03T10:00:00."])
def test_other_time_texts_stop_the_job(spark, text):
    with pytest.raises(Exception, match="(?i)timestamp|time"):
        spark.createDataFrame([(text,)], "t string").select(strict_timestamp("t")).collect()


def test_amounts_have_one_number_format(spark):
    texts = {"12": "12.00", " +1.5 ": "1.50", "-.5": "-0.50", "7.": "7.00", "0.005": "0.01", "99999999.99": "99999999.99",
             "1e3": None, "\t12": None, "12\n": None, "１２": None, "33,44": None, "1.2.3": None, "5-": None, ".": None,
             "": None, "100000000": None, "NaN": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.amount for r in frame.select("t", lenient_amount("t").alias("amount")).collect()}
    assert {t: None if a is None else str(a) for t, a in got.items()} == texts


@pytest.mark.parametrize("text", ["2025-03-03\n", "1741046400\n", "2025-03-03 ", "2025-3-3", ""])
def test_malformed_collection_dates_stop_the_job(spark, text):
    with pytest.raises(Exception, match="malformed collection date"):
        spark.createDataFrame([(text,)], "t string").select(mixed_date("t")).collect()
