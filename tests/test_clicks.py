"""Carts and pseudonyms on made-up events."""

import hashlib
import hmac

from restock.operators import clicks, profile
from restock.plans import jobs


def test_carts_end_with_removal_or_payment(spark):
    add, remove, pay = "ajout au panier", "retrait du panier", "paiement"
    events = [("u1", add, "a", 1), ("u1", add, "b", 2), ("u1", remove, "a", 3), ("u1", add, "a", 4),  # a again, b stays
              ("u2", add, "a", 5), ("u2", pay, None, 5), ("u2", add, "c", 6),  # paid at the same time
              ("u3", add, "a", 1), ("u3", remove, "b", 2), ("u3", pay, None, None), (None, add, "a", 1), ("u4", add, None, 1)]
    raw = spark.createDataFrame([(u, a, p, None if t is None else f"2025-03-03T10:00:0{t}") for u, a, p, t in events * 2],
                                "user_id string, action string, product_id string, clicked_at string")
    left = {(r.user_id, r.product_id, r.added_at.second) for r in clicks.abandoned_carts(raw).collect()}
    assert left == {("u1", "a", 4), ("u1", "b", 2), ("u2", "c", 6), ("u3", "a", 1)}


def test_pseudonyms_are_keyed_digests(spark, data_dir):
    ids = ["USER_000000042", "", " x", "é", None]
    frame = spark.createDataFrame([(i,) for i in ids], "id string")
    for key in ("demo-key", "k" * 100, ""):
        got = [r[0] for r in frame.select(clicks.pseudonym(frame["id"], key)).collect()]
        assert got == [None if i is None else hmac.new(key.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids]
    raw = f"{data_dir}/odd"
    hidden, plain = jobs.pseudonymous_clicks(spark, raw), jobs.clean_clicks(spark, raw)
    assert hidden.columns == plain.columns and hidden.drop("user_id").exceptAll(plain.drop("user_id")).isEmpty()
    assert hidden.select("user_id").distinct().count() == plain.select("user_id").distinct().count()
    assert hidden.where("user_id LIKE 'USER%'").isEmpty() and hidden.count() == plain.count()


def test_profile_names_the_narrowest_type(spark):
    columns = {"i": ["1", " -2 ", None], "d": ["1", "2.5", "3"], "day": ["2025-02-28", "2024-02-29", None],
               "t": ["2025-02-28", "2025-02-28T23:59:59.123456", "2025-02-28 00:00:00"], "x": ["2025-02-30", "1\n", "33,44"],
               "none": [None, None, None], "bad": ["2025-02-28T24:00:00", "2025-02-28  10:00:00", ""]}
    feed = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = {r.column_name: r for r in profile.raw_feed_profile({"feed": feed}).collect()}
    assert {c: r.inferred_type for c, r in got.items()} == {
        "i": "integer", "d": "decimal", "day": "date", "t": "timestamp", "x": "text", "none": "text", "bad": "text"}
    assert got["x"].others == got["bad"].others == got["none"].nulls == 3
    assert all(r.rows == r.nulls + sum(r[form] for form in profile.FORMS) for r in got.values())
