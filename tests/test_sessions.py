"""Session rules on a few made-up users' events."""

import datetime as dt

from restock.operators import clicks
from restock.operators.clicks import co_viewed_products, inactivity_sessions, session_summary

T = dt.datetime(2024, 1, 1, 23, 0)
RECEIVED = dt.datetime(2024, 1, 3)


def event(user, minutes, session="s", seconds=0):
    clicked = (T + dt.timedelta(minutes=minutes, seconds=seconds)).isoformat()
    return (session, clicked, "visite produit", user, "P1", RECEIVED)


ROWS = [
    event("u1", 0), event("u1", 30), event("u1", 60),            # exactly 30 minutes apart: one session
    event("u1", 90, seconds=1),                                   # 30 min 1 s later: a new session
    event("u2", 0), event("u2", 0), event("u2", 0, session="t"),  # an exact repeat and an equal time
    event("u3", 50), event("u3", 75),                             # crosses midnight
    event(None, 5),                                               # no user: not sessionized
]
SCHEMA = ("session_id string, clicked_at string, action string, user_id string, product_id string, "
          "received_at timestamp_ntz")


def sessions(spark, fragment_seconds):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = inactivity_sessions(df, fragment_seconds=fragment_seconds).collect()
    return sorted((r["user_id"], r["session_start"], r["session_end"], r["events"]) for r in got)


def m(minutes, seconds=0):
    return T + dt.timedelta(minutes=minutes, seconds=seconds)


def test_gap_rules_hold_whatever_the_fragment_size(spark):
    want = sorted([("u1", m(0), m(60), 3), ("u1", m(90, 1), m(90, 1), 1), ("u2", m(0), m(0), 2),
                   ("u3", m(50), m(75), 2)])
    for fragment_seconds in (60, 900, 3600, 86400):
        assert sessions(spark, fragment_seconds) == want


def test_session_summary_counts_distinct_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["session_id"]: (r["events"], r["views"], r["products"], r["duration_seconds"])
           for r in session_summary(df).collect()}
    assert got["t"] == (1, 1, 1, 0.0)
    assert got["s"][0] == 8 and got["s"][3] == 90 * 60.0 + 1


def test_wide_sessions_pair_alike_for_every_block_size(spark):
    rows = [(f"s{s}", "visite produit", f"p{p:03}") for s in range(6) for p in range(0, 40 if s else 90, 1 + s % 2)]
    raw = spark.createDataFrame(rows, "session_id string, action string, product_id string")
    pairs = [sorted(map(tuple, co_viewed_products(raw, 3, size).collect())) for size in (1000, 7, 1)]
    assert pairs[0] == pairs[1] == pairs[2] and len(pairs[0]) == 780


def test_repeats_are_removed_in_more_tasks_on_a_larger_log(spark, monkeypatch):
    # Made-up clicks, each of which comes twice.
    schema = "session_id string, clicked_at string, action string, user_id string, product_id string, received_at timestamp_ntz"
    rows = [(f"s{n % 50}", None, "x", "u", None, RECEIVED) for n in range(100)]
    monkeypatch.setattr(clicks, "EVENTS_PER_DEDUP_PARTITION", 2)
    once = clicks.click_dedup(spark.createDataFrame(rows, schema))
    assert once.count() == 50
    assert once.rdd.getNumPartitions() == 50  # 100 events, two a task


def test_late_clicks_parse_each_time_once(spark, capsys):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    late = clicks.late_clicks(rows, 24 * 3600 + 30 * 60)
    assert {(r["user_id"], r["clicked_at"]) for r in late.collect()} == {
        (r[3], r[1]) for r in ROWS if RECEIVED - dt.datetime.fromisoformat(r[1]) > dt.timedelta(hours=24, minutes=30)}
    late.explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("malformed click time") == 1
