"""Clickstream analytics: deduplication, sessions, distinct users and product affinity.

Click times are device times without a zone; durations are computed from
calendar fields of the zoneless timestamps, so no result depends on the
session time zone. Heavy users and products are handled without gathering a hot key
into one task: counts use map-side partial aggregation, distinct counts are
planned by Spark as a two-level aggregation, and sessionization first cuts each
user's events into hourly fragments before merging fragments per user.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.config import CART_ACTION, PAY_ACTION, REMOVE_ACTION, SESSION_GAP_SECONDS, VIEW_ACTION
from restock.functions import event_day, strict_timestamp

CLICK_COLUMNS = ("session_id", "clicked_at", "action", "user_id", "product_id", "received_at")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp.

    Built from the calendar day and the clock fields, so no conversion through
    the session time zone (and its daylight-saving jumps) takes place.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day_micros = F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return day_micros + clock + seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with fractions, as a double, for zoneless timestamps."""
    return (micros(end) - micros(start)).cast("double") / 1e6


# Repeats are removed in as many tasks as the number of events asks for, so that a task's memory does not grow with the log.
LEAST_DEDUP_PARTITIONS = 32
EVENTS_PER_DEDUP_PARTITION = 1_000_000


def click_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw click event (all six columns, NULL equal to NULL), values unchanged.

    Repeats are rare, so events are dealt by their values first instead of being looked up in every input split.
    """
    parts = max(LEAST_DEDUP_PARTITIONS, -(-raw.count() // EVENTS_PER_DEDUP_PARTITION))
    return raw.select(*CLICK_COLUMNS).repartition(parts, *CLICK_COLUMNS).distinct()


def _timed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", strict_timestamp("clicked_at", what="click time", separators="T"))


def session_summary(raw: DataFrame) -> DataFrame:
    """Per session id, over distinct events: events, views, cart adds, products seen, start, end, duration."""
    events = _timed(click_dedup(raw))
    summary = (events.groupBy("session_id")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count_if(F.col("action") == VIEW_ACTION).alias("views"),
                    F.count_if(F.col("action") == CART_ACTION).alias("cart_adds"),
                    F.count_distinct("product_id").alias("products"),
                    F.min("ts").alias("first_at"), F.max("ts").alias("last_at")))
    return summary.withColumn("duration_seconds", seconds_between("first_at", "last_at"))


def inactivity_sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                        fragment_seconds: int = 3600) -> DataFrame:
    """Rebuild sessions per user: a new session starts after more than ``gap_seconds`` without an event.

    Events with a user and a time are cut into fragments within each
    (user, ``fragment_seconds`` bucket), in parallel; consecutive fragments of a
    user are then merged when the gap between them is at most ``gap_seconds``.
    Fragments are far fewer than events, so even a crawler's events never meet in
    a single task. Exact repeats count once: the bucket depends only on the click
    time, so removing repeats within each (user, bucket) partition is exact, and
    one shuffle serves both the repeat removal and the fragment windows. Events
    at equal times stay in one session.
    """
    timed = timed_user_events(raw.select(*CLICK_COLUMNS), keep=CLICK_COLUMNS)
    bucketed = timed.withColumn("bucket", F.floor(F.col("t") / F.lit(fragment_seconds * 1_000_000)))
    events = bucketed.repartition("user_id", "bucket").dropDuplicates([*CLICK_COLUMNS, "bucket"])
    fragments = session_fragments(events.select("user_id", "ts", "t", "bucket"), gap_seconds, fragment_seconds)
    sessions = merge_fragments(fragments, gap_seconds)
    return sessions.select("user_id", "session_start", "session_end", "events")


def session_fragments(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      fragment_seconds: int = 3600) -> DataFrame:
    """Cut events (user_id, ts, t in microseconds) into runs without a gap over ``gap_seconds``,
    within each (user, ``fragment_seconds`` time bucket).

    Output: user_id, start_t, end_t, start_ts, end_ts, events.
    """
    gap = gap_seconds * 1_000_000
    bucketed = events if "bucket" in events.columns else events.withColumn(
        "bucket", F.floor(F.col("t") / F.lit(fragment_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t")
    starts = F.when(F.col("t") - F.lag("t").over(in_bucket) <= gap, 0).otherwise(1)
    return (bucketed.withColumn("new", starts)
            .withColumn("fragment", F.sum("new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "bucket", "fragment")
            .agg(F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.min("ts").alias("start_ts"),
                 F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"))
            .drop("bucket", "fragment"))


def timed_user_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click events with a user and a time, as (user_id, ts, t in microseconds) plus the ``keep`` columns."""
    extra = [c for c in keep if c != "user_id"]
    # Only a missing text has no time, so the text is asked: a condition on the time would parse it once more.
    return (_timed(raw.where("user_id IS NOT NULL AND clicked_at IS NOT NULL"))
            .select("user_id", "ts", micros("ts").alias("t"), *extra))


def merge_fragments(fragments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a user's fragments into sessions: a fragment starting more than ``gap_seconds``
    after every earlier fragment has ended starts a new session.

    Fragments may overlap (for instance when they come from different batches of
    a stream); the running maximum of earlier ends makes the merge exact anyway.
    Input columns: user_id, start_t, end_t (microseconds), start_ts, end_ts, events.
    Output: user_id, session_start, session_end, events, start_t, end_t; a
    session is itself a fragment, so sessions can be merged again with newer ones.
    """
    by_user = Window.partitionBy("user_id").orderBy("start_t", "end_t")
    latest_end = F.max("end_t").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start_t") - latest_end <= gap_seconds * 1_000_000, 0).otherwise(1)
    return (fragments.withColumn("new", new)
            .withColumn("session", F.sum("new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("start_ts").alias("session_start"), F.max("end_ts").alias("session_end"),
                 F.sum("events").alias("events"), F.min("start_t").alias("start_t"), F.max("end_t").alias("end_t"))
            .drop("session"))


def abandoned_carts(raw: DataFrame) -> DataFrame:
    """Products that users added to their cart and have neither removed nor paid for since, with the time of the last add.

    A cart belongs to a user, not to a session. A removal or payment at the time of the add counts as following it.
    Events are reduced to their latest times per user and product before users are put together.
    """
    timed = _timed(raw).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())

    def latest(action: str) -> Column:
        return F.max(F.when(F.col("action") == action, F.col("ts")))

    latest_times = timed.groupBy("user_id", "product_id").agg(
        latest(CART_ACTION).alias("added_at"), latest(REMOVE_ACTION).alias("removed_at"), latest(PAY_ACTION).alias("paid_at"))
    paid = latest_times.groupBy("user_id").agg(F.max("paid_at").alias("paid_at")).where("paid_at IS NOT NULL")
    return (latest_times.drop("paid_at").where("product_id IS NOT NULL AND added_at IS NOT NULL").join(paid, "user_id", "left")
            .where("(removed_at IS NULL OR removed_at < added_at) AND (paid_at IS NULL OR paid_at < added_at)")
            .select("user_id", "product_id", "added_at"))


def pseudonym(value: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text's UTF-8 bytes under ``key``, in lower-case hexadecimal; NULL stays NULL."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.when(value.isNotNull(), F.sha2(F.concat(outer, digest), 256))


def hourly_click_profile(raw: DataFrame) -> DataFrame:
    """Events per hour of device time (0-23) and raw action label; repeats count."""
    timed = _timed(raw).where(F.col("ts").isNotNull())
    return timed.groupBy(F.hour("ts").alias("hour"), "action").agg(F.count(F.lit(1)).alias("events"))


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Exact distinct non-NULL users and events per calendar day of click."""
    timed = _timed(raw).where(F.col("ts").isNotNull())
    return (timed.groupBy(event_day("ts").alias("day"))
            .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events")))


def _approx_users(lg_k: int) -> Column:
    """HyperLogLog estimate of distinct users, from a sketch of 2**``lg_k`` registers.

    Sketches skip empty text, which is a user id like any other; a prefix makes it count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k))


def approx_daily_active_users(raw: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact events and an estimate of distinct users per day."""
    timed = _timed(raw).where(F.col("ts").isNotNull())
    return (timed.groupBy(event_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 _approx_users(lg_k).alias("approx_active_users")))


def _product_views(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("action") == VIEW_ACTION) & F.col("product_id").isNotNull())


def product_unique_viewers(raw: DataFrame) -> DataFrame:
    """Exact distinct viewers and view count per product."""
    return (_product_views(raw).groupBy("product_id")
            .agg(F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("views")))


def approx_product_unique_viewers(raw: DataFrame, lg_k: int = 12) -> DataFrame:
    """Exact views and an estimate of distinct viewers per product, with bounded memory per group."""
    return (_product_views(raw).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("views"), _approx_users(lg_k).alias("approx_viewers")))


def heavy_hitter_products(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all product views, with their view counts.

    One pass with bounded memory: a sketch tracks ``100 / share`` products, which
    keeps the error of a count below a hundredth of the threshold.
    """
    found = _product_views(raw).agg(
        F.expr(f"approx_top_k(product_id, {int(1 / share) + 10}, {int(100 / share)})").alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share) * F.col("total"))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("approx_views")))


def co_viewed_products(raw: DataFrame, min_sessions: int = 5, block_products: int = 1000) -> DataFrame:
    """Unordered product pairs viewed in the same session, in at least ``min_sessions`` sessions.

    The pairs are the result itself, so each session's pairs of products are
    formed, but only among products that can still qualify: a pair can reach
    ``min_sessions`` only if both products do, so products seen in fewer
    sessions are pruned first (exactly, no cap). Repeated views collapse to one
    (session, product) row before the self-join. A session with more than
    ``block_products`` products is dealt into blocks, and each pair of blocks is a
    join key of its own, so that no task forms all pairs of a wide session.
    """
    seen = _product_views(raw).select("session_id", "product_id").distinct()
    frequent = (seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_sessions).select("product_id"))
    kept = seen.join(frequent, "product_id", "left_semi")
    sizes = kept.groupBy("session_id").agg(F.expr(f"int(ceil(count(*) / {block_products}))").alias("blocks"))
    dealt = kept.join(sizes, "session_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.expr("sequence(0, blocks - 1)"))
    a = dealt.select("session_id", F.col("own").alias("i"), every.alias("j"), F.col("product_id").alias("product_a"))
    b = dealt.select("session_id", every.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["session_id", "i", "j"]).where("product_a < product_b")
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def session_cart_rate_by_day(raw: DataFrame) -> DataFrame:
    """Per day of session start: sessions, sessions with a cart add (on any day), and their share."""
    per_session = (_timed(raw).groupBy("session_id")
                   .agg(F.min("ts").alias("start"), F.max(F.col("action") == CART_ACTION).alias("carted"))
                   .where(F.col("start").isNotNull()))
    daily = (per_session.groupBy(event_day("start").alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("carted")).alias("cart_sessions")))
    return daily.withColumn("rate", F.col("cart_sessions").cast("double") / F.col("sessions"))


def late_clicks(raw: DataFrame, allowed_lateness_seconds: int = 2 * 3600) -> DataFrame:
    """Raw click events received more than the allowed lateness after they happened."""
    # The time stands once in the condition, since it is parsed wherever it stands.
    allowed = F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    return _timed(raw).where(F.col("received_at") > F.col("ts") + allowed).select(*CLICK_COLUMNS)


def late_click_report(raw: DataFrame, allowed_lateness_seconds: int = 2 * 3600) -> DataFrame:
    """Per event day: events on time, events late beyond the allowed lateness, and the largest delay."""
    timed = _timed(raw).where(F.col("ts").isNotNull()).withColumn("delay", seconds_between("ts", "received_at"))
    late = F.col("delay") > allowed_lateness_seconds
    return (timed.groupBy(event_day("ts").alias("day"))
            .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))


_TIMED = "(SELECT *, CAST(clicked_at AS TIMESTAMP) AS ts FROM click_log)"

CLICK_DEDUP_SQL = "SELECT DISTINCT * FROM click_log"

SESSION_SUMMARY_SQL = f"""
SELECT session_id, count(*) AS events,
       count(*) FILTER (WHERE action = 'visite produit') AS views,
       count(*) FILTER (WHERE action = 'ajout au panier') AS cart_adds,
       count(DISTINCT product_id) AS products, min(ts) AS first_at, max(ts) AS last_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM (SELECT DISTINCT *, CAST(clicked_at AS TIMESTAMP) AS ts FROM click_log) GROUP BY session_id
"""

INACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT session_id, clicked_at, action, user_id, product_id, received_at FROM click_log),
     t AS (SELECT user_id, CAST(clicked_at AS TIMESTAMP) AS ts FROM e WHERE user_id IS NOT NULL AND clicked_at IS NOT NULL),
     g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTES
                          THEN 0 ELSE 1 END AS new FROM t),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM s GROUP BY user_id, sid
"""

HOURLY_CLICK_PROFILE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, action, count(*) AS events FROM {_TIMED} WHERE ts IS NOT NULL GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM {_TIMED} WHERE ts IS NOT NULL GROUP BY 1
"""

PRODUCT_UNIQUE_VIEWERS_SQL = """
SELECT product_id, count(DISTINCT user_id) AS viewers, count(*) AS views FROM click_log
WHERE action = 'visite produit' AND product_id IS NOT NULL GROUP BY product_id
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH v AS (SELECT product_id FROM click_log WHERE action = 'visite produit' AND product_id IS NOT NULL)
SELECT product_id, count(*) AS approx_views FROM v GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v)
"""

CO_VIEWED_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT session_id, product_id FROM click_log
           WHERE action = 'visite produit' AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

SESSION_CART_RATE_BY_DAY_SQL = f"""
WITH s AS (SELECT session_id, min(ts) AS start, bool_or(action = 'ajout au panier') AS carted
           FROM {_TIMED} GROUP BY session_id)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (WHERE carted) AS cart_sessions,
       count(*) FILTER (WHERE carted) / count(*) AS rate
FROM s WHERE start IS NOT NULL GROUP BY 1
"""

LATE_CLICK_REPORT_SQL = f"""
SELECT CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) <= 7200000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 7200000000) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM {_TIMED} WHERE ts IS NOT NULL GROUP BY 1
"""

ABANDONED_CARTS_SQL = """
WITH c AS (SELECT user_id, product_id, action, CAST(clicked_at AS TIMESTAMP) AS t FROM click_log
           WHERE user_id IS NOT NULL AND clicked_at IS NOT NULL),
a AS (SELECT user_id, product_id, max(t) AS added_at FROM c
      WHERE action = 'ajout au panier' AND product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE c.user_id = a.user_id AND c.t >= a.added_at
    AND (c.action = 'paiement' OR c.action = 'retrait du panier' AND c.product_id = a.product_id))
"""
