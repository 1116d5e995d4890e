"""Document fingerprints by winnowing.

A text is read as pieces: each run of up to 16 visible characters is one, and a
longer run has one for every 16 characters in a row, starting at each of its
characters, so that text without spaces is read alike wherever a passage begins.
Hashes of three pieces in a row roll over it, and of every four neighbouring
hashes the smallest is kept with its position, the rightmost one if several are
equal. Any passage of six pieces that two texts share therefore leaves at least
one common hash in both fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.expressions import indices, let
from restock.llm.tables import stored

PIECE = r"(?=(\S{16}|(?<!\S)\S{1,15}))(?:\S(?=\S{15})|\S+)"
GRAM = 3
WINDOW = 4
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1
NEIGHBOUR_ROWS = 4_000
PARTS = 512


def winnow(text: Column) -> Column:
    """The kept grams of a text as longs: 32 bits of hash, then the position counted down from ``LAST_PLACE``.

    The order of such numbers puts the rightmost of equal hashes first.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)), lambda p: F.xxhash64(p))
    grams = let(pieces, lambda h: F.transform(indices(F.size(h), GRAM), lambda i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*(F.get(h, i + j) for j in range(GRAM))), 32), PLACE_BITS) + (F.lit(LAST_PLACE) - i)))
    return let(grams, lambda g: F.array_distinct(F.transform(
        indices(F.size(g), WINDOW), lambda i: F.least(*(F.get(g, i + j) for j in range(WINDOW))))))


def written(kept: Column) -> Column:
    """A fingerprint as text: ``hash@position`` of each kept gram, in the order of the text."""
    return F.array_join(F.transform(kept, lambda g: F.concat_ws(
        "@", F.lower(F.hex(F.shiftright(g, PLACE_BITS))), (F.lit(LAST_PLACE) - g.bitwiseAND(F.lit(LAST_PLACE))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part (0 to 1) of the distinct hashes in two fingerprints; 1 if both are empty."""
    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda g: F.shiftright(g, PLACE_BITS)))

    return let(hashes(a), lambda x: let(hashes(b), lambda y: let(F.size(F.array_intersect(x, y)), lambda n: F.when(
        F.size(x) + F.size(y) > 0, n / (F.size(x) + F.size(y) - n)).otherwise(F.lit(1.0)))))


def with_next_text(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next document by ascending id; after the last comes the first.

    Ids are dealt into ranges of about ``NEIGHBOUR_ROWS`` rows, estimated from
    quantiles so that gaps between ids do no harm, and each range also receives
    the first document of the next one. Texts are shuffled once. Null texts
    become empty. Rows with the same id follow each other in the order of their texts.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shares = F.array(*(F.lit(i / PARTS) for i in range(PARTS + 1)))
    n, cuts = docs.agg(F.count("*"), F.percentile_approx("id", shares, 10_000)).first()
    parts = [(a, max(b - a, 1)) for a, b in zip(cuts or [0], (cuts or [0, 1])[1:])]
    steps = 1 + n // (PARTS * NEIGHBOUR_ROWS)
    starts = F.lit([a for a, _ in parts]).cast("array<long>")
    widths = F.lit([w for _, w in parts]).cast("array<long>")
    part = F.greatest(F.size(F.filter(starts, lambda s: s <= F.col("id"))) - 1, F.lit(0))
    ranged = docs.withColumn("part", part).withColumn("range", F.col("part") * steps + F.least(F.greatest(F.floor(
        (F.col("id") - F.get(starts, F.col("part"))) / F.get(widths, F.col("part")) * steps), F.lit(0)), F.lit(steps - 1)))

    order = Window.orderBy("range")
    firsts = ranged.groupBy("range").agg(F.min("id").alias("id"))
    last = F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = stored(firsts.select("id", F.coalesce(F.lag("range").over(order), last).alias("range")), "range_starts")
    borrowed = (docs.join(firsts, "id").groupBy("range", "id").agg(F.min("text").alias("text"))
                .select("range", F.lit(True).alias("borrowed"), "id", "text"))
    rows = ranged.select("range", F.lit(False).alias("borrowed"), "id", "text").unionByName(borrowed)
    following = F.lead("text").over(Window.partitionBy("range").orderBy("borrowed", "id", "text"))
    return rows.withColumn("next_text", following).where("NOT borrowed").select("id", "text", "next_text")


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint, and how it changes when the text's second half is replaced.

    The edited text has its last half (rounded down) replaced by the first as
    many characters of the next document. Returns ``id_col``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of
    the fingerprint to the edited text's (``near_edited``) and to the next
    document's (``near_next``). Null counts as empty, and a single document is its
    own next one. Repeated rows stay and other columns are ignored.
    """
    pairs = with_next_text(docs, id_col=id_col, text_col=text_col).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))")
    kept = (pairs.withColumn("edited", edited)
            .select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), winnow(F.col("text")).alias("own"),
                    winnow(F.col("edited")).alias("other"), winnow(F.col("next_text")).alias("next")))
    return kept.select(F.col("id").alias(id_col), "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
                       written(F.col("other")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("other")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next")).alias("near_next"))
