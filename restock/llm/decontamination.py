"""Benchmark passages inside long documents, found by MinHash and verified exactly.

A document that contains a share t of an item's m shingles lacks at most
(1 - t) * m of them, so it must hold one of any floor((1 - t) * m) + 1. The
search keeps that many of each item's smallest hashes. Items are partitioned by
size m: it sets how many minima are kept and how many shingles a document needs,
so that small documents skip the items they cannot contain. The search therefore
misses nothing, and a document of any length is compared with short items only
where such a minimum occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.expressions import indices, let, plain_words, shingle_hashes
from restock.llm.tables import stored

WORDS = 5
THRESHOLD = 0.8


def item_sketches(items: DataFrame, *, item_col: str = "item_id", text_col: str = "text", words: int = WORDS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``hash``, ``item`` and ``needed`` (fewest shingles of a containing document) of each minimum."""
    sized = (items.select(F.col(item_col).alias("item"),
                          F.array_sort(F.array_distinct(shingle_hashes(plain_words(F.col(text_col)), words))).alias("hashes"))
             .withColumn("m", F.size("hashes")).where("m > 0"))
    return sized.select("item", F.expr(f"int(ceil({threshold} * m - 1e-9))").alias("needed"),
                        F.explode(F.expr(f"slice(hashes, 1, int(floor((1 - {threshold}) * m + 1e-9)) + 1)")).alias("hash"))


def find_candidates(docs: DataFrame, sketches: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS) -> DataFrame:
    """Distinct ``id`` and ``item`` pairs in which the document holds one of the item's minima.

    ``sketches`` is read from storage, so that the planner knows its size and
    broadcasts it only while it is small. Hashes beyond the largest minimum are dropped before the join.
    """
    last = sketches.agg(F.max("hash")).first()[0]
    hashes = (docs.select(F.col(id_col).alias("id"),
                          F.array_distinct(shingle_hashes(plain_words(F.col(text_col)), words)).alias("hashes"))
              .select("id", F.size("hashes").alias("m"), F.explode_outer(F.filter("hashes", lambda h: h <= F.lit(last))).alias("hash")))
    return hashes.join(sketches, "hash").where("m >= needed").select("id", "item").distinct()


def _contained(docs: DataFrame, items: DataFrame, id_col: str, item_col: str, text_col: str, words: int,
               threshold: float) -> DataFrame:
    """``id``, ``item`` and ``containment``, by shingles of ``words`` words.

    The shingles of an item travel to the documents that may contain it, so each
    document is one row however common its phrases are.
    """
    sketches = stored(item_sketches(items, item_col=item_col, text_col=text_col, words=words, threshold=threshold), "item_sketches")
    candidates = stored(find_candidates(docs, sketches, id_col=id_col, text_col=text_col, words=words), "contained_candidates")

    def shingles(text: str) -> Column:
        return F.array_distinct(let(plain_words(F.col(text)), lambda w: F.transform(
            indices(F.size(w), words), lambda i: F.array_join(F.slice(w, i + 1, F.lit(words)), " "))))

    wanted = items.select(F.col(item_col).alias("item"), shingles(text_col).alias("shingles")).distinct()
    suspected = candidates.join(wanted, "item").groupBy("id").agg(F.collect_list(F.struct("item", "shingles")).alias("items"))
    # Ids alone are small enough to pick the suspects by; only their texts are joined with items.
    suspects = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .join(stored(candidates.select("id").distinct(), "suspect_ids"), "id", "left_semi").join(stored(suspected, "suspected"), "id"))
    shares = let(shingles("text"), lambda held: F.transform("items", lambda i: F.struct(
        i["item"].alias("item"), (F.size(F.array_intersect(i["shingles"], held)) / F.size(i["shingles"])).alias("containment"))))
    return suspects.select("id", F.inline(F.filter(shares, lambda s: s["containment"] >= threshold - 1e-9)))


def find_contained_items(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", item_col: str = "item_id",
                         text_col: str = "text", words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``id_col``, ``item_col`` and ``containment`` of every item that a document contains.

    ``containment`` is the share of the item's distinct shingles of ``words`` words
    that occur in the document, ``threshold`` at least. Case and punctuation do not
    count. An item of fewer words is one shingle of just those, and is found
    wherever they follow each other. Null and empty texts on either side match
    nothing, repeated rows give one result, and other columns are ignored.
    """
    width = F.least(F.size(plain_words(F.col(text_col))), F.lit(words))
    widths = [r[0] for r in items.select(width).distinct().collect() if r[0]] or [words]
    found = reduce(DataFrame.unionByName, [
        _contained(docs, items.where(width == w), id_col, item_col, text_col, w, threshold) for w in sorted(widths)])
    return found.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("containment").alias("containment"))
