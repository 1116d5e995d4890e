"""Batches of similar-length sequences that waste as little padding as possible.

Sequences are padded to the upper edge of their length bucket. The edges come
from a dynamic program over the histogram of all lengths, so no other choice of
as many buckets pads less. Each bucket is then cut into batches that fill the
token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000


def bucket_edges(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper edges of at most ``buckets`` length buckets with the least total padding.

    ``lengths`` are distinct and ascending. Among equal solutions the one with
    the fewest buckets is taken.
    """
    rows, tokens = np.cumsum(np.append(0, counts)), np.cumsum(np.append(0, counts * lengths))
    best, cuts = np.full(len(rows), np.inf), []
    best[0] = 0
    for _ in range(min(buckets, len(lengths))):
        held, cut, previous = best.copy(), np.full(len(rows), -1), best + tokens
        for j in range(1, len(rows)):
            cost = previous[:j] - lengths[j - 1] * rows[:j]
            i = int(cost.argmin())
            total = cost[i] + lengths[j - 1] * rows[j] - tokens[j]
            if total < best[j]:
                held[j], cut[j] = total, i
        best = held
        cuts.append(cut)
    edges, j = [], len(rows) - 1
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            edges.append(int(lengths[j - 1]))
            j = cut[j]
    return edges[::-1]


def pack_batches(docs: DataFrame, tokens: Column | str, *, id_col: str = "doc_id", max_tokens: int = 8192,
                 batch_tokens: int = 262_144, buckets: int = 16) -> DataFrame:
    """One row per training sequence: ``id_col``, ``first_token``, ``n_tokens``, ``padded_tokens`` and ``batch``.

    ``tokens`` gives each document's length. Documents longer than ``max_tokens``
    become several sequences, of ``max_tokens`` but for the last. ``padded_tokens``
    is the edge of the sequence's bucket; batches are numbered from 0 within it,
    and all but its last hold ``batch_tokens // padded_tokens`` sequences. A null or
    zero length keeps its row, with ``padded_tokens`` and ``batch`` null. Repeated
    rows are packed like any other, other columns are ignored. Only the histogram
    reaches the driver, with ``max_tokens`` rows at most.
    """
    tokens = F.expr(tokens) if isinstance(tokens, str) else tokens
    length = F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long")
    pieces = (docs.select(F.col(id_col).alias("id"), length.alias("length"))
              .select("id", "length", F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L) div {max_tokens})")).alias("piece"))
              .selectExpr("id", f"piece * {max_tokens} AS first_token",
                          f"least(length - piece * {max_tokens}, {max_tokens}L) AS n_tokens").checkpoint())
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    edges = bucket_edges(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    shards = 1 + int(histogram["count"].sum()) // SHARD_ROWS

    edge = F.get(F.filter(F.lit(edges).cast("array<long>"), lambda e: e >= F.col("n_tokens")), F.lit(0))
    placed = pieces.withColumns({
        "padded_tokens": F.when(F.col("n_tokens") > 0, edge),
        "shard": F.pmod(F.xxhash64("id", "first_token"), F.lit(shards)).cast("int")})
    before = Window.partitionBy("padded_tokens").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("padded_tokens", "shard").count()
               .select("padded_tokens", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("padded_tokens", "shard").orderBy("id", "first_token"))
    full = placed.where("padded_tokens IS NOT NULL").withColumn("place", place).join(offsets, ["padded_tokens", "shard"])
    batch = F.expr(f"(offset + place - 1) div ({batch_tokens} div padded_tokens)")
    columns = [F.col("id").alias(id_col), "first_token", "n_tokens", "padded_tokens"]
    return full.select(*columns, batch.alias("batch")).unionByName(
        placed.where("padded_tokens IS NULL").select(*columns, F.lit(None).cast("long").alias("batch")))
