"""Shards that hold neighbours in several columns at once, cut from a Hilbert curve.

Every column is divided into levels that hold about equal shares of the rows,
which makes each row a cell of a grid. A Hilbert curve visits all cells, always
stepping to a neighbour, so a run of it stays compact in every column. Files cut
from such runs have narrow ranges of each column, and a reader that filters on any
of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.tables import stored


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``levels``, an integer array of shape (dimensions, cells).

    The grid is halved along every dimension again and again. The curve enters
    each half turned or mirrored, which is undone from the coarsest bit to the
    finest; the rest is a Gray code of the bits read across the dimensions.
    """
    x = levels.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            upper = row >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(upper, low, swapped)
            row ^= swapped
    index, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            parity ^= row >> bit & 1
            index = index << 1 | parity
    return index


def curve_order(levels: list[str], bits: int) -> Column:
    """Place on the Hilbert curve of the grid cell given by columns of ``levels`` below 2^bits."""
    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.array(columns), bits))

    return index(*levels)


def shares(rows: DataFrame, order: list[str], amount: str, parts: int, name: str) -> DataFrame:
    """``rows`` with ``share``, the one of ``parts`` equal shares of all amounts they fall in, and ``nth``, their place.

    A row counts where the middle of its amount lies when all rows stand in
    ``order``. They are dealt into ranges of the order and summed up within each;
    the totals of the ranges before, as many as there are partitions, are added.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name)
    total = ranged.agg(F.sum(amount)).first()[0] or 1
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ranged.groupBy("part").agg(F.sum(amount).alias("sum"), F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_ahead"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_ahead"))
    inside = Window.partitionBy("part").orderBy(*order)
    up_to = F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = f"(2 * cast(sum_ahead + up_to AS decimal(20, 0)) - {amount})"
    return (ranged.withColumn("up_to", up_to).withColumn("nth", F.row_number().over(inside)).join(ahead, "part")
            .select(*rows.columns, F.expr(f"int({middle} * {parts} div {2 * total})").alias("share"),
                    (F.col("nth") + F.col("n_ahead")).alias("nth")))


def shard_by_curve(docs: DataFrame, dimensions: list[str], shards: int, *, size_col: str | None = None, bits: int = 6,
                   id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0 on without gaps.

    Rows stand in the order of a Hilbert curve over ``dimensions``, columns of any
    orderable type, and within a cell of its grid by id. Shards are runs of that
    order of nearly equal total ``size_col``, a column of positive integers: a
    border is off by half a row at most. Without it they have equal numbers of
    rows, give or take one. Nulls come before all values of a dimension. Equal
    rows are interchangeable, empty tables give empty results, and columns named
    ``shard`` or ``slot`` are replaced. A value that most rows share is spread over
    as many shards as its size asks for.
    """
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), *(F.col(c).alias(f"d{i}") for i, c in enumerate(dimensions)),
        (F.col(size_col) if size_col else F.lit(1)).cast("long").alias("amount"))
    levels = [f"level{i}" for i in range(len(dimensions))]
    for i, level in enumerate(levels):
        values = rows.groupBy(F.col(f"d{i}").alias("value")).agg(F.count("*").alias("n"))
        placed = shares(values, ["value"], "n", 1 << bits, level).select("value", F.col("share").alias(level))
        rows = rows.join(placed, F.col(f"d{i}").eqNullSafe(F.col("value")), "left").drop("value")
    rows = rows.select("row", "id", "amount", curve_order(levels, bits).alias("cell"), F.xxhash64("row").alias("tie"))
    placed = shares(rows, ["cell", "id", "tie"], "amount", shards, "curve")
    first = placed.groupBy("share").agg(F.min("nth").alias("first"))
    return placed.join(first, "share").select("row.*", F.col("share").alias("shard"),
                                              (F.col("nth") - F.col("first")).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_by_curve`` as Parquet, one folder per shard, rows in the order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
