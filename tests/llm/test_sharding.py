"""Shards are balanced, without gaps, and narrow in every column they were cut by."""

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from restock.llm.sharding import hilbert_index, shard_by_curve, write_shards


@pytest.mark.parametrize("dims, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_curve_steps_to_neighbours_through_all_cells(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    path = cells[:, index.argsort()]
    assert (np.abs(np.diff(path)).sum(axis=0) == 1).all() and not path[:, 0].any()


def rows(n=3000):
    rng = random.Random(2)
    made = [(i, rng.choice(["en", "en", "en", "de", None]), rng.randint(1, 400), rng.randint(0, 99)) for i in range(n)]
    return made + made[:5] + [(None, None, 1, None)]


SCHEMA = "doc_id long, lang string, size long, slot int"


def test_shards_are_balanced_and_gapless(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(7)
    for size in (None, "size"):
        got = shard_by_curve(docs, ["lang", "size"], 16, size_col=size).toPandas()
        assert len(got) == docs.count() and sorted(got.columns) == ["doc_id", "lang", "shard", "size", "slot"]
        assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
        if size:
            sums = got.groupby("shard")["size"].sum()
            assert len(sums) == 16 and (sums - sums.mean()).abs().max() <= 400
        else:
            counts = got.groupby("shard").size()
            assert len(counts) == 16 and counts.max() - counts.min() <= 1


def test_same_shards_however_the_table_is_split(spark):
    docs = spark.createDataFrame(rows(300), SCHEMA)
    one, other = (sorted(map(tuple, shard_by_curve(d, ["size", "lang"], 5).collect()), key=repr)
                  for d in (docs.coalesce(1), docs.repartition(6)))
    assert one == other


def test_filters_skip_files(spark, scratch):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, rng.random(), rng.random()) for i in range(8000)], "doc_id long, x double, y double")
    write_shards(shard_by_curve(docs, ["x", "y"], 64), f"{scratch}/shards")
    ranges = []
    for file in pq.ParquetDataset(f"{scratch}/shards").fragments:
        table = file.to_table(columns=["x", "y"])
        ranges.append([(min(c.to_pylist()), max(c.to_pylist())) for c in table.columns])
    for column in (0, 1):  # a filter on a tenth of either column reads about a quarter of the files
        read = sum(r[column][0] <= 0.5 and r[column][1] >= 0.4 for r in ranges)
        assert read <= len(ranges) * 0.35


def test_small_tables(spark):
    docs = spark.createDataFrame([(7, "en", 3, 0)], SCHEMA)
    assert [(r.doc_id, r.slot) for r in shard_by_curve(docs, ["lang"], 16, size_col="size").collect()] == [(7, 0)]
    assert shard_by_curve(docs.limit(0), ["lang"], 16).count() == 0
