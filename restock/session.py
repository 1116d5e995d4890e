"""Spark settings for running the jobs on a large cluster.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed ones in sort-merge joins, and turns a join into a
broadcast only when a side's measured size is below the threshold. Shuffle
partitions start high and are coalesced at run time to the advisory size.
Streams keep their state on the executors' disks rather than in memory, backed
up to the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(total_cores: int, partition_bytes: int = PARTITION_BYTES,
                 broadcast_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app: str, total_cores: int, master: str | None = None) -> SparkSession:
    """A session with ``cluster_conf`` applied; ``spark.checkpoint.dir`` comes from the cluster's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in cluster_conf(total_cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
