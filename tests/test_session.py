from restock.session import cluster_conf


def test_cluster_conf_enables_adaptive_execution_and_scales_partitions():
    small, large = cluster_conf(8), cluster_conf(8000)
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 32000
    assert small["spark.sql.session.timeZone"] == "UTC"
