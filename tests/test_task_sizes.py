from thermogrid import session
from thermogrid.sources.stored import store

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_limit_task_size_keeps_smaller_setting_and_restores_config(spark, configure):
    for configured_size, expected_size in (
        ("1m", "1m"),
        ("1GB", str(session.TASK_BYTES)),
    ):
        configure({MAX_PARTITION_BYTES_KEY: configured_size})
        with session.limit_task_size(spark):
            assert (
                spark.conf.get(MAX_PARTITION_BYTES_KEY) == expected_size
                and spark.conf.get(INITIAL_PARTITIONS_KEY) == "512"
            )
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY) == configured_size
            and spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None
        )
