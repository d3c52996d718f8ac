"""Size thresholds that control how operators partition and broadcast data.

All are regular Spark configuration settings. They affect a job's execution plan, never its result.
"""

from pyspark.sql import SparkSession

MAX_TASK_ROWS = "spark.doorplate.maxTaskRows"
MAX_BROADCAST_BYTES = "spark.doorplate.maxBroadcastBytes"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or group assigned to a single task."""
    return int(spark.conf.get(MAX_TASK_ROWS, "1000000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_unbuffered_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions a task can write without buffering rows."""
    return int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
