"""Choose join strategies and task counts that are safe for the input's estimated size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_DIMENSION_BYTES = 8 * 2**20

# About a million readings, at a few bytes each on disk.
BYTES_PER_TASK = 4 * 2**20
MIN_TASK_BYTES = 64 * 2**10
MAX_TASKS = 50_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes, ignores filters and doesn't trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's auto-broadcast threshold, and so fits in a single task."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_task_count(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Estimate the tasks needed to fit each partition of a materialized `df` in memory and keep all cores busy.

    Adaptive query execution sizes partitions by shuffle bytes, so it would overload tasks with highly compressible rows.
    Above `MAX_TASKS`, such as when Spark doesn't know the size, this falls back to `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes > MAX_TASKS * bytes_per_task:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    return max(1, min_parallelism, math.ceil(size_bytes / bytes_per_task))


def broadcast_if_small(dimension_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension is within `MAX_DIMENSION_BYTES`; otherwise leave it to a shuffle join."""
    return (
        broadcast(dimension_df)
        if estimate_size_bytes(dimension_df) <= MAX_DIMENSION_BYTES
        else dimension_df
    )


def hint_hash_join(narrow_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small table, or else a shuffle hash join to avoid sorting the other side."""
    return narrow_df.hint(
        "broadcast"
        if estimate_size_bytes(narrow_df) <= MAX_DIMENSION_BYTES
        else "shuffle_hash"
    )
