"""Consecutive row numbers without a window that moves a whole table or group into one task.

Rows are range-partitioned into sorted blocks and materialized, so the blocks remain stable if an executor
is lost. A row's number is its offset within its block plus the sizes of the preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from priceloom.scratch import materialize

# `monotonically_increasing_id` stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def split_into_sorted_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized blocks, adding the block id `_block` and the zero-based offset `_place`."""
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        df.orderBy(*order_by).withColumns(
            {"_block": spark_partition_id(), "_place": row_offset}
        )
    )


def global_row_number(blocks: DataFrame, start: int = 1) -> Column:
    """Return the global row number for the output of `split_into_sorted_blocks`, counting from `start`."""
    block_sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=start,
    )
    return lit(np.fromiter(offsets, np.int64))[col("_block")] + col("_place")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number as `output_col`, ordered by `order_by` and counting from `start`."""
    blocks = split_into_sorted_blocks(df, order_by)
    return blocks.select(
        *df.columns, global_row_number(blocks, start).alias(output_col)
    )


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number per group as `output_col`, ordered by `order_by`. `group_cols` must be non-null."""
    blocks = split_into_sorted_blocks(df, [*group_cols, *order_by])
    block_stats = blocks.groupBy(*group_cols, "_block").agg(
        count("*").alias("_size"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets = block_stats.select(
        *group_cols, "_block", (running_count - col("_last")).alias("_offset")
    )
    with_offsets = blocks.join(offsets, [*group_cols, "_block"])
    return with_offsets.select(
        *df.columns, (col("_offset") + col("_place")).alias(output_col)
    )
