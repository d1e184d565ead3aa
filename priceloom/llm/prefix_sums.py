"""Prefix sums within groups of any size, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def group_key(column: str) -> Column:
    """The column wrapped as `group.value`. Joins match a null inside a struct, so null is a group like any other."""
    return struct(col(column).alias("value")).alias("group")


def with_prefix_sums(blocks: DataFrame, amount: str) -> DataFrame:
    """Add `before`, the sum of `amount` over the earlier rows of the row's `group`.

    `blocks` comes from `sorted_blocks`, ordered by `group` first. Sums run inside each block, and a
    group's block totals give each of its blocks an offset, so no task sees more than a block of a group.
    """
    piece = ["group", "_block"]
    totals = blocks.groupBy(*piece).agg(F.sum(amount).alias("_sum"))
    up_to_block = F.sum("_sum").over(Window.partitionBy("group").orderBy("_block"))
    offsets = totals.select(*piece, (up_to_block - col("_sum")).alias("_offset"))
    in_block = F.sum(amount).over(Window.partitionBy(*piece).orderBy("_place")) - col(
        amount
    )
    return (
        blocks.join(offsets, piece)
        .withColumn("before", col("_offset") + in_block)
        .drop("_offset")
    )
