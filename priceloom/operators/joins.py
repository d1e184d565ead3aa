"""Join helpers for null or missing keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from priceloom.operators.sizing import broadcast_if_small


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return [
        col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
        for name in join_keys
    ]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`, or anti-join if `keep` is false. Null-safe."""
    condition = null_safe_join_condition("rows", "keys", keys_df.columns)
    return df.alias("rows").join(
        keys_df.alias("keys"), condition, "left_semi" if keep else "left_anti"
    )


def flag_missing_keys(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where the row's key is missing from the dimension. Duplicate dimension keys add no rows."""
    dimension_keys = broadcast_if_small(
        dimension_df.select(*join_keys).distinct().withColumn(flag_col, lit(False))
    )
    return df.join(dimension_keys, list(join_keys), "left").withColumn(
        flag_col, col(flag_col).isNull()
    )
