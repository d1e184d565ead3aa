"""Operators for versioned records: deduplicate to the latest version, or build the full change history."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from priceloom.functions.numbers import composite_sort_key
from priceloom.operators.joins import null_safe_join_condition
from priceloom.operators.numbering import split_into_sorted_blocks
from priceloom.operators.skew import ROWS_PER_SALT, split_hot_keys
from priceloom.scratch import materialize


def get_latest_records(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, ordered by `precedence` and then the other columns, with nulls lowest.

    The result doesn't depend on input order. Partial aggregation means each map task shuffles only one row
    per key, however many duplicates there are.
    """
    other_columns = [
        name for name in df.columns if name not in key and name not in precedence
    ]
    latest = df.groupBy(*key).agg(
        F.max(struct(*precedence, *other_columns)).alias("_winner")
    )
    return latest.select(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def get_latest_values(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    bounds: tuple[float, float],
) -> DataFrame:
    """Return the latest row per key, for rows with a single double `value` within positive `bounds`.

    Costs just over half as much as `get_latest_records`. Every double in range is an integer multiple of
    the lower bound's ULP, so time and value can be encoded losslessly in one numeric sort key.
    """
    low, high = bounds
    if low <= 0 or high / math.ulp(low) >= 2**63:
        raise ValueError(
            f"values within {bounds} don't fit a BIGINT; use latest_version"
        )
    sort_key = composite_sort_key(
        unix_micros(time), (col(value) / math.ulp(low)).cast("long")
    )
    grouped = df.withColumn("_order", sort_key).groupBy(*key)
    return grouped.agg(
        max_by(value, "_order").alias(value), F.max(time).alias(time)
    ).select(*df.columns)


def build_validity_periods(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    skew_threshold: int = ROWS_PER_SALT,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged `value`, which must be non-null.

    Adds `version`, `valid_from` and `valid_to`. Timestamp ties resolve to the highest value.
    Keys with roughly `skew_threshold` rows or more use a slower path that distributes them across tasks.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key, col(time).alias("valid_from")).agg(
            F.max(value).alias(value)
        )

    regular_df, hot_df = split_hot_keys(df, key, skew_threshold)
    # Map-side aggregation gains little without hot keys, so the aggregate and the windows share one shuffle.
    periods = _build_periods(deduplicate(regular_df.repartition(*key)), key, value)
    return (
        periods
        if hot_df is None
        else periods.unionByName(
            _build_periods_in_blocks(deduplicate(hot_df), key, value)
        )
    )


def _build_periods(
    observations: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("valid_from")
    changes = observations.withColumn(
        "_repeat", lag(value).over(window).eqNullSafe(col(value))
    ).filter("NOT _repeat")
    version = row_number().over(window).cast("long")
    valid_to = lead("valid_from").over(window)
    return changes.select(
        *key, version.alias("version"), value, "valid_from", valid_to.alias("valid_to")
    )


def _build_periods_in_blocks(
    observations: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Run `_build_periods` per time block, then merge the results using one summary row per key and block."""
    block_key = [*key, "_block"]
    periods = materialize(
        _build_periods(
            split_into_sorted_blocks(observations, [*key, "valid_from"]),
            block_key,
            value,
        )
    )
    blocks = periods.groupBy(*block_key).agg(
        count("*").alias("_periods"),
        min_by(value, "version").alias("_opening"),
        max_by(value, "version").alias("_closing"),
        F.min("valid_from").alias("_first"),
        F.min("valid_to").alias("_second"),
    )

    # If a block starts with the previous block's last value, that period continues across the boundary.
    asc_window, desc_window = (
        Window.partitionBy(*key).orderBy(order("_block")) for order in (asc, desc)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_carried", lag("_closing").over(asc_window).eqNullSafe(col("_opening"))
    )
    continuation_flag = col("_carried").cast("int")
    n_prior_periods = F.sum(col("_periods") - continuation_flag).over(
        asc_window.rowsBetween(*preceding_frame)
    )
    first_start = when(col("_carried"), col("_second")).otherwise(col("_first"))
    blocks = blocks.select(
        *block_key,
        "_carried",
        (coalesce(n_prior_periods, lit(0)) - continuation_flag).alias("_offset"),
        F.min(first_start)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("_later_start"),
    )

    return (
        periods.alias("pieces")
        .join(
            blocks.alias("blocks"),
            null_safe_join_condition("pieces", "blocks", block_key),
        )
        .filter("version > 1 OR NOT _carried")
        .select(
            *(f"pieces.{name}" for name in key),
            (col("_offset") + col("version")).alias("version"),
            value,
            "valid_from",
            coalesce("valid_to", "_later_start").alias("valid_to"),
        )
    )
