"""Skew handling for hot keys. These operators never drop or cap rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from priceloom.operators.joins import filter_by_keys
from priceloom.operators.sizing import is_broadcastable
from priceloom.scratch import materialize

# Row count above which a key is considered hot.
ROWS_PER_SALT = 100_000

# Limits the size of the broadcast hot key list. Any key beyond the limit has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Using more salts than shuffle partitions would only add lookup replication.
MAX_SALTS = 500_000

_SAMPLES_PER_HOT_KEY = 50


def split_hot_keys(
    df: DataFrame, key: Sequence[str], skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular-key rows and hot-key rows. The latter is None if there are no hot keys.

    A key is hot if it has roughly `skew_threshold` rows or more. Counts are estimated from a sample, which
    only affects which output a key's rows go to.
    """
    if is_broadcastable(df):
        return df, None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / skew_threshold)
    counts = df.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    top_keys = (
        counts.filter(col("count") >= fraction * skew_threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_keys.drop("count")))
    if hot_keys.isEmpty():
        return df, None
    return filter_by_keys(df, hot_keys, keep=False), filter_by_keys(df, hot_keys)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left equi-join where `df` may be skewed on the join key but `lookup` is not.

    A small lookup is broadcast. Otherwise each hot key is salted with a hash of `spread_by`, using a salt
    count proportional to its row count, and only the lookup rows for hot keys are replicated. Adaptive query
    execution can't handle this skew when the lookup comes directly from an aggregation on the join key.
    """
    on = list(on)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), on, how)
    salt_counts = df.groupBy(*on).agg(
        least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), *on)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
