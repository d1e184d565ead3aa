"""Load audits: row count reconciliation, duplicate keys, and rows that dimension joins would silently drop.

The `raw` argument holds the three raw feeds keyed by dataset ID.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from priceloom.functions.numbers import composite_sort_key
from priceloom.operators.joins import flag_missing_keys
from priceloom.operators.packing import find_duplicate_dates
from priceloom.operators.reshape import union_by_name
from priceloom.operators.sizing import broadcast_if_small
from priceloom.operators.skew import ROWS_PER_SALT
from priceloom.plans.clean import FEEDS, NATIONAL, STATES, Feed
from priceloom.plans.star import STATE_NATURAL_KEY
from priceloom.rules import MARKET


def reconcile_row_counts(
    raw: Mapping[str, DataFrame], divisions: DataFrame
) -> DataFrame:
    """Count the raw rows that were filtered, superseded, unmapped and loaded, per feed and market."""

    def count_by_key(feed: Feed) -> DataFrame:
        typed = feed.typed(
            raw[feed.dataset_id].withColumn("usable", feed.is_usable()), "usable"
        )
        key_counts = typed.groupBy(*feed.key, "usable").count()
        if "division_code" in feed.key:
            key_counts = flag_missing_keys(
                key_counts, divisions, ["division_code"], "unmapped"
            )
        else:
            key_counts = key_counts.withColumn("unmapped", lit(False))
        return key_counts.select(feed.tag(), MARKET, "usable", "unmapped", "count")

    is_valid = col("usable")
    is_unmapped = col("unmapped")
    count = col("count")
    grouped = union_by_name(count_by_key(feed) for feed in FEEDS).groupBy(
        "dataset_id", MARKET
    )
    return grouped.agg(
        F.sum(count).alias("n_raw"),
        F.sum(when(is_valid, 0).otherwise(count)).alias("n_filtered"),
        F.sum(when(is_valid, count - 1).otherwise(0)).alias("n_superseded"),
        count_if(is_valid & is_unmapped).alias("n_unmapped"),
        count_if(is_valid & ~is_unmapped).alias("n_loaded"),
    )


def find_duplicate_keys(
    raw: Mapping[str, DataFrame], skew_threshold: int = ROWS_PER_SALT
) -> DataFrame:
    """Find keys with multiple valid rows. A key is `ambiguous` if its latest fetch has conflicting values.

    Series are shuffled as packed arrays, and only rows with duplicate keys are passed downstream. Series with
    roughly `skew_threshold` rows or more are aggregated without packing instead.
    """

    def audit_feed(feed: Feed) -> DataFrame:
        regular_df, hot_df = feed.split_usable(raw[feed.dataset_id], skew_threshold)
        duplicates = find_duplicate_dates(
            regular_df, feed.series, feed.date
        ).repartition(*feed.series)
        return union_by_name(
            summarize_duplicates(feed, df)
            for df in (duplicates, hot_df)
            if df is not None
        )

    def summarize_duplicates(feed: Feed, valid_df: DataFrame) -> DataFrame:
        value_counts = valid_df.groupBy(*feed.key, *feed.measures).agg(
            F.count("*").alias("copies"),
            unix_micros(F.max("fetched_at")).alias("last_fetch"),
        )
        # The latest fetch has conflicting values if its lowest and highest value IDs differ.
        value_id = col("value_id")
        last_fetch = col("last_fetch")
        min_id = min_by(value_id, composite_sort_key(-last_fetch, value_id))
        max_id = max_by(value_id, composite_sort_key(last_fetch, value_id))
        key_counts = (
            value_counts.withColumn("value_id", monotonically_increasing_id())
            .groupBy(*feed.key)
            .agg(
                F.sum("copies").alias("n_rows"),
                F.count("*").alias("n_values"),
                (min_id != max_id).alias("ambiguous"),
            )
        )
        return (
            key_counts.filter("n_rows > 1")
            .withColumnRenamed(feed.date, "date_key")
            .select(feed.tag(), "*")
        )

    key = ["dataset_id", MARKET, "date_key", "state_name", "division_code"]
    return union_by_name(audit_feed(feed) for feed in FEEDS).select(
        *key, "n_rows", "n_values", "ambiguous"
    )


def find_unmapped_divisions(
    raw: Mapping[str, DataFrame], divisions: DataFrame
) -> DataFrame:
    """Find division codes missing from the dimension, with the count and date range of their clean rows."""

    def audit_feed(feed: Feed) -> DataFrame:
        unmapped_df = feed.usable(raw[feed.dataset_id]).join(
            broadcast_if_small(divisions), "division_code", "left_anti"
        )
        return unmapped_df.select(feed.tag(), *feed.key).distinct()

    by_code = union_by_name([audit_feed(NATIONAL), audit_feed(STATES)]).groupBy(
        "dataset_id", MARKET, "division_code"
    )
    return by_code.agg(
        F.count("*").alias("n_clean_rows"),
        F.min("month_date").alias("first_date"),
        F.max("month_date").alias("last_date"),
    )


def count_orphan_facts(
    clean_states: DataFrame,
    dim_state: DataFrame,
    dim_date: DataFrame,
    divisions: DataFrame,
) -> DataFrame:
    """Count orphan state readings per market for each dimension. `n_orphans` counts each orphan only once."""
    facts = flag_missing_keys(
        clean_states.withColumnRenamed("month_date", "date_key"),
        dim_date,
        ["date_key"],
        "undated",
    )
    facts = flag_missing_keys(facts, divisions, ["division_code"], "unlisted")
    state_counts = facts.groupBy(*STATE_NATURAL_KEY).agg(
        F.count("*").alias("facts"),
        count_if("undated").alias("no_date"),
        count_if("unlisted").alias("no_division"),
        count_if(col("undated") | col("unlisted")).alias("strays"),
    )
    unknown_state_facts = when(col("unknown"), col("facts"))
    by_market = flag_missing_keys(
        state_counts, dim_state, STATE_NATURAL_KEY, "unknown"
    ).groupBy(MARKET)
    return by_market.agg(
        F.sum("facts").alias("n_facts"),
        F.sum(unknown_state_facts.otherwise(0)).alias("no_state"),
        F.sum("no_date").alias("no_date"),
        F.sum("no_division").alias("no_division"),
        F.sum(unknown_state_facts.otherwise(col("strays"))).alias("n_orphans"),
    )
