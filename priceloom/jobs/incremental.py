"""Incrementally update stored tables from batches of raw rows.

The first batch creates the table. Later batches may arrive out of order or be replayed, and each
writes only the affected rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from priceloom.operators.reshape import union_by_name
from priceloom.plans.clean import NATIONAL, STATES, Feed
from priceloom.plans.marts import with_inflation
from priceloom.plans.star import (
    STATE_NATURAL_KEY,
    join_division_dimension,
    build_state_dimension,
)
from priceloom.rules import MARKET
from priceloom.scratch import materialize
from priceloom.storage.tables import Table, TableStore, Version, bucket_by_id


def define_upsert_table(name: str, feed: Feed, prune_by: str | None = None) -> Table:
    """Define a table that keeps a feed's latest row per key. An older fetch never overwrites a newer one."""
    return Table(name, key=feed.key, precedence=feed.precedence, prune_by=prune_by)


STATE_READINGS = define_upsert_table("state_readings", STATES)
NATIONAL_INFLATION = Table(
    "national_inflation", key=NATIONAL.key, prune_by=bucket_by_id(MARKET)
)
STATE_DIMENSION = Table("dim_state")


def _get_latest_readings(
    feed: Feed, batch_df: DataFrame, divisions: DataFrame
) -> DataFrame:
    latest_df = join_division_dimension(feed.winners(feed.usable(batch_df)), divisions)
    return latest_df.select(*feed.key, "cpi_index", "fetched_at")


def upsert_state_readings(
    batch_df: DataFrame, divisions: DataFrame, table_dir: str
) -> Version:
    """Upsert raw state rows into `STATE_READINGS` and return the published version.

    Existing rows aren't scanned: the table's precedence resolves duplicate keys on read or during compaction.
    """
    with TableStore(batch_df.sparkSession, table_dir).revise() as draft:
        draft.merge(STATE_READINGS, _get_latest_readings(STATES, batch_df, divisions))
    return draft


def classify_upsert_changes(old_version: Version, new_version: Version) -> DataFrame:
    """Label each state reading in `new_version` as 'inserted', 'updated' or 'unchanged' since `old_version`."""
    old_df = old_version.read(STATE_READINGS.name).select(
        *STATES.key, col("cpi_index").alias("old_index")
    )
    outcome = (
        when(isnull("old_index"), "inserted")
        .when(col("old_index") != col("cpi_index"), "updated")
        .otherwise("unchanged")
    )
    joined_df = new_version.read(STATE_READINGS.name).join(old_df, STATES.key, "left")
    return joined_df.select(
        *STATES.key, "cpi_index", "fetched_at", outcome.alias("outcome")
    )


def refresh_national_inflation(
    batch_df: DataFrame, divisions: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert raw national rows into `NATIONAL_INFLATION` and return the rows whose index or YoY rate changed.

    A late-arriving or revised reading changes the base values for later readings, so every series in the
    batch is fully recomputed. Only changed rows are written.
    """
    incoming_df = _get_latest_readings(NATIONAL, batch_df, divisions)
    with TableStore(batch_df.sparkSession, table_dir).revise() as draft:
        if NATIONAL_INFLATION.name in draft:
            incoming_df = materialize(incoming_df)
            existing_df = draft.lookup(
                NATIONAL_INFLATION.name, incoming_df.select(*NATIONAL.series)
            )
            updates_df = materialize(_recompute_series(existing_df, incoming_df))
            draft.merge(NATIONAL_INFLATION, updates_df.select(*existing_df.columns))
        else:
            initial_df = draft.merge(
                NATIONAL_INFLATION, with_inflation(incoming_df, NATIONAL)
            )
            updates_df = initial_df.withColumns(
                dict.fromkeys(["old_index", "old_yoy_pct"], lit(None).cast("double"))
            )
    change_type = (
        when(isnull("old_index"), "inserted").otherwise("updated").alias("change_type")
    )
    changed_df = updates_df.filter(
        "NOT (cpi_index <=> old_index AND yoy_pct <=> old_yoy_pct)"
    )
    return changed_df.select(
        *NATIONAL.key, change_type, "old_index", "cpi_index", "old_yoy_pct", "yoy_pct"
    )


def _recompute_series(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Recompute inflation and return the rows to upsert, along with their previous values.

    Rows where only `fetched_at` changed are included, since the new fetch must take precedence over older revisions.
    """
    old_cols = {
        "old_index": "cpi_index",
        "old_yoy_pct": "yoy_pct",
        "old_fetch": "fetched_at",
    }
    candidates = union_by_name(
        [
            existing_df.withColumns(
                {name: col(source) for name, source in old_cols.items()}
            ),
            incoming_df,
        ]
    )
    # Both inputs have one row per key, so a single shuffle by series covers both the merge and the window.
    merged_df = (
        candidates.repartition(*NATIONAL.series)
        .groupBy(*NATIONAL.key)
        .agg(
            F.max(struct(*NATIONAL.precedence)).alias("winner"),
            *(F.max(name).alias(name) for name in old_cols),
        )
        .select(*NATIONAL.key, "winner.*", *old_cols)
    )
    is_unchanged = " AND ".join(
        f"{name} <=> {source}" for name, source in old_cols.items()
    )
    return with_inflation(merged_df, NATIONAL).filter(f"NOT ({is_unchanged})")


def extend_state_dimension(batch_df: DataFrame, table_dir: str) -> DataFrame:
    """Insert new states with sequential surrogate keys and return the full dimension with an `is_new` flag."""
    states = STATES.usable(batch_df).select(*STATE_NATURAL_KEY).distinct()
    max_key = 0
    with TableStore(batch_df.sparkSession, table_dir).revise() as draft:
        if STATE_DIMENSION.name in draft:
            existing_df = draft.read(STATE_DIMENSION.name)
            max_key = existing_df.agg(F.max("state_key")).first()[0] or 0
            states = states.join(existing_df, list(STATE_NATURAL_KEY), "left_anti")
        draft.merge(
            STATE_DIMENSION, build_state_dimension(states, first_key=max_key + 1)
        )
    return draft.read(STATE_DIMENSION.name).withColumn(
        "is_new", col("state_key") > max_key
    )
