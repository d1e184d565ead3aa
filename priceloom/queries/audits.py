"""Audits of the sources, the load and the series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans import load_audits, revisions, series_audits, snapshots, star
from priceloom.plans.clean import FEEDS, NATIONAL, PRICES, STATES
from priceloom.queries.derived import DerivedTables
from priceloom.queries.replays import FIRST_LOAD, split_at
from priceloom.scratch import materialize, output_folder
from priceloom.storage.tables import TableStore


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in source responses, to catch schema drift before it breaks a load."""
    return snapshots.detect_schema_drift(
        DerivedTables(spark, data_dir).read("api_responses")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values each source added, revised or removed between its two latest valid responses."""
    return snapshots.diff_latest_snapshots(
        DerivedTables(spark, data_dir).read("api_responses")
    )


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll outcomes and snapshot staleness for each feed."""
    return snapshots.compute_source_reliability(
        DerivedTables(spark, data_dir).read("api_responses")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by outcome: filtered, superseded, unmapped or loaded."""
    tables = DerivedTables(spark, data_dir)
    return load_audits.reconcile_row_counts(tables.feeds(), tables.read("divisions"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing identical values from conflicting ones."""
    return load_audits.find_duplicate_keys(DerivedTables(spark, data_dir).feeds())


def unmapped_division_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped division codes, whose clean rows are excluded from the fact tables."""
    tables = DerivedTables(spark, data_dir)
    return load_audits.find_unmapped_divisions(tables.feeds(), tables.read("divisions"))


def fact_orphan_audit(
    spark: SparkSession, data_dir: str, dimensions_as_of: datetime = FIRST_LOAD
) -> DataFrame:
    """Count the state facts that would be orphaned if the dimensions were not refreshed along with them."""
    tables = DerivedTables(spark, data_dir)
    feeds_as_of = {
        feed.dataset_id: split_at(tables.usable(feed), dimensions_as_of)[0]
        for feed in FEEDS
    }
    dim_date = materialize(
        star.build_date_dimension(
            feeds_as_of[feed.dataset_id].select(feed.date) for feed in FEEDS
        )
    )
    return load_audits.count_orphan_facts(
        tables.clean(STATES),
        feeds_as_of[STATES.dataset_id],
        dim_date,
        tables.read("divisions"),
    )


def price_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range pump prices, with the previous and next price for context."""
    return series_audits.find_price_violations(
        DerivedTables(spark, data_dir).clean(PRICES)
    )


def yoy_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state readings whose year-over-year change exceeds the sanity threshold, with their base readings."""
    return series_audits.find_yoy_violations(
        DerivedTables(spark, data_dir).readings(STATES)
    )


def index_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jumps in the national index series, distinguishing spikes (typos) from level shifts (rebases)."""
    return series_audits.find_index_jumps(
        DerivedTables(spark, data_dir).readings(NATIONAL)
    )


def series_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in monthly continuity in every national, state and pump-price series."""
    tables = DerivedTables(spark, data_dir)
    return series_audits.audit_month_gaps(tables.feeds(), tables.read("divisions"))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' freshness and its lag behind the most recent series in its feed."""
    tables = DerivedTables(spark, data_dir)
    return series_audits.audit_freshness(tables.feeds(), tables.read("divisions"))


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the previously seen states that are missing an overall index, per market and month."""
    return series_audits.audit_state_coverage(
        DerivedTables(spark, data_dir).usable(STATES)
    )


def weekly_change_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published weekly price changes that are inconsistent with the source's own price levels."""
    return series_audits.find_weekly_change_mismatches(
        DerivedTables(spark, data_dir).read(PRICES.dataset_id)
    )


def cpi_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every version of each state reading with its validity period."""
    tables = DerivedTables(spark, data_dir)
    history = tables.listed(revisions.build_revision_history(tables.usable(STATES)))
    return TableStore(spark, output_folder(spark, out_dir)).replace(
        "cpi_revision_history", history
    )


def headline_first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first release of headline inflation with its latest revision."""
    return revisions.compare_first_release_to_latest(
        DerivedTables(spark, data_dir).usable(NATIONAL)
    )
