"""Incremental loads match a full rebuild, regardless of batch order or replayed batches."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from priceloom.jobs import incremental
from priceloom.plans.clean import NATIONAL, STATES
from priceloom.queries.derived import DerivedTables
from priceloom.sources.tables import SCHEMAS
from priceloom.storage.tables import TableStore
from tests.tables import parse_utc, tuples


@pytest.fixture
def data(spark, odd_dir):
    return DerivedTables(spark, odd_dir)


def make_batches_with_replay(raw_df):
    """Split the rows into three batches by hash and append a replay of the first batch."""
    return [
        raw_df.filter(pmod(F.hash(*raw_df.columns), lit(3)) == batch_id)
        for batch_id in (0, 1, 2, 0)
    ]


def test_upserts_match_full_load(data, out_dir):
    for batch_df in make_batches_with_replay(data.read("cpi_state")):
        version = incremental.upsert_state_readings(
            batch_df, data.read("divisions"), out_dir
        )
    expected_df = data.readings(STATES)
    assert tuples(
        version.read(incremental.STATE_READINGS.name), *expected_df.columns
    ) == tuples(expected_df)


def test_incremental_inflation_refresh_matches_full_rebuild(spark, data, out_dir):
    for batch_df in make_batches_with_replay(data.read("cpi_headline")):
        changes_df = incremental.refresh_national_inflation(
            batch_df, data.read("divisions"), out_dir
        )
    assert changes_df.isEmpty()
    columns = [*NATIONAL.key, "cpi_index", "yoy_pct"]
    stored_df = TableStore(spark, out_dir).read(incremental.NATIONAL_INFLATION.name)
    assert tuples(stored_df, *columns) == tuples(data.cpi_yoy_national(), *columns)


def test_late_revision_does_not_overwrite_more_recently_refetched_value(
    spark, data, out_dir
):
    change_counts = []
    for index, fetched_at in (
        (100.0, "2026-01-01"),
        (100.0, "2026-03-01"),
        (105.0, "2026-02-01"),
    ):
        batch_df = spark.createDataFrame(
            [(1, "2025-01-01", "01", index, parse_utc(fetched_at))],
            SCHEMAS["cpi_headline"],
        )
        change_counts.append(
            incremental.refresh_national_inflation(
                batch_df, data.read("divisions"), out_dir
            ).count()
        )
    assert change_counts == [1, 0, 0]


def test_state_surrogate_keys_are_stable_across_batches(data, out_dir):
    raw_df = data.read("cpi_state")
    existing_rows = set()
    for batch_df in (
        raw_df.limit(0),
        raw_df.filter("state > 'a'"),
        raw_df.filter("market_id = 1"),
        raw_df,
        raw_df,
    ):
        dimension_df = incremental.extend_state_dimension(batch_df, out_dir)
        assert (
            set(tuples(dimension_df.filter("NOT is_new").drop("is_new")))
            == existing_rows
        )
        existing_rows = set(tuples(dimension_df.drop("is_new")))
    assert dimension_df.filter("is_new").isEmpty()
    assert sorted(key for key, _, _ in existing_rows) == list(
        range(1, len({row[1:] for row in existing_rows}) + 1)
    )
