"""Packing series into arrays preserves the output rows while shuffling far fewer rows."""

import random
from datetime import date

import pytest

from priceloom.jobs import warehouse
from priceloom.operators.packing import pack_series, unpack_series
from priceloom.plans import star
from priceloom.plans.clean import FEEDS, STATES
from priceloom.plans.load_audits import find_duplicate_keys
from priceloom.sources.tables import Inputs
from tests.compare import assert_matches_sql
from tests.tables import FETCHED_AT, month_starts, tuples, write_tables
from tests.volume import get_shuffle_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")

SERIES_SCHEMA = "market_id BIGINT, month_date DATE, state_name STRING, cpi_index DOUBLE, yoy_pct DOUBLE"


@pytest.fixture(scope="module")
def decade(spark, tmp_path_factory):
    """Return inputs with five state series of 120 months each, in random row order."""
    rows = [
        (1, month, state, "overall", 100.0, FETCHED_AT)
        for state in "ABCDE"
        for month in month_starts(2016, 120)
    ]
    random.Random(1).shuffle(rows)
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("decade"), cpi_state=rows)
    )


@pytest.fixture(scope="module")
def stored(spark, decade, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("stored"))
    warehouse.build_warehouse(decade.feeds(), decade.read("divisions"), warehouse_dir)
    return warehouse.open_warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("batch_bytes", [1, 2**25])
def test_packing_round_trip_preserves_nulls_and_duplicates(spark, batch_bytes):
    input_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "nullif(string(id % 7), '3') AS name",
        "date_from_unix_date(int(nullif(id % 50, 4))) AS day",
        "if(id % 50 > 40 AND id % 3 = 0, NULL, double(id % 11)) AS value",
    )
    count_dfs = (
        df.groupBy(*input_df.columns).count()
        for df in (
            unpack_series(pack_series(input_df, ["name"], "day", batch_bytes)),
            input_df,
        )
    )
    actual, expected = map(tuples, count_dfs)
    assert actual == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.dataset_id)
def test_packed_cleaning_matches_unpacked_for_any_hot_key_threshold(
    spark, odd_dir, feed
):
    raw_df = Inputs(spark, odd_dir).read(feed.dataset_id)
    expected = tuples(feed.clean(raw_df))
    for hot_rows in (1, 30, 100_000):
        assert tuples(feed.clean_in_order(raw_df, hot_rows)) == expected


def test_cleaning_shuffles_one_row_per_series(decade):
    assert get_shuffle_row_counts(STATES.clean_in_order(decade.read("cpi_state"))) == [
        5
    ]


def test_clean_tables_are_clustered_by_series_and_sorted_by_date(stored):
    assert [
        str(row.month_date) for row in stored.read(STATES.clean_table).collect()
    ] == month_starts(2016, 120) * 5


def test_duplicate_audit_shuffles_one_row_per_series(spark, tmp_path):
    rows = [
        (1, month, state, "01", 100.0, FETCHED_AT)
        for state in "AB"
        for month in month_starts(2016, 120)
    ]
    audit_df = find_duplicate_keys(
        Inputs(spark, write_tables(tmp_path, cpi_state=[*rows, rows[0]])).feeds()
    )
    assert max(get_shuffle_row_counts(audit_df)) == 2
    assert tuples(audit_df) == [
        ("cpi_state", 1, date(2016, 1, 1), "A", "01", 2, 1, False)
    ]


@pytest.mark.parametrize("hot_rows", [1, 30], ids=["all series hot", "some series hot"])
def test_duplicate_audit_matches_reference_sql_with_hot_keys(spark, odd_dir, hot_rows):
    assert_matches_sql(
        find_duplicate_keys(Inputs(spark, odd_dir).feeds(), hot_rows),
        "duplicate_key_audit",
        odd_dir,
    )


def test_state_facts_join_to_large_dimension_shuffles_one_row_per_series(stored):
    facts_df = star.state_facts(
        *map(stored.read, (STATES.clean_table, "marts.dim_state", "marts.dim_division"))
    )
    assert get_shuffle_row_counts(facts_df) == [5, 5]
    months = map(date.fromisoformat, month_starts(2016, 120))
    assert tuples(facts_df) == [
        (1, month, state_key, "overall", 100.0)
        for month in months
        for state_key in range(1, 6)
    ]
