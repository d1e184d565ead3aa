"""Tests for the physical plans generated for large tables."""

import re

import pytest
from pyspark.sql.functions import col

from priceloom.jobs.landing import latest_valid_response
from priceloom.plans import marts, serving, star
from priceloom.plans.clean import FEEDS, NATIONAL, STATES
from priceloom.queries import analysis, audits, dashboard, modelling
from priceloom.queries.derived import DerivedTables
from priceloom.sources.responses import FEED_KEY, records, validate, join_bodies

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def data(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return DerivedTables(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.dataset_id)
def test_cleaning_deduplicates_map_side_before_single_shuffle(data, plan_of, feed):
    _, map_side = plan_of(data.clean(feed)).split("Exchange")
    assert "partial_max" in map_side


def test_index_feeds_are_cleaned_without_sorting(data, plan_of):
    assert "Sort" not in plan_of(data.clean(STATES))


def test_division_filter_is_pushed_down_to_raw_scan(data, plan_of):
    for df in (
        data.cpi_yoy_state(),
        serving.build_headline_history(data.inflation(NATIONAL)),
    ):
        assert "EqualTo(division,overall)" in plan_of(df)


def test_market_filter_is_pushed_down_to_every_raw_scan(data, plan_of):
    assert (
        plan_of(data.transport_vs_fuel().filter(col("market_id") == 5)).count(
            "EqualTo(market_id,5)"
        )
        == 2
    )


def test_transport_vs_fuel_adds_one_shuffle_after_cleaning_and_averaging(data, plan_of):
    assert plan_of(data.transport_vs_fuel()).count("Exchange") == 4


def test_landing_does_not_sort_response_bodies(data, plan_of):
    responses_df = data.read("api_responses")
    latest_valid_df = (
        validate(responses_df)
        .groupBy(*FEED_KEY)
        .agg(latest_valid_response())
        .select(*FEED_KEY, "snapshot.*")
    )
    assert not re.findall("Sort.*body", plan_of(latest_valid_df))
    assert "Sort" not in plan_of(join_bodies(latest_valid_df, responses_df).distinct())


def test_year_over_year_change_uses_single_lag(data, plan_of):
    assert plan_of(marts.with_inflation(data.clean(STATES), STATES)).count("lag(") == 1


def test_bodies_are_parsed_once(data, plan_of):
    for transform in (validate, records):
        assert (
            plan_of(transform(data.read("api_responses"))).count("from_json(ArrayType")
            == 1
        )


def test_state_facts_broadcast_only_divisions_table(data, plan_of):
    facts_df = star.state_facts(
        data.clean(STATES),
        star.build_state_dimension(data.usable(STATES)),
        data.read("divisions"),
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan_of(facts_df)) == [
        "division_code"
    ]


@pytest.mark.parametrize(
    "query",
    [
        dashboard.state_comparison_latest,
        dashboard.explorer_history,
        dashboard.findings_summary_lines,
        audits.series_freshness,
        audits.series_month_gaps,
        audits.state_coverage,
        audits.headline_first_release,
        audits.snapshot_diff,
        analysis.state_vs_national,
        analysis.real_fuel_prices,
        analysis.approx_series_counts,
        modelling.cpi_forecast,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, small_dir, plan_of, query
):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python", plan_of(query(spark, small_dir))
    )
