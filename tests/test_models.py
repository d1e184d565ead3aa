"""Test models and estimates against brute-force references or by their accuracy on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from priceloom.models import basket, forecast, nowcast, profiles, regimes, trend, triage
from priceloom.plans.clean import NATIONAL, PRICES
from priceloom.queries import analysis, modelling
from priceloom.queries.derived import DerivedTables
from priceloom.queries.sql import duckdb_sql
from tests import brute_force
from tests.compare import connect
from tests.tables import FETCHED_AT, month_starts, tuples, write_tables

SERIES = ["market_id", "division_code"]
STATE = ["market_id", "state_name"]
NEW_YEAR = date(2026, 1, 1)
EDGE_CASE_PRICES = st.floats(-5, 5) | st.sampled_from([2.05, 2.05, 3.0, 1e12])


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, query_name, *sort_columns) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return (
            connection.sql(duckdb_sql(query_name))
            .df(date_as_object=True)
            .sort_values(list(sort_columns), ignore_index=True)
        )


def to_sorted_pandas(df, *sort_columns) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def reference_profiles(data_dir) -> pd.DataFrame:
    pivoted_pdf = run_reference_sql(data_dir, "cpi_yoy_state").pivot(
        index=STATE, columns="month_date", values="yoy_pct"
    )
    return (
        pivoted_pdf[[date(2025, month, 1) for month in range(1, 13)]]
        .dropna()
        .sort_index()
    )


def test_trend_matches_hodrick_prescott_reference(spark, data_dir):
    trend_pdf = to_sorted_pandas(
        modelling.inflation_trend(spark, data_dir), *SERIES, "month_date"
    )
    assert list(trend_pdf.cpi_index) == list(
        run_reference_sql(
            data_dir, "national_readings", *SERIES, "month_date"
        ).cpi_index
    )
    for _, series in trend_pdf.groupby(SERIES):
        np.testing.assert_allclose(
            series.trend_index,
            brute_force.hodrick_prescott_trend(series.cpi_index, 14_400),
            rtol=1e-8,
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.floats(10, 500), min_size=1, max_size=9), min_size=1, max_size=6
    )
)
def test_short_series_in_one_batch_are_smoothed_independently(batch):
    actual = trend.smooth(
        np.concatenate(batch), np.array([len(series) for series in batch]), 14_400
    )
    np.testing.assert_allclose(
        actual,
        np.concatenate([brute_force.hodrick_prescott_trend(s, 14_400) for s in batch]),
        atol=1e-6,
    )


def test_regimes_segment_each_price_history_at_minimum_cost(spark, data_dir):
    regimes_pdf = to_sorted_pandas(
        modelling.fuel_price_regimes(spark, data_dir), "market_id", "start_date"
    )
    prices_pdf = run_reference_sql(
        data_dir, "clean_fuel_price", "market_id", "price_date"
    ).dropna(subset="ron95_rm")
    assert set(regimes_pdf.market_id) == set(prices_pdf.market_id)
    for market_id, history in prices_pdf.groupby("market_id"):
        market_regimes = regimes_pdf[regimes_pdf.market_id == market_id]
        prices_by_date = history.set_index("price_date").ron95_rm
        segments = [
            prices_by_date.loc[regime.start_date : regime.end_date]
            for regime in market_regimes.itertuples()
        ]
        assert list(pd.concat(segments).index) == list(prices_by_date.index)
        assert list(market_regimes.n_prices) == [len(segment) for segment in segments]
        assert list(market_regimes.mean_rm) == pytest.approx(
            [segment.mean() for segment in segments]
        )
        assert brute_force.segmentation_cost(segments) == pytest.approx(
            brute_force.min_segmentation_cost(prices_by_date.values)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_PRICES, min_size=1, max_size=40), min_size=1, max_size=4
    )
)
def test_regimes_are_optimal_with_constant_and_extreme_prices(batch):
    lengths = np.array([len(history) for history in batch])
    labels_by_series = np.split(
        regimes.regime_labels(np.concatenate(batch), lengths, 1.0),
        lengths.cumsum()[:-1],
    )
    for prices, labels in zip(map(np.array, batch), labels_by_series, strict=True):
        assert (np.diff(labels) >= 0).all()
        cost = brute_force.segmentation_cost(
            prices[labels == label] for label in set(labels)
        )
        assert cost == pytest.approx(brute_force.min_segmentation_cost(prices))


def assert_optimal_mixture(components, target, weights):
    """Assert that the weights lie on the simplex and shifting weight to any component cannot reduce the squared error."""
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    residuals = components @ weights - target
    gradient = (components - target[:, None]).T @ residuals / len(target)
    assert gradient.min() >= np.mean(residuals**2) * (1 - 1e-6) - 1e-9


def test_basket_weights_are_optimal(spark, medium_dir):
    weights_pdf = to_sorted_pandas(
        modelling.implied_basket_weights(spark, medium_dir), *SERIES
    )
    readings_pdf = run_reference_sql(medium_dir, "national_readings")
    complete_months_pdf = readings_pdf.pivot(
        index=["market_id", "month_date"], columns="division_code", values="cpi_index"
    ).dropna()
    history_by_market = {
        market_id: history
        for market_id, history in complete_months_pdf.groupby("market_id")
        if len(history) >= 36
    }
    assert history_by_market and set(weights_pdf.market_id) == set(history_by_market)
    for market_id, weights in weights_pdf.groupby("market_id"):
        components = history_by_market[market_id].drop(columns="overall")
        target = history_by_market[market_id].overall.values
        assert list(weights.division_code) == list(components.columns) and set(
            weights.n_dates
        ) == {len(target)}
        assert_optimal_mixture(components.values, target, weights.weight.values)
        np.testing.assert_allclose(
            weights.rmse,
            np.sqrt(np.mean((components.values @ weights.weight.values - target) ** 2)),
        )


@pytest.mark.parametrize("seed", range(12))
def test_mixture_weights_handle_duplicate_constant_and_irrelevant_components(seed):
    rng = np.random.default_rng(seed)
    components = 100 + rng.normal(0.2, 1, (40, 13)).cumsum(axis=0)
    components[:, 1], components[:, 2] = components[:, 0], 100
    target = [
        components[:, 0],
        components.mean(axis=1),
        components.max(axis=1) + 300,
        rng.uniform(10, 500, 40),
    ][seed % 4]
    assert_optimal_mixture(
        components, target, basket.fit_mixture_weights(components, target)
    )


def test_comovement_groups_use_exact_threshold_and_do_not_span_markets(spark):
    levels = [
        (2**62, "a", 0.6),
        (2**62, "b", 1.1),
        (2**62, "c", 1.6),
        (2**62, "d", 2.11),
        (2**62 + 1, "e", 1.9),
    ]
    rows = [(market_id, name, [level] * 12) for market_id, name, level in levels]
    groups_df = profiles.find_comovement_groups(
        spark.createDataFrame(rows, [*STATE, "profile"])
    )
    assert tuples(groups_df, "state_name", "group_name", "group_size") == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_clustering_few_identical_profiles_gives_zero_distances(spark):
    profiles_df = spark.createDataFrame(
        [(1, name, [2.37] * 12) for name in "abc"], [*STATE, "profile"]
    )
    assert (
        tuples(profiles.cluster_inflation_profiles(profiles_df), "distance")
        == [(0.0,)] * 3
    )


def test_forecast_covers_series_with_enough_history_and_reading_at_origin(
    spark, data_dir
):
    expected = []
    for key, series in run_reference_sql(data_dir, "national_readings").groupby(SERIES):
        cpi_by_month = dict(zip(series.month_date, series.cpi_index, strict=True))
        if (
            date(2025, 12, 1) in cpi_by_month
            and sum(month_date < NEW_YEAR for month_date in cpi_by_month) >= 24
        ):
            expected += [
                (*key, month_date, cpi_by_month.get(month_date))
                for month_date in (date(2026, month, 1) for month in range(1, 7))
            ]
    forecast_df = modelling.cpi_forecast(spark, data_dir)
    assert tuples(forecast_df.drop("forecast_index")) == expected
    assert all(0 < value < np.inf for (value,) in tuples(forecast_df, "forecast_index"))


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    readings_pdf = run_reference_sql(medium_dir, "national_readings")
    origin_pdf = readings_pdf[readings_pdf.month_date == date(2025, 12, 1)]
    forecast_pdf = (
        to_sorted_pandas(modelling.cpi_forecast(spark, medium_dir))
        .dropna()
        .merge(origin_pdf, on=SERIES)
    )
    model_error, naive_error = (
        (forecast_pdf[column] / forecast_pdf.actual_index - 1).abs().median()
        for column in ("forecast_index", "cpi_index")
    )
    assert model_error <= 0.5 * naive_error


def test_forecast_ignores_future_readings(spark, small_dir):
    readings_df = DerivedTables(spark, small_dir).readings(NATIONAL)
    with_future, without_future = (
        tuples(forecast.forecast_indexes(df, NEW_YEAR).drop("actual_index"))
        for df in (readings_df, readings_df.where(col("month_date") < NEW_YEAR))
    )
    assert with_future == without_future


def test_forecast_trains_on_full_history(spark, tmp_path):
    rising_readings = [
        (month, 100 * 1.02 ** (step // 12))
        for step, month in enumerate(month_starts(1990, 60))
    ]
    rows = [
        (1, month, "overall", index, FETCHED_AT)
        for month, index in [*rising_readings, ("2025-12-01", 200.0)]
    ]
    forecast_df = modelling.cpi_forecast(
        spark, write_tables(tmp_path, cpi_headline=rows)
    )
    assert [
        index for (index,) in tuples(forecast_df, "forecast_index")
    ] == pytest.approx([204] * 6)


def test_nowcast_passes_through_fuel_price_shock_and_is_robust_to_outliers(
    spark, tmp_path
):
    months = month_starts(2018, 97)
    fuel_prices = 3 * np.exp(
        np.append(np.random.default_rng(0).normal(0, 0.03, 96), 0).cumsum()
    )
    transport_index = 100 * (fuel_prices / 3) ** 0.2
    fuel_prices[30] *= 10
    transport_index[50] *= 3
    prices_by_market = {
        1: fuel_prices,
        2: np.append(fuel_prices[:-1], 1.3 * fuel_prices[-1]),
    }
    input_dir = write_tables(
        tmp_path,
        cpi_headline=[
            (market_id, month, "07", value, FETCHED_AT)
            for market_id in prices_by_market
            for month, value in zip(months, transport_index)
        ],
        fuelprice=[
            (m, month, 2.0, price, 2.0, "level", FETCHED_AT)
            for m in prices_by_market
            for month, price in zip(months, prices_by_market[m])
        ],
    )
    (_, baseline_yoy), (_, shocked_yoy) = tuples(
        modelling.transport_nowcast(spark, input_dir), "market_id", "predicted_yoy_pct"
    )
    assert (100 + shocked_yoy) / (100 + baseline_yoy) == pytest.approx(
        1.3**0.2, abs=0.005
    )


def test_nowcast_outperforms_naive_baseline(spark, medium_dir):
    nowcast_pdf = to_sorted_pandas(modelling.transport_nowcast(spark, medium_dir))
    model_error, naive_error = (
        nowcast_pdf[["predicted_yoy_pct", "previous_yoy_pct"]]
        .sub(nowcast_pdf.actual_yoy_pct, axis=0)
        .abs()
        .median()
    )
    assert model_error <= 0.7 * naive_error


def test_nowcast_has_no_target_leakage(spark, small_dir):
    data = DerivedTables(spark, small_dir)
    march = date(2026, 3, 1)
    perturbation = (col("month_date") >= march).cast("int")
    perturbed_df = data.clean(NATIONAL).withColumn(
        "cpi_index", col("cpi_index") + perturbation
    )
    original_nowcast_df, perturbed_nowcast_df = (
        nowcast.nowcast_transport(df, data.fuel_monthly(), NEW_YEAR).where(
            col("month_date") <= march
        )
        for df in (data.clean(NATIONAL), perturbed_df)
    )
    assert (
        tuples(original_nowcast_df.drop("actual_yoy_pct"))
        == tuples(perturbed_nowcast_df.drop("actual_yoy_pct"))
        != []
    )


def test_triage_scores_every_recent_price(spark, data_dir):
    prices_pdf = run_reference_sql(data_dir, "prices_by_fuel", *triage.PRICE_KEY)
    scores_pdf = to_sorted_pandas(
        modelling.price_outlier_triage(spark, data_dir), *triage.PRICE_KEY
    )
    assert (
        scores_pdf[prices_pdf.columns].values.tolist()
        == prices_pdf[prices_pdf.price_date >= date(2025, 1, 1)].values.tolist()
    )
    assert scores_pdf.corrupt_score.between(0, 1).all()


def test_triage_learns_from_one_label_per_class(spark, tmp_path):
    months = month_starts(2024, 18)
    prices = [
        (1, month, None, 30.0 if month[5:7] == "03" else 3.0, None, "level", FETCHED_AT)
        for month in months
    ]
    # The analysts' labels contradict what the prior weights would predict.
    reviews = [
        (1, 1, date(2024, 3, 1), "ron97", "genuine"),
        (2, 1, date(2024, 8, 1), "ron97", "corrupt"),
    ]
    scores_df = modelling.price_outlier_triage(
        spark, write_tables(tmp_path, fuelprice=prices, price_reviews=reviews)
    )
    assert tuples(scores_df, "corrupt_score", "price_rm")[0][1] == 30.0


def test_triage_has_high_holdout_auc_without_label_leakage(spark, medium_dir):
    data = DerivedTables(spark, medium_dir)
    cutoff_date = date(2025, 1, 1)
    reviews_df = data.read("price_reviews")
    with_all_reviews_df, with_earlier_reviews_df, without_reviews_df = (
        triage.triage_prices(data.clean(PRICES), df, cutoff_date)
        for df in (
            reviews_df,
            reviews_df.where(col("price_date") < cutoff_date),
            reviews_df.limit(0),
        )
    )
    assert (
        tuples(with_all_reviews_df)
        == tuples(with_earlier_reviews_df)
        != tuples(without_reviews_df)
    )
    for scores_df in (with_all_reviews_df, without_reviews_df):
        labelled_pdf = to_sorted_pandas(
            scores_df.join(
                triage.get_latest_review_labels(reviews_df), list(triage.PRICE_KEY)
            )
        )
        corrupt_scores, genuine_scores = (
            labelled_pdf[labelled_pdf.label == label].corrupt_score.values
            for label in (1, 0)
        )
        assert (np.sign(corrupt_scores[:, None] - genuine_scores).mean() + 1) / 2 >= 0.8


@pytest.mark.parametrize(
    "query",
    [
        analysis.approx_inflation_quantiles,
        analysis.approx_series_counts,
        modelling.inflation_trend,
        modelling.fuel_price_regimes,
        modelling.implied_basket_weights,
        modelling.similar_states,
        modelling.state_comovement_groups,
        modelling.state_inflation_clusters,
        modelling.cpi_forecast,
        modelling.transport_nowcast,
        modelling.price_outlier_triage,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
