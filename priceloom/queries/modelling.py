"""Model queries: trends, regimes, basket weights, state clusters, and predictions with backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from priceloom.models import basket, forecast, nowcast, profiles, regimes, trend, triage
from priceloom.plans.clean import NATIONAL, PRICES
from priceloom.queries.derived import DerivedTables

FIRST_PREDICTED_MONTH = date(2026, 1, 1)
FIRST_TRIAGED_DAY = date(2025, 1, 1)


def _load_profiles(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return profiles.build_inflation_profiles(
        DerivedTables(spark, data_dir).cpi_yoy_state(), year
    )


def inflation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each national index series with its smoothed trend."""
    return trend.compute_index_trend(DerivedTables(spark, data_dir).readings(NATIONAL))


def fuel_price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market's RON95 history into price regimes to reveal subsidy changes."""
    return regimes.detect_price_regimes(DerivedTables(spark, data_dir).clean(PRICES))


def implied_basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the division weights in each market's overall index."""
    derived = DerivedTables(spark, data_dir)
    return basket.estimate_implied_weights(
        derived.readings(NATIONAL), derived.read("divisions")
    )


def similar_states(
    spark: SparkSession, data_dir: str, year: int = profiles.PROFILE_YEAR
) -> DataFrame:
    """For each state, find the five states across all markets with the most similar inflation profiles."""
    return profiles.find_similar_states(_load_profiles(spark, data_dir, year))


def state_comovement_groups(
    spark: SparkSession, data_dir: str, year: int = profiles.PROFILE_YEAR
) -> DataFrame:
    """Group each market's states by direct or transitive inflation comovement."""
    return profiles.find_comovement_groups(_load_profiles(spark, data_dir, year))


def state_inflation_clusters(
    spark: SparkSession, data_dir: str, year: int = profiles.PROFILE_YEAR
) -> DataFrame:
    """Assign each state to one of eight inflation profile clusters, fitted across all markets."""
    return profiles.cluster_inflation_profiles(_load_profiles(spark, data_dir, year))


def cpi_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_PREDICTED_MONTH
) -> DataFrame:
    """Forecast each national series six months ahead and return the forecasts with the actuals."""
    return forecast.forecast_indexes(
        DerivedTables(spark, data_dir).readings(NATIONAL), first_month
    )


def transport_nowcast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_PREDICTED_MONTH
) -> DataFrame:
    """Nowcast monthly transport inflation from fuel prices and return the predictions with the actuals."""
    derived = DerivedTables(spark, data_dir)
    return nowcast.nowcast_transport(
        derived.clean(NATIONAL), derived.fuel_monthly(), first_month
    )


def price_outlier_triage(
    spark: SparkSession, data_dir: str, since: date = FIRST_TRIAGED_DAY
) -> DataFrame:
    """Score recent fuel prices for likely data entry errors, using a model trained on analyst verdicts."""
    derived = DerivedTables(spark, data_dir)
    return triage.triage_prices(
        derived.clean(PRICES), derived.read("price_reviews"), since
    )
