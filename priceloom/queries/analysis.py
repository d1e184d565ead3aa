"""Descriptive analyses of inflation and pump prices."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans import (
    baskets,
    estimates,
    fuel,
    gaps,
    inflation,
    marts,
    star,
    transport,
)
from priceloom.plans.clean import NATIONAL, PRICES, STATES
from priceloom.queries.derived import DerivedTables
from priceloom.rules import TRANSPORT


def cpi_yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar YoY inflation per state and division, showing where a 12-row lag gives a different result."""
    return inflation.compute_calendar_yoy(
        DerivedTables(spark, data_dir).readings(STATES)
    )


def hottest_divisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three divisions with the highest inflation in each market and month."""
    return inflation.get_top_divisions(
        DerivedTables(spark, data_dir).cpi_yoy_national()
    )


def inflation_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether headline inflation is broad-based or driven by a few divisions, per market and month."""
    return inflation.compute_breadth(DerivedTables(spark, data_dir).cpi_yoy_national())


def inflation_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's headline inflation into division contributions using the published basket weights."""
    tables = DerivedTables(spark, data_dir)
    return baskets.compute_contributions(tables.cpi_yoy_national(), tables.baskets())


def core_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core inflation per market and month: excluding food and transport, trimmed mean and median."""
    tables = DerivedTables(spark, data_dir)
    return baskets.compute_core_measures(tables.cpi_yoy_national(), tables.baskets())


def cpi_state_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing months in each state series from changes in the national index, flagging imputed rows."""
    tables = DerivedTables(spark, data_dir)
    return gaps.fill_state_gaps(tables.readings(STATES), tables.clean(NATIONAL))


def state_spread_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dispersion of inflation across states per market and month."""
    return inflation.compute_state_spread(
        DerivedTables(spark, data_dir).cpi_yoy_state()
    )


def state_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's inflation with the national rate for the same division and month."""
    tables = DerivedTables(spark, data_dir)
    return inflation.compare_state_to_national(
        tables.readings(STATES), tables.clean(NATIONAL)
    )


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index statistics with subtotals by state, quarter and year, for drill-down in BI tools."""
    tables = DerivedTables(spark, data_dir)
    return star.build_index_rollup(tables.clean(STATES), tables.read("divisions"))


def cpi_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every state series to 2024 = 100, so that levels are comparable across states and markets."""
    return inflation.rebase(DerivedTables(spark, data_dir).readings(STATES))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust every national series, so that consecutive months are comparable."""
    return inflation.apply_seasonal_adjustment(
        DerivedTables(spark, data_dir).readings(NATIONAL)
    )


def approx_inflation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of state inflation across all markets, per division and month."""
    return estimates.estimate_inflation_quantiles(
        DerivedTables(spark, data_dir).readings(STATES)
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of reporting series and states per month, per year and overall."""
    tables = DerivedTables(spark, data_dir)
    return estimates.estimate_series_counts(tables.listed(tables.usable(STATES)))


def price_freeze_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a pump price was unchanged."""
    return fuel.find_price_freezes(DerivedTables(spark, data_dir).clean(PRICES))


def fuel_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's yearly minimum and maximum price per market, with their dates."""
    return fuel.compute_yearly_extremes(DerivedTables(spark, data_dir).clean(PRICES))


def real_fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation-adjusted weekly pump prices."""
    tables = DerivedTables(spark, data_dir)
    return fuel.compute_real_prices(tables.clean(PRICES), tables.clean(NATIONAL))


def fuel_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate RON97 price changes with transport inflation, per market and lead in months."""
    return transport.compute_lead_correlation(
        DerivedTables(spark, data_dir).transport_vs_fuel()
    )


def rolling_transport_fuel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation between pump price changes and transport inflation."""
    return transport.compute_rolling_correlation(
        DerivedTables(spark, data_dir).transport_vs_fuel()
    )


def state_transport_fuel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each state's transport inflation with its market's RON97 price changes."""
    tables = DerivedTables(spark, data_dir)
    return transport.compute_state_correlation(
        marts.build_state_inflation(tables.clean(STATES), TRANSPORT),
        tables.transport_vs_fuel(),
    )


def fuel_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pass-through of RON97 price changes to each market's transport inflation."""
    return transport.estimate_pass_through(
        DerivedTables(spark, data_dir).transport_vs_fuel()
    )


def pass_through_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's fuel pass-through to transport inflation under administered and floating RON95 prices."""
    return transport.estimate_pass_through_by_regime(
        DerivedTables(spark, data_dir).transport_vs_fuel()
    )
