"""Queries for the dashboard and the report."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.plans import serving, transport
from priceloom.plans.clean import NATIONAL
from priceloom.plans.findings import build_findings, format_summary_lines
from priceloom.plans.star import join_division_dimension
from priceloom.queries.derived import DerivedTables


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest headline, food and transport inflation, and its latest RON97 price."""
    tables = DerivedTables(spark, data_dir)
    return serving.compute_kpis(tables.cpi_yoy_national(), tables.fact_fuel_price())


def dashboard_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dashboard's KPI row as four tiles per market."""
    return serving.format_kpi_tiles(dashboard_kpis(spark, data_dir))


def headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's headline inflation since 2015, flagging the latest value."""
    return serving.build_headline_history(
        DerivedTables(spark, data_dir).inflation(NATIONAL)
    )


def division_breakdown_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions by inflation in each market's latest month, flagging those above the headline rate."""
    return serving.build_division_breakdown(
        DerivedTables(spark, data_dir).cpi_yoy_national()
    )


def state_comparison_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by overall inflation in each market's latest month."""
    return serving.build_state_comparison(
        DerivedTables(spark, data_dir).cpi_yoy_state()
    )


def transport_fuel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's transport inflation with the YoY change in the RON97 price."""
    return transport.compute_correlation(
        DerivedTables(spark, data_dir).transport_vs_fuel()
    )


def division_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's division options and latest selectable start year for each market."""
    tables = DerivedTables(spark, data_dir)
    return serving.build_division_options(
        join_division_dimension(tables.usable(NATIONAL), tables.read("divisions"))
    )


def explorer_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflation history for the explorer's default selection in each market."""
    return serving.get_division_history(
        DerivedTables(spark, data_dir).cpi_yoy_national()
    )


def explorer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflation history for every saved selection of divisions and start year."""
    tables = DerivedTables(spark, data_dir)
    return serving.build_explorer_history(
        tables.cpi_yoy_national(),
        tables.read("explorer_selections"),
        tables.read("divisions"),
    )


def pump_prices_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pump-price history in long format, with one row per date and fuel."""
    return serving.unpivot_price_history(
        DerivedTables(spark, data_dir).fact_fuel_price()
    )


def findings_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's findings as seven summary lines."""
    tables = DerivedTables(spark, data_dir)
    marts = (
        tables.cpi_yoy_national(),
        tables.cpi_yoy_state(),
        tables.fact_fuel_price(),
        tables.transport_vs_fuel(),
    )
    return format_summary_lines(build_findings(*marts))
