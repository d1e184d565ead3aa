"""Publish the findings and their chart data from a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.jobs.warehouse import open_warehouse
from priceloom.plans import serving, transport
from priceloom.plans.findings import build_findings, format_summary_lines
from priceloom.session import run_concurrently
from priceloom.storage.tables import TableStore

FINDINGS = "findings"


def write_report(spark: SparkSession, warehouse_dir: str, report_dir: str) -> DataFrame:
    """Overwrite the report tables from a single warehouse snapshot and return the findings."""
    warehouse = open_warehouse(spark, warehouse_dir)
    national, states, prices, transport_vs_fuel = (
        warehouse.read(f"marts.{name}")
        for name in (
            "cpi_yoy_national",
            "cpi_yoy_state",
            "fact_fuel_price",
            "transport_vs_fuel",
        )
    )
    with TableStore(spark, report_dir).revise() as report:

        def write_findings_and_summary() -> None:
            findings = report.replace(
                FINDINGS, build_findings(national, states, prices, transport_vs_fuel)
            )
            report.replace("summary_lines", format_summary_lines(findings))

        run_concurrently(
            spark,
            write_findings_and_summary,
            lambda: report.replace(
                "charts.headline_history", serving.build_headline_history(national)
            ),
            lambda: report.replace(
                "charts.division_breakdown", serving.build_division_breakdown(national)
            ),
            lambda: report.replace(
                "charts.state_comparison", serving.build_state_comparison(states)
            ),
            lambda: report.replace(
                "charts.pump_prices", serving.unpivot_price_history(prices)
            ),
            lambda: report.replace(
                "charts.transport_vs_fuel",
                transport.filter_complete_pairs(transport_vs_fuel),
            ),
        )
    return report.read(FINDINGS)
