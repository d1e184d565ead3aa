"""Entry points that run each job with its upstream stages. `out_dir` gets one subfolder per stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from priceloom import files
from priceloom.jobs import landing, warehouse
from priceloom.jobs.checks import check_warehouse
from priceloom.jobs.dashboard import dashboard_points
from priceloom.jobs.export import export_extracts
from priceloom.jobs.refresh import Folders, refresh
from priceloom.jobs.report import write_report
from priceloom.jobs.reviews import apply_reviews
from priceloom.operators.reshape import union_by_name
from priceloom.plans.clean import FEEDS, PRICES
from priceloom.plans.quality import Thresholds
from priceloom.plans.serving import DEFAULT_FROM_YEAR
from priceloom.queries.derived import DerivedTables
from priceloom.rules import MARKET, PRICE_RANGE
from priceloom.scratch import output_folder
from priceloom.session import run_concurrently
from priceloom.sources.responses import NUMBER_FIELDS, TEXT_FIELDS
from priceloom.sources.tables import Inputs
from priceloom.storage.tables import TableStore


def _resolve_folders(spark: SparkSession, out_dir: str | None) -> Folders:
    return Folders.below(output_folder(spark, out_dir))


def _run_warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Folders:
    inputs = Inputs(spark, data_dir)
    folders = _resolve_folders(spark, out_dir)
    warehouse.build_warehouse(
        inputs.feeds(), inputs.read("divisions"), folders.warehouse
    )
    return folders


def _store_served_marts(spark: SparkSession, data_dir: str) -> str:
    """Write only the four marts used by the report and extracts, and return their scratch folder."""
    derived = DerivedTables(spark, data_dir)
    folder = output_folder(spark)
    with TableStore(spark, folder).revise() as draft:
        run_concurrently(
            spark,
            lambda: draft.replace("marts.cpi_yoy_national", derived.cpi_yoy_national()),
            lambda: draft.replace("marts.cpi_yoy_state", derived.cpi_yoy_state()),
            lambda: draft.replace("marts.fact_fuel_price", derived.fact_fuel_price()),
            lambda: draft.replace(
                "marts.transport_vs_fuel", derived.transport_vs_fuel()
            ),
        )
    return folder


def snapshot_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Land the latest valid responses for one or all datasets and report each feed as refreshed, kept or failed."""
    return landing.land_responses(
        Inputs(spark, data_dir).read("api_responses"),
        _resolve_folders(spark, out_dir).landing,
        dataset,
    )


def raw_layer_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the responses, load the snapshots into one raw table per dataset, and return all records."""
    root = output_folder(spark, out_dir)
    landing_dir = Folders.below(root).landing
    landing.land_responses(Inputs(spark, data_dir).read("api_responses"), landing_dir)
    with TableStore(spark, files.join(root, "raw")).revise() as draft:
        warehouse.write_raw_layer(draft, landing.read_raw_feeds(spark, landing_dir))
    columns = ["position", *TEXT_FIELDS, *NUMBER_FIELDS, "malformed"]
    return union_by_name(
        draft.read(feed.raw_table).select(MARKET, feed.tag(), *columns)
        for feed in FEEDS
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the feeds and return the size of each stored table."""
    return warehouse.profile_tables(
        warehouse.open_warehouse(
            spark, _run_warehouse_build(spark, data_dir, out_dir).warehouse
        )
    )


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Rebuild the warehouse and run all post-load data quality checks for each market."""
    folders = _run_warehouse_build(spark, data_dir, out_dir)
    return check_warehouse(spark, folders.warehouse, folders.checks, thresholds)


def findings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the marts, publish the report and chart data, and return each market's findings."""
    return write_report(
        spark,
        _store_served_marts(spark, data_dir),
        _resolve_folders(spark, out_dir).report,
    )


def bi_export_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the marts, export them as four CSV extracts, and return an export summary."""
    return export_extracts(
        spark,
        _store_served_marts(spark, data_dir),
        _resolve_folders(spark, out_dir).extracts,
    )


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the API responses and return each market's main findings and failed checks."""
    inputs = Inputs(spark, data_dir)
    return refresh(
        inputs.read("api_responses"),
        inputs.read("divisions"),
        _resolve_folders(spark, out_dir),
    )


def dashboard_from_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    market_id: int | None = None,
    division_names: Sequence[str] | None = None,
    from_year: int = DEFAULT_FROM_YEAR,
) -> DataFrame:
    """Build the warehouse once, then query its marts for the data points of all five dashboard panels."""
    stored_warehouse = warehouse.open_warehouse(
        spark, _run_warehouse_build(spark, data_dir, out_dir).warehouse
    )
    return dashboard_points(stored_warehouse, market_id, division_names, from_year)


def reviewed_fuel_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    price_range: tuple[float, float] = PRICE_RANGE,
) -> DataFrame:
    """Publish fuel prices with analyst verdicts applied, along with the pending review queue."""
    derived = DerivedTables(spark, data_dir)
    return apply_reviews(
        derived.clean(PRICES),
        derived.read("price_reviews"),
        output_folder(spark, out_dir),
        price_range,
    )
