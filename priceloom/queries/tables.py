"""Individual warehouse tables and extracts. Each is published to `out_dir`, replacing the old one, and read back."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.jobs import export
from priceloom.jobs.warehouse import QUARANTINE
from priceloom.plans import star
from priceloom.plans.clean import (
    FEEDS,
    NATIONAL,
    PRICES,
    STATES,
    Feed,
    get_rejected_rows,
)
from priceloom.queries.derived import DerivedTables
from priceloom.scratch import output_folder
from priceloom.session import run_concurrently
from priceloom.storage.tables import TableStore


def _open_store(spark: SparkSession, out_dir: str | None) -> TableStore:
    return TableStore(spark, output_folder(spark, out_dir))


def _publish_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    raw_df = DerivedTables(spark, data_dir).read(feed.dataset_id)
    with _open_store(spark, out_dir).revise() as draft:
        clean_df, _ = run_concurrently(
            spark,
            lambda: draft.replace(feed.clean_table, feed.clean(raw_df)),
            lambda: draft.replace(
                f"quarantine.{feed.dataset_id}", feed.rejected(raw_df)
            ),
        )
    return clean_df


def _publish_extract(
    extract: export.Extract, mart_df: DataFrame, out_dir: str | None
) -> DataFrame:
    folder = output_folder(mart_df.sparkSession, out_dir)
    export.publish_extracts(mart_df.sparkSession, {extract.mart: mart_df}, folder)
    return extract.read(mart_df.sparkSession, folder)


def clean_fuel_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one typed row of price levels per market and date, and quarantine rejected rows."""
    return _publish_clean(spark, data_dir, out_dir, PRICES)


def clean_cpi_national(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one valid national index value per market, date and division, and quarantine rejected rows."""
    return _publish_clean(spark, data_dir, out_dir, NATIONAL)


def clean_cpi_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one valid index value per market, date, state and division, and quarantine rejected rows."""
    return _publish_clean(spark, data_dir, out_dir, STATES)


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every raw row that fails validation, unmodified, with its rejection reason."""
    return _open_store(spark, out_dir).replace(
        QUARANTINE, get_rejected_rows(DerivedTables(spark, data_dir).feeds())
    )


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension, with calendar attributes for every date in the clean feeds."""
    date_dfs = (
        DerivedTables(spark, data_dir).usable(feed).select(feed.date) for feed in FEEDS
    )
    return _open_store(spark, out_dir).replace(
        "marts.dim_date", star.build_date_dimension(date_dfs)
    )


def dim_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the state dimension for all markets, with consecutive, deterministic surrogate keys."""
    states_df = star.build_state_dimension(
        DerivedTables(spark, data_dir).usable(STATES)
    )
    return _open_store(spark, out_dir).replace("marts.dim_state", states_df)


def fact_cpi_national(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the national CPI fact table for known divisions."""
    derived = DerivedTables(spark, data_dir)
    facts_df = star.build_national_facts(
        derived.clean(NATIONAL), derived.read("divisions")
    )
    return _open_store(spark, out_dir).replace("marts.fact_cpi_national", facts_df)


def fact_cpi_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the state CPI fact table for known divisions, keyed by the state dimension."""
    derived = DerivedTables(spark, data_dir)
    facts_df = star.state_facts(
        derived.clean(STATES),
        star.build_state_dimension(derived.usable(STATES)),
        derived.read("divisions"),
    )
    return _open_store(spark, out_dir).replace("marts.fact_cpi_state", facts_df)


def fact_fuel_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the weekly price history with one column per fuel, keyed by the date dimension."""
    return _open_store(spark, out_dir).replace(
        "marts.fact_fuel_price", DerivedTables(spark, data_dir).fact_fuel_price()
    )


def cpi_yoy_national(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish national year-over-year inflation per market, division and month."""
    return _open_store(spark, out_dir).replace(
        "marts.cpi_yoy_national", DerivedTables(spark, data_dir).cpi_yoy_national()
    )


def cpi_yoy_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish overall year-over-year inflation per market, state and month."""
    return _open_store(spark, out_dir).replace(
        "marts.cpi_yoy_state", DerivedTables(spark, data_dir).cpi_yoy_state()
    )


def fuel_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish mean fuel prices per market and month."""
    return _open_store(spark, out_dir).replace(
        "marts.fuel_monthly", DerivedTables(spark, data_dir).fuel_monthly()
    )


def transport_vs_fuel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly transport inflation with fuel prices and the year-over-year change in RON97."""
    return _open_store(spark, out_dir).replace(
        "marts.transport_vs_fuel", DerivedTables(spark, data_dir).transport_vs_fuel()
    )


def export_cpi_national(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export national inflation by division to CSV."""
    return _publish_extract(
        export.NATIONAL_EXTRACT,
        DerivedTables(spark, data_dir).cpi_yoy_national(),
        out_dir,
    )


def export_cpi_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export overall inflation by state to CSV."""
    return _publish_extract(
        export.STATE_EXTRACT, DerivedTables(spark, data_dir).cpi_yoy_state(), out_dir
    )


def export_fuel_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export weekly fuel prices to CSV."""
    return _publish_extract(
        export.PRICE_EXTRACT, DerivedTables(spark, data_dir).fact_fuel_price(), out_dir
    )


def export_transport_vs_fuel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export paired transport and RON97 changes to CSV."""
    return _publish_extract(
        export.TRANSPORT_EXTRACT,
        DerivedTables(spark, data_dir).transport_vs_fuel(),
        out_dir,
    )
