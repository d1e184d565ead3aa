"""Entry points that run the streaming jobs until all available input is processed.

When rerun with the same `out_dir`, each job resumes from its checkpoint and reads only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloom.scratch import output_folder
from priceloom.sources.tables import Inputs
from priceloom.storage.tables import TableStore, Version
from priceloom.streaming import monitors, tables


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    start_query: Callable[..., StreamingQuery],
    *sources: str
) -> Version:
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    start_query(*map(inputs.stream, sources), folder).awaitTermination()
    return TableStore(spark, folder).latest()


def stream_snapshot_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each feed's current snapshot and its valid and invalid response counts."""
    return monitors.landing_status(
        _run_stream_to_completion(
            spark, data_dir, out_dir, monitors.maintain_landing, "api_responses"
        )
    )


def stream_clean_cpi_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean state CPI table, upserting revised values."""
    version = _run_stream_to_completion(
        spark, data_dir, out_dir, tables.maintain_clean_states, "cpi_state"
    )
    return version.read(tables.CLEAN_STATES.name)


def stream_fuel_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly mean fuel prices from weekly prices and their corrections."""
    version = _run_stream_to_completion(
        spark, data_dir, out_dir, tables.maintain_fuel_monthly, "fuelprice"
    )
    return version.read(tables.FUEL_MONTHLY.name)


def stream_latest_inflation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each state's latest overall inflation for a live dashboard."""
    version = _run_stream_to_completion(
        spark, data_dir, out_dir, tables.maintain_latest_inflation, "cpi_state"
    )
    return version.read(tables.LATEST_INFLATION.name)


def stream_transport_vs_fuel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the transport vs. fuel comparison from the monthly CPI and weekly price streams."""
    version = _run_stream_to_completion(
        spark,
        data_dir,
        out_dir,
        tables.maintain_transport_vs_fuel,
        "cpi_headline",
        "fuelprice",
    )
    return version.read(tables.TRANSPORT_VS_FUEL.name)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each implausible fuel price as soon as it is ingested."""
    version = _run_stream_to_completion(
        spark, data_dir, out_dir, monitors.raise_price_alerts, "fuelprice"
    )
    return version.read(monitors.PRICE_ALERTS.name)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally count delivered, rejected and late state CPI records per market and day."""
    version = _run_stream_to_completion(
        spark, data_dir, out_dir, monitors.monitor_load, "cpi_state"
    )
    return version.read(monitors.DAILY_LOAD.name)
