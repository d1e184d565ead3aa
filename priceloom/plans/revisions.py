"""Revisions to published values across fetches. Inputs are usable rows, including superseded versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from priceloom.functions.dates import DATE_KEY_YEAR_MULTIPLIER, to_date_key
from priceloom.functions.numbers import percent_change
from priceloom.operators.skew import skew_join
from priceloom.operators.versions import build_validity_periods
from priceloom.plans.clean import STATES
from priceloom.rules import MARKET, OVERALL
from priceloom.scratch import materialize


def build_revision_history(usable_states: DataFrame) -> DataFrame:
    """Return every version of each state reading with its validity period."""
    return build_validity_periods(usable_states, STATES.key, "fetched_at", "cpi_index")


def compare_first_release_to_latest(usable_national: DataFrame) -> DataFrame:
    """Compare each month's calendar YoY headline inflation as of its first fetch with the latest revision."""
    reading_key = [MARKET, "stamp"]
    fetches = materialize(
        usable_national.filter(col("division_code") == OVERALL)
        .groupBy(MARKET, "month_date", "fetched_at")
        .agg(F.max("cpi_index").alias("cpi_index"))
        .withColumn("stamp", to_date_key("month_date"))
    )
    readings = fetches.groupBy(*reading_key).agg(
        F.max("month_date").alias("month_date"),
        F.min("fetched_at").alias("first_seen"),
        min_by("cpi_index", "fetched_at").alias("first_index"),
        max_by("cpi_index", "fetched_at").alias("final_index"),
    )

    # Join each fetch to the single reading that uses it as a YoY base, avoiding a many-to-many self-join.
    base_fetches = fetches.withColumn("stamp", col("stamp") + DATE_KEY_YEAR_MULTIPLIER)
    eligible_fetch_time = when(
        col("fetched_at") <= col("first_seen"), col("fetched_at")
    )
    base_indexes = (
        skew_join(
            base_fetches,
            readings.select(*reading_key, "first_seen"),
            reading_key,
            spread_by=["fetched_at"],
        )
        .groupBy(*reading_key)
        .agg(
            max_by("cpi_index", eligible_fetch_time).alias("first_base"),
            max_by("cpi_index", "fetched_at").alias("final_base"),
        )
    )
    first_yoy, final_yoy = (
        percent_change(col(f"{release}_index"), col(f"{release}_base"))
        for release in ("first", "final")
    )
    return readings.join(base_indexes, reading_key, "left").select(
        MARKET,
        "month_date",
        "first_seen",
        first_yoy.alias("first_yoy_pct"),
        final_yoy.alias("final_yoy_pct"),
        F.round(final_yoy - first_yoy, 2).alias("revision_pp"),
    )
