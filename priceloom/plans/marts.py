"""Analytical marts: year-over-year inflation, monthly fuel prices, and a comparison of the two.

Year-over-year change uses a 12-row lag within each series. After a missing month, the base is more
than a year earlier; `inflation.compute_calendar_yoy` shows where this affects the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from priceloom.functions.numbers import percent_change
from priceloom.operators.reshape import union_by_name
from priceloom.operators.series import date_ordered_window, resample_monthly
from priceloom.plans.clean import NATIONAL, PRICES, STATES, Feed
from priceloom.plans.star import join_division_dimension
from priceloom.rules import MARKET, OVERALL, READINGS_PER_YEAR, TRANSPORT

MONTHLY_PRICE_PLACES = 3


def yoy_base(column: str, series_key: Sequence[str]) -> Column:
    """Return the lagged value of `column` used as the base for year-over-year change."""
    return lag(column, READINGS_PER_YEAR).over(
        date_ordered_window(series_key, "month_date")
    )


def with_yoy(
    df: DataFrame, column: str, series_key: Sequence[str], name: str
) -> DataFrame:
    """Add the year-over-year percent change of `column` as the column `name`."""
    with_base = df.withColumn("_base", yoy_base(column, series_key))
    return with_base.withColumn(name, percent_change(col(column), col("_base"))).drop(
        "_base"
    )


def with_inflation(readings: DataFrame, feed: Feed, name: str = "yoy_pct") -> DataFrame:
    """Add the year-over-year change of the index to the clean readings of a CPI feed."""
    return with_yoy(readings, "cpi_index", feed.series, name)


def build_national_inflation(
    clean_national: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Compute national inflation per market, mapped division and month."""
    joined = join_division_dimension(
        with_inflation(clean_national, NATIONAL), divisions
    )
    return joined.select(
        MARKET, "month_date", "division_code", "division_name", "cpi_index", "yoy_pct"
    )


def build_state_inflation(
    clean_states: DataFrame, division: str = OVERALL
) -> DataFrame:
    """Compute inflation for one division per market, state and month."""
    readings = with_inflation(
        clean_states.filter(col("division_code") == division), STATES
    )
    return readings.select(MARKET, "month_date", "state_name", "cpi_index", "yoy_pct")


def build_monthly_prices_with_counts(clean_prices: DataFrame) -> DataFrame:
    """Compute mean prices per market and month, with `n_dates` to identify sparse or incomplete months."""
    return resample_monthly(
        clean_prices, PRICES.series, PRICES.date, PRICES.measures, MONTHLY_PRICE_PLACES
    )


def build_monthly_prices(clean_prices: DataFrame) -> DataFrame:
    """Compute mean prices per market and month."""
    return build_monthly_prices_with_counts(clean_prices).drop("n_dates")


def align_transport_with_fuel(
    clean_national: DataFrame, fuel_monthly: DataFrame
) -> DataFrame:
    """Return months that have both transport CPI and fuel prices, with all columns and both year-over-year changes.

    The RON97 change is computed from the rounded monthly means, over matched months only. Both inputs have at
    most one row per market and day, so the alignment and both windows share a single shuffle by market.
    """
    key = [MARKET, "month_date"]
    transport = clean_national.filter(col("division_code") == TRANSPORT).drop(
        "division_code"
    )
    combined = union_by_name(
        [transport, fuel_monthly.withColumn("_priced", lit(True))]
    ).repartition(MARKET)
    aligned = combined.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in key)
    )
    readings = with_yoy(
        aligned.filter("cpi_index IS NOT NULL"),
        "cpi_index",
        [MARKET],
        "transport_cpi_yoy_pct",
    )
    matched = readings.filter("_priced").drop("_priced")
    return with_yoy(matched, "ron97_rm", [MARKET], "ron97_yoy_pct")


def transport_vs_fuel(clean_national: DataFrame, fuel_monthly: DataFrame) -> DataFrame:
    """Return transport inflation with petrol prices and the RON97 year-over-year change."""
    aligned = align_transport_with_fuel(clean_national, fuel_monthly)
    return aligned.select(
        MARKET,
        "month_date",
        "transport_cpi_yoy_pct",
        "ron95_rm",
        "ron97_rm",
        "ron97_yoy_pct",
    )
