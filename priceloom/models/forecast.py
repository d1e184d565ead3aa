"""Forecasts for every national index series, alongside the actuals published later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    dayofmonth,
    inline,
    last,
    lit,
    median,
    pmod,
    struct,
    when,
)

from priceloom.functions.dates import calendar_month_diff
from priceloom.operators.series import date_ordered_window
from priceloom.plans.clean import NATIONAL


def forecast_indexes(
    national_readings: DataFrame,
    first_month: date,
    horizon: int = 6,
    min_readings: int = 24,
) -> DataFrame:
    """Forecast `horizon` months starting at `first_month`, using only readings dated before it.

    The forecast origin is the preceding month. Each series is projected from there by its median growth
    from the same calendar month across all earlier years. The median captures both trend and seasonality
    and is robust to data entry errors. Series with no reading at the origin are excluded.
    """
    if first_month.day != 1 or not 1 <= horizon < 12:
        raise ValueError(
            "forecasts start on the first of a month and reach 1 to 11 months ahead"
        )
    index = col("cpi_index")
    month_date = col("month_date")
    origin = add_months(lit(first_month), -1)
    offset = when(dayofmonth(month_date) == 1, calendar_month_diff(origin, month_date))
    readings = national_readings.withColumn("offset", offset).withColumn(
        "ahead", pmod("offset", lit(12))
    )

    # Historical growth is measured from the most recent reading in the same calendar month as the origin.
    origin_month_reading = when(col("ahead") == 0, struct("offset", index))
    base_reading = last(origin_month_reading, ignorenulls=True).over(
        date_ordered_window(NATIONAL.series, "month_date")
    )
    is_comparable = (col("offset") <= 0) & (col("offset") - col("start.offset") < 12)
    growth = when(is_comparable, index / col("start.cpi_index"))
    readings = readings.withColumn("start", base_reading).withColumn("growth", growth)

    steps = (
        struct(
            add_months(origin, months_ahead).alias("month_date"),
            median(when(col("ahead") == months_ahead, col("growth"))).alias("growth"),
            F.max(when(col("offset") == months_ahead, index)).alias("actual_index"),
        )
        for months_ahead in range(1, horizon + 1)
    )
    series = readings.groupBy(*NATIONAL.series).agg(
        count_if(month_date < first_month).alias("n_known"),
        F.max(when(col("offset") == 0, index)).alias("origin_index"),
        array(*steps).alias("steps"),
    )
    forecast = col("origin_index") * coalesce("growth", lit(1.0))
    return (
        series.filter(
            (col("n_known") >= min_readings) & col("origin_index").isNotNull()
        )
        .select(*NATIONAL.series, "origin_index", inline("steps"))
        .select(*NATIONAL.key, forecast.alias("forecast_index"), "actual_index")
    )
