"""Gap filling for missing months in the state series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from priceloom.functions.dates import calendar_month_diff
from priceloom.operators.series import date_ordered_window
from priceloom.operators.skew import skew_join
from priceloom.plans.clean import NATIONAL, STATES
from priceloom.scratch import materialize


def _filter_month_starts(readings: DataFrame) -> DataFrame:
    return readings.filter(dayofmonth("month_date") == 1)


def fill_state_gaps(
    state_readings: DataFrame, national_readings: DataFrame
) -> DataFrame:
    """Return one row per state series and month from its first to its last reading, with the fill `method`.

    If the national index exists for a missing month and for both ends of the gap, the state-to-national
    ratio is interpolated and applied to it ('national'). Otherwise the state index is interpolated ('linear').
    Readings not dated the first of a month are ignored. Only gap rows are joined to the national series.
    """
    next_row = lead(struct("month_date", "cpi_index")).over(
        date_ordered_window(STATES.series, "month_date")
    )
    gap_months = zeroifnull(calendar_month_diff("month_date", "next.month_date") - 1)
    readings = (
        _filter_month_starts(state_readings)
        .withColumn("next", next_row)
        .withColumn("gap_months", gap_months)
    )
    readings = materialize(
        readings.withColumn("next", when(col("gap_months") > 0, col("next")))
    )
    observed = readings.select(
        *STATES.key,
        "cpi_index",
        lit("observed").alias("method"),
        lit(0).cast("long").alias("gap_months"),
    )

    index_by_date = map_from_entries(
        collect_list(struct("month_date", "cpi_index"))
    ).alias("national")
    national_lookup = (
        _filter_month_starts(national_readings)
        .groupBy(*NATIONAL.series)
        .agg(index_by_date)
    )
    gaps = skew_join(
        readings.filter("gap_months > 0"),
        national_lookup,
        NATIONAL.series,
        ["state_name"],
        how="left",
    )
    missing_months = gaps.withColumn(
        "step", explode(sequence(lit(1), col("gap_months").cast("int")))
    )

    def interpolate(start: Column, end: Column) -> Column:
        return start + (end - start) * col("step") / (col("gap_months") + 1)

    fill_date = add_months("month_date", "step")
    national = col("national")
    prev_index = col("cpi_index")
    next_index = col("next.cpi_index")
    ratio = interpolate(
        prev_index / national[col("month_date")],
        next_index / national[col("next.month_date")],
    )
    ratio_estimate = ratio * national[fill_date]
    estimated = missing_months.select(
        *STATES.series,
        fill_date.alias("month_date"),
        coalesce(ratio_estimate, interpolate(prev_index, next_index)).alias(
            "cpi_index"
        ),
        when(ratio_estimate.isNull(), "linear").otherwise("national").alias("method"),
        "gap_months",
    )
    return observed.unionByName(estimated)
