"""Analyses of inflation across divisions, states and seasons.

`*_readings` are clean index rows for mapped divisions; `national` and `states` are the two inflation marts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    expr,
    median,
    month,
    row_number,
    when,
    year,
)

from priceloom.functions.aggregates import highest, lowest
from priceloom.functions.numbers import percent_change, round_to_hundredths
from priceloom.operators.series import calendar_month_window, prior_year_value
from priceloom.plans.clean import NATIONAL, STATES
from priceloom.plans.marts import with_inflation
from priceloom.rules import MARKET, OVERALL


def compute_calendar_yoy(state_readings: DataFrame) -> DataFrame:
    """Compute the change from the same date a year earlier and compare it with the marts' 12-row lag result."""
    row_based = with_inflation(state_readings, STATES, "row_yoy_pct")
    with_base = row_based.withColumn(
        "base", prior_year_value("cpi_index", STATES.series, "month_date")
    )
    calendar_yoy = percent_change(col("cpi_index"), col("base"))
    comparison = with_base.select(
        *STATES.key, "cpi_index", calendar_yoy.alias("yoy_pct"), "row_yoy_pct"
    )
    return comparison.withColumn(
        "differs", ~col("yoy_pct").eqNullSafe(col("row_yoy_pct"))
    )


def get_top_divisions(national: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` divisions by inflation for each market and month."""
    rank_window = Window.partitionBy(MARKET, "month_date").orderBy(
        desc("yoy_pct"), "division_name", "division_code"
    )
    return (
        national.filter((col("division_code") != OVERALL) & col("yoy_pct").isNotNull())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            MARKET,
            "month_date",
            col("position").cast("long"),
            "division_code",
            "division_name",
            "yoy_pct",
        )
    )


def compute_breadth(national: DataFrame, threshold_pct: float = 3.0) -> DataFrame:
    """Compute headline and median rates and counts of fast-rising and falling divisions per market and month.

    A headline rate far from the median is driven by a few divisions rather than broad price changes.
    """
    is_overall = col("division_code") == OVERALL
    division_yoy = when(~is_overall, col("yoy_pct"))
    by_month = national.filter("yoy_pct IS NOT NULL").groupBy(MARKET, "month_date")
    return by_month.agg(
        F.max(when(is_overall, col("yoy_pct"))).alias("headline_yoy_pct"),
        F.round(median(division_yoy), 3).alias("median_yoy_pct"),
        count(division_yoy).alias("n_divisions"),
        count_if(division_yoy > threshold_pct).alias("n_rising_fast"),
        count_if(division_yoy < 0).alias("n_falling"),
    ).filter("n_divisions > 0")


def compute_state_spread(states: DataFrame) -> DataFrame:
    """Return the states with the highest and lowest inflation, and their spread, per market and month."""
    top, bottom = (
        agg_fn(col("yoy_pct"), col("state_name")) for agg_fn in (highest, lowest)
    )
    by_month = states.filter("yoy_pct IS NOT NULL").groupBy(MARKET, "month_date")
    return by_month.agg(
        count("*").alias("n_states"),
        top["label"].alias("highest_state"),
        top["value"].alias("highest_yoy_pct"),
        bottom["label"].alias("lowest_state"),
        bottom["value"].alias("lowest_yoy_pct"),
        F.round(top["value"] - bottom["value"], 2).alias("spread_pp"),
    )


def compare_state_to_national(
    state_readings: DataFrame, national_readings: DataFrame
) -> DataFrame:
    """Compute each state's inflation and its difference from the national rate, per division and month.

    Including division and month in the join key spreads even the largest market over thousands of keys.
    """
    state_rates = with_inflation(state_readings, STATES, "state_yoy_pct")
    national_rates = with_inflation(national_readings, NATIONAL, "national_yoy_pct")
    gap = round_to_hundredths(col("state_yoy_pct") - col("national_yoy_pct"))
    return (
        state_rates.filter("state_yoy_pct IS NOT NULL")
        .join(national_rates, NATIONAL.key, "left")
        .select(*STATES.key, "state_yoy_pct", "national_yoy_pct", gap.alias("gap_pp"))
    )


def rebase(state_readings: DataFrame, base_year: int = 2024) -> DataFrame:
    """Rescale each series so that `base_year` averages 100. Series missing any month of that year are dropped."""
    window = Window.partitionBy(*STATES.series)
    in_base_year = year("month_date") == base_year
    month_bit = expr("shiftleft(1, month(month_date) - 1)")
    with_base = state_readings.withColumns(
        {
            "base": avg(when(in_base_year, col("cpi_index"))).over(window),
            "base_months": bit_count(
                bit_or(when(in_base_year, month_bit)).over(window)
            ),
        }
    )
    rebased = 100 * col("cpi_index") / col("base")
    return with_base.filter("base_months = 12").select(
        *STATES.key, "cpi_index", rebased.alias("rebased_index")
    )


def apply_seasonal_adjustment(national_readings: DataFrame) -> DataFrame:
    """Divide each first-of-month reading by the seasonal factor for its calendar month.

    Uses the classical ratio-to-moving-average method with a centred twelve-month average. A series gets
    factors only if all twelve can be estimated.
    """
    series_key = NATIONAL.series
    index = col("cpi_index")
    monthly = national_readings.filter(dayofmonth("month_date") == 1)

    # Adding the 13-month and 11-month sums gives the two outer months half weight.
    outer, inner = (
        calendar_month_window(series_key, "month_date", -half_width, half_width)
        for half_width in (6, 5)
    )
    trend = when(
        count("*").over(outer) == 13,
        (F.sum(index).over(outer) + F.sum(index).over(inner)) / 24,
    )
    ratios = monthly.withColumn("ratio", index / trend)

    by_month = Window.partitionBy(*series_key, month("month_date"))
    raw_factors = ratios.withColumns(
        {
            "raw_factor": avg("ratio").over(by_month),
            "season_start": F.min("month_date").over(by_month),
        }
    )
    by_series = Window.partitionBy(*series_key)
    first_factor = when(col("month_date") == col("season_start"), col("raw_factor"))
    mean_factor = when(
        count(first_factor).over(by_series) == 12, avg(first_factor).over(by_series)
    )
    factors = raw_factors.select(
        *NATIONAL.key, index, (col("raw_factor") / mean_factor).alias("seasonal_factor")
    )
    return factors.withColumn("adjusted_index", index / col("seasonal_factor"))
