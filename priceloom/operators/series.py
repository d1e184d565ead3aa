"""Time-series operators.

Input rows must be unique by series and date. Each series then has at most one row per calendar
day regardless of table size, so a window partitioned by series always has bounded partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, last, struct

from priceloom.functions.dates import (
    DATE_KEY_YEAR_MULTIPLIER,
    to_date_key,
    month_index,
    month_start,
    calendar_month_diff,
)
from priceloom.functions.numbers import exact_mean


def date_ordered_window(series_cols: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*series_cols).orderBy(date_col)


def calendar_month_window(
    series_cols: Sequence[str], date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window between two calendar-month offsets. Missing months don't widen the frame."""
    return (
        Window.partitionBy(*series_cols)
        .orderBy(month_index(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def prior_year_value(
    value_col: str, series_cols: Sequence[str], date_col: str
) -> Column:
    """Return the series' value on the same day and month of the previous year, or null if there is none."""
    window = Window.partitionBy(*series_cols).orderBy(to_date_key(date_col))
    return F.max(value_col).over(
        window.rangeBetween(-DATE_KEY_YEAR_MULTIPLIER, -DATE_KEY_YEAR_MULTIPLIER)
    )


def resample_monthly(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    measure_cols: Sequence[str],
    decimal_places: int,
) -> DataFrame:
    """Resample to one row per series and `month_date`, with `n_dates` and each measure's exact mean."""
    means = [exact_mean(col(name), decimal_places).alias(name) for name in measure_cols]
    by_month = df.groupBy(*series_cols, month_start(date_col).alias("month_date"))
    return by_month.agg(count("*").alias("n_dates"), *means)


def find_month_gaps(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return pairs of consecutive dates, `previous_date` and `next_date`, whose `step_months` isn't 1."""
    previous_date = lag(date_col).over(date_ordered_window(series_cols, date_col))
    date_pairs = df.select(
        *series_cols,
        previous_date.alias("previous_date"),
        col(date_col).alias("next_date")
    )
    return date_pairs.withColumn(
        "step_months", calendar_month_diff("previous_date", "next_date")
    ).filter("step_months != 1")


def find_constant_runs(
    df: DataFrame, series_cols: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal values, with `start_date`, `end_date`, the value and `n_rows`."""
    window = date_ordered_window(series_cols, date_col)
    with_run_starts = df.withColumn(
        "_starts", ~lag(value_col).over(window).eqNullSafe(col(value_col))
    )
    runs = with_run_starts.withColumn("_run", count_if("_starts").over(window)).groupBy(
        *series_cols, "_run"
    )
    return runs.agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.max(value_col).alias(value_col),
        count("*").alias("n_rows"),
    ).drop("_run")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    series_cols: Sequence[str],
    left_date_col: str,
    right_date_col: str,
) -> DataFrame:
    """Left-join each row to the latest `right_df` row in the same series dated on or before it.

    Both sides are unioned and forward-filled in date order, which avoids generating pairs of rows.
    """

    def to_timeline(df: DataFrame, date_col: str, payload_col: str) -> DataFrame:
        payload = struct(
            *(column for column in df.columns if column not in series_cols)
        )
        return df.select(
            *series_cols, col(date_col).alias("_day"), payload.alias(payload_col)
        )

    timeline = to_timeline(left_df, left_date_col, "_row").unionByName(
        to_timeline(right_df, right_date_col, "_other"), allowMissingColumns=True
    )
    # The default range frame includes all rows with the same date as the current row.
    latest = last("_other", ignorenulls=True).over(
        date_ordered_window(series_cols, "_day")
    )
    return (
        timeline.withColumn("_other", latest)
        .filter("_row IS NOT NULL")
        .select(*series_cols, "_row.*", "_other.*")
    )
