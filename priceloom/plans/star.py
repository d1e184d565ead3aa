"""The star schema: date, state and division dimensions, and the index and price fact tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, grouping, month, when

from priceloom.functions import display
from priceloom.functions.dates import quarter_label
from priceloom.operators.numbering import add_global_row_number
from priceloom.operators.packing import pack_series, unpack_series
from priceloom.operators.reshape import union_by_name
from priceloom.operators.sizing import broadcast_if_small, is_broadcastable
from priceloom.rules import MARKET

STATE_NATURAL_KEY = (MARKET, "state_name")


def build_date_dimension(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build one row per distinct date in the single-column inputs. The result is not a full calendar."""
    distinct_dates = union_by_name(df.toDF("date_key") for df in date_dfs).distinct()
    return distinct_dates.select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        month("date_key").cast("long").alias("month"),
        date_format("date_key", display.SHORT_MONTH).alias("month_label"),
        quarter_label("date_key").alias("quarter"),
    )


def build_state_dimension(state_rows: DataFrame, first_key: int = 1) -> DataFrame:
    """Assign sequential surrogate keys to distinct states, starting at `first_key` and ordered by market and name."""
    states = state_rows.select(*STATE_NATURAL_KEY).distinct()
    return add_global_row_number(
        states, STATE_NATURAL_KEY, "state_key", first_key
    ).select("state_key", *STATE_NATURAL_KEY)


def join_division_dimension(df: DataFrame, divisions: DataFrame) -> DataFrame:
    """Add `division_name`, dropping rows with unmapped division codes. The audits report those rows."""
    return df.join(broadcast_if_small(divisions), "division_code").select(
        *df.columns, "division_name"
    )


def build_national_facts(clean_national: DataFrame, divisions: DataFrame) -> DataFrame:
    """Conform the national readings to the division dimension."""
    conformed = join_division_dimension(clean_national, divisions)
    return conformed.select(
        MARKET, col("month_date").alias("date_key"), "division_code", "cpi_index"
    )


def state_facts(
    clean_states: DataFrame, dim_state: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Conform the state readings to both dimensions, replacing state names with surrogate keys.

    If the state dimension is too large to broadcast, the readings are packed by series for the shuffle join.
    """

    def conform(readings: DataFrame) -> DataFrame:
        with_state_key = join_division_dimension(readings, divisions).join(
            dim_state, list(STATE_NATURAL_KEY)
        )
        return with_state_key.select(
            MARKET,
            col("month_date").alias("date_key"),
            "state_key",
            "division_code",
            "cpi_index",
        )

    if is_broadcastable(dim_state):
        return conform(clean_states)
    series_key = [*STATE_NATURAL_KEY, "division_code"]
    return unpack_series(
        conform(
            pack_series(
                clean_states.select(*series_key, "month_date", "cpi_index"),
                series_key,
                "month_date",
            )
        )
    )


def build_price_facts(clean_prices: DataFrame) -> DataFrame:
    """Return pump prices keyed by the date dimension."""
    return clean_prices.withColumnRenamed("price_date", "date_key")


def build_index_rollup(state_readings: DataFrame, divisions: DataFrame) -> DataFrame:
    """Roll up index statistics per division by state and quarter, by state and year, and by year.

    Readings are pre-aggregated by quarter, so only those aggregates are expanded into the three grouping sets.
    """
    year = F.year("month_date").cast("long").alias("year")
    quarter = quarter_label("month_date").alias("quarter")
    quarterly_stats = state_readings.groupBy(
        *STATE_NATURAL_KEY, "division_code", year, quarter
    ).agg(
        count("*").alias("n"),
        F.sum("cpi_index").alias("total"),
        F.min("cpi_index").alias("least"),
        F.max("cpi_index").alias("greatest"),
    )
    by_year = [MARKET, "division_code", "year"]
    by_state_year = [*by_year, "state_name"]
    by_state_quarter = [*by_year, "state_name", "quarter"]
    level = (
        when(grouping("state_name") == 1, "year")
        .when(grouping("quarter") == 1, "state_year")
        .otherwise("state_quarter")
    )
    rollup = quarterly_stats.groupingSets(
        [by_state_quarter, by_state_year, by_year], *by_state_quarter
    ).agg(
        level.alias("level"),
        F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("mean_index"),
        F.min("least").alias("min_index"),
        F.max("greatest").alias("max_index"),
    )
    group_columns = [
        MARKET,
        "division_code",
        "level",
        "state_name",
        "year",
        "quarter",
        "division_name",
    ]
    return join_division_dimension(rollup, divisions).select(
        *group_columns, "n_readings", "mean_index", "min_index", "max_index"
    )
