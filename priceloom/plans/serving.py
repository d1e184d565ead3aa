"""Serving views for the dashboard and report charts, computed for all markets at once.

Each view takes marts, persisted or not. To serve one market, filter the marts or the result by `market_id`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    date_format,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
    year,
)

from priceloom.functions import display
from priceloom.operators.numbering import add_group_row_number
from priceloom.operators.reshape import explode_records, to_long
from priceloom.operators.sizing import broadcast_if_small
from priceloom.operators.skew import skew_join
from priceloom.plans.star import STATE_NATURAL_KEY
from priceloom.rules import (
    FOOD,
    FUEL_COLUMNS,
    FUEL_LABELS,
    HISTORY_START,
    MARKET,
    OVERALL,
    TRANSPORT,
)
from priceloom.scratch import materialize

# Divisions in the dashboard's KPI row. The explorer defaults to the same ones, from DEFAULT_FROM_YEAR onward.
KEY_DIVISIONS = {"headline": OVERALL, "food": FOOD, "transport": TRANSPORT}
DEFAULT_FROM_YEAR = 2018


def is_headline(since: date = HISTORY_START) -> Column:
    """Return a predicate matching the national inflation rows that belong to the headline history."""
    return (
        (col("division_code") == OVERALL)
        & (col("month_date") >= since)
        & col("yoy_pct").isNotNull()
    )


def build_headline_history(
    national: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Return overall inflation from `since` onward, flagging each market's latest value."""
    is_latest = col("month_date") == F.max("month_date").over(
        Window.partitionBy(MARKET)
    )
    return national.filter(is_headline(since)).select(
        MARKET, "month_date", "yoy_pct", is_latest.alias("is_latest")
    )


def build_division_breakdown(national: DataFrame) -> DataFrame:
    """Rank divisions by descending inflation in each market's latest month and compare them with the latest headline."""
    latest_readings = national.groupBy(MARKET, "division_code", "division_name").agg(
        F.max("month_date").alias("month_date"),
        max_by("yoy_pct", "month_date").alias("yoy_pct"),
        max_by("yoy_pct", when(is_headline(), col("month_date"))).alias("headline"),
    )
    market_window = Window.partitionBy(MARKET)
    current_readings = latest_readings.withColumns(
        {
            "latest": F.max("month_date").over(market_window),
            "headline_yoy_pct": F.max("headline").over(market_window),
        }
    ).filter("month_date = latest AND yoy_pct IS NOT NULL")
    position = row_number().over(
        market_window.orderBy(desc("yoy_pct"), "division_name", "division_code")
    )
    return current_readings.filter(col("division_code") != OVERALL).select(
        MARKET,
        "division_code",
        "division_name",
        "month_date",
        "yoy_pct",
        position.cast("long").alias("position"),
        "headline_yoy_pct",
        (col("yoy_pct") > col("headline_yoy_pct")).alias("above_headline"),
    )


def rank_states(states: DataFrame) -> DataFrame:
    """Return each state's latest reading with its `position` in the market. Scales to any number of states."""
    latest_readings = states.groupBy(*STATE_NATURAL_KEY).agg(
        F.max("month_date").alias("month_date"),
        max_by("yoy_pct", "month_date").alias("yoy_pct"),
    )
    # States with stale or null values rank last, so filtering them out leaves no gaps in the ranking.
    sort_order = [desc("month_date"), desc_nulls_last("yoy_pct"), "state_name"]
    return add_group_row_number(latest_readings, [MARKET], sort_order, "position")


def filter_current_ranking(ranked_states: DataFrame) -> DataFrame:
    """Filter the output of `rank_states` to states with a value for their market's latest month."""
    latest_months = ranked_states.filter("position = 1").select(
        MARKET, col("month_date").alias("latest")
    )
    with_latest_month = skew_join(
        ranked_states, latest_months, [MARKET], spread_by=["state_name"]
    )
    return with_latest_month.filter(
        "month_date = latest AND yoy_pct IS NOT NULL"
    ).select(*ranked_states.columns)


def build_state_comparison(states: DataFrame) -> DataFrame:
    """Rank states by inflation in each market's latest month."""
    return filter_current_ranking(rank_states(states))


def compute_kpis(national: DataFrame, price_facts: DataFrame) -> DataFrame:
    """Compute each market's latest-month inflation for the key divisions and its latest RON97 price."""

    def get_latest_month_yoy(code: str) -> Column:
        division_month = when(col("division_code") == code, col("month_date"))
        return when(
            F.max(division_month) == F.max("month_date"),
            max_by("yoy_pct", division_month),
        )

    inflation = national.groupBy(MARKET).agg(
        F.max("month_date").alias("latest_month"),
        *(
            get_latest_month_yoy(code).alias(f"{name}_yoy_pct")
            for name, code in KEY_DIVISIONS.items()
        ),
    )
    prices = price_facts.groupBy(MARKET).agg(
        F.max("date_key").alias("price_date"),
        max_by("ron97_rm", "date_key").alias("ron97_rm"),
    )
    return inflation.join(prices, MARKET, "left")


def format_kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Format the output of `compute_kpis` as four tiles per market."""
    month_label = date_format("latest_month", display.SHORT_MONTH)
    tiles = [
        (name, month_label, f"{name}_yoy_pct", display.SIGNED_PERCENT)
        for name in KEY_DIVISIONS
    ]
    tiles.append(
        (
            "ron97",
            date_format("price_date", display.DAY),
            "ron97_rm",
            display.PRICE_PER_LITRE_SHORT,
        )
    )
    records = (
        {
            "tile": name,
            "as_of": as_of,
            "value": col(column),
            "display": display.shown(col(column), pattern),
        }
        for name, as_of, column, pattern in tiles
    )
    return kpis.select(MARKET, explode_records(records))


def build_division_options(national: DataFrame) -> DataFrame:
    """Return the ordered division options and the latest selectable start year for each market's explorer.

    Only names and dates are read, and duplicate rows don't affect the result.
    """
    options = national.groupBy(MARKET, "division_code", "division_name").agg(
        F.max("month_date").alias("last")
    )
    market_window = Window.partitionBy(MARKET)
    return options.withColumns(
        {
            "position": row_number()
            .over(market_window.orderBy("division_code"))
            .cast("long"),
            "max_year": year(F.max("last").over(market_window)).cast("long"),
        }
    ).drop("last")


def get_division_history(
    national: DataFrame,
    division_names: Sequence[str] | None = None,
    from_year: int = DEFAULT_FROM_YEAR,
) -> DataFrame:
    """Return inflation history for the selected divisions (default: key divisions). Both filters are pushed down."""
    if division_names is None:
        is_selected = col("division_code").isin(*KEY_DIVISIONS.values())
    else:
        is_selected = col("division_name").isin(list(division_names))
    history = national.filter(
        is_selected
        & (col("month_date") >= date(from_year, 1, 1))
        & col("yoy_pct").isNotNull()
    )
    return history.select(
        MARKET, "month_date", "division_code", "division_name", "yoy_pct"
    )


def build_explorer_history(
    national: DataFrame, selections: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Build the equivalent of `get_division_history` for every saved selection.

    Each series is collected into one row and joined to the selections that reference it, so that a skewed
    market's selections can be distributed across many tasks before they are exploded into readings.
    """
    selection_columns = ["selection_id", MARKET, "from_year"]
    selections = selections.fillna({"from_year": DEFAULT_FROM_YEAR})
    selections_by_name = selections.select(
        *selection_columns,
        explode(array_distinct("division_names")).alias("division_name"),
    )
    default_selections = selections.filter("division_names IS NULL").select(
        *selection_columns,
        explode(lit(list(KEY_DIVISIONS.values()))).alias("division_code"),
    )
    selections_by_code = selections_by_name.join(
        broadcast_if_small(divisions), "division_name"
    ).drop("division_name")
    requested_series = materialize(selections_by_code.unionByName(default_selections))

    histories = (
        national.filter("yoy_pct IS NOT NULL")
        .groupBy(MARKET, "division_code", "division_name")
        .agg(collect_list(struct("month_date", "yoy_pct")).alias("readings"))
    )
    return (
        skew_join(
            requested_series,
            histories,
            [MARKET, "division_code"],
            spread_by=["selection_id"],
            rows_per_salt=2_000,
        )
        .select(
            *selection_columns, "division_code", "division_name", inline("readings")
        )
        .filter(year("month_date") >= col("from_year"))
        .select(
            "selection_id",
            MARKET,
            "month_date",
            "division_code",
            "division_name",
            "yoy_pct",
        )
    )


def unpivot_price_history(price_facts: DataFrame) -> DataFrame:
    """Unpivot the price history to one row per date and fuel for charting."""
    columns = {FUEL_LABELS[fuel]: column for fuel, column in FUEL_COLUMNS.items()}
    return to_long(price_facts, [MARKET, "date_key"], columns, label="fuel", value="rm")
