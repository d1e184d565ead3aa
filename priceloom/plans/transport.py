"""Effect of pump prices on transport inflation. Uses YoY changes, since trending levels correlate spuriously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    posexplode,
    regr_intercept,
    regr_slope,
    when,
)

from priceloom.functions.aggregates import pearson
from priceloom.operators.series import calendar_month_window
from priceloom.plans.star import STATE_NATURAL_KEY
from priceloom.rules import MARKET

TRANSPORT_YOY = "transport_cpi_yoy_pct"
FUEL_YOY = "ron97_yoy_pct"


def filter_complete_pairs(transport_vs_fuel: DataFrame) -> DataFrame:
    """Keep the months in which both the transport and fuel YoY changes are non-null."""
    is_complete = col(TRANSPORT_YOY).isNotNull() & col(FUEL_YOY).isNotNull()
    return transport_vs_fuel.filter(is_complete).select(
        MARKET, "month_date", TRANSPORT_YOY, "ron97_rm", FUEL_YOY
    )


def compute_correlation(transport_vs_fuel: DataFrame) -> DataFrame:
    """Compute Pearson's r between transport and fuel YoY changes per market, with the period covered."""
    by_market = filter_complete_pairs(transport_vs_fuel).groupBy(MARKET)
    return by_market.agg(
        count("*").alias("n_pairs"),
        F.min("month_date").alias("first_month"),
        F.max("month_date").alias("last_month"),
        pearson(TRANSPORT_YOY, FUEL_YOY).alias("r"),
    )


def compute_lead_correlation(
    transport_vs_fuel: DataFrame, max_lead: int = 6
) -> DataFrame:
    """Correlate each market's transport inflation with the fuel YoY change 0 to `max_lead` months earlier."""
    lag_windows = (
        calendar_month_window([MARKET], "month_date", -lead, -lead)
        for lead in range(max_lead + 1)
    )
    lagged_fuel_yoy = array(*(F.max(FUEL_YOY).over(window) for window in lag_windows))
    return (
        transport_vs_fuel.withColumn("earlier", lagged_fuel_yoy)
        .filter(col(TRANSPORT_YOY).isNotNull())
        .select(
            MARKET, TRANSPORT_YOY, posexplode("earlier").alias("lead", "fuel_change")
        )
        .filter("fuel_change IS NOT NULL")
        .groupBy(MARKET, col("lead").cast("long").alias("lead_months"))
        .agg(
            count("*").alias("n_pairs"),
            pearson(TRANSPORT_YOY, "fuel_change").alias("r"),
        )
    )


def compute_rolling_correlation(
    transport_vs_fuel: DataFrame, window_months: int = 24, min_pairs: int = 12
) -> DataFrame:
    """Compute Pearson's r over a trailing window of calendar months ending at each complete pair."""
    window = calendar_month_window([MARKET], "month_date", 1 - window_months, 0)
    n_pairs = count("*").over(window)
    r = when(n_pairs >= min_pairs, pearson(TRANSPORT_YOY, FUEL_YOY, over=window))
    return filter_complete_pairs(transport_vs_fuel).select(
        MARKET, "month_date", n_pairs.alias("n_pairs"), r.alias("r")
    )


def compute_state_correlation(
    state_transport: DataFrame, transport_vs_fuel: DataFrame
) -> DataFrame:
    """Compute Pearson's r between each state's transport inflation and its market's fuel YoY change."""
    fuel_changes = transport_vs_fuel.filter(col(FUEL_YOY).isNotNull()).select(
        MARKET, "month_date", FUEL_YOY
    )
    pairs = state_transport.filter("yoy_pct IS NOT NULL").join(
        fuel_changes, [MARKET, "month_date"]
    )
    return pairs.groupBy(*STATE_NATURAL_KEY).agg(
        count("*").alias("n_pairs"), pearson("yoy_pct", FUEL_YOY).alias("r")
    )


def _if_estimable(estimate: Column, min_pairs: int) -> Column:
    return when(
        (count("*") >= min_pairs) & (F.min(FUEL_YOY) < F.max(FUEL_YOY)), estimate
    )


def estimate_pass_through(
    transport_vs_fuel: DataFrame, min_pairs: int = 12
) -> DataFrame:
    """Fit a least-squares regression of transport inflation on the fuel YoY change for each market."""
    by_market = filter_complete_pairs(transport_vs_fuel).groupBy(MARKET)
    return by_market.agg(
        count("*").alias("n_pairs"),
        _if_estimable(regr_slope(TRANSPORT_YOY, FUEL_YOY), min_pairs).alias("slope"),
        _if_estimable(regr_intercept(TRANSPORT_YOY, FUEL_YOY), min_pairs).alias(
            "intercept"
        ),
    )


def estimate_pass_through_by_regime(
    transport_vs_fuel: DataFrame, min_pairs: int = 12
) -> DataFrame:
    """Compute the `estimate_pass_through` slope and the mean RON97 premium per market and RON95 pricing regime.

    A month is 'administered' if RON95's mean price is unchanged from the previous calendar month, and 'floating'
    if it differs. If price controls protect consumers, the administered slope is the smaller one.
    """
    is_administered = col("ron95_rm") == F.max("ron95_rm").over(
        calendar_month_window([MARKET], "month_date", -1, -1)
    )
    classified_months = transport_vs_fuel.withColumn("held", is_administered).dropna(
        subset=["held", TRANSPORT_YOY, FUEL_YOY]
    )
    regime = when(col("held"), "administered").otherwise("floating")
    return classified_months.groupBy(MARKET, regime.alias("regime")).agg(
        count("*").alias("n_pairs"),
        avg(col("ron97_rm") - col("ron95_rm")).alias("mean_premium_rm"),
        _if_estimable(regr_slope(TRANSPORT_YOY, FUEL_YOY), min_pairs).alias("slope"),
    )
