"""Approximate cross-market aggregates using mergeable sketches, where exact results would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from priceloom.functions.dates import month_start
from priceloom.plans.clean import STATES
from priceloom.plans.marts import with_inflation
from priceloom.plans.star import STATE_NATURAL_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_inflation_quantiles(
    state_readings: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate state inflation quantiles per division and month, with relative rank error of at most 1/`accuracy`."""
    rates = with_inflation(state_readings, STATES).filter("yoy_pct IS NOT NULL")
    estimates = percentile_approx("yoy_pct", list(QUANTILES.values()), accuracy)
    return rates.groupBy("division_code", "month_date").agg(
        count("*").alias("n_values"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_series_counts(
    state_rows: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct series and state counts per month, per year and overall ('all').

    Builds one HyperLogLog sketch per month and merges them for longer periods. The default
    sketch size has a standard error of 0.8%.
    """
    distinct_keys = {"n_series": STATES.series, "n_states": STATE_NATURAL_KEY}
    monthly_sketches = state_rows.groupBy(month_start("month_date").alias("month")).agg(
        *(
            hll_sketch_agg(xxhash64(*columns), log2_registers).alias(name)
            for name, columns in distinct_keys.items()
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            )
        )
    )
