"""Division contributions to headline inflation and core inflation measures, based on published basket weights.

A market has few divisions and at most one basket per day, so the work per market is bounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from priceloom.operators.series import as_of_join
from priceloom.operators.versions import get_latest_records
from priceloom.plans.clean import NATIONAL
from priceloom.plans.marts import yoy_base
from priceloom.plans.star import join_division_dimension
from priceloom.rules import FOOD, MARKET, OVERALL, TRANSPORT
from priceloom.scratch import materialize

# Floating-point tolerance for comparing sums of doubles.
_ZERO_TOLERANCE = 1e-9

_MONTH_KEY = (MARKET, "month_date")


def baskets(basket_weights: DataFrame, divisions: DataFrame) -> DataFrame:
    """Return one row per market and `valid_from`, with each mapped division's normalized weight in `shares`."""
    valid_df = basket_weights.filter("valid_from IS NOT NULL AND weight > 0").filter(
        col("division_code") != OVERALL
    )
    mapped_df = join_division_dimension(valid_df, divisions).drop("division_name")
    weights = get_latest_records(
        mapped_df, [MARKET, "valid_from", "division_code"], ["fetched_at", "weight"]
    )
    totals = weights.groupBy(MARKET, "valid_from").agg(
        sort_array(collect_list(struct("division_code", "weight"))).alias("weights"),
        F.sum("weight").alias("total"),
    )

    def normalize_weight(item: Column) -> Column:
        share = item["weight"] / col("total")
        return struct(
            item["division_code"].alias("division_code"), share.alias("weight_share")
        )

    return totals.select(
        MARKET, "valid_from", transform("weights", normalize_weight).alias("shares")
    )


def _collect_monthly_readings(national: DataFrame) -> DataFrame:
    """Return the headline rate, its base date and a map of `readings` by division for each market and month."""
    is_overall = col("division_code") == OVERALL
    with_base = national.withColumn(
        "base_date", yoy_base("month_date", NATIONAL.series)
    )
    reading = struct("division_code", struct("cpi_index", "yoy_pct"))
    return with_base.groupBy(*_MONTH_KEY).agg(
        F.max(when(is_overall, col("yoy_pct"))).alias("headline_yoy_pct"),
        F.max(when(is_overall, col("base_date"))).alias("base_date"),
        map_from_entries(collect_list(reading)).alias("readings"),
    )


def _join_basket_weights(months: DataFrame, baskets_df: DataFrame) -> DataFrame:
    headlines = months.filter("headline_yoy_pct IS NOT NULL")
    return as_of_join(
        headlines, baskets_df, [MARKET], "month_date", "valid_from"
    ).filter("valid_from IS NOT NULL")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def compute_contributions(national: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """Compute each division's percentage-point contribution to the headline, using the basket in effect that month.

    The contribution is null if a division's reading is missing. The weights are only estimates, so
    `residual_pp` reports the part of the headline rate that the contributions don't explain.
    """
    months = materialize(_collect_monthly_readings(national))
    bases = months.select(
        MARKET,
        col("month_date").alias("base_date"),
        col("readings").alias("base_readings"),
    )

    def with_contribution(item: Column) -> Column:
        current, base = (
            col(name)[item["division_code"]]["cpi_index"]
            for name in ("readings", "base_readings")
        )
        contribution = (
            100
            * item["weight_share"]
            * (current - base)
            / col("base_readings")[OVERALL]["cpi_index"]
        )
        return item.withField("contribution_pp", contribution)

    joined = _join_basket_weights(months, baskets_df).join(bases, [MARKET, "base_date"])
    total_contribution = aggregate(
        "shares.contribution_pp", lit(0.0), lambda acc, x: acc + zeroifnull(x)
    )
    return (
        joined.withColumn("shares", transform("shares", with_contribution))
        .withColumn(
            "residual_pp", _snap_to_zero(col("headline_yoy_pct") - total_contribution)
        )
        .select("*", inline("shares"))
        .select(
            *_MONTH_KEY,
            "division_code",
            "base_date",
            "valid_from",
            "weight_share",
            "contribution_pp",
            "headline_yoy_pct",
            "residual_pp",
        )
    )


def compute_core_measures(
    national: DataFrame, baskets_df: DataFrame, trim: float = 0.15
) -> DataFrame:
    """Compute three weighted core inflation measures per market and month, over divisions with a non-null rate.

    The measures are the mean excluding food and transport, the mean after trimming the fraction `trim` from
    each tail, and the median. `coverage` is the share of the basket weight that has a rate.
    """
    share = col("weight_share")
    yoy = col("yoy_pct")
    items = _join_basket_weights(
        _collect_monthly_readings(national), baskets_df
    ).select("*", inline("shares"))
    division_yoy = col("readings")[col("division_code")]["yoy_pct"].alias("yoy_pct")
    items = items.select(
        *_MONTH_KEY, "headline_yoy_pct", "division_code", share, division_yoy
    ).filter(yoy.isNotNull())

    window = Window.partitionBy(*_MONTH_KEY)
    with_totals = items.withColumns(
        {
            "total": F.sum(share).over(window),
            "reached": F.sum(share).over(window.orderBy(yoy, "division_code")),
        }
    )
    total = col("total")
    cumulative_share = col("reached")
    retained_weight = least(cumulative_share, (1 - trim) * total) - greatest(
        cumulative_share - share, trim * total
    )

    def weighted_mean(weight: Column) -> Column:
        return _snap_to_zero(try_divide(F.sum(weight * yoy), F.sum(weight)))

    return with_totals.groupBy(*_MONTH_KEY).agg(
        F.max("headline_yoy_pct").alias("headline_yoy_pct"),
        count("*").alias("n_divisions"),
        F.sum(share).alias("coverage"),
        weighted_mean(when(~col("division_code").isin(FOOD, TRANSPORT), share)).alias(
            "ex_food_transport_pct"
        ),
        weighted_mean(greatest(retained_weight, lit(0.0))).alias("trimmed_mean_pct"),
        F.min(when(cumulative_share >= total / 2 - _ZERO_TOLERANCE, yoy)).alias(
            "weighted_median_pct"
        ),
    )
