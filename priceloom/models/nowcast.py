"""Transport inflation nowcast from pump prices, which are available weeks before the index.

The index's monthly log growth is modelled as a pass-through of current and one-month-lagged RON97 growth,
pooled across markets, plus a seasonal effect for each market and calendar month. The predicted
index is then compared with its year-over-year base, which is already known.

All training months are used, with likely data entry errors down-weighted. Predictions apply the full
fuel price change without clipping, since the removal of a subsidy causes a genuinely large change.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lag, lit, log, month, when, zeroifnull

from priceloom.functions.dates import calendar_month_diff
from priceloom.operators.series import date_ordered_window
from priceloom.plans import marts
from priceloom.plans.clean import NATIONAL
from priceloom.plans.transport import FUEL_YOY, TRANSPORT_YOY
from priceloom.rules import MARKET
from priceloom.scratch import materialize

# Typical magnitudes of monthly fuel growth and of a residual. Months far beyond either are down-weighted.
_FUEL_GROWTH_SCALE = 0.15
_RESIDUAL_SCALE = 0.01
_IRLS_ITERATIONS = 4

# Shrinkage for estimates based on few months: slopes towards zero, seasonal effects towards the market mean.
_RIDGE_PENALTY = 1e-3
_PRIOR_MONTHS = 1

_FUEL_FEATURES = ("fuel_growth", "earlier_fuel_growth")


def _build_monthly_features(
    clean_national: DataFrame, fuel_monthly: DataFrame
) -> DataFrame:
    """Build the model features. A month is `complete` if it and the previous month have both year-over-year changes."""
    market_window = date_ordered_window([MARKET], "month_date")

    def lag_one_month(column: str) -> Column:
        is_consecutive = (
            calendar_month_diff(lag("month_date").over(market_window), "month_date")
            == 1
        )
        return when(is_consecutive, lag(column).over(market_window))

    def log_growth(column: str) -> Column:
        return log(column) - log(lag_one_month(column))

    with_base = clean_national.withColumn(
        "base_index", marts.yoy_base("cpi_index", NATIONAL.series)
    )
    has_both_yoy = col(TRANSPORT_YOY).isNotNull() & col(FUEL_YOY).isNotNull()
    aligned = marts.align_transport_with_fuel(with_base, fuel_monthly).withColumn(
        "paired", has_both_yoy
    )
    features = aligned.select(
        MARKET,
        "month_date",
        lag_one_month(TRANSPORT_YOY).alias("previous_yoy_pct"),
        col(TRANSPORT_YOY).alias("actual_yoy_pct"),
        (col("paired") & lag_one_month("paired")).alias("complete"),
        (lag_one_month("cpi_index") / col("base_index")).alias("carried_ratio"),
        log_growth("cpi_index").alias("index_growth"),
        log_growth("ron97_rm").alias("fuel_growth"),
    )
    return features.withColumn(
        "earlier_fuel_growth", lag_one_month("fuel_growth")
    ).fillna(0.0, list(_FUEL_FEATURES))


def _fuel_contribution(slopes: Sequence[float]) -> Column:
    return sum(
        slope * col(feature)
        for slope, feature in zip(slopes, _FUEL_FEATURES, strict=True)
    )


def _cauchy_weight(slopes: Sequence[float]) -> Column:
    """Return Cauchy weights that down-weight large residuals (index typos) and large fuel changes (price typos)."""
    residual = (col("index_growth") - _fuel_contribution(slopes)) / _RESIDUAL_SCALE
    leverage = sum(
        (col(feature) / _FUEL_GROWTH_SCALE) ** 2 for feature in _FUEL_FEATURES
    )
    return 1 / ((1 + residual**2) * (1 + leverage) ** 2)


def _fit_pass_through(training: DataFrame) -> list[float]:
    """Fit the fuel slopes by iteratively reweighted ridge regression, rounding to remove summation-order noise."""
    terms = [*map(col, _FUEL_FEATURES), lit(1.0)]
    products = [
        F.sum(col("weight") * term * other)
        for term in terms
        for other in (*terms, col("index_growth"))
    ]
    slopes = [0.0] * len(_FUEL_FEATURES)
    for _ in range(_IRLS_ITERATIONS):
        sums = (
            training.withColumn("weight", _cauchy_weight(slopes)).agg(*products).first()
        )
        moments = np.reshape([total or 0.0 for total in sums], (len(terms), -1))
        slopes = (
            np.linalg.solve(
                moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
            )[:-1]
            .round(6)
            .tolist()
        )
    return slopes


def nowcast_transport(
    clean_national: DataFrame, fuel_monthly: DataFrame, first_month: date
) -> DataFrame:
    """Train on the months before `first_month` and predict transport inflation from that month onwards."""
    features = materialize(_build_monthly_features(clean_national, fuel_monthly))
    is_training = (col("month_date") < first_month) & col("index_growth").isNotNull()
    slopes = _fit_pass_through(features.filter(is_training))
    fuel_effect = _fuel_contribution(slopes)
    weight = when(is_training, _cauchy_weight(slopes))

    # Ordered window frames fix the summation order, so predictions are exactly reproducible.
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    market_window = date_ordered_window([MARKET], "month_date").rowsBetween(
        *unbounded_frame
    )
    season_window = date_ordered_window([MARKET, "season"], "month_date").rowsBetween(
        *unbounded_frame
    )
    features = features.withColumns(
        {
            "season": month("month_date"),
            "weight": weight,
            "unexplained": weight * (col("index_growth") - fuel_effect),
        }
    )

    def mean_residual(window: WindowSpec, prior: Column | float) -> Column:
        residual_sum, weight_sum = (
            zeroifnull(F.sum(name).over(window)) for name in ("unexplained", "weight")
        )
        return (residual_sum + _PRIOR_MONTHS * prior) / (weight_sum + _PRIOR_MONTHS)

    seasonal_effect = mean_residual(
        season_window, prior=mean_residual(market_window, prior=0.0)
    )
    predicted = 100 * (col("carried_ratio") * exp(fuel_effect + seasonal_effect) - 1)
    return (
        features.withColumn("predicted_yoy_pct", predicted)
        .filter(col("complete") & (col("month_date") >= first_month))
        .select(
            MARKET,
            "month_date",
            "previous_yoy_pct",
            "actual_yoy_pct",
            "predicted_yoy_pct",
        )
    )
