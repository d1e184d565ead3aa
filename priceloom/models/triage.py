"""Classify fuel prices as typos or genuine jumps, using analyst verdicts as training labels.

A typo is a one-week spike that doesn't affect other fuels. A genuine jump persists or decays
slowly, and usually shows in the other fuels too. A logistic regression combines these features.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    signum,
    size,
    sort_array,
    try_divide,
    when,
)

from priceloom.operators.series import date_ordered_window
from priceloom.plans.fuel import FUEL_SERIES, unpivot_fuel_prices
from priceloom.rules import MARKET, PRICE_RANGE
from priceloom.scratch import materialize

PRICE_KEY = (MARKET, "price_date", "fuel")

# Typo features, each from 0 to 1, with the default weights used until both classes have labels.
PRIOR_WEIGHTS = {
    "implausible": 4.0,  # outside the plausible range
    "isolated": 5.0,  # the series reverts to its previous level
    "unaccompanied": 1.0,  # the other fuels didn't move the same way
    "displaced": 1.0,  # far from the rolling median
}
PRIOR_INTERCEPT = -4.0

# Typical weekly relative price change. Much smaller differences are treated as noise.
_TYPICAL_PRICE_CHANGE = 0.05


def _relative_change(price: Column | str, base_price: Column | str) -> Column:
    """Return the log change from `base_price` to `price`, or null unless both are positive."""
    return log(price) - log(base_price)


def build_typo_features(clean_prices: DataFrame) -> DataFrame:
    """Compute the features named in `PRIOR_WEIGHTS` for every price.

    Zero and negative prices, which occur in runs when a source fails, are scored without features
    and are excluded from the windows of positive prices.
    """
    prices = unpivot_fuel_prices(clean_prices).withColumn(
        "positive", col("price_rm") > 0
    )
    series_window = date_ordered_window([*FUEL_SERIES, "positive"], "price_date")
    prev_price = lag("price_rm").over(series_window)
    next_price = lead("price_rm").over(series_window)
    nearby_prices = sort_array(
        collect_list("price_rm").over(series_window.rowsBetween(-2, 2))
    )
    prices = prices.withColumns(
        {"before": prev_price, "after": next_price, "nearby": nearby_prices}
    )
    prices = prices.withColumn(
        "jump", _relative_change("price_rm", coalesce("before", "after", "price_rm"))
    )

    day_window = Window.partitionBy(MARKET, "price_date", "positive")
    jump = col("jump")
    other_fuels_jump = coalesce(
        try_divide(
            F.sum(jump).over(day_window) - jump, count("*").over(day_window) - 1
        ),
        lit(0.0),
    )
    shared_jump = least(
        F.abs(jump), greatest(signum(jump) * other_fuels_jump, lit(0.0))
    )

    gross_change = F.abs(jump) + F.abs(_relative_change("after", "price_rm"))
    net_change = F.abs(_relative_change("after", "before"))
    deviation = F.abs(
        _relative_change(
            "price_rm", get("nearby", floor(size("nearby") / 2).cast("int"))
        )
    )
    deviation_score = deviation / (deviation + _TYPICAL_PRICE_CHANGE)
    return prices.select(
        *PRICE_KEY,
        "price_rm",
        (~col("price_rm").between(*PRICE_RANGE)).cast("double").alias("implausible"),
        coalesce(
            (gross_change - net_change)
            / (gross_change + net_change + _TYPICAL_PRICE_CHANGE),
            deviation_score / 2,
        ).alias("isolated"),
        ((F.abs(jump) - shared_jump) / (F.abs(jump) + _TYPICAL_PRICE_CHANGE)).alias(
            "unaccompanied"
        ),
        deviation_score.alias("displaced"),
    )


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed price's latest verdict as a `label`: 1 for corrupt and 0 for genuine."""
    latest_verdicts = (
        reviews.filter("verdict IS NOT NULL")
        .groupBy(*PRICE_KEY)
        .agg(max_by("verdict", "review_id").alias("verdict"))
    )
    decided = latest_verdicts.filter(col("verdict").isin("corrupt", "genuine"))
    return decided.select(
        *PRICE_KEY, (col("verdict") == "corrupt").cast("double").alias("label")
    )


def _fit_classifier(training_df: DataFrame) -> tuple[dict[str, float], float]:
    class_counts = training_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not all(class_counts):
        return PRIOR_WEIGHTS, PRIOR_INTERCEPT
    features = VectorAssembler(
        inputCols=list(PRIOR_WEIGHTS), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(features)
    weights = model.coefficients.toArray().round(6).tolist()
    return dict(zip(PRIOR_WEIGHTS, weights, strict=True)), round(model.intercept, 6)


def triage_prices(
    clean_prices: DataFrame, reviews: DataFrame, since: date
) -> DataFrame:
    """Compute `corrupt_score` for prices on or after `since`, training only on verdicts for earlier prices."""
    features = materialize(build_typo_features(clean_prices))
    labels = get_latest_review_labels(reviews.filter(col("price_date") < since))
    weights, intercept = _fit_classifier(
        materialize(
            features.filter("price_rm > 0")
            .join(labels, list(PRICE_KEY))
            .hint("rebalance")
        )
    )
    log_odds = sum(
        (weight * col(name) for name, weight in weights.items()), lit(intercept)
    )
    score = when(col("price_rm") > 0, 1 / (1 + exp(-log_odds))).otherwise(1.0)
    return features.filter(col("price_date") >= since).select(
        *PRICE_KEY, "price_rm", score.alias("corrupt_score")
    )
