"""Apply analyst verdicts to pump prices and queue unreviewed outliers for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last, max_by, struct, when

from priceloom.operators.series import date_ordered_window
from priceloom.plans.fuel import FUEL_SERIES, unpivot_fuel_prices
from priceloom.rules import CHECKED_FUEL_COLUMNS, MARKET, PRICE_RANGE
from priceloom.storage.tables import TableStore

REVIEWED_PRICES = "reviewed_prices"
REVIEW_QUEUE = "review_queue"

_PRICE_KEY = [MARKET, "price_date", "fuel"]


def build_reviewed_prices(
    clean_prices: DataFrame, reviews: DataFrame, price_range: tuple[float, float]
) -> DataFrame:
    """Return every price with its `status` and the price to serve, forward-filled from the latest trusted price.

    The latest verdict marks a price 'accepted' or 'rejected'. A price without a verdict is 'pending' if it
    fails the range check and 'passed' otherwise. Accepted and passed prices are trusted.
    """
    resolved_reviews = reviews.filter(col("verdict").isin("genuine", "corrupt"))
    latest_verdicts = resolved_reviews.groupBy(*_PRICE_KEY).agg(
        max_by(col("verdict") == "genuine", "review_id").alias("genuine")
    )
    is_outlier = col("fuel").isin(*CHECKED_FUEL_COLUMNS) & ~col("price_rm").between(
        *price_range
    )
    status = (
        when(col("genuine"), "accepted")
        .when(~col("genuine"), "rejected")
        .when(is_outlier, "pending")
        .otherwise("passed")
    )
    trusted_price = when(
        col("status").isin("accepted", "passed"), struct("price_rm", "price_date")
    )
    return (
        unpivot_fuel_prices(clean_prices)
        .join(latest_verdicts, _PRICE_KEY, "left")
        .withColumn("status", status)
        .withColumn(
            "served",
            last(trusted_price, ignorenulls=True).over(
                date_ordered_window(FUEL_SERIES, "price_date")
            ),
        )
        .select(
            *_PRICE_KEY,
            col("price_rm").alias("delivered_rm"),
            "status",
            col("served.price_rm").alias("served_rm"),
            col("served.price_date").alias("source_date"),
        )
    )


def apply_reviews(
    clean_prices: DataFrame,
    reviews: DataFrame,
    table_dir: str,
    price_range: tuple[float, float] = PRICE_RANGE,
) -> DataFrame:
    """Atomically overwrite `REVIEWED_PRICES` and `REVIEW_QUEUE` (pending prices), and return the reviewed prices."""
    with TableStore(clean_prices.sparkSession, table_dir).revise() as draft:
        prices = draft.replace(
            REVIEWED_PRICES, build_reviewed_prices(clean_prices, reviews, price_range)
        )
        draft.replace(REVIEW_QUEUE, prices.filter("status = 'pending'"))
    return prices
