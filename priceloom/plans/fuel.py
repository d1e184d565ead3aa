"""Analyses of the clean fuel prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, max_by, row_number, year

from priceloom.functions.aggregates import highest, lowest
from priceloom.operators.reshape import to_long
from priceloom.operators.series import as_of_join, find_constant_runs
from priceloom.plans.clean import PRICES
from priceloom.rules import FUEL_COLUMNS, MARKET, OVERALL

FUEL_SERIES = (MARKET, "fuel")


def unpivot_fuel_prices(clean_prices: DataFrame) -> DataFrame:
    """Unpivot prices to one row per market, date and `fuel` with a non-null `price_rm`."""
    return to_long(
        clean_prices, PRICES.key, FUEL_COLUMNS, label="fuel", value="price_rm"
    )


def find_price_freezes(clean_prices: DataFrame) -> DataFrame:
    """Find runs of two or more equal prices, which indicate price controls, and flag each fuel's longest run."""
    runs = find_constant_runs(
        unpivot_fuel_prices(clean_prices), FUEL_SERIES, "price_date", "price_rm"
    ).filter("n_rows > 1")
    by_length = Window.partitionBy(*FUEL_SERIES).orderBy(desc("n_prices"), "start_date")
    return runs.withColumnRenamed("n_rows", "n_prices").withColumn(
        "is_longest", row_number().over(by_length) == 1
    )


def compute_yearly_extremes(clean_prices: DataFrame) -> DataFrame:
    """Compute each fuel's minimum, maximum and closing price per year, with the first date of each extreme."""
    min_price, max_price = (
        agg_fn(col("price_rm"), col("price_date")) for agg_fn in (lowest, highest)
    )
    by_year = unpivot_fuel_prices(clean_prices).groupBy(
        *FUEL_SERIES, year("price_date").cast("long").alias("year")
    )
    return by_year.agg(
        count("*").alias("n_prices"),
        min_price["value"].alias("min_rm"),
        min_price["label"].alias("min_date"),
        max_price["value"].alias("max_rm"),
        max_price["label"].alias("max_date"),
        max_by("price_rm", "price_date").alias("last_rm"),
    )


def compute_real_prices(
    clean_prices: DataFrame, clean_national: DataFrame
) -> DataFrame:
    """Deflate prices to the CPI base period, using the latest overall index as of each price date."""
    deflators = clean_national.filter(col("division_code") == OVERALL).select(
        MARKET, col("month_date").alias("cpi_date"), "cpi_index"
    )
    joined = as_of_join(clean_prices, deflators, [MARKET], "price_date", "cpi_date")
    real = (
        (100 * col(price) / col("cpi_index")).alias(f"{fuel}_real")
        for fuel, price in FUEL_COLUMNS.items()
    )
    return joined.select(*PRICES.key, "cpi_date", "cpi_index", *real)
