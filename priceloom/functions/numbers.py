"""Percentage changes and decimal arithmetic that avoids floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    lit,
    nullif,
    rint,
    try_divide,
    try_sum,
    when,
)

# Two digits below Spark's maximum precision, so sums and differences keep all 18 decimal places.
_DECIMAL_TYPE = "decimal(36,18)"


def round_to_hundredths(value: Column) -> Column:
    """Compute `round(value, 2)` six times faster by using decimal rounding only for near ties and very large values."""
    scaled = value * 100.0
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.4999) & (F.abs(scaled) < 1e9)
    return when(use_fast_path, nearest / 100.0 + 0.0).otherwise(F.round(value, 2))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value` to 2 decimal places, or null if `base` is null or zero."""
    return round_to_hundredths((try_divide(value, base) - 1.0) * 100.0)


def composite_sort_key(primary: Column, secondary: Column) -> Column:
    """Pack two BIGINTs into one sort key. `primary` must fit in 18 digits and `secondary` must be non-negative.

    Ordering an aggregate by a struct forces a sort aggregate; a numeric key allows a hash aggregate.
    """
    return primary.cast("decimal(18,0)") * lit(Decimal(10**19)) + secondary


def as_decimal(value: Column) -> Column:
    """Cast a double to the decimal it prints as. Return null for magnitudes >= 1e18, where doubles have no fraction."""
    return value.try_cast(_DECIMAL_TYPE)


def exact_mean(value: Column, scale: int) -> Column:
    """Compute the mean of a group's non-null values to `scale` decimal places, rounding half away from zero.

    Means of two-decimal prices often fall exactly on a rounding tie, where a floating-point sum would round
    up or down depending on row order. Groups that overflow the decimal type fall back to doubles.
    """
    decimal_value = as_decimal(value)
    count = F.count(value)
    decimal_mean = F.round(try_sum(decimal_value) / nullif(count, lit(0)), scale).cast(
        "double"
    )
    fits_decimal = as_decimal(F.max(F.abs(value))).isNotNull()
    return coalesce(when(fits_decimal, decimal_mean), F.round(avg(value), scale))


def exact_difference(value: Column, other: Column) -> Column:
    """Compute `value - other` without floating-point error: 2.15 - 2.05 is 0.1, not 0.10000000000000009."""
    return coalesce(
        (as_decimal(value) - as_decimal(other)).cast("double"), value - other
    )
