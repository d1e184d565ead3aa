"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    quarter,
    trunc,
    unix_micros,
    year,
)

# The difference between `to_date_key` values for the same month and day in consecutive years.
DATE_KEY_YEAR_MULTIPLIER = 10_000


def is_iso_date(column: str) -> str:
    """Return a SQL predicate that checks `column` is a valid date in strict yyyy-MM-dd format. It is never null.

    Spark's cast rejects invalid dates but tolerates padding, signs, short fields and a trailing
    time. The byte checks rule those out at a fraction of the cost of a regular expression, which
    matters because the predicate runs on every raw row.
    """
    return (
        f"(octet_length({column}) = 10 AND {column} >= '0001' AND try_cast({column} AS DATE) IS NOT NULL"
        f" AND substr(binary({column}), 5, 1) = binary('-') AND substr(binary({column}), 8, 1) = binary('-')"
        f" AND substr(binary({column}), 10, 1) BETWEEN binary('0') AND binary('9'))"
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for range frames and month arithmetic."""
    return year(date) * 12 + month(date)


def calendar_month_diff(start_date: Column | str, end_date: Column | str) -> Column:
    """Count month boundaries between two dates: 1 from 31 January to 1 February, 0 within the same month."""
    return (month_index(end_date) - month_index(start_date)).cast("long")


def to_date_key(date: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer. Unlike `add_months`, key arithmetic never clamps 29 February to the 28th."""
    return year(date) * DATE_KEY_YEAR_MULTIPLIER + month(date) * 100 + dayofmonth(date)


def quarter_label(date: Column | str) -> Column:
    """Return the date's quarter as a label from 'Q1' to 'Q4'."""
    return concat(lit("Q"), quarter(date).cast("string"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(86_400_000_000)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
