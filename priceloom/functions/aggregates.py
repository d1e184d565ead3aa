"""Aggregates that support map-side partial aggregation, so skewed groups add no extra cost."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)


def pearson(x: Column | str, y: Column | str, over: WindowSpec | None = None) -> Column:
    """Compute Pearson's r over complete pairs, per group or window frame. Return null if either column is constant.

    On a constant column, `corr` would raise in ANSI mode or return a meaningless ratio of rounding errors.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    has_variance = (apply_window(F.min(x)) < apply_window(F.max(x))) & (
        apply_window(F.min(y)) < apply_window(F.max(y))
    )
    return when(
        has_variance,
        try_divide(
            apply_window(covar_pop(x, y)),
            apply_window(stddev_pop(x)) * apply_window(stddev_pop(y)),
        ),
    )


def highest(value: Column, label: Column, latest: Column | None = None) -> Column:
    """Return the maximum non-null value and its label as a struct, breaking ties by the smallest label.

    If the date column `latest` is given, only rows with the group's latest date are considered.
    The result is null if all of their values are null.
    """
    return _top_ranked(-value, value, label, latest)


def lowest(value: Column, label: Column, latest: Column | None = None) -> Column:
    """Like `highest`, but return the minimum value. Ties are also broken by the smallest label."""
    return _top_ranked(value, value, label, latest)


def _top_ranked(
    sort_key: Column, value: Column, label: Column, latest: Column | None
) -> Column:
    age = lit(0) if latest is None else -unix_date(latest)
    entry = struct(
        age.alias("age"),
        sort_key.alias("rank"),
        label.alias("label"),
        value.alias("value"),
    )
    top_entry = F.min(when(value.isNotNull(), entry))
    return (
        top_entry if latest is None else when(top_entry["age"] == F.min(age), top_entry)
    )
