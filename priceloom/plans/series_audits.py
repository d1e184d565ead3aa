"""Series-level data quality audits that identify the rows behind a failed check, across all feeds."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from priceloom import rules
from priceloom.functions.dates import is_iso_date, month_start, calendar_month_diff
from priceloom.functions.numbers import as_decimal, exact_difference, percent_change
from priceloom.operators.reshape import explode_records, union_by_name, to_long
from priceloom.operators.series import date_ordered_window, find_month_gaps
from priceloom.operators.skew import skew_join
from priceloom.plans.clean import FEEDS, NATIONAL, PRICES, SERIES_KIND, STATES, Feed
from priceloom.plans.marts import yoy_base
from priceloom.plans.star import STATE_NATURAL_KEY, join_division_dimension
from priceloom.rules import MARKET
from priceloom.scratch import materialize

# Identifies a series in any feed. The last two columns are null for feeds that lack them.
AUDIT_SERIES_KEY = ("dataset_id", MARKET, "state_name", "division_code")

_JUMP_SCHEMA = "struct<month_date: date, previous_index: double, cpi_index: double, next_index: double, kind: string>"


def _filter_listed_divisions(df: DataFrame, divisions: DataFrame) -> DataFrame:
    return (
        join_division_dimension(df, divisions) if "division_code" in df.columns else df
    )


def audit_month_gaps(
    raw_feeds: Mapping[str, DataFrame], divisions: DataFrame
) -> DataFrame:
    """Find consecutive dates in each series that aren't one calendar month apart. Weekly prices are checked by month."""

    def find_feed_gaps(feed: Feed) -> DataFrame:
        date_col = month_start(feed.date) if feed is PRICES else col(feed.date)
        dates = feed.usable(raw_feeds[feed.dataset_id]).select(
            *feed.series, date_col.alias("day")
        )
        gaps = find_month_gaps(dates.distinct(), feed.series, "day")
        return _filter_listed_divisions(gaps, divisions).select(feed.tag(), "*")

    return union_by_name(find_feed_gaps(feed) for feed in FEEDS).select(
        *AUDIT_SERIES_KEY, "previous_date", "next_date", "step_months"
    )


def audit_freshness(
    raw_feeds: Mapping[str, DataFrame],
    divisions: DataFrame,
    fresh_since: date = rules.FRESH_SINCE,
) -> DataFrame:
    """Return each series' last date and its lag in months behind the most recent series in its feed."""

    def get_last_dates(feed: Feed) -> DataFrame:
        last_dates = (
            feed.usable(raw_feeds[feed.dataset_id])
            .groupBy(*feed.series)
            .agg(F.max(feed.date).alias("last_date"))
        )
        return _filter_listed_divisions(last_dates, divisions).select(
            feed.tag(), *feed.series, "last_date"
        )

    series_last_dates = materialize(
        union_by_name(get_last_dates(feed) for feed in FEEDS)
    )
    feed_last_dates = series_last_dates.groupBy("dataset_id", MARKET).agg(
        F.max("last_date").alias("feed_end")
    )
    return skew_join(
        series_last_dates,
        feed_last_dates,
        ["dataset_id", MARKET],
        spread_by=["state_name"],
    ).select(
        *AUDIT_SERIES_KEY,
        "last_date",
        calendar_month_diff("last_date", "feed_end").alias("months_behind"),
        (col("last_date") >= fresh_since).alias("fresh"),
    )


def audit_state_coverage(usable_states: DataFrame) -> DataFrame:
    """Count the states reporting an overall index per market and month, and list previously seen states that didn't.

    Each state's set of months, bounded in size by the calendar, is compared with its market's. State names
    are collected into a list only for missing states.
    """
    overall = usable_states.filter(col("division_code") == rules.OVERALL)
    state_months = materialize(
        overall.groupBy(*STATE_NATURAL_KEY).agg(
            collect_set(month_start("month_date")).alias("months")
        )
    )
    present = state_months.select(MARKET, explode("months").alias("month_date"))
    calendars = (
        present.distinct()
        .groupBy(MARKET)
        .agg(collect_list("month_date").alias("calendar"))
    )
    missing = (
        skew_join(
            state_months,
            calendars,
            [MARKET],
            spread_by=["state_name"],
            rows_per_salt=10_000,
        )
        .withColumn("first_month", array_min("months"))
        .select(
            *STATE_NATURAL_KEY,
            "first_month",
            explode(array_except("calendar", "months")).alias("month_date"),
        )
        .filter("month_date > first_month")
        .groupBy(MARKET, "month_date")
        .agg(sort_array(collect_list("state_name")).alias("names"))
    )
    missing_names = coalesce("names", array().cast("array<string>"))
    counts = present.groupBy(MARKET, "month_date").agg(count("*").alias("n_present"))
    return counts.join(missing, [MARKET, "month_date"], "left").select(
        *counts.columns,
        array_size(missing_names).cast("long").alias("n_missing"),
        missing_names.alias("missing_states"),
    )


def find_price_violations(
    clean_prices: DataFrame, price_range: tuple[float, float] = rules.PRICE_RANGE
) -> DataFrame:
    """Return out-of-range prices with the previous and next price, to help distinguish typos from real jumps."""
    prices = to_long(
        clean_prices,
        PRICES.key,
        rules.CHECKED_FUEL_COLUMNS,
        label="fuel",
        value="price_rm",
    )
    window = date_ordered_window([MARKET, "fuel"], "price_date")
    adjacent_prices = {
        "previous_rm": lag("price_rm").over(window),
        "next_rm": lead("price_rm").over(window),
    }
    return prices.withColumns(adjacent_prices).filter(
        ~col("price_rm").between(*price_range)
    )


def find_yoy_violations(
    state_readings: DataFrame, max_abs_yoy: float = rules.MAX_ABS_YOY
) -> DataFrame:
    """Return state readings with an out-of-range YoY change and their base readings, since either may be wrong."""
    with_base = state_readings.select(
        *STATES.key,
        "cpi_index",
        yoy_base("month_date", STATES.series).alias("base_date"),
        yoy_base("cpi_index", STATES.series).alias("base_index"),
    )
    yoy_pct = percent_change(col("cpi_index"), col("base_index"))
    return with_base.withColumn("yoy_pct", yoy_pct).filter(
        F.abs("yoy_pct") > max_abs_yoy
    )


def find_index_jumps(
    national_readings: DataFrame, max_ratio: float = 1.25
) -> DataFrame:
    """Find readings more than a factor of `max_ratio` from the series' baseline, which the range check misses.

    The baseline, `previous_index`, is the last non-spike reading, so reverting from a spike is not a jump.
    The `kind` is 'spike' if one of the next two readings reverts to the baseline, as after a typo. It is
    'level_shift' if two readings confirm the old level and two the new, as after an unannounced rebase.
    Any other jump, such as one from the first reading or to the last, is 'unconfirmed'.
    """

    def is_close(left: Column, right: Column) -> Column:
        return coalesce(
            (left <= max_ratio * right) & (right <= max_ratio * left), lit(False)
        )

    def make_state(baseline: Column, is_confirmed: bool, jumps: Column) -> Column:
        return struct(
            baseline.alias("level"),
            lit(is_confirmed).alias("backed_up"),
            jumps.alias("jumps"),
        )

    def update_state(acc: Column, position: Column) -> Column:
        baseline = acc["level"]
        cpi, next_cpi, second_next_cpi = (
            get("readings", position + offset)["cpi_index"] for offset in range(3)
        )
        is_spike = is_close(baseline, next_cpi) | is_close(baseline, second_next_cpi)
        is_level_shift = acc["backed_up"] & is_close(cpi, next_cpi)
        kind = (
            when(is_spike, "spike")
            .when(is_level_shift, "level_shift")
            .otherwise("unconfirmed")
        )
        jump = struct(
            get("readings", position)["month_date"], baseline, cpi, next_cpi, kind
        ).cast(_JUMP_SCHEMA)
        jumps = array_append(acc["jumps"], jump)
        state_after_jump = make_state(
            when(is_spike, baseline).otherwise(cpi), False, jumps
        )
        return when(
            is_close(baseline, cpi), make_state(cpi, True, acc["jumps"])
        ).otherwise(state_after_jump)

    sorted_readings = sort_array(collect_list(struct("month_date", "cpi_index"))).alias(
        "readings"
    )
    series = (
        national_readings.groupBy(*NATIONAL.series)
        .agg(sorted_readings)
        .filter(size("readings") > 1)
    )
    initial_state = make_state(
        get("readings", 0)["cpi_index"], False, array().cast(f"array<{_JUMP_SCHEMA}>")
    )
    final_state = aggregate(
        sequence(lit(1), size("readings") - 1), initial_state, update_state
    )
    return series.select(*NATIONAL.series, inline(final_state["jumps"]))


def find_weekly_change_mismatches(
    raw_prices: DataFrame, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Find published weekly changes that don't match the difference between consecutive published levels."""
    kinds = (rules.LEVEL, rules.WEEKLY_CHANGE)
    with_valid_dates = raw_prices.filter(is_iso_date("date")).withColumn(
        "kind", expr(SERIES_KIND)
    )
    typed_prices = PRICES.typed(
        with_valid_dates.filter(col("kind").isin(*kinds)), "kind"
    )
    level, change = (
        F.max(when(col("kind") == kind, struct(*PRICES.precedence))) for kind in kinds
    )
    window = date_ordered_window(PRICES.series, "price_date")
    weekly_prices = (
        typed_prices.groupBy(*PRICES.key)
        .agg(level.alias("level"), change.alias("change"))
        .filter("level IS NOT NULL")
        .withColumns(
            {
                "previous_date": lag("price_date").over(window),
                "before": lag("level").over(window),
            }
        )
        .filter("change IS NOT NULL")
    )
    fuel_records = explode_records(
        {
            "fuel": fuel,
            **{
                struct_name: col(struct_name)[column]
                for struct_name in ("level", "before", "change")
            },
        }
        for fuel, column in rules.FUEL_COLUMNS.items()
    )
    price = col("level")
    previous_price = col("before")
    published_change = col("change")
    is_mismatch = coalesce(
        F.abs(
            as_decimal(price)
            - as_decimal(previous_price)
            - as_decimal(published_change)
        )
        > tolerance,
        F.abs(price - previous_price - published_change) > float(tolerance),
    )
    return (
        weekly_prices.select(*PRICES.key, "previous_date", fuel_records)
        .filter(is_mismatch)
        .select(
            *PRICES.key,
            "fuel",
            "previous_date",
            exact_difference(price, previous_price).alias("computed_change"),
            published_change.alias("published_change"),
        )
    )
