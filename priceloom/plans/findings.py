"""Key findings for each market, as metrics and as formatted summary lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, max_by, when

from priceloom.functions import display
from priceloom.functions.aggregates import highest, lowest
from priceloom.operators.reshape import explode_records
from priceloom.plans import transport
from priceloom.plans.serving import is_headline
from priceloom.rules import MARKET, OVERALL


def _min_max_columns(
    value: Column, dimension: str, max_prefix: str, min_prefix: str
) -> list[Column]:
    """Return name and value aggregates for the highest and lowest division or state in a market's latest month."""
    label = col(f"{dimension}_name")
    month = col("month_date")
    columns = []
    for prefix, agg_fn in ((max_prefix, highest), (min_prefix, lowest)):
        extreme = agg_fn(value, label, latest=month)
        columns += [
            extreme["label"].alias(f"{prefix}_{dimension}"),
            extreme["value"].alias(f"{prefix}_yoy_pct"),
        ]
    return columns


def build_findings(
    national: DataFrame,
    states: DataFrame,
    price_facts: DataFrame,
    transport_vs_fuel: DataFrame,
) -> DataFrame:
    """Return one row per market that has a headline rate. Each mart is aggregated in one pass, without ranking."""
    headline_month = when(is_headline(), col("month_date"))
    division_yoy = when(col("division_code") != OVERALL, col("yoy_pct"))
    national_summary = national.groupBy(MARKET).agg(
        F.max(headline_month).alias("latest_month"),
        max_by("yoy_pct", headline_month).alias("headline_yoy_pct"),
        *_min_max_columns(division_yoy, "division", "hottest", "coolest"),
    )
    state_summary = states.groupBy(MARKET).agg(
        *_min_max_columns(col("yoy_pct"), "state", "highest", "lowest")
    )
    latest_prices = (
        price_facts.filter("ron97_rm IS NOT NULL")
        .groupBy(MARKET)
        .agg(
            F.max("date_key").alias("ron97_date"),
            max_by("ron97_rm", "date_key").alias("ron97_rm"),
        )
    )
    correlation = transport.compute_correlation(transport_vs_fuel).select(
        MARKET, "r", "n_pairs"
    )
    return (
        national_summary.filter("latest_month IS NOT NULL")
        .join(state_summary, MARKET, "left")
        .join(latest_prices, MARKET, "left")
        .join(correlation, MARKET, "left")
        .fillna({"n_pairs": 0})
    )


def format_summary_lines(findings_df: DataFrame) -> DataFrame:
    """Format the output of `build_findings` as seven labelled summary lines per market."""
    null_str = lit(None).cast("string")

    def build_line(
        indicator: str,
        column: str,
        pattern: str,
        entity: Column = null_str,
        as_of: Column = null_str,
    ) -> dict:
        value = col(column)
        text = display.shown(value, pattern)
        return {
            "indicator": indicator,
            "entity": entity,
            "as_of": as_of,
            "value": value,
            "display": text,
        }

    def build_extreme_line(prefix: str, dim: str) -> dict:
        return build_line(
            f"{prefix}_{dim}",
            f"{prefix}_yoy_pct",
            display.SIGNED_PERCENT,
            entity=col(f"{prefix}_{dim}"),
        )

    month = date_format("latest_month", display.LONG_MONTH)
    day = date_format("ron97_date", display.DAY)
    lines = [
        build_line("headline", "headline_yoy_pct", display.SIGNED_PERCENT, as_of=month),
        build_extreme_line("hottest", "division"),
        build_extreme_line("coolest", "division"),
        build_extreme_line("highest", "state"),
        build_extreme_line("lowest", "state"),
        build_line("ron97", "ron97_rm", display.PRICE_PER_LITRE, as_of=day),
        build_line("correlation", "r", display.COEFFICIENT),
    ]
    return findings_df.select(MARKET, explode_records(lines))
