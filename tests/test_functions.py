"""Edge-case tests for column expressions."""

import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr
from priceloom.functions.aggregates import highest, lowest, pearson
from priceloom.functions.dates import is_iso_date, calendar_month_diff, to_utc_date
from priceloom.functions.numbers import (
    exact_difference,
    exact_mean,
    percent_change,
    round_to_hundredths,
)
from tests.tables import parse_utc


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def is_valid_iso_date(text):
    try:
        return bool(
            re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and date.fromisoformat(text)
        )
    except (TypeError, ValueError):
        return False


def test_is_iso_date_matches_reference_on_mutated_dates(spark):
    texts = {
        None,
        "",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1900-02-29",
        "1582-10-10",
        "2024",
        "20240229",
    }
    replacements = [
        "",
        "0",
        "3",
        "9",
        "-",
        "+",
        " ",
        "T",
        "\n",
        "\0",
        "\x7f",
        "٢",
        "10",
    ]
    for i, j, replacement_i, replacement_j in product(
        range(11), range(11), replacements, replacements
    ):
        characters = [*"2024-02-29", ""]
        characters[i], characters[j] = replacement_i, replacement_j
        texts.add("".join(characters))
    texts = list(texts)
    assert evaluate(spark, "x STRING", zip(texts), expr(is_iso_date("x"))) == [
        is_valid_iso_date(text) for text in texts
    ]


def test_calendar_month_diff_counts_month_boundaries(spark):
    pairs = [
        ("2024-01-31", "2024-02-01"),
        ("2024-01-01", "2024-01-31"),
        ("2023-12-15", "2024-02-01"),
    ]
    assert evaluate(
        spark, "x STRING, y STRING", pairs, calendar_month_diff("x", "y")
    ) == [1, 0, 2]


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        parse_utc("2025-12-31T23:59:59.999999"),
        parse_utc("2026-01-01"),
        parse_utc("1969-12-31T23:00"),
    ]
    assert evaluate(spark, "x TIMESTAMP", zip(timestamps), to_utc_date("x")) == [
        ts.date() for ts in timestamps
    ]


def test_round_to_hundredths_matches_builtin_round_when_cast_to_string(spark):
    values_sql = "array(id / 1000d, 100d * (id / 1600d - 1d), id * 1234567.005d, id * 1e300d, id * 1e-9d, NULL)"
    df = spark.range(-50_000, 50_000).select(explode(expr(values_sql)).alias("x"))
    assert df.filter(
        ~round_to_hundredths(col("x"))
        .cast("string")
        .eqNullSafe(F.round("x", 2).cast("string"))
    ).isEmpty()


def test_percent_change_rounds_half_away_from_zero_and_requires_nonzero_base(spark):
    rows = [(33.0, 32.0), (31.0, 32.0), (1.0, 0.0), (1.0, None), (None, 1.0)]
    changes = evaluate(
        spark, "x DOUBLE, y DOUBLE", rows, percent_change(col("x"), col("y"))
    )
    assert changes == [3.13, -3.13, None, None, None]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([2.48, 2.49, 2.49, 2.49, None], 2.488),
        ([-2.48, -2.49, -2.49, -2.49], -2.488),
        ([1e15, 0.0015, -1e15], 0.001),
        ([1e300, 2.0], 5e299),
        ([None], None),
    ],
)
def test_exact_mean_is_order_independent(spark, values, mean):
    for ordered in (values, values[::-1]):
        assert evaluate(spark, "x DOUBLE", zip(ordered), exact_mean(col("x"), 3)) == [
            mean
        ]


def test_exact_difference(spark):
    rows = [(2.15, 2.05), (1e300, 1.0), (None, 1.0)]
    assert evaluate(
        spark, "x DOUBLE, y DOUBLE", rows, exact_difference(col("x"), col("y"))
    ) == [0.1, 1e300, None]


@pytest.mark.parametrize("rows", [[(1.0, 2.0)], [(0.1, float(i)) for i in range(30)]])
def test_pearson_is_null_for_zero_variance(spark, rows):
    assert evaluate(spark, "x DOUBLE, y DOUBLE", rows, pearson(col("x"), col("y"))) == [
        None
    ]


def test_highest_and_lowest_break_ties_by_smallest_label(spark):
    rows = [(2.0, "b"), (2.0, "a"), (-1.0, "d"), (-1.0, "c"), (None, "")]
    labels = array(
        highest(col("x"), col("y"))["label"], lowest(col("x"), col("y"))["label"]
    )
    assert evaluate(spark, "x DOUBLE, y STRING", rows, labels) == [["a", "c"]]


def test_highest_on_latest_date_does_not_fall_back_to_earlier_dates(spark):
    rows = [(9.0, "old", date(2024, 1, 1)), (None, "new", date(2024, 2, 1))]
    highest_expr = highest(col("x"), col("y"), latest=col("day"))
    assert evaluate(spark, "x DOUBLE, y STRING, day DATE", rows, highest_expr) == [None]
