"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest
from priceloom.jobs.reviews import REVIEW_QUEUE
from priceloom.jobs.warehouse import open_warehouse
from priceloom.queries import analysis, audits, dashboard, runs, tables
from priceloom.storage.tables import TableStore
from tests.tables import FETCHED_AT, parse_utc, month_starts, tuples, write_tables

NEW_YEAR = date(2026, 1, 1)
EARLIER = parse_utc("2025-12-31")


@pytest.fixture
def given(tmp_path):
    return lambda **rows_by_table: write_tables(tmp_path / "inputs", **rows_by_table)


def series(index_values, *labels, market=1, first_year=2025, fetched=FETCHED_AT):
    """Build monthly CPI rows starting in January of `first_year`, skipping months whose value is None."""
    monthly_values = zip(
        month_starts(first_year, len(index_values)), index_values, strict=True
    )
    return [
        (market, month, *labels, float(index), fetched)
        for month, index in monthly_values
        if index is not None
    ]


def make_yoy_series(final_index, *labels, **options):
    """Build a CPI series with 12 months at 100 followed by one month at `final_index`."""
    return series([100] * 12 + [final_index], *labels, **options)


def make_price_row(
    price_date,
    ron97,
    ron95=None,
    diesel=None,
    kind="level",
    market=1,
    fetched=FETCHED_AT,
):
    return market, price_date, ron95, ron97, diesel, kind, fetched


def test_missing_month_shifts_row_based_yoy_but_not_calendar_yoy(spark, given):
    index_values = [None if month == 9 else 100 + month for month in range(23)]
    data_dir = given(
        cpi_headline=series(index_values, "overall", first_year=2024),
        cpi_state=series(index_values, "North", "overall", first_year=2024),
    )
    row_based_yoy = dict(
        tuples(tables.cpi_yoy_national(spark, data_dir), "month_date", "yoy_pct")
    )
    calendar_yoy = dict(
        tuples(analysis.cpi_yoy_calendar(spark, data_dir), "month_date", "yoy_pct")
    )
    month_dates = [date(2025, month, 1) for month in (1, 2, 10, 11)]
    # Row-based: null, 113/100, 121/108 and 122/110. Calendar-based: 112/100, 113/101, null and 122/110.
    assert [row_based_yoy[month_date] for month_date in month_dates] == [
        None,
        13.0,
        12.04,
        10.91,
    ]
    assert [calendar_yoy[month_date] for month_date in month_dates] == [
        12.0,
        11.88,
        None,
        10.91,
    ]


def test_clean_cpi_state_trims_names_checks_bounds_and_deduplicates(spark, given):
    readings = [
        ("X", 101.0, EARLIER),
        (" X ", 102.0, FETCHED_AT),
        ("Y", 103.0, EARLIER),
        ("Y", 1030.0, FETCHED_AT),
    ]
    readings += [
        (str(index), index, FETCHED_AT) for index in (9.99, 10.0, 500.0, 500.01, None)
    ]
    data_dir = given(
        cpi_state=[
            (1, "2026-01-01", name, "overall", index, fetched_at)
            for name, index, fetched_at in readings
        ]
    )
    clean_rows = tuples(
        tables.clean_cpi_state(spark, data_dir), "state_name", "cpi_index"
    )
    assert clean_rows == [("10.0", 10), ("500.0", 500), ("X", 102), ("Y", 103)]


def test_findings_report_breaks_ties_by_name(spark, given):
    national_rows = [
        row
        for code in ("overall", "01", "02", "07")
        for row in make_yoy_series(103, code)
    ]
    index_by_state = {"D": 105, "C": 105, "B": 101, "A": 101}
    state_rows = [
        row
        for name, index in index_by_state.items()
        for row in make_yoy_series(index, name, "overall")
    ]
    report = runs.findings_report(
        spark, given(cpi_headline=national_rows, cpi_state=state_rows)
    ).first()
    assert (report.hottest_division, report.highest_state, report.lowest_state) == (
        "Cafés' drinks",
        "C",
        "A",
    )


def test_fuel_facts_keep_latest_valid_prices_and_monthly_mean_rounds_half_up(
    spark, given
):
    weekly_rows = [
        make_price_row("2026-01-01", 2.48, kind=None),
        *(make_price_row(f"2026-01-{day}", 2.49) for day in ("08", "15", "22")),
    ]
    excluded_rows = [
        make_price_row("2026-01-08", 9.0, fetched=EARLIER),
        make_price_row("2026-01-29", 0.1, kind="change_weekly"),
    ]
    data_dir = given(
        fuelprice=[*weekly_rows, *excluded_rows, make_price_row("oops", 3.0)]
    )
    expected_facts = [
        (1, date(2026, 1, day), None, 2.48 if day == 1 else 2.49, None)
        for day in (1, 8, 15, 22)
    ]
    assert tuples(tables.fact_fuel_price(spark, data_dir)) == expected_facts
    assert tuples(tables.fuel_monthly(spark, data_dir)) == [
        (1, NEW_YEAR, None, 2.488, None)
    ]


def test_kpi_tiles_explorer_default_view_and_inflation_breadth(spark, given):
    national_rows = [
        *make_yoy_series(101.8, "overall"),
        *make_yoy_series(99.5, "01"),
        *make_yoy_series(104, "02"),
    ]
    national_rows += series([100] * 12 + [110] * 12 + [121], "07", first_year=2016)
    data_dir = given(
        cpi_headline=national_rows,
        fuelprice=[
            make_price_row("2026-02-12", 4.0),
            make_price_row("2026-02-19", 4.25),
        ],
    )
    assert tuples(dashboard.dashboard_kpi_tiles(spark, data_dir)) == [
        (1, "food", "Jan 2026", -0.5, "-0.5%"),
        (1, "headline", "Jan 2026", 1.8, "+1.8%"),
        (1, "ron97", "19 Feb 2026", 4.25, "RM 4.25/L"),
        (1, "transport", "Jan 2026", None, "n/a"),
    ]
    default_view_rows = tuples(
        dashboard.explorer_default_view(spark, data_dir),
        "month_date",
        "division_code",
        "yoy_pct",
    )
    assert default_view_rows == [
        (date(2018, 1, 1), "07", 10),
        (NEW_YEAR, "01", -0.5),
        (NEW_YEAR, "overall", 1.8),
    ]
    assert tuples(analysis.inflation_breadth(spark, data_dir))[-1] == (
        1,
        NEW_YEAR,
        1.8,
        1.75,
        2,
        1,
        1,
    )


def test_source_reliability(spark, given):
    responses = [
        (200, "[1]"),
        (200, "[2]"),
        (None, None),
        (503, "[3]"),
        (200, "[]"),
        (200, "<html>"),
    ]
    rows = [
        (n, 1, "fuelprice", parse_utc(f"2026-01-01T0{n}:30"), *response)
        for n, response in enumerate(responses)
    ]
    assert tuples(
        audits.source_reliability(
            spark,
            given(api_responses=[*rows, (9, 1, "cpi_state", FETCHED_AT, 404, "")]),
        ),
        *(
            "dataset_id",
            "n_good",
            "n_unanswered",
            "n_error_status",
            "n_bad_body",
            "hours_behind",
        ),
    ) == [("cpi_state", 0, 0, 1, 0, None), ("fuelprice", 2, 1, 1, 2, 4.0)]


def test_index_jump_audit_classifies_jumps(spark, given):
    cases = [
        ([100, 100, 10, 100, 10, 100, 100], [(3, 100, "spike"), (5, 100, "spike")]),
        ([100, 101, 10, 11, 102, 103], [(3, 101, "spike"), (4, 101, "spike")]),
        ([40, 41, 410, 10, 42], [(3, 41, "spike"), (4, 41, "spike")]),
        ([10, 100, 100, 100], [(2, 10, "unconfirmed")]),
        (
            [200, 202, 100, 101, 102, 10, 103],
            [(3, 202, "level_shift"), (6, 102, "spike")],
        ),
        ([100, 125, 100, 300], [(4, 100, "unconfirmed")]),
        ([100], []),
    ]
    rows = [
        row
        for market, (index_values, _) in enumerate(cases)
        for row in series(index_values, "01", market=market)
    ]
    jumps_df = audits.index_jump_audit(spark, given(cpi_headline=rows))
    actual = tuples(
        jumps_df.selectExpr(
            "market_id", "month(month_date) AS month", "previous_index", "kind"
        )
    )
    assert actual == [
        (market, *jump)
        for market, (_, expected) in enumerate(cases)
        for jump in expected
    ]


def test_pass_through_by_regime(spark, given):
    # RON97 rises by 1% to 12% year over year. Pass-through is 0.1 when RON95 is administered and 0.5 when it floats.
    national_rows, price_rows = [], []
    for market, (pass_through, ron95_step) in enumerate([(0.1, 0.0), (0.5, 0.01)]):
        yoy_changes = [0] * 12 + list(range(1, 13))
        national_rows += series(
            [100 + pass_through * change for change in yoy_changes], "07", market=market
        )
        for month, change in zip(month_starts(2025, 24), yoy_changes, strict=True):
            price_rows.append(
                make_price_row(
                    month,
                    4 + 0.04 * change,
                    ron95=2 + ron95_step * change,
                    market=market,
                )
            )
    administered, floating = tuples(
        analysis.pass_through_by_regime(
            spark, given(cpi_headline=national_rows, fuelprice=price_rows)
        )
    )
    assert administered == (
        0,
        "administered",
        12,
        pytest.approx(2.26),
        pytest.approx(0.1),
    )
    assert floating == (1, "floating", 12, pytest.approx(2.195), pytest.approx(0.5))


def test_contributions_and_core_inflation(spark, given):
    index_by_division = {"overall": 104, "01": 110, "02": 102, "07": 100}
    weights = {"01": 30.0, "02": 50.0, "07": 20.0}
    basket_rows = [
        (1, code, NEW_YEAR, weight, FETCHED_AT)
        for code, weight in {**weights, "overall": 100.0}.items()
    ]
    ignored_weights = [
        (NEW_YEAR, 99.0, EARLIER),
        (date(2020, 1, 1), 1.0, FETCHED_AT),
        (date(2026, 1, 2), 1.0, FETCHED_AT),
    ]
    data_dir = given(
        cpi_headline=[
            row
            for code, index in index_by_division.items()
            for row in make_yoy_series(index, code)
        ],
        basket_weights=basket_rows + [(1, "01", *row) for row in ignored_weights],
    )
    contributions = tuples(
        analysis.inflation_contributions(spark, data_dir),
        "division_code",
        "contribution_pp",
        "residual_pp",
    )
    assert contributions == [
        ("01", pytest.approx(3), 0),
        ("02", pytest.approx(1), 0),
        ("07", 0, 0),
    ]
    # Trimming at 15% and 85% of cumulative weight leaves 5% on transport (0% YoY), 50% on drinks (2%) and 15% on food (10%).
    (core_row,) = tuples(analysis.core_inflation(spark, data_dir))
    assert core_row[2:] == pytest.approx((4, 3, 1, 2, 2.5 / 0.7, 2))


def test_gap_fill_uses_national_index_when_available(spark, given):
    data_dir = given(
        cpi_state=[
            *series([100, None, None, 130], "North", "01"),
            (1, "2025-02-15", "North", "01", 400.0, FETCHED_AT),
        ],
        cpi_headline=series([100, 200, None, 100], "01"),
    )
    filled_rows = tuples(
        analysis.cpi_state_gap_fill(spark, data_dir),
        "month_date",
        "cpi_index",
        "method",
        "gap_months",
    )
    assert [row[1] for row in filled_rows] == pytest.approx([100, 1.1 * 200, 120, 130])
    assert [row[2:] for row in filled_rows] == [
        ("observed", 0),
        ("national", 2),
        ("linear", 2),
        ("observed", 0),
    ]


def test_review_verdicts_determine_served_prices(spark, given, out_dir):
    verdicts = [
        (3, "genuine"),
        (3, "corrupt"),
        (3, None),
        (4, "genuine"),
        (9, "corrupt"),
    ]
    data_dir = given(
        fuelprice=[
            make_price_row(f"2026-01-0{day}", price)
            for day, price in enumerate([0.3, 8.0, 3.0, 9.0, 31.0], start=1)
        ],
        price_reviews=[
            (n, 1, date(2026, 1, day), "ron97", verdict)
            for n, (day, verdict) in enumerate(verdicts)
        ],
    )
    served_rows = tuples(
        runs.reviewed_fuel_prices(spark, data_dir, out_dir),
        "price_date",
        "status",
        "served_rm",
    )
    expected = [
        ("pending", None),
        ("passed", 8),
        ("rejected", 8),
        ("accepted", 9),
        ("pending", 9),
    ]
    assert [row[1:] for row in served_rows] == expected
    assert tuples(TableStore(spark, out_dir).read(REVIEW_QUEUE), "delivered_rm") == [
        (0.3,),
        (31.0,),
    ]
