"""Small input tables with many edge-case rows. All names, values and malformed strings are synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.tables import DIVISIONS, parse_utc, month_starts, write_tables

MARKETS = (-3, 1, 2**40)
STATES = (
    "North",
    " North ",
    "north",
    "",
    "\tTab\t",
    'Say "a, b"',
    "Two\r\nlines\n",
    "back\\up",
    "\uffff",
    "😀",
    None,
)
CODES = (*(code for code, _ in DIVISIONS), "7", "07 ", "Overall", None)
BAD_DATES = (
    None,
    "",
    "oops",
    "2023-02-29",
    "2024-1-01",
    "2024-01-1 ",
    " 2024-01-01",
    "2024-01-01T00",
    "0000-01-01",
)
MID_MONTH_DATES = (
    "2023-02-28",
    "2024-02-28",
    "2024-02-29",
    "2025-02-28",
    "2025-01-31",
    "1500-03-01",
)
FETCH_TIMES = tuple(
    parse_utc(time)
    for time in (
        "2025-06-30T23:59:59.999999",
        "2025-12-31T23:30",
        "2026-01-01",
        "2026-01-01T05:00",
        "2026-07-01",
    )
)
MALFORMED_JSON = ("<html></html>", '[{"date": "2024', "[1] x", "[1]]", "['a']")
BAD_BODIES = (None, "", "[]", " [ ]\n", "null", '{"data": [1]}', *MALFORMED_JSON)
PRICE_WEIGHTS = {
    2.48: 30,
    2.49: 40,
    2.05: 10,
    1.0: 1,
    8.0: 1,
    8.01: 2,
    0.0: 2,
    -2.49: 2,
    None: 6,
}
EDGE_CASE_ELEMENTS = (
    None,
    7,
    '{"date": "2024-01-01"}',
    [{"index": 100}],
    {},
    {"Date": "2024-01-01", "index": "101.5", "flags": {"index": 1}, "notes": [1]},
    {"date": 20240101, "state": True, "division": 7, "index": "n/a"},
    {
        "date": "2024-01-01",
        "state": " É😀\n",
        "index": None,
        "ron95": "-2",
        "ron97": "1e2",
        "diesel": False,
    },
    {
        "date": "2024-01-01",
        "index": 1e-7,
        "ron95": " 2.5",
        "ron97": [2],
        "diesel": "2.5\n",
    },
)


def _generate_raw_records(rng: random.Random, dates, generate_values):
    """Yield one record for most dates, with occasional gaps, duplicates and unparseable dates."""
    for day in dates:
        for _ in range(rng.choices((0, 1, 2, 5), (3, 75, 15, 7))[0]):
            yield (
                day if rng.random() > 0.02 else rng.choice(BAD_DATES)
            ), generate_values(), rng.choice(FETCH_TIMES)


def _generate_index_rows(rng: random.Random, *labels):
    def generate_index():
        if rng.random() < 0.08:
            return rng.choice((None, 9.99, 10.0, 500.0, 500.01, -100.0))
        return rng.choice((100.0, 101.5, 103.7, 110.0))

    dates = month_starts(2023, rng.choice((12, 13, 38, 40, 40, 40)))
    if rng.random() < 0.3:
        dates += MID_MONTH_DATES
    return [
        (day, *labels, value, fetched_at)
        for day, value, fetched_at in _generate_raw_records(rng, dates, generate_index)
    ]


def _generate_price_rows(rng: random.Random):
    def generate_levels():
        prices = rng.choices(list(PRICE_WEIGHTS), PRICE_WEIGHTS.values(), k=3)
        return (
            *prices,
            rng.choices(("level", None, "Level", "level ", ""), (80, 14, 2, 2, 2))[0],
        )

    def generate_changes():
        return (
            *rng.choices((0.0, 0.01, -0.01, 0.005, 0.015, 0.016, None), k=3),
            "change_weekly",
        )

    days = (date(2023, 1, 1) + timedelta(weeks=week) for week in range(175))
    weeks = [day.isoformat() for day in days if (day.year, day.month) != (2024, 9)]
    records = (
        *_generate_raw_records(rng, weeks, generate_levels),
        *_generate_raw_records(rng, weeks, generate_changes),
    )
    return [(day, *values, fetched_at) for day, values, fetched_at in records]


def _generate_responses(rng: random.Random, feeds: dict):
    fields = {
        "fuelprice": ("date", "ron95", "ron97", "diesel", "series_type"),
        "cpi_headline": ("date", "division", "index"),
        "cpi_state": ("date", "state", "division", "index"),
    }
    for market in MARKETS:
        for dataset, names in fields.items():
            records = [
                dict(zip(names, row[1:-1], strict=True))
                for row in feeds[dataset]
                if row[0] == market
            ]
            for _ in range(rng.choice((1, 2, 3))):
                body = json.dumps(
                    [
                        *rng.sample(records, len(records) * 19 // 20),
                        *rng.sample(EDGE_CASE_ELEMENTS, 7),
                    ],
                    indent=rng.choice((None, 1)),
                )
                yield market, dataset, rng.choice(FETCH_TIMES), rng.choice(
                    (200, 399)
                ), body
            for body in rng.sample(BAD_BODIES, 2):
                yield market, dataset, rng.choice(FETCH_TIMES), 200, body
    yield from ((5, "fuelprice", FETCH_TIMES[0], 200, body) for body in BAD_BODIES)
    yield from (
        (5, "cpi_state", FETCH_TIMES[0], status, "[{}]") for status in (400, 503, None)
    )
    yield from (
        (5, dataset, FETCH_TIMES[0], 200, '[{"a": 1}]')
        for dataset in ("FuelPrice", "cpi_state ")
    )


def _generate_basket_rows(rng: random.Random):
    for market in (*MARKETS[:2], 77):
        for valid_from in (
            None,
            date(2024, 6, 1),
            date(2025, 3, 15),
            date(2026, 1, 1),
            date(2030, 1, 1),
        ):
            for code in (*CODES, *CODES[:4]):
                weight = rng.choice([None, 0.0, -1.0, 0.25, 10.0, 10.0, 30.0, 600.0])
                yield market, code, valid_from, weight, rng.choice(FETCH_TIMES[:2])


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write the edge-case tables to `folder` and return its path."""
    rng = random.Random(seed)
    feeds = {
        "fuelprice": [
            (market, *row)
            for market in (*MARKETS[1:], 8)
            for row in _generate_price_rows(rng)
        ],
        "cpi_headline": [
            (market, *row)
            for market in MARKETS
            for code in CODES
            for row in _generate_index_rows(rng, code)
        ],
        "cpi_state": [
            (market, *row)
            for market in MARKETS[:2]
            for state in STATES
            for code in ("overall", "07", rng.choice(CODES[1:]))
            for row in _generate_index_rows(rng, state, code)
        ],
    }
    feeds["cpi_headline"].append((9, "oops", "overall", 100.0, FETCH_TIMES[0]))
    feeds["cpi_state"].append(
        (1, "2026-09-09", "Only unlisted", "99", 100.0, FETCH_TIMES[-1])
    )
    division_filters = (
        None,
        [],
        [None],
        ["Transport", "Transport", "unknown", None],
        [name for _, name in DIVISIONS],
    )
    selections = [
        (market, names, year)
        for market in (1, 4, 2**40)
        for names in division_filters
        for year in (None, 2025)
    ]
    verdicts = ("genuine", "corrupt", None)
    reviews = [
        (
            1,
            date(2024, 1, 7) + timedelta(weeks=rng.randrange(80)),
            "ron97",
            rng.choice(verdicts),
        )
        for _ in range(60)
    ]
    tables_without_ids = {
        "api_responses": _generate_responses(rng, feeds),
        "explorer_selections": selections,
        "price_reviews": reviews,
    }
    tables = {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in tables_without_ids.items()
    }
    tables["basket_weights"] = list(_generate_basket_rows(random.Random(seed)))
    return write_tables(
        folder,
        **{
            name: rng.sample(rows, len(rows)) for name, rows in (feeds | tables).items()
        },
    )
