"""End-to-end CLI tests, from ingesting downloaded files to querying the warehouse with SQL."""

import gzip
import json

import pytest

from priceloom import cli
from priceloom.storage.tables import TableStore
from tests.compare import assert_matches_sql
from tests.tables import month_starts


@pytest.fixture
def run(spark, out_dir, capsys):
    def run_command(*args, status=0):
        assert cli.main(["--root", out_dir, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_command


def write_snapshot_files(folder, last_index):
    """Write three datasets for a synthetic market whose overall index rises from 100 to `last_index` in month 13."""
    days = month_starts(2025, 13)
    national_records = [
        {
            "date": day,
            "division": "overall",
            "index": last_index if day > "2026" else 100,
        }
        for day in days
    ]
    datasets = {
        "fuelprice": [
            {"date": day, "ron95": 2.05, "ron97": 3.1, "diesel": 8.5} for day in days
        ],
        "cpi_headline": national_records,
        "cpi_state": [{**record, "state": "North"} for record in national_records],
    }
    folder.mkdir()
    for name, records in datasets.items():
        (folder / f"{name}.json.gz").write_bytes(
            gzip.compress(json.dumps(records, indent=1).encode())
        )
    return folder


def test_runs_individual_stages_then_full_refresh(run, tmp_path):
    headline_sql = "SELECT concat(division_name, ': ', yoy_pct) FROM marts.cpi_yoy_national WHERE yoy_pct IS NOT NULL"
    threshold_names = (
        "price_rows",
        "national_rows",
        "state_rows",
        "state_facts",
        "national_yoy_rows",
    )
    thresholds_path = tmp_path / "limits.toml"
    thresholds_path.write_text(
        "\n".join(
            [
                *(f"min_{name} = 13" for name in threshold_names),
                "states = 1",
                "price_range = [1, 9]",
            ]
        )
    )

    run("check", status=cli.NOT_PUBLISHED_EXIT_CODE)
    assert (
        run("land", "--downloads", write_snapshot_files(tmp_path / "first", 102)).count(
            "refreshed"
        )
        == 3
    )
    assert "fact_cpi_state" in run("build")
    assert "price_range" in run("check", status=cli.CHECKS_FAILED_EXIT_CODE)
    run("check", "--thresholds", thresholds_path)
    assert "North" in run("report")
    assert "extracts/fuel_prices\n" in run("export")
    assert "worsened_checks" in run("gate")
    assert "RM 3.10/L" in run("dashboard", 1, "--division", "Overall CPI")
    assert "Overall CPI: 2.0" in run("sql", headline_sql)

    run("refresh", "--downloads", write_snapshot_files(tmp_path / "second", 103))
    assert "Overall CPI: 3.0" in run("sql", headline_sql)
    assert "marts.dim_date" not in run("unused", "warehouse")
    assert run("unused", "warehouse", "--keep", 1).count("marts.dim_date") == 1


def test_land_exits_with_error_when_a_feed_has_no_snapshot(run, tmp_path):
    folder = write_snapshot_files(tmp_path / "downloads", 102)
    (folder / "cpi_state.json.gz").write_bytes(gzip.compress(b"[]"))
    output = run("land", "--downloads", folder, status=cli.MISSING_FEEDS_EXIT_CODE)
    assert (
        output.count("refreshed") == 2
        and "cpi_state" in output.split("without a snapshot")[1]
    )
    run("land", "--downloads", folder, "--dataset", "fuelprice")


def test_build_reads_landing_data_written_by_stream(run, small_dir):
    run("stream", "landing", "--inputs", small_dir)
    assert "cpi_yoy_national" in run("build", "--inputs", small_dir, "--from-landing")


def test_named_query_is_printed_and_published(spark, run, small_dir, out_dir):
    assert "months_behind" in run(
        "query", "audits.series_freshness", "--inputs", small_dir
    )
    published_df = TableStore(spark, f"{out_dir}/queries/series_freshness").read(
        "series_freshness"
    )
    assert_matches_sql(published_df, "series_freshness", small_dir)


@pytest.mark.parametrize(
    "name", ["nothing", "audits", "audits.nothing", "replays.split_at", "a b"]
)
def test_unknown_query_is_a_usage_error(run, small_dir, name):
    with pytest.raises(SystemExit, match="2"):
        run("query", name, "--inputs", small_dir)
