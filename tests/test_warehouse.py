"""Tests for building, restarting, validating, reporting on and exporting a persisted warehouse."""

import csv
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from priceloom.jobs import warehouse
from priceloom.jobs.checks import check_warehouse
from priceloom.jobs.dashboard import dashboard_points, market_dashboard
from priceloom.jobs.report import write_report
from priceloom.plans import marts
from priceloom.queries import tables
from priceloom.queries.sql import duckdb_sql
from priceloom.sources.tables import DATASETS, SCHEMAS, Inputs
from priceloom.storage.tables import NotPublishedError, Table, TableStore
from tests.compare import assert_same_rows, connect
from tests.tables import FETCHED_AT, month_starts, tuples, write_tables


def build(spark, data_dir, warehouse_dir, **options):
    inputs = Inputs(spark, data_dir)
    warehouse.build_warehouse(
        inputs.feeds(), inputs.read("divisions"), warehouse_dir, **options
    )


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build(spark, odd_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    """Write 14 months of valid input data for one market with one state."""
    months = month_starts(2025, 14)
    return write_tables(
        tmp_path_factory.mktemp("sound"),
        fuelprice=[(1, month, 0.5, 1.0, 8.0, "level", FETCHED_AT) for month in months],
        cpi_headline=[
            (1, month, "overall", 100.0 if month < "2026" else 140.0, FETCHED_AT)
            for month in months
        ],
        cpi_state=[
            (1, month, "North", "overall", 100.0, FETCHED_AT) for month in months
        ],
    )


def test_register_tables_does_not_overwrite_unrelated_table(spark, odd_warehouse):
    spark.sql("CREATE SCHEMA taken_marts")
    spark.range(3).write.saveAsTable("taken_marts.dim_date")
    with pytest.raises(ValueError, match="different table"):
        warehouse.register_tables(
            warehouse.open_warehouse(spark, odd_warehouse), prefix="taken_"
        )
    assert spark.table("taken_marts.dim_date").count() == 3


def test_cleaning_single_table_quarantines_invalid_dates(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, cpi_headline=[(1, "oops", "01", 100.0, FETCHED_AT)]
    )
    assert tables.clean_cpi_national(spark, data_dir, out_dir).isEmpty()
    quarantine_df = TableStore(spark, out_dir).read("quarantine.cpi_headline")
    assert tuples(quarantine_df, "date", "reason") == [("oops", "bad_date")]


def test_reusing_published_load_id_rebuilds_warehouse(
    spark, empty_dir, sound_dir, out_dir
):
    for data_dir, n_states in ((empty_dir, 0), (sound_dir, 1)):
        build(spark, data_dir, out_dir, load_id="nightly")
        assert (
            warehouse.open_warehouse(spark, out_dir).read("marts.dim_state").count()
            == n_states
        )


@pytest.mark.parametrize("job", [check_warehouse, write_report])
def test_missing_warehouse_raises_not_published_error(spark, tmp_path, out_dir, job):
    with pytest.raises(NotPublishedError, match="build it first"):
        job(spark, str(tmp_path / "nowhere"), out_dir)


def test_market_dashboard_is_filtered_and_sorted(spark, odd_warehouse):
    store = warehouse.open_warehouse(spark, odd_warehouse)
    division_names = ["Cafés' drinks", 'Food, "fresh"', "') OR ('1'='1"]
    views = {
        name: view_df.collect()
        for name, view_df in market_dashboard(store, 1, division_names, 2025).items()
    }
    assert all(
        rows and {row.market_id for row in rows} == {1} for rows in views.values()
    )
    assert [row.position for row in views["states"]] == list(
        range(1, len(views["states"]) + 1)
    )
    assert [
        (row.month_date, row.division_code, row.yoy_pct) for row in views["history"]
    ] == sorted(
        (row.month_date, row.division_code, row.yoy_pct)
        for row in store.read("marts.cpi_yoy_national")
        .filter("market_id = 1 AND yoy_pct IS NOT NULL")
        .collect()
        if row.division_name in division_names and row.month_date.year >= 2025
    )
    assert market_dashboard(store, 1, [])["history"].isEmpty()


def test_single_market_query_is_read_only_and_supports_data_skipping(
    spark, medium_dir, out_dir, as_if_large, monkeypatch
):
    build(spark, medium_dir, out_dir)
    store = warehouse.open_warehouse(spark, out_dir)
    for name in (
        "marts.cpi_yoy_national",
        "marts.fact_fuel_price",
        warehouse.STATE_RANKING,
    ):
        paths = Path(urlparse(store.folders(name)[0]).path).glob("*.parquet")
        market_ids_per_file = sorted(
            filter(
                None, (pq.read_table(path)["market_id"].to_pylist() for path in paths)
            ),
            key=span,
        )
        assert len(market_ids_per_file) > 4 and all(
            max(left) <= min(right) for left, right in pairwise(market_ids_per_file)
        )

    monkeypatch.setattr(type(store.read(name)), "write", None)
    market_id = market_ids_per_file[-1][-1]
    points_df = dashboard_points(store, market_id)
    assert (
        tuples(points_df)
        == tuples(dashboard_points(store).filter(col("market_id") == market_id))
        != []
    )
    assert (
        points_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count(f"EqualTo(market_id,{market_id})")
        >= 5
    )


def span(values):
    return min(values), max(values)


def assert_refresh_matches_sql(result_df, data_dir):
    with connect(data_dir) as conn:
        conn.sql(duckdb_sql("raw_layer_load")).create("loaded")
        for name in DATASETS:
            columns = ", ".join(
                column.split()[0] for column in SCHEMAS[name].split(",")
            )
            subquery = f"(SELECT *, to_timestamp(0) AS fetched_at FROM loaded WHERE dataset_id = '{name}')"
            conn.sql(
                f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {subquery}"
            )
        assert_same_rows(result_df, conn.sql(duckdb_sql("refresh_summary")))


def test_build_writes_each_table_once(spark, odd_warehouse):
    table_names = warehouse.open_warehouse(spark, odd_warehouse).entries
    assert {
        name: len(list(Path(odd_warehouse, name).iterdir())) for name in table_names
    } == dict.fromkeys(table_names, 1)
