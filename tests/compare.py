"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.queries.sql import duckdb_sql
from priceloom.sources.tables import SCHEMAS

# These columns are never rounded, so their last digits depend on summation order. All others must match exactly.
UNROUNDED_COLUMNS = {
    "r",
    "value",
    "slope",
    "intercept",
    "mean_index",
    "mean_premium_rm",
    "rebased_index",
    "seasonal_factor",
    "adjusted_index",
    "weight_share",
    "contribution_pp",
    "residual_pp",
    "coverage",
    "ex_food_transport_pct",
    "trimmed_mean_pct",
}


def connect(data_dir: str, condition: str = "true") -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view per input table. `condition` filters tables that have `fetched_at`."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{source}' WHERE {condition if 'fetched_at' in schema else 'true'}"
        )
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        f.name
        for f in table.schema
        if f.name not in UNROUNDED_COLUMNS and not pa.types.is_list(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def assert_same_rows(result: DataFrame, reference: duckdb.DuckDBPyRelation) -> None:
    """Assert equal column names, types and rows, in any row order."""
    actual = result.toArrow()
    expected = pa.table(reference)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        interpolated_columns = {"cpi_index"} if actual_row.get("gap_months") else set()
        for name in UNROUNDED_COLUMNS.intersection(actual_row) | interpolated_columns:
            pair = actual_row[name], expected_row[name]
            if None not in pair and math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql_name: str, data_dir: str) -> None:
    """Assert that `result` matches the output of the named SQL query on the tables in `data_dir`."""
    with connect(data_dir) as connection:
        assert_same_rows(result, connection.sql(duckdb_sql(sql_name)))
