"""Shared input builders and assertions for the text operator tests. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id",
    "row",
    "group",
    "key",
    "size",
    "label",
    "found",
    "part",
    "node",
    "host",
    "tokens",
    "_block",
)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so the executors need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id LONG, text STRING")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def apply_to_texts(spark, column_fn, texts) -> list:
    """Apply a column function to each text and return the results in input order."""
    result = make_documents(spark, texts).select(
        "doc_id", column_fn(col("text")).alias("value")
    )
    return result.toArrow().sort_by("doc_id")["value"].to_pylist()


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        assert_same_rows(result, connection.sql(sql))


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "ä", "ño")
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_built_in_only(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
        if node in plan
    ]
