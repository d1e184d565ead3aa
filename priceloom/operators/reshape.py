"""Reshape DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or literals.

    Unlike `unpivot`, this preserves the input's partitioning for downstream windows and aggregations.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM."""
    return spark.range(0, 1, numPartitions=1).select(explode_records(records))


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    cols_by_label: Mapping[str, str],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot to long format, dropping null values. `cols_by_label` maps each label to its source column."""
    records = (
        {label: name, value: col(column)} for name, column in cols_by_label.items()
    )
    return df.select(*id_cols, explode_records(records)).filter(col(value).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined
