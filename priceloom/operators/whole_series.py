"""Batched evaluation of per-series recurrences that can't be expressed as window functions."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

# Takes the concatenated values of multiple series and the length of each; returns one result per value.
SeriesSolver = Callable[[np.ndarray, np.ndarray], np.ndarray]


def solve_series(
    df: DataFrame,
    series_key: Sequence[str],
    date: str,
    value: str,
    solver: SeriesSolver,
    name: str,
    data_type: str,
) -> DataFrame:
    """Return each row's series key, date and non-null `value`, with the solver's result in column `name`.

    Rows must be unique by series and date, so the date range bounds the series length. Each series is sent
    to Python as one array, and the solver is vectorized across a whole Arrow batch of series.
    """

    @arrow_udf(f"array<{data_type}>")
    def solve(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, solver(batch.flatten().to_numpy(), lengths)
        )

    sorted_rows = sort_array(collect_list(struct(date, value)))
    packed = (
        df.groupBy(*series_key)
        .agg(sorted_rows.alias("_rows"))
        .select(*series_key, f"_rows.{date}", f"_rows.{value}")
    )
    return packed.withColumn(name, solve(value)).select(
        *series_key, inline(arrays_zip(date, value, name))
    )
