"""Pack time series into arrays to reduce shuffle size.

A reading takes a few bytes, far less than its series key and row overhead. A *pack* is a single row holding
part of a series: the key once, and an array for every other column. Shuffling packs moves a fraction of
the bytes. Input order affects how rows are grouped into packs, but never the final result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from priceloom.operators.sizing import estimate_task_count

# Approximate number of bytes a task packs at a time, which bounds its memory use and avoids spills.
BATCH_BYTES = 32 * 2**20

_GROUPS_PER_TASK = 32


def pack_series(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group rows of scalar columns into packs without a shuffle. A series may span several packs."""
    series_cols, columns = list(series_cols), df.columns
    packed_cols = [name for name in columns if name not in series_cols]

    def pack_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = (
            pa.Table.from_batches(batches)
            .combine_chunks()
            .sort_by(date_col)
            .group_by(series_cols, use_threads=False)
        )
        # Sort by series key to improve compression: adjacent series share dates and fetch times.
        packs = groups.aggregate([(name, "list") for name in packed_cols]).sort_by(
            [(name, "ascending") for name in series_cols]
        )
        return pa.table(
            {
                name: packs[name if name in series_cols else f"{name}_list"]
                for name in columns
            }
        ).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= batch_bytes:
                yield from pack_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from pack_batches(buffer)

    types = {field.name: field.dataType for field in df.schema}
    fields = [
        StructField(name, dtype if name in series_cols else ArrayType(dtype))
        for name, dtype in types.items()
    ]
    return df.mapInArrow(pack_partition, StructType(fields))


def unpack_series(packs: DataFrame) -> DataFrame:
    """Explode packs back into rows, preserving their partitioning."""
    packed_cols = [
        field.name for field in packs.schema if isinstance(field.dataType, ArrayType)
    ]
    series_cols = [name for name in packs.columns if name not in packed_cols]
    return packs.select(*series_cols, inline(arrays_zip(*packed_cols))).select(
        *packs.columns
    )


def repartition_by_series_range(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Range-partition by series key, keeping each series whole. `df` is read twice, so it should be materialized."""
    packs = pack_series(df, series_cols, date_col)
    n_tasks = estimate_task_count(df)
    # The session's default partitioning is safe as long as the data fits in one task per core.
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return unpack_series(packs.repartitionByRange(*series_cols))
    return unpack_series(packs.repartitionByRange(n_tasks, *series_cols))


def map_series(
    packs: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    transform_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
    n_tasks: int,
) -> DataFrame:
    """Shuffle packs into `n_tasks` partitions and apply `transform_fn` to the rows of a few whole series at a time.

    `transform_fn` also receives an integer sort key per row, which orders rows by series and date. Each series
    is held in memory, so potentially very large series must be handled separately.
    """
    series_cols, columns = list(series_cols), packs.columns

    def transform_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in series_cols])
        arrays = {name: group[name].combine_chunks() for name in columns}
        codes = (
            pc.dictionary_encode(
                arrays[name], null_encoding="encode"
            ).indices.to_numpy()
            for name in series_cols
        )
        series_ids = np.cumsum(
            np.any([np.diff(code, prepend=-1) for code in codes], axis=0),
            dtype=np.int64,
        )
        pack_indices = pc.list_parent_indices(arrays[date_col]).to_numpy()
        flat = [
            (
                array.flatten()
                if pa.types.is_list(array.type)
                else array.take(pack_indices)
            )
            for array in arrays.values()
        ]
        # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
        flat = [
            (
                array.cast(pa.timestamp("us", "UTC"))
                if getattr(array.type, "tz", None)
                else array
            )
            for array in flat
        ]
        table = pa.table(flat, names=columns)
        epoch_days = table[date_col].cast(pa.int32()).fill_null(-(2**31)).to_numpy()
        return transform_fn(table, (series_ids[pack_indices] << 32) + epoch_days)

    grouped = packs.withColumn(
        "_group", pmod(xxhash64(*series_cols), lit(n_tasks * _GROUPS_PER_TASK))
    )
    return (
        grouped.repartition(n_tasks, "_group")
        .groupBy("_group")
        .applyInArrow(transform_group, schema)
    )


def deduplicate_by_date(
    df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    precedence_cols: Sequence[str],
) -> DataFrame:
    """Keep the row that ranks highest by `precedence_cols` for each series and date.

    Precedence columns must be temporal or numeric, and nulls rank lowest. The output is grouped
    by series, with each series in date order.
    """

    def deduplicate(table: pa.Table, keys: np.ndarray) -> pa.Table:
        sort_keys = [keys]
        for values in table.select(precedence_cols).columns:
            if values.null_count:
                sort_keys.append(values.is_valid().to_numpy())
            sort_keys.append(values.fill_null(0).to_numpy())
        order = np.lexsort(sort_keys[::-1])
        return table.take(order[np.append(np.diff(keys[order]) != 0, True)])

    return map_series(
        pack_series(df, series_cols, date_col),
        series_cols,
        date_col,
        deduplicate,
        df.schema.toNullable(),
        estimate_task_count(df),
    )


def find_duplicate_dates(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return all rows that share their series and date with another row."""

    def select_duplicates(table: pa.Table, keys: np.ndarray) -> pa.Table:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return table.filter(counts[inverse] > 1)

    return map_series(
        pack_series(df, series_cols, date_col),
        series_cols,
        date_col,
        select_duplicates,
        df.schema.toNullable(),
        estimate_task_count(df),
    )
