"""Streaming results match batch results regardless of arrival order, restarts or replayed micro-batches."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from priceloom.queries import streams
from priceloom.sources.tables import DATASETS, Inputs
from priceloom.storage.tables import MAX_PARTS, Draft, Table, TableStore
from priceloom.streaming import monitors, sink, tables
from tests.compare import assert_matches_sql
from tests.tables import FETCHED_AT, make_arrow_table, month_starts, tuples

STREAMS = {
    streams.stream_snapshot_landing: "landing_status",
    streams.stream_clean_cpi_state: "clean_cpi_state_with_fetch_time",
    streams.stream_fuel_monthly: "fuel_monthly_with_counts",
    streams.stream_latest_inflation: "latest_state_inflation",
    streams.stream_transport_vs_fuel: "transport_vs_fuel",
    streams.stream_price_alerts: "price_alerts",
    streams.stream_load_monitor: "daily_load_counts",
}


def write_stream_batch(
    source_dir: str, stream_dir: Path, batch_index: int, days_old: int = 0
) -> None:
    """Write one file per streaming source table, containing a third of its rows. Rows are not ordered by time."""
    for table_name in (*DATASETS, "api_responses"):
        arrow_table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        table_dir = stream_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table[batch_index::3], stream_dir / "pending")
        os.utime(stream_dir / "pending", (time.time(), time.time() - days_old * 86_400))
        (stream_dir / "pending").rename(table_dir / f"part-{batch_index}.parquet")


def test_every_batch_publishes_a_version(spark, odd_dir, tmp_path, out_dir):
    for batch_index in range(3):
        write_stream_batch(odd_dir, tmp_path, batch_index)
    stream_df = Inputs(spark, str(tmp_path)).stream("cpi_state", files_per_batch=1)
    monitors.monitor_load(stream_df, out_dir).awaitTermination()
    version = TableStore(spark, out_dir).latest()
    assert version.number == 3
    assert_matches_sql(
        version.read(monitors.DAILY_LOAD.name), "daily_load_counts", odd_dir
    )


def test_batch_recomputes_only_affected_month_even_after_compaction(
    spark, tmp_path, out_dir, monkeypatch
):
    months = month_starts(2025, MAX_PARTS + 2)
    recomputed_months = []
    original_merge = Draft.merge

    def spy_on_merge(draft, table, df):
        written_df = original_merge(draft, table, df)
        if table == tables.FUEL_MONTHLY:
            recomputed_months.append(
                [str(month) for (month,) in tuples(written_df, "month_date")]
            )
        return written_df

    (tmp_path / "fuelprice.parquet").mkdir()
    for month_start in months:
        arrow_table = make_arrow_table(
            "fuelprice", [(1, month_start, 2.0, 3.0, 4.0, "level", FETCHED_AT)]
        )
        pq.write_table(
            arrow_table, tmp_path / "fuelprice.parquet" / f"{month_start}.parquet"
        )
    monkeypatch.setattr(Draft, "merge", spy_on_merge)
    stream_df = Inputs(spark, str(tmp_path)).stream("fuelprice", files_per_batch=1)
    tables.maintain_fuel_monthly(stream_df, out_dir).awaitTermination()
    version = TableStore(spark, out_dir).latest()
    assert sorted(recomputed_months) == [[month_start] for month_start in months]
    assert len(version.folders("state.prices")) <= MAX_PARTS and version.read(
        "fuel_monthly"
    ).count() == len(months)


def test_running_stream_picks_up_new_files(spark, odd_dir, tmp_path, out_dir):
    write_stream_batch(odd_dir, tmp_path, 0)
    query = monitors.raise_price_alerts(
        Inputs(spark, str(tmp_path)).stream("fuelprice"), out_dir, every="0 seconds"
    )
    try:
        for batch_index in (1, 2):
            write_stream_batch(odd_dir, tmp_path, batch_index)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        TableStore(spark, out_dir).read(monitors.PRICE_ALERTS.name),
        "price_alerts",
        odd_dir,
    )


def test_stream_with_lost_checkpoint_is_rejected(spark, out_dir):
    def append_batch(draft, batch_df):
        draft.merge(Table("log"), batch_df)

    store = TableStore(spark, out_dir)
    sink.apply_batch_once(store, append_batch, spark.range(1), "first stream", 0)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        sink.apply_batch_once(store, append_batch, spark.range(1), "second stream", 0)
