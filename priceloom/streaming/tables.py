"""Streaming jobs that incrementally update the clean state index and the marts, including revisions.

Each function takes streams of raw rows and starts a query; `every` is the trigger interval (see
`sink.start_table_sink`). A micro-batch recomputes only the affected months, states or markets, reusing the
batch warehouse's plans.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from priceloom.functions.dates import month_start
from priceloom.functions.numbers import percent_change
from priceloom.jobs.incremental import define_upsert_table
from priceloom.jobs.warehouse import QUARANTINE
from priceloom.operators.reshape import union_by_name
from priceloom.plans import marts
from priceloom.plans.clean import NATIONAL, PRICES, STATES
from priceloom.plans.star import STATE_NATURAL_KEY
from priceloom.rules import MARKET, OVERALL, READINGS_PER_YEAR, TRANSPORT
from priceloom.scratch import materialize
from priceloom.session import run_concurrently
from priceloom.storage.tables import Draft, Table, bucket_by_id, partition_by_month
from priceloom.streaming.sink import start_table_sink

MARKET_MONTH = (MARKET, "month_date")

CLEAN_STATES = define_upsert_table(STATES.clean_table, STATES)
REJECTED_ROWS = Table(QUARANTINE)
FUEL_MONTHLY = Table("fuel_monthly", key=MARKET_MONTH)
LATEST_INFLATION = Table("latest_inflation", key=STATE_NATURAL_KEY)
TRANSPORT_VS_FUEL = Table(
    "transport_vs_fuel", key=MARKET_MONTH, prune_by=bucket_by_id(MARKET)
)

# Persisted streaming state used to recompute the tables above.
_PRICE_ROWS = Table(
    "state.prices",
    (*MARKET_MONTH, PRICES.date),
    PRICES.precedence,
    prune_by=partition_by_month("month_date"),
)
_MONTHLY_PRICES = replace(FUEL_MONTHLY, prune_by=bucket_by_id(MARKET))
_TRANSPORT_READINGS = define_upsert_table(
    "state.transport_readings", NATIONAL, prune_by=bucket_by_id(MARKET)
)
_RECENT_READINGS = Table(
    "state.recent_readings", key=STATES.series, prune_by=bucket_by_id(MARKET)
)


def _update_fuel_monthly(
    draft: Draft, usable_prices: DataFrame, table: Table = FUEL_MONTHLY
) -> DataFrame:
    """Upsert the prices, then recompute and return the aggregates for the affected months."""
    updates = PRICES.winners(usable_prices).withColumn(
        "month_date", month_start(PRICES.date)
    )
    affected_months = draft.merge(_PRICE_ROWS, updates).select(*MARKET_MONTH)
    return draft.merge(
        table,
        marts.build_monthly_prices_with_counts(
            draft.lookup(_PRICE_ROWS.name, affected_months)
        ),
    )


def maintain_clean_states(
    raw_states: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into `CLEAN_STATES` and append invalid rows to `REJECTED_ROWS`."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: draft.merge(CLEAN_STATES, STATES.winners(STATES.usable(batch_df))),
            lambda: draft.merge(REJECTED_ROWS, STATES.rejected(batch_df)),
        )

    return start_table_sink(raw_states, process_batch, table_dir, every)


def maintain_fuel_monthly(
    raw_prices: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `FUEL_MONTHLY`. A correction replaces its date's prices in the monthly mean."""
    return start_table_sink(
        PRICES.usable(raw_prices), _update_fuel_monthly, table_dir, every
    )


def maintain_latest_inflation(
    raw_states: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `LATEST_INFLATION`.

    Readings are revised but never deleted, so only the latest 13 per state need to be retained.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        readings = batch_df
        if _RECENT_READINGS.name in draft:
            updates = materialize(STATES.winners(batch_df))
            stored_readings = draft.lookup(
                _RECENT_READINGS.name, updates.select(*STATE_NATURAL_KEY)
            )
            readings = updates.unionByName(
                stored_readings.select(*STATES.series, inline("recent"))
            )
        newest_first = sort_array(
            collect_list(struct("month_date", "cpi_index", "fetched_at")), asc=False
        )
        recent = F.slice(newest_first, 1, READINGS_PER_YEAR + 1).alias("recent")
        states = draft.merge(
            _RECENT_READINGS,
            STATES.winners(readings).groupBy(*STATES.series).agg(recent),
        )

        latest = get("recent", 0)
        baseline = get("recent", READINGS_PER_YEAR)
        inflation = states.select(
            *STATE_NATURAL_KEY,
            latest["month_date"].alias("month_date"),
            latest["cpi_index"].alias("cpi_index"),
            percent_change(latest["cpi_index"], baseline["cpi_index"]).alias("yoy_pct"),
        )
        draft.merge(LATEST_INFLATION, inflation)

    return start_table_sink(
        STATES.usable(raw_states.filter(col("division") == OVERALL)),
        process_batch,
        table_dir,
        every,
    )


def maintain_transport_vs_fuel(
    raw_national: DataFrame,
    raw_prices: DataFrame,
    table_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `TRANSPORT_VS_FUEL` from two streams.

    A stream-stream join could neither retract a revised row nor update the baselines of later months, so both
    streams share one query. Each batch recomputes the markets affected by either stream and upserts changed rows.
    """
    transport = NATIONAL.usable(raw_national.filter(col("division") == TRANSPORT))
    prices = PRICES.usable(raw_prices)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_prices = batch_df.filter("price_date IS NOT NULL").select(*prices.columns)
        new_readings = batch_df.filter("price_date IS NULL").select(*transport.columns)
        merged_dfs = run_concurrently(
            draft.spark,
            lambda: _update_fuel_monthly(draft, new_prices),
            lambda: draft.merge(_TRANSPORT_READINGS, NATIONAL.winners(new_readings)),
        )
        markets = materialize(
            union_by_name(df.select(MARKET) for df in merged_dfs).distinct()
        )
        readings, monthly_prices = (
            draft.lookup(table.name, markets)
            for table in (_TRANSPORT_READINGS, _MONTHLY_PRICES)
        )
        updates = marts.transport_vs_fuel(readings, monthly_prices)
        if TRANSPORT_VS_FUEL.name in draft:
            updates = updates.subtract(draft.lookup(TRANSPORT_VS_FUEL.name, markets))
        draft.merge(TRANSPORT_VS_FUEL, updates)

    return start_table_sink(
        union_by_name([transport, prices]), process_batch, table_dir, every
    )
