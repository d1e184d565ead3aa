"""Streaming monitors for incoming data: landing, price alerts and daily load counts.

Each function takes a stream and starts a query; `every` is the trigger interval (see `sink.start_table_sink`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from priceloom.functions.dates import month_start, to_utc_date
from priceloom.jobs import landing
from priceloom.operators.reshape import to_long
from priceloom.plans.clean import PRICES, STATES
from priceloom.rules import CHECKED_FUEL_COLUMNS, MARKET, PRICE_RANGE
from priceloom.scratch import materialize
from priceloom.session import run_concurrently
from priceloom.sources.responses import FEED_KEY, validate
from priceloom.sources.tables import DATASETS
from priceloom.storage.tables import (
    Draft,
    Table,
    Version,
    bucket_by_id,
    partition_by_month,
)
from priceloom.streaming.sink import start_table_sink

RESPONSE_COUNTS = Table("response_counts", key=FEED_KEY, prune_by=bucket_by_id(MARKET))
PRICE_ALERTS = Table("price_alerts", prune_by=partition_by_month(PRICES.date))
DAILY_LOAD = Table(
    "daily_load", key=(MARKET, "fetch_day"), prune_by=partition_by_month("fetch_day")
)


def _increment_counts(draft: Draft, table: Table, counts: DataFrame) -> None:
    """Add a batch's counts to the stored counts with the same keys."""
    if table.name in draft:
        counts = materialize(counts)
        combined = counts.unionByName(
            draft.lookup(table.name, counts.select(*table.key))
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in counts.columns if name not in table.key
        )
        counts = combined.groupBy(*table.key).agg(*sum_exprs)
    draft.merge(table, counts)


def maintain_landing(
    responses: DataFrame, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Land responses as the batch job does, and count valid and invalid responses per feed."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        count_exprs = (
            count("n_records").alias("n_good"),
            count_if(isnull("n_records")).alias("n_bad"),
        )
        feeds = materialize(
            validate(batch_df)
            .groupBy(*FEED_KEY)
            .agg(landing.latest_valid_response(), *count_exprs)
        )
        run_concurrently(
            draft.spark,
            lambda: landing.upsert_snapshots(draft, feeds, batch_df),
            lambda: _increment_counts(draft, RESPONSE_COUNTS, feeds.drop("snapshot")),
        )

    return start_table_sink(
        responses.filter(col("dataset_id").isin(*DATASETS)),
        process_batch,
        landing_dir,
        every,
    )


def landing_status(version: Version) -> DataFrame:
    """Return each polled feed's current snapshot, if any, with its valid and invalid response counts."""
    feeds = version.read(RESPONSE_COUNTS.name).join(
        version.read(landing.CATALOG.name), list(FEED_KEY), "left"
    )
    return feeds.select(
        *FEED_KEY, "response_id", "fetched_at", "n_records", "n_good", "n_bad"
    )


def raise_price_alerts(
    raw_prices: DataFrame,
    table_dir: str,
    every: str | None = None,
    price_range: tuple[float, float] = PRICE_RANGE,
) -> StreamingQuery:
    """Append each out-of-range price to `PRICE_ALERTS` once, in the batch where it first appears."""
    prices = to_long(
        PRICES.usable(raw_prices),
        PRICES.key,
        CHECKED_FUEL_COLUMNS,
        label="fuel",
        value="price_rm",
    )
    side = when(col("price_rm") < price_range[0], "low").otherwise("high")
    out_of_range = prices.filter(~col("price_rm").between(*price_range)).withColumn(
        "side", side
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        alerts = batch_df.distinct()
        if PRICE_ALERTS.name in draft:
            alerts = materialize(alerts)
            alerts = alerts.subtract(
                draft.lookup(PRICE_ALERTS.name, alerts.select(*PRICES.key))
            )
        draft.merge(PRICE_ALERTS, alerts)

    return start_table_sink(out_of_range, process_batch, table_dir, every)


def monitor_load(
    raw_states: DataFrame, table_dir: str, every: str | None = None
) -> StreamingQuery:
    """Update `DAILY_LOAD` with total, rejected and late row counts per market and UTC fetch date.

    A reading is late if it is older than the month before the one in which it was fetched.
    """
    fetch_day = to_utc_date("fetched_at")
    flagged_rows = raw_states.select(
        MARKET,
        fetch_day.alias("fetch_day"),
        STATES.is_usable().alias("usable"),
        (col("date").try_cast("date") < add_months(month_start(fetch_day), -1)).alias(
            "old"
        ),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        counts = batch_df.groupBy(*DAILY_LOAD.key).agg(
            count("*").alias("n_rows"),
            count_if(~col("usable")).alias("n_rejected"),
            count_if(col("usable") & col("old")).alias("n_late"),
        )
        _increment_counts(draft, DAILY_LOAD, counts)

    return start_table_sink(flagged_rows, process_batch, table_dir, every)
