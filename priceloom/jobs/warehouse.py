"""Full refresh of the raw, clean and marts layers, published as one new warehouse version.

Each layer is written before the next one reads it, and independent tables within a layer are written
concurrently. Readers see the previous version until every table has been written.
"""

import logging
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from priceloom.operators.packing import repartition_by_series_range
from priceloom.operators.reshape import create_literal_df, union_by_name
from priceloom.operators.sizing import estimate_task_count
from priceloom.plans import marts, serving, star
from priceloom.plans.clean import (
    FEEDS,
    NATIONAL,
    PRICES,
    STATES,
    Feed,
    get_rejected_rows,
)
from priceloom.rules import MARKET, OVERALL
from priceloom.session import run_concurrently
from priceloom.storage.tables import Draft, NotPublishedError, TableStore, Version

LAYERS = ("raw", "clean", "marts")
QUARANTINE = "quarantine.rejected_rows"
STATE_RANKING = "serving.state_ranking"
MONTHLY_MARTS = (
    "cpi_yoy_national",
    "cpi_yoy_state",
    "fuel_monthly",
    "transport_vs_fuel",
)

logger = logging.getLogger(__name__)


def write_raw_layer(draft: Draft, feeds: Mapping[str, DataFrame]) -> None:
    """Write the feeds unchanged, so that all downstream tables derive from the same snapshot."""
    run_concurrently(
        draft.spark,
        *(
            partial(draft.replace, feed.raw_table, feeds[feed.dataset_id])
            for feed in FEEDS
        ),
    )


def write_clean_layer(draft: Draft) -> None:
    """Write the clean tables, clustered by series, and quarantine the rejected rows."""
    raw_feeds = {feed.dataset_id: draft.read(feed.raw_table) for feed in FEEDS}

    def write_clean_table(feed: Feed) -> None:
        draft.replace(feed.clean_table, feed.clean_in_order(raw_feeds[feed.dataset_id]))

    def write_quarantine() -> None:
        draft.replace(QUARANTINE, get_rejected_rows(raw_feeds))

    run_concurrently(
        draft.spark,
        *(partial(write_clean_table, feed) for feed in FEEDS),
        write_quarantine,
    )


def write_marts_layer(draft: Draft, divisions: DataFrame) -> None:
    """Write the star schema, the analysis marts and the dashboard's state ranking.

    Served tables are range-partitioned by series, so a query for one market skips nearly all files.
    """
    prices, national, states = (
        draft.read(feed.clean_table) for feed in (PRICES, NATIONAL, STATES)
    )
    dates = [
        prices.select(PRICES.date),
        national.select(NATIONAL.date),
        states.select(STATES.date),
    ]

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        return draft.replace(f"marts.{name}", df)

    dim_division = write_mart("dim_division", divisions)

    def write_state_tables() -> None:
        dim_state = write_mart("dim_state", star.build_state_dimension(states))
        write_mart("fact_cpi_state", star.state_facts(states, dim_state, dim_division))

    def write_state_inflation_tables() -> None:
        overall_cpi = states.filter(col("division_code") == OVERALL).repartitionByRange(
            *STATES.series
        )
        ranking = serving.rank_states(
            write_mart("cpi_yoy_state", marts.build_state_inflation(overall_cpi))
        )
        draft.replace(STATE_RANKING, ranking.orderBy(MARKET, "position"))

    def write_monthly_price_tables() -> None:
        # A month has few prices, so shuffling them is cheaper than shuffling their exact partial sums.
        fuel_monthly = write_mart(
            "fuel_monthly",
            marts.build_monthly_prices(
                prices.repartition(estimate_task_count(prices), MARKET)
            ),
        )
        write_mart("transport_vs_fuel", marts.transport_vs_fuel(national, fuel_monthly))

    partitioned_prices = prices.repartitionByRange(MARKET).sortWithinPartitions(
        *PRICES.key
    )
    partitioned_national = repartition_by_series_range(
        national, NATIONAL.series, NATIONAL.date
    )
    run_concurrently(
        draft.spark,
        write_state_tables,
        write_state_inflation_tables,
        write_monthly_price_tables,
        lambda: write_mart("dim_date", star.build_date_dimension(dates)),
        lambda: write_mart(
            "fact_fuel_price", star.build_price_facts(partitioned_prices)
        ),
        lambda: write_mart(
            "fact_cpi_national", star.build_national_facts(national, dim_division)
        ),
        lambda: write_mart(
            "cpi_yoy_national",
            marts.build_national_inflation(partitioned_national, dim_division),
        ),
    )


def build_warehouse(
    feeds: Mapping[str, DataFrame],
    divisions: DataFrame,
    warehouse_dir: str,
    load_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Rebuild every table from the raw `feeds`, keyed by dataset id, and publish them atomically.

    `load_id` identifies this set of inputs, for example by the scheduler's run date. Rerunning an interrupted
    load with the same id resumes after its last completed layer. A load that has no id, or was already
    published, starts from scratch. `stop_after` ends the run after that layer without publishing.
    """
    if stop_after not in (None, *LAYERS):
        raise ValueError(
            f"{stop_after!r} is not a layer; expected one of {', '.join(LAYERS)}"
        )
    published_store = TableStore(divisions.sparkSession, warehouse_dir)
    staging_store = published_store.unfinished(load_id or uuid4().hex)
    writers = {
        "raw": partial(write_raw_layer, feeds=feeds),
        "clean": write_clean_layer,
        "marts": partial(write_marts_layer, divisions=divisions),
    }

    completed_layers = staging_store.latest().notes
    for layer in LAYERS:
        if layer not in completed_layers:
            logger.info("writing the %s layer of %s", layer, warehouse_dir)
            with staging_store.revise() as draft:
                writers[layer](draft)
                draft.notes[layer] = "written"
        if layer == stop_after:
            return
    with published_store.revise() as draft:
        draft.adopt(staging_store.latest())
    with staging_store.revise() as draft:
        draft.notes.clear()


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Version:
    """The published warehouse. Its tables are read by layer and name, as in 'marts.dim_state'."""
    warehouse = TableStore(spark, warehouse_dir).latest()
    if not warehouse.entries:
        raise NotPublishedError(
            f"no warehouse has been published in {warehouse_dir}; build it first"
        )
    return warehouse


def register_tables(warehouse: Version, prefix: str = "") -> None:
    """Register the warehouse tables in the session catalog for SQL access, with one schema per layer.

    The tables are external, so the catalog never manages their files. `prefix` is prepended to each schema name.
    """
    spark = warehouse.spark
    for name in warehouse.entries:
        table = prefix + name
        schema = warehouse.read(name).schema
        (location,) = warehouse.folders(name)
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:layer)",
            {"layer": table.split(".")[0]},
        )
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, location, "parquet", schema)
        elif (
            spark.catalog.getTable(table).tableType == "EXTERNAL"
            and spark.table(table).schema == schema
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {"name": table, "folder": location},
            )
        else:
            raise ValueError(
                f"the catalog already has a different table {table}; choose another prefix"
            )


def profile_tables(warehouse: Version) -> DataFrame:
    """Return the row and column counts of every table in the raw, clean and marts layers."""
    tables = {
        name: warehouse.read(name)
        for name in warehouse.entries
        if name.split(".")[0] in LAYERS
    }
    column_counts = (
        {"name": name, "n_cols": len(df.columns)} for name, df in tables.items()
    )
    tagged_dfs = (df.select(lit(name).alias("name")) for name, df in tables.items())
    row_counts = union_by_name(tagged_dfs).groupBy("name").count()
    return (
        create_literal_df(warehouse.spark, column_counts)
        .join(row_counts, "name", "left")
        .select(
            substring_index("name", ".", 1).alias("layer"),
            substring_index("name", ".", -1).alias("table_name"),
            coalesce("count", lit(0)).alias("n_rows"),
            col("n_cols").cast("long"),
        )
    )
