"""Landing layer: store each feed's latest valid response as its snapshot, and read snapshots as raw tables.

A landing directory contains two tables that are published together:

``snapshots``
    Gzipped JSON Lines, partitioned by dataset. Each line stores one market's response body verbatim.
    Many snapshots share a file, since one file per snapshot would create millions of small files.
``catalog``
    One row per feed that has a snapshot, identifying the response and the file that contains it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from priceloom import files
from priceloom.operators.sizing import hint_hash_join
from priceloom.rules import MARKET
from priceloom.scratch import materialize
from priceloom.sources.responses import (
    FEED_KEY,
    RESPONSE_ORDER,
    records,
    filter_successful,
    validate,
    join_bodies,
)
from priceloom.sources.tables import DATASETS
from priceloom.storage.formats import FORMATS
from priceloom.storage.tables import Draft, Table, TableStore, bucket_by_id

SNAPSHOTS = Table(
    "snapshots",
    key=FEED_KEY,
    precedence=RESPONSE_ORDER,
    format="json.gz",
    partition_by=("dataset_id",),
)
CATALOG = Table("catalog", key=FEED_KEY, prune_by=bucket_by_id(MARKET))


def latest_valid_response() -> Column:
    """Aggregate validated responses to the latest valid one, as a `snapshot` struct without the body (null if none)."""
    is_valid = col("n_records").isNotNull()
    return F.max(when(is_valid, struct(*RESPONSE_ORDER, "n_records"))).alias("snapshot")


def _filter_newer_than_snapshot(draft: Draft, responses: DataFrame) -> DataFrame:
    if CATALOG.name not in draft:
        return responses
    catalog = draft.lookup(CATALOG.name, responses.select(*FEED_KEY))
    current_snapshots = materialize(
        catalog.select(*FEED_KEY, struct(*RESPONSE_ORDER).alias("in_place"))
    )
    is_newer = col("in_place").isNull() | (struct(*RESPONSE_ORDER) > col("in_place"))
    return (
        responses.join(hint_hash_join(current_snapshots), list(FEED_KEY), "left")
        .filter(is_newer)
        .drop("in_place")
    )


def upsert_snapshots(draft: Draft, feeds: DataFrame, responses: DataFrame) -> None:
    """Upsert each feed's `snapshot` with its body from `responses`, unless the stored snapshot is at least as recent."""
    _write_snapshots(
        draft,
        _filter_newer_than_snapshot(draft, feeds.select(*FEED_KEY, "snapshot.*")),
        responses,
    )


def _write_snapshots(
    draft: Draft, new_snapshots: DataFrame, responses: DataFrame
) -> None:
    previous_entry = draft.entries.get(SNAPSHOTS.name)
    draft.merge(SNAPSHOTS, join_bodies(new_snapshots, responses).distinct())
    if draft.entries[SNAPSHOTS.name] == previous_entry:
        return
    # Compaction may have moved older snapshots into the same part as the new ones.
    written_df = draft.newest_part(SNAPSHOTS.name)
    relative_path = substring_index("_metadata.file_path", "/", -3)
    draft.merge(
        CATALOG,
        written_df.select(
            *FEED_KEY,
            "response_id",
            "fetched_at",
            "n_records",
            relative_path.alias("file"),
        ),
    )


def land_responses(
    responses: DataFrame, landing_dir: str, dataset: str | None = None
) -> DataFrame:
    """Land all datasets, or only `dataset`, and return the status of each feed in `responses`.

    The `status` is 'refreshed' if the feed's latest response is now its snapshot, 'kept_previous' if
    another response is, 'failed' if it has no snapshot, and 'unknown_dataset' for an unsupported dataset.
    Only responses that are newer than their feed's snapshot are parsed.
    """
    if dataset is not None:
        if dataset not in DATASETS:
            raise ValueError(
                f"{dataset!r} is not a dataset; expected one of {', '.join(DATASETS)}"
            )
        responses = responses.filter(col("dataset_id") == dataset)
    is_known_dataset = col("dataset_id").isin(*DATASETS)

    with TableStore(responses.sparkSession, landing_dir).revise() as draft:
        candidates = filter_successful(responses).filter(is_known_dataset)
        feeds = (
            validate(_filter_newer_than_snapshot(draft, candidates))
            .groupBy(*FEED_KEY)
            .agg(latest_valid_response())
        )
        _write_snapshots(draft, feeds.select(*FEED_KEY, "snapshot.*"), candidates)

    polled_feeds = responses.groupBy(*FEED_KEY).agg(
        F.max(struct(*RESPONSE_ORDER))["response_id"].alias("last_response")
    )
    status = (
        when(~is_known_dataset, "unknown_dataset")
        .when(col("response_id").isNull(), "failed")
        .when(col("response_id") == col("last_response"), "refreshed")
        .otherwise("kept_previous")
    )
    joined_df = polled_feeds.join(draft.read(CATALOG.name), list(FEED_KEY), "left")
    return joined_df.select(
        *FEED_KEY, status.alias("status"), "response_id", "n_records"
    )


@dataclass(frozen=True)
class IngestReport:
    """The `status` of each expected feed: 'refreshed', 'kept_previous' or 'missing'. Any missing feed fails the run."""

    feeds: DataFrame
    failed: bool

    def missing(self) -> DataFrame:
        """Return the feeds that have no snapshot."""
        return self.feeds.filter("status = 'missing'").select(*FEED_KEY)

    def by_market(self) -> DataFrame:
        """Count each market's feeds by status and list its missing datasets."""
        status = col("status")
        return self.feeds.groupBy(MARKET).agg(
            count_if(status == "refreshed").alias("n_refreshed"),
            count_if(status == "kept_previous").alias("n_kept"),
            count_if(status == "missing").alias("n_missing"),
            sort_array(
                collect_list(when(status == "missing", col("dataset_id")))
            ).alias("missing_datasets"),
            lit(self.failed).alias("run_failed"),
        )


def ingest(
    responses: DataFrame,
    markets: DataFrame,
    landing_dir: str,
    dataset: str | None = None,
) -> IngestReport:
    """Land a scheduled run's valid responses, then report on every feed expected for `markets`, polled or not.

    A feed with no snapshot fails the run, because a build would silently omit it.
    Falling back to an earlier snapshot is not a failure.
    """
    polled_feeds = land_responses(responses, landing_dir, dataset).select(
        *FEED_KEY, "status"
    )
    catalog = (
        TableStore(responses.sparkSession, landing_dir)
        .read(CATALOG.name)
        .select(*FEED_KEY, "response_id")
    )
    datasets = lit([dataset] if dataset else list(DATASETS))
    expected_feeds = (
        markets.select(MARKET).distinct().withColumn("dataset_id", explode(datasets))
    )
    status = (
        when(isnull("response_id"), "missing")
        .when(col("status") == "refreshed", "refreshed")
        .otherwise("kept_previous")
    )
    feeds = expected_feeds.join(catalog, list(FEED_KEY), "left").join(
        polled_feeds, list(FEED_KEY), "left"
    )
    feeds = materialize(feeds.select(*FEED_KEY, status.alias("status")))
    return IngestReport(feeds, failed=not feeds.filter("status = 'missing'").isEmpty())


def find_snapshot(
    spark: SparkSession, landing_dir: str, market_id: int, dataset: str
) -> str | None:
    """Return the body of a feed's snapshot, or None if it has none. Only the matching snapshot file is read."""
    catalog = TableStore(spark, landing_dir).read(CATALOG.name)
    market_filter = col(MARKET) == market_id
    entry = catalog.filter(market_filter & (col("dataset_id") == dataset)).first()
    if entry is None:
        return None
    path = files.join(landing_dir, SNAPSHOTS.name, entry.file)
    return (
        FORMATS[SNAPSHOTS.format]
        .read(spark, path, f"{MARKET} BIGINT, body STRING")
        .filter(market_filter)
        .first()
        .body
    )


def read_raw_feeds(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """Return the records in the current snapshots, keyed by dataset. Malformed records are kept and flagged."""
    snapshots = TableStore(spark, landing_dir).read(SNAPSHOTS.name)
    records_df = records(snapshots.select(*FEED_KEY, "fetched_at", "body"))
    return {
        name: records_df.filter(col("dataset_id") == name).drop("dataset_id")
        for name in DATASETS
    }
