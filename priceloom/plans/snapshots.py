"""Pre-load audits of source responses: schema drift, changed records and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode_outer,
    isnull,
    row_number,
    struct,
    unix_micros,
    when,
)

from priceloom.functions.json_values import as_text, json_type
from priceloom.operators.reshape import explode_records
from priceloom.sources.responses import (
    FEED_KEY,
    FIRST_ERROR_STATUS,
    NUMBER_FIELDS,
    RESPONSE_ORDER,
    TEXT_FIELDS,
    elements,
    records,
    filter_successful,
    validate,
    join_bodies,
)
from priceloom.sources.tables import DATASETS


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """List each field and JSON type in valid responses, with counts and first and last seen timestamps."""
    # Only non-empty arrays yield elements, so the bodies need no separate validation.
    bodies = filter_successful(responses).select(*FEED_KEY, "fetched_at", "body")
    fields = elements(bodies).select(
        *FEED_KEY, "fetched_at", explode_outer("fields").alias("name", "value")
    )
    market_stats = (
        fields.filter("name IS NOT NULL")
        .groupBy(
            *FEED_KEY,
            as_text(col("name")).alias("field_name"),
            json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("n"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    return market_stats.groupBy("dataset_id", "field_name", "json_type").agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_markets"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def diff_latest_snapshots(responses: DataFrame) -> DataFrame:
    """Return the values added, revised or removed between each feed's two latest valid responses."""
    feed_responses = filter_successful(responses).filter(
        col("dataset_id").isin(*DATASETS)
    )
    # Rank invalid responses last and drop them afterwards; filtering first would parse the bodies twice.
    recency_window = Window.partitionBy(*FEED_KEY).orderBy(
        isnull("n_records"), *map(desc, RESPONSE_ORDER)
    )
    latest_two = (
        validate(feed_responses)
        .withColumn("age", row_number().over(recency_window))
        .filter("age <= 2")
    )
    valid_pairs = latest_two.withColumn(
        "n_good", count("n_records").over(Window.partitionBy(*FEED_KEY))
    ).filter("n_good = 2")
    snapshots = join_bodies(
        valid_pairs.select(*FEED_KEY, *RESPONSE_ORDER, "age"), feed_responses
    )

    record_key = [*FEED_KEY, *TEXT_FIELDS]
    new, old = (
        F.max(when(col("age") == rank, struct("position", *NUMBER_FIELDS)))
        for rank in (1, 2)
    )
    record_pairs = (
        records(snapshots.select(*FEED_KEY, "age", "body"))
        .groupBy(*record_key)
        .agg(old.alias("old"), new.alias("new"))
    )
    measures = explode_records(
        {"measure": name, "old_value": col("old")[name], "new_value": col("new")[name]}
        for name in NUMBER_FIELDS
    )
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("revised")
    )
    return (
        record_pairs.select(*record_key, measures)
        .filter("NOT old_value <=> new_value")
        .withColumn("change_type", change_type)
    )


def compute_source_reliability(responses: DataFrame) -> DataFrame:
    """Count poll outcomes per feed and compute the lag between its last valid response and its last poll.

    Landing silently keeps a stale snapshot when a source fails. This reports the duration and the cause.
    """
    polls = validate(responses.filter(col("dataset_id").isin(*DATASETS)))
    is_valid = col("n_records").isNotNull()
    status = col("http_status")
    last_poll_at = F.max("fetched_at")
    last_valid_at = F.max(when(is_valid, col("fetched_at")))
    return polls.groupBy(*FEED_KEY).agg(
        count_if(is_valid).alias("n_good"),
        count_if(status.isNull()).alias("n_unanswered"),
        count_if(status >= FIRST_ERROR_STATUS).alias("n_error_status"),
        count_if((status < FIRST_ERROR_STATUS) & ~is_valid).alias("n_bad_body"),
        last_poll_at.alias("last_poll"),
        last_valid_at.alias("last_good"),
        ((unix_micros(last_poll_at) - unix_micros(last_valid_at)) / 3.6e9).alias(
            "hours_behind"
        ),
    )
