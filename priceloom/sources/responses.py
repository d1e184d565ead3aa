"""Validate HTTP responses from the sources and parse valid ones into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    posexplode,
    substring_index,
    when,
    xxhash64,
)

from priceloom import files
from priceloom.functions import json_values
from priceloom.functions.binding import bind
from priceloom.operators.sizing import hint_hash_join
from priceloom.rules import MARKET
from priceloom.scratch import materialize

# The key of a feed (one dataset in one market) and the sort columns for its responses.
FEED_KEY = (MARKET, "dataset_id")
RESPONSE_ORDER = ("fetched_at", "response_id")

# Fields parsed from every record, regardless of dataset.
TEXT_FIELDS = ("date", "state", "division", "series_type")
NUMBER_FIELDS = ("index", "ron95", "ron97", "diesel")

FIRST_ERROR_STATUS = 400

_ELEMENTS_PER_RUN = 1_000


def read_snapshot_files(spark: SparkSession, folder: str, market_id: int) -> DataFrame:
    """Read a market's downloaded `<dataset>.json` or `.json.gz` files as responses ready for landing."""
    downloads_df = spark.read.text(
        files.join(folder, "*.{json,json.gz}"), wholetext=True
    )
    file_name = col("_metadata.file_name")
    modified_at = col("_metadata.file_modification_time")
    return downloads_df.select(
        xxhash64(lit(market_id), file_name, modified_at).alias("response_id"),
        lit(market_id).cast("long").alias(MARKET),
        substring_index(file_name, ".", 1).alias("dataset_id"),
        modified_at.alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def filter_successful(responses: DataFrame) -> DataFrame:
    """Filter to responses with a non-error HTTP status. Their bodies may still be invalid."""
    return responses.filter(col("http_status") < FIRST_ERROR_STATUS)


def validate(responses: DataFrame) -> DataFrame:
    """Add `n_records`, which is null for an invalid response.

    A response is valid if it has a non-error HTTP status and its entire body is a non-empty JSON array.
    """
    n_records = bind(
        json_values.array_length(col("body")), lambda count: when(count > 0, count)
    )
    return responses.withColumn(
        "n_records", when(col("http_status") < FIRST_ERROR_STATUS, n_records)
    )


def join_bodies(selected_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Join `body` back onto the selected responses, using a hash join to avoid sorting the bodies."""
    join_keys = [*FEED_KEY, *RESPONSE_ORDER]
    return responses.select(*join_keys, "body").join(
        hint_hash_join(materialize(selected_df)), join_keys
    )


def elements(snapshots: DataFrame) -> DataFrame:
    """Explode each `body` into one row per array element, with its `position` and, for objects, its `fields`.

    A single task only splits the body. Elements are then repartitioned in chunks to parse large markets in parallel.
    """
    passthrough_cols = [name for name in snapshots.columns if name != "body"]
    exploded_df = snapshots.select(
        *passthrough_cols,
        posexplode(json_values.array_values(col("body"))).alias("position", "_element"),
    )
    repartitioned_df = exploded_df.repartition(
        *passthrough_cols, floor(col("position") / _ELEMENTS_PER_RUN)
    )
    fields = json_values.object_fields(col("_element"))
    return repartitioned_df.select(
        *passthrough_cols, col("position").cast("long"), fields.alias("fields")
    )


def records(snapshots: DataFrame) -> DataFrame:
    """Parse each array element into a row of the known fields, without cleaning.

    A value of the wrong type, or an element that isn't an object, yields null and flags the record as
    `malformed`. Missing fields and JSON nulls yield null without setting the flag.
    """
    elements_df = elements(snapshots)
    passthrough_cols = [name for name in elements_df.columns if name != "fields"]
    parsers = {
        **dict.fromkeys(TEXT_FIELDS, json_values.as_text),
        **dict.fromkeys(NUMBER_FIELDS, json_values.as_number),
    }
    raw_df = elements_df.withColumns(
        {f"_{name}": json_values.get_field(col("fields"), name) for name in parsers}
    )
    parsed_df = raw_df.withColumns(
        {name: parser(col(f"_{name}")) for name, parser in parsers.items()}
    )
    is_malformed = col("fields").isNull()
    for name in parsers:
        is_malformed |= col(name).isNull() & col(f"_{name}").isNotNull()
    return parsed_df.select(
        *passthrough_cols, *parsers, is_malformed.alias("malformed")
    )
