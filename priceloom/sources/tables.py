"""Batch and streaming readers for the input tables. Each table is a file or folder named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from priceloom import files

SCHEMAS = {
    "fuelprice": (
        "market_id BIGINT, date STRING, ron95 DOUBLE, ron97 DOUBLE, diesel DOUBLE, series_type STRING,"
        " fetched_at TIMESTAMP"
    ),
    "cpi_headline": "market_id BIGINT, date STRING, division STRING, index DOUBLE, fetched_at TIMESTAMP",
    "cpi_state": (
        "market_id BIGINT, date STRING, state STRING, division STRING, index DOUBLE, fetched_at TIMESTAMP"
    ),
    "api_responses": (
        "response_id BIGINT, market_id BIGINT, dataset_id STRING, fetched_at TIMESTAMP, http_status INT,"
        " body STRING"
    ),
    "divisions": "division_code STRING, division_name STRING",
    "explorer_selections": "selection_id BIGINT, market_id BIGINT, division_names ARRAY<STRING>, from_year INT",
    "price_reviews": "review_id BIGINT, market_id BIGINT, price_date DATE, fuel STRING, verdict STRING",
    "basket_weights": "market_id BIGINT, division_code STRING, valid_from DATE, weight DOUBLE, fetched_at TIMESTAMP",
}

# The three feeds provided by every market's source.
DATASETS = ("fuelprice", "cpi_headline", "cpi_state")


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder of input tables."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            files.join(self.folder, f"{name}.parquet")
        )

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three raw feeds, keyed by dataset."""
        return {name: self.read(name) for name in DATASETS}

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream, oldest first, including late-arriving files of any age."""
        # The file stream source accepts a single file only via a glob; the braces turn the path into a glob.
        pattern = files.join(self.folder, f"{{{name}.parquet}}")
        # By default Spark silently skips files over a week older than the newest one, which could drop backfills.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "365000d"}
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )
