"""The clean layer: typed rows deduplicated by natural key, with a reason for every rejected raw row.

Validation runs before deduplication, so an invalid row never supersedes a valid one. Keys are compared
after trimming, so 'X' and 'X ' are the same state. The most recently fetched valid row is kept for each
key, with ties broken by the highest values.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from priceloom.functions.dates import is_iso_date
from priceloom.operators.packing import deduplicate_by_date
from priceloom.operators.reshape import union_by_name
from priceloom.operators.skew import ROWS_PER_SALT, split_hot_keys
from priceloom.operators.versions import get_latest_values, get_latest_records
from priceloom.rules import FUEL_COLUMNS, INDEX_RANGE, LEVEL, MARKET, WEEKLY_CHANGE
from priceloom.sources.responses import NUMBER_FIELDS, TEXT_FIELDS

# SQL expression for the series type of a raw fuel price row.
SERIES_KIND = f"coalesce(series_type, '{LEVEL}')"


@dataclass(frozen=True)
class Feed:
    """A raw feed and its cleaning rules. `labels` and `values` map raw field names to clean column names."""

    dataset_id: str
    clean_name: str
    date: str
    labels: Mapping[str, str]
    values: Mapping[str, str]
    has_kinds: bool = False

    @property
    def raw_table(self) -> str:
        """The qualified name of the raw table."""
        return f"raw.{self.dataset_id}"

    @property
    def clean_table(self) -> str:
        """The qualified name of the clean table."""
        return f"clean.{self.clean_name}"

    @property
    def series(self) -> list[str]:
        """The clean columns that identify a series."""
        return [MARKET, *self.labels.values()]

    @property
    def key(self) -> list[str]:
        """The natural key of the clean table."""
        return [*self.series, self.date]

    @property
    def measures(self) -> list[str]:
        """The measure columns of the clean table."""
        return list(self.values.values())

    @property
    def precedence(self) -> list[str]:
        """The ordering columns used to deduplicate rows with the same key."""
        return ["fetched_at", *self.measures]

    def requirements(self) -> dict[str, str]:
        """Return the SQL validation rules for raw rows in evaluation order, keyed by rejection reason."""
        rules = (
            {"unknown_series": f"{SERIES_KIND} = '{LEVEL}'"} if self.has_kinds else {}
        )
        rules["missing_date"] = "date IS NOT NULL"
        rules["bad_date"] = is_iso_date("date")
        if "state" in self.labels:
            rules["missing_state"] = "state IS NOT NULL"
        if "index" in self.values:
            rules["missing_index"] = "index IS NOT NULL"
            rules["index_out_of_range"] = (
                f"index BETWEEN {INDEX_RANGE[0]} AND {INDEX_RANGE[1]}"
            )
        return rules

    def is_usable(self) -> Column:
        """Return whether a raw row passes every validation rule; never null."""
        return expr(" AND ".join(self.requirements().values()))

    def typed(self, raw: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert raw rows to the clean schema, keeping `fetched_at` and any `extra_columns`."""
        mapping = {**self.labels, **self.values}
        renamed = (
            f"{'trim(state)' if field == 'state' else field} AS {name}"
            for field, name in mapping.items()
        )
        return raw.selectExpr(
            MARKET,
            f"try_cast(date AS DATE) AS {self.date}",
            *renamed,
            "fetched_at",
            *extra_columns,
        )

    def usable(self, raw: DataFrame) -> DataFrame:
        """Return all valid rows in the clean schema, including superseded versions."""
        return self.typed(raw.filter(self.is_usable()))

    def winners(self, valid_df: DataFrame) -> DataFrame:
        """Return the latest record for each key, including its `fetched_at`."""
        if "index" in self.values:
            return get_latest_values(
                valid_df, self.key, "fetched_at", self.values["index"], INDEX_RANGE
            )
        return get_latest_records(valid_df, self.key, self.precedence)

    def clean(self, raw: DataFrame) -> DataFrame:
        """Validate and deduplicate raw rows to build the clean table."""
        return self.winners(self.usable(raw)).drop("fetched_at")

    def split_usable(
        self, raw: DataFrame, skew_threshold: int = ROWS_PER_SALT
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split valid rows into regular series and hot series (roughly `skew_threshold` rows or more), if any."""
        # Filter after the split so that hot key detection doesn't have to parse every date.
        typed = self.typed(raw.withColumn("_usable", self.is_usable()), "_usable")
        splits = split_hot_keys(typed, self.series, skew_threshold)
        regular_df, hot_df = (
            None if df is None else df.filter("_usable").drop("_usable")
            for df in splits
        )
        return regular_df, hot_df

    def clean_in_order(
        self, raw: DataFrame, skew_threshold: int = ROWS_PER_SALT
    ) -> DataFrame:
        """Return the same rows as `clean`, clustered by series so that a full table write compresses much better.

        Regular series are shuffled as packed arrays. Hot series are pre-aggregated, so no task gets all duplicates.
        """
        regular_df, hot_df = self.split_usable(raw, skew_threshold)
        deduplicated = deduplicate_by_date(
            regular_df, self.series, self.date, self.precedence
        )
        return (
            deduplicated
            if hot_df is None
            else deduplicated.unionByName(self.winners(hot_df))
        ).drop("fetched_at")

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return rejected rows unmodified, with the first failed rule. Weekly change rows don't count as errors."""
        if self.has_kinds:
            raw = raw.filter(f"{SERIES_KIND} != '{WEEKLY_CHANGE}'")
        types = {
            **dict.fromkeys(TEXT_FIELDS, "STRING"),
            **dict.fromkeys(NUMBER_FIELDS, "DOUBLE"),
        }
        fields = (
            name if name in raw.columns else expr(f"NULL::{dtype} AS {name}")
            for name, dtype in types.items()
        )
        cases = " ".join(
            f"WHEN NOT ({rule}) THEN '{reason}'"
            for reason, rule in self.requirements().items()
        )
        invalid_df = raw.filter(~self.is_usable())
        return invalid_df.select(
            self.tag(),
            MARKET,
            *fields,
            "fetched_at",
            expr(f"CASE {cases} END AS reason"),
        )

    def tag(self) -> Column:
        """Return a literal `dataset_id` column that identifies this feed in cross-feed reports."""
        return lit(self.dataset_id).alias("dataset_id")


PRICES = Feed(
    "fuelprice",
    "fuel_price",
    "price_date",
    labels={},
    values=FUEL_COLUMNS,
    has_kinds=True,
)
NATIONAL = Feed(
    "cpi_headline",
    "cpi_national",
    "month_date",
    labels={"division": "division_code"},
    values={"index": "cpi_index"},
)
STATES = Feed(
    "cpi_state",
    "cpi_state",
    "month_date",
    labels={"state": "state_name", "division": "division_code"},
    values={"index": "cpi_index"},
)
FEEDS = (PRICES, NATIONAL, STATES)


def get_rejected_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected rows of all feeds, given the raw tables keyed by dataset ID."""
    return union_by_name(feed.rejected(raw[feed.dataset_id]) for feed in FEEDS)
