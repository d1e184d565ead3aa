"""Versioned table storage with atomic multi-table commits.

Spark writes every result to a new folder, called a *part*. A small manifest lists the parts that make up
each table, and creating the next manifest commits them. Readers therefore never see a partial
change, and a job interrupted at any point can safely be rerun::

    <root>/_published/0000000007.json
    <root>/<table>/<part>/part-*.parquet

A store supports one writer at a time. This module never deletes data: `TableStore.unused_paths` lists
the paths that a retention job can remove.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from priceloom import files
from priceloom.operators.joins import filter_by_keys
from priceloom.operators.sizing import is_broadcastable
from priceloom.operators.versions import get_latest_records
from priceloom.storage.formats import FORMATS

# An incrementally written table is compacted when it has more parts than this.
MAX_PARTS = 8

# Maximum partition count for a table bucketed by id, and the size of each id range hashed to the same bucket.
ID_BUCKETS = 1024
IDS_PER_RANGE = 64

_PARTITION = "_partition"
_UNFINISHED = "_unfinished"


class NotPublishedError(LookupError):
    """The store, or a table in it, has never been published."""


@dataclass(frozen=True)
class Table:
    """Storage configuration for a table.

    With a `key`, merges are upserts: the row with the highest `precedence` is kept for each key,
    and ties go to the latest merge. Without a key, merged rows are appended.

    `prune_by` is an SQL expression, from `partition_by_month` or `bucket_by_id`, over columns present in every lookup.
    Files are partitioned by it so that lookups can use partition pruning.
    """

    name: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    prune_by: str | None = None


def partition_by_month(date_col: str) -> str:
    """Return an SQL expression that partitions by the calendar month of a date column."""
    return f"year({date_col}) * 100 + month({date_col})"


def bucket_by_id(id_col: str) -> str:
    """Return an SQL expression that hash-buckets integer ids for full-history lookups. Few ids fill few buckets."""
    return f"pmod(hash({id_col} div {IDS_PER_RANGE}), {ID_BUCKETS})"


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry, with its parts ordered from oldest to newest."""

    table: Table
    schema: dict
    parts: Sequence[str]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


@dataclass
class Version:
    """A snapshot of a store's tables, defined by one manifest and isolated from later commits."""

    spark: SparkSession
    root: str
    number: int = 0
    entries: dict[str, _ManifestEntry] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def folders(self, name: str) -> list[str]:
        """Return a table's part folders; there is exactly one if it was last written with `replace`."""
        root = files.qualify_path(self.spark, self.root)
        return [files.join(root, name, part) for part in self._entry(name).parts]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        return self._resolve(self._entry(name))

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df`, which holds some or all of the key columns.

        Only partitions referenced by `keys_df` are read, and only matching rows are deduplicated across parts.
        `keys_df` is evaluated twice, so it should be materialized or cheap to compute.
        """
        entry = self._entry(name)
        partitions = None
        if entry.table.prune_by:
            partitions = [
                row[0]
                for row in keys_df.selectExpr(entry.table.prune_by).distinct().collect()
            ]
        return self._winners(
            entry, filter_by_keys(self._scan(entry, partitions), keys_df.distinct())
        )

    def newest_part(self, name: str) -> DataFrame:
        """Read the rows from the last merge, plus any rows compacted into the same part."""
        entry = self._entry(name)
        return self._read_part(entry, entry.parts[-1])

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self.entries:
            raise NotPublishedError(
                f"no table {name!r} has been published in {self.root}"
            )
        return self.entries[name]

    def _read_part(
        self, entry: _ManifestEntry, part: str, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        read = partial(
            FORMATS[entry.table.format].read,
            self.spark,
            files.join(self.root, entry.table.name, part),
        )
        if not entry.table.prune_by:
            return read(schema)
        df = read(schema.add(_PARTITION, "integer"))
        partition_col = col(_PARTITION)
        if partitions is not None:
            df = df.filter(partition_col.isin(partitions) | partition_col.isNull())
        return df.drop(_PARTITION)

    def _scan(
        self, entry: _ManifestEntry, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        part_dfs = (self._read_part(entry, part, partitions) for part in entry.parts)
        indexed_dfs = (
            df.withColumn("_part", lit(index)) for index, df in enumerate(part_dfs)
        )
        return reduce(DataFrame.unionByName, indexed_dfs)

    @staticmethod
    def _winners(entry: _ManifestEntry, scanned_df: DataFrame) -> DataFrame:
        if entry.table.key and len(entry.parts) > 1:
            scanned_df = get_latest_records(
                scanned_df, entry.table.key, [*entry.table.precedence, "_part"]
            )
        return scanned_df.drop("_part")

    def _resolve(self, entry: _ManifestEntry) -> DataFrame:
        if len(entry.parts) == 1:
            return self._read_part(entry, entry.parts[0])
        scanned_df = self._scan(entry)
        base_df = scanned_df.filter("_part = 0")
        updates_df = scanned_df.filter("_part > 0")
        updated_keys_df = updates_df.select(*entry.table.key)
        if not entry.table.key or not is_broadcastable(updated_keys_df):
            return self._winners(entry, scanned_df)
        # The updated keys are small enough to broadcast, so unchanged rows in the large base part avoid a shuffle.
        candidates_df = filter_by_keys(base_df, updated_keys_df).unionByName(updates_df)
        unchanged_df = filter_by_keys(base_df, updated_keys_df, keep=False).drop(
            "_part"
        )
        return unchanged_df.unionByName(self._winners(entry, candidates_df))


class Draft(Version):
    """The next version while it is being written. Threads may write different tables at once."""

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        entry = self._write(
            Table(table) if isinstance(table, str) else table, df, kept=[]
        )
        return self._read_part(entry, entry.parts[-1])

    def merge(self, table: Table, df: DataFrame) -> DataFrame:
        """Merge `df` (at most one row per key) and return the written rows. Cost scales with the size of `df`."""
        previous_entry = self.entries.get(table.name)
        if previous_entry and _column_types(
            StructType.fromJson(previous_entry.schema)
        ) != _column_types(df.schema):
            raise ValueError(
                f"the rows to merge don't have the columns of the stored table {table.name!r}"
            )
        entry = self._write(
            table, df, kept=previous_entry.parts if previous_entry else []
        )
        written_df = self._read_part(entry, entry.parts[-1])
        if previous_entry and written_df.isEmpty():
            self.entries[table.name] = previous_entry
        elif len(entry.parts) > MAX_PARTS:
            self._compact(entry)
        return written_df

    def adopt(self, other: Version) -> None:
        """Replace all of this draft's tables with those of another version under the same root."""
        self.entries = dict(other.entries)

    def _write(
        self, table: Table, df: DataFrame, kept: Sequence[str]
    ) -> _ManifestEntry:
        part = uuid4().hex
        output_df = df
        partition_cols = list(table.partition_by)
        if table.prune_by:
            output_df = df.withColumn(_PARTITION, expr(table.prune_by)).hint(
                "rebalance", _PARTITION
            )
            partition_cols.append(_PARTITION)
        if table.key:
            output_df = output_df.sortWithinPartitions(*partition_cols, table.key[0])
        FORMATS[table.format].write(
            output_df, files.join(self.root, table.name, part), partition_cols
        )
        self.entries[table.name] = _ManifestEntry(
            table, df.schema.jsonValue(), [*kept, part]
        )
        return self.entries[table.name]

    def _compact(self, entry: _ManifestEntry) -> None:
        """Compact the newest parts into one, including an older part only if they total at least half its size."""
        sizes = [
            files.get_size_bytes(self.spark, folder)
            for folder in self.folders(entry.table.name)
        ]
        start_index = len(sizes) - 2
        while start_index > 0 and sizes[start_index - 1] <= 2 * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        compacted_df = self._resolve(replace(entry, parts=entry.parts[start_index:]))
        self._write(
            entry.table, compacted_df.hint("rebalance"), kept=entry.parts[:start_index]
        )


@dataclass(frozen=True)
class TableStore:
    """Versioned tables under `root`, tracked by the manifests in the `log` folder."""

    spark: SparkSession
    root: str
    log: str = "_published"

    def unfinished(self, name: str) -> "TableStore":
        """Return a staging store for multi-step jobs. Readers don't see its versions until a draft adopts one."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"{name!r} may hold only letters, digits, '_', '.' and '-'"
            )
        return TableStore(self.spark, self.root, files.join(_UNFINISHED, name))

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        manifest_path = files.last_glob_path(
            self.spark, self._pattern(self.log, "*.json")
        )
        return (
            self._load(manifest_path)
            if manifest_path
            else Version(self.spark, self.root)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.latest().read(name)

    def replace(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with `df`, commit, and return the written rows."""
        with self.revise() as draft:
            return draft.replace(table, df)

    @contextmanager
    def revise(self) -> Iterator[Draft]:
        """Yield a draft of the next version, and commit it if the block modifies it and exits without error."""
        base = self.latest()
        draft = Draft(
            self.spark, self.root, base.number + 1, dict(base.entries), dict(base.notes)
        )
        yield draft
        if (draft.entries, draft.notes) != (base.entries, base.notes):
            tables = [asdict(entry) for entry in draft.entries.values()]
            manifest = json.dumps(
                {"number": draft.number, "notes": draft.notes, "tables": tables}
            )
            files.create_text(
                self.spark,
                files.join(self.root, self.log, f"{draft.number:010d}.json"),
                manifest,
            )

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List the manifests and parts not referenced by the retained versions, in a safe deletion order.

        This includes uncommitted output of aborted runs, but also of runs that are in progress or will be resumed.
        """
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        manifest_paths = files.glob_paths(self.spark, self._pattern(self.log, "*.json"))
        if not manifest_paths:
            raise NotPublishedError(f"nothing has been published in {self.root}")
        versions = [self._load(path) for path in manifest_paths[-keep_versions:]]
        referenced_parts = {
            part
            for version in versions
            for entry in version.entries.values()
            for part in entry.parts
        }
        part_folders = files.glob_paths(
            self.spark, self._pattern("[!_]*", "[0-9a-f]" * 32)
        )
        return [
            *files.glob_paths(self.spark, self._pattern(_UNFINISHED, "*")),
            *manifest_paths[:-keep_versions],
            *(
                folder
                for folder in part_folders
                if folder.rsplit("/", 1)[1] not in referenced_parts
            ),
        ]

    def _pattern(self, *segments: str) -> str:
        return files.join(files.literal(self.root), *segments)

    def _load(self, manifest_path: str) -> Version:
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        entries = [
            _ManifestEntry(Table(**item["table"]), item["schema"], item["parts"])
            for item in manifest["tables"]
        ]
        entries_by_name = {entry.table.name: entry for entry in entries}
        return Version(
            self.spark,
            self.root,
            manifest["number"],
            entries_by_name,
            manifest["notes"],
        )
