"""Keyed Parquet tables updated with the write-audit-publish pattern.

Every write goes to a new batch folder, partitioned by season, month and bucket, and a small versioned manifest
lists the folders that make up the table. A change can therefore be validated before readers see it,
and a job that fails midway leaves the table unchanged. Publishing compacts the small fragments of any
partition that has too many, so the manifest stays short regardless of table size or write frequency.

Nothing is deleted: folders that the current version does not list can be expired by the storage's
own retention policy. Each table supports only one writer at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    isnull,
    lit,
    month,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from capcurve.sources.bloom import filter_definite_non_matches, filter_possible_matches
from capcurve.sources.files import Location, VersionedDocument
from capcurve.sources.scratch import PARQUET_OPTIONS

AUDIT_COLUMNS = ("written_by", "created_at")
# Maximum number of fragments (one per batch) a partition can have before it is compacted.
MAX_PIECES = 8
# A bucket covers every n-th hash slot. Its folder name includes n, so writers can use different bucket counts.
SLOTS = 4096
_BYTES_WORTH_A_KEY = 100
# Up to this total size of affected folders, a write shuffles full rows, which takes fewer jobs and compacts files.
_SHUFFLED_BYTES = 4 << 20

Transform = Callable[[DataFrame], DataFrame]


def hash_slot(column: str) -> Column:
    """Return each row's hash slot for tables bucketed by ``column``."""
    return pmod(xxhash64(column), lit(SLOTS)).alias("slot")


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, primary key and partitioning.

    Large tables are partitioned by season, then by the month of their ``dated_by`` column
    and the bucket of their ``bucketed_by`` column. Updating a row rewrites only the folder containing it.
    """

    columns: str
    key: Sequence[str]
    by_season: bool = False
    dated_by: str | None = None
    bucketed_by: str | None = None

    @cached_property
    def stored_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, written_by string, created_at timestamp"
        )

    @property
    def partitioning(self) -> list[str]:
        subpartition_columns = (
            ["month"] if self.dated_by else ["bucket"] if self.bucketed_by else []
        )
        return (
            ["season", *subpartition_columns]
            if self.by_season
            else subpartition_columns
        )


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load. Each staged row is inserted, replaces an existing row, or is skipped."""

    staged: int
    inserted: int
    replaced: int = 0

    @property
    def skipped(self) -> int:
        return self.staged - self.inserted - self.replaced

    def __str__(self) -> str:
        return f"{self.staged} staged, {self.inserted} inserted, {self.replaced} replaced, {self.skipped} skipped"


@dataclass(frozen=True)
class Table:
    """A stored table. New rows are tagged with ``run_name`` and their creation time, and hashed into ``buckets``."""

    location: Location
    layout: TableSpec
    run_name: str
    buckets: int = 1
    scope: Column | None = None
    slots: Set[int] | None = None
    wanted: DataFrame | None = None

    @property
    def version(self) -> int:
        """The number of changes published so far."""
        return self._current()[0]

    @property
    def filing(self) -> Column:
        """A hash of season and bucket. Rows are pre-partitioned (``filed``) if each task has few distinct hashes."""
        return F.hash("season", hash_slot(self.layout.bucketed_by) % self.buckets)

    def narrowed(self, scope: Column) -> "Table":
        """Return a view of the table for a job whose keys can only occur in rows matching the ``scope`` predicate.

        Reads, inserts and upserts then prune the other folders and files, leaving them unchanged.
        """
        return replace(self, scope=scope)

    def in_slots(self, slots: Set[int]) -> "Table":
        """Like ``narrowed``, for keys that can only occur in the buckets covering the given hash slots."""
        return replace(self, slots=slots)

    def near(self, keys_df: DataFrame, count: int | None = None) -> "Table":
        """Like ``narrowed``, for keys that match ``keys_df`` on its columns.

        A Bloom filter drops nearly all other rows during the scan, to avoid shuffling the full history.
        If the key ``count`` is given, the filter is skipped when the table is not much larger than the key set.
        """
        cumulative_bytes = accumulate(
            (self._data / folder).size()
            for folder in (self._current()[1] if count else ())
        )
        if count and not any(
            total > _BYTES_WORTH_A_KEY * count for total in cumulative_bytes
        ):
            return self
        return replace(self, wanted=keys_df)

    def read(self, audit: bool = False) -> DataFrame:
        """Read the current snapshot. Later changes do not affect the returned DataFrame."""
        rows = self._search(self._current()[1]).drop("_folder")
        return rows if audit else rows.drop(*AUDIT_COLUMNS)

    def written_by_run(self) -> DataFrame:
        """Return the rows written under this run's name, across all attempts of the run."""
        return (
            self.read(audit=True)
            .filter(col("written_by") == self.run_name)
            .drop(*AUDIT_COLUMNS)
        )

    def insert_absent(
        self, rows: DataFrame, complete: Transform | None = None
    ) -> "Draft":
        """Insert the rows whose key is new, and return the published change. See ``draft_insert``."""
        return self.draft_insert(rows, complete).publish()

    def draft_insert(
        self, rows: DataFrame, complete: Transform | None = None
    ) -> "Draft":
        """Stage an insert of the rows whose key is new. ``rows`` must be unique by key.

        ``complete`` runs on the new rows only, to derive columns that are too expensive to compute for all rows.
        """
        version, folders = self._current()
        key_columns = list(self.layout.key)
        if folders:
            table = (
                self.near(rows.select(key_columns))
                if self.layout.by_season and self.wanted is None
                else self
            )
            # An anti join would be pushed below a deduplication of ``rows`` and shuffle every duplicate.
            existing_keys_df = table._search(folders).select(
                *key_columns, lit(True).alias("_stored")
            )
            if self.layout.by_season and self._is_large(folders):
                # Join only the key columns first, to avoid shuffling full rows that already exist.
                new_keys_df = (
                    rows.select(key_columns)
                    .join(existing_keys_df, key_columns, "left")
                    .filter(isnull("_stored"))
                )
                rows = filter_possible_matches(rows, new_keys_df.select(key_columns))
            rows = (
                rows.join(existing_keys_df, key_columns, "left")
                .filter(col("_stored").isNull())
                .drop("_stored")
            )
        new_folders = self._write(self._stamp(complete(rows) if complete else rows))
        return Draft(self, version, folders + new_folders, new_folders, dropped=[])

    def draft_append(self, rows: DataFrame, filed: bool = False) -> "Draft":
        """Stage an append of rows whose keys are known to be new. ``filed`` skips the shuffle for pre-partitioned rows."""
        version, folders = self._current()
        new_folders = self._write(self._stamp(rows), filed)
        return Draft(self, version, folders + new_folders, new_folders, dropped=[])

    def draft_replacement(self, rows: DataFrame, filed: bool = False) -> "Draft":
        """Stage a full table overwrite. ``filed`` skips the shuffle for pre-partitioned rows."""
        version, folders = self._current()
        new_folders = self._write(self._stamp(rows), filed)
        return Draft(self, version, new_folders, new_folders, dropped=folders)

    def draft_upsert(
        self,
        rows: DataFrame,
        delete_keys_df: DataFrame | None = None,
        filed: bool = False,
    ) -> "Draft":
        """Stage an upsert of ``rows`` and a delete of the keys in ``delete_keys_df``.

        Only folders containing an affected key are rewritten. ``filed`` skips the shuffle for pre-partitioned rows.
        """
        version, folders = self._current()
        key_columns = list(self.layout.key)
        new_folders = self._write(self._stamp(rows), filed)
        if not self._in_buckets(folders) or not new_folders and delete_keys_df is None:
            return Draft(self, version, folders + new_folders, new_folders, dropped=[])
        affected_keys_df = self._scan(new_folders).select(key_columns)
        if delete_keys_df is not None:
            affected_keys_df = affected_keys_df.unionByName(
                delete_keys_df.select(key_columns)
            )
        stale_folders_df = (
            self._search(folders)
            .join(affected_keys_df, key_columns, "left_semi")
            .select("_folder")
            .distinct()
        )
        stale_folders = [unquote(folder) for (folder,) in stale_folders_df.collect()]
        rewritten_folders = (
            self._rewrite(stale_folders, without=affected_keys_df)
            if stale_folders
            else []
        )
        return Draft(
            self,
            version,
            sorted(set(folders) - set(stale_folders)) + rewritten_folders + new_folders,
            new_folders,
            stale_folders,
        )

    def compact(self, max_fragments: int = 1) -> None:
        """Merge the smallest fragments of each partition that has more than ``max_fragments``."""
        version, folders = self._current()
        partitions = defaultdict(list)
        for folder in folders:
            partitions[folder.partition("/")[2]].append(folder)

        folders_to_compact = []
        for fragments in (
            fragments
            for fragments in partitions.values()
            if len(fragments) > max_fragments
        ):
            sizes, sorted_fragments = zip(
                *sorted(
                    ((self._data / fragment).size(), fragment) for fragment in fragments
                )
            )
            # To limit write amplification, skip a fragment larger than all smaller ones combined where possible.
            count = len(fragments)
            while count > len(fragments) - max_fragments + 1 and sizes[count - 1] > sum(
                sizes[: count - 1]
            ):
                count -= 1
            folders_to_compact += sorted_fragments[:count]
        if folders_to_compact:
            rows = self._scan(folders_to_compact)
            new_folders = self._write(
                rows if self.layout.partitioning else rows.hint("rebalance")
            )
            self._versions.advance(
                version,
                {
                    "folders": sorted(set(folders) - set(folders_to_compact))
                    + new_folders
                },
            )

    @property
    def _data(self) -> Location:
        return self.location / "data"

    @property
    def _versions(self) -> VersionedDocument:
        return VersionedDocument(self.location / "versions")

    def _current(self) -> tuple[int, list[str]]:
        version, manifest = self._versions.latest()
        return version, manifest["folders"] if version else []

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read the given folders, adding each row's source folder as ``_folder``."""
        spark = self.location.spark
        schema = self.layout.stored_schema
        output_schema = StructType(list(schema)).add("_folder", "string")
        if not folders:
            return spark.createDataFrame([], output_schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", self._data.path)
        rows = reader.parquet(*((self._data / folder).path for folder in folders))
        relative_path = substring_index("_metadata.file_path", "/data/", -1)
        folder = substring_index(relative_path, "/", 1 + len(self.layout.partitioning))
        return rows.withColumn("_folder", folder).to(output_schema)

    def _in_buckets(self, folders: list[str]) -> list[str]:
        def overlaps_slots(folder: str) -> bool:
            bucket, num_buckets = (
                match.groups()
                if (match := re.search(r"(\d+)of(\d+)$", folder))
                else (0, 1)
            )
            return not self.slots.isdisjoint(
                range(int(bucket), SLOTS, int(num_buckets))
            )

        return folders if self.slots is None else list(filter(overlaps_slots, folders))

    def _search(self, folders: list[str]) -> DataFrame:
        folders = self._in_buckets(folders)
        rows = (
            self._scan(folders)
            if self.scope is None
            else self._scan(folders).filter(self.scope)
        )
        return (
            rows
            if self.wanted is None or not folders
            else filter_possible_matches(rows, self.wanted)
        )

    def _is_large(self, folders: list[str]) -> bool:
        return any(
            total > _SHUFFLED_BYTES
            for total in accumulate((self._data / name).size() for name in folders)
        )

    def _stamp(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"written_by": lit(self.run_name), "created_at": current_timestamp()}
        )

    def _rewrite(self, folders: list[str], without: DataFrame) -> list[str]:
        """Copy folders to a new batch, excluding the keys in ``without``. Large rewrites shuffle only Bloom filter hits."""
        rows = self._scan(folders)
        key_columns = list(self.layout.key)
        if not self._is_large(folders):
            return self._write(rows.join(without, key_columns, "left_anti"))
        # Most keys in a large upsert are new and would only saturate the Bloom filter.
        matched_keys_df = rows.select(key_columns).join(
            without, key_columns, "left_semi"
        )
        # An anti join would be pushed below the Bloom filter and shuffle every row.
        candidates_df = filter_possible_matches(rows, matched_keys_df).join(
            matched_keys_df.withColumn("_held", lit(True)), key_columns, "left"
        )
        false_positives_df = (
            candidates_df.filter(isnull("_held"))
            .drop("_held")
            .hint("rebalance", "_folder")
        )
        return self._write(
            filter_definite_non_matches(rows, matched_keys_df).unionByName(
                false_positives_df
            ),
            filed=True,
        )

    def _write(self, rows: DataFrame, filed: bool = False) -> list[str]:
        """Write a new batch and return its non-empty folders."""
        partition_columns = self.layout.partitioning
        date_column = self.layout.dated_by
        rows = rows.to(self.layout.stored_schema)
        partition_values = [month(date_column)] if date_column else []
        if self.layout.bucketed_by and (self.buckets > 1 or not date_column):
            partition_values.append(
                concat(
                    hash_slot(self.layout.bucketed_by) % self.buckets,
                    lit(f"of{self.buckets}"),
                )
            )
        if partition_values:
            rows = rows.withColumn(
                partition_columns[-1], concat_ws("-", *partition_values)
            )
        if partition_columns and not filed:
            rows = rows.hint("rebalance", *partition_columns)
        if date_column:
            # Game ids and game numbers increase with the date, so this sort enables Parquet data skipping on all three.
            rows = rows.sortWithinPartitions(*partition_columns, date_column)

        folders = [f"batch={uuid.uuid4()}"]
        rows.write.options(**PARQUET_OPTIONS).partitionBy(partition_columns).parquet(
            (self._data / folders[0]).path
        )
        for _ in partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self._data / folder).names()
            ]
        return folders if partition_columns or not self._scan(folders).isEmpty() else []


@dataclass(frozen=True)
class Draft:
    """A staged change that is written to storage but not visible to readers until it is published."""

    table: Table
    based_on: int
    folders: list[str]
    added: list[str]
    dropped: list[str]

    @property
    def changed(self) -> bool:
        return bool(self.added or self.dropped)

    def in_slots(self, slots: Set[int]) -> "Draft":
        return replace(self, table=self.table.in_slots(slots))

    def read(self) -> DataFrame:
        """Preview the table after publishing: all new rows, plus existing rows not pruned by ``in_slots``."""
        return self._rows_in(
            sorted({*self.table._in_buckets(self.folders), *self.added})
        )

    def new_rows(self) -> DataFrame:
        return self._rows_in(self.added)

    def replaced_rows(self) -> DataFrame:
        """Return the existing rows that an upsert overwrites."""
        previous_df = self._rows_in(self.dropped)
        return previous_df.join(
            self.new_rows(), list(self.table.layout.key), "left_semi"
        ).select(previous_df.columns)

    def count_new(self) -> int:
        return self.new_rows().count() if self.added else 0

    def publish(self) -> "Draft":
        """Commit the change atomically, then compact any partition with too many fragments."""
        if self.changed:
            self.table._versions.advance(self.based_on, {"folders": self.folders})
            self.table.compact(MAX_PIECES)
        return self

    def _rows_in(self, folders: list[str]) -> DataFrame:
        return self.table._scan(folders).drop("_folder", *AUDIT_COLUMNS)
