"""Versioned storage for the tables that jobs read and write.

Input tables are read-only Parquet exports at `<data_dir>/<table>.parquet`. Every write goes to a new,
numbered directory under `<lake_dir>/<table>/` and is committed once its `_SUCCESS` marker exists:

    companies/write=00000000/attempt=replace-5f1c09aa.parquet
    companies/write=00000001/attempt=append-b27e4410.parquet

A table consists of its latest `replace` version (or its export if it has none) plus all later `append` versions.
As a result, a job can read the table it is replacing, failed writes are never visible, appends copy no data, and
nothing is overwritten or deleted. Each table supports only one writer at a time. The export of a landed table
(`Table.is_landed`) keeps growing, so it is always included in reads.

Two more write modes limit read and write amplification. Each covers all writes starting at the number in its name:

- `merge17` compacts consecutive appends, which keeps the directory count low for frequently appended tables.
- `patch17` holds the rewritten buckets of a `TablePart` and a manifest locating those rewritten earlier. Buckets that
  were never rewritten are read from the preceding versions. Once all have been rewritten, the mode is `buckets`.
"""

from __future__ import annotations

import json
import re
import statistics
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, raise_error, when

from marketlake.execution import create_literal_df, materialize, union_all
from marketlake.operators.keyed import filter_to_batch_range
from marketlake.schemas import Table
from marketlake.sources import files
from marketlake.sources.buckets import BUCKET, BucketLayout

# JSON metadata committed together with a write, such as the offset consumed from another table.
Note = Mapping[str, Any]

# Number of directories in the same compaction tier that are compacted into one.
COMPACTION_FOLDER_COUNT = 8

_COMPACTED_FILE_BYTES = 128 << 20
_ATTEMPT_PATTERN = re.compile(r"attempt=([a-z]+)(\d*)-\w+\.(.+)")
_FULL_WRITE_KINDS = ("replace", "buckets")
_BUCKETED_WRITE_KINDS = ("patch", "buckets")
_NOTE_FILE = "_note.json"
_LAYOUT_FILE = "_buckets.json"
# A table is rebucketed when its buckets reach this multiple of their target size.
_REBUCKET_FACTOR = 4


class Version(NamedTuple):
    """A committed directory covering the writes from `first` through `number`."""

    number: int
    mode: str
    file_format: str
    path: str
    first: int

    @property
    def tier(self) -> int | None:
        """The number of compactions the appended rows have been through, or None for other write modes."""
        if self.mode not in ("append", "merge"):
            return None
        return ((self.number - self.first + 1).bit_length() - 1) // (
            COMPACTION_FOLDER_COUNT.bit_length() - 1
        )


class TableOffset(NamedTuple):
    """A position in a table's history: the `base` snapshot that its appends build on, and its next write number."""

    base: str
    next_number: int


class Lake:
    """Reads and writes tables, identified by a declared `Table` or, for derived tables, by name.

    Without `lake_dir`, this is a dry run: writes go to scratch space that lasts until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.is_dry_run = not lake_dir
        self.root = str(lake_dir or files.new_scratch_path(spark, "lake")).rstrip("/")
        self.file_format = file_format

    def export_path(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def versions(self, table: Table | str, before: int | None = None) -> list[Version]:
        """Return the versions active now or `before` a given write, oldest first; empty if never written."""
        active_versions: list[Version] = []
        write_numbers = self._numbers(table)
        if before is not None:
            write_numbers = write_numbers[: bisect_left(write_numbers, before)]
        while write_numbers:
            first = number = write_numbers[-1]
            write_dir = self._numbered(table, number)
            for attempt in files.finished_folders(self.spark, write_dir):
                mode, range_start, file_format = _ATTEMPT_PATTERN.fullmatch(
                    attempt
                ).groups()
                first = int(range_start or number)
                active_versions.insert(
                    0,
                    Version(number, mode, file_format, f"{write_dir}/{attempt}", first),
                )
                if mode in _FULL_WRITE_KINDS:
                    return active_versions
            write_numbers = write_numbers[: bisect_left(write_numbers, first)]
        return active_versions

    def is_exported(self, table: Table | str) -> bool:
        return isinstance(table, Table) and files.exists(
            self.spark, self.export_path(table)
        )

    def holds(self, table: Table | str) -> bool:
        """Return whether the table exists, either in the lake or as an export."""
        return bool(self.versions(table)) or self.is_exported(table)

    def read(self, table: Table | str) -> DataFrame:
        """Read the current snapshot. For a declared table, columns outside its schema are ignored."""
        return self._read(table, self.versions(table))

    def read_export(self, table: Table) -> DataFrame:
        """Read the table's input export, ignoring any writes to the lake."""
        return self.spark.read.schema(table.ddl).parquet(self.export_path(table))

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows of a single version."""
        return self.spark.read.load(version.path, version.file_format)

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.holds(table)
            else create_literal_df(self.spark, table)
        )

    def mark(self, table: Table | str) -> TableOffset:
        return self._mark(table, self.versions(table))

    def read_since(
        self, table: Table | str, offset: TableOffset | None
    ) -> DataFrame | None:
        """Read the versions appended after `offset`, or return None if the table has changed in any other way.

        The result may include earlier rows if a compaction has run since `offset`.
        """
        if not offset or offset.base != self.mark(table).base:
            return None
        new_versions = [
            version
            for version in self.versions(table)
            if version.number >= offset.next_number
        ]
        return (
            self._load(table, new_versions)
            if new_versions
            else self.read(table).limit(0)
        )

    def read_written_since(
        self, table: Table | str, offset: TableOffset | None
    ) -> DataFrame | None:
        """Read the current rows of the versions appended, or the buckets rewritten, after `offset`.

        The result includes every new or changed row. None means any row may have changed: the table was replaced,
        rebucketed, or both appended to and patched. Only bucket manifests are compared, so superseded data files
        need not exist.
        """
        appended = self.read_since(table, offset)
        if appended or not offset:
            return appended
        old_versions = self.versions(table, offset.next_number)
        new_versions = self.versions(table)
        buckets = (
            self._rewritten_buckets(old_versions, new_versions)
            if self._mark(table, old_versions) == offset
            else None
        )
        return None if buckets is None else self._read(table, new_versions, buckets)

    def note(self, table: Table | str) -> Note:
        """Return the commit metadata of the table's latest write, or an empty mapping if there is none."""
        versions = self.versions(table)
        path = f"{versions[-1].path}/{_NOTE_FILE}" if versions else None
        return (
            json.loads(files.read_text(self.spark, path))
            if path and files.exists(self.spark, path)
            else {}
        )

    def replace(
        self, table: Table | str, rows: DataFrame, metadata: Note | None = None
    ) -> DataFrame:
        """Replace the table's data and schema with `rows`, and return them read back from storage."""
        return self._write(table, rows, "replace", self.file_format, metadata)

    def append(
        self,
        table: Table | str,
        rows: DataFrame,
        metadata: Note | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Append `rows` without rewriting the table, and return them read back from storage.

        Earlier appends are compacted in tiers: after n appends, the table has at most about 8 log8(n) directories,
        and each row has been rewritten log8(n) times.
        """
        versions = self._merge_appends(table, compression)
        file_format = versions[0].file_format if versions else self.file_format
        return self._write(table, rows, "append", file_format, metadata, compression)

    def append_new(
        self,
        table: Table | str,
        rows: DataFrame,
        key: Sequence[str] | None = None,
        time: str | None = None,
    ) -> DataFrame:
        """Append and return only the rows whose key is not already stored, making reruns idempotent.

        If each key always has the same timestamp, pass that column as `time` to limit the anti-join to the
        batch's time range.
        """
        if not self.holds(table):
            return self.append(table, rows)
        existing = self.read(table)
        if time:
            rows = materialize(rows, "new-rows")
            existing = filter_to_batch_range(existing, rows, time)
        return self.append(
            table,
            rows.join(existing, list(key or table.key), "left_anti").select(
                *rows.columns
            ),
        )

    def part(self, table: Table | str, keys: DataFrame) -> TablePart:
        """Select the buckets containing `keys`, so they can be read and replaced independently of the rest.

        The columns of `keys` form the bucket key. All buckets are selected if the table is new or needs rebucketing
        because it was bucketed by other columns, has been appended to since, or has outgrown its buckets.
        """
        versions = self.versions(table)
        key = tuple(keys.columns)
        current_layout = self._layout(versions)
        target_layout = BucketLayout.for_size(
            key, self._estimated_bytes(table, versions, current_layout)
        )
        is_reusable = (
            current_layout
            and current_layout.key == key
            and versions[-1].mode in _BUCKETED_WRITE_KINDS
        )
        layout = (
            current_layout
            if is_reusable
            and target_layout.count < _REBUCKET_FACTOR * current_layout.count
            else target_layout
        )
        if (current_layout and layout is target_layout) or not (
            versions or self.is_exported(table)
        ):
            return TablePart(
                self, table, versions, layout, frozenset(range(layout.count))
            )
        buckets = keys.agg(collect_set(layout.bucket())).first()[0]
        return TablePart(self, table, versions, layout, frozenset(buckets))

    def bucket_key(self, table: Table | str) -> tuple[str, ...] | None:
        """Return the table's bucketing columns, or None if it is not bucketed."""
        layout = self._layout(self.versions(table))
        return layout.key if layout else None

    def superseded(self, table: Table | str) -> list[str]:
        """Return the directories whose `part-` files are no longer read and can be removed by a retention policy.

        The directories themselves must be kept because they determine write numbering.
        """
        versions = self.versions(table)
        table_dir = self._home(table)
        bucket_paths = (
            self._bucket_paths(table, layout)
            if (layout := self._layout(versions))
            else []
        )
        active_paths = {version.path for version in versions} | {
            path.rsplit("/", 2)[0] for path in bucket_paths
        }
        write_dirs = [
            f"{table_dir}/{name}"
            for name in files.list_names(self.spark, table_dir, "write=*")
        ]
        committed_paths = (
            f"{write_dir}/{attempt}"
            for write_dir in write_dirs
            for attempt in files.finished_folders(self.spark, write_dir)
        )
        return [path for path in committed_paths if path not in active_paths]

    def adopt(self, table: Table | str) -> None:
        """Copy an exported table into the lake with its declared partitioning, unless already copied or landed."""
        if self._includes_export(table, self.versions(table)) and not table.is_landed:
            self.replace(table, self.read(table))

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of `tables` that exists neither in the lake nor as an export."""
        for table in tables:
            if not self.holds(table):
                self.replace(table, create_literal_df(self.spark, table))

    def next_number(self, table: Table | str) -> int:
        versions = self.versions(table)
        return versions[-1].number + 1 if versions else 0

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for non-table output, such as a model or an export."""
        return f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"

    def _read(
        self,
        table: Table | str,
        versions: Sequence[Version],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the snapshot made up of `versions`. With `buckets`, directories holding none of them may be pruned."""
        layout = self._layout(versions)
        if layout:
            bucketed_idx = next(
                i
                for i, version in enumerate(versions)
                if version.mode in _BUCKETED_WRITE_KINDS
            )
            ddl = table.ddl if isinstance(table, Table) else layout.ddl
            dfs = [
                self.spark.read.load(
                    self._bucket_paths(table, layout, buckets),
                    versions[bucketed_idx].file_format,
                    ddl,
                )
            ]
            if versions[bucketed_idx].mode == "patch" and (
                buckets is None or not layout.folders.keys() >= set(buckets)
            ):
                dfs.append(
                    self._read(table, versions[:bucketed_idx]).filter(
                        ~layout.is_in(layout.folders)
                    )
                )
            return union_all(
                [*dfs, self._load(table, versions[bucketed_idx + 1 :])]
                if versions[bucketed_idx + 1 :]
                else dfs
            )
        if versions:
            written = self._load(table, versions)
            return (
                self.read_export(table).union(written)
                if self._includes_export(table, versions)
                else written
            )
        if not isinstance(table, Table):
            raise FileNotFoundError(
                f"table {table} has not been written to {self.root}"
            )
        return self.read_export(table)

    def _load(self, table: Table | str, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        if not isinstance(table, Table):
            return self.spark.read.load(paths, versions[0].file_format)
        # Version directories use Hive-style partition names, so one scan can read any number of partitioned versions.
        options = {"basePath": self._home(table)} if table.partition_by else {}
        return self.spark.read.load(
            paths, versions[0].file_format, table.ddl, **options
        ).select(*table.columns)

    def _mark(self, table: Table | str, versions: Sequence[Version]) -> TableOffset:
        base = [
            version.path.rpartition("/")[2]
            for version in versions
            if version.tier is None
        ]
        if self._includes_export(table, versions):
            base.append(files.compute_fingerprint(self.spark, self.export_path(table)))
        return TableOffset(" ".join(base), versions[-1].number + 1 if versions else 0)

    def _rewritten_buckets(
        self, old_versions: Sequence[Version], new_versions: Sequence[Version]
    ) -> set[int] | None:
        """Return the buckets rewritten between two snapshots, or None if the snapshots differ in any other way."""
        old_layout = self._layout(old_versions[-1:])
        new_layout = self._layout(new_versions[-1:])
        if not new_layout or (
            old_layout
            and (old_layout.key, old_layout.count) != (new_layout.key, new_layout.count)
        ):
            return None
        if new_versions[-1].mode == "patch" and new_versions[:-1] != (
            old_versions[:-1] if old_layout else old_versions
        ):
            return None
        return {
            bucket
            for bucket, _ in new_layout.folders.items()
            - (old_layout.folders if old_layout else {}).items()
        }

    def _merge_appends(
        self, table: Table | str, compression: str | None
    ) -> list[Version]:
        while True:
            versions = self.versions(table)
            candidates = versions[-COMPACTION_FOLDER_COUNT:]
            if (
                len(candidates) < COMPACTION_FOLDER_COUNT
                or candidates[0].tier is None
                or any(version.tier != candidates[0].tier for version in candidates)
            ):
                return versions
            # Avoid a shuffle so rows stay clustered by arrival and data skipping still works for time filters.
            total_bytes = sum(
                files.get_total_size(self.spark, version.path) for version in candidates
            )
            compacted = self._load(table, candidates).coalesce(
                1 + total_bytes // _COMPACTED_FILE_BYTES
            )
            self._write(
                table,
                compacted,
                f"merge{candidates[0].first}",
                candidates[0].file_format,
                self.note(table),
                compression,
            )

    def _write(
        self,
        table: Table | str,
        rows: DataFrame,
        mode: str,
        file_format: str,
        metadata: Note | None,
        compression: str | None = None,
    ) -> DataFrame:
        path = self._start_write(table, mode, file_format, metadata)
        _save(rows, path, file_format, _get_partition_columns(table), compression)
        return (
            self.spark.read.format(file_format)
            .schema(rows.schema)
            .load(path)
            .select(*rows.columns)
        )

    def _start_write(
        self, table: Table | str, mode: str, file_format: str, metadata: Note | None
    ) -> str:
        # The random suffix avoids collisions with files left by a failed attempt with the same write number.
        attempt = f"attempt={mode}-{uuid.uuid4().hex[:8]}.{file_format}"
        path = f"{self._numbered(table, self.next_number(table))}/{attempt}"
        if metadata:
            files.write_text(self.spark, f"{path}/{_NOTE_FILE}", json.dumps(metadata))
        return path

    def _write_part(self, part: TablePart, rows: DataFrame) -> DataFrame:
        table = part.table
        versions = part.versions
        layout = part.layout
        if part.is_whole and not any(
            version.mode in _BUCKETED_WRITE_KINDS for version in versions
        ):
            return self.replace(table, rows)
        last_mode = versions[-1].mode if versions else None
        first = versions[-1].first if last_mode == "patch" else self.next_number(table)
        is_complete = (
            last_mode == "buckets"
            or len(layout.folders.keys() | part.buckets) == layout.count
        )
        file_format = versions[0].file_format if versions else self.file_format
        path = self._start_write(
            table, "buckets" if is_complete else f"patch{first}", file_format, None
        )

        bucket_error = raise_error(
            "a row lies outside the buckets that are being replaced"
        )
        bucketed = rows.withColumn(
            BUCKET,
            when(layout.is_in(part.buckets), layout.bucket()).otherwise(bucket_error),
        )
        _save(bucketed.hint("rebalance", BUCKET), f"{path}/rows", file_format, [BUCKET])
        relative_path = path.removeprefix(f"{self._home(table)}/")
        bucket_dirs = files.list_names(self.spark, f"{path}/rows", "*=*")
        written_folders = {
            int(name.partition("=")[2]): f"{relative_path}/rows/{name}"
            for name in bucket_dirs
        }
        folders = layout.folders | dict.fromkeys(part.buckets) | written_folders
        layout = BucketLayout(layout.key, layout.count, folders, rows.schema.toDDL())
        files.write_text(self.spark, f"{path}/{_LAYOUT_FILE}", layout.to_json())
        files.write_text(self.spark, f"{path}/_SUCCESS", "")
        return self.spark.read.load(
            self._bucket_paths(table, layout, part.buckets), file_format, rows.schema
        )

    def _layout(self, versions: Sequence[Version]) -> BucketLayout | None:
        path = next(
            (
                version.path
                for version in versions
                if version.mode in _BUCKETED_WRITE_KINDS
            ),
            None,
        )
        return (
            BucketLayout.from_json(
                files.read_text(self.spark, f"{path}/{_LAYOUT_FILE}")
            )
            if path
            else None
        )

    def _bucket_paths(
        self,
        table: Table | str,
        layout: BucketLayout,
        buckets: Collection[int] | None = None,
    ) -> list[str]:
        folders = map(
            layout.folders.get, sorted(layout.folders if buckets is None else buckets)
        )
        return [f"{self._home(table)}/{folder}" for folder in folders if folder]

    def _estimated_bytes(
        self,
        table: Table | str,
        versions: Sequence[Version],
        layout: BucketLayout | None,
    ) -> int:
        """Estimate the table size. For a bucketed table, use the median of a few buckets so a hot key cannot skew it."""
        if layout:
            sizes = [
                files.get_total_size(self.spark, path)
                for path in islice(self._bucket_paths(table, layout), 7)
            ]
            return layout.count * statistics.median_low([0, *sizes])
        export_paths = (
            [self.export_path(table)] if self._includes_export(table, versions) else []
        )
        return sum(
            files.get_total_size(self.spark, path)
            for path in [*export_paths, *(version.path for version in versions)]
        )

    def _numbers(self, table: Table | str) -> Sequence[int]:
        """Return the table's write numbers by binary search, or by directory listing if the oldest were removed."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._numbered(table, number))

        if is_unused(0):
            return [
                int(name.partition("=")[2])
                for name in files.list_names(self.spark, self._home(table), "write=*")
            ]
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return range(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
        )

    def _numbered(self, table: Table | str, number: int) -> str:
        return f"{self._home(table)}/write={number:08d}"

    def _includes_export(self, table: Table | str, versions: Sequence[Version]) -> bool:
        return self.is_exported(table) and (
            table.is_landed or not versions or versions[0].mode not in _FULL_WRITE_KINDS
        )

    def _home(self, table: Table | str) -> str:
        return f"{self.root}/{table.name if isinstance(table, Table) else table}"


@dataclass(frozen=True)
class TablePart:
    """A subset of a table's buckets, pinned to the snapshot at the time of the `Lake.part` call."""

    lake: Lake
    table: Table | str
    versions: Sequence[Version]
    layout: BucketLayout
    buckets: frozenset[int]

    @property
    def is_whole(self) -> bool:
        return len(self.buckets) == self.layout.count

    def read(self) -> DataFrame:
        """Read all rows in these buckets, including those of other keys. A missing declared table reads as empty."""
        if (
            isinstance(self.table, Table)
            and not self.versions
            and not self.lake.is_exported(self.table)
        ):
            return create_literal_df(self.lake.spark, self.table)
        if self.is_whole:
            return self.lake._read(self.table, self.versions)
        return self.lake._read(self.table, self.versions, self.buckets).filter(
            self.layout.is_in(self.buckets)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the contents of only these buckets with `rows`, and return them read back from storage."""
        return self.lake._write_part(self, rows) if self.buckets else rows.limit(0)


def _get_partition_columns(table: Table | str) -> Sequence[str]:
    return table.partition_by if isinstance(table, Table) else ()


def _save(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    compression: str | None = None,
) -> None:
    writer = rows.write.format(file_format).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    if compression:
        writer.option("compression", compression)
    writer.save(path, mode="append", partitionBy=list(partition_by) or None)
