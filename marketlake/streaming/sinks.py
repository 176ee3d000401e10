"""Idempotent sinks whose write cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketlake.execution import materialize
from marketlake.functions.times import utc_date
from marketlake.operators import keyed
from marketlake.sources import files
from marketlake.sources.lake import Lake, Note

_WRITE_NUMBER_COLUMN = "_write"
_DAY_COLUMN = "log_day"


@dataclass(frozen=True)
class DailyLog:
    """An append-only Parquet table with one row per `key`, partitioned by the UTC date of its `time` column.

    A given key always has the same timestamp, so a batch is deduplicated only against the partitions it touches. An
    interrupted write may commit some of its files, each of them complete; the replayed batch adds the missing rows.
    """

    lake: Lake
    name: str
    schema: StructType
    key: Sequence[str]
    time: str

    def append_new(self, batch: DataFrame) -> DataFrame:
        """Append the rows whose key is not yet in the log, and return all rows of the batch's date partitions."""
        dated = materialize(
            batch.withColumn(_DAY_COLUMN, utc_date(self.time).cast("string")), "batch"
        )
        partitions = [
            f"{self._home}/{_DAY_COLUMN}={day}"
            for (day,) in dated.select(_DAY_COLUMN).distinct().collect()
        ]
        new_rows = dated.join(self._read(partitions), list(self.key), "left_anti")
        new_rows.hint("rebalance", _DAY_COLUMN).write.parquet(
            self._home, "append", _DAY_COLUMN
        )
        return self._read(partitions)

    def read(self) -> DataFrame:
        return self._read([self._home])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.lake.spark
        existing_paths = [path for path in paths if files.exists(spark, path)]
        return (
            spark.read.schema(self.schema)
            .parquet(*existing_paths)
            .select(*self.schema.names)
        )

    @property
    def _home(self) -> str:
        return f"{self.lake.root}/{self.name}"


@dataclass(frozen=True)
class KeyedSink:
    """A merge-on-read table with one row per `key`, which supports upserts without a rewrite for each batch.

    Batches are appended and merged by key on read: the last write wins unless a custom `merge` function is given.
    The table is compacted every `compact_after` batches. Each batch must have at most one row per key.
    """

    lake: Lake
    name: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 16

    def upsert(self, batch: DataFrame, metadata: Note | None = None) -> DataFrame:
        """Upsert the batch and return its rows as read back from storage."""
        if self._write_count() >= self.compact_after:
            self.replace(self.read(), self.lake.note(self.name))
        return self.lake.append(self.name, self._stamped(batch), metadata).drop(
            _WRITE_NUMBER_COLUMN
        )

    def replace(self, rows: DataFrame, metadata: Note | None = None) -> None:
        self.lake.replace(self.name, self._stamped(rows), metadata)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to `keys`. The filter is applied before the merge."""
        rows = self.lake.read(self.name)
        if keys is not None:
            rows = rows.join(keys.distinct(), keys.columns, "left_semi")
        if self._write_count() > 1:
            rows = (
                self.merge(rows)
                if self.merge
                else keyed.get_latest_per_key(rows, self.key, [_WRITE_NUMBER_COLUMN])
            )
        return rows.drop(_WRITE_NUMBER_COLUMN)

    def _write_count(self) -> int:
        versions = self.lake.versions(self.name)
        return versions[-1].number - versions[0].first + 1 if versions else 0

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _WRITE_NUMBER_COLUMN, lit(self.lake.next_number(self.name))
        )
