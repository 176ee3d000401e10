"""The `LiveTable` abstraction shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlake.execution import create_literal_df
from marketlake.schemas import Table
from marketlake.sources.files import escape_glob, scratch_scope
from marketlake.sources.lake import Lake

# Config key for the maximum number of input files per micro-batch.
MAX_FILES_PER_BATCH_KEY = "spark.marketlake.stream.maxFilesPerBatch"

_DEFAULT_MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LiveTable:
    """A lake table that is updated incrementally as files arrive in the export of `source`.

    `prepare` transforms the stream, and `store` writes each micro-batch of new or updated rows. Spark replays an
    unfinished batch after a restart, so `store` must be idempotent. There are no watermarks, so late rows are never
    dropped. A batch's scratch tables are deleted when the batch ends.
    """

    lake: Lake
    name: str
    source: Table
    store: Callable[[DataFrame], object]
    read: Callable[[], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query from its last checkpoint with the given trigger, such as `processingTime="1 minute"`."""
        return (
            self.prepare(self._arrivals())
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.lake.root}/_checkpoints/{self.name}")
            .foreachBatch(lambda batch, _: self._store(batch))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self.lake.holds(self.name):
            self._store(self.prepare(create_literal_df(self.lake.spark, self.source)))
        return self.read()

    def _store(self, batch: DataFrame) -> None:
        with scratch_scope(self.lake.spark):
            self.store(batch)

    def _arrivals(self) -> DataFrame:
        spark = self.lake.spark
        max_files = spark.conf.get(
            MAX_FILES_PER_BATCH_KEY, str(_DEFAULT_MAX_FILES_PER_BATCH)
        )
        # A literal path would have to be a directory; a glob pattern also matches a single-file export.
        pattern = f"{escape_glob(self.lake.data_dir)}/{{{self.source.name}}}.parquet"
        return (
            spark.readStream.schema(self.source.ddl)
            .option("maxFilesPerTrigger", max_files)
            .parquet(pattern)
        )
