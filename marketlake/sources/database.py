"""Parallel reads from and idempotent writes to a relational database over JDBC.

The generated DDL supports PostgreSQL and Apache Derby, which ships with Spark.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    timestamp_micros,
    unix_micros,
)

from marketlake.execution import materialize
from marketlake.schemas import Table
from marketlake.sources.files import new_scratch_path

# Spark config: `<prefix>url` is the JDBC URL; any other key, such as `user` or `password`, is a connection property.
SETTINGS_PREFIX = "spark.marketlake.jdbc."

_COLUMN_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}
_POSTGRES_TYPES = {
    "string": "TEXT",
    "timestamp": "TIMESTAMPTZ",
    "array<string>": "TEXT[]",
    "array<float>": "REAL[]",
}
_ROWS_PER_ROUND_TRIP = 10_000
_MAX_WRITE_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` is the maximum number of parallel connections per read or write."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: Table, partition_column: str) -> DataFrame:
        """Read the full table with its declared types, range-partitioned on a numeric or timestamp column.

        The first and last ranges are unbounded and the first includes nulls, so every row is read exactly once.
        """
        quoted_column = _quote_identifier(partition_column)
        bounds_query = f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {_quote_identifier(table.name)}) extent"
        bounds_df = self._reader(bounds_query).load()
        lower_bound, upper_bound = bounds_df.select(
            *(col(bound).cast("string") for bound in bounds_df.columns)
        ).first()
        reader = self._reader(_quote_identifier(table.name))
        if lower_bound is not None:
            reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        df = reader.load().withColumns(
            {name: timestamp_micros(name) for name in self._micros_columns(table)}
        )
        df = df.withColumns(
            {name: left(name, length(name) - 1) for name in self._sealed_columns(table)}
        )
        return df.select(
            *(col(name).cast(data_type) for name, data_type in table.types.items())
        )

    def publish(self, table: Table, df: DataFrame, partition_column: str) -> None:
        """Insert rows whose key is not yet in the database, creating the table if needed.

        Each task runs as one transaction, and the primary key rejects a task that is retried after committing. The
        write is then retried with only the missing rows, so neither executor loss nor a rerun creates duplicates.
        """
        is_new_table = self.create_if_missing(table)
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            try:
                self._insert(
                    table,
                    df if is_new_table else self._missing(table, df, partition_column),
                )
                return
            except Py4JJavaError:
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "writing %s failed; continuing with the rows that did not arrive",
                    table.name,
                )
                is_new_table = False

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        update_columns: Sequence[str],
        partition_column: str,
    ) -> None:
        """Insert rows with new keys and update `update_columns` for existing keys. Keys in `df` must be unique.

        Matched rows are written to a staging table in parallel and applied with a single MERGE, so the updates are
        atomic. The upsert is idempotent and safe to rerun after an interruption.
        """
        self.create_if_missing(table)
        key_columns = list(table.key)
        existing_keys_df = self.read(table, partition_column).select(
            *key_columns, lit(True).alias("_is_stored")
        )
        df = materialize(df.join(existing_keys_df, key_columns, "left"), "upserts")
        staging_table = replace(
            table, name=f"{table.name}_staged_{uuid.uuid4().hex[:12]}"
        )
        merge_condition = " AND ".join(
            f"t.{name} = s.{name}" for name in map(_quote_identifier, key_columns)
        )
        assignments = ", ".join(
            f"{name} = s.{name}" for name in map(_quote_identifier, update_columns)
        )
        self.create_if_missing(staging_table)
        try:
            self.publish(staging_table, df.filter("_is_stored"), partition_column)
            self._execute(
                f"MERGE INTO {_quote_identifier(table.name)} t USING {_quote_identifier(staging_table.name)} s ON {merge_condition} "
                f"WHEN MATCHED THEN UPDATE SET {assignments}"
            )
        finally:
            self._execute(f"DROP TABLE {_quote_identifier(staging_table.name)}")
        self.publish(table, df.filter("_is_stored IS NULL"), partition_column)

    def create_if_missing(self, table: Table) -> bool:
        """Create the table with its primary key if it does not exist. Return True if it was created."""
        column_definitions = [
            f"{_quote_identifier(name)} {self._column_type(table, name)}{' NOT NULL' if name in table.required else ''}"
            for name in table.columns
        ]
        primary_key = f"PRIMARY KEY ({', '.join(map(_quote_identifier, table.key))})"
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            if (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table.name, None)
                .next()
            ):
                return False
            connection.createStatement().execute(
                f"CREATE TABLE {_quote_identifier(table.name)} ({', '.join([*column_definitions, primary_key])})"
            )
        return True

    def _execute(self, statement: str) -> None:
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.createStatement().execute(statement)

    def _missing(self, table: Table, df: DataFrame, partition_column: str) -> DataFrame:
        # Materialize first so that no task is still reading the table while others hold write locks on it.
        return materialize(
            df.join(self.read(table, partition_column), list(table.key), "left_anti"),
            "unpublished",
        )

    def _insert(self, table: Table, df: DataFrame) -> None:
        encoded_df = df.withColumns(
            {name: unix_micros(name) for name in self._micros_columns(table)}
        )
        encoded_df = encoded_df.withColumns(
            {name: concat(name, lit("|")) for name in self._sealed_columns(table)}
        )
        # Range-partition by key so that each connection writes to a separate part of the primary key index.
        partitioned_df = encoded_df.repartitionByRange(
            self.connections, *table.key
        ).sortWithinPartitions(*table.key)
        writer = (
            partitioned_df.select(*table.columns)
            .write.format("jdbc")
            .mode("append")
            .options(**self.properties)
        )
        writer.save(
            url=self.url,
            dbtable=_quote_identifier(table.name),
            batchsize=_ROWS_PER_ROUND_TRIP,
        )

    def _reader(self, relation: str):
        reader = self.spark.read.format("jdbc").options(**self.properties)
        return reader.options(
            url=self.url, dbtable=relation, fetchsize=_ROWS_PER_ROUND_TRIP
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _micros_columns(self, table: Table) -> list[str]:
        """Return the columns stored as epoch microseconds, as Derby's zoneless timestamps are ambiguous at DST end."""
        return [
            name
            for name, data_type in table.types.items()
            if data_type == "timestamp" and self._is_derby
        ]

    def _sealed_columns(self, table: Table) -> list[str]:
        """Return the string key columns that need a terminator, as Derby ignores trailing spaces in comparisons."""
        return [
            name
            for name in table.key
            if table.types[name] == "string" and self._is_derby
        ]

    def _column_type(self, table: Table, name: str) -> str:
        # Derby cannot index a CLOB, but Spark can write null strings only to CLOB columns.
        derby_types = {
            "string": "VARCHAR(32672)" if name in (*table.key, "ticker") else "CLOB",
            "timestamp": "BIGINT",
        }
        return (_COLUMN_TYPES | (derby_types if self._is_derby else _POSTGRES_TYPES))[
            table.types[name]
        ]


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database specified in the session config, or None if there is none."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(spark, settings.pop("url"), settings) if "url" in settings else None


def open_database_or_embedded(
    spark: SparkSession, explicit_database: Database | None = None
) -> AbstractContextManager[Database]:
    """Open the explicit or configured database, falling back to an embedded one for local runs."""
    database = explicit_database or get_configured_database(spark)
    return nullcontext(database) if database else trial_database(spark)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded Derby database for local runs and tests. Other processes cannot access it."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    database_path = urlparse(new_scratch_path(spark, "derby")).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{database_path}.log"
    )
    url = f"jdbc:derby:{database_path}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        # Additional connections only increase lock contention in Derby.
        yield Database(spark, url, connections=2)
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, url, {"shutdown": "true"})


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
