"""Execution helpers for truncating lineage, tuning parallelism and collecting size-bounded results."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    octet_length,
    struct,
    to_json,
)

from marketlake.schemas import Table
from marketlake.sources import files

# Config key for the maximum measured size of the broadcast side of a join.
MAX_BROADCAST_BYTES_KEY = "spark.marketlake.maxBroadcastBytes"

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_MAX_BUCKETS_KEY = "spark.sql.sources.bucketing.maxBuckets"
_FILE_COUNT_THRESHOLD = 64
_SMALL_FILE_BYTES = 128 << 20


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to shared storage and read them back, so they are computed once and survive executor loss."""
    return _write_and_reload(
        rows, files.new_scratch_path(rows.sparkSession, label), compression
    )


def _write_and_reload(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so joins and aggregations on that key do not need to shuffle them."""
    spark = rows.sparkSession
    # Bucketing requires a catalog table. It can be dropped once the plan is resolved; the data files remain.
    table_name = f"marketlake_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        min(get_shuffle_parallelism(spark), int(spark.conf.get(_MAX_BUCKETS_KEY))), key
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=files.new_scratch_path(spark, label),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each query finishes instead of at the next garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the size of `df` as JSON is within the limit set by `MAX_BROADCAST_BYTES_KEY`."""
    (size_bytes,) = df.select(F.sum(octet_length(to_json(struct("*"))))).first()
    return (
        broadcast(df)
        if (size_bytes or 0) <= _get_broadcast_limit(df.sparkSession)
        else df
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need this package installed.

    Workers reuse the object across tasks, including any state it has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize one side of a join and broadcast it if small. Otherwise Spark can split skewed join partitions."""
    spark = rows.sparkSession
    path = files.new_scratch_path(spark, label)
    df = _write_and_reload(rows, path)
    # Skip measuring the rows if the files far exceed the limit. Near the limit, file overhead could distort the check.
    return (
        df
        if files.get_total_size(spark, path) > 4 * _get_broadcast_limit(spark)
        else broadcast_if_small(df)
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input is a few files too small to split."""
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    input_files = rows.inputFiles()
    is_small = 0 < len(input_files) < min(n_cores, _FILE_COUNT_THRESHOLD) and all(
        files.size(spark, uri) < _SMALL_FILE_BYTES for uri in input_files
    )
    return rows.repartition(n_cores) if is_small else rows


def optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer cannot inline its expression into filters and joins."""
    return explode(array(value))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if there are more than `max_rows`."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Using Arrow embeds the rows in the plan with a known size."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(table.columns)
    }
    return spark.createDataFrame(pa.table(columns), table.ddl)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Errors are raised after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
