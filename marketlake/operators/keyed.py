"""Skew-tolerant per-key ranking, lookups and merges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    date_from_unix_date,
    explode_outer,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from marketlake.execution import (
    repartition_small_input,
    get_shuffle_parallelism,
    union_all,
)

_SECONDS_PER_DAY = 86_400
_MAX_DAY_RANGES = 32


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit within each map task, so even a hot key sends few rows to the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows overall, numbered from 1 in a leading `rank_col` column."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def collapse_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    last: Sequence[str],
    first: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with the `last` columns from its last row and the `first` columns from its first row.

    Uses an aggregate rather than a window, so it combines map-side before the shuffle and is unaffected by duplicates.
    """
    sort_key = struct(*order_by)
    aggregations = {"_last": max_by(struct(*last), sort_key)}
    if first:
        aggregations["_first"] = min_by(struct(*first), sort_key)
    aggregated_df = df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated_df.select(*key, *(f"{name}.*" for name in aggregations))


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, keeping all columns."""
    value_columns = [column for column in df.columns if column not in key]
    return collapse_by_key(df, key, order_by, last=value_columns).select(*df.columns)


def count_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per `key` in each named table, using a single shuffle and no join."""
    combined_df = union_all(
        df.select(key, lit(name).alias("_table")) for name, df in tables.items()
    )
    return combined_df.groupBy(key).agg(
        *(count_if(col("_table") == name).alias(name) for name in tables)
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a lookup table with one row per key, allowing Spark to split a hot key across tasks.

    Adaptive query execution (AQE) only splits a skewed join that shares its shuffle with no upstream or downstream
    aggregate or window. Adding a hash of the key to the join keys matches the same rows but forces a separate shuffle.
    Spark still broadcasts a side that is small enough.
    """
    key = [key] if isinstance(key, str) else list(key)
    left_df, right_df = (
        df.withColumn("_key_hash", xxhash64(*key)) for df in (facts_df, lookup_df)
    )
    return left_df.join(right_df, [*key, "_key_hash"], how).drop("_key_hash")


def join_fan_out(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join facts to a lookup table with a bounded number of rows per key, such as one per calendar day.

    Each key's lookup rows are collected into an array and exploded after the join. A left join is used internally so
    that Spark never broadcasts the facts, which would leave all the output of a hot key to a single task.

    `partition_by` lists the fact columns to repartition the result by. That shuffle runs before the explode.
    """
    value_columns = [column for column in lookup_df.columns if column != key]
    nested_df = lookup_df.groupBy(key).agg(
        collect_list(struct(*value_columns)).alias("_rows")
    )
    joined_df = join_lookup(repartition_small_input(facts_df), nested_df, key)
    if partition_by:
        # Without an explicit partition count, AQE would coalesce partitions based on their size before the explode.
        joined_df = joined_df.repartition(
            get_shuffle_parallelism(facts_df.sparkSession), *partition_by
        )
    exploded_df = joined_df.select(
        *facts_df.columns, explode_outer("_rows").alias("_row")
    )
    return exploded_df.filter(col("_row").isNotNull()).select(
        *facts_df.columns, "_row.*"
    )


def filter_to_batch_range(df: DataFrame, batch_df: DataFrame, column: str) -> DataFrame:
    """Filter a large table to rows whose date or timestamp `column` lies between the batch's min and max.

    The bounds are collected as literals, so predicate pushdown can skip files and row groups outside the range.
    """
    is_date = dict(batch_df.dtypes)[column] == "date"
    to_epoch, from_epoch = (
        (unix_date, date_from_unix_date) if is_date else (unix_micros, timestamp_micros)
    )
    bounds = batch_df.agg(to_epoch(F.min(column)), to_epoch(F.max(column))).first()
    return df.filter(col(column).between(*(from_epoch(lit(bound)) for bound in bounds)))


def build_batch_day_filter(batch_df: DataFrame, time_col: str) -> Column:
    """Build a predicate on `time_col` covering at least every UTC day in the batch. An empty batch matches nothing.

    The predicate consists of a few literal ranges, so a scan can skip the large gaps between late-arriving rows.
    """
    days = sorted(
        batch_df.agg(
            collect_set(floor(unix_seconds(time_col) / _SECONDS_PER_DAY))
        ).first()[0]
    )
    gaps = [
        (prev_day + 1, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    bounds = (
        sorted(
            [days[0], days[-1] + 1, *(bound for gap in largest_gaps for bound in gap)]
        )
        if days
        else []
    )
    timestamps = [timestamp_seconds(lit(bound * _SECONDS_PER_DAY)) for bound in bounds]
    predicates = (
        (start <= col(time_col)) & (col(time_col) < stop)
        for start, stop in zip(timestamps[::2], timestamps[1::2])
    )
    return reduce(or_, predicates, lit(False))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return `target_df` with `source_df` upserted and an `outcome` of 'inserted', 'updated' or 'kept' on each row.

    `source_df` must have one row per key and all columns of `target_df`. New keys are inserted with all columns;
    existing keys have only `update_columns` overwritten, even when the new value is null.
    """
    old_row, new_row = col("_old"), col("_new")

    def merge_column(column: str) -> Column:
        use_source = (
            new_row.isNotNull() if column in update_columns else old_row.isNull()
        )
        return (
            when(use_source, new_row[column]).otherwise(old_row[column]).alias(column)
        )

    outcome = (
        when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "kept")
        .otherwise("updated")
    )
    return full_join_by_key(target_df, source_df, key).select(
        *(
            column if column in key else merge_column(column)
            for column in target_df.columns
        ),
        outcome.alias("outcome"),
    )


def full_join_by_key(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on `key`, with each side's values in an `_old` or `_new` struct that is null if it is missing."""

    def nest_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *key,
            struct(*(column for column in df.columns if column not in key)).alias(
                struct_name
            ),
        )

    return nest_values(old_df, "_old").join(
        nest_values(new_df, "_new"), list(key), "full"
    )


def insert_missing(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Append source rows whose key is not in the target, setting `flag_col` and filling missing columns with null."""
    inserted_df = source_df.join(target_df, list(key), "left_anti").withColumn(
        flag_col, lit(True)
    )
    return target_df.withColumn(flag_col, lit(False)).unionByName(
        inserted_df, allowMissingColumns=True
    )


def with_serial_ids(
    df: DataFrame, id_col: str, unique_col: str, start: int
) -> DataFrame:
    """Assign each row a unique ID from `start` upward. IDs have few gaps and are deterministic across retries.

    Rows are hashed into buckets by `unique_col` and IDs interleave across buckets, avoiding a single-partition window.
    """
    num_buckets = 4 * get_shuffle_parallelism(df.sparkSession)
    bucket = pmod(xxhash64(unique_col), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(unique_col)).cast("bigint")
        - 1
    )
    return df.withColumn(id_col, row_index * num_buckets + bucket + start)
