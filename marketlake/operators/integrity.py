"""Database-style constraint checks and cascading deletes, applied to whole tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    to_json,
)

from marketlake.execution import materialize, union_all
from marketlake.operators.keyed import join_lookup
from marketlake.schemas import EMBEDDING_DIM, Table


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named table (0 if empty) in a single query plan."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


class ConstraintCheck:
    """Validate tables against their declared constraints. Foreign keys are checked only if the parent is included."""

    def __init__(self, tables: Mapping[Table, DataFrame]) -> None:
        self.tables = tables
        self.rules = {table: dict(_find_violations(table, tables)) for table in tables}

    def violations(self) -> DataFrame:
        """Return one row per violation, with the table, rule, JSON `row_key` and number of affected rows."""
        return union_all(
            invalid_df.select(
                lit(table.name).alias("table_name"),
                lit(rule).alias("rule_name"),
                to_json(struct(*table.key)).alias("row_key"),
                col("bad_rows").cast("bigint"),
            )
            for table, rules in self.rules.items()
            for rule, invalid_df in rules.items()
        )

    def summary(self, violations_df: DataFrame) -> DataFrame:
        """Return `checked_rows` and `bad_rows` for every table and rule, given the persisted violations."""
        checked_counts_df = union_all(
            df.agg(count("*").alias("checked_rows")).select(
                lit(table.name).alias("table_name"),
                explode(lit(list(self.rules[table]))).alias("rule_name"),
                "checked_rows",
            )
            for table, df in self.tables.items()
        )
        violation_counts_df = violations_df.groupBy("table_name", "rule_name").agg(
            F.sum("bad_rows").alias("bad_rows")
        )
        return checked_counts_df.join(
            violation_counts_df, ["table_name", "rule_name"], "left"
        ).fillna({"bad_rows": 0})


def _find_violations(
    table: Table, tables: Mapping[Table, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the rule name and violating rows for each of the table's constraints."""
    df = tables[table].withColumn("bad_rows", lit(1))
    yield "primary_key", _find_duplicates(df, table.key)
    yield "not_null", df.filter(reduce(or_, map(isnull, table.required)))
    if table.unique:
        yield "unique", join_lookup(
            df, _find_duplicates(df, table.unique), table.unique, "left_semi"
        )
    if parents := {
        parent: tables[parent] for parent in table.parents if parent in tables
    }:
        yield "foreign_key", _find_orphans(df, parents)
    if "embedding" in table.required:
        yield "vector_length", df.filter(array_size("embedding") != EMBEDDING_DIM)


def _find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("bad_rows"))
        .filter(col("bad_rows") > 1)
    )


def _find_orphans(df: DataFrame, parents: Mapping[Table, DataFrame]) -> DataFrame:
    """Return rows with no match in at least one parent table, reporting each row once."""
    orphan_dfs = []
    for parent, parent_df in parents.items():
        orphan_dfs.append(df.join(parent_df, list(parent.key), "left_anti"))
        df = df.join(parent_df, list(parent.key), "left_semi")
    return union_all(orphan_dfs)


def cascade_delete(
    tables: Mapping[Table, DataFrame], root: Table, keys_df: DataFrame
) -> list[dict[Table, DataFrame]]:
    """Delete the rows of `root` that match `keys_df`, and all their descendants in `tables`.

    Returns the new state of each affected table, grouped by dependency level from the deepest up to `root`. When
    written in that order, an interrupted delete leaves no orphans and is safe to retry. Rows that were already
    orphaned are kept.
    """

    def delete_rows(table: Table, delete_keys_df: DataFrame) -> DataFrame:
        return (
            tables[table]
            .join(delete_keys_df, delete_keys_df.columns, "left_anti")
            .select(*table.columns)
        )

    levels = get_cascade_keys(tables, root, keys_df)
    return [
        {
            table: delete_rows(table, delete_keys_df)
            for table, delete_keys_df in level.items()
        }
        for level in levels
    ]


def get_cascade_keys(
    tables: Mapping[Table, DataFrame], root: Table, keys_df: DataFrame
) -> list[dict[Table, DataFrame]]:
    """Return the primary or foreign key values to delete from each table, in the same order as `cascade_delete`."""
    levels = []
    pending = {root: keys_df.select(*root.key)}
    while pending:
        levels.append({})
        next_level = {}
        for table, delete_keys_df in pending.items():
            child_tables = [child for child in tables if table in child.parents]
            if child_tables:
                # Materialize the keys so they are computed once and Spark knows if they are small enough to broadcast.
                matched_keys_df = (
                    tables[table]
                    .join(delete_keys_df, delete_keys_df.columns, "left_semi")
                    .select(*table.key)
                )
                delete_keys_df = materialize(matched_keys_df, "deleted")
                next_level |= dict.fromkeys(child_tables, delete_keys_df)
            levels[-1][table] = delete_keys_df
        pending = next_level
    return levels[::-1]


def build_deletion_report(
    before: Mapping[Table, DataFrame], after: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each table's row count before and after a delete, and the number of rows deleted."""
    before_counts_df, after_counts_df = (
        count_table_rows({table.name: df for table, df in tables.items()}).toDF(
            "table_name", count_col
        )
        for count_col, tables in (("rows_before", before), ("rows_after", after))
    )
    rows_deleted = col("rows_before") - col("rows_after")
    joined_df = before_counts_df.join(after_counts_df, "table_name")
    return joined_df.select(
        "table_name", "rows_before", rows_deleted.alias("rows_deleted"), "rows_after"
    )
