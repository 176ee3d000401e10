"""Keyed upserts and deletes that minimize write amplification.

Changed rows are detected first and only their buckets are rewritten. Nothing is written if no rows changed, so
repeating a load does not invalidate downstream indexes and results. A table that exists only as an export, or that
grows by appends, is instead rewritten in full in a single order-preserving pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from marketlake.execution import materialize_lookup, materialize, union_all
from marketlake.operators import keyed
from marketlake.schemas import Table
from marketlake.sources.lake import Lake


def upsert(
    lake: Lake, table: Table, incoming: DataFrame, update_columns: Sequence[str]
) -> DataFrame:
    """Merge `incoming` (one row per key) using `keyed.upsert`, and return the full table with each row's `outcome`."""
    existing, key = lake.read(table), list(table.key)
    if not _is_patchable(lake, table):
        return lake.replace(
            table, keyed.upsert(existing, incoming, key, update_columns)
        )
    incoming = materialize(incoming, "incoming")
    incoming_keys = materialize_lookup(incoming.select(*key), "incoming-keys")
    matched = materialize(
        existing.join(incoming_keys, key, "left_semi").select(*table.columns), "matched"
    )
    merged = materialize(keyed.upsert(matched, incoming, key, update_columns), "merged")
    write_changes(lake, table, merged.drop("outcome").subtract(matched))
    return (
        existing.join(incoming_keys, key, "left_anti")
        .select(*table.columns, lit("kept").alias("outcome"))
        .union(merged)
    )


def store(
    lake: Lake, table: Table, snapshot: DataFrame, is_changed: Column
) -> DataFrame:
    """Write and return a new table snapshot, which must retain every key and differ only where `is_changed` is true."""
    if not _is_patchable(lake, table):
        return lake.replace(table, snapshot)
    changed = materialize(snapshot.filter(is_changed), "changes")
    if not changed.isEmpty():
        write_changes(lake, table, changed)
    return snapshot.filter(~is_changed).union(changed)


def delete(lake: Lake, table: Table, values: DataFrame) -> None:
    """Delete the rows that match a row of `values` on all of its columns."""
    existing = lake.read(table)
    values = materialize_lookup(values, "deleted-values")
    rows_to_delete = existing.join(values, values.columns, "left_semi")
    _rewrite_buckets(lake, table, rows_to_delete, values, existing.limit(0))


def write_changes(
    lake: Lake, table: Table, upserts: DataFrame, deletes: DataFrame | None = None
) -> None:
    """Delete the rows whose key is in `deletes` and apply `upserts` by key, in a single write."""
    key, upserts = list(table.key), materialize(
        upserts.select(*table.columns), "changed-rows"
    )
    changed_keys = materialize_lookup(
        union_all(df.select(*key) for df in (upserts, deletes) if df is not None),
        "changed-keys",
    )
    _rewrite_buckets(
        lake,
        table,
        lake.read(table).join(changed_keys, key, "left_semi").unionByName(upserts),
        changed_keys,
        upserts,
    )


def _rewrite_buckets(
    lake: Lake,
    table: Table,
    affected_rows: DataFrame,
    delete_keys: DataFrame,
    inserts: DataFrame,
) -> None:
    """Delete the rows matching `delete_keys` and add `inserts`, rewriting only the affected buckets where possible.

    `affected_rows` holds all deleted and inserted rows, including both versions of a row that moves between buckets.
    """

    def apply_changes(existing: DataFrame) -> DataFrame:
        return (
            existing.join(delete_keys, delete_keys.columns, "left_anti")
            .select(*table.columns)
            .union(inserts)
        )

    bucket_key = lake.bucket_key(table) or (
        ["ticker"] if "ticker" in table.columns else table.key
    )
    if _is_patchable(lake, table):
        part = lake.part(table, affected_rows.select(*bucket_key))
        if part.buckets:
            part.replace(apply_changes(part.read()))
    elif not affected_rows.isEmpty():
        lake.replace(table, apply_changes(lake.read(table)))


def _is_patchable(lake: Lake, table: Table) -> bool:
    versions = lake.versions(table)
    return bool(versions) and versions[-1].tier is None
