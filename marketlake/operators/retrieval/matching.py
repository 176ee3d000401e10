"""Exact top-k matching for a batch of searches, without materialising the search-item cross join.

Each task scores a batch of items against a block of searches as one matrix and keeps only the top k per search.
A small search table is broadcast, so the items are scanned once and never shuffled. Otherwise both sides are
partitioned into tiles, and each pair of tiles that shares a scope is cogrouped into one task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.execution import materialize

# Spark config key for the maximum number of searches to broadcast.
MAX_BROADCAST_SEARCHES_KEY = "spark.marketlake.search.maxBroadcastSearches"

# Scores that are equal to this many decimal places are tied. Ties are broken by ascending item id.
TIE_DECIMALS = 9

_DEFAULT_MAX_BROADCAST_SEARCHES = 20_000
_MAX_BROADCAST_BYTES = 64 << 20
_MAX_BROADCAST_MATCHES = 300_000
# A longer IN list of scopes would slow query planning and prune little data.
_MAX_FILTERED_SCOPES = 2_000

_SEARCHES_PER_BUCKET = 512
_MAX_BUCKETS = 100_000
_SEARCHES_PER_TILE = 4_096
_ITEMS_PER_TILE = 16_384
_SEARCHES_PER_GROUP = 64
_MAX_SCORES_PER_BATCH = 2_000_000

_SEARCH_COLUMNS = ["query_id", "top_k", "wanted"]


class Scorer(Protocol):
    """Scores items against the block of searches passed to its constructor."""

    def prepare(self, items: pa.RecordBatch) -> Any:
        """Precompute the values that can be reused for a batch of items."""

    def scores(self, search_indices: np.ndarray, prepared_items: Any) -> np.ndarray:
        """Return a score matrix with one row per search index and one column per item; -inf means no match."""


def find_best_matches(
    items: DataFrame,
    searches: DataFrame,
    scorer_factory: Callable[[pa.Table], Scorer],
    item_id: str,
    carry_columns: Sequence[str] = (),
    details: DataFrame | None = None,
) -> DataFrame:
    """Return the top `wanted` items for each search.

    The result has `query_id`, `top_k`, `hit_rank`, `score`, the `item_id` column and `carry_columns`. A search matches
    only items with the same `scope`, or all items if its scope is null; a search over several scopes has one row per
    scope. `details` is joined to the matches on its first column, and is not shuffled if the matches can be broadcast.
    """
    spark = items.sparkSession
    searches = searches.filter(col("wanted") > 0)
    scanner_factory = partial(_TopKScanner, scorer_factory, [item_id, *carry_columns])
    schema = StructType(
        [
            *searches.select(*_SEARCH_COLUMNS).schema,
            *items.select(item_id, *carry_columns).schema,
            *(StructField(name, DoubleType()) for name in ("score", "_tie_score")),
        ]
    )
    search_table = _collect_if_broadcastable(searches)
    if search_table is None:
        local_top_k = _scan_tiles(
            items, item_id, materialize(searches, "searches"), scanner_factory, schema
        )
    else:
        scopes = pc.unique(search_table["scope"])
        if not scopes.null_count and len(scopes) <= _MAX_FILTERED_SCOPES:
            items = items.filter(col("scope").isin(scopes.to_pylist()))
        broadcast_searches = spark.sparkContext.broadcast(search_table)
        local_top_k = items.mapInArrow(
            lambda batches: scanner_factory(broadcast_searches.value).run(batches),
            schema,
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("_tie_score"), item_id)
    )
    matches = local_top_k.withColumn("hit_rank", rank).filter(
        col("hit_rank") <= col("wanted")
    )
    matches = matches.drop("wanted", "_tie_score")
    if details is None:
        return matches
    return (matches if search_table is None else broadcast(matches)).join(
        details, details.columns[0]
    )


def can_broadcast(
    spark: SparkSession, search_count: int, search_bytes: int, match_count: int
) -> bool:
    """Return whether the search count, total search size and potential match count are within the broadcast limits."""
    within_row_limits = (
        search_count <= _get_max_broadcast_searches(spark)
        and match_count <= _MAX_BROADCAST_MATCHES
    )
    return within_row_limits and search_bytes <= _MAX_BROADCAST_BYTES


def _get_max_broadcast_searches(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_SEARCHES_KEY, str(_DEFAULT_MAX_BROADCAST_SEARCHES))
    )


def _collect_if_broadcastable(searches: DataFrame) -> pa.Table | None:
    """Collect the searches, or return None if too large to broadcast. Their size is checked on the executors first."""
    spark = searches.sparkSession
    row_bytes = octet_length(
        to_json(struct(*searches.drop("embedding").columns))
    ) + 8 * size("embedding")
    sizes = searches.select(row_bytes.alias("size"), "wanted").limit(
        _get_max_broadcast_searches(spark) + 1
    )
    totals = sizes.agg(count("*"), F.sum("size"), F.sum("wanted")).first()
    return (
        searches.toArrow()
        if can_broadcast(spark, *(total or 0 for total in totals))
        else None
    )


def _scan_tiles(
    items: DataFrame,
    item_id: str,
    searches: DataFrame,
    scanner_factory: Callable[[pa.Table], _TopKScanner],
    schema: StructType,
) -> DataFrame:
    """Return the top k items per search within each cogrouped pair of tiles.

    Scopes are hashed into buckets, with bucket -1 for unscoped searches. Larger buckets get more tiles to handle skew.
    """
    num_buckets = min(math.ceil(searches.count() / _SEARCHES_PER_BUCKET), _MAX_BUCKETS)
    bucket = pmod(xxhash64("scope"), lit(num_buckets))
    searches = searches.withColumn(
        "_bucket", when(col("scope").isNull(), -1).otherwise(bucket)
    )
    items = items.withColumn("_bucket", explode(array(lit(-1), bucket)))

    def count_tiles(df: DataFrame, rows_per_tile: int, name: str) -> DataFrame:
        return df.groupBy("_bucket").agg(ceil(count("*") / rows_per_tile).alias(name))

    grid = count_tiles(searches, _SEARCHES_PER_TILE, "_row").join(
        count_tiles(items, _ITEMS_PER_TILE, "_column"), "_bucket"
    )
    # Safe to broadcast: the grid has one row per bucket, and the bucket count is capped.
    grid = broadcast(materialize(grid, "grid"))

    def group_by_tile(
        df: DataFrame, id_column: str, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        """Hash each row to one tile along `hash_axis`, replicate it along `replicate_axis` and group by tile."""
        tiled = df.join(grid, "_bucket").withColumn(
            hash_axis, pmod(xxhash64(id_column), col(hash_axis))
        )
        tiled = tiled.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )
        return tiled.groupBy("_bucket", "_row", "_column")

    def scan_tile(item_tile: pa.Table, search_tile: pa.Table) -> pa.Table:
        scanner = scanner_factory(search_tile)
        return pa.Table.from_batches(
            scanner.run(item_tile.to_batches()), scanner.result_schema(item_tile.schema)
        )

    item_tiles = group_by_tile(items, item_id, "_column", "_row")
    return item_tiles.cogroup(
        group_by_tile(searches, "query_id", "_row", "_column")
    ).applyInArrow(scan_tile, schema)


class _TopKScanner:
    """Scores a block of searches against batches of items within one task. The first item column is the item id."""

    def __init__(
        self,
        scorer_factory: Callable[[pa.Table], Scorer],
        item_columns: list[str],
        searches: pa.Table,
    ) -> None:
        self.scorer = scorer_factory(searches)
        self.item_columns = item_columns
        self.searches = searches.select(_SEARCH_COLUMNS)
        self.wanted = searches["wanted"].to_numpy()
        self.scopes = pc.unique(searches["scope"].drop_null())
        self.scope_of_search = self._scope_numbers(searches)
        # Group scopes with few searches, as one matrix is cheaper than many tiny ones. Group -1 is unscoped searches.
        scope_sizes = np.bincount(self.scope_of_search + 1, minlength=1)[1:]
        self.group_of_scope = np.append(
            (np.cumsum(scope_sizes) - scope_sizes) // _SEARCHES_PER_GROUP, -1
        )
        group_of_search = self.group_of_scope[self.scope_of_search]
        self.groups = {
            group: np.flatnonzero(group_of_search == group)
            for group in np.unique(group_of_search)
        }

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top k items per search across all batches. Only the running top k is retained between batches."""
        top_matches: list[pa.Table] = []
        for batch in batches:
            id_order = pc.sort_indices(batch[self.item_columns[0]]).to_numpy()
            group_of_item = self.group_of_scope[self._scope_numbers(batch)[id_order]]
            for group, search_indices in self.groups.items():
                item_indices = (
                    id_order if group < 0 else id_order[group_of_item == group]
                )
                if len(item_indices):
                    top_matches.extend(
                        self._match(search_indices, batch.take(item_indices))
                    )
            top_matches = (
                [_keep_top_k(pa.concat_tables(top_matches), self.item_columns[0])]
                if top_matches
                else []
            )
        for table in top_matches:
            yield from table.to_batches()

    def result_schema(self, item_schema: pa.Schema) -> pa.Schema:
        fields = [*self.searches.schema, *map(item_schema.field, self.item_columns)]
        return pa.schema(
            [
                *((field.name, field.type) for field in fields),
                ("score", "f8"),
                ("_tie_score", "f8"),
            ]
        )

    def _match(
        self, search_indices: np.ndarray, items: pa.RecordBatch
    ) -> Iterator[pa.Table]:
        """Yield the top k items for each search in `search_indices`. `items` must be sorted by id."""
        prepared_items = self.scorer.prepare(items)
        scope_of_item = self._scope_numbers(items)
        for indices in np.array_split(
            search_indices,
            math.ceil(len(search_indices) * items.num_rows / _MAX_SCORES_PER_BATCH),
        ):
            scores = self.scorer.scores(indices, prepared_items)
            scope = self.scope_of_search[indices, None]
            tie_scores = np.where(
                (scope < 0) | (scope == scope_of_item),
                scores.round(TIE_DECIMALS),
                -np.inf,
            )
            row, column = _top_k_indices(tie_scores, self.wanted[indices])
            arrays = [
                *self.searches.take(indices[row]).columns,
                *items.select(self.item_columns).take(column).columns,
            ]
            arrays += [scores[row, column], tie_scores[row, column]]
            yield pa.table(arrays, schema=self.result_schema(items.schema))

    def _scope_numbers(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the index of each row's scope in `self.scopes`, or -1 if it is absent."""
        return pc.index_in(table["scope"], self.scopes).fill_null(-1).to_numpy()


def _top_k_indices(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top k finite scores in each row. Ties go to the leftmost columns."""
    cutoff_indices = np.maximum(scores.shape[1] - k_per_row, 0)
    cutoffs = np.take_along_axis(
        np.partition(scores, np.unique(cutoff_indices), axis=1),
        cutoff_indices[:, None],
        axis=1,
    )
    is_above = scores > cutoffs
    is_tied = (scores == cutoffs) & np.isfinite(cutoffs)
    remaining_slots = k_per_row - np.count_nonzero(is_above, axis=1)
    has_excess_ties = np.count_nonzero(is_tied, axis=1) > remaining_slots
    is_tied[has_excess_ties] &= (
        np.cumsum(is_tied[has_excess_ties], axis=1)
        <= remaining_slots[has_excess_ties, None]
    )
    return np.nonzero(is_above | is_tied)


def _keep_top_k(matches: pa.Table, item_id: str) -> pa.Table:
    ranked = matches.sort_by(
        [
            ("query_id", "ascending"),
            ("_tie_score", "descending"),
            (item_id, "ascending"),
        ]
    )
    query_ids = ranked["query_id"].to_numpy()
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    return ranked.filter(ranks < ranked["wanted"].to_numpy())
