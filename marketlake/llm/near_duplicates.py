"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, indexed by each (coordinate, value) pair.
2. Each node's postings are sorted by posting list length, rarest first. Nodes with too few shared postings cannot
   match and are pruned; the rest are joined on only a prefix of their postings (prefix filtering).
3. Nodes are grouped by the blocking key `home`, the smallest node id in any of their prefix posting lists. Large
   groups are hash-partitioned into cells of bounded size. Each task counts collisions within one cell, verifies the
   candidate pairs against their full shingle sets and emits a spanning forest.
4. In split groups that remain disconnected, such as pages generated from one template, each node's unique shingles
   are counted. Nodes with too many cannot match each other, so comparisons between them are skipped.
5. Each node is then compared with the cells of every group with which it has enough prefix collisions outside its own
   component. This recovers matches across cell boundaries and adds no work for groups that are already connected.

Candidate pairs are never materialized as rows, and no task holds more than two cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.execution import (
    materialize_lookup,
    materialize,
    repartition_small_input,
)
from marketlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    to_binary,
)
from marketlake.llm.components import connected_components
from marketlake.llm.memory import release_unused, limit_arrow_batch_size
from marketlake.llm.minhash import MinHash
from marketlake.llm.tables import row_key
from marketlake.llm.words import SLICE_BYTES, map_texts, split_batches_by_bytes

# Target cell size in shingles. Each node adds a fixed overhead of `_NODE_WEIGHT`.
CELL_WEIGHT = 1 << 20
_NODE_WEIGHT = 512
# Approximate cap on nodes per cell, regardless of text length, because comparisons are quadratic in the node count.
_CELL_NODES = 512
# About this many nodes of a split group are replicated to all its cells, which usually connects them in the first pass.
_SCOUTS = 8


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), cell_weight: int = CELL_WEIGHT
) -> DataFrame:
    """Assign each row of `documents` (doc_id, text) to a near-duplicate group.

    Returns doc_id, n_shingles, component_id (the smallest id in the group) and kept.

    Texts that are null or contain no words have no shingles and never match. Each row is a separate document, even if
    its id is duplicated. Null ids sort last, empty input gives empty output, and other columns are ignored.
    `cell_weight` bounds the work per task and does not affect the result. Long texts are not chunked; shingling one
    takes about ten times its size in memory.
    """
    grouped = _with_group_representative(documents, minhash, cell_weight)
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all columns, per `find_near_duplicate_groups` group. Identical rows are also deduplicated."""
    grouped = _with_group_representative(documents, minhash, CELL_WEIGHT)
    keep_flags = grouped.groupBy("row_key").agg(
        count("*").alias("n"), every(_dedup_sort_key() == col("first")).alias("stays")
    )
    duplicate_keys = materialize_lookup(
        keep_flags.filter("n > 1 OR NOT stays").drop("n"), "near-duplicates"
    )
    join_condition = row_key(documents) == duplicate_keys["row_key"]
    unique_rows = documents.join(duplicate_keys, join_condition, "left_anti")
    keys_to_dedup = duplicate_keys.filter("stays")
    if keys_to_dedup.isEmpty():
        return unique_rows
    # Identical rows share a row key, so a join cannot keep just one. Only these rows are shuffled for deduplication.
    return unique_rows.union(
        documents.join(keys_to_dedup, join_condition, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _with_group_representative(
    documents: DataFrame, minhash: MinHash, cell_weight: int
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), row_key(documents).alias("row_key"), "text"
    )
    rows = materialize(
        _compute_sketches(texts, minhash).withColumn(
            "row", monotonically_increasing_id()
        ),
        "signatures",
    )

    distinct_sets = (
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("row").alias("node"), count("*").alias("n"))
    )
    rows = rows.join(
        materialize_lookup(distinct_sets.filter("n > 1").drop("n"), "equal-sets"),
        "set_key",
        "left",
    )
    rows = rows.withColumn("node", coalesce("node", "row"))

    nodes = _with_shingle_sets(
        _with_shared_postings(rows.filter("node = row"), minhash), rows, texts, minhash
    )
    rows = _with_roots(rows, _cluster_candidates(nodes, minhash, cell_weight))
    representatives = rows.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("first"), count("*").alias("n")
    )
    rows = rows.join(
        materialize_lookup(representatives.filter("n > 1").drop("n"), "group-firsts"),
        "root",
        "left",
    )
    return rows.withColumn("first", coalesce("first", _dedup_sort_key()))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            keys = minhash.signatures(shingles, offsets).ravel().view(np.int64)
            key_offsets = pa.array(
                lengths_to_offsets(sizes > 0) * minhash.coordinates, pa.int32()
            )
            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": sizes,
                "set_key": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "signature": pa.ListArray.from_arrays(key_offsets, keys),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, row_key string, n_shingles long, set_key binary, signature array<long>"
    return repartition_small_input(texts).mapInArrow(sketch_batches, schema)


def _with_shared_postings(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate nodes with their shared `postings` and their blocking key, `home`."""
    postings = nodes.select("node", explode("signature").alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("length"), F.min("node").alias("head")
    )
    shared = postings.join(
        materialize(key_stats.filter("length > 1"), "posting-lists"), "key"
    )
    ranked = shared.groupBy("node").agg(
        sort_array(collect_list(struct("length", "key", "head"))).alias("lists")
    )
    blocking_key = array_min(_prefix_postings(col("lists.head"), minhash))
    candidates = ranked.filter(size("lists") >= minhash.min_matches)
    return candidates.select(
        "node", col("lists.key").alias("postings"), blocking_key.alias("home")
    )


def _with_shingle_sets(
    nodes: DataFrame, rows: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute shingle sets for the candidate nodes, which is cheaper than storing them for every document."""
    nodes = materialize(
        nodes.join(
            rows.select(col("row").alias("node"), "row_key", "n_shingles"), "node"
        ),
        "nodes",
    )
    candidate_texts = texts.join(
        materialize_lookup(nodes.select("row_key"), "wanted-texts"),
        "row_key",
        "left_semi",
    )
    with_text = nodes.join(
        candidate_texts.select("row_key", "text").distinct(), "row_key"
    )
    shingles = map_texts(
        col("text"), lambda batch: to_binary(*minhash.shingle_sets(batch)), "binary"
    )
    weight = col("n_shingles") + _NODE_WEIGHT
    with_shingles = with_text.select(
        "node", "postings", "home", weight.alias("weight"), shingles.alias("shingles")
    )
    return materialize(with_shingles, "shingle-sets")


def _cluster_candidates(
    nodes: DataFrame, minhash: MinHash, cell_weight: int
) -> DataFrame:
    nodes = _with_cells(nodes, cell_weight)
    is_replicated = pmod(F.hash("node"), col("group_nodes")) < _SCOUTS
    tiles = explode(when(is_replicated, _all_cell_ids()).otherwise(array("cell")))
    first_pass_nodes = nodes.withColumns(
        {"tile": tiles, "root": col("node"), "settled": col("node")}
    )
    roots = connected_components(_link_tiles(first_pass_nodes, minhash))

    # Give each large component dedicated cells, so a few unrelated nodes do not force its cells to be paired together.
    nodes = _with_roots(nodes, roots)
    large_components = (
        nodes.groupBy("root")
        .agg(_required_cell_count(cell_weight).alias("root_cells"))
        .filter("root_cells > 1")
    )
    nodes = nodes.join(
        materialize_lookup(large_components, "large-components"), "root", "left"
    )
    nodes = nodes.join(
        _find_unmatchable_nodes(
            nodes.filter("n_cells > 1 AND root_cells IS NULL"), minhash
        ),
        "node",
        "left",
    )
    blocking_key = when(isnotnull("root_cells"), bitwise_not("root")).when(
        col("is_loner"), xxhash64("home")
    )
    skip_group_id = when(col("is_loner"), 0).otherwise(col("cell"))
    nodes = nodes.withColumns(
        {"home": blocking_key.otherwise(col("home")), "settled": skip_group_id}
    )
    nodes = _with_cells(nodes.drop("n_cells", "group_nodes"), cell_weight)
    second_pass_nodes = nodes.join(
        materialize_lookup(_build_candidate_tiles(nodes, minhash), "visits"), "node"
    )
    return connected_components(roots.union(_link_tiles(second_pass_nodes, minhash)))


def _find_unmatchable_nodes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes with so many unique shingles (within `nodes`) that no two of them can match each other.

    A match between a and b requires `(100 - percent) * common >= percent * (unique_a + unique_b)`. Each returned node
    violates its half of this inequality even if all its remaining shingles are common to both.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingles, offsets = from_binary(batch["shingles"], np.int64)
            shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            node_ids = batch["node"].take(
                offsets_to_row_indices(offsets)[first_indices]
            )
            yield pa.record_batch({"shingle": shingles, "node": node_ids, "n": counts})

    partial_counts = nodes.select("node", "shingles").mapInArrow(
        count_shingles, "shingle long, node long, n long"
    )
    unique_shingles = (
        partial_counts.groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("n").alias("n"))
        .filter("n = 1")
    )
    unique_counts = (
        unique_shingles.groupBy("node")
        .agg(count("*").alias("own"))
        .join(nodes.select("node", "weight"), "node")
    )
    n_unique = col("own")
    n_shingles = col("weight") - _NODE_WEIGHT
    unmatchable = unique_counts.filter(
        (100 - minhash.percent) * (n_shingles - n_unique)
        < 2 * minhash.percent * n_unique
    )
    return materialize_lookup(
        unmatchable.select("node", lit(True).alias("is_loner")), "loners"
    )


def _required_cell_count(cell_weight: int) -> Column:
    return ceil(greatest(F.sum("weight") / cell_weight, count("*") / _CELL_NODES))


def _with_cells(nodes: DataFrame, cell_weight: int) -> DataFrame:
    agg_exprs = _required_cell_count(cell_weight).alias("n_cells"), count("*").alias(
        "group_nodes"
    )
    split_groups = materialize_lookup(
        nodes.groupBy("home").agg(*agg_exprs).filter("n_cells > 1"), "split-groups"
    )
    nodes = nodes.join(split_groups, "home", "left").fillna({"n_cells": 1})
    return nodes.withColumn("cell", _cell_id(pmod(xxhash64("node"), col("n_cells"))))


def _build_candidate_tiles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the tiles (pairs of cells) in which each node may still match a node from another component.

    Posting lists are aggregated per cell and per group before the join, rather than joined per node. The keys a cell
    shares with a group are therefore bounded by the cell's own keys, and its nodes count collisions against that set.
    """
    prefix = _prefix_postings(col("postings"), minhash)

    def aggregate_postings(side: str, *group_cols: str) -> DataFrame:
        agg_exprs = (
            when(F.min(name) == F.max(name), F.min(name)).alias(f"{side}_{name}")
            for name in ("root", "settled")
        )
        return materialize(
            nodes.withColumn("key", explode(prefix))
            .groupBy("key", *group_cols)
            .agg(*agg_exprs),
            f"{side}-lists",
        )

    collisions = aggregate_postings("guest", "cell").join(
        aggregate_postings("host", "home", "n_cells"), "key"
    )
    unresolved = collisions.filter(
        "(guest_root = host_root OR guest_settled = host_settled) IS NOT TRUE"
    )
    shared_keys = unresolved.groupBy("cell", "home", "n_cells").agg(
        collect_list("key").alias("keys")
    )
    candidates = nodes.drop("home", "n_cells").join(
        shared_keys.filter(size("keys") >= minhash.prefix_matches), "cell"
    )
    candidates = candidates.filter(
        size(array_intersect(prefix, "keys")) >= minhash.prefix_matches
    )
    tile_id = xxhash64(sort_array(array("cell", "host")))
    return candidates.withColumn("host", explode(_all_cell_ids())).select(
        "node", tile_id.alias("tile")
    )


def _link_tiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        postings = tile["postings"].combine_chunks()
        roots = tile["root"].to_numpy()
        posting_keys = postings.flatten().to_numpy(), lengths_to_offsets(
            postings.value_lengths().to_numpy()
        )
        new_roots = minhash.link(
            posting_keys,
            from_binary(tile["shingles"], np.uint64),
            roots,
            tile["settled"].to_numpy(),
        )
        if tile.nbytes > SLICE_BYTES:
            release_unused()
        changed_roots, first_indices = np.unique(
            roots[new_roots != roots], return_index=True
        )
        return pa.table(
            {
                "node": changed_roots,
                "root": new_roots[new_roots != roots][first_indices],
            }
        )

    tiles = members.select("tile", "root", "settled", "postings", "shingles").groupBy(
        "tile"
    )
    return tiles.applyInArrow(link_tile, "node long, root long")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _cell_id(number: Column) -> Column:
    return xxhash64("home", number.cast("long"))


def _all_cell_ids() -> Column:
    return transform(sequence(lit(0), col("n_cells") - 1), _cell_id)


def _prefix_postings(postings: Column, minhash: MinHash) -> Column:
    return F.slice(postings, 1, size(postings) - minhash.suffix_length)


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
