"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The 64-bit shingle hash space is range-partitioned into equal fragments, which splits every set into segments. The
overlap of two sets is counted separately for each fragment, by tasks that read only that fragment's segments, and
these partial overlaps are then summed per pair.

Candidate pairs are generated by filters that have no false negatives:

1. Identical sets are deduplicated into one node. A node is pruned if its first segment has too many unique shingles.
2. The remaining nodes are indexed by a prefix of their rarest shingles. A posting's position determines its `reach`,
   the size of the largest set that can match the node if this is their first shared shingle.
3. A node's home group is identified by the most central node of its longest posting list. Nodes in the same group are
   compared in blocks, which connects a cluster of near-duplicates in time linear in its size.
4. Each node then probes every group that has a smaller node from another component, where both nodes are within each
   other's `reach`.

A tile pairs a block of probe nodes (`guests`) with a block of indexed nodes (`hosts`). Its overlaps are shuffled as
matrices, so candidate pairs are never expanded into rows and no task holds more than one tile. Only sets that pass
all filters without matching incur quadratic work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketlake.execution import (
    materialize_lookup,
    materialize,
    short_lived_shuffles,
    repartition_small_input,
    union_all,
)
from marketlake.llm.arrays import lengths_to_offsets, from_binary, from_lists, row_sums
from marketlake.llm.components import connected_components
from marketlake.llm.groups import ColumnMapping, map_groups
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.llm.overlaps import compute_overlap_matrix, spanning_forest
from marketlake.llm.words import shingle_sets, split_batches_by_bytes
from marketlake.operators.keyed import join_lookup

# Intra-group blocks compare all pairs, so small blocks are cheapest. Cross-group probes are cheapest with large ones.
_HOME_BLOCK_SETS = 64

_PARTIAL_OVERLAPS = """tile long, guests array<long>, guest_sizes array<long>, hosts array<long>,
    host_sizes array<long>, overlaps binary"""


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration. Texts match when their shingle sets have a Jaccard similarity of at least `percent` / 100.

    A block holds about `block_shingles` shingles or `block_sets` sets, whichever limit is reached first. These limits
    and the number of `fragments` affect only performance, not the result.
    """

    percent: int = 80
    shingle_words: int = 5
    fragments: int = 4
    block_shingles: int = 1 << 20
    block_sets: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    @property
    def segments(self) -> list[str]:
        return [f"segment_{fragment}" for fragment in range(self.fragments)]

    def block_count(self) -> Column:
        """Return an aggregate expression for the number of blocks needed to hold a group's nodes."""
        return ceil(
            greatest(F.sum("size") / self.block_shingles, count("*") / self.block_sets)
        )


class SimilarPairs(NamedTuple):
    """Join result: `members` (doc_id, n_shingles, class_id, n_links) and `pairs` (class_id, other_id, n_shared, similarity)."""

    members: DataFrame
    pairs: DataFrame


def find_similarity_components(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return n_shingles and component_id, the smallest id in its connected component, for each of `documents` (doc_id, text).

    ASCII letters are lowercased, and a text shorter than the shingle length forms a single shingle. Null and wordless
    texts have no shingles and never match. The threshold is inclusive. Every row, including duplicates, is treated as
    a separate document, and component_id is null only if all ids in the component are null. Empty input returns no
    rows, and other columns are ignored. Each text is shingled by one task, using about ten times its size in memory.
    """
    with short_lived_shuffles(documents.sparkSession):
        rows, sets, postings, nodes = _prepare_join_inputs(documents, join)
        roots = connected_components(
            _links(_build_intra_group_tiles(nodes, join), sets, join, spanning=True)
        )
        cross_group_tiles = _build_cross_group_tiles(
            _regroup_large_components(nodes, roots, join), postings, join
        )
        roots = connected_components(
            roots.union(_links(cross_group_tiles, sets, join, spanning=True))
        )
        return _with_min_doc_id(_with_roots(rows, roots), "root", "component_id")


def find_similar_pairs(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> SimilarPairs:
    """Return all similar pairs of equivalence classes (identical shingle sets), and the class of each document.

    A class is identified by its smallest doc_id, and `class_id` is the smaller id of a pair. Edge cases follow
    `find_similarity_components`, but here the cost of a near-duplicate cluster is proportional to its edge count.
    `n_links` is the number of other documents that a document matches, including its exact duplicates. It is summed
    from class sizes, so duplicates are never expanded into pairs.
    """
    with short_lived_shuffles(documents.sparkSession):
        rows, sets, postings, nodes = _prepare_join_inputs(documents, join)
        tiles = _build_cross_group_tiles(
            nodes.withColumn("root", col("node")), postings, join
        )
        edges = materialize(_links(tiles, sets, join, spanning=False), "links")
        classes = _assign_equivalence_classes(rows, edges)
        members = join_lookup(rows, classes, "node").selectExpr(
            "doc_id", "size AS n_shingles", "class_id", "n_links"
        )
        class_ids = classes.select("node", "class_id")
        pairs = join_lookup(
            join_lookup(edges, class_ids.toDF("node", "one"), "node"),
            class_ids.toDF("root", "other"),
            "root",
        )
        id_cols = least("one", "other").alias("class_id"), greatest(
            "one", "other"
        ).alias("other_id")
        return SimilarPairs(members, pairs.select(*id_cols, "n_shared", "similarity"))


def _assign_equivalence_classes(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's class_id and the n_links value shared by its rows."""
    classes = rows.groupBy("node").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("n")
    )
    symmetric_edges = edges.select("node", "root").union(edges.select("root", "node"))
    neighbor_sizes = join_lookup(
        symmetric_edges, classes.selectExpr("node AS root", "n"), "root"
    ).select("node", "n")
    aggregates = F.min("class_id").alias("class_id"), (F.sum("n") - 1).alias("n_links")
    return materialize(
        union_all([classes, neighbor_sizes]).groupBy("node").agg(*aggregates), "classes"
    )


def _prepare_join_inputs(
    documents: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the rows with their node ids, plus the shingle sets, postings and home `group` of the candidate nodes."""
    rows = materialize(
        _segment_documents(documents, join).withColumn(
            "row", monotonically_increasing_id()
        ),
        "segments",
    )
    set_counts = (
        rows.filter("size > 0")
        .groupBy("set_key")
        .agg(F.min("row").alias("node"), count("*").alias("n"))
    )
    rows = rows.join(
        materialize_lookup(set_counts.filter("n > 1").drop("n"), "equal-sets"),
        "set_key",
        "left",
    )
    rows = rows.withColumn("node", coalesce("node", "row"))
    sets = _filter_candidate_sets(
        rows.filter("node = row AND size > 0").select("node", "size", *join.segments),
        join,
    )
    postings = _build_prefix_postings(sets, join)
    home_group = max_by("head", struct("list_length", "shingle")).alias("group")
    nodes = materialize(postings.groupBy("node", "size").agg(home_group), "homes")
    return rows.select("doc_id", "size", "node"), sets, postings, nodes


def _segment_documents(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingles, bounds = shingle_sets(batch["text"], join.shingle_words)
            set_keys = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "set_key": set_keys,
            }
            fragment_ids = (shingles >> 32) * join.fragments >> 32
            for fragment, name in enumerate(join.segments):
                in_fragment = fragment_ids == fragment
                offsets = pa.array(
                    lengths_to_offsets(row_sums(in_fragment, bounds)), pa.int32()
                )
                columns[name] = pa.ListArray.from_arrays(
                    offsets, shingles[in_fragment].view(np.int64)
                )
            yield pa.record_batch(columns)

    limit_arrow_batch_size(documents.sparkSession)
    schema = ", ".join(
        [
            "doc_id long, size long, set_key binary",
            *(f"{name} array<long>" for name in join.segments),
        ]
    )
    return repartition_small_input(
        documents.select(col("doc_id").cast("long"), "text")
    ).mapInArrow(segment_batches, schema)


def _filter_candidate_sets(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Keep the sets that can still meet the threshold after excluding their unique shingles in the first fragment."""
    first_fragment = sets.select("node", explode(join.segments[0]).alias("shingle"))
    shingle_counts = first_fragment.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(count("*").alias("own"))
    )
    set_stats = (
        sets.select("node", "size")
        .join(unique_counts.hint("merge"), "node", "left")
        .fillna({"own": 0})
    )
    candidates = set_stats.filter(
        100 * (col("size") - col("own")) >= join.percent * col("size")
    ).select("node")
    return materialize(
        sets.join(materialize_lookup(candidates, "hopeful-nodes"), "node", "left_semi"),
        "shingle-sets",
    )


def _build_prefix_postings(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the postings (shingle, node, size, reach) of lists that may contain a match, with each list's length and head."""
    size = col("size")
    suffix_length = col("rest")
    reach = col("reach")
    postings = sets.select(
        "node", size, explode(concat(*join.segments)).alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    # Positional filter: a pair's overlap is bounded by either set's suffix length from their first shared shingle.
    rank_from_end = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = postings.join(shared_shingles.hint("merge"), "shingle").withColumn(
        "rest", rank_from_end
    )
    prefixes = ranked.filter(100 * suffix_length >= join.percent * size)
    max_match_size = floor((100 + join.percent) * suffix_length / join.percent) - size
    prefixes = materialize(
        prefixes.select("shingle", "node", size, max_match_size.alias("reach")),
        "prefixes",
    )

    head = max_by("node", when(reach >= size, struct(reach / size, "node"))).alias(
        "head"
    )
    list_stats = prefixes.groupBy("shingle").agg(count("*").alias("list_length"), head)
    list_stats = list_stats.filter("list_length > 1 AND head IS NOT NULL")
    return materialize(
        join_lookup(prefixes, list_stats.hint("merge"), "shingle", "inner"), "postings"
    )


def _build_intra_group_tiles(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Build an all-pairs tile for each block of each home group, containing the block's nodes and the group's head node."""
    n_blocks = replace(
        join, block_sets=min(join.block_sets, _HOME_BLOCK_SETS)
    ).block_count()
    with_block_counts = join_lookup(
        nodes, nodes.groupBy("group").agg(n_blocks.alias("blocks")), "group"
    )
    tile = xxhash64("group", pmod(xxhash64("node"), col("blocks"))).alias("tile")
    members = with_block_counts.select(
        tile, explode(array("node", "group")).alias("node")
    ).distinct()
    return members.withColumns({"is_guest": lit(True), "is_host": lit(True)})


def _regroup_large_components(
    nodes: DataFrame, roots: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Give each large component its own group, so a few unrelated nodes do not force its members to be compared again."""
    nodes = _with_roots(nodes, roots)
    nodes = join_lookup(
        nodes, nodes.groupBy("root").agg(join.block_count().alias("blocks")), "root"
    )
    group = when(col("blocks") > 1, bitwise_not("root")).otherwise(col("group"))
    return materialize(
        nodes.select("node", "size", "root", group.alias("group")), "groups"
    )


def _build_cross_group_tiles(
    nodes: DataFrame, postings: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build tiles that pair probe nodes with the groups that may contain a match from another component.

    Posting lists are aggregated to one entry per group before the join, so long lists do not cause a row explosion.
    """
    postings = postings.select("shingle", "node", "reach").join(nodes, "node")
    group_entries = postings.filter("reach >= size").groupBy(
        "shingle", col("group").alias("visited")
    )
    group_entries = group_entries.agg(
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    is_candidate = (
        "NOT root <=> only_root AND smallest <= least(size, reach) AND size <= farthest"
    )
    candidates = join_lookup(
        postings, group_entries.hint("merge"), "shingle", "inner"
    ).filter(is_candidate)
    probes = materialize(
        candidates.select("node", "size", col("visited").alias("group")).distinct(),
        "guests",
    )

    def count_blocks(side: DataFrame, axis: str) -> DataFrame:
        return side.groupBy("group").agg(join.block_count().alias(axis))

    grid = materialize_lookup(
        count_blocks(probes, "row").join(count_blocks(nodes, "column"), "group"), "grid"
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each node to one block along `hash_axis` and replicate it along `replica_axis`."""
        side = side.join(grid, "group").withColumn(
            hash_axis, pmod(xxhash64("node"), col(hash_axis))
        )
        side = side.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        role_cols = lit(hash_axis == "row").alias("is_guest"), lit(
            hash_axis == "column"
        ).alias("is_host")
        return side.select(
            xxhash64("group", "row", "column").alias("tile"), "node", *role_cols
        )

    return assign_tiles(probes, "row", "column").union(
        assign_tiles(nodes, "column", "row")
    )


def _links(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, spanning: bool
) -> DataFrame:
    """Return each tile's edges (node, root) from probe nodes to smaller indexed nodes, or only a `spanning` forest."""

    def count_partial_overlaps(segments: pa.RecordBatch) -> ColumnMapping:
        probes = segments.filter(segments["is_guest"])
        indexed = segments.filter(segments["is_host"])
        overlaps = compute_overlap_matrix(
            from_lists(probes["segment"]), from_lists(indexed["segment"])
        )
        return {
            "tile": segments["tile"][:1],
            "guests": [probes["node"].to_numpy()],
            "guest_sizes": [probes["size"].to_numpy()],
            "hosts": [indexed["node"].to_numpy()],
            "host_sizes": [indexed["size"].to_numpy()],
            "overlaps": [overlaps.astype(np.uint32).tobytes()],
        }

    def compute_tile_edges(partials: pa.RecordBatch) -> ColumnMapping:
        probes, probe_sizes = (
            partials[name][0].values.to_numpy()[:, None]
            for name in ("guests", "guest_sizes")
        )
        indexed, indexed_sizes = (
            partials[name][0].values.to_numpy() for name in ("hosts", "host_sizes")
        )
        counts = from_binary(partials["overlaps"], np.uint32)[0].reshape(
            len(partials), len(probes), len(indexed)
        )
        n_shared = counts.sum(axis=0, dtype=np.int64)
        n_union = probe_sizes + indexed_sizes - n_shared
        is_smaller = (indexed_sizes < probe_sizes) | (indexed_sizes == probe_sizes) & (
            indexed < probes
        )
        matches = np.nonzero(is_smaller & (100 * n_shared >= join.percent * n_union))
        edges = probes[matches[0], 0], indexed[matches[1]]
        if spanning:
            return dict(zip(("node", "root"), spanning_forest(*edges)))
        return {
            "node": edges[0],
            "root": edges[1],
            "n_shared": n_shared[matches],
            "similarity": n_shared[matches] / n_union[matches],
        }

    segments = members.join(sets.hint("merge"), "node").select(
        *members.columns,
        "size",
        posexplode(array(*join.segments)).alias("fragment", "segment"),
    )
    partials = map_groups(
        segments,
        ["tile", "fragment"],
        ["node"],
        count_partial_overlaps,
        _PARTIAL_OVERLAPS,
    )
    schema = "node long, root long" + (
        "" if spanning else ", n_shared long, similarity double"
    )
    return map_groups(partials, ["tile"], [], compute_tile_edges, schema)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _with_min_doc_id(rows: DataFrame, key: str, name: str) -> DataFrame:
    min_ids = (
        rows.groupBy(key)
        .agg(F.min("doc_id").alias(name), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = rows.join(materialize_lookup(min_ids, "smallest-ids"), key, "left")
    return joined.select(
        "doc_id", col("size").alias("n_shingles"), coalesce(name, "doc_id").alias(name)
    )
