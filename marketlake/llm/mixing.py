"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order, once per epoch, and that stream is split into blocks.
Blocks are allocated to the sources with the highest quotients `target / (2 * allocated + 1)` and assigned to shards in
quotient order, so every shard has an integer quota per source and nearly the same source distribution. Only ids and
sizes are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marketlake.execution import (
    collect_if_small,
    materialize_lookup,
    materialize,
    repartition_small_input,
)
from marketlake.llm.apportionment import (
    compute_capped_targets,
    numbered,
    allocate_sainte_lague,
    with_capped_targets,
    with_quotas,
)
from marketlake.llm.words import WORD_PATTERN, word_count

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCES_SCHEMA = pa.schema(
    {
        "name": "string",
        "number": "i8",
        "source_size": "i8",
        "target": "f8",
        "quota": "i8",
        "n_buckets": "i8",
    }
)
_MIN_BLOCKS = 100
# The product of the block and shard counts can overflow a 64-bit integer.
_WIDE_DECIMAL_TYPE = "decimal(20, 0)"


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources, created by `plan_mix`."""

    sizes: DataFrame
    sources: DataFrame
    has_few_sources: bool
    n_shards: int
    max_epochs: int
    block_words: int
    seed: int

    def quotas(self) -> DataFrame:
        """Return the block range (`first_block`, `n_blocks`) of each source's stream that is assigned to each shard."""
        shard = col("shard")
        start = self._blocks_before(shard)
        stop = self._blocks_before(shard + 1)
        shards = self.sources.withColumn(
            "shard", explode(sequence(lit(0), lit(self.n_shards - 1)))
        )
        return shards.select(
            col("name").alias("source"),
            shard,
            start.alias("first_block"),
            (stop - start).alias("n_blocks"),
        )

    def selection(self) -> DataFrame:
        """Return one row per document with its sampled word count (`taken`) and per-shard word ranges (`pieces`)."""
        pieces = concat(*(self._pieces(epoch) for epoch in range(self.max_epochs)))
        sampled_words = aggregate(
            "pieces", lit(0).cast("long"), lambda acc, piece: acc + piece["n_words"]
        )
        selected = self._in_stream().withColumn("pieces", pieces)
        return selected.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "pieces",
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Emit each row of `documents` once for every epoch in which its midpoint falls within the source's quota.

        Texts are never split, so a source can miss its quota by up to half a document. Identical rows are all sampled
        the same number of times.
        """
        quota_past_midpoint = (
            col("quota") * self.block_words - col("start") - col("size") / 2
        )
        epochs = least(
            ceil(quota_past_midpoint / col("source_size")), lit(self.max_epochs)
        )
        # Each quota ends at a single cutoff in the seeded order, so joining one row per source avoids shuffling text.
        cutoff = F.max(struct(epochs.cast("int").alias("epochs"), "draw")).alias("last")
        cutoffs = self._per_source(
            self._in_stream().filter("size > 0").groupBy("name").agg(cutoff)
        )
        row = col("row")
        rows = documents.filter(col("text").rlike(WORD_PATTERN)).select(
            struct("*").alias("row")
        )
        is_after_cutoff = _seeded_hash(row["doc_id"], row["text"], self.seed) > col(
            "last.draw"
        )
        copies = array_repeat(row, col("last.epochs") - is_after_cutoff.cast("int"))
        return rows.join(cutoffs, row["source"].eqNullSafe(col("name"))).select(
            inline(copies)
        )

    def _per_source(self, lookup: DataFrame) -> DataFrame:
        return (
            broadcast(lookup)
            if self.has_few_sources
            else materialize_lookup(lookup, "per-source")
        )

    def _in_stream(self) -> DataFrame:
        """Add each document's `start` offset in its source's stream, using a two-level prefix sum over hash buckets."""
        rows = self.sizes.join(
            self._per_source(self.sources), col("source").eqNullSafe(col("name"))
        )
        rows = rows.withColumn(
            "bucket", floor(_hash_to_unit_interval(col("draw")) * col("n_buckets"))
        )
        buckets = rows.groupBy("number", "bucket").agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            "number",
            "bucket",
            _cumulative_words_before(["number"], ["bucket"]).alias("bucket_start"),
        )
        start = col("bucket_start") + _cumulative_words_before(
            ["number", "bucket"], ["draw", "doc_id"]
        )
        return rows.join(buckets, ["number", "bucket"]).withColumn("start", start)

    def _pieces(self, epoch: int) -> Column:
        start = col("start") + epoch * col("source_size")
        stop = least(start + col("size"), col("quota") * self.block_words)

        def build_piece(shard: Column) -> Column:
            piece_start = greatest(start, self._blocks_before(shard) * self.block_words)
            piece_stop = least(stop, self._blocks_before(shard + 1) * self.block_words)
            fields = {
                "shard": shard,
                "epoch": lit(epoch),
                "first_word": piece_start - start,
                "n_words": piece_stop - piece_start,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        shards = when(
            start < stop, sequence(self._shard_of(start), self._shard_of(stop - 1))
        ).otherwise(array())
        return F.filter(
            transform(shards, build_piece), lambda piece: piece["n_words"] > 0
        )

    def _blocks_before(self, shard: Column) -> Column:
        """Return the source's block count in shards before `shard`: its prorated quota with Sainte-Lague rounding."""
        return _integer_divide(
            2 * col("quota").cast(_WIDE_DECIMAL_TYPE) * shard + self.n_shards - 1,
            lit(2 * self.n_shards),
        )

    def _shard_of(self, word_offset: Column) -> Column:
        block = _integer_divide(word_offset, lit(self.block_words))
        return _integer_divide(
            (2 * block.cast(_WIDE_DECIMAL_TYPE) + 1) * self.n_shards, 2 * col("quota")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    max_block_words: int = 2048,
    shard_words: int = 1 << 26,
    seed: int = 0,
    sources_in_memory: int = 200_000,
) -> Mix:
    """Plan a weighted mix of `documents` (doc_id, source, text) sized at `total_share` times their total word count.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is assigned
    round-robin to the sources in code point order, nulls last. No source or document is sampled more than `max_epochs`
    times; the block that exhausts a source may be partial. The block size is the largest, up to `max_block_words`, that
    lets every source meet its target within about 1%. With up to `sources_in_memory` sources, quotas are computed on
    the driver and broadcast; with more, the same rules are applied as DataFrame operations.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows with
    null or duplicate ids are treated like any other, empty input gives an empty mix, and other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(0 <= weight < math.inf for weight in weight_values):
        raise ValueError("there must be weights, all finite and not negative")
    text = col("text")
    derived_cols = word_count(text).alias("size"), _seeded_hash(
        col("doc_id"), text, seed
    ).alias("draw")
    sizes = materialize(
        repartition_small_input(documents).select("doc_id", "source", *derived_cols),
        "mix-sizes",
    )
    agg_exprs = F.sum("size").alias("source_size"), count("*").alias("n_rows")
    totals = sizes.groupBy(col("source").alias("name")).agg(*agg_exprs)
    # With sqrt(n_rows) buckets, each window partition over a source's documents or buckets has about sqrt(n_rows) rows.
    totals = totals.select(
        "name", "source_size", floor(sqrt("n_rows")).alias("n_buckets")
    )

    allocator = _QuotaAllocator(
        weights, Fraction(total_share), max_epochs, max_block_words
    )
    local_totals = collect_if_small(totals, sources_in_memory)
    plan = (
        allocator.on_table(totals)
        if local_totals is None
        else allocator.in_memory(documents.sparkSession, local_totals)
    )
    n_shards = max(1, math.ceil(plan.words / shard_words))
    return Mix(
        sizes,
        plan.sources,
        local_totals is not None,
        n_shards,
        max_epochs,
        plan.block_words,
        seed,
    )


def with_progress(resampled: DataFrame, seed: int = 0) -> DataFrame:
    """Return doc_id, text and `progress` (relative position in the mix, 0 to 1) for the output of `Mix.resample`.

    Sorting by `progress` interleaves the sources evenly, each in its seeded order epoch by epoch, so any range has
    roughly the overall source distribution. Copies of a row get distinct epochs as long as they are still adjacent, as
    `resample` emits them; copies that have been separated may share an epoch. The row count is preserved, null ids,
    texts and sources are handled as in `plan_mix`, and other columns are ignored.
    """
    sort_hash = col("draw")
    rows = resampled.select(
        "doc_id",
        "text",
        "source",
        _seeded_hash(col("doc_id"), col("text"), seed).alias("draw"),
    )
    epoch_counts = rows.groupBy(col("source").alias("name"), sort_hash).agg(
        count("*").alias("epochs")
    )
    cutoffs = materialize_lookup(
        epoch_counts.groupBy("name").agg(
            F.max(struct("epochs", sort_hash)).alias("last")
        ),
        "stream-ends",
    )
    rows = rows.withColumn("turn", monotonically_increasing_id())
    epoch = col("turn") % (
        col("last.epochs") - (sort_hash > col("last.draw")).cast("int")
    )
    progress = try_divide(
        epoch + _hash_to_unit_interval(sort_hash),
        col("last.epochs") - 1 + _hash_to_unit_interval(col("last.draw")),
    )
    joined = rows.join(cutoffs, col("source").eqNullSafe(col("name")))
    return joined.select("doc_id", "text", progress.alias("progress"))


class _SamplingPlan(NamedTuple):
    sources: DataFrame
    words: Fraction
    block_words: int


class _QuotaAllocator(NamedTuple):
    """Computes word targets and block quotas from per-source totals (name, source_size, n_buckets)."""

    weights: Weights
    total_share: Fraction
    max_epochs: int
    max_block_words: int

    def in_memory(self, spark: SparkSession, totals: pa.Table) -> _SamplingPlan:
        names, sizes, n_buckets = totals.sort_by("name").to_pydict().values()
        if isinstance(self.weights, Mapping):
            weights = [self.weights.get(name, 0) for name in names]
        else:
            weights = list(islice(cycle(self.weights), len(names)))
        caps = [self.max_epochs * size for size in sizes]
        mix_words = self._words(
            sum(sizes), sum(cap for cap, weight in zip(caps, weights) if weight)
        )
        targets = compute_capped_targets(caps, weights, self.total_share * sum(sizes))
        block_words = self._block_words(min(filter(None, targets), default=0))
        quotas = allocate_sainte_lague(
            targets,
            round(mix_words / block_words),
            [-(-cap // block_words) for cap in caps],
        )
        columns = [names, list(range(len(names))), sizes, targets, quotas, n_buckets]
        return _SamplingPlan(
            spark.createDataFrame(pa.table(columns, schema=_SOURCES_SCHEMA)),
            mix_words,
            block_words,
        )

    def on_table(self, totals: DataFrame) -> _SamplingPlan:
        sources = self._with_weights(
            numbered(totals, [asc_nulls_last("name")], "number")
        )
        sources = materialize(
            sources.withColumn("cap", self.max_epochs * col("source_size")),
            "mix-sources",
        )
        cap, target = col("cap"), col("target")
        corpus_words, capacity = sources.agg(
            F.sum("source_size"), F.sum(when(col("weight") > 0, cap))
        ).first()
        mix_words = self._words(corpus_words, capacity or 0)
        sources = with_capped_targets(sources, self.total_share * corpus_words)
        block_words = self._block_words(
            sources.filter(target > 0).agg(F.min(target)).first()[0] or 0
        )
        sources = sources.withColumn(
            "limit", _integer_divide(cap + block_words - 1, lit(block_words))
        )
        return _SamplingPlan(
            with_quotas(sources, round(mix_words / block_words)).select(
                *_SOURCES_SCHEMA.names
            ),
            mix_words,
            block_words,
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if not isinstance(self.weights, Mapping):
            weight_array = lit([float(weight) for weight in self.weights])
            return sources.withColumn(
                "weight",
                get(weight_array, (col("number") % len(self.weights)).cast("int")),
            )
        weight_rows = [(name, float(weight)) for name, weight in self.weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_rows, "listed string, weight double"
        )
        return sources.join(
            weight_lookup, col("name").eqNullSafe(col("listed")), "left"
        ).fillna({"weight": 0.0})

    def _words(self, corpus_words: int, capacity: int) -> Fraction:
        return min(self.total_share * corpus_words, Fraction(capacity))

    def _block_words(self, smallest_target: float) -> int:
        return max(1, min(self.max_block_words, int(smallest_target // _MIN_BLOCKS)))


def _seeded_hash(doc_id: Column, text: Column, seed: int) -> Column:
    return xxhash64(lit(seed), doc_id, text)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return hash_col / 2.0**64 + 0.5


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _cumulative_words_before(
    partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")
