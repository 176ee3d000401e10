"""Quality rules that reject documents by their perplexity under a Kneser-Ney model of the whole corpus.

The model grows with the corpus, so it is never broadcast, and the corpus is never shuffled:

1. Documents are stored as blocks of dictionary-encoded words, bucketed by block.
2. For the highest order, each block sends its distinct n-grams and their partial counts to shards that are
   range-partitioned by hash. Each shard aggregates them into one sorted array and responds with the totals.
3. The responses also assign each n-gram to one owner block. From the n-grams they own, the blocks derive the
   continuation and context counts of the next lower order, which are exchanged in the same way.
4. Each block scores its own documents using the responses for all orders.

An n-gram is sent to its shard once per block regardless of its frequency, so there are no hot keys.

The n-grams take more space than the texts, so shards are processed in rounds and each round's shuffle files are freed
before the next. Only the inputs to scoring are materialized: the blocks, the responses and each shard's
count-of-counts. A response is shuffled to its block only once: responses that are reused are bucketed like the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    percentile,
    when,
)

from marketlake.execution import (
    materialize_bucketed,
    materialize_lookup,
    materialize,
    short_lived_shuffles,
    repartition_small_input,
    get_shuffle_parallelism,
    union_all,
)
from marketlake.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_steps,
    unpack,
    unpack_steps,
)
from marketlake.llm.kneser_ney import NgramBlock, CountOfCounts, hash_normalized_words
from marketlake.llm.text_stats import STAT_COLUMNS, fails_base_rules, compute_text_stats
from marketlake.llm.words import split_batches_by_bytes, split_words

_DOCUMENT = "doc_id long, lang string, " + ", ".join(
    f"{name} long" for name in STAT_COLUMNS
)
_MESSAGE = (
    "n int, shard long, block long, keys binary, counts binary, tally array<long>"
)

# Maximum rounds for the highest order and for each lower order, which has fewer n-grams but costs more to derive.
_HIGHEST_TURNS = 4
_LOWER_TURNS = 2
_MIN_TURN_SHARDS = 3


class ScoredCorpus(NamedTuple):
    """The `documents` with their stats and perplexity, and the `model`, one row of packed arrays per order and shard.

    The model contains every n-gram. It is not materialized, and is aggregated from the stored blocks when used.
    """

    documents: DataFrame
    model: DataFrame


@dataclass(frozen=True)
class PerplexityBands:
    """The accepted range of log perplexity, as multiples of the median for the document's language.

    Text above the upper bound is atypical of the language. The lower bound is lenient because text that is merely
    duplicated in the corpus also has low perplexity; it targets templated and repetitive text, and leaves duplicates
    to deduplication. The defaults suit order 2. Higher orders memorize duplicates, which then fall below this bound.
    """

    lower: float = 0.25
    upper: float = 1.25


def apply_quality_rules(
    documents: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    *,
    order: int = 2,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per row of `documents` (doc_id, lang, text) with its `STAT_COLUMNS`, `base_failed` and `kept`.

    A document is kept if it passes the base rules and its `perplexity` is between `min_perplexity` and
    `max_perplexity`, the bands around the exact median of all documents in its language that pass the base rules.

    A text that is null or has no words gets counts of 0 and a null perplexity, and is not kept. A null language forms
    its own group. Rows with null or duplicate ids are treated like any others, empty input returns no rows, and other
    columns are ignored.
    """
    scored_df = score_corpus(documents, order, block_words).documents.withColumn(
        "base_failed", fails_base_rules()
    )
    histogram_df = (
        scored_df.filter("NOT base_failed")
        .groupBy("lang", F.round(log("perplexity"), 3).alias("step"))
        .count()
    )
    median = percentile("step", 0.5, col("count"))
    thresholds_df = histogram_df.groupBy(col("lang").alias("language")).agg(
        exp(median * bands.lower).alias("min_perplexity"),
        exp(median * bands.upper).alias("max_perplexity"),
    )
    joined_df = scored_df.join(
        materialize_lookup(thresholds_df, "bands"),
        col("lang").eqNullSafe(col("language")),
        "left",
    )
    passes_rules = ~col("base_failed") & col("perplexity").between(
        col("min_perplexity"), col("max_perplexity")
    )
    return joined_df.select(
        "doc_id",
        *STAT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "lang",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def score_corpus(
    documents: DataFrame, order: int = 2, block_words: int = 2_000_000
) -> ScoredCorpus:
    """Count all n-grams up to `order` across the corpus, keyed by 64-bit hash, and score each document.

    Task memory is proportional to `block_words`, or to the longest text if that is larger, as texts are never split.
    """
    blocks_df = materialize_bucketed(
        _encode_blocks(documents, block_words), "block", "word-blocks"
    )
    (n_words,) = blocks_df.select(coalesce(F.sum("n_words"), lit(0))).first()
    corpus = _EncodedCorpus(blocks_df, 1 + n_words // block_words)

    message_dfs: list[DataFrame] = []
    response_dfs: list[DataFrame] = []
    model_dfs: list[DataFrame] = []
    for n in range(order, 0, -1):
        higher_order_df = response_dfs[-1] if response_dfs else None
        model_dfs.append(
            corpus.totals(n, higher_order_df).filter("block IS NULL").drop("block")
        )
        message_dfs.append(corpus.exchange(n, higher_order_df))
        response_dfs.append(_partition_responses_by_block(message_dfs[-1], n))

    shards_df = union_all(message_dfs).filter("block IS NULL")
    sums_df = shards_df.groupBy("n").agg(
        *(F.sum(col("tally")[i]) for i in range(len(CountOfCounts._fields)))
    )
    count_of_counts = {n: CountOfCounts(*fields) for n, *fields in sums_df.collect()}
    scored_df = corpus.scores(
        union_all(response_dfs),
        [count_of_counts.get(n, CountOfCounts()) for n in range(1, order + 1)],
    )
    return ScoredCorpus(materialize(scored_df, "perplexities"), union_all(model_dfs))


def _encode_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_batches, hashes, size = [], [], 0
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            stats_batches.append(
                pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang": batch["lang"],
                        **compute_text_stats(words),
                    }
                )
            )
            hashes.append(hash_normalized_words(words))
            size += len(hashes[-1]) + 8 * batch.num_rows
            if size >= block_words:
                yield _build_block_row(stats_batches, hashes)
                stats_batches, hashes, size = [], [], 0
        if stats_batches:
            yield _build_block_row(stats_batches, hashes)

    texts_df = repartition_small_input(
        documents.select(col("doc_id").cast("long"), col("lang").cast("string"), "text")
    )
    schema = f"n_words long, documents array<struct<{_DOCUMENT}>>, vocabulary binary, codes binary"
    return texts_df.mapInArrow(encode, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _build_block_row(
    stats_batches: list[pa.RecordBatch], hashes: list[np.ndarray]
) -> pa.RecordBatch:
    vocabulary, codes, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    # Frequent words get the smallest codes, and words of equal frequency stay sorted, which compresses well.
    frequency_order = np.argsort(-counts, kind="stable")
    documents = pa.concat_batches(stats_batches).to_struct_array()
    columns = {
        "n_words": [len(codes)],
        "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
        "vocabulary": pack_steps(
            vocabulary[frequency_order], lengths_to_offsets([len(vocabulary)])
        ),
        "codes": pack(
            np.argsort(frequency_order)[codes], lengths_to_offsets([len(codes)])
        ),
    }
    return pa.record_batch(columns)


class _EncodedCorpus(NamedTuple):
    blocks: DataFrame
    n_shards: int

    def exchange(self, n: int, higher_order_df: DataFrame | None) -> DataFrame:
        """Materialize the responses and count-of-counts for order `n`, given any responses for order `n + 1`."""
        max_rounds = _HIGHEST_TURNS if higher_order_df is None else _LOWER_TURNS
        n_rounds = max(1, min(max_rounds, self.n_shards // _MIN_TURN_SHARDS))
        columns = (
            "n",
            "shard",
            "block",
            when(col("block").isNotNull(), col("counts")).alias("counts"),
            "tally",
        )
        with short_lived_shuffles(self.blocks.sparkSession):
            round_dfs = (
                self.totals(n, higher_order_df, i, n_rounds).select(*columns)
                for i in range(n_rounds)
            )
            return union_all(
                [materialize(df, f"{n}-grams", "zstd") for df in round_dfs]
            )

    def totals(
        self,
        n: int,
        higher_order_df: DataFrame | None,
        round_index: int = 0,
        n_rounds: int = 1,
    ) -> DataFrame:
        """Return the order-`n` model shards assigned to round `round_index` of `n_rounds`, and their responses."""
        n_shards = self.n_shards
        start_shard, stop_shard = (
            n_shards * i // n_rounds for i in (round_index, round_index + 1)
        )

        def get_shard_ids(keys: np.ndarray) -> np.ndarray:
            return (keys >> 32) * n_shards >> 32

        def is_in_round(keys: np.ndarray) -> np.ndarray:
            shards = get_shard_ids(keys)
            return (start_shard <= shards) & (shards < stop_shard)

        def compute_partial_counts(
            block_id: int, block: NgramBlock, _: pa.Table, responses: pa.Table
        ) -> pa.Table:
            if is_highest_order:
                keys, count_table = block.occurrences(n, is_in_round)
            else:
                flagged_counts = _unpack_response_counts(responses, n + 1, block)[:, 0]
                in_round = is_in_round(block.keys(n))
                keys = block.keys(n)[in_round]
                count_table = block.continuations(
                    n, (flagged_counts >> 1) * (flagged_counts & 1)
                )[in_round]
            shards, sizes = np.unique(get_shard_ids(keys), return_counts=True)
            offsets = lengths_to_offsets(sizes)
            keys = pack_steps(keys, offsets)
            counts = pack(count_table.ravel(), offsets * count_table.shape[1])
            return _build_message_table(
                n, shards.astype(np.int64), [block_id] * len(shards), keys, counts
            )

        is_highest_order = higher_order_df is None
        empty_df = self.blocks.sparkSession.createDataFrame([], _MESSAGE).limit(0)
        partial_counts_df = self._per_block(
            empty_df if is_highest_order else higher_order_df,
            compute_partial_counts,
            _MESSAGE,
        )
        return partial_counts_df.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _MESSAGE
        )

    def scores(
        self, responses_df: DataFrame, count_of_counts: list[CountOfCounts]
    ) -> DataFrame:
        def score_block(
            _: int, block: NgramBlock, documents: pa.Table, responses: pa.Table
        ) -> pa.Table:
            count_tables = [
                _unpack_response_counts(responses, n, block)
                for n in range(1, len(count_of_counts) + 1)
            ]
            for count_table in count_tables:
                count_table[:, 0] >>= 1
            n_words = documents["n_words"].to_numpy()
            perplexity = np.exp(
                -block.log_probabilities(count_tables, count_of_counts)
                / n_words.clip(1)
            )
            return documents.append_column(
                "perplexity", pa.array(perplexity, mask=n_words == 0)
            )

        return self._per_block(
            responses_df, score_block, f"{_DOCUMENT}, perplexity double"
        )

    def _per_block(
        self, responses_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            documents = pa.Table.from_struct_array(row["documents"][0].values)
            offsets = lengths_to_offsets(documents["n_words"].to_numpy())
            block = NgramBlock(
                unpack_steps(row["vocabulary"])[0], unpack(row["codes"])[0], offsets
            )
            return func(row["block"][0].as_py(), block, documents, responses)

        return (
            self.blocks.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _partition_responses_by_block(messages_df: DataFrame, n: int) -> DataFrame:
    """Select the responses from the order-`n` messages and co-partition them with their blocks."""
    spark = messages_df.sparkSession
    responses_df = messages_df.filter("block IS NOT NULL").select(
        "block", "n", "shard", "counts"
    )
    partitioned_df = responses_df.repartition(get_shuffle_parallelism(spark), "block")
    # The lowest order is read only for scoring. Higher orders are also read in every round of the next lower order.
    if n == 1:
        return partitioned_df
    with short_lived_shuffles(spark):
        return materialize_bucketed(partitioned_df, "block", f"{n}-gram-answers")


def _aggregate_shard_counts(shares: pa.Table) -> pa.Table:
    """Sum one shard's partial counts into a model row with a null block, plus a response per contributing block."""
    shares = shares.sort_by("block")
    n = shares["n"][0].as_py()
    shard = shares["shard"][0].as_py()
    requested_keys, offsets = unpack_steps(shares["keys"])
    partial_counts = unpack(shares["counts"])[0].reshape(len(requested_keys), -1)
    keys, first_indices, inverse = np.unique(
        requested_keys, return_index=True, return_inverse=True
    )
    totals = np.column_stack(
        [np.bincount(inverse, column) for column in partial_counts.T]
    ).astype(np.int64)

    # The lowest bit of a response count flags the first block that requested the n-gram as its owner.
    response_counts = totals[inverse]
    response_counts[:, 0] <<= 1
    response_counts[first_indices, 0] += 1
    responses = _build_message_table(
        n,
        shares["shard"],
        shares["block"],
        None,
        pack(response_counts.ravel(), offsets * totals.shape[1]),
    )

    keys = pack_steps(keys, lengths_to_offsets([len(keys)]))
    counts = pack(totals.ravel(), lengths_to_offsets([totals.size]))
    return pa.concat_tables(
        [
            _build_message_table(
                n, [shard], [None], keys, counts, [CountOfCounts.of(totals[:, 0])]
            ),
            responses,
        ]
    )


def _unpack_response_counts(
    responses: pa.Table, n: int, block: NgramBlock
) -> np.ndarray:
    in_key_order = responses.filter(responses["n"].to_numpy() == n).sort_by("shard")
    return (
        unpack(in_key_order["counts"])[0].view(np.int64).reshape(len(block.keys(n)), -1)
    )


def _build_message_table(
    n: int,
    shards: Sequence,
    blocks: Sequence,
    keys: pa.Array | None,
    counts: pa.Array,
    count_of_counts: Sequence = (),
) -> pa.Table:
    columns = {
        "n": np.full(len(counts), n, np.int32),
        "shard": shards,
        "block": pa.array(blocks, pa.int64()),
        "keys": pa.nulls(len(counts), pa.binary()) if keys is None else keys,
        "counts": counts,
        "tally": pa.array(
            count_of_counts or [None] * len(counts), pa.list_(pa.int64())
        ),
    }
    return pa.table(columns)
