"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

    <path>/tokens/   one ORC file per shard, in stream order: doc_id, shard, shard_offset, n_tokens, ids
    <path>/shards/   one row per shard with its offset in the token stream; written last, it marks the output complete

ORC stores the ids with integer run-length encoding. Row indexes and Bloom filters on doc_id let predicate pushdown
skip files, stripes and row groups, and Spark splits the files between tasks at stripe boundaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    make_valid_utf8,
    xxhash64,
)

from marketlake.execution import broadcast_object
from marketlake.llm.memory import limit_arrow_batch_size
from marketlake.llm.tokenizing import TextEncoder
from marketlake.llm.words import CACHE_SLICE_BYTES, split_batches_by_bytes

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, shard_tokens long, shard_start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    order_by: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize `documents` (doc_id, text) without truncation, append `end_id` to each and write them to a new `path`.

    The token stream is sorted ascending by the `order_by` column, if given, and then by doc_id. There is at most one
    shard per shuffle partition. Spark's commit protocol hides the output of failed tasks.

    A null or empty text produces only `end_id`. Null ids sort last; rows with duplicate ids are all written, ordered
    by text hash. Invalid UTF-8 bytes become the replacement character. Empty input produces files with no rows, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    encoder = broadcast_object(spark, TextEncoder(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches_by_bytes(batches, CACHE_SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(
                    batch.num_rows, TaskContext.get().partitionId(), np.int32
                ),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
            }
            tokens_written += len(ids)
            yield pa.record_batch(columns)

    leading_sort_columns = [col(order_by).alias("place")] if order_by else []
    texts_df = documents.select(
        *leading_sort_columns,
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
    )
    texts_df = texts_df.withColumn("tie_breaker", xxhash64("text"))
    sort_keys = [asc_nulls_last(name) for name in texts_df.columns if name != "text"]
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode, _TOKENS_SCHEMA)
    )
    encoded_df.write.options(**orc_options).orc(f"{path}/tokens")

    shards = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens").groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, `start` offset in the stream, n_tokens and ids. Filters on doc_id are pushed down."""
    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards_df = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = col("shard_start") + col("shard_offset")
    return tokens_df.join(broadcast(shards_df), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids from `read_token_files` with the CRC-32 of their little-endian uint32 encoding."""
    limit_arrow_batch_size(tokens.sparkSession)
    return tokens.select(
        "doc_id", "start", "n_tokens", _crc32(col("ids")).alias("ids_crc32")
    )


def _crc32(ids: Column) -> Column:
    def checksum_rows(rows: pa.Array) -> pa.Array:
        values = rows.values.to_numpy().astype("<i4", copy=False)
        offsets = rows.offsets.to_numpy()
        return pa.array(
            [
                zlib.crc32(values[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            pa.int64(),
        )

    return arrow_udf(checksum_rows, "long")(ids)
