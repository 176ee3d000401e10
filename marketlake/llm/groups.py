"""Apply NumPy functions to many small groups without the one-batch-per-group overhead of `applyInArrow`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.memory import release_unused, limit_arrow_batch_size

ColumnMapping = Mapping[str, object]

_RESULT_BATCH_BYTES = 1 << 20


def map_group_batches(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[ColumnMapping]],
    schema: str,
) -> DataFrame:
    """Call `func` with batches of complete groups, each sorted by `order_by`, and the offsets of those groups.

    The `key` columns must be non-null, and the caller must ensure that each group fits in a single task.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in _rebatch_by_key(batches, key):
            for columns in func(batch, np.r_[0, _changes(batch, key), batch.num_rows]):
                buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
                buffered_bytes += buffer[-1].get_total_buffer_size() + 1024
                if buffered_bytes > _RESULT_BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        release_unused()

    return (
        df.repartition(*key)
        .sortWithinPartitions(*key, *order_by)
        .mapInArrow(process_partition, schema)
    )


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], ColumnMapping],
    schema: str,
) -> DataFrame:
    """Like `map_group_batches`, but call `func` once per group."""

    def apply_per_group(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[ColumnMapping]:
        return (
            func(batch[start:stop])
            for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
        )

    return map_group_batches(df, key, order_by, apply_per_group, schema)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(_changes(batch, key).max(initial=0))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _changes(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    change_masks = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in key
    ]
    return np.flatnonzero(np.any(change_masks, axis=0)) + 1
