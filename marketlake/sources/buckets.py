"""Hash-bucket a table by key, so that updating a few keys rewrites only the affected buckets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET = "key_bucket"
BUCKET_BYTES = 64 << 20

_MIN_BUCKETS = 16
_MAX_BUCKETS = 16_384


@dataclass(frozen=True)
class BucketLayout:
    """A table's bucketing metadata. `folders` maps each written bucket to its table-relative path, or None if empty."""

    key: tuple[str, ...]
    count: int
    folders: dict[int, str | None] = field(default_factory=dict)
    ddl: str = ""

    @classmethod
    def for_size(cls, key: Sequence[str], table_bytes: int) -> BucketLayout:
        return cls(
            tuple(key),
            min(max(_MIN_BUCKETS, table_bytes // BUCKET_BYTES), _MAX_BUCKETS),
        )

    @classmethod
    def from_json(cls, text: str) -> BucketLayout:
        metadata = json.loads(text)
        folders = {
            int(bucket): folder for bucket, folder in metadata["folders"].items()
        }
        return cls(tuple(metadata["key"]), metadata["count"], folders, metadata["ddl"])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.count)).cast("int")

    def is_in(self, buckets: Iterable[int]) -> Column:
        return self.bucket().isin(sorted(buckets))
