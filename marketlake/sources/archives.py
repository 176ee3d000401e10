"""Export documents as ZIP archives."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.execution import repartition_small_input
from marketlake.sources.files import qualify_path


def write_archives(documents_df: DataFrame, folder: str) -> int:
    """Write documents to ZIP archives in the new directory `folder` and return the number of documents written.

    Each task writes one archive to avoid the small files problem. Documents are stored at
    `<doc_kind>/<source_id>/<file_name>`, so duplicate file names do not collide.
    """
    write_partition = partial(
        _write_archive, qualify_path(documents_df.sparkSession, folder)
    )
    counts_df = repartition_small_input(documents_df).mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    # Write to a temporary file and rename it when complete, so a failed or retried task leaves no corrupt archive.
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path) as stream:
        with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
            for batch in chain([first_batch], batches):
                for document in batch.to_pylist():
                    segments = (
                        _sanitize_path_segment(document[column])
                        for column in ("doc_kind", "source_id", "file_name")
                    )
                    archive.writestr("/".join(segments), document["body"])
    file_system.move(
        temp_path, f"{path}/documents-{TaskContext.get().partitionId():05d}.zip"
    )
    yield pa.record_batch({"written": [len(archive.infolist())]})


def _sanitize_path_segment(segment: str) -> str:
    """Escape a string for use as a single path segment, preventing path traversal."""
    escaped = quote(segment, safe="")
    return escaped if escaped.strip(".") else f"%{escaped}"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    parsed_uri = urlparse(folder)
    if parsed_uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed_uri.path
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
