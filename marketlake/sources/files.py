"""File and directory utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Stored as a SparkContext local property, so the scope applies to one thread and the steps it launches.
_SCRATCH_SCOPE = "marketlake.scratchScope"

_scratch_roots: dict[tuple[str, str], str] = {}


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is replaced, or files are added to or removed from a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names in `parent` that match a glob pattern, or an empty list if `parent` does not exist."""
    fs, glob_path = _resolve_filesystem(spark, f"{escape_glob(parent)}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the directories in `parent` that contain a `_SUCCESS` marker."""
    fs, marker_glob = _resolve_filesystem(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    )


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of the part files in `folder` from `old` to `new` to match their actual format."""
    fs, part_glob = _resolve_filesystem(spark, f"{escape_glob(folder)}/part-*{old}")
    for part_file in fs.globStatus(part_glob) or ():
        source_path = part_file.getPath().toString()
        if not fs.rename(
            part_file.getPath(),
            _resolve_filesystem(spark, source_path.removesuffix(old) + new)[1],
        ):
            raise OSError(f"could not rename {source_path}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits or its `scratch_scope` ends.

    The path is inside a per-application directory under `spark.checkpoint.dir`. The library never deletes anything
    outside that directory.
    """
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_roots:
        root = f"{shared_dir.rstrip('/')}/marketlake-{uuid.uuid4().hex}"
        fs, hadoop_path = _resolve_filesystem(spark, root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_roots[cache_key] = root
    parent = (
        spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE) or _scratch_roots[cache_key]
    )
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Allocate scratch paths in a new directory that is deleted on exit. They must not be read after the block ends."""
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    sc.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        fs, hadoop_path = _resolve_filesystem(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_passes(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Manage scratch space for a loop in which each iteration reads nothing older than the previous iteration.

    Yields a function that starts a new iteration. Only the scratch paths of the last two iterations are retained.
    """
    sc = spark.sparkContext
    folder = new_scratch_path(spark, "passes")
    counter = count()
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)

    def start_iteration() -> None:
        iteration = next(counter)
        sc.setLocalProperty(_SCRATCH_SCOPE, f"{folder}/pass-{iteration}")
        if iteration >= 2:
            fs, hadoop_path = _resolve_filesystem(
                spark, f"{folder}/pass-{iteration - 2}"
            )
            fs.delete(hadoop_path, True)

    try:
        yield start_iteration
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir()
