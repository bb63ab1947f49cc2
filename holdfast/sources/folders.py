"""Hadoop FileSystem helpers that work with any storage backend available to Spark."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file rather than a directory or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a subdirectory that is deleted on application exit, leaving ``parent`` intact."""
    fs, path = _resolve_hadoop_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new subdirectory that is deleted on context exit, leaving ``parent`` intact."""
    temp_dir = create_temporary_folder(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def commit_folder(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a new directory in ``parent``, add a commit marker and return the path.

    Each attempt uses a unique directory with no renames or overwrites, so the commit is atomic even
    on object stores. A crash leaves only an uncommitted directory, which readers ignore.
    """
    output_dir = f"{parent}/{name}.{uuid.uuid4().hex}"
    write(output_dir)
    fs, marker_path = _resolve_hadoop_path(spark, f"{output_dir}/{_COMMIT_MARKER}")
    fs.create(marker_path, False).close()
    return output_dir


def committed_folders(spark: SparkSession, parent: str) -> dict[str, str]:
    """Return the directories in ``parent`` committed by :func:`commit_folder`, keyed by name."""
    marker_paths = glob_paths(spark, f"{escape_glob(parent)}/*/{_COMMIT_MARKER}")
    folders = (marker_path.rpartition("/")[0] for marker_path in marker_paths)
    return {folder.rpartition("/")[2].rpartition(".")[0]: folder for folder in folders}


def commit_once(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Return the committed directory for ``name``, writing it only if no commit exists yet."""
    return committed_folders(spark, parent).get(name) or commit_folder(
        spark, parent, name, write
    )
