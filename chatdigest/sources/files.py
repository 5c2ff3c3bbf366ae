"""File system operations missing from the DataFrame API. They work on any Hadoop file system URI."""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, since fetching them individually costs several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to a path that doesn't exist yet, creating the target's parents."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, hidden from Spark's readers and deleted on exit."""
    path = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def write_once(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Call ``write`` on a staging directory, then commit it to ``target`` with one atomic rename.

    The write is skipped if the target exists, which makes job and micro-batch retries idempotent.
    Returns whether the target was written.
    """
    if exists(spark, target):
        logger.info("%s exists and is left as it is", target)
        return False
    with staging_folder(spark, posixpath.dirname(target.rstrip("/"))) as staging_path:
        write(staging_path)
        move(spark, staging_path, target)
    return True


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
