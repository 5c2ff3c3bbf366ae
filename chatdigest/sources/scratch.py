"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chatdigest.session import default_settings
from chatdigest.sources import files
from chatdigest.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not read again once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_path:
        return shared_path
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    # In local mode, executors are driver threads. Only subdirectories are created here, and they are cleaned up.
    return f"file:{tempfile.gettempdir()}"


def create_workspace(spark: SparkSession) -> str:
    """Return a new shared directory that lasts until the enclosing :func:`scratch_scope` or the application ends."""
    if scope_path := _scope.get():
        return f"{scope_path}/{uuid.uuid4().hex}"
    return files.make_session_folder(spark, get_shared_folder(spark), "chatdigest")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit, for jobs that write their result elsewhere."""
    with files.staging_folder(spark, get_shared_folder(spark)) as scope_path:
        token = _scope.set(scope_path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a table in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike caching, it gives downstream plans
    accurate size statistics and column pruning.
    """
    return _write_scratch_table(rows, create_workspace(rows.sparkSession))


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its other intermediate tables."""

    @functools.wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        workspace = create_workspace(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _write_scratch_table(job(rows, *args, **kwargs), workspace)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_scratch_table(rows: DataFrame, workspace: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(rows, f"{workspace}/rows")
