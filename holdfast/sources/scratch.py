"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever a job reads more than once is written there. Unlike a cache, a written table outlives lost
executors, holds no memory, and lets each reader scan only the columns it needs.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.folders import create_temporary_folder, temporary_folder
from holdfast.sources.tables import write_table

_PREFIX = "holdfast"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_SETUP_LOCK = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured on a cluster. In local mode it defaults to the ``SparkFiles`` root
    directory, which is under ``spark.local.dir`` and is deleted when Spark stops.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(SparkFiles.getRootDirectory())
        return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this block or decorated function on exit.

    Data needed afterwards must be collected or written under :func:`create_application_folder`.
    """
    with ExitStack() as cleanup_stack:
        token = _SCOPE.set(cleanup_stack)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def create_application_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is retained until the application ends."""
    return create_temporary_folder(spark, get_checkpoint_folder(spark), _PREFIX)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the innermost :func:`scratch_scope` exits."""
    if (scope := _SCOPE.get()) is None:
        return create_application_folder(spark)
    return scope.enter_context(
        temporary_folder(spark, get_checkpoint_folder(spark), _PREFIX)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table and return that table."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession)}/table")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()
