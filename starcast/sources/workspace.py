"""Scratch folders and default output locations for jobs."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

from starcast.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder that all executors can access and that survives executor loss.

    The folder is configured by ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if provided, otherwise a unique folder path named after the job."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder for an intermediate table.

    Unless deleted earlier, it is cleaned up when the enclosing :func:`scratch_scope` exits, or when the
    application ends if no scope is active.
    """
    parent = _scope.get() or _get_session_scratch_folder(
        spark, get_shared_folder(spark)
    )
    return TemporaryFolder(spark, parent.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within this context on exit."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@lru_cache
def _get_session_scratch_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
