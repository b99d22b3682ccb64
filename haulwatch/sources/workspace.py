"""Intermediate storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from haulwatch.session import session_options
from haulwatch.sources.files import Folder
from haulwatch.sources.tables import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not needed after materialization, so clean them up to free executor disk space.
SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materialiser = Callable[[DataFrame], DataFrame]

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    A single-machine session without one gets a temporary folder that lasts as long as the process.
    On a cluster such a folder would differ from host to host, so there the setting is required.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="haulwatch-", ignore_cleanup_errors=True)


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in shared storage."""
    app_dir = f"{get_shared_folder(spark)}/haulwatch-{spark.sparkContext.applicationId}"
    return f"{_job_folder.get() or app_dir}/{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def released_storage(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block.

    Results are read lazily from these tables, so write or collect them inside the block.
    """
    folder = Folder(spark, new_workspace_path(spark, "job"))
    token = _job_folder.set(folder.path)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()


def materialized(rows: DataFrame) -> DataFrame:
    """Write `rows` to a table in the shared directory and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for later steps.
    """
    return _materialise(rows, new_workspace_path(rows.sparkSession, "step"))


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `materialized` whose tables are deleted on exit."""
    folder = Folder(spark, new_workspace_path(spark, "interim"))
    step_counter = count()
    try:
        yield lambda rows: _materialise(
            rows, f"{folder.path}/step_{next(step_counter)}"
        )
    finally:
        folder.remove()


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    with session_options(rows.sparkSession, SHUFFLE_CLEANUP_OPTIONS):
        write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed.

    Unlike `materialized`, this leaves no files behind, so it is suitable for every micro-batch.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
