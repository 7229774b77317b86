"""Materialized intermediate results that survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import is_local
from crashlens.sources.filesystem import resolve_path

_current_scope: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else the working folder of the session's default file system."""
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    filesystem, path = resolve_path(
        spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )
    if filesystem.getScheme() == "file" and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return path.toString()


def create_temp_folder(spark: SparkSession) -> str:
    """Create a unique folder under the scratch root. It is deleted when the application exits."""
    folder = f"{get_scratch_root(spark).rstrip('/')}/crashlens-{uuid.uuid4().hex}"
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = create_temp_folder(spark)
    if (scope_folders := _current_scope.get()) is not None:
        scope_folders.append((spark, folder))
    return folder


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed once and its lineage is truncated.

    The table is deleted when the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    return _write_and_read(rows, _create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created within the block or decorated job."""
    scope_folders = []
    token = _current_scope.set(scope_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for spark, folder in scope_folders:
            filesystem, path = resolve_path(spark, folder)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@contextmanager
def lasting_result(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` and yield a function that materializes one result to outlive the scope."""
    folder = _create_scratch_folder(spark)
    with scratch_scope():
        yield lambda rows: _write_and_read(rows, folder)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with lasting_result(rows.sparkSession) as materialize_result:
            return materialize_result(operator(rows, *args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
