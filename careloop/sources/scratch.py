"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer accurate
size statistics for choosing a join strategy.
"""

import atexit
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from careloop.sources.files import Location, ManagedFolder

_run_folders: dict[str, str] = {}
_single_machine_root: str | None = None
_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def set_local_scratch_root(folder: str) -> None:
    """Name the scratch folder for local sessions that have no ``spark.checkpoint.dir``. Clusters never use it."""
    global _single_machine_root
    _single_machine_root = folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may use its warehouse instead."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _single_machine_root or spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path that is cleaned up when the process or the enclosing :func:`scratch_scope` exits."""
    return (_scope.get() or _get_run_folder(spark)) / uuid4().hex


def resolve_output_location(spark: SparkSession, output_path: str | None) -> Location:
    """Return the job's output location, or a scratch location for a dry run with no output path."""
    return (
        new_scratch_location(spark)
        if output_path is None
        else Location(spark, output_path)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, so it is computed only once."""
    return _write_and_reload(df, new_scratch_location(df.sparkSession))


class IterationScratch:
    """Scratch space for a loop in which each iteration depends only on the previous iteration's table."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and delete the previous iteration's table."""
        prev_dir, self._folder = self._folder, ManagedFolder(
            _scope.get() or _get_run_folder(df.sparkSession), "pass"
        )
        materialized_df = _write_and_reload(df, self._folder / "rows")
        if prev_dir:
            prev_dir.remove()
        return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Streaming jobs must do this after each micro-batch."""
    scope_dir = ManagedFolder(_get_run_folder(spark), "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def _write_and_reload(df: DataFrame, location: Location) -> DataFrame:
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def _get_run_folder(spark: SparkSession) -> Location:
    root = get_scratch_root(spark)
    if root not in _run_folders:
        run_dir = ManagedFolder(Location(spark, root), "careloop")
        atexit.register(_remove_at_exit, run_dir)
        _run_folders[root] = run_dir.path
    return Location(spark, _run_folders[root])


def _remove_at_exit(folder: ManagedFolder) -> None:
    # The JVM may have already shut down.
    with suppress(Py4JError, OSError):
        folder.remove()
