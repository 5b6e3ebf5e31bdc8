"""Scratch folders for intermediate results, on storage shared by all executors.

An intermediate result is deleted when it is released, when the ``scratch_scope`` it was saved in exits, or at the
latest on application shutdown. Only folders created by this module during the current run are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratinglake.sources.folders import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratinglake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the cluster's shared folder."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class _IntermediateResult:
    """A DataFrame materialized to its own scratch folder."""

    def __init__(self, rows: DataFrame, scope: Scope | None) -> None:
        spark = rows.sparkSession
        folder = new_folder(spark, "step")
        self._file_system, self._path = hadoop_path(spark, folder)
        if scope is not None:
            scope.steps.append(self)
        rows.write.parquet(folder)
        self._file_system.deleteOnExit(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(folder)

    def free(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class Scratch:
    """A store of intermediate results, written as Parquet to truncate lineage and survive executor loss.

    Results belong to the scope that was active when the ``Scratch`` was created.
    """

    def __init__(self) -> None:
        self._scope = _current_scope.get()
        self._steps: dict[int, _IntermediateResult] = {}

    def save(self, rows: DataFrame) -> DataFrame:
        result = _IntermediateResult(rows, self._scope)
        self._steps[id(result.rows)] = result
        return result.rows

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of ``save`` results that are no longer needed. Other DataFrames are ignored."""
        for df in dfs:
            if id(df) in self._steps:
                self._steps.pop(id(df)).free()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, so plans that reuse it compute it only once."""
    return _IntermediateResult(rows, _current_scope.get()).rows


class Scope:
    """The intermediate results of one job, operator or micro-batch."""

    def __init__(self, outer: Scope | None) -> None:
        self.outer = outer
        self.steps: list[_IntermediateResult] = []

    def export(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the outer scope, so the result remains available after this scope exits."""
        return _IntermediateResult(rows, self.outer).rows


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the intermediate results saved inside the block on exit, even if an exception is raised."""
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for result in scope.steps:
            result.free()
