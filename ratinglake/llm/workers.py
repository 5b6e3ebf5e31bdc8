"""Utilities for pipeline steps that run Python on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ratinglake.scratch import new_folder
from ratinglake.sources.folders import hadoop_path

# Intermediate arrays are about 20x the size of the input text, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_SHIP_PACKAGE_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES // 2)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors via the shared directory."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        fs, path = hadoop_path(spark, f"{new_folder(spark, 'code')}/{_ARCHIVE}")
        output = fs.create(path)
        try:
            output.write(buffer.getvalue())
        finally:
            output.close()
        fs.deleteOnExit(path.getParent())
        sc.addPyFile(fs.makeQualified(path).toString())


def iter_byte_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``SLICE_BYTES`` each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + SLICE_BYTES, side="right")),
        )
        yield slice(start, stop)
        start = stop
