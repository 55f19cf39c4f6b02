"""Helpers for running NumPy code on Arrow batches on the executors, in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import get_application_folder

MAX_SLICE_SIZE = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(2 * MAX_SLICE_SIZE))
    _distribute_package(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a string, binary or array column. The column must not contain nulls."""
    prepare_workers(SparkSession.active())

    def apply_in_slices(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(array[row_slice]) for row_slice in iter_slices(array)]
            or [func(array)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(column)


def iter_slices(array: pa.Array, size: int = MAX_SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about `size` bytes or list elements each. An oversized row is never split."""
    offsets, start = _get_offsets(array), 0
    while start < len(array):
        stop = min(len(array), int(np.searchsorted(offsets, offsets[start] + size)))
        yield slice(start, stop)
        start = stop


def flatten_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    offsets = _get_offsets(array)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of numeric lists, with offsets as in `flatten_bytes`."""
    offsets = _get_offsets(array)
    return array.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _get_offsets(array: pa.Array) -> np.ndarray:
    if not len(array):
        return np.zeros(1, np.int64)
    dtype = np.int64 if str(array.type).startswith("large_") else np.int32
    return np.frombuffer(array.buffers()[1], dtype, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(tallyhouse.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = get_application_folder(SparkSession.active())
    name = f"tallyhouse-{uuid4().hex}.zip"
    Folder(context, folder).add_bytes(name, archive.getvalue())
    context.addPyFile(f"{folder}/{name}")
