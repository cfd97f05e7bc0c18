"""Numpy arrays in table columns, and sums of arrays over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.token_files import binary_rows


def fixed_rows(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    values = np.ascontiguousarray(values)
    return binary_rows(np.arange(len(values) + 1) * values.shape[1] * values.itemsize, values)


def matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The rows of ``fixed_rows`` as one matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sums of ``value`` by ``at``, a place below ``size``: integers that
    every task found on its own, added up by Spark."""
    found = np.zeros(size, np.int64)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        found[at] = value
    return found
