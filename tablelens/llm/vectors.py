"""Embedding columns as integer arrays, and sums over all rows that no rounding touches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 40


def vector_column(name: str) -> Column:
    """The column ``name`` as vectors of doubles, ready for ``scaled_vectors``."""
    return F.col(f"`{name}`").cast("array<double>").alias("vector")


def scaled_vectors(vectors: pa.Array, dims: int, scale: int, largest: int = LARGEST) -> tuple[np.ndarray, np.ndarray]:
    """Places of the whole vectors in ``vectors``, and ``floor(scale * entry)`` of their entries.

    A whole vector has ``dims`` entries, none null, NaN or infinite.  Results beyond
    ``largest`` in either direction are held there.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dims)
    entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    whole = np.isfinite(entries).all(axis=1)
    with np.errstate(over="ignore"):
        return rows[whole], np.clip(np.floor(scale * entries[whole]), -largest, largest).astype(np.int64)


def decimals(values: np.ndarray) -> pa.Array:
    """Integers, of Python or NumPy, as decimals of 38 digits; null where they need more."""
    if values.dtype != object:
        return pa.array(values).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(v) if abs(v) < 10**38 else None for v in values.tolist()], pa.decimal128(38, 0))


def summed(rows: DataFrame, size: int, fold: Callable[[pa.RecordBatch], np.ndarray]) -> list:
    """The sum over all rows of the ``size`` numbers that ``fold`` gives for a batch.

    Tasks add up their own batches and Spark adds the tasks, so the Spark driver
    receives ``size`` numbers for any table.  Integers are summed exactly.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + fold(batch).astype(object)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), decimals(total)], ["slot", "value"])

    sums = rows.mapInArrow(work, "slot int, value decimal(38,0)").groupBy("slot").agg(F.sum("value").alias("value")).collect()
    out = [0] * size
    for slot, value in sums:
        out[slot] = int(value)
    return out
