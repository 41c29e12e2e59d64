"""Counting hashed features of a whole corpus in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICES = 1 << 10


def counted(rows: DataFrame, buckets: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often each number below ``size`` (a multiple of 1,024) occurs in what ``buckets`` gives for all batches of ``rows``.

    Each task adds up its own counts first. Slices of the table are then summed over the
    tasks as they stream by, and the driver receives the one finished table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for numbers in buckets(batch):
                total += np.bincount(numbers, minlength=size)
        parts = total.reshape(_SLICES, -1)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    out = np.zeros((_SLICES, size // _SLICES), dtype=np.int64)
    for row in rows.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return out.ravel()
