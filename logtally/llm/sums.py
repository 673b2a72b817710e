"""Fixed-size arrays summed over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STEP = 1 << 14


def summed(rows: DataFrame, shape: tuple[int, ...], fill: Callable[[np.ndarray, pa.Array], None], blocks: int = 1) -> np.ndarray:
    """Sum an array of fixed ``shape`` over all partitions.

    ``fill`` adds a piece of the only column of ``rows`` to its partition's array.  The
    partitions' arrays are added up in ``blocks`` tasks side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, used = np.zeros(shape, np.float64), False
        for batch in batches:
            for at in range(0, len(batch), STEP):
                fill(out, batch.column(0).slice(at, STEP))
                used = True
        if used:
            parts = [part.astype(np.float32).tobytes() for part in np.split(out.ravel(), blocks)]
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(parts, pa.binary())], ["block", "part"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.float32).astype(np.float64) for part in table["part"])
        return pa.table({"block": table["block"][:1], "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "block int, part binary"
    whole = np.zeros((blocks, int(np.prod(shape)) // blocks), np.float32)
    for row in rows.mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).collect():
        whole[row["block"]] = np.frombuffer(row["part"], np.float32)
    return whole.reshape(shape)
