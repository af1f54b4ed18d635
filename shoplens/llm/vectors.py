"""Helpers for tables of vectors: usable rows, matrices of Arrow columns, sums over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaled_vectors(rows: DataFrame, vector: str, scale: int, offset: int = 0,
                   most: float = 2.0 ** 53) -> DataFrame:
    """``rows`` whose ``vector`` is usable, with its entries as whole numbers: ``floor(scale *
    entry) + offset``.

    A vector is unusable if it is null, has an entry that is null, not finite or, scaled, ``most`` or
    more in size, or is not of the length that most vectors have (of equally frequent lengths, the
    smallest)."""
    fits = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (
        F.abs(x.cast("double") * scale) < most))
    usable = rows.where(fits)
    length = usable.select(F.mode(F.size(vector), True)).first()[0] or 0
    return usable.where(F.size(vector) == length).withColumn(vector, F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("bigint")))


def matrix(lists: pa.Array) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as rows of a matrix."""
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over matrices that hold all rows of the one column of ``vectors``.

    Every task adds up its own rows, so what moves is as large as the sum, not as the table; the
    sum reaches the driver. ``kind`` is its Spark type, bigint or double. No rows: no entries."""

    def task(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(matrix(batch.column(0)))
                total = more if total is None else total + more
        if total is not None:
            flat = pa.array(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), flat], ["place", "value"])

    cells = vectors.mapInArrow(task, f"place bigint, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow().sort_by("place")
    return cells["value"].to_numpy()
