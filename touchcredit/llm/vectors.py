"""Tables of vectors as integer matrices, shared by the vector operators.

Components are scaled and rounded down to integers, so sums and squared distances are
exact and don't depend on the order in which rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 1024
# Beyond this, a squared distance of a few hundred components may not fit 64 bits.
_LARGEST = 2**27


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def integers(vectors: pa.Array | np.ndarray, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows of ``floor(1024 * x)``. A component of 131,072
    or more, whose distances might not fit, is an error."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else np.asarray(vectors)
    scaled = np.floor(flat.astype(np.float64) * SCALE).reshape(-1, size)
    if len(scaled) and np.abs(scaled).max() > _LARGEST:
        raise ValueError(f"a vector has components beyond {_LARGEST // SCALE}")
    return scaled.astype(np.int64)


def column(table: pa.RecordBatch, name: str) -> pa.Array:
    return table.column(table.schema.get_field_index(name))


def filled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch for batch in batches if batch.num_rows)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job made itself and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def summed_by_slot(partial: DataFrame, size: int) -> dict[int, tuple[int, np.ndarray]]:
    """Rows ``slot, n, sums`` of all tasks as one count and component sum per slot. There are
    as many slots as centroids or codebook entries, so they fit the driver."""
    sums = [F.sum(F.col("sums")[i]) for i in range(size)]
    rows = partial.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*sums).alias("sums")).collect()
    return {r.slot: (r.n, np.array(r.sums, np.int64)) for r in rows}
