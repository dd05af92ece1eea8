"""Vectors turned to whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components beyond this count as this, which keeps every sum over a vector exact.
LARGEST = 1 << 22


def complete(vector: Column) -> Column:
    """Whether a vector is not null and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def whole_rows(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """floor(``scale`` * x) of each component x, a row for each vector of ``width`` components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(scale * values), -LARGEST, LARGEST)
