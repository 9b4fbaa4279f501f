"""Arrays of numbers in DataFrame columns as numpy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; an empty one counts as such."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return F.coalesce(~odd, F.lit(False))


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """Schema of ``df`` with more columns, given by name and type."""
    return StructType([*df.schema, *(StructField(name, StructType.fromDDL(f"x {kind}")[0].dataType) for name, kind in kinds.items())])


def width_of(df: DataFrame, vector_col: str) -> int:
    """Length of the longest vector; 0 for an empty table."""
    return df.agg(F.max(F.size(vector_col))).first()[0] or 0


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64) -> np.ndarray:
    """One row per vector of a list column without nulls; shorter vectors are padded with zeros."""
    lengths = np.asarray(pc.list_value_length(vectors), np.int64)
    values = np.asarray(pc.list_flatten(vectors)).astype(dtype)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out
