"""Pieces that the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(col: str) -> Column:
    """Whether a vector is there, has components, and none of them is null, NaN or infinite."""
    usable = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(col).isNotNull() & (F.size(col) > 0) & usable


def drawn(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows drawn by the hash ``key``, the same on every run; all of a smaller table."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(key, F.lit(1 << 30)) < int((1 << 30) * rows / total))


def matrix(lists: pa.Array) -> np.ndarray:
    """Arrow lists as rows of doubles, shorter ones filled up with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1; rows of zeros stay. Scaled first, so that squares neither overflow nor vanish."""
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)), 1)
