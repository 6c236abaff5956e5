"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sums over products of integer components must stay below this to be exact.
EXACT = 2 ** 63


def is_finite(vector: Column) -> Column:
    """True for a vector that isn't null and has only finite components."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                                    & (F.abs(x) != F.lit(float("inf")))), F.lit(False))


def quantise(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null unless all components are finite."""
    return F.when(is_finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def check_exact(width: int, *largest: int) -> None:
    """Raise an error where sums of ``width`` products of such components could overflow."""
    product = width
    for x in largest:
        product *= abs(int(x))
    if product >= EXACT:
        raise ValueError(f"components of up to {max(map(abs, largest))} are too large for exact 64-bit scores")


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    if len(values) == len(flat) * width:
        return values.reshape(len(flat), width)
    offsets = flat.offsets.to_numpy()
    lengths = np.diff(offsets)
    out = np.zeros((len(flat), width), kind)
    out[np.repeat(np.arange(len(flat)), lengths),
        np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out
