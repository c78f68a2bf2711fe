"""Embedding columns as packed numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def packed_vectors(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, str]:
    """``id``, ``size`` and ``vector`` (its packed numbers) of each row, the last null where
    the vector has no direction: null, empty, zero, or with null or non-finite components.
    Also the packed numbers' type, which is the column's own."""
    element = df.schema[vector_col].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, vectors = [], [], []
            for key, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = numbers.values.to_numpy(zero_copy_only=False).astype(kind) if numbers.is_valid else np.zeros(0, kind)
                ids.append(key)
                sizes.append(len(row))
                vectors.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(vectors, pa.binary())],
                                  ["id", "size", "vector"])

    given = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return given.mapInArrow(packed, "id long, size int, vector binary"), kind


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, str]:
    """The rows of ``packed_vectors`` whose vector has a direction."""
    packed, kind = packed_vectors(df, id_col, vector_col)
    return packed.where("vector is not null"), kind


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """The packed vectors of a column, all of one size, as rows in double precision."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(float)


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
