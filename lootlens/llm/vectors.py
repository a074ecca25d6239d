"""Validate and normalize embeddings for double-precision cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from lootlens.llm.batches import Batches

_ROWS_PER_CHUNK = 2048


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``length`` (its dimension) for the valid rows of ``embeddings(vec_id, embedding)``.

    Null IDs are dropped, as are vectors that are null, empty or all zero, or contain a null or non-finite component.
    Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.select(
            col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
        )
        .filter(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def split_by_dimension(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with the same vector dimension, each with its unit vectors from :func:`normalize_vectors`."""
    for batch in batches:
        dimensions = batch["length"].to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            for start in range(0, len(rows), _ROWS_PER_CHUNK):
                chunk = rows[start : start + _ROWS_PER_CHUNK]
                yield chunk, normalize_vectors(chunk["vector"])


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors, so that dot products between rows are cosine similarities."""
    matrix = to_scaled_matrix(vectors)
    return matrix / l2_norms(matrix)[:, None]
