"""Quantise embeddings to integer-valued vectors and compute their exact inner products."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, raise_error, transform, when

# Doubles represent every integer up to this limit exactly, and every double above it is an integer.
EXACT_DOUBLE_LIMIT = 2.0**52
# Scores that overflow a long are clamped to plus or minus this value.
OVERFLOW_SENTINEL = (1 << 63) - 1


def is_finite(embedding: Column) -> Column:
    """Check that all components are finite; null if the vector or a component is null. Spark orders NaN above infinity."""
    return forall(embedding, lambda x: F.abs(x) < float("inf"))


def quantise_vector(embedding: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component. Results stay doubles, which represent them exactly at any magnitude."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(
            F.abs(scaled) < EXACT_DOUBLE_LIMIT, floor(scaled).cast("double")
        ).otherwise(scaled)

    return transform(embedding, quantise_component)


def check_score_overflow(score: Column) -> Column:
    """Return the score of an output row, failing the job if it is the overflow sentinel."""
    message = "an inner product that belongs in the result doesn't fit 64 bits; use a smaller scale"
    return when(F.abs(score) < OVERFLOW_SENTINEL, score).otherwise(raise_error(message))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert Arrow lists to a zero-padded matrix of doubles, optionally with exactly ``width`` columns.

    Truncation assumes that components beyond ``width`` would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of every query-point pair, using Python integers where doubles could lose precision."""
    query_norms = np.linalg.norm(queries, axis=1)
    point_norms = np.linalg.norm(points, axis=1)
    if query_norms.max(initial=0) * point_norms.max(initial=0) < EXACT_DOUBLE_LIMIT:
        return (queries @ points.T).astype(np.int64)
    is_exact = np.outer(query_norms, point_norms) < EXACT_DOUBLE_LIMIT
    scores = np.where(is_exact, queries @ points.T, 0).astype(np.int64)
    for query_index, point_index in zip(*np.nonzero(~is_exact)):
        score = sum(
            int(a) * int(b)
            for a, b in zip(queries[query_index].tolist(), points[point_index].tolist())
        )
        scores[query_index, point_index] = max(
            -OVERFLOW_SENTINEL, min(score, OVERFLOW_SENTINEL)
        )
    return scores
