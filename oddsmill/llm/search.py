"""Exact top-k maximum inner product search using a pivot-distance index (iDistance; Jagadish et al., 2005)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from oddsmill.llm.vectors import (
    OVERFLOW_SENTINEL,
    to_matrix,
    check_score_overflow,
    inner_products,
    is_finite,
    quantise_vector,
)
from oddsmill.operators.skew import (
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.sources.staging import prepare_checkpoint_dir

# Pivots are fitted on a sample. They only affect pruning efficiency, never query results.
PIVOT_SAMPLE_SIZE = 8192
MAX_PIVOTS = 1024
KMEANS_ITERATIONS = 5

ANNULI_PER_SEGMENT = 8
QUERIES_PER_BATCH = 1024
# Relative tolerance for widening distance bounds, so that rounding errors never exclude a vector.
FLOAT_TOLERANCE = 1e-6

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = quantise(embeddings.filter(col("vec_id") % 20 == 0)).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_top_k_matches(quantise(embeddings), queries, k=20)


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` to a ``vector`` of ``floor(scale * x)`` values, so that scores are exact.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by
    ``vec_id``, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(quantise_vector(col("embedding"), scale)).alias("vector"))
    )


def find_top_k_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 20, segment_size: int = 2048
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have unique ids and an integer-valued ``vector``, as produced by ``quantise``. Vectors are keyed
    by nearest pivot, sorted by distance to it, and split into segments of ``segment_size``, even when many are equal.
    Each query first scans the innermost segment of its nearest pivot and uses the k-th score as a lower bound. By the
    triangle inequality, better matches can only lie within a certain distance range of each pivot. Only segments that
    overlap those ranges are scanned, and the bounds tighten after each annulus.

    A query never matches the vector with its own id, and ties are broken by the smaller id. All vectors are returned if
    there are fewer than ``k``. Shorter vectors are zero-padded. If either input is empty, the result is empty.
    Scores are exact for vectors of any magnitude, and the job fails only if a returned score would overflow a long.
    """
    spark = vectors.sparkSession
    prepare_checkpoint_dir(spark)
    observation = Observation()
    vectors = (
        vectors.select("vec_id", "vector")
        .observe(
            observation,
            count("*").alias("vectors"),
            F.max(size("vector")).alias("width"),
        )
        .checkpoint()
    )
    n_vectors = observation.get["vectors"]
    n_dims = observation.get["width"]
    if not n_vectors:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )

    sample = (
        vectors.orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).toArrow()["vector"]
    )
    n_pivots = min(MAX_PIVOTS, math.ceil(n_vectors / segment_size))
    pivots = spark.sparkContext.broadcast(
        _fit_pivots(to_matrix(sample, n_dims), n_pivots)
    )

    def compute_index_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], n_dims)
            pivot_ids = _pairwise_distances(points, pivots.value).argmin(axis=1)
            distances = np.linalg.norm(points - pivots.value[pivot_ids], axis=1)
            norms = np.linalg.norm(points, axis=1)
            yield pa.record_batch(
                [batch[0], pivot_ids, distances, norms],
                ["id", "pivot", "distance", "length"],
            )

    # Sort only the keys, then join the vectors back in.
    key_schema = "id bigint, pivot bigint, distance double, length double"
    keys = (
        vectors.mapInArrow(compute_index_keys, key_schema)
        .withColumnRenamed("id", "vec_id")
        .checkpoint()
    )
    index = (
        with_running_aggregates(
            keys, ["pivot"], ["distance", "vec_id"], place=Running(F.sum, lit(1))
        )
        .withColumn("segment", floor((col("place") - 1) / segment_size))
        .join(vectors, "vec_id")
        .checkpoint()
    )
    segment_stats = materialize_lookup(
        index.groupBy("pivot", "segment").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("length").alias("longest"),
        )
    )
    max_norms = np.zeros(n_pivots)
    for pivot, norm in (
        segment_stats.rows.groupBy("pivot").agg(F.max("longest")).collect()
    ):
        max_norms[pivot] = norm

    def search_segments(probes: DataFrame) -> DataFrame:
        """Return the top matches per query-segment pair, replicating a segment per ``QUERIES_PER_BATCH`` queries."""
        join_keys = ["pivot", "segment"]
        replica_counts = materialize_lookup(
            probes.groupBy(*join_keys).agg(
                ceil(count("*") / QUERIES_PER_BATCH).alias("n_copies")
            )
        )
        salted_queries = lookup_join(probes, replica_counts, join_keys, "inner").select(
            *join_keys,
            pmod(xxhash64("query_id"), "n_copies").alias("copy"),
            "query_id",
            "vector",
            "floor",
        )
        # Alias the columns to avoid self-join ambiguity, since the query side also derives from the index.
        replicated_segments = lookup_join(
            index, replica_counts, join_keys, "inner"
        ).select(
            *(col(name).alias(name) for name in index.columns),
            explode(sequence(lit(0), col("n_copies") - 1)).alias("copy"),
        )
        return (
            salted_queries.groupBy(*join_keys, "copy")
            .cogroup(replicated_segments.groupBy(*join_keys, "copy"))
            .applyInArrow(
                lambda key, query_batch, segment: _scan_segment(
                    query_batch, segment, pivots.value[key[0].as_py()], k
                ),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )

    min_long = lit(np.iinfo(np.int64).min)
    queries = queries.select("query_id", "vector")
    initial_probes = (
        queries.mapInArrow(compute_index_keys, key_schema)
        .withColumnRenamed("id", "query_id")
        .join(queries, "query_id")
        .select(
            "query_id",
            "vector",
            "pivot",
            lit(0).cast("bigint").alias("segment"),
            min_long.alias("floor"),
        )
        .checkpoint()
    )
    initial_matches = search_segments(initial_probes).checkpoint()
    min_scores = initial_matches.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("kth_score")
    )

    def add_distance_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), QUERIES_PER_BATCH):
                chunk = batch.slice(offset, QUERIES_PER_BATCH)
                points = to_matrix(chunk["vector"], n_dims)
                lower, upper = _compute_distance_bounds(
                    points, chunk["floor"].to_numpy(), pivots.value, max_norms
                )
                row, pivot = np.nonzero(lower <= upper)
                bounds = pa.StructArray.from_arrays(
                    [pivot, lower[row, pivot], upper[row, pivot]],
                    ["pivot", "near", "far"],
                )
                list_offsets = np.searchsorted(row, np.arange(len(chunk) + 1))
                yield chunk.append_column(
                    "rings", pa.ListArray.from_arrays(list_offsets, bounds)
                )

    query_bounds = (
        initial_probes.join(min_scores, "query_id", "left")
        .select(
            "query_id",
            "vector",
            col("pivot").alias("home"),
            coalesce("kth_score", "floor").alias("floor"),
        )
        .mapInArrow(
            add_distance_bounds,
            "query_id bigint, vector array<double>, home bigint, floor bigint, "
            "rings array<struct<pivot: bigint, near: double, far: double>>",
        )
        .checkpoint()
        .select("query_id", "vector", "home", "floor", inline("rings"))
    )
    remaining_probes = (
        lookup_join(query_bounds, segment_stats, ["pivot"], "inner")
        .filter((col("outer") >= col("near")) & (col("inner") <= col("far")))
        .filter((col("pivot") != col("home")) | (col("segment") > 0))
    )
    # Spark limits each task's rows to the top k per query before shuffling them for this window.
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.unionByName(search_segments(remaining_probes))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .withColumn("score", check_score_overflow(col("score")))
    )


def _scan_segment(
    query_batch: pa.Table, segment: pa.Table, pivot: np.ndarray, k: int
) -> pa.Table:
    """Find each query's top ``k`` matches in a segment, scanning annuli outwards and pruning by distance bounds."""
    segment = segment.sort_by("place")
    queries = to_matrix(query_batch["vector"], len(pivot))
    points = to_matrix(segment["vector"], len(pivot))
    query_ids = query_batch["query_id"].to_numpy()
    min_scores = query_batch["floor"].to_numpy()
    vec_ids, distances, norms = (
        segment[name].to_numpy() for name in ("vec_id", "distance", "length")
    )

    top_scores = np.repeat(min_scores[:, None], k, axis=1)
    candidates = []
    for annulus in np.array_split(
        np.arange(len(points)), min(ANNULI_PER_SEGMENT, len(points))
    ):
        lower, upper = _compute_distance_bounds(
            queries, top_scores[:, 0], pivot[None], norms[annulus].max()
        )
        active = np.flatnonzero(
            (lower <= distances[annulus[-1]]) & (upper >= distances[annulus[0]])
        )
        scores = inner_products(queries[active], points[annulus])
        ids_differ = query_ids[active, None] != vec_ids[annulus]
        scores[~ids_differ] = np.iinfo(np.int64).min
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], scores]), -k, axis=1
        )[:, -k:]
        row, column = np.nonzero(ids_differ & (scores >= top_scores[active, :1]))
        candidates.append((active[row], vec_ids[annulus[column]], scores[row, column]))

    query_idx, vec_id, score = map(np.concatenate, zip(*candidates))
    order = np.lexsort((vec_id, -score, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": vec_id[top_idx],
            "score": score[top_idx],
        }
    )


def _compute_distance_bounds(
    queries: np.ndarray,
    min_scores: np.ndarray,
    pivots: np.ndarray,
    max_norms: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query and pivot, return the range of pivot distances where a vector can meet the query's minimum score.

    Since |q - x|^2 = |q|^2 + |x|^2 - 2 dot(q, x), such a vector lies within a known radius of the query. Its distance
    from the pivot p also has a lower bound implied by dot(q, x) <= dot(q, p) + |q| |x - p|.
    """
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    min_scores = np.where(min_scores > -OVERFLOW_SENTINEL, min_scores, -np.inf)[:, None]
    radius = np.sqrt(np.maximum(query_norms**2 + max_norms**2 - 2 * min_scores, 0))
    distances = _pairwise_distances(queries, pivots)
    lower = np.maximum(
        distances - radius,
        (min_scores - queries @ pivots.T) / np.maximum(query_norms, 1),
    )
    tolerance = FLOAT_TOLERANCE * (
        query_norms + max_norms + np.linalg.norm(pivots, axis=1) + 1
    )
    return lower - tolerance, distances + radius + tolerance


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, initialised from the first points of a shuffled sample."""
    pivots = sample[:n_pivots].copy()
    for _ in range(KMEANS_ITERATIONS):
        pivot_ids = _pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(pivot_ids):
            pivots[pivot] = sample[pivot_ids == pivot].mean(axis=0)
    return pivots
