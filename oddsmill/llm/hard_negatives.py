"""Mine hard negatives for contrastive training with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Rows are hash-partitioned into blocks, each indexed by one sorted list per dimension. Every batch of anchors searches
every block. An anchor scans each list from the top or bottom, depending on the sign of its component in that
dimension, scores the rows it finds, and stops once no unseen row could enter the top k of any of its score windows.
"""

import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from oddsmill.llm.vectors import (
    EXACT_DOUBLE_LIMIT,
    OVERFLOW_SENTINEL,
    to_matrix,
    check_score_overflow,
    inner_products,
    is_finite,
    quantise_vector,
)
from oddsmill.sources.staging import prepare_checkpoint_dir

# Number of rows scored at a time against a batch of anchors.
ROWS_PER_BATCH = 512

HARD_NEGATIVES_SQL = """
WITH items AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
           [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_same,
           list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM items a JOIN items b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    FROM scores WHERE is_same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON n.anchor_id = p.anchor_id AND NOT n.is_same
WHERE 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine 3 hard negatives for each of 5 positives of every 50th embedding, shifting every 7th label to add noise."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vec_id = col("vec_id")
    label = col("label").cast("bigint")
    noisy_label = when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    return mine_hard_negatives(
        embeddings, is_anchor=vec_id % 50 == 0, label=noisy_label
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    label: Column | None = None,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_size: int = 8192,
    batch_size: int = 1024,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triples with the negative's ``rank`` and both scores.

    Scores are exact inner products of ``floor(scale * embedding)``, ranked in descending order with ties broken by the
    smaller ``vec_id``. An anchor's positives are the top-scoring other rows with the same integer ``label``. For each
    positive, the negatives are the top-scoring rows with a different label that fall within ``percent_range``
    (inclusive) of its score. If too few rows qualify, all are returned. A positive scoring below zero has no negatives.

    Rows with a null id, label or embedding, or a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the lowest by label and vector. Shorter vectors are zero-padded. Large values are scored exactly, and
    the job fails only if a positive's score overflows a long. Other columns are ignored, and empty input produces
    empty output.
    """
    prepare_checkpoint_dir(embeddings.sparkSession)
    label = (col("label") if label is None else label).cast("bigint")
    item = struct(
        label.alias("label"),
        quantise_vector(col("embedding"), scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    item_metrics = Observation()
    items = (
        embeddings.filter(
            col("vec_id").isNotNull() & label.isNotNull() & is_finite(col("embedding"))
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(item).alias("item"))
        .select("vec_id", "item.*")
        .observe(
            item_metrics,
            F.count("*").alias("rows"),
            count_if("is_anchor").alias("anchors"),
        )
        .checkpoint()
    )
    n_blocks = max(1, math.ceil(item_metrics.get["rows"] / block_size))
    n_batches = max(1, math.ceil(item_metrics.get["anchors"] / batch_size))
    blocks = (
        items.withColumn("block", pmod(xxhash64("vec_id"), n_blocks))
        .groupBy("block")
        .applyInArrow(_build_block_index, "block bigint, index binary")
        .checkpoint()
    )

    def find_top_k(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows for each of the anchors' ``windows`` by merging the per-block results."""

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

        batched_anchors = anchors.withColumn(
            "batch", pmod(xxhash64("anchor_id"), n_batches)
        )
        candidates = (
            batched_anchors.withColumn("block", explode_range(n_blocks))
            .groupBy("block", "batch")
            .cogroup(
                blocks.withColumn("batch", explode_range(n_batches)).groupBy(
                    "block", "batch"
                )
            )
            .applyInArrow(
                lambda batch, block: _search_block(batch, block, k, same_label),
                "anchor_id bigint, window_id bigint, vec_id bigint, score bigint",
            )
        )
        # Spark pushes the rank limit below the shuffle, so each task sends only its top k rows per window.
        rank_spec = Window.partitionBy("anchor_id", "window_id").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(rank_spec)).filter(
            col("rank") <= k
        )

    def make_score_window(window_id: Column, low: Column, high: Column) -> Column:
        return struct(
            window_id.alias("window_id"), low.alias("low"), high.alias("high")
        )

    anchors = items.filter(col("is_anchor")).select(
        col("vec_id").alias("anchor_id"), "label", "vector"
    )
    unbounded_window = make_score_window(
        col("anchor_id"), lit(-OVERFLOW_SENTINEL), lit(OVERFLOW_SENTINEL)
    )
    positives = (
        find_top_k(
            anchors.withColumn("windows", array(unbounded_window)),
            n_positives,
            same_label=True,
        )
        .select(
            "anchor_id",
            col("vec_id").alias("window_id"),
            check_score_overflow(col("score")).alias("positive_score"),
        )
        .checkpoint()
    )
    low, high = (
        col("positive_score").cast("decimal(19, 0)") * percent / 100
        for percent in percent_range
    )
    negative_window = make_score_window(
        col("window_id"), ceil(low).cast("bigint"), floor(high).cast("bigint")
    )
    windows_by_anchor = positives.groupBy("anchor_id").agg(
        collect_list(negative_window).alias("windows")
    )
    negatives = find_top_k(
        anchors.join(windows_by_anchor, "anchor_id"), n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "window_id"]).select(
        "anchor_id",
        col("window_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class SortedLists(NamedTuple):
    """A block of rows ordered by id, with a sorted index for each dimension."""

    vec_ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    lists: (
        np.ndarray
    )  # each column holds the row indices sorted ascending by that dimension

    @classmethod
    def of(
        cls, vec_ids: np.ndarray, labels: np.ndarray, points: np.ndarray
    ) -> "SortedLists":
        lists = np.argsort(points, axis=0, kind="stable").astype(
            np.min_scalar_type(len(points))
        )
        return cls(
            vec_ids,
            labels,
            points.astype(np.int16) if np.abs(points).max() < 1 << 15 else points,
            lists,
        )


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


class ScoreWindows(NamedTuple):
    """Inclusive score ranges, ordered by anchor index."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Matches(NamedTuple):
    window: np.ndarray
    row: np.ndarray
    score: np.ndarray


def threshold_search(
    block: SortedLists,
    anchors: Anchors,
    windows: ScoreWindows,
    k: int,
    same_label: bool,
) -> tuple[Matches, int]:
    """Return the block's top ``k`` rows for each score window and the number of scores computed.

    Anchors scan their lists in lockstep, doubling the depth each round, and each new row is scored against all active
    anchors. The values at the current depth give an upper bound on the score of any unseen row. A window is complete
    once this threshold is below its lower bound or its k-th score. The comparison is strict because a row with an equal
    score could still win the tie-break on id.
    """
    points = block.points.astype(float)
    n_rows = len(block.vec_ids)
    top_k, min_scores = Matches(*np.zeros((3, 0), np.int64)), windows.low.copy()
    is_seen = np.zeros(n_rows, bool)
    is_active = windows.low <= windows.high
    depth = n_scored = 0
    while is_active.any() and not is_seen.all():
        active_windows = np.flatnonzero(is_active)
        active_anchors, first_window, anchor_pos = np.unique(
            windows.anchor[active_windows], return_index=True, return_inverse=True
        )
        weights = anchors.points[active_anchors]

        # Sorted access. An all-zero anchor selects no list and scores every row equally, so it uses the first list.
        next_depth = min(2 * depth + 1, n_rows)
        highest = block.lists[::-1][depth:next_depth]
        lowest = block.lists[depth:next_depth]
        from_top = (weights > 0).any(axis=0)
        from_bottom = (weights < 0).any(axis=0)
        from_top[0] |= not weights.any()
        new_rows = np.union1d(highest[:, from_top], lowest[:, from_bottom])
        new_rows = new_rows[~is_seen[new_rows]]
        depth = next_depth
        is_seen[new_rows] = True

        # Random access.
        for start in range(0, len(new_rows), ROWS_PER_BATCH):
            rows = new_rows[start : start + ROWS_PER_BATCH].astype(np.int64)
            scores = inner_products(weights, points[rows])
            n_scored += scores.size
            is_candidate = (
                scores
                >= np.minimum.reduceat(min_scores[active_windows], first_window)[
                    :, None
                ]
            )
            is_candidate &= (
                anchors.labels[active_anchors, None] == block.labels[rows]
            ) == same_label
            is_candidate &= anchors.ids[active_anchors, None] != block.vec_ids[rows]
            window_pos, row_pos = np.nonzero(is_candidate[anchor_pos])
            matches = Matches(
                active_windows[window_pos],
                rows[row_pos],
                scores[anchor_pos[window_pos], row_pos],
            )
            in_range = (matches.score >= min_scores[matches.window]) & (
                matches.score <= windows.high[matches.window]
            )
            top_k = _keep_top_k(
                Matches(
                    *(np.append(old, new[in_range]) for old, new in zip(top_k, matches))
                ),
                k,
                min_scores,
            )

        dimensions = np.arange(points.shape[1])
        terms = weights * np.where(
            weights > 0, points[highest[-1], dimensions], points[lowest[-1], dimensions]
        )
        magnitudes = np.abs(terms).sum(axis=1)
        thresholds = terms.sum(axis=1) + np.where(
            magnitudes < EXACT_DOUBLE_LIMIT, 0, 1e-9 * magnitudes
        )
        is_active[active_windows] = ~(
            thresholds[anchor_pos] < min_scores[active_windows]
        )
    return top_k, n_scored


def _keep_top_k(matches: Matches, k: int, min_scores: np.ndarray) -> Matches:
    """Return the top ``k`` matches per window, updating ``min_scores`` in place to each full window's k-th score."""
    order = np.lexsort((matches.row, -matches.score, matches.window))
    ranks = np.arange(len(order)) - np.searchsorted(
        matches.window[order], matches.window[order]
    )
    kth_indices = order[ranks == k - 1]
    min_scores[matches.window[kth_indices]] = matches.score[kth_indices]
    return Matches(*(column[order[ranks < k]] for column in matches))


def _build_block_index(block: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    buffer = io.BytesIO()
    index = SortedLists.of(
        rows["vec_id"].to_numpy(), rows["label"].to_numpy(), to_matrix(rows["vector"])
    )
    np.savez(buffer, **index._asdict())
    return pa.table({"block": [block[0].as_py()], "index": [buffer.getvalue()]})


def _search_block(
    batch: pa.Table, index_table: pa.Table, k: int, same_label: bool
) -> pa.Table:
    column_names = ["anchor_id", "window_id", "vec_id", "score"]
    if not len(batch) or not len(index_table):
        return pa.table(list(np.zeros((len(column_names), 0), np.int64)), column_names)
    block = SortedLists(**np.load(io.BytesIO(index_table["index"][0].as_py())))
    anchor_ids = batch["anchor_id"].to_numpy()
    window_lists = batch["windows"].combine_chunks()
    anchors = Anchors(
        anchor_ids,
        batch["label"].to_numpy(),
        to_matrix(batch["vector"], block.points.shape[1]),
    )
    window_ids, low, high = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    windows = ScoreWindows(pc.list_parent_indices(window_lists).to_numpy(), low, high)

    top_k, _ = threshold_search(block, anchors, windows, k, same_label)
    columns = [
        anchor_ids[windows.anchor[top_k.window]],
        window_ids[top_k.window],
        block.vec_ids[top_k.row],
        top_k.score,
    ]
    return pa.table(columns, column_names)
