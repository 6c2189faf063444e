"""Group documents whose SimHash fingerprints are within a small Hamming distance, and keep one per group."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    RowSet,
    wrap_with_row_address,
)
from oddsmill.operators.skew import lookup_join, materialize_lookup
from oddsmill.sources.staging import prepare_checkpoint_dir, scratch_folder

HASH_SEED = 42

# A fingerprint is split into 32 two-bit segments.
N_SEGMENTS = 32
SEGMENT_LOW_BITS_MASK = 0x5555555555555555

# The third grid level fixes 18 of the 32 segment bit counts, which distinguishes about 10**8 cells.
GRID_LEVELS = 3


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_groups(docs).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``simhash_groups``, with all its columns.

    Exactly one row per group is kept. Null ids sort last, ties on id are broken by the text hash, and the choice among
    rows with the same id and text is arbitrary.

    Duplicates are removed with a deletion vector, so texts are filtered at the scan, however many rows are dropped.
    """
    rows = wrap_with_row_address(docs)
    groups = simhash_groups(
        rows.select("row.doc_id", "row.text", *ROW_ADDRESS_COLUMNS),
        shingle_words,
        max_distance,
        ties=ROW_ADDRESS_COLUMNS,
    )
    return (
        RowSet(groups.filter(~col("is_first")).select("key.*"))
        .drop_from(rows)
        .select("row.*")
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_capacity: int = 512,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, its connected component's smallest id.

    ``is_first`` marks the representative document of each group. ``key`` holds the row's id, its text hash, and the
    ``ties`` columns, which break ties between rows that match on both. A long text needs 64 bytes of memory per word.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    A null or blank text has fingerprint zero and is matched like any other. A bit that is set in exactly half of the
    shingle hashes is 0. Each input row yields one output row, including duplicates. Rows with a null id are matched
    too, and a group with only null ids has a null ``component_id``. Other columns are ignored, and empty input yields
    an empty result.
    """
    prepare_checkpoint_dir(docs.sparkSession)

    def simhash(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(text.as_py()) for text in batch["text"].cast(pa.binary())]
            yield pa.record_batch(
                {"key": batch["key"], "bits": pa.array(bits, pa.int64())}
            )

    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        *ties,
    )
    keyed_docs = docs.select(key.alias("key"), "text")
    fingerprints = keyed_docs.mapInArrow(
        compute_fingerprints, f"key {keyed_docs.dtypes[0][1]}, bits bigint"
    ).checkpoint()
    # Deduplicate identical fingerprints before generating pairs.
    sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    distinct_bits = (
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first")).checkpoint()
    )

    roots = connected_components(
        find_near_duplicate_edges(
            distinct_bits.select("bits"), max_distance, cell_capacity
        )
    )
    members = distinct_bits.join(
        roots.withColumnRenamed("node", "bits"), "bits", "left"
    )
    representatives = (
        members.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    members = members.withColumn("root", coalesce("root", "bits"))
    groups = lookup_join(
        members, materialize_lookup(representatives), ["root"], "left"
    ).select("bits", coalesce("leader", "first")["key"].alias("leader"))
    return lookup_join(
        fingerprints, materialize_lookup(groups), ["bits"], "inner"
    ).select(
        "key.doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("is_first"),
        "key",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_capacity: int
) -> DataFrame:
    """Return ``(node, other)`` edges that connect the distinct ``bits`` as all pairs within ``max_distance`` would.

    Each fingerprint is embedded as the bit counts of its segments. The Manhattan distance between embeddings is a lower
    bound on the Hamming distance, so near duplicates differ on at most ``max_distance`` axes. The axes are partitioned
    into ``max_distance + 1`` grids, so by the pigeonhole principle such a pair shares a cell in at least one. Oversized
    cells are subdivided in the same way along the remaining axes. Cells that stay oversized, as with many near
    duplicates, are split into blocks of about ``cell_capacity``. Each block pair is a tile that any task can process.
    """
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {N_SEGMENTS - 1}")
    n_grids = max_distance + 1

    # Encode the counts in unary (00, 01, 11), so that Manhattan distance equals the Hamming distance of the encodings.
    low_bits = col("bits").bitwiseAND(SEGMENT_LOW_BITS_MASK)
    high_bits = shiftrightunsigned("bits", 1).bitwiseAND(SEGMENT_LOW_BITS_MASK)
    counts = low_bits.bitwiseOR(high_bits).bitwiseOR(
        shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )

    remaining = fingerprints.select("bits", lit(0).alias("grid"))
    free_axes = [list(range(N_SEGMENTS))]
    final_assignments = []
    for level in range(GRID_LEVELS):
        free_axes = [
            [
                axis
                for position, axis in enumerate(axes)
                if position % n_grids != grid_index
            ]
            for axes in free_axes
            for grid_index in range(n_grids)
        ]
        masks = np.array(
            [sum(0b11 << 2 * axis for axis in axes) for axes in free_axes], np.uint64
        )
        fixed_bits = lit((~masks).view(np.int64).tolist()).cast("array<bigint>")
        subgrids = sequence(col("grid") * n_grids, col("grid") * n_grids + max_distance)
        assignments = remaining.select(
            "bits", explode(subgrids).alias("grid")
        ).withColumn(
            "cell",
            xxhash64(lit(level), "grid", counts.bitwiseAND(fixed_bits[col("grid")])),
        )
        oversized_cells = materialize_lookup(
            assignments.groupBy("cell")
            .agg(ceil(count("*") / cell_capacity).alias("n_blocks"))
            .filter(col("n_blocks") > 1)
        )
        if not oversized_cells.n_rows:
            final_assignments.append(assignments.withColumn("n_blocks", lit(1)))
            break
        assignments = lookup_join(
            assignments, oversized_cells, ["cell"], "left"
        ).fillna({"n_blocks": 1})
        if not oversized_cells.fits_broadcast:
            # A salted join reads its input twice. Checkpoint so that recomputation does not compound across levels.
            assignments = assignments.checkpoint()
        final_assignments.append(
            assignments
            if level == GRID_LEVELS - 1
            else assignments.filter(col("n_blocks") == 1)
        )
        remaining = assignments.filter(col("n_blocks") > 1)

    block = pmod(xxhash64("bits"), "n_blocks")
    return (
        reduce(DataFrame.unionByName, final_assignments)
        .withColumn("other_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .groupBy("cell", least(block, "other_block"), greatest(block, "other_block"))
        .agg(collect_list(struct("bits", counts.alias("counts"))).alias("tile"))
        .filter(size("tile") > 1)
        .select("tile")
        .mapInArrow(
            lambda batches: (
                _find_edges_in_tiles(batch["tile"], max_distance) for batch in batches
            ),
            "node bigint, other bigint",
        )
    )


def _find_edges_in_tiles(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Range-join within each tile and verify the Hamming distance. Return a spanning forest instead of all pairs."""
    members = tiles.flatten()
    bits, counts = (
        members.field(name).to_numpy().view(np.uint64) for name in ("bits", "counts")
    )
    sizes = tiles.value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))

    active = np.arange(len(bits))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < tile_ends[active]]
        candidates = active[
            np.bitwise_count(counts[active] ^ counts[active + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each left and right node in place. ``roots`` maps every node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour with its ``root``, the smallest node in its connected component.

    In each pass, a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of both endpoints. Paths halve and the edge count never grows,
    until only stars remain. High-degree nodes cause no skew, because parents are found by aggregation and the joins
    are salted.
    """
    spark = edges.sparkSession
    scratch_dir = scratch_folder(spark)
    n_passes = 0
    while True:
        # Write to Parquet: a checkpoint would inherit the planner's size estimate, which each join here multiplies.
        (
            edges.filter(col("node") != col("other"))
            .select(
                greatest("node", "other").alias("node"),
                least("node", "other").alias("other"),
            )
            .distinct()
            .write.parquet(f"{scratch_dir}/links-{n_passes}")
        )
        edges = spark.read.schema("node bigint, other bigint").parquet(
            f"{scratch_dir}/links-{n_passes}"
        )

        progress = Observation()
        endpoints = edges.select(
            stack(lit(2), "node", "other", "other", "node").alias("end", "neighbour")
        )
        has_parent = col("parent") < col("end")
        parents = materialize_lookup(
            endpoints.groupBy("end")
            .agg(
                least(F.min("neighbour"), "end").alias("parent"),
                count("*").alias("degree"),
            )
            .observe(
                progress,
                count_if(has_parent & (col("degree") > 1)).alias("inner_nodes"),
            )
            .drop("degree")
        )
        if not parents.n_rows or not progress.get["inner_nodes"]:
            return parents.rows.toDF("node", "root")

        for join_key in ("node", "other"):
            edges = lookup_join(
                edges,
                replace(
                    parents, rows=parents.rows.toDF(join_key, f"{join_key}_parent")
                ),
                [join_key],
                "inner",
            )
        is_parent_edge = col("other") == col("node_parent")
        edges = edges.select(
            when(is_parent_edge, col("node"))
            .otherwise(col("node_parent"))
            .alias("node"),
            col("other_parent").alias("other"),
        )
        n_passes += 1
