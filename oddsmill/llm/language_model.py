"""Score documents with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The root is the unigram distribution of the training words with add-one smoothing. Every other node is a context: the
last few words. Both grow with the corpus, so the tree is counted, pruned and stored as Spark tables. Only Bloom filters
and the most frequent sequences are broadcast. They reduce shuffle volume, and their sizes do not affect the scores.
"""

import math
import struct
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from oddsmill.llm.steps import Materializer, interim_tables, materialize
from oddsmill.llm.words import MIXING_FACTORS, split_words, iter_text_chunks

# End-of-text token, also the context of the next text's first word. The spaces keep it distinct from any real word.
END = xxhash.xxh3_64_intdigest(b" end ") >> 1

# Number of occurrences that a task pre-aggregates before emitting partial counts to Spark.
COUNT_BATCH_SIZE = 3_000_000
# Corpus tokens per bucket when merging partial counts. Bounds the memory used by each bucket.
TOKENS_PER_BUCKET = 1_000_000
# Up to this many of the most frequent sequences per length are dictionary-encoded by rank to shrink the shuffle.
RANKED_SEQUENCES = 1 << 20
# Target size in bytes of a bundle of keys and partial scores. Rare sequences are looked up per bundle.
PARCEL_BYTES = 4 << 20
# Keys per lookup bucket, counting both the requests and the tree. Bounds the memory used by each bucket.
KEYS_PER_BUCKET = 500_000
# Scoring is split into enough passes that each makes at most about this many lookup requests per corpus token.
REQUESTS_PER_TOKEN = 0.5
# Floor on the probability mass that a context reserves for backoff, to keep it above rounding error.
MIN_RESIDUAL_PROBABILITY = 1e-12

# Maximum 64-bit blocks per Bloom filter. An overloaded filter has more false positives, but no false negatives.
MAX_FILTER_BLOCKS = 1 << 23
# A key's lowest bits select its block, and the six bits at each of these offsets select a bit within that block.
BLOOM_SHIFTS = (40, 46, 52)

PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_count double, log_lift double"
)
SCORE_BUNDLE_SCHEMA = f"n_keys bigint, keys binary, key_numbers binary, rows array<struct<{PARTIAL_SCORES_SCHEMA}, n_rare int>>"
# Header of a compressed array: its row and column counts.
SHAPE_HEADER_FORMAT = "<BI"


class SuffixTree(NamedTuple):
    """A fitted model. A text's log10 probability is a sum over the word sequences that occur in it.

    ``sequences`` holds each sequence's hash ``key``, its training ``count``, and its two terms in that sum:
    ``log_count`` for the root (positive for single words, otherwise 0) and ``log_lift`` for the contexts' contribution.
    """

    sequences: DataFrame
    max_context: int
    n_tokens: int
    n_distinct: int


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on six sevenths of the documents and score all of them. Rows with a null id are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 7 == 2, lit(True))
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def fit_suffix_tree(
    docs: DataFrame, max_context: int = 3, min_count: int = 5, prior: float = 8.0
) -> SuffixTree:
    """Fit a suffix tree on all words in the ``text`` column, with one counting pass per sequence length.

    A sequence is frequent if it occurs at least ``min_count`` times, regardless of corpus size. Each context stores its
    frequent next words, with counts smoothed by ``prior`` pseudo-counts from its suffix. All other words share the
    remaining probability mass by backing off to the suffix's distribution. A context is retained if its count times its
    KL divergence from the suffix exceeds the Bayesian information criterion (BIC) penalty for the stored words, or if
    it is the suffix of a longer retained context.

    Words are split on ASCII whitespace, with A-Z lowercased. Words and sequences are identified by a 64-bit hash. A
    null or blank text yields only the end-of-text token. Duplicate rows are counted each time. If the input is empty,
    every token has probability 1.
    """
    with interim_tables(docs.sparkSession) as store:
        return _build_suffix_tree(docs, store, max_context, min_count, prior)


def _build_suffix_tree(
    docs: DataFrame, store: Materializer, max_context: int, min_count: int, prior: float
) -> SuffixTree:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _concat_in_batches(
            _tokenise(chunk["text"])[0][1:] for chunk in iter_text_chunks(batches)
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["key", "count"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "key bigint, count bigint"
    )
    word_counts = store(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    frequent = word_counts.where(col("count") >= min_count).withColumns(
        {
            "probability": (col("count") + 1) / (n_tokens + n_distinct + 1),
            "suffix": lit(None).cast("bigint"),
        }
    )
    probability = col("probability")
    suffix_probability = col("inherited")
    occurrences = col("occurrences")
    bloom_filters, levels = [], []
    for length in range(2, max_context + 2):
        bloom_filters = [
            *bloom_filters,
            docs.sparkSession.sparkContext.broadcast(build_bloom_filter(frequent)),
        ]
        most_frequent = (
            frequent.where(_is_top_frequency(frequent, RANKED_SEQUENCES))
            .select("key", "count")
            .toArrow()
        )
        ranked_keys = most_frequent.sort_by([("count", "descending")])["key"].to_numpy()
        # A context's own suffix is its ``parent`` in the tree.
        frequent = store(
            _find_frequent_sequences(
                docs,
                store,
                bloom_filters,
                ranked_keys,
                min_count,
                1 + n_tokens // TOKENS_PER_BUCKET,
            )
            .join(
                frequent.select("key", "probability").toDF("suffix", "inherited"),
                "suffix",
            )
            .join(
                frequent.select("key", "count", "suffix").toDF(
                    "context", "occurrences", "parent"
                ),
                "context",
            )
            .withColumn(
                "probability",
                (col("count") + prior * suffix_probability) / (occurrences + prior),
            )
        )
        levels.append(frequent)
    for bloom_filter in bloom_filters:
        bloom_filter.destroy()

    residual = greatest(1 - F.sum(probability), lit(MIN_RESIDUAL_PROBABILITY))
    backoff = residual / greatest(
        1 - F.sum(suffix_probability), lit(MIN_RESIDUAL_PROBABILITY)
    )
    divergence = F.sum(
        probability * log(probability / suffix_probability)
    ) + residual * log(backoff)
    bic_penalty = count("*") * math.log(n_tokens + 1) / 2
    terms = word_counts.withColumns(
        {"log_count": log10(col("count") + 1), "log_lift": lit(0.0)}
    )
    nodes = None
    for depth, level_sequences in reversed(list(enumerate(levels, 1))):
        candidates = level_sequences.groupBy("context").agg(
            F.max("parent").alias("parent"),
            F.max(occurrences).alias("occurrences"),
            log10(backoff).alias("log_backoff"),
            (F.max(occurrences) * divergence > bic_penalty).alias("is_retained"),
        )
        if nodes is not None:
            child_counts = nodes.groupBy(col("parent").alias("context")).agg(
                count("*").alias("n_children")
            )
            is_retained = col("is_retained") | col("n_children").isNotNull()
            candidates = candidates.join(child_counts, "context", "left").withColumn(
                "is_retained", is_retained
            )
        nodes = store(candidates.where(col("is_retained")))

        # A node's backoff weight applies to every next word, so subtract it from a stored word's gain over the suffix.
        gains = level_sequences.join(
            nodes.select("context", "log_backoff"), "context"
        ).select(
            "key",
            "count",
            (log10(probability / suffix_probability) - col("log_backoff")).alias(
                "log_lift"
            ),
        )
        lifts = (
            nodes.select("context", "occurrences", "log_backoff")
            .toDF("key", "count", "log_lift")
            .union(gains)
        )
        terms = terms.unionByName(lifts.withColumn("log_count", lit(0.0)))

    sequences = terms.groupBy("key").agg(
        F.max("count").alias("count"),
        F.sum("log_count").alias("log_count"),
        F.sum("log_lift").alias("log_lift"),
    )
    return SuffixTree(materialize(sequences), max_context, n_tokens, n_distinct)


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability, with each token predicted from the longest matching context in the tree.
    ``base_score`` uses only the root (unigram) distribution. All unknown words share one count. A null or blank text
    yields only the end-of-text token. Rows are scored independently, regardless of id. Other columns are ignored.

    Up to ``broadcast_rows`` of the most frequent sequences are broadcast, and the rest are looked up through a shuffle.
    To bound disk usage, the rows are read and scored in more passes as the shuffled share of the tree grows.
    """
    spark = docs.sparkSession
    max_context = tree.max_context
    is_common = _is_top_frequency(tree.sequences, broadcast_rows)
    common = (
        tree.sequences.where(is_common).select("key", "log_count", "log_lift").toArrow()
    )
    broadcast_model = spark.sparkContext.broadcast(
        [build_bloom_filter(tree.sequences), *(c.to_numpy() for c in common.columns)]
    )

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks, common_keys, log_counts, log_lifts = broadcast_model.value
        index = pd.Index(common_keys)
        for chunk in iter_text_chunks(batches):
            tokens, offsets = _tokenise(chunk["text"])
            keys = [tokens]
            for _ in range(max_context):
                keys.append(_hash_sequences(np.roll(keys[-1], 1), keys[-1]))

            log_count, log_lift = np.zeros((2, len(tokens)))
            is_rare = np.zeros((len(tokens), len(keys)), bool)
            positions = np.arange(1, len(tokens))
            for depth, level_keys in enumerate(keys):
                # A sequence is in the tree only if its suffix is, so each length narrows the candidate positions.
                positions = positions[may_contain(blocks, level_keys[positions])]
                indices = index.get_indexer(level_keys[positions])
                is_rare[positions[indices < 0], depth] = True
                matched_positions = positions[indices >= 0]
                indices = indices[indices >= 0]
                log_count[matched_positions] += log_counts[indices]
                log_lift[matched_positions] += log_lifts[indices]

            rare_offsets = np.searchsorted(np.flatnonzero(is_rare), offsets * len(keys))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        log_count > 0, offsets[:-1], dtype=np.int64
                    ),
                    "log_count": np.add.reduceat(log_count, offsets[:-1]),
                    "log_lift": np.add.reduceat(log_lift, offsets[:-1]),
                    "rare_keys": pa.ListArray.from_arrays(
                        rare_offsets, np.column_stack(keys)[is_rare]
                    ),
                }
            )

    rare = tree.sequences.where(~is_common)
    n_rare, n_occurrences = rare.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_passes = 1 + int(n_occurrences / max(tree.n_tokens, 1) / REQUESTS_PER_TOKEN)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    pass_results = []
    for pass_index in range(n_passes):
        with interim_tables(spark) as store:
            bundles = store(
                texts.where(
                    pmod(xxhash64("doc_id", "text"), lit(n_passes)) == pass_index
                )
                .mapInArrow(
                    lambda batches: _bundle_partial_scores(
                        compute_partial_scores(batches)
                    ),
                    SCORE_BUNDLE_SCHEMA,
                )
                .withColumn("parcel", monotonically_increasing_id())
            )
            if pass_index == n_passes - 1:
                broadcast_model.destroy()
            n_keys = n_rare + (bundles.agg(F.sum("n_keys")).first()[0] or 0)
            lookup_results = store(
                _look_up(bundles, rare, 1 + n_keys // KEYS_PER_BUCKET)
            )
            pass_results.append(
                materialize(_apply_lookup_results(bundles, lookup_results))
            )

    base_score = col("log_count") - col("n_tokens") * math.log10(
        tree.n_tokens + tree.n_distinct + 1
    )
    score = base_score + col("log_lift")
    return reduce(DataFrame.union, pass_results).select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _bundle_partial_scores(
    partial_scores: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bundle partial scores into single rows, with sorted distinct ``keys`` and each occurrence's index into them."""

    def build_bundle(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        keys, key_indices = np.unique(
            rows["rare_keys"].flatten().to_numpy(), return_inverse=True
        )
        rows = rows.append_column(
            "n_rare", rows["rare_keys"].value_lengths()
        ).drop_columns(["rare_keys"])
        return pa.record_batch(
            {
                "n_keys": [len(keys)],
                "keys": [_compress(keys[None])],
                "key_numbers": [_compress(key_indices[None])],
                "rows": pa.ListArray.from_arrays(
                    [0, len(rows)], rows.to_struct_array()
                ),
            }
        )

    pending, pending_bytes = [], 0
    for batch in partial_scores:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= PARCEL_BYTES:
            yield build_bundle(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield build_bundle(pending)


def _look_up(bundles: DataFrame, sequences: DataFrame, n_buckets: int) -> DataFrame:
    """Look up both score ``terms`` for the keys of each bundle and bucket, in key order. Keys not in the tree get 0.

    Keys are deduplicated per bundle, so a sequence that is rare in the tree but common in the texts causes no skew.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, packed in zip(batch["parcel"], batch["keys"]):
                keys = _decompress(packed.as_py())
                requests = _pack_by_bucket(keys[0], keys, n_buckets)
                yield requests.append_column(
                    "parcel", pa.repeat(bundle_id, len(requests))
                )

    def resolve_requests(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
        index = pd.Index(lookup_table["key"].to_numpy())
        # A missing key gets index -1, which selects the appended zero.
        terms = np.stack(
            [
                np.append(lookup_table[name].to_numpy(), 0.0)
                for name in ("log_count", "log_lift")
            ]
        ).view(np.int64)
        indexers = (
            index.get_indexer(_decompress(packed.as_py())[0])
            for packed in requests["packed"]
        )
        packed_terms = pa.array(
            (_compress(terms.take(indexer, axis=1)) for indexer in indexers),
            pa.binary(),
        )
        return requests.select(["parcel", "bucket"]).append_column(
            "terms", packed_terms
        )

    requests = bundles.select("parcel", "keys").mapInArrow(
        build_requests, "bucket bigint, packed binary, parcel bigint"
    )
    bucket = shiftright(shiftright("key", 32) * n_buckets, 32)
    bucketed_sequences = sequences.select(
        bucket.alias("bucket"), "key", "log_count", "log_lift"
    )
    cogrouped = requests.groupBy("bucket").cogroup(bucketed_sequences.groupBy("bucket"))
    return cogrouped.applyInArrow(
        resolve_requests, "parcel bigint, bucket bigint, terms binary"
    )


def _apply_lookup_results(bundles: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Unpack each bundle's partial scores and add the terms looked up for their keys."""

    def sum_scores(bundle: pa.Table, bundle_results: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(bundle["rows"][0].values)
        bucket_terms = map(
            _decompress, bundle_results.sort_by("bucket")["terms"].to_pylist()
        )
        terms = np.hstack([np.empty((2, 0), np.int64), *bucket_terms]).view(np.float64)
        log_count, log_lift = terms.take(
            _decompress(bundle["key_numbers"][0].as_py())[0], axis=1
        )
        row_indices = np.repeat(np.arange(len(rows)), rows["n_rare"].to_numpy())
        totals = rows.select(["doc_id", "n_tokens"])
        for name, values in {
            "n_known": log_count > 0,
            "log_count": log_count,
            "log_lift": log_lift,
        }.items():
            total = rows[name].to_numpy() + np.bincount(row_indices, values, len(rows))
            totals = totals.append_column(name, pa.array(total).cast(rows[name].type))
        return totals

    cogrouped = (
        bundles.select("parcel", "key_numbers", "rows")
        .groupBy("parcel")
        .cogroup(lookup_results.groupBy("parcel"))
    )
    return cogrouped.applyInArrow(sum_scores, PARTIAL_SCORES_SCHEMA)


def _is_top_frequency(sequences: DataFrame, max_rows: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``max_rows`` of the most frequent sequences."""
    # Safe to collect: the number of distinct counts grows only with the square root of the number of tokens.
    histogram = (
        sequences.groupBy("count").agg(count("*").alias("n_rows")).toArrow().to_pandas()
    )
    cumulative_rows = (
        histogram.set_index("count")["n_rows"].sort_index(ascending=False).cumsum()
    )
    return col("count") > max(
        cumulative_rows.index[cumulative_rows > max_rows], default=0
    )


def _find_frequent_sequences(
    docs: DataFrame,
    store: Materializer,
    bloom_filters: list[Broadcast],
    ranked_keys: np.ndarray,
    min_count: int,
    n_buckets: int,
) -> DataFrame:
    """Return the ``key`` and ``count`` of each frequent sequence one word longer than those in the last Bloom filter.

    ``context`` and ``suffix`` are the sequence's keys without its last and first word, respectively. Most partial
    counts belong to sequences that turn out to be rare, so they are compressed for the shuffle into one row per batch
    and bucket, with ``ranked_keys`` encoded as their ranks. Each batch is pre-aggregated, so hot keys cause no skew.
    """
    broadcast_keys = docs.sparkSession.sparkContext.broadcast(ranked_keys)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_keys.value)
        blocks = [bloom_filter.value for bloom_filter in bloom_filters]
        for pairs in _concat_in_batches(
            _generate_candidates(chunk["text"], blocks)
            for chunk in iter_text_chunks(batches)
        ):
            keys, pair_counts = _sum_counts_by_pair(pairs)
            for column in pair_counts[:2]:
                ranks = index.get_indexer(column)
                np.copyto(column, ranks, where=ranks >= 0)
            yield _pack_by_bucket(keys, pair_counts, n_buckets)

    def merge_counts(bucket_rows: pa.Table) -> pa.Table:
        pair_counts = np.hstack(
            list(map(_decompress, bucket_rows["packed"].to_pylist()))
        )
        _, pair_counts = _sum_counts_by_pair(pair_counts[:2], pair_counts[2])
        pair_counts = pair_counts[:, pair_counts[2] >= min_count]
        for column in pair_counts[:2]:
            is_rank = (column >= 0) & (column < len(broadcast_keys.value))
            column[is_rank] = broadcast_keys.value[column[is_rank]]
        return pa.table(
            [_hash_sequences(*pair_counts[:2]), *pair_counts],
            ["key", "context", "suffix", "count"],
        )

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_candidates, "bucket bigint, packed binary")
        .groupBy("bucket")
    )
    counts = store(
        partial_counts.applyInArrow(
            merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
        )
    )
    broadcast_keys.destroy()
    return counts


def _generate_candidates(
    texts: pa.Array, bloom_filters: list[np.ndarray]
) -> np.ndarray:
    """Return a row of context keys and a row of suffix keys, one column per occurrence where both may be frequent."""
    tokens, _ = _tokenise(texts)
    positions, keys = np.arange(len(tokens)), tokens
    for length, blocks in enumerate(bloom_filters, 1):
        matches = np.flatnonzero(may_contain(blocks, keys))
        positions = positions[matches]
        keys = keys[matches]
        is_adjacent = np.diff(positions) == 1
        if length > 1:
            # A context may start with the previous text's END token, but must not extend further back.
            is_adjacent &= tokens[positions[:-1]] != END
        left = np.flatnonzero(is_adjacent)
        pairs = np.stack([keys[left], keys[left + 1]])
        positions = positions[left + 1]
        keys = _hash_sequences(*pairs)
    return pairs


def _concat_in_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into batches of about ``COUNT_BATCH_SIZE`` entries."""
    pending, size = [], 0
    for array in arrays:
        pending.append(array)
        size += array.shape[-1]
        if size >= COUNT_BATCH_SIZE:
            batch, pending, size = np.hstack(pending), [], 0
            yield batch
    if size:
        yield np.hstack(pending)


def _sum_counts_by_pair(
    pairs: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of the distinct pairs, and a three-row array of contexts, suffixes and total counts."""
    keys = _hash_sequences(*pairs)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    # Worker memory peaks here, so fill the result in place. Without an explicit ``mode``, NumPy would buffer it.
    pair_counts = np.empty((3, len(starts)), np.int64)
    pair_counts[2] = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    keys = keys[starts]
    order = order[starts]
    pairs.take(order, axis=1, out=pair_counts[:2], mode="clip")
    return keys, pair_counts


def _pack_by_bucket(
    keys: np.ndarray, numbers: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Range-partition the columns of ``numbers`` by the sorted ``keys``, into one ``packed`` value per ``bucket``."""
    buckets, starts = np.unique((keys >> 32) * n_buckets >> 32, return_index=True)
    packed = pa.array(
        map(_compress, np.split(numbers, starts, axis=1)[1:]), pa.binary()
    )
    return pa.record_batch([buckets, packed], ["bucket", "packed"])


def _compress(numbers: np.ndarray) -> bytes:
    """Compress a few rows of integers with zstd, split into byte planes so that leading zeros compress well."""
    planes = (
        np.ascontiguousarray(numbers, "<i8")
        .view(np.uint8)
        .reshape(*numbers.shape, 8)
        .transpose(0, 2, 1)
    )
    return struct.pack(SHAPE_HEADER_FORMAT, *numbers.shape) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _decompress(packed: bytes) -> np.ndarray:
    n_rows, n_columns = struct.unpack_from(SHAPE_HEADER_FORMAT, packed)
    raw = pa.decompress(
        packed[struct.calcsize(SHAPE_HEADER_FORMAT) :],
        8 * n_rows * n_columns,
        "zstd",
        asbytes=True,
    )
    planes = np.frombuffer(raw, np.uint8).reshape(n_rows, 8, n_columns)
    return planes.transpose(0, 2, 1).ravel().view("<i8").reshape(n_rows, n_columns)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with ``END`` at the start and after each text, and the offsets that delimit the texts."""
    words = split_words(texts)
    return (
        np.insert(words.hashes, words.bounds, END),
        words.bounds + np.arange(len(words.bounds)) + 1,
    )


def _hash_sequences(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash each sequence from the hashes of its context (all but the last word) and suffix (all but the first)."""
    keys = context.view(np.uint64) * MIXING_FACTORS[0] + suffix.view(np.uint64)
    keys ^= keys >> 33
    keys *= MIXING_FACTORS[1]
    keys ^= keys >> 33
    return keys.view(np.int64)


def build_bloom_filter(sequences: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``key`` column and return its blocks. The block count is a power of two."""
    blocks = np.zeros(
        min(1 << (sequences.count() // 4).bit_length(), MAX_FILTER_BLOCKS), np.int64
    )
    bits = lit(0)
    for shift in BLOOM_SHIFTS:
        bit_index = shiftright("key", shift).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    block_index = col("key").bitwiseAND(len(blocks) - 1).cast("int")
    populated_blocks = (
        sequences.groupBy(block_index.alias("block"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    blocks[populated_blocks["block"].to_numpy()] = populated_blocks["bits"].to_numpy()
    return blocks


def may_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership in the Bloom filter. False positives are possible, but false negatives are not."""
    bits = np.zeros_like(keys)
    for shift in BLOOM_SHIFTS:
        bits |= 1 << (keys >> shift & 63)
    return blocks[keys & (len(blocks) - 1)] & bits == bits
