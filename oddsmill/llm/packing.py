"""Tokenise documents and pack them into as few training sequences as possible, splitting only oversized documents."""

import bisect
import math
import os
from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from oddsmill.llm.words import iter_text_chunks
from oddsmill.operators.skew import Running, with_running_aggregates
from oddsmill.sources.staging import prepare_checkpoint_dir

WORDS_PER_CALL = 256
# Deduplicate words across at most this many chunks (16 MB of text) at a time to bound worker memory.
CHUNKS_PER_VOCABULARY = 32

# Byte-level BPE maps printable bytes to themselves and the rest to consecutive code points from U+0100.
IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
BYTE_SYMBOLS = np.where(
    IS_PRINTABLE, np.arange(256), 0xFF + np.cumsum(~IS_PRINTABLE)
).astype("<u2")
# A space followed by Latin or Cyrillic letters, which the pre-tokenizer regex never splits.
PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]+$"
IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 token ids, with each document's start offset."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assemble_sequences(pack_pieces(tokenize_and_split(docs)))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a position in a 2048-token sequence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_sequences(docs)


def plan_sequences(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048
) -> DataFrame:
    """Return each piece's sequence and offset, replacing its token ids with ``ids_crc32`` to avoid shuffling them."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each text with byte-level BPE, append ``eos_token_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Only a
    document's first piece may be shorter than the capacity. A null or empty text yields one piece with the EOS token.
    Each row is treated as a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    Invalid UTF-8 is replaced with U+FFFD. Long texts are tokenised whole, with time and memory linear in their size.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers are reused, so their pools may still hold memory freed by earlier jobs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        tokenizer = _WordTokenizer(tokenizer_broadcast.value)
        for chunks in _group_chunks(batches):
            for chunk, ids_by_text in zip(
                chunks, _encode_chunks([chunk["text"] for chunk in chunks], tokenizer)
            ):
                pieces = []
                for row, text_ids in enumerate(ids_by_text):
                    ids = np.append(text_ids, eos_token_id).astype("<u4")
                    for piece, stop in enumerate(
                        range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    ):
                        start = max(0, stop - capacity)
                        pieces.append(
                            (row, piece, start, stop - start, ids[start:stop].tobytes())
                        )
                row, piece, start, length, ids = zip(*pieces)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(list(row)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids": pa.array(ids),
                    }
                )

    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    ).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _group_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    """Split each batch's chunks into the fewest similarly sized groups of at most ``CHUNKS_PER_VOCABULARY``."""
    for batch in batches:
        if chunks := list(iter_text_chunks([batch])):
            yield from batched(
                chunks,
                math.ceil(len(chunks) / math.ceil(len(chunks) / CHUNKS_PER_VOCABULARY)),
            )


class _WordTokenizer:
    """Batch word tokenizer. Plain words skip pre-tokenisation, which dominates the runtime."""

    def __init__(self, tokenizer_json: str):
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.merges_only = Tokenizer(self.whole.model)
        tokens = [
            self.whole.id_to_token(token_id)
            for token_id in range(self.whole.get_vocab_size())
        ]
        self.token_bytes = np.array([len(token) for token in tokens], np.int32)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat array of token ids, each word's offset into it, and each word's token count."""
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        parts, (offsets, counts) = [], np.zeros((2, len(words)), np.int32)
        for mask, encode_fn in (is_plain, self._merge), (
            ~is_plain,
            self._split_and_merge,
        ):
            # Fall back to pre-tokenising plain words if the vocabulary has merges that cross word boundaries.
            encoded = self._in_calls(words.filter(mask), encode_fn)
            encoded = encoded or self._in_calls(
                words.filter(mask), self._split_and_merge
            )
            if not encoded:
                raise ValueError(
                    "the tokenizer must be a byte-level BPE that neither adds nor drops text"
                )
            ids, bounds = encoded
            offsets[mask], counts[mask] = bounds[:-1] + sum(map(len, parts)), np.diff(
                bounds
            )
            parts.append(ids)
        return np.concatenate(parts), offsets, counts

    def _in_calls(
        self, words: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words in batches. Return the ids and word boundaries, or None if tokens and words are misaligned."""
        word_starts = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        joined = (
            words.buffers()[2].to_pybytes()[: word_starts[-1]] if len(words) else b""
        )
        # Batch many words per call, but start a new batch wherever concatenation would change the tokenisation.
        is_split = ~_find_safe_split_points(joined)[word_starts] | (
            np.arange(len(word_starts)) % WORDS_PER_CALL == 0
        )
        id_batches = (
            encode(joined[start:stop])
            for start, stop in pairwise(word_starts[is_split].tolist())
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(np.array(batch, np.uint32) for batch in id_batches),
            ]
        )
        token_starts = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self.token_bytes[ids], out=token_starts[1:])
        bounds = np.searchsorted(token_starts, word_starts.astype(np.int32))
        return (
            (ids, bounds)
            if token_starts[-1] == len(joined)
            and (token_starts[bounds] == word_starts).all()
            else None
        )

    def _merge(self, text: bytes) -> list[int]:
        symbols = (
            BYTE_SYMBOLS[np.frombuffer(text, np.uint8)].tobytes().decode("utf-16-le")
        )
        return self.merges_only.encode_batch_fast([symbols], add_special_tokens=False)[
            0
        ].ids

    def _split_and_merge(self, text: bytes) -> list[int]:
        return self.whole.encode_batch_fast([text.decode()], add_special_tokens=False)[
            0
        ].ids


def _encode_chunks(
    chunks: list[pa.Array], tokenizer: _WordTokenizer
) -> Iterator[list[np.ndarray]]:
    """Yield the token ids of each chunk's texts. Each distinct word is tokenised once, for a roughly 3x speedup."""
    # Arrow's default pool would retain the memory of these large tables after they are freed.
    pool = pa.system_memory_pool()
    vocabularies = []
    chunk_codes = []
    chunk_text_bounds = []
    for chunk in chunks:
        texts = chunk.cast(pa.binary()).fill_null(b"").to_pylist()
        joined = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_split = _find_safe_split_points(joined)
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.binary(), len(splits) - 1, buffers),
            memory_pool=pool,
        )
        vocabularies.append(encoded.dictionary)
        chunk_codes.append(
            encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            )
        )
        chunk_text_bounds.append(np.searchsorted(splits, text_starts[1:-1]))
    vocabulary_starts = np.cumsum([0, *map(len, vocabularies)])
    vocabularies = pa.concat_arrays(vocabularies, pool)
    encoded = pc.dictionary_encode(vocabularies, memory_pool=pool)
    del vocabularies
    ids, token_offsets, token_counts = tokenizer.encode(encoded.dictionary)

    for local_codes, start, text_bounds in zip(
        chunk_codes, vocabulary_starts, chunk_text_bounds
    ):
        codes = encoded.indices.to_numpy()[start:][local_codes]
        src_offsets = token_offsets[codes]
        counts = token_counts[codes]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        yield np.split(
            ids[np.repeat(src_offsets - offsets[:-1], counts) + np.arange(offsets[-1])],
            offsets[text_bounds],
        )


def _find_safe_split_points(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the text can be split without changing its tokenisation.

    A split is safe before a space or line feed that follows a known non-whitespace character: printable ASCII, or
    a two-byte character from U+00C0 up. It is also safe after such a line feed if an ASCII letter follows, and between
    an ASCII letter and a punctuation mark.
    """
    data = np.frombuffer(b"\0\0" + text + b"\0", np.uint8)
    before_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (before_prev >= 0xC3) & (before_prev <= 0xDF)
    )
    is_line_end = after_non_space & (current == 0x0A)
    is_split = (
        is_line_end
        | (after_non_space & (current == 0x20))
        | (is_letter[1:-1] & IS_PUNCTUATION[current])
    )
    is_split[1:] |= is_line_end[:-1] & is_letter[3:]
    return is_split


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_size: int = 16_384,
    fan_in: int = 16,
    fill_threshold: float = 0.995,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Uses hierarchical residual bin packing. Pieces are hash-partitioned into groups of about ``group_size``, each packed
    with best-fit decreasing. A bin is closed once its fill ratio reaches ``fill_threshold``, or if no open bin from any
    group fits in its remaining space. Open bins become the items of the next level, which merges ``fan_in`` groups and
    repacks them, until one group remains. If the merged groups would be too large, the bins are sorted by ascending
    fill and split into more groups. Best fit leaves at most one bin per group half full or less, and the same bound
    holds for the overall result.

    Every row, including duplicates, is assigned exactly once. Ties on length are broken by input order. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError("fan_in must be between 2 and group_size")
    prepare_checkpoint_dir(pieces.sparkSession)

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        bin_indices, offsets, fills = _pack_best_fit(
            items["length"].to_pylist(), capacity
        )
        is_open = fills < fill_threshold * capacity
        # A bin takes the id of its first item, and reuses it as its item id at the next level.
        bin_ids = items["item"].to_numpy()[offsets == 0]
        return pa.table(
            {
                "group": items["group"],
                "item": items["item"],
                "bin": bin_ids[bin_indices],
                "shift": offsets,
                "may_move": is_open[bin_indices],
                "open_fill": pa.array(
                    fills[bin_indices], mask=(offsets > 0) | ~is_open[bin_indices]
                ),
            }
        )

    input_metrics = Observation()
    indexed_pieces = (
        pieces.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("item")
        )
        .observe(input_metrics, count("*").alias("pieces"))
        .checkpoint()
    )
    n_groups = max(1, math.ceil(input_metrics.get["pieces"] / group_size))
    items = indexed_pieces.select(
        pmod(xxhash64("item"), lit(n_groups)).alias("group"), "item", "piece.length"
    )

    levels = []
    schema = "group bigint, item bigint, bin bigint, shift bigint, may_move boolean, open_fill bigint"
    while True:
        min_fill_metric = Observation()
        fill = col("open_fill")
        level = (
            items.groupBy("group")
            .applyInArrow(pack_group, schema)
            .observe(min_fill_metric, F.min(fill).alias("fill"))
            .checkpoint()
        )
        levels.append(level)
        if n_groups == 1:
            break
        n_groups = math.ceil(n_groups / fan_in)
        items = level.filter(
            fill + (min_fill_metric.get["fill"] or 0) <= capacity
        ).select((col("group") % n_groups).alias("group"), "item", fill.alias("length"))
        min_groups = math.ceil(items.count() / group_size)
        if not min_groups:
            break
        if min_groups > n_groups:
            numbered = with_running_aggregates(
                items, [], ["length", "item"], place=Running(F.sum, lit(1))
            )
            n_groups, items = min_groups, numbered.withColumn(
                "group", floor((col("place") - 1) / group_size)
            )

    # Propagate assignments top-down, only to items in underfull bins, so the pieces are joined just once.
    assignments = levels.pop().select("item", "bin", "shift")
    for level in reversed(levels):
        reassigned = (
            level.filter(col("may_move"))
            .join(assignments.toDF("bin", "outer_bin", "outer_shift"), "bin", "left")
            .select(
                "item",
                coalesce("outer_bin", "bin"),
                col("shift") + coalesce("outer_shift", lit(0)),
            )
        )
        assignments = (
            level.filter(~col("may_move"))
            .select("item", "bin", "shift")
            .union(reassigned)
        )
    assigned_piece = (
        col("piece")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("shift"))
    )
    return (
        indexed_pieces.join(assignments, "item", "left")
        .select(assigned_piece.alias("piece"))
        .select("piece.*")
    )


def _pack_best_fit(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits in. Return each item's bin and offset, and each bin's fill."""
    bin_indices, offsets, fills = [], [], []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} can't go into a sequence of {capacity}"
            )
        best_fit = bisect.bisect_left(bins_by_free_space, (length, 0))
        if best_fit == len(bins_by_free_space):
            free_space, bin_index = capacity, len(fills)
            fills.append(0)
        else:
            free_space, bin_index = bins_by_free_space.pop(best_fit)
        bin_indices.append(bin_index)
        offsets.append(fills[bin_index])
        fills[bin_index] += length
        if free_space > length:
            bisect.insort(bins_by_free_space, (free_space - length, bin_index))
    return np.array(bin_indices), np.array(offsets), np.array(fills)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces(tokenize_and_split(...))`` into one row per sequence, with ids and document offsets."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
