"""Batch tokenization into NumPy arrays, for tasks where a Spark row or Python object per word is too expensive."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# Intermediate arrays use about 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 19

SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The multipliers of MurmurHash3's 64-bit finaliser.
MIXING_FACTORS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)

# An odd base is invertible modulo 2**64, so a window's hash can be computed from two prefix sums.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts as flat arrays. Text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1] - 1``."""

    folded: bytes  # UTF-8 texts with A-Z lowercased and separators replaced by spaces, each followed by a space
    text_starts: np.ndarray  # byte offset of each text in ``folded``
    bounds: np.ndarray
    row: np.ndarray  # index of the text that contains each word
    starts: np.ndarray  # start byte offset of each word in ``folded``
    ends: np.ndarray  # end byte offset of each word (exclusive)
    hashes: np.ndarray  # 64-bit hash of each word

    def whole_windows(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        end_rows = self.row[window_size - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` in their ``text`` column. Individual texts are never split."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(byte_lengths, dtype=np.int64) // CHUNK_BYTES, prepend=-1)
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase A-Z and split on the ASCII ``separators``, which include the space. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    translation_table = bytes(
        0x20 if byte in separators else byte for byte in range(256)
    ).lower()
    normalised = b" ".join([*encoded, b""]).translate(translation_table)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])

    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalised, np.uint8) != 0x20, prepend=False)
    )
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    bounds = np.searchsorted(starts, text_starts)
    row_indices = np.repeat(np.arange(len(encoded)), np.diff(bounds))
    return TokenizedTexts(
        normalised,
        text_starts[:-1],
        bounds,
        row_indices,
        starts,
        ends,
        _hash_words(normalised, starts, ends - starts),
    )


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words in vectorised 8-byte steps. The few longer than ``SHORT_WORD_BYTES`` are hashed individually."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    hashes = lengths.astype(np.uint64) * np.uint64(ROLLING_HASH_BASE)
    pending = slice(None)
    for offset in range(0, SHORT_WORD_BYTES, 8):
        block = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        block ^= hashes[pending]
        for factor in MIXING_FACTORS:
            block ^= block >> 33
            block *= factor
        hashes[pending] = block ^ (block >> 33)
        pending = np.flatnonzero(lengths > offset + 8)
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            text[starts[word_index] : starts[word_index] + lengths[word_index]]
        )
    return hashes.view(np.int64)


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window of ``window_size`` hashes, at a cost independent of window size."""
    n_windows = max(0, len(hashes) - window_size + 1)
    powers = np.cumprod(np.full(len(hashes), ROLLING_HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes.view(np.uint64) * powers, out=prefix_sums[1:])
    return (
        (prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers
    ).view(np.int64)
