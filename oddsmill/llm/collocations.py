"""Mine collocations: phrases that occur more often than the frequencies of their parts predict.

Each word starts a sliding window of the maximum phrase length, null-padded past the end of its text segment.
A phrase's count is the number of windows that have it as a prefix. Only these windows need counting: a single
ROLLUP over their columns yields the counts of all shorter phrases, the unigram counts and the per-language totals.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    grouping_id,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from oddsmill.llm.language_model import build_bloom_filter, may_contain
from oddsmill.llm.words import (
    MIXING_FACTORS,
    TokenizedTexts,
    split_words,
    iter_text_chunks,
)
from oddsmill.operators.skew import (
    Running,
    lookup_join,
    materialize_lookup,
    with_running_aggregates,
)
from oddsmill.sources.staging import prepare_checkpoint_dir

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

# Number of words whose sketch counts a task pre-aggregates before emitting them to Spark.
WORDS_PER_TALLY = 1_000_000

# The sketch gives upper bounds on the counts of phrases up to this length. Longer ones are bounded by their subphrases.
SKETCH_MAX_WORDS = 3
BYTES_PER_WORD = 6
# The sketch is sized so that the mean cell count is this fraction of the count threshold.
SKETCH_LOAD_FACTOR = 0.25
CELLS_PER_BLOCK = 1 << 16

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest([words[i:i + 4] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), frequent AS (
    SELECT lang, words[:size] AS phrase, count(*) AS f FROM starts, range(1, 6) sizes(size)
    WHERE size <= len(words) GROUP BY ALL HAVING f >= 100
), scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000 * c.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM frequent) c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored c
WHERE NOT EXISTS (
    FROM scored longer WHERE longer.lang = c.lang AND longer.a = c.a AND longer.phrase <> c.phrase
    AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
)
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words that occur at least 100 times."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    top_k: int = 2000,
) -> DataFrame:
    """Return the ``top_k`` phrases per ``lang``: ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    A candidate has 2 to ``max_words`` words and occurs ``a >= min_count`` times among a language's ``n`` words. Each
    split into two subphrases with counts ``l`` and ``r`` scores exactly ``floor(1000 a n / (l r))``. The lowest-scoring
    split is used, the earliest on ties. A candidate is dropped if it is nested in a longer one with at least
    ``nested_percent`` percent of its count. Ranking ties are broken by higher count, then by phrase byte order.
    See ``count_phrases`` for the handling of nulls and duplicate rows.
    """
    counts = count_phrases(docs, max_words, min_count)
    frequent = materialize_lookup(
        counts.select("lang", array_join("words", " ").alias("phrase"), "count")
    )
    candidates = (
        frequent.rows.select(
            "lang",
            "phrase",
            split("phrase", " ").alias("words"),
            col("count").alias("a"),
        )
        .withColumn("size", F.size("words"))
        .filter(col("size") >= 2)
    )

    def subphrase(start: Column | int, n_words: Column) -> Column:
        return array_join(F.slice("words", start, n_words), " ")

    def with_count(df: DataFrame, phrase: Column, count_col: str) -> DataFrame:
        count_lookup = replace(
            frequent, rows=frequent.rows.toDF("lang", "part", count_col)
        )
        return lookup_join(
            df.withColumn("part", phrase), count_lookup, ["lang", "part"], "inner"
        ).drop("part")

    # Counts never increase with phrase length, so the nesting check only needs candidates that are one word longer.
    size, split_at = col("size"), col("cut")
    superphrase_counts = (
        candidates.filter(size > 2)
        .select(
            "lang",
            explode(array(subphrase(1, size - 1), subphrase(2, size - 1))).alias(
                "phrase"
            ),
            "a",
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(
            col("longer").isNull() | (100 * col("longer") < nested_percent * col("a"))
        )
        .withColumn("cut", explode(sequence(lit(1), size - 1)))
    )
    totals = materialize_lookup(
        frequent.rows.filter(col("phrase") == "").select(
            "lang", col("count").alias("n")
        )
    )
    splits = with_count(
        with_count(splits, subphrase(1, split_at), "l"),
        subphrase(split_at + 1, size - split_at),
        "r",
    )
    joint, total, left, right = (col(name).cast("decimal(19, 0)") for name in "anlr")
    score = call_function("div", 1000 * joint * total, left * right).alias("score")
    scored = (
        lookup_join(splits, totals, ["lang"], "inner")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )

    # Phrases may be heavily skewed towards one language, so rank in slices instead of one window per language.
    with_sort_keys = scored.withColumns(
        {"weakness": -col("score"), "rarity": -col("a")}
    )
    ranked = with_running_aggregates(
        with_sort_keys,
        ["lang"],
        ["weakness", "rarity", "phrase"],
        rank=Running(F.sum, lit(1)),
    )
    return ranked.filter(col("rank") <= top_k).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return the exact ``count`` of each phrase (``words``) that occurs at least ``min_count`` times in a ``lang``.

    A row with empty ``words`` holds the language's total word count. Texts of any length are ASCII-lowercased, then
    split into segments on ``SEGMENT_DELIMITERS`` and into words on spaces and tabs. Overlapping occurrences and
    duplicate rows are all counted. Null text is treated as empty, a null language as 'und', and other columns are
    ignored. Input without any words produces no rows.
    """
    word_cols = [f"word_{position}" for position in range(max_words)]
    n_words = max_words - bit_count("rolled_up")
    return (
        build_padded_windows(docs, word_cols, min_count)
        .rollup("lang", *word_cols)
        .agg(count("*").alias("count"), grouping_id().alias("rolled_up"))
        # Drop prefixes that include null padding. Spark applies this filter before the aggregation.
        .filter(sum(col(name).isNotNull().cast("int") for name in word_cols) == n_words)
        .filter((col("count") >= min_count) | (n_words == 0))
        .select("lang", array_compact(array(*word_cols)).alias("words"), "count")
    )


def build_padded_windows(
    docs: DataFrame, word_cols: list[str], min_count: int
) -> DataFrame:
    """Return one null-padded window per word, as ``lang`` and ``word_cols``, by indexing into each text's word array.

    Nearly all full windows are unique, so the shuffle would be many times the corpus size. To avoid this, padding also
    starts where a prefix provably occurs fewer than ``min_count`` times. Counts of other prefixes are unaffected.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), xxhash64(lang).alias("seed"), "text")
    max_hashed_words = min(SKETCH_MAX_WORDS, len(word_cols))
    n_cells, frequent_cells = _find_frequent_cells(texts, max_hashed_words, min_count)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(frequent_cells)
    )

    def compute_window_lengths(chunk: _TokenizedChunk) -> np.ndarray:
        lengths = np.zeros(len(chunk.room), np.int16)
        active = np.arange(len(chunk.room))
        for length, hashes in zip_longest(
            range(1, len(word_cols) + 1), _hash_phrases(chunk, max_hashed_words)
        ):
            active = active[chunk.room[active] >= length]
            # Apriori pruning: a phrase can only be frequent if the suffix after its first word is too.
            if length > 1:
                active = active[lengths[active + 1] >= length - 1]
            if hashes is not None:
                active = active[
                    may_contain(
                        bloom_filter.value,
                        _mix_hash(hashes[active] % n_cells).view(np.int64),
                    )
                ]
            lengths[active] = length
        return lengths

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _tokenize_batches(batches):
            flat_arrays = _decode_words(chunk.words), compute_window_lengths(chunk)
            list_arrays = (
                pa.ListArray.from_arrays(chunk.words.bounds, values)
                for values in flat_arrays
            )
            yield pa.record_batch(
                [chunk.rows["lang"], *list_arrays], ["lang", "words", "lengths"]
            )

    position, length = col("place"), col("length")
    return (
        texts.mapInArrow(
            tokenize, "lang string, words array<string>, lengths array<smallint>"
        )
        .select("lang", "words", posexplode("lengths").alias("place", "length"))
        .select(
            "lang",
            *(
                when(length > i, get("words", position + i)).alias(c)
                for i, c in enumerate(word_cols)
            ),
        )
    )


def _find_frequent_cells(
    texts: DataFrame, max_words: int, min_count: int
) -> tuple[int, DataFrame]:
    """Count phrases of up to ``max_words`` words in a hash sketch sized to the corpus, and find its frequent cells.

    A cell's count is an upper bound on the count of each phrase that hashes to it.
    Returns the number of cells and a DataFrame with a ``key`` for each cell that reaches ``min_count``.
    """
    prepare_checkpoint_dir(texts.sparkSession)
    n_phrases = (
        max_words
        * (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
        / BYTES_PER_WORD
    )
    n_cells = CELLS_PER_BLOCK * (
        1 + int(n_phrases / (SKETCH_LOAD_FACTOR * min_count) / CELLS_PER_BLOCK)
    )
    count_dtype = np.min_scalar_type(min_count)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells_by_chunk = (
            [
                hashes[chunk.room >= length] % n_cells
                for length, hashes in enumerate(_hash_phrases(chunk, max_words), 1)
            ]
            for chunk in _tokenize_batches(batches)
        )
        for batch in _batch_by_word_count(cells_by_chunk):
            cells, counts = np.unique(
                np.concatenate([cells for chunk in batch for cells in chunk]),
                return_counts=True,
            )
            blocks, block_starts = np.unique(
                cells // CELLS_PER_BLOCK, return_index=True
            )
            packed = (
                pa.array(
                    [block.tobytes() for block in np.split(column, block_starts[1:])]
                )
                for column in (
                    cells.astype(np.uint16),
                    np.minimum(counts, min_count).astype(count_dtype),
                )
            )
            yield pa.record_batch(
                [blocks.astype(np.int64), *packed], ["block", "cells", "counts"]
            )

    def merge_block_counts(block_key: tuple, partials: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(partials["cells"].to_pylist()), np.uint16)
        counts = np.frombuffer(b"".join(partials["counts"].to_pylist()), count_dtype)
        frequent = (
            np.flatnonzero(np.bincount(cells, counts) >= min_count)
            + block_key[0].as_py() * CELLS_PER_BLOCK
        )
        return pa.table({"key": _mix_hash(frequent.astype(np.uint64)).view(np.int64)})

    partial_counts = texts.mapInArrow(
        count_cells, "block bigint, cells binary, counts binary"
    )
    return (
        n_cells,
        partial_counts.groupBy("block")
        .applyInArrow(merge_block_counts, "key bigint")
        .checkpoint(),
    )


class _TokenizedChunk(NamedTuple):
    rows: pa.RecordBatch
    words: TokenizedTexts
    room: (
        np.ndarray
    )  # number of words from each word (inclusive) to the end of its segment


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenizedChunk]:
    """Tokenize the batches in small chunks, skipping chunks that contain no words."""
    is_delimiter = bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], WORD_DELIMITERS + SEGMENT_DELIMITERS)
        if len(words.row):
            joined = b"\n".join(
                [*chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(), b""]
            )
            ends = np.searchsorted(
                words.starts,
                np.flatnonzero(np.frombuffer(joined.translate(is_delimiter), bool)),
            )
            yield _TokenizedChunk(
                chunk,
                words,
                np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(words.row)),
            )


def _batch_by_word_count(chunks: Iterable) -> Iterator[list]:
    """Group chunks into batches of about ``WORDS_PER_TALLY`` words. A chunk's first element has one entry per word."""
    batch, n_words = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_words += len(chunk[0])
        if n_words >= WORDS_PER_TALLY:
            yield batch
            batch, n_words = [], 0
    if batch:
        yield batch


def _hash_phrases(chunk: _TokenizedChunk, max_words: int) -> Iterator[np.ndarray]:
    """For each length up to ``max_words``, yield the language-seeded hashes of the phrases starting at each word."""
    hashes = chunk.rows["seed"].to_numpy().view(np.uint64)[chunk.words.row]
    for offset in range(max_words):
        hashes = _mix_hash(
            hashes + np.roll(chunk.words.hashes.view(np.uint64), -offset)
        )
        yield hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> 33) * MIXING_FACTORS[0]
    return mixed ^ mixed >> 33


def _decode_words(words: TokenizedTexts) -> pa.Array:
    """Return the words as an Arrow string array, backed by the case-folded text with its spaces removed."""
    offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(words.folded.translate(None, b" ")),
    ]
    return pa.Array.from_buffers(pa.string(), len(words.starts), buffers)
