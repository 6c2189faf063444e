"""Detect n-gram overlap between documents and a benchmark, to keep test data from leaking into the training set."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    when,
)

from oddsmill.llm.words import (
    TokenizedTexts,
    split_words,
    iter_text_chunks,
    compute_rolling_hashes,
)
from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    RowSet,
    wrap_with_row_address,
)
from oddsmill.operators.skew import lookup_join, materialize_lookup
from oddsmill.sources.staging import prepare_checkpoint_dir

NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# A Bloom filter has one 64-bit slot per shingle, clamped to these powers of two (0.5 to 64 MB). An oversized
# benchmark only raises the false positive rate; the subsequent join is exact.
BLOOM_SLOT_BITS = range(16, 24)
# Offsets of the three 6-bit fields in a shingle's hash that select its bits within a slot.
BLOOM_SHIFTS = (40, 48, 56)

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark
), split AS (
    SELECT is_doc, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(13, len(words)) AS size,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(2, len(words) - 11))]) AS quote
    FROM split WHERE NOT is_doc AND len(words) > 0
), runs AS (
    SELECT id, unnest([{'first': i, 'quote': array_to_string(words[i:i + size - 1], ' ')}
                       FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows) WHERE is_doc
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS word FROM runs JOIN windows USING (quote))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE is_doc
"""


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all columns and duplicates in the rest.

    Rows are removed with a deletion vector, so the texts are filtered without a shuffle however many are dropped.
    """
    addressed_docs = wrap_with_row_address(docs)
    report = detect_contamination(
        addressed_docs.select("row.doc_id", "row.text", *ROW_ADDRESS_COLUMNS),
        benchmark,
        carried=ROW_ADDRESS_COLUMNS,
    )
    return (
        RowSet(report.filter(col("contaminated")))
        .drop_from(addressed_docs)
        .select("row.*")
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 4,
    min_percent: int = 5,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents.

    Returns ``doc_id``, ``text_md5``, ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word is a hit if a matching window covers it. A document is contaminated if it has any hits and they make up at
    least ``min_percent`` percent of its words. Text is ASCII-lowercased and split on non-alphanumeric ASCII characters.

    This is a prefix-filtered set join. A document that contains a window contains all of its shingles, so it is enough
    to join on the one that is rarest in the corpus. This keeps boilerplate phrases from generating candidates. Each
    candidate is then verified: the window must fit in the document around that shingle and match word for word.

    Null text is treated as empty, and items without words produce no windows. Each row of ``docs`` yields one output
    row, regardless of its id. Duplicate items count once; an item with a null id produces hits but is omitted from
    ``item_ids``. Shingle frequency ties are broken by hash. Integer columns listed in ``carried`` are passed through,
    and other columns are ignored. An empty benchmark produces no hits. A long text needs about 20 times its size in
    task memory.
    """
    prepare_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text"), *carried
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], NON_ALPHANUMERIC_BYTES)
            windows = []
            for row, (item_start, item_end) in enumerate(
                zip(words.bounds.tolist(), words.bounds[1:].tolist())
            ):
                if size := min(window_words, item_end - item_start):
                    width = min(shingle_words, size)
                    shingles = compute_rolling_hashes(
                        words.hashes[item_start:item_end], width
                    ).tolist()
                    for start in range(item_end - item_start - size + 1):
                        window_text = _join_words(
                            words, item_start + start, item_start + start + size
                        )
                        windows.append(
                            (
                                row,
                                window_text,
                                size,
                                width,
                                shingles[start : start + size - width + 1],
                            )
                        )
            if windows:
                row_indices, *columns = map(pa.array, zip(*windows))
                names = ["item_id", "quote", "size", "width", "shingles"]
                yield pa.record_batch(
                    [chunk["item_id"].take(row_indices), *columns], names
                )

    shingle_stats = Observation()
    shingles = (
        benchmark.select(col("item_id").cast("string"), "text")
        .mapInArrow(
            extract_windows,
            "item_id string, quote string, size bigint, width bigint, shingles array<bigint>",
        )
        .observe(
            shingle_stats,
            collect_set("width").alias("widths"),
            F.sum(F.size("shingles")).alias("shingles"),
        )
        .checkpoint()
        .select(
            "item_id",
            "quote",
            "size",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    widths = shingle_stats.get["widths"]
    shingle_bloom = _build_bloom_filter(shingles, shingle_stats.get["shingles"] or 0)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], NON_ALPHANUMERIC_BYTES)
            for width in widths:
                hashes, counts = np.unique(
                    _probe_bloom_filter(words, width, shingle_bloom.value)[1],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": hashes, "count": counts})

    frequencies = materialize_lookup(
        texts.select("text")
        .mapInArrow(count_shingles, "shingle bigint, count bigint")
        .groupBy("shingle")
        .agg(F.sum("count").alias("frequency"))
    )
    prefixes = materialize_lookup(
        lookup_join(shingles, frequencies, ["shingle"], "left")
        .groupBy("item_id", "quote", "size")
        .agg(F.min(struct("frequency", "shingle", "offset")).alias("rarest"))
        # Nulls sort first, so this drops windows that can't match because a shingle is absent from the corpus.
        .filter(col("rarest.frequency").isNotNull())
        .select("item_id", "quote", "size", "rarest.shingle", "rarest.offset")
    )
    prefix_bloom = _build_bloom_filter(prefixes.rows, prefixes.n_rows)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_type = pa.struct(
            {
                "shingle": pa.int64(),
                "position": pa.int64(),
                "lead": pa.int64(),
                "context": pa.string(),
            }
        )
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"], NON_ALPHANUMERIC_BYTES)
            candidates = [[] for _ in range(len(chunk))]
            for width in widths:
                # A shingle shorter than shingle_words is an entire item, so it needs no surrounding context.
                context_size = window_words - width if width == shingle_words else 0
                for pos, shingle in zip(
                    *_probe_bloom_filter(words, width, prefix_bloom.value)
                ):
                    row = words.row[pos]
                    start = max(pos - context_size, words.bounds[row])
                    end = min(pos + width + context_size, words.bounds[row + 1])
                    candidates[row].append(
                        (
                            shingle,
                            pos - words.bounds[row],
                            pos - start,
                            _join_words(words, start, end),
                        )
                    )
            columns = [
                chunk["doc_id"],
                chunk["text_md5"],
                np.diff(words.bounds),
                pa.array(candidates, pa.list_(candidate_type)),
            ]
            passthrough = [chunk[name].cast(pa.int64()) for name in carried]
            yield pa.record_batch(
                passthrough + columns,
                [*carried, "doc_id", "text_md5", "n_words", "sites"],
            )

    scanned_docs = (
        texts.withColumn("text_md5", md5("text"))
        .mapInArrow(
            find_candidates,
            f"{''.join(f'{name} bigint, ' for name in carried)}doc_id bigint, text_md5 string, n_words bigint, "
            "sites array<struct<shingle: bigint, position: bigint, lead: bigint, context: string>>",
        )
        .withColumn("row_id", monotonically_increasing_id())
        .checkpoint()
    )
    window_start = col("position") - col("offset")
    candidate_words = F.slice(
        split("context", " "), col("lead") - col("offset") + 1, col("size")
    )
    hits = (
        lookup_join(
            scanned_docs.select("row_id", "n_words", inline("sites")),
            prefixes,
            ["shingle"],
            "inner",
        )
        .filter(
            when(
                (col("lead") >= col("offset"))
                & (window_start + col("size") <= col("n_words")),
                array_join(candidate_words, " ") == col("quote"),
            )
        )
        .groupBy("row_id")
        .agg(
            flatten(
                collect_set(sequence(window_start, window_start + col("size") - 1))
            ).alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = F.size("hit_words").cast("bigint")
    return (
        scanned_docs.join(hits, "row_id", "left")
        .withColumn(
            "hit_words", sort_array(array_distinct(coalesce("hit_words", array())))
        )
        .select(
            "doc_id",
            "text_md5",
            "n_words",
            n_hit.alias("n_hit"),
            "hit_words",
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            *carried,
        )
    )


def _join_words(words: TokenizedTexts, start: int, end: int) -> str:
    """Join the words in the range ``[start, end)`` with single spaces."""
    return b" ".join(
        words.folded[words.starts[start] : words.ends[end - 1]].split()
    ).decode(errors="replace")


def _build_bloom_filter(shingles: DataFrame, n_shingles: int) -> Broadcast:
    """Build and broadcast a Bloom filter on ``shingle`` to prune nearly all corpus shingles before the join."""
    n_slots = 1 << min(
        max(n_shingles.bit_length(), BLOOM_SLOT_BITS[0]), BLOOM_SLOT_BITS[-1]
    )
    mask1, mask2, mask3 = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright("shingle", shift).bitwiseAND(63).cast("int"),
        )
        for shift in BLOOM_SHIFTS
    )
    populated_slots = (
        shingles.groupBy(col("shingle").bitwiseAND(n_slots - 1).alias("slot"))
        .agg(bit_or(mask1.bitwiseOR(mask2).bitwiseOR(mask3)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(n_slots, np.int64)
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(slots)


def _probe_bloom_filter(
    words: TokenizedTexts, width: int, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the shingles that may be in the Bloom filter."""
    positions = words.whole_windows(width)
    hashes = compute_rolling_hashes(words.hashes, width)[positions]
    for shift in BLOOM_SHIFTS:
        is_set = (slots[hashes & (len(slots) - 1)] >> ((hashes >> shift) & 63)) & 1 == 1
        positions = positions[is_set]
        hashes = hashes[is_set]
    return positions, hashes
