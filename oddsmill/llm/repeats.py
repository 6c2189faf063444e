"""Deduplicate text within and across documents, keeping the earliest occurrence.

``remove_repeated_units`` compares digests of whole lines, paragraphs and passages. ``remove_repeated_runs`` builds a
suffix array over lines, so it also finds runs of lines that are individually too short to be significant.

Occurrences are ordered by ``doc_id``, then by position. Rows with a null id sort last, ordered by text hash.
Digests are 64-bit, so among 10**12 units about one in ten million would have a hash collision.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_prepend,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    every,
    explode,
    flatten,
    floor,
    from_json,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from oddsmill.llm.words import (
    TokenizedTexts,
    split_words,
    iter_text_chunks,
    compute_rolling_hashes,
)
from oddsmill.operators.addresses import (
    ROW_ADDRESS_COLUMNS,
    ColumnTransform,
    wrap_with_row_address,
    with_annotations,
)
from oddsmill.operators.skew import Frame, Running, salted_join, with_running_aggregates
from oddsmill.sources.staging import prepare_checkpoint_dir, scratch_folder

UNIT_DELIMITERS = {"line": rb"\n", "paragraph": rb"\n[ \t\r]*+\n"}
ANCHOR_WORDS = 8

# Maximum corpus occurrences, words and non-whitespace bytes for a match to count as coincidental.
COINCIDENCE_COUNT = 2
COINCIDENCE_WORDS = 2
COINCIDENCE_BYTES = 20

LINE_PADDING = " \t\r"
# Rank of the empty suffix, which sorts before all others.
EMPTY_SUFFIX = -1
# Each sort compares four ranks, quadrupling the depth (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008).
RANKS_PER_SORT = 4
# Columns that identify a segment (consecutive lines of a document) and describe one of its suffixes.
SEGMENT_KEY = ["doc", "version", "start"]
SUFFIX_COLUMNS = [*SEGMENT_KEY, "position", "n_lines", "line_before"]
BLOCKS_PER_MERGE = 64


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and 50-word passages across all documents, keeping coincidental matches."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_units(docs)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines across all documents, keeping coincidental matches."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_runs(docs.select("doc_id", "text"))


def _document_order() -> Column:
    """Return a non-null document sort key. Null ids fall back to a text hash, which avoids skew."""
    return coalesce(
        col("doc_id").cast("bigint"),
        shiftrightunsigned(xxhash64("text"), 2) + (1 << 62),
    )


class TextUnits(NamedTuple):
    """Deduplication units for a batch of texts. Units of the same kind are in text order."""

    first: np.ndarray  # index of the first word
    stop: np.ndarray  # exclusive end word index
    digest: np.ndarray
    anchor: np.ndarray  # equal for equal digests, and shared by neighbouring passages
    is_short: np.ndarray  # whether the unit is short enough to match by coincidence


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
    spare_chance_matches: bool = True,
) -> DataFrame:
    """Remove duplicate units and return ``doc_id``, the remaining ``text``, ``removed_spans`` and ``n_removed_chars``.

    A unit is a line or paragraph of at least ``min_words`` words. Since a quotation may start and end mid-line, every
    window of ``passage_words`` words is also a unit, unless that is None. Units are compared with A-Z lowercased and
    whitespace collapsed. The earliest occurrence is kept, and later ones are removed from their first word to their
    last. Spans are end-exclusive code point offsets into the original text.

    A line or paragraph of one or two short words may match by coincidence. With ``spare_chance_matches`` it is
    deduplicated only if it occurs at least three times, regardless of how many rows contain it.

    There are as many passages as words, so they are first grouped by anchor (minimizer): the minimum hash of their
    ``ANCHOR_WORDS``-word shingles, shared by about twenty neighbours. Digests are shuffled only if their anchor also
    occurs in another document. Both steps are aggregations, so a passage found in every document is not a hot key.

    Null and empty texts are unchanged. A long text needs about twenty times its size in task memory. Each input row
    yields one output row. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    Other columns are ignored. Empty input returns no rows.
    """
    delimiter_regex = re.compile(UNIT_DELIMITERS[unit])

    def extract_units(texts: pa.Array) -> tuple[TokenizedTexts, TextUnits]:
        words = split_words(texts)
        joined = b" ".join(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        breaks = np.searchsorted(
            words.starts, [match.end() for match in delimiter_regex.finditer(joined)]
        )
        bounds = np.union1d(breaks, words.bounds)
        has_min_words = np.diff(bounds) >= min_words
        first = bounds[:-1][has_min_words]
        stop = bounds[1:][has_min_words]
        digests = [
            xxhash.xxh3_64_intdigest(words.hashes[a:b].data)
            for a, b in zip(first.tolist(), stop.tolist())
        ]
        digest = np.array(digests, np.uint64).view(np.int64)
        byte_cumsum = np.append(0, np.cumsum(words.ends - words.starts))
        is_short = (stop - first <= COINCIDENCE_WORDS) & (
            byte_cumsum[stop] - byte_cumsum[first] <= COINCIDENCE_BYTES
        )
        units = TextUnits(first, stop, digest, digest, is_short & spare_chance_matches)
        if passage_words:
            shingle_size = min(ANCHOR_WORDS, passage_words)
            min_hashes = compute_rolling_hashes(words.hashes, shingle_size)
            window_size = 1
            while step := min(
                window_size, passage_words - shingle_size + 1 - window_size
            ):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                window_size = window_size + step
            starts = words.whole_windows(passage_words)
            digest = compute_rolling_hashes(words.hashes, passage_words)[starts]
            passages = TextUnits(
                starts,
                starts + passage_words,
                digest,
                min_hashes[starts],
                np.zeros(len(starts), bool),
            )
            units = TextUnits(*map(np.concatenate, zip(units, passages)))
        return words, units

    # The functions below use hash + row index as a composite (hash, row) key.
    def is_in_row_list(
        hashes: np.ndarray, rows: np.ndarray, row_lists: pa.ListArray
    ) -> np.ndarray:
        lookup_keys = (
            row_lists.flatten().to_numpy()
            + pc.list_parent_indices(row_lists).to_numpy()
        )
        return pd.Index(hashes + rows).isin(lookup_keys)

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, units = extract_units(chunk["text"])
            rows = words.row[units.first]
            anchor_keys = units.anchor + rows
            should_emit = (np.diff(anchor_keys, prepend=0) != 0) | units.is_short
            columns = [
                units.anchor[should_emit],
                chunk["doc"].take(rows[should_emit]),
                units.is_short[should_emit],
            ]
            yield pa.record_batch(columns, ["anchor", "doc", "is_short"])

    def emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, units = extract_units(chunk["text"])
            rows = words.row[units.first]
            is_shared = ~is_in_row_list(units.anchor, rows, chunk["own_anchors"])
            yield pa.record_batch(
                {
                    "digest": units.digest[is_shared],
                    "doc": chunk["doc"].take(rows[is_shared]),
                }
            )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        for chunk in iter_text_chunks(batches):
            words, units = extract_units(chunk["text"])
            rows = words.row[units.first]
            is_owned = is_in_row_list(units.anchor, rows, chunk["own_anchors"])
            is_coincidental = is_owned & units.is_short
            is_owned[~is_owned] = is_in_row_list(
                units.digest[~is_owned], rows[~is_owned], chunk["first_digests"]
            )
            is_duplicate = (
                ~is_owned | pd.Index(units.digest + rows).duplicated()
            ) & ~is_coincidental

            texts, spans = chunk["text"].cast(pa.binary()).to_pylist(), [
                [] for _ in range(len(chunk))
            ]
            for row, byte_spans in _merge_spans(
                words, units.first[is_duplicate], units.stop[is_duplicate]
            ).items():
                bounds = [0, *byte_spans, len(texts[row])]
                parts = [
                    texts[row][start:stop] for start, stop in zip(bounds, bounds[1:])
                ]
                offsets = list(
                    accumulate(len(part.decode(errors="replace")) for part in parts)
                )
                texts[row], spans[row] = b"".join(parts[0::2]), list(
                    zip(offsets[0::2], offsets[1::2])
                )
            columns = [
                chunk["doc_id"],
                pa.array(texts, pa.binary()).view(pa.string()),
                pa.array(spans, spans_type),
            ]
            yield pa.record_batch(columns, ["doc_id", "text", "removed_spans"])

    texts = docs.select(
        _document_order().alias("doc"), col("doc_id").cast("bigint"), "text"
    )
    n_short = col("n_short")
    own_anchors = (
        texts.mapInArrow(emit_anchors, "anchor bigint, doc bigint, is_short boolean")
        .groupBy("anchor")
        .agg(
            F.min("doc").alias("doc"),
            F.max("doc").alias("last_doc"),
            count_if("is_short").alias("n_short"),
        )
        # For a coincidental match, assign the anchor to both documents.
        .where(
            when(n_short == 0, col("doc") == col("last_doc")).otherwise(
                n_short <= COINCIDENCE_COUNT
            )
        )
        .select(
            explode(array_distinct(array("doc", "last_doc"))).alias("doc"), "anchor"
        )
        # A document's anchors are spread across all tasks, so map-side aggregation would gain nothing.
        .repartition("doc")
        .groupBy("doc")
        .agg(collect_list("anchor").alias("own_anchors"))
    )
    # Both consumers of this join reuse the same exchange, so the texts are shuffled only once.
    texts_with_anchors = texts.join(own_anchors, "doc", "left")
    first_digests = (
        texts_with_anchors.mapInArrow(emit_digests, "digest bigint, doc bigint")
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"))
        .repartition("doc")
        .groupBy("doc")
        .agg(collect_list("digest").alias("first_digests"))
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        texts_with_anchors.join(first_digests, "doc", "left")
        .mapInArrow(
            remove_duplicates,
            "doc_id bigint, text string, removed_spans array<struct<start: bigint, end: bigint>>",
        )
        .withColumn("n_removed_chars", n_removed)
    )


def _merge_spans(
    words: TokenizedTexts, first: np.ndarray, stop: np.ndarray
) -> dict[int, list[int]]:
    """Merge overlapping or adjacent word ranges. Return alternating start and end byte offsets for each row."""
    order = np.argsort(first, kind="stable")
    first = first[order]
    max_stop = np.maximum.accumulate(stop[order])
    rows = words.row[first]
    is_start = np.ones(len(first), bool)
    is_start[1:] = (first[1:] > max_stop[:-1]) | (rows[1:] != rows[:-1])
    spans: dict[int, list[int]] = {}
    for row, start, end in zip(
        rows[is_start],
        words.starts[first[is_start]],
        words.ends[max_stop[np.roll(is_start, -1)] - 1],
    ):
        spans.setdefault(row, []).extend(
            (start - words.text_starts[row], end - words.text_starts[row])
        )
    return spans


def remove_repeated_runs(
    docs: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    block_size: int = 8192,
    spare_chance_matches: bool = True,
) -> DataFrame:
    """Remove every run of lines that also occurs at an earlier position.

    Runs of any length qualify unless ``min_lines`` or ``min_chars`` is raised. A run of one or two short words may
    match by coincidence; with ``spare_chance_matches`` its lines are removed only if they occur at least three times,
    regardless of how many documents contain them. Lines are trimmed before comparison. Blank lines are ignored and
    preserved. Only line hashes are shuffled: edits are applied by row address, so texts are read twice instead.

    All columns are preserved, with ``text`` deduplicated. ``removed_runs`` holds the first and last original line
    number of each removed run, and ``n_removed_lines`` counts the removed lines; existing columns with these names are
    overwritten. A null text stays null, and a text with every line removed becomes empty. Runtime is linear in a text's
    line count, plus one pass for each quadrupling of its longest repeat. Rows with the same id and text are treated as
    one document and get the same result; other rows sharing an id are ordered by text hash. Empty input returns no rows.
    """
    prepare_checkpoint_dir(docs.sparkSession)
    addressed_rows = wrap_with_row_address(docs)
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(LINE_PADDING))
    )
    line_hashes = transform(
        array_remove(trimmed_lines, ""), lambda line: xxhash64(line)
    )
    hashed_docs = (
        addressed_rows.select(*ROW_ADDRESS_COLUMNS, "row.doc_id", "row.text")
        .select(
            *ROW_ADDRESS_COLUMNS,
            _document_order().alias("doc"),
            xxhash64("text").alias("version"),
            line_hashes.alias("lines"),
        )
        .checkpoint()
    )
    segments = find_repeated_segments(
        hashed_docs.drop(*ROW_ADDRESS_COLUMNS).distinct()
    ).checkpoint()

    # Deduplicate identical segments (e.g. from copied documents) so only the earliest enters the suffix array.
    unique_segments = (
        segments.groupBy("lines")
        .agg(F.min(struct(*SEGMENT_KEY)).alias("at"))
        .select("at.*", "lines")
        .checkpoint()
    )
    offset = col("offset")
    duplicate_segment_matches = (
        segments.join(unique_segments, SEGMENT_KEY, "left_anti")
        .withColumn(
            "offset",
            explode(sequence(lit(0), least(size("lines"), lit(COINCIDENCE_WORDS)) - 1)),
        )
        .select("doc", "version", col("start") + offset, size("lines") - offset)
    )
    # A length of 0 marks a line that is too frequent to be a coincidental match.
    common_lines = segments.select("doc", "version", explode("common"), lit(0))
    edits = (
        find_earlier_matches(build_suffix_array(unique_segments), block_size)
        .union(duplicate_segment_matches)
        .union(common_lines)
        .groupBy("doc", "version")
        .agg(
            flatten(sort_array(collect_list(array("position", "length")))).alias("cut")
        )
    )
    annotations = salted_join(
        hashed_docs.drop("lines"), edits, ["doc", "version"], "inner"
    )

    def apply_edits(
        text: str, flat_matches: list[int]
    ) -> tuple[str, list[list[int]], int]:
        matches = list(zip(flat_matches[0::2], flat_matches[1::2]))
        common_positions = {position for position, length in matches if not length}
        lines = text.split("\n")
        line_numbers = [i for i, line in enumerate(lines) if line.strip(LINE_PADDING)]
        char_cumsum = [
            0,
            *accumulate(len(lines[i].strip(LINE_PADDING)) for i in line_numbers),
        ]
        runs = []
        for position, length in matches:
            if spare_chance_matches and 0 < length <= COINCIDENCE_WORDS:
                words = (
                    " ".join(
                        lines[i] for i in line_numbers[position : position + length]
                    )
                    .encode()
                    .split()
                )
                if (
                    len(words) <= COINCIDENCE_WORDS
                    and sum(map(len, words)) <= COINCIDENCE_BYTES
                ):
                    length = next(
                        (
                            n
                            for n in range(length)
                            if position + n not in common_positions
                        ),
                        length,
                    )
            if (
                length >= max(min_lines, 1)
                and char_cumsum[position + length] - char_cumsum[position] >= min_chars
            ):
                if not runs or position > runs[-1][1]:
                    runs.append([position, position])
                runs[-1][1] = max(runs[-1][1], position + length)
        removed_lines = {i for first, stop in runs for i in line_numbers[first:stop]}
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_lines
        )
        return (
            deduped_text,
            [(line_numbers[first], line_numbers[stop - 1]) for first, stop in runs],
            len(removed_lines),
        )

    def apply_batch_edits(texts: pa.Array, matches: pa.Array) -> pa.Array:
        runs_type = pa.list_(
            pa.struct({"first_line": pa.int64(), "last_line": pa.int64()})
        )
        results = (
            (
                apply_edits(text.as_py().decode(errors="replace"), row_matches.as_py())
                if row_matches.is_valid
                else (None, [], 0)
            )
            for text, row_matches in zip(texts.cast(pa.binary()), matches)
        )
        return pa.array(
            results,
            pa.struct({"text": pa.string(), "runs": runs_type, "n_lines": pa.int64()}),
        )

    result_type = "text string, runs array<struct<first_line: bigint, last_line: bigint>>, n_lines bigint"
    annotated_rows = with_annotations(
        addressed_rows,
        annotations,
        "cut",
        ColumnTransform(apply_batch_edits, col("row.text"), result_type),
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("cut.text", "row.text"))
        .withField("removed_runs", col("cut.runs"))
        .withField("n_removed_lines", col("cut.n_lines"))
    )
    return annotated_rows.select(updated_row.alias("row")).select("row.*")


def find_repeated_segments(hashed_docs: DataFrame) -> DataFrame:
    """Split the ``lines`` of each ``(doc, version)`` at globally unique lines, since no repeat can span them.

    Returns each remaining segment with its ``start``, its ``lines``, and the positions of frequent lines in ``common``.
    """
    lines = hashed_docs.select(
        "doc", "version", posexplode("lines").alias("position", "line")
    )
    repeated_lines = lines.groupBy("line").count().where(col("count") > 1)
    doc_window = Window.partitionBy("doc", "version").orderBy("position")
    return (
        salted_join(lines, repeated_lines, ["line"], "inner")
        .withColumn("stretch", col("position") - row_number().over(doc_window))
        .groupBy("doc", "version", "stretch")
        .agg(
            F.min("position").cast("bigint").alias("start"),
            sort_array(collect_list(struct("position", "line")))["line"].alias("lines"),
            collect_list(when(col("count") > COINCIDENCE_COUNT, col("position"))).alias(
                "common"
            ),
        )
        .drop("stretch")
    )


def build_suffix_array(segments: DataFrame) -> DataFrame:
    """Sort the suffixes of the ``lines`` of all ``(doc, version)`` by prefix doubling (Larsson and Sadakane, 2007).

    Returns each suffix's ``doc``, ``version`` and ``position``, its 1-based array index ``place``, and ``lcp``: the
    length in lines of its longest common prefix with the previous suffix. A document may be passed as several
    segments, each with its ``start`` position.
    """
    start = col("start") if "start" in segments.columns else lit(0)
    segments = segments.select(
        "doc", "version", start.cast("bigint").alias("start"), "lines"
    )
    scratch_dir = scratch_folder(segments.sparkSession)
    segment_window = Window.partitionBy(*SEGMENT_KEY)

    def build_suffix_struct(_line: Column, offset: Column) -> Column:
        return struct(
            (col("start") + offset).alias("position"),
            (size("lines") - offset).alias("n_lines"),
            get("lines", offset - 1).alias("line_before"),
            F.slice("lines", offset + 1, RANKS_PER_SORT).alias("ahead"),
        )

    # ``rank`` counts the suffixes that sort lower on their first ``depth`` lines, and each pass increases the depth.
    # A unique rank is therefore final. Its suffix stays in the loop only for lookups within its own segment.
    zero = lit(0).cast("bigint")
    unsorted = segments.select(
        *SEGMENT_KEY, inline(transform("lines", build_suffix_struct))
    )
    depth, finalized_dfs, is_final = RANKS_PER_SORT, [], col("is_final")
    suffixes = _refine_ranks(
        unsorted.withColumns({"rank": zero, "split_at": zero}), None, depth, scratch_dir
    )
    while True:
        finalized_dfs.append(suffixes.rows.where(is_final & col("is_new")))
        if not suffixes.may_have_ties:
            break
        leads = (
            F.lead("rank", step * depth, EMPTY_SUFFIX)
            for step in range(1, RANKS_PER_SORT)
        )
        next_ranks = array(
            *(lead.over(segment_window.orderBy("position")) for lead in leads)
        )
        paired = suffixes.rows.withColumns(
            {"ahead": next_ranks, "is_needed": ~every(is_final).over(segment_window)}
        )
        depth *= RANKS_PER_SORT
        lookup_suffixes = paired.where(is_final & col("is_needed"))
        suffixes = _refine_ranks(
            paired.where(~is_final), lookup_suffixes, depth, scratch_dir
        )

    sorted_suffixes = with_running_aggregates(
        reduce(DataFrame.unionByName, finalized_dfs).select(
            "rank", *SUFFIX_COLUMNS, "split_at"
        ),
        keys=[],
        order=["rank", *SEGMENT_KEY, "position"],
        place=Running(F.sum, lit(1)),
        above=Running(F.max, struct("rank", *SUFFIX_COLUMNS), Frame.BEFORE),
    )

    # If adjacent suffixes are preceded by the same line, their LCP is one less than that of the suffixes starting there.
    # Only the irreducible pairs are compared, in O(n log n) total (Kärkkäinen, Manzini and Puglisi, 2009).
    split_bound = when(col("rank") != col("above.rank"), col("split_at") - 1)
    max_lcp = least(split_bound, "n_lines", coalesce("above.n_lines", lit(0))).cast(
        "int"
    )
    is_reducible = coalesce(col("line_before") == col("above.line_before"), lit(False))
    first_mismatch = array_position(
        zip_with("lines", "lines_above", lambda a, b: a == b), False
    )
    irreducible_lcp = when(first_mismatch > 0, first_mismatch - 1).otherwise(
        array_size("lines")
    )
    prev_segment_key = [f"{name}_above" for name in SEGMENT_KEY]
    prev_offset = col("position_above") - col("start_above")
    match_end = F.last("match_end", ignorenulls=True).over(
        segment_window.orderBy("position")
    )
    return (
        sorted_suffixes.select(
            *SEGMENT_KEY,
            "position",
            "place",
            when(~is_reducible, max_lcp).alias("at_most"),
            *(
                col("above")[name].alias(f"{name}_above")
                for name in (*SEGMENT_KEY, "position")
            ),
        )
        .join(segments.toDF(*prev_segment_key, "lines_above"), prev_segment_key, "left")
        .withColumn("lines_above", F.slice("lines_above", prev_offset + 1, "at_most"))
        .join(segments, SEGMENT_KEY)
        .withColumn(
            "lines", F.slice("lines", col("position") - col("start") + 1, "at_most")
        )
        .select(
            *SEGMENT_KEY,
            "position",
            "place",
            (col("position") + irreducible_lcp).alias("match_end"),
        )
        .select(
            "doc",
            "version",
            "position",
            "place",
            (match_end - col("position")).alias("lcp"),
        )
    )


class _RankedSuffixes(NamedTuple):
    rows: DataFrame
    may_have_ties: bool


def _refine_ranks(
    unsorted: DataFrame, finalized: DataFrame | None, depth: int, scratch_dir: str
) -> _RankedSuffixes:
    """Increase each rank by the number of equally ranked suffixes with a lower ``ahead``, staging all rows in Parquet.

    Uses one range sort and no join. Suffixes are counted within similarly sized range partitions (slices), so even a
    rank shared by a third of them causes no skew. Each slice reports its first and last suffix, which are used to
    correct for ranks that span slice boundaries.
    """
    spark = unsorted.sparkSession
    path = f"{scratch_dir}/depth-{depth}"
    sort_key = array_prepend("ahead", col("rank"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_window = Window.partitionBy("slice").orderBy("rank", "ahead")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    row_no, pair_start, prev_key, next_key = map(
        col, ("row_no", "pair_start", "before", "after")
    )
    rank_start = F.max(when(~prev_key[0].eqNullSafe(col("rank")), row_no)).over(
        running_window
    )

    metrics = Observation()
    edge_row = struct(
        "slice", "row_no", sort_key.alias("pair"), "pair_start", "rank_start", "n_lines"
    )
    local_ranks = (
        unsorted.select(*SUFFIX_COLUMNS, "rank", "ahead", "split_at")
        .repartitionByRange("rank", "ahead", "doc", "position")
        .withColumn("slice", spark_partition_id())
        .repartitionById(n_partitions, "slice")
        .withColumns(
            {
                "row_no": row_number().over(slice_window),
                "pair_start": rank().over(slice_window),
                "before": lag(sort_key).over(slice_window),
                "after": F.lead(sort_key).over(slice_window),
            }
        )
        .withColumns(
            {
                "rank_start": rank_start,
                "is_tied": prev_key.eqNullSafe(sort_key)
                | next_key.eqNullSafe(sort_key),
            }
        )
        .withColumn("n_lower_in_slice", pair_start - col("rank_start"))
    )
    if finalized is not None:
        local_ranks = local_ranks.unionByName(
            finalized.select(*SUFFIX_COLUMNS, "rank", "split_at"),
            allowMissingColumns=True,
        )
    staged = local_ranks.observe(
        metrics,
        collect_set(
            when(
                row_no.isNotNull() & (prev_key.isNull() | next_key.isNull()),
                to_json(edge_row),
            )
        ).alias("edges"),
        count_if(col("is_tied") & (col("n_lines") >= depth)).alias("ties"),
    ).select(
        *SUFFIX_COLUMNS,
        "rank",
        "ahead",
        "split_at",
        "slice",
        "is_tied",
        "n_lower_in_slice",
    )
    staged.write.parquet(path)

    boundaries, has_boundary_ties = _compute_slice_boundaries(
        map(json.loads, metrics.get["edges"]), depth
    )
    boundary_schema = "array<struct<before: array<bigint>, after: array<bigint>, n_rank: bigint, n_pair: bigint>>"
    boundary = get(
        from_json(lit(json.dumps(boundaries)), boundary_schema), col("slice")
    )
    continues_rank = boundary["before"][0] == col("rank")
    continues_key = boundary["before"].eqNullSafe(sort_key)
    n_lower = coalesce(
        col("n_lower_in_slice")
        + when(continues_rank, boundary["n_rank"]).otherwise(0)
        - when(continues_key, boundary["n_pair"]).otherwise(0),
        lit(0),
    )
    is_new = col("slice").isNotNull()
    is_tied = col("is_tied") | continues_key | boundary["after"].eqNullSafe(sort_key)
    rows = spark.read.schema(staged.schema).parquet(path)
    ranked = rows.select(
        *SUFFIX_COLUMNS,
        (col("rank") + n_lower).alias("rank"),
        when(n_lower > 0, depth).otherwise(col("split_at")).alias("split_at"),
        (~is_new | ~is_tied | (col("n_lines") < depth)).alias("is_final"),
        is_new.alias("is_new"),
    )
    return _RankedSuffixes(ranked, has_boundary_ties or metrics.get["ties"] > 0)


def _compute_slice_boundaries(
    edge_rows: Iterable[dict], depth: int
) -> tuple[list[dict], bool]:
    """Return each slice's preceding and following sort keys, and counts of earlier suffixes with the preceding rank/key.

    Also returns whether any unresolved tie spans a slice boundary.
    """
    first_rows, last_rows = {}, {}
    for row in sorted(edge_rows, key=lambda row: (row["slice"], row["row_no"])):
        first_rows.setdefault(row["slice"], row)
        last_rows[row["slice"]] = row
    boundaries = [{} for _ in range(max(last_rows, default=0) + 1)]
    has_ties = False
    for slice_id, next_slice_id in pairwise(last_rows):
        last, first, boundary = (
            last_rows[slice_id],
            first_rows[next_slice_id],
            boundaries[slice_id],
        )
        n_rank, n_pair = (
            last["row_no"] - last[start] + 1 for start in ("rank_start", "pair_start")
        )
        if boundary and boundary["before"][0] == last["pair"][0]:
            n_rank += boundary["n_rank"]
            n_pair += boundary["n_pair"] if boundary["before"] == last["pair"] else 0
        boundary["after"] = first["pair"]
        boundaries[next_slice_id] = {
            "before": last["pair"],
            "n_rank": n_rank,
            "n_pair": n_pair,
        }
        has_ties |= last["pair"] == first["pair"] and last["n_lines"] >= depth
    return boundaries, has_ties


def find_earlier_matches(suffixes: DataFrame, block_size: int) -> DataFrame:
    """Return the ``length`` of the longest previously seen run at each ``doc``, ``version`` and ``position``.

    Suffixes that start with the same repeated run form an LCP interval of the suffix array, and these intervals nest.
    They are closed bottom-up: the earliest suffix becomes the interval's representative, and the rest are reported as
    duplicates. Each block of the array closes the intervals it fully contains. The remaining suffixes, at most two per
    length, are merged with those from neighbouring blocks.
    """

    def close_intervals(block: pd.DataFrame) -> pd.DataFrame:
        columns = ["place", "lcp", "doc", "version", "position"]
        duplicates, stack = [], []
        for index, lcp, *suffix in (
            block.sort_values("place")[columns].to_numpy().tolist()
        ):
            while len(stack) > 1 and stack[-1][1] >= max(lcp, stack[-2][1]):
                _, length, right = stack.pop()
                left = stack[-1][2]
                stack[-1][2] = min(left, right)
                if length:
                    duplicates.append((False, index, length, *max(left, right)))
            stack.append([index, lcp, suffix])
        open_rows = [(True, index, lcp, *suffix) for index, lcp, suffix in stack]
        return pd.DataFrame(duplicates + open_rows, columns=["is_open", *columns])

    input_metrics = Observation()
    suffixes = suffixes.observe(
        input_metrics, count("*").alias("suffixes")
    ).checkpoint()
    # Append a sentinel suffix with an LCP of 0 to close all remaining intervals.
    sentinel_index = input_metrics.get["suffixes"] + 1
    sentinel = suffixes.sparkSession.range(
        sentinel_index, sentinel_index + 1, numPartitions=1
    ).toDF("place")
    suffixes = suffixes.unionByName(sentinel, allowMissingColumns=True).fillna(0)

    match_dfs = []
    while True:
        level = suffixes.groupBy(floor(col("place") / block_size)).applyInPandas(
            close_intervals,
            "is_open boolean, place bigint, lcp bigint, doc bigint, version bigint, position bigint",
        )
        is_last_level = block_size > sentinel_index
        level = level if is_last_level else level.checkpoint()
        match_dfs.append(
            level.where(~col("is_open")).select(
                "doc", "version", "position", col("lcp").alias("length")
            )
        )
        if is_last_level:
            return reduce(DataFrame.unionByName, match_dfs)
        suffixes = level.where(col("is_open"))
        block_size = block_size * BLOCKS_PER_MERGE
