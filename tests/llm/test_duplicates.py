"""Repeated units, repeated runs of lines, near duplicates and quotations, against brute force."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import create_map, explode, lit

from oddsmill.llm import decontamination, near_duplicates, repeats
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)


def is_short(words):
    return len(words) <= 2 and sum(map(len, words)) <= 20


def reference_duplicate_spans(
    rows, separator, min_words, passage_words, exempt_units=()
):
    """Return the character spans that duplicate an earlier unit, keyed by document ID."""
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        word_matches = list(re.finditer(r"[^ \t-\r]+", text))
        words = [match[0].encode().lower() for match in word_matches]
        gaps = [
            text[left.end() : right.start()]
            for left, right in zip(word_matches, word_matches[1:])
        ]
        boundaries = [
            0,
            *(i for i, gap in enumerate(gaps, 1) if re.search(separator, gap)),
        ]
        units = [
            ("unit", start, stop)
            for start, stop in zip(boundaries, [*boundaries[1:], len(words)])
            if stop - start >= min_words
        ]
        if passage_words:
            units += [
                ("passage", start, start + passage_words)
                for start in range(len(words) - passage_words + 1)
            ]
        duplicate_mask = ["-"] * len(words)
        for kind, start, stop in units:
            if (kind, *words[start:stop]) in seen and tuple(
                words[start:stop]
            ) not in exempt_units:
                duplicate_mask[start:stop] = "x" * (stop - start)
            seen.add((kind, *words[start:stop]))
        runs = re.finditer("x+", "".join(duplicate_mask))
        spans[doc_id] = [
            (word_matches[run.start()].start(), word_matches[run.end() - 1].end())
            for run in runs
        ]
    return spans


@pytest.mark.parametrize(
    ("unit", "separator", "min_words", "passage_words"),
    [("line", "\n", 20, 50), ("paragraph", "\n *\n", 3, None)],
)
def test_removes_duplicate_units_at_original_offsets(
    spark, unit, separator, min_words, passage_words
):
    rng = random.Random(1)
    shared_passages = [generate_text(rng, n) for n in (3, 19, 20, 49, 50, 51, 130)] + [
        "la " * 70
    ]

    def generate_document() -> str:
        parts = [
            rng.choice(
                [
                    generate_text(rng, rng.randint(1, 60)),
                    "né 😀",
                    rng.choice(shared_passages),
                ]
            )
            for _ in range(6)
        ]
        return "".join(
            rng.choice([part, part.upper()]) + rng.choice([" ", "\n", "\n \n"])
            for part in parts
        )

    rows = [(doc_id, generate_document()) for doc_id in rng.sample(range(500), 80)] + [
        (600, generate_text(rng, 60_000) + " " + shared_passages[6])
    ]
    result = repeats.remove_repeated_units(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), unit, min_words, passage_words
    ).collect()

    expected = reference_duplicate_spans(rows, separator, min_words, passage_words)
    texts = dict(rows)
    assert sum(map(len, expected.values())) > 10
    assert Counter(
        (row.doc_id, row.text) for row in result if row.doc_id not in texts
    ) == Counter(EDGE_CASE_ROWS)
    assert {
        row.doc_id: list(map(tuple, row.removed_spans))
        for row in result
        if row.doc_id in texts
    } == expected
    for row in (row for row in result if row.doc_id in texts):
        removed_offsets = {
            i for start, end in row.removed_spans for i in range(start, end)
        }
        assert row.text == "".join(
            char for i, char in enumerate(texts[row.doc_id]) if i not in removed_offsets
        )
        assert row.n_removed_chars == len(removed_offsets)


def test_unit_dedup_ignores_matches_between_rows_with_same_id_and_orders_null_ids_last(
    spark,
):
    text = generate_text(random.Random(2), 60)
    result = repeats.remove_repeated_units(
        make_documents_df(spark, [(None, text), (7, text), (7, text), (8, text)])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == {
        (None, ""): 1,
        (7, text): 2,
        (8, ""): 1,
    }


def reference_remove_duplicate_runs(rows, min_chars, min_lines):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(text.split("\n"))
            if line.strip(" \t\r")
        ]
        deleted = set()
        for start in range(len(lines)):
            for stop in range(start + min_lines, len(lines) + 1):
                line_numbers, run = zip(*lines[start:stop])
                if run in seen and sum(map(len, run)) >= min_chars:
                    deleted.update(line_numbers)
                seen.add(run)
        deduplicated[doc_id] = (
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in deleted
            ),
            len(deleted),
        )
    return deduplicated


def test_removes_duplicate_line_runs(spark):
    rng = random.Random(3)
    lines = [
        "yes",
        "no",
        " no\r",
        "é",
        "",
        "a long line that is repeated, but too often alone",
        "maybe so",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices([*lines, generate_text(rng, 3)], k=rng.randint(1, 14))
            ),
        )
        for doc_id in range(70)
    ]
    rows += [
        (70, "\n".join(["la"] * 30)),
        (71, rows[3][1]),
        (72, generate_text(rng, 50_000)),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS).withColumn(
        "n_removed_lines", lit("replaced")
    )
    result = repeats.remove_repeated_runs(
        docs_df, min_chars=12, min_lines=2, block_size=5
    ).collect()

    expected = reference_remove_duplicate_runs(rows, 12, 2)
    assert {
        row.doc_id: (row.text, row.n_removed_lines)
        for row in result
        if row.doc_id in expected
    } == expected
    assert Counter(
        (row.doc_id, row.text) for row in result if row.doc_id not in expected
    ) == Counter(EDGE_CASE_ROWS)
    assert [
        list(map(tuple, row.removed_runs)) for row in result if row.doc_id == 70
    ] == [[(1, 29)]]
    assert all(row[name] == "extra" for row in result for name in CONFLICTING_COLUMNS)


# Synthetic pages as (doc_id, input lines, expected lines after deduplication).
SHORT_DUPLICATE_CASES = [
    (
        1,
        "All rights reserved.|a|Read more|b|Yes.|c|Read more",
        "All rights reserved.|a|Read more|b|Yes.|c",
    ),
    (2, "d|All rights reserved.|e|Read more|Yes.|f|Yes.", "d|e|f"),
    (3, "Read more|g|No.|h|No.|i|Menu|Home", "g|No.|h|No.|i|Menu|Home"),
    (
        4,
        "Menu|Home|j|https://example.org/imprint",
        "Home|j|https://example.org/imprint",
    ),
    (5, "https://example.org/imprint|k|Menu", "k"),
    (
        6,
        "|".join(f"Buy now|{n}" for n in range(1000)),
        "|".join(["Buy now", *map(str, range(1000))]),
    ),
]


def test_removes_short_duplicate_runs_but_keeps_chance_matches(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, lines.replace("|", "\n"))
            for doc_id, lines, _ in SHORT_DUPLICATE_CASES
        ],
    )
    result = {
        row.doc_id: row.text.replace("\n", "|")
        for row in repeats.remove_repeated_runs(docs_df).collect()
    }
    assert result == {doc_id: expected for doc_id, _, expected in SHORT_DUPLICATE_CASES}


def test_removes_short_duplicate_lines_but_keeps_chance_matches(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, lines.replace("|", "\n"))
            for doc_id, lines, _ in SHORT_DUPLICATE_CASES
        ],
    )
    rows = repeats.remove_repeated_units(docs_df).collect()
    result = {row.doc_id: "|".join(filter(None, row.text.split("\n"))) for row in rows}
    assert result == {doc_id: expected for doc_id, _, expected in SHORT_DUPLICATE_CASES}


@pytest.mark.parametrize(
    "remove", [repeats.remove_repeated_runs, repeats.remove_repeated_units]
)
def test_removes_chance_matches_when_exemption_is_disabled(spark, remove):
    docs_df = make_documents_df(spark, [(1, "No.\na\nNo."), (2, "b\na")])
    result = remove(docs_df, spare_chance_matches=False).collect()
    assert sorted(row.text.split() for row in result) == [["No.", "a"], ["b"]]


@pytest.fixture(scope="module")
def sample(samples):
    """Return the sample data directory and its sorted (doc_id, text) rows."""
    rows = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    return str(samples / "sf0.01"), sorted((row["doc_id"], row["text"]) for row in rows)


def test_line_dedup_matches_brute_force_on_sample_data(spark, sample):
    data_dir, rows = sample
    lines_by_doc = {
        doc_id: [
            line.strip(" \t\r") for line in text.split("\n") if line.strip(" \t\r")
        ]
        for doc_id, text in rows
    }
    counts = Counter(line for doc_lines in lines_by_doc.values() for line in doc_lines)
    seen = set()
    expected = {}
    for doc_id, doc_lines in lines_by_doc.items():
        deleted = set()
        # Checking up to three lines is enough: longer runs consist of three-line runs, which never count as short.
        for start, stop in (
            (i, i + n)
            for i in range(len(doc_lines))
            for n in (1, 2, 3)
            if i + n <= len(doc_lines)
        ):
            run = tuple(doc_lines[start:stop])
            if run in seen and (
                not is_short(" ".join(run).encode().split())
                or min(map(counts.get, run)) > 2
            ):
                deleted.update(range(start, stop))
            seen.add(run)
        expected[doc_id] = (
            " ".join(
                line for i, line in enumerate(doc_lines) if i not in deleted
            ).split(),
            len(deleted),
        )
    result = repeats.dedup_lines(spark, data_dir).collect()
    assert {
        row.doc_id: (row.text.split(), row.n_removed_lines) for row in result
    } == expected


def test_substring_dedup_matches_brute_force_on_sample_data(spark, sample):
    data_dir, rows = sample
    counts = Counter(
        tuple(line.encode().lower().split())
        for _, text in rows
        for line in text.split("\n")
    )
    exempt_units = {
        words for words, count in counts.items() if is_short(words) and count <= 2
    }
    result = repeats.dedup_substrings(spark, data_dir).collect()
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result
    } == reference_duplicate_spans(rows, "\n", 1, 50, exempt_units)


def test_line_dedup_handles_very_long_documents(spark):
    lines = [f"this is line {number}" for number in range(30_000)]
    docs_df = make_documents_df(
        spark,
        [
            (1, "\n".join(lines)),
            (2, "\n".join(lines)),
            (3, "\n".join([*lines[5:12], "its own"])),
        ],
    )
    result = sorted(
        repeats.remove_repeated_runs(docs_df)
        .select("doc_id", "n_removed_lines")
        .collect()
    )
    assert result == [(1, 0), (2, 30_000), (3, 7)]


def test_suffix_array_is_sorted_with_correct_lcp_values(spark, as_if_large):
    rng = random.Random(4)
    sequences = {
        doc: rng.choices([-3, 1, 2], [1, 6, 2], k=rng.randint(1, 8))
        for doc in range(40)
    } | {40: [1] * 8}
    sequences_df = spark.createDataFrame(
        sequences.items(), "doc long, lines array<long>"
    ).withColumn("version", lit(0))
    rows = repeats.build_suffix_array(sequences_df).orderBy("place").collect()

    suffixes = [sequences[row.doc][row.position :] for row in rows]
    assert suffixes == sorted(
        lines[start:] for lines in sequences.values() for start in range(len(lines))
    )
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    for row, prev_suffix, suffix in zip(rows, [[], *suffixes], suffixes):
        assert row.lcp == max(
            n
            for n in range(min(len(prev_suffix), len(suffix)) + 1)
            if prev_suffix[:n] == suffix[:n]
        )


def reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, 400) for _ in range(6)]
    rows = [
        (doc_id, f"{rng.choice(originals)} {generate_text(rng, rng.choice([0, 2, 9]))}")
        for doc_id in range(90)
    ]
    rows += [
        (100, generate_text(rng, 20_000)),
        (101, "two words"),
        (102, "an even four words"),
        *EDGE_CASE_ROWS,
    ]

    fingerprints = {text: reference_simhash(text) for _, text in rows}
    expected = Counter()
    for group in reference_connected_components(
        set(fingerprints.values()), lambda a, b: (a ^ b).bit_count() <= 3
    ):
        members = [
            (doc_id, f"{fingerprints[text]:016x}")
            for doc_id, text in rows
            if fingerprints[text] in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, component_id) for member in members)
    result = near_duplicates.simhash_groups(make_documents_df(spark, rows)).collect()
    assert (
        Counter((row.doc_id, row.fingerprint, row.component_id) for row in result)
        == expected
    )
    assert len({component_id for _, _, component_id in expected}) < len(
        set(fingerprints.values())
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_near_dedup_keeps_one_complete_row_per_group(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    text = generate_text(random.Random(9), 200)
    rows = [
        *[(1, text)] * 1500,
        (2, text.upper()),
        (3, text),
        (3, text),
        (None, text),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "tags", create_map(lit("origin"), lit("crawl"))
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)

    first_row_by_words = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_words.setdefault(
            tuple((text or "").lower().split()), (doc_id, text)
        )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(first_row_by_words.values())


def test_near_dedup_does_not_shuffle_text(spark, capsys):
    near_duplicates.drop_near_duplicates(
        make_documents_df(spark, [(1, "a copy"), (2, "a copy"), (3, "other")])
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("job", ["lines", "near duplicates", "quotations"])
def test_no_text_is_shuffled_even_without_broadcasts(
    spark, as_if_large, shuffled_columns, tmp_path, job
):
    rows = [
        (1, "what is the tallest tree"),
        (2, "what is the tallest tree"),
        (3, "something else"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    if job == "lines":
        result_df = repeats.remove_repeated_runs(docs_df)
        expected = [rows[0], (2, ""), rows[2]]
    elif job == "near duplicates":
        result_df = near_duplicates.drop_near_duplicates(docs_df)
        expected = [rows[0], rows[2]]
    else:
        result_df = decontamination.drop_contaminated(
            docs_df, make_documents_df(spark, rows[:1], "item_id")
        )
        expected = rows[2:]
    assert (
        shuffled_columns(result_df) == []
        and result_df.inputFiles() == docs_df.inputFiles()
    )
    assert sorted(result_df.select("doc_id", "text").collect()) == expected


def test_near_duplicate_groups_match_brute_force_on_sample_data(spark, samples):
    rows = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    groups = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )
    assert (
        sorted(
            near_duplicates.group_near_duplicates(
                spark, str(samples / "sf0.001")
            ).collect()
        )
        == expected
    )


def test_oversized_grid_cells_preserve_connected_components(spark, as_if_large):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(240)
    }
    # These fingerprints have identical bit counts, so grid partitioning cannot separate them.
    swaps = [rng.sample(range(12), rng.randint(1, 3)) for _ in range(60)]
    fingerprints |= {
        0x5555555555555555 ^ sum(3 << 2 * segment for segment in swapped)
        for swapped in swaps
    }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    edges = near_duplicates.find_near_duplicate_edges(
        spark.range(1).select(explode(lit(signed_fingerprints)).alias("bits")), 3, 4
    ).collect()
    undirected_edges = {frozenset(edge) for edge in edges}
    expected = reference_connected_components(
        signed_fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    )
    assert 20 < len(expected) < len(signed_fingerprints) - 20
    assert sorted(
        map(
            sorted,
            reference_connected_components(
                signed_fingerprints, lambda a, b: {a, b} in undirected_edges
            ),
        )
    ) == sorted(map(sorted, expected))


def test_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(7).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    components_df = near_duplicates.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 400), 500], 100
    )


def test_contamination_detection_matches_brute_force(spark, as_if_large):
    rng = random.Random(8)
    items = [
        (item_id, generate_text(rng, n, 30))
        for item_id, n in enumerate([1, 2, 4, 5, 12, 13, 14, 40, 40, 25, 30])
    ]
    items += [
        (11, items[7][1]),
        items[8],
        (12, None),
        (13, "?!"),
        (None, "an item without an id"),
        (14, "la " * 15),
    ]

    def generate_document() -> str:
        words = (rng.choice(items)[1] or "").split()
        excerpt = rng.choice([" ", ", ", "-"]).join(
            words[rng.choice([0, 0, 1, 9]) :][: rng.choice([12, 13, 50])]
        )
        prefix = generate_text(rng, rng.choice([0, 5, 300]), 60)
        return f"{prefix} {rng.choice([excerpt, excerpt.upper()])} {generate_text(rng, rng.randint(0, 2))}"

    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    rows = [(doc_id, generate_document()) for doc_id in range(120)] + [
        (200, f"{generate_text(rng, 30_000)} {items[7][1]}"),
        *EDGE_CASE_ROWS,
    ]
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(item)) for item_id, item in items):
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    expected = Counter()
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        ngram_sizes = set(map(len, ngram_index))
        matches = [
            (start, n)
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ngram_index
        ]
        hit_positions = sorted(
            {position for start, n in matches for position in range(start, start + n)}
        )
        matched_item_ids = sorted(
            set().union(
                *(ngram_index[words[start : start + n]] for start, n in matches)
            )
        )
        expected[
            doc_id,
            len(words),
            tuple(hit_positions),
            tuple(matched_item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1

    result = decontamination.detect_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, "item_id")
    ).collect()
    matches = [
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result
    ]
    assert Counter(matches) == expected
    assert all(row.n_hit == len(row.hit_words) for row in result)


def test_contamination_report_matches_sql_on_sample_data(spark, samples):
    report_df = decontamination.report_contamination(spark, str(samples / "sf0.001"))
    assert_matches_sql(
        report_df, decontamination.CONTAMINATION_SQL, samples / "sf0.001"
    )


def test_empty_benchmark_drops_no_rows(spark):
    clean_df = decontamination.drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_documents_df(spark, [], "item_id"),
    )
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        EDGE_CASE_ROWS
    )


def test_salted_decontamination_preserves_map_columns(spark, as_if_large):
    rows = [(1, "what is the tallest tree"), (2, "something else")]
    docs_df = make_documents_df(spark, rows).withColumn(
        "tags", create_map(lit("origin"), lit("crawl"))
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_documents_df(spark, rows[:1], "item_id")
    )
    assert [(row.doc_id, row.tags) for row in clean_df.collect()] == [
        (2, {"origin": "crawl"})
    ]


def test_unit_dedup_handles_empty_input(spark):
    assert repeats.remove_repeated_units(make_documents_df(spark, [])).collect() == []
