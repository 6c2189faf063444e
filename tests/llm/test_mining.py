"""Test collocation and hard negative mining against brute-force references."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from oddsmill.llm import collocations, hard_negatives
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"


def make_documents_with_language(spark, rows):
    """Build a documents DataFrame with lang set to 'en' for even IDs and null otherwise."""
    return make_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "en")
    )


def reference_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        lang = "en" if doc_id is not None and doc_id % 2 == 0 else "und"
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                counts.update(
                    (lang, *words[start:stop])
                    for stop in range(start, min(start + 5, len(words)) + 1)
                )
    return counts


def reference_collocations(rows, min_count, nested_percent, top_k):
    counts = reference_counts(rows)
    scored_by_lang = {}
    candidates = {
        phrase: count
        for phrase, count in counts.items()
        if len(phrase) > 2 and count >= min_count
    }
    nested_phrases = {
        (lang, *words[start:stop])
        for (lang, *words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * count >= nested_percent * counts[lang, *words[start:stop]]
    }
    for lang, *words in candidates.keys() - nested_phrases:
        count, n_words = counts[lang, *words], counts[lang,]
        splits = [
            (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * count * n_words // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (" ".join(words), count, left, right, n_words, score)
        )
    return [
        (lang, rank, *row)
        for lang in sorted(scored_by_lang)
        for rank, row in enumerate(
            sorted(
                scored_by_lang[lang],
                key=lambda row: (-row[5], -row[1], row[0].encode()),
            )[:top_k],
            1,
        )
    ]


@pytest.fixture(scope="module")
def phrases():
    rng = random.Random(1)
    parts = [
        "New York",
        "new york city",
        "la la la la la la",
        "É é 😀",
        "～ x",
        "one two three four five six seven",
    ]
    separators = [" ", " ", " ", " \t", ". ", ",", "\n", "\x0c", "?!"]

    def generate_document(n_parts: int) -> str:
        return "".join(
            rng.choice([*parts, generate_text(rng, 3, 9), generate_text(rng, 2)])
            + rng.choice(separators)
            for _ in range(n_parts)
        )

    return [
        (doc_id, generate_document(rng.randint(0, 15)).rstrip())
        for doc_id in range(200)
    ] + [(200, generate_document(9000)), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("min_count", "nested_percent", "top"), [(5, 100, 10_000), (20, 60, 25)]
)
def test_collocations_match_brute_force(
    spark, as_if_large, phrases, min_count, nested_percent, top
):
    collocations_df = collocations.mine_collocations(
        make_documents_with_language(spark, phrases), 5, min_count, nested_percent, top
    )
    assert sorted(collocations_df.collect()) == reference_collocations(
        phrases, min_count, nested_percent, top
    )


@pytest.mark.parametrize(
    ("min_count", "is_crowded"), [(1, False), (4, False), (300, False), (4, True)]
)
def test_frequent_phrase_counts_are_exact_despite_sketch_false_positives(
    spark, monkeypatch, phrases, min_count, is_crowded
):
    monkeypatch.setattr(collocations, "WORDS_PER_TALLY", 500)
    if is_crowded:
        monkeypatch.setattr("oddsmill.llm.language_model.MAX_FILTER_BLOCKS", 1)
    result = collocations.count_phrases(
        make_documents_with_language(spark, phrases), min_count=min_count
    ).collect()
    expected = {
        phrase: count
        for phrase, count in reference_counts(phrases).items()
        if count >= min_count
    }
    assert {(row.lang, *row.words): row["count"] for row in result} == expected and len(
        result
    ) == len(expected)


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 3
    right_count = 10**12 + 7
    n_words = 3 * (10**12 + 7) * 9 - 1
    counts = [
        ("en", [], n_words),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    counts_df = spark.createDataFrame(
        counts, "lang string, words array<string>, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert collocations.mine_collocations(counts_df).collect() == [
        ("en", 1, "x y", phrase_count, left_count, right_count, n_words, 8999)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ...")]])
def test_returns_no_collocations_for_input_without_words(spark, rows):
    assert (
        collocations.mine_collocations(
            make_documents_with_language(spark, rows), min_count=1
        ).collect()
        == []
    )


def test_collocations_match_sql_on_sample_data(spark, samples):
    collocations_df = collocations.top_collocations(spark, str(samples / "sf0.1"))
    assert (
        assert_matches_sql(
            collocations_df, collocations.COLLOCATIONS_SQL, samples / "sf0.1"
        )
        > 100
    )


def reference_triplets(rows):
    items = {
        vec_id: (label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in rows
    }
    for anchor in (vec_id for vec_id in sorted(items) if vec_id % 5 == 0):
        label, vector = items[anchor]
        ranked = sorted(
            (-sum(a * b for a, b in zip(vector, x)), i)
            for i, (_, x) in items.items()
            if i != anchor
        )
        negatives = [(i, -score) for score, i in ranked if items[i][0] != label]
        for score, positive in [
            (-score, i) for score, i in ranked if items[i][0] == label
        ][:5]:
            candidates = [
                (i, negative_score)
                for i, negative_score in negatives
                if 50 * score <= 100 * negative_score <= 95 * score
            ]
            yield from (
                (anchor, positive, rank, i, score, negative_score)
                for rank, (i, negative_score) in enumerate(candidates[:3], 1)
            )


def test_hard_negatives_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, vec_id % 4, (rng.integers(-9, 9, 3) / 256).tolist())
        for vec_id in range(400)
    ]
    valid_rows += [
        (vec_id, vec_id % 3, [0.01, 0.02, -0.01]) for vec_id in range(400, 600)
    ]
    valid_rows += [
        (600, 1, [0.0] * 3),
        (605, 2, []),
        (610, 3, [0.5]),
        (615, 77, [0.1] * 3),
        (616, 1, [0.0, 0.0, 0.0, 1e30]),
    ]
    valid_rows += [
        (620, 8, [1.0, 1 / 256]),
        (621, 8, [-1.0]),
        (622, 8, [1e13, 1 / 256]),
        (623, 9, [6e12, 3 / 256]),
    ]
    invalid_rows = [
        (700, None, [1.0]),
        (705, 1, None),
        (710, 1, [1.0, None]),
        (715, 1, [math.nan]),
        (720, 1, [math.inf]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (None, 1, [9.0]), valid_rows[0]], EMBEDDING_SCHEMA
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["vector", "score", "block", "item"], lit("extra"))
    )

    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings_df, col("vec_id") % 5 == 0, block_size=200, batch_size=50
    )
    expected = sorted(reference_triplets(valid_rows))
    assert sorted(triplets_df.collect()) == expected
    assert (
        max(row[-1] for row in expected) > 2**53
        and min(row[-1] for row in expected) == 0
    )


def test_threshold_search_stops_early_without_missing_ties():
    points = np.random.default_rng(2).integers(-1000, 1000, (8000, 2)).astype(float)
    points[4000:4020] = 1000, -1000
    block = hard_negatives.SortedLists.of(np.arange(8000), np.zeros(8000), points)
    anchors = hard_negatives.Anchors(
        np.array([-1]), np.ones(1), np.array([[3.0, -2.0]])
    )
    windows = hard_negatives.ScoreWindows(
        np.array([0, 0]), np.array([0, 4000]), np.array([9000, 4800])
    )
    top_matches, n_scored = hard_negatives.threshold_search(
        block, anchors, windows, k=3, same_label=False
    )

    scores = points @ anchors.points[0]
    top_rows_in_window = sorted(
        np.flatnonzero(scores <= 4800), key=lambda row: -scores[row]
    )[:3]
    assert (
        top_matches.row.tolist() == [4000, 4001, 4002, *top_rows_in_window]
        and n_scored < 1100
    )


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0])], [(1, 1, [1.0]), (2, 2, [0.7])]])
def test_returns_no_triplets_for_too_few_embeddings(spark, tmp_path, rows):
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert hard_negatives.hard_negative_triples(spark, str(tmp_path)).collect() == []


def test_triplets_match_sql_on_sample_data(spark, samples):
    triplets_df = hard_negatives.hard_negative_triples(spark, str(samples / "sf0.1"))
    assert (
        assert_matches_sql(
            triplets_df, hard_negatives.HARD_NEGATIVES_SQL, samples / "sf0.1"
        )
        == 600
    )
