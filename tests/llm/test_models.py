"""Tests for PII redaction, quality rules, the suffix tree and page extraction. All texts, numbers and keys are synthetic."""

import hashlib
import itertools
import math
import random
import re
import time
import unicodedata
import zlib
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, inline, lit, repeat

from oddsmill.llm import language_model, screening, starter_labels, steps, web_pages
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_base_spans(text):
    for kind, pattern in REFERENCE_PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, match.start(), match.end()


@pytest.fixture(scope="module")
def span_model(spark):
    return screening.fit_span_model(starter_labels.labelled_personal_data(spark))


def test_base_spans_match_reference_patterns(spark, span_model):
    rng = random.Random(1)
    parts = [
        "a.b@c.de",
        "@x.y",
        "_",
        "1.2.3.4",
        ".255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "4222222222222",
        "😀",
    ]
    parts += ["+1 (555) 010-9999", "+49", " ", " ", "-", ".", "\n", "x", "é"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 14))))
        for doc_id in range(700)
    ] + EDGE_CASE_ROWS
    result = screening.redact_personal_data(make_documents_df(spark, rows), span_model)

    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    actual = [
        (r.doc_id, frozenset((s.kind, s.start, s.end) for s in r.spans if s.is_base))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, frozenset(reference_base_spans(text))) for doc_id, text in rows
    )


def test_span_model_detects_additional_spans_by_format_and_context(spark, span_model):
    non_pii_texts = [
        "Order no. 4000123412341235 has shipped.",
        "It has 8175551234 inhabitants, and pi is 3.1415926535897932.",
        "commit 9f0b3c6a43eb78aa99cbd7049c572391524f37a8 at 12:30:45",
        "Have a look at example.com in 2024.",
        "7" * 200_000 + " " + "a" * 200_000 + " " + "1," * 50_000 + "999.",
    ]
    redactions = {
        "né 😀 jo@example.org.": "né 😀 [EMAIL].",
        "paid with 4000123412341235 today": "paid with [CARD] today",
        "two 4111111111111111 4000123412341235 cards": "two [CARD] [CARD] cards",
        "Call 8175551234 or (817) 555-0000": "Call [PHONE] or [PHONE]",
        "jo.doe [at] example [dot] org": "[EMAIL]",
        'so token = "9f0b3c6a43eb78aa99cbd7049c572391524f37a8" then': 'so token = "[SECRET]" then',
        "SSN: 000-12-3456": "SSN: [SSN]",
        None: "",
    }
    texts = [*non_pii_texts, *redactions]
    result = screening.redact_personal_data(
        make_documents_df(spark, list(enumerate(texts))), span_model
    ).orderBy("doc_id")
    assert [row.redacted for row in result.collect()] == [
        redactions.get(text, text) for text in texts
    ]
    assert (
        screening.redact_personal_data(
            make_documents_df(spark, []), span_model
        ).collect()
        == []
    )


def test_compiled_trees_match_fitted_model_probabilities(spark):
    rng = random.Random(6)
    features = ["size", "share", "flag"]
    points = [
        (float(rng.randrange(20)), rng.gauss(0, 1e-4), float(rng.random() < 0.3))
        for _ in range(300)
    ]
    rows = [
        (*point, float(point[0] / 20 + 3e3 * point[1] - point[2] > rng.random()))
        for point in points
    ]
    examples = spark.createDataFrame(rows, [*features, "label"]).coalesce(1)
    examples = VectorAssembler(inputCols=features, outputCol="features").transform(
        examples
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.5, seed=1).fit(examples)
    trees = [
        screening._parse_tree(tree.toDebugString, features) for tree in gbt_model.trees
    ]
    score_expr = screening._span_score(list(zip(gbt_model.treeWeights, trees)))
    scored = gbt_model.transform(examples).select(score_expr, "probability").collect()
    assert [row[0] for row in scored] == pytest.approx(
        [row.probability[1] for row in scored]
    )


def test_redacts_megabyte_of_emails_within_time_limit(spark, span_model):
    docs = make_documents_df(spark, [(1, "é😀 or jo@example.org, " * 40_000)])
    start_time = time.monotonic()
    (row,) = (
        screening.redact_personal_data(docs, span_model).select("redacted").collect()
    )
    assert time.monotonic() - start_time < 45
    assert row.redacted == "é😀 or [EMAIL], " * 40_000


def test_redaction_precision_and_recall_on_unseen_examples(spark, span_model):
    examples = starter_labels.labelled_personal_data(spark, 1000, seed=1).collect()
    docs = make_documents_df(
        spark, [(doc_id, example.text) for doc_id, example in enumerate(examples)]
    )
    spans = (
        screening.redact_personal_data(docs, span_model)
        .select("doc_id", inline("spans"))
        .collect()
    )
    expected_spans = {
        (doc_id, span.start, span.end)
        for doc_id, example in enumerate(examples)
        for span in example.spans or []
    }
    model_spans = {
        (span.doc_id, span.start, span.end) for span in spans if not span.is_base
    }
    assert len(model_spans & expected_spans) >= 0.97 * len(model_spans)
    assert len(
        expected_spans & {(span.doc_id, span.start, span.end) for span in spans}
    ) >= 0.95 * len(expected_spans)


def test_report_lists_hashes_and_counts_base_spans_without_training_data(
    spark, samples, monkeypatch
):
    monkeypatch.setattr(
        screening,
        "labelled_personal_data",
        lambda _: starter_labels.labelled_personal_data(spark, 0),
    )
    texts = dict(
        spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = screening.report_personal_data(spark, f"{samples}/sf0.01").collect()
    assert len(report) == len(texts)
    for row in report:
        spans = list(reference_base_spans(texts[row.doc_id]))
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PII_PATTERNS}
        ) == Counter(span[0] for span in spans)


def test_quality_rules_are_accurate_on_held_out_labels(spark, samples):
    labels = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    scored = (
        screening.classify_quality(spark, f"{samples}/sf0.01")
        .join(labels, "doc_id", "left")
        .collect()
    )
    held_out_rows = [row for row in scored if row.held_out and row.quality is not None]
    assert sum(row.predicted == row.quality for row in held_out_rows) >= 0.95 * len(
        held_out_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def reference_statistics(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line]

    def char_share(predicate) -> float:
        return sum(map(predicate, text)) / max(len(text), 1)

    return {
        "n_words": len(words),
        "chars_per_word": len(text) / max(len(words), 1),
        "words_per_line": len(words) / max(len(lines), 1),
        "distinct_word_share": len(set(words)) / max(len(words), 1),
        "vocabulary_growth": math.log1p(len(set(words)))
        / max(math.log1p(len(words)), 1),
        "distinct_line_share": len(set(lines)) / max(len(lines), 1),
        "capital_share": char_share(lambda char: unicodedata.category(char) == "Lu"),
        "digit_share": char_share("0123456789".__contains__),
        "punctuation_share": char_share(".,".__contains__),
        "symbol_share": char_share("!#$%&*+<=>@\\^_`{|}~".__contains__),
    }


def test_fitted_rule_scores_match_python_reference(spark, samples):
    docs, labels = (
        spark.read.parquet(f"{samples}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = screening.fit_quality_rules(docs, labels)
    assert max(map(len, rules.weights)) > 1
    for row in screening.score_quality(docs, rules).collect():
        features = reference_statistics(row.text)
        log_odds = rules.intercept + sum(
            weight
            for rule, weight in rules.weights.items()
            if all(
                (features[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_compiled_rules_sum_weights_on_edge_case_rows(spark):
    is_short = screening.Condition("n_words", False, 1.0)
    has_many_capitals = screening.Condition("capital_share", True, 0.3)
    rules = screening.RuleEnsemble(
        2.0, {(is_short,): -3.0, (is_short, has_many_capitals): 0.5}
    )
    scored = screening.score_quality(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "long text " * 100_000)]), rules
    ).collect()
    log_odds = {None: -1.0, "": -1.0, " \t\n ": -1.0, "One": -0.5}
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    for row in scored:
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-log_odds.get(row.text, 2.0)))
        )
        assert (row.predicted, row.words) == (log_odds.get(row.text) != -1.0, "extra")


@pytest.mark.parametrize(
    ("labels", "odds"), [([], 1), ([(906, 1), (906, 1), (904, None), (None, 0)], 2)]
)
def test_quality_rules_fall_back_to_smoothed_prior_with_too_few_classes(
    spark, labels, odds
):
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rules = screening.fit_quality_rules(
        make_documents_df(spark, EDGE_CASE_ROWS), labels
    )
    assert rules == (pytest.approx(math.log(odds)), {})


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceSuffixTree:
    """Dictionary-based reference suffix tree that stores a full distribution for each context."""

    def __init__(self, texts, max_context=3, min_count=5, prior_weight=8.0):
        counts = Counter()
        for tokens in ([None, *tokenize(text)] for text in texts):
            for end in range(2, len(tokens) + 1):
                counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(0, end - max_context - 1), end)
                )
        self.words = {ngram[0]: n for ngram, n in counts.items() if len(ngram) == 1} | {
            "unknown": 0
        }
        total = sum(self.words.values())
        self.distributions = {
            (): {
                word: (n + 1) / (total + len(self.words))
                for word, n in self.words.items()
            }
        }
        self.retained = {()}
        for context in sorted(
            (
                ngram
                for ngram, n in counts.items()
                if n >= min_count and len(ngram) <= max_context
            ),
            key=len,
        ):
            parent_probs = self.distributions[context[1:]]
            explicit_probs = {
                word: (counts[*context, word] + prior_weight * p)
                / (counts[context] + prior_weight)
                for word, p in parent_probs.items()
                if counts[*context, word] >= min_count
            }
            backoff = (1 - sum(explicit_probs.values())) / (
                1 - sum(parent_probs[word] for word in explicit_probs)
            )
            probs = self.distributions[context] = {
                word: backoff * p for word, p in parent_probs.items()
            } | explicit_probs
            kl_divergence = sum(
                p * math.log(p / parent_probs[word]) for word, p in probs.items()
            )
            if (
                counts[context] * kl_divergence
                > len(explicit_probs) * math.log(total + 1) / 2
            ):
                self.retained.update(context[start:] for start in range(len(context)))

    def score(self, text, max_context):
        tokens, log_prob = [None, *tokenize(text)], 0.0
        for i in range(1, len(tokens)):
            contexts = (
                tuple(tokens[start:i])
                for start in range(max(0, i - max_context), i + 1)
            )
            distribution = self.distributions[
                next(context for context in contexts if context in self.retained)
            ]
            log_prob += math.log10(distribution.get(tokens[i], distribution["unknown"]))
        return log_prob


def test_suffix_tree_scores_match_reference_model(spark):
    rng = random.Random(2)
    phrases = ["red fox runs far", "Old fox runs home", "old dog sleeps", "la la la la"]

    def make_text(n_phrases: int) -> str:
        return " ".join(
            rng.choice(
                [*phrases, generate_text(rng, 2, 12), generate_text(rng, 1, 150)]
            )
            for _ in range(n_phrases)
        )

    train_rows = [
        (doc_id, make_text(rng.randint(0, 12))) for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    rows = [
        *train_rows,
        (500, make_text(5000)),
        (501, "words never seen"),
        (502, "red fox runs home"),
    ]
    reference = ReferenceSuffixTree([text for _, text in train_rows])
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}
    assert len(reference.retained) < len(reference.distributions)
    assert all(
        sum(probs.values()) == pytest.approx(1)
        for probs in reference.distributions.values()
    )

    tree = language_model.fit_suffix_tree(make_documents_df(spark, train_rows))
    result = (
        language_model.score_texts(make_documents_df(spark, rows), tree)
        .drop("perplexity")
        .fillna(0)
        .collect()
    )
    expected = [
        (
            doc_id or 0,
            len(tokens),
            sum(t in reference.words for t in tokens),
            reference.score(text, 0),
            reference.score(text, 3),
        )
        for doc_id, text in rows
        for tokens in [tokenize(text)]
    ]
    assert tree.n_tokens == sum(reference.words.values())
    np.testing.assert_allclose(sorted(map(tuple, result)), sorted(expected), rtol=1e-9)


def test_score_documents_excludes_held_out_documents_from_training(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (doc_id, f"red fox runs {generate_text(rng, 6, 150)}") for doc_id in range(60)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    reference = ReferenceSuffixTree(
        [text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out]
    )

    result = sorted(language_model.score_documents(spark, str(tmp_path)).collect())
    assert [row.held_out for row in result] == held_out
    assert {row.train_tokens for row in result} == {sum(reference.words.values())}
    expected = [
        (reference.score(text, 0), reference.score(text, 3)) for _, text in rows
    ]
    np.testing.assert_allclose(
        [(row.base_score, row.score) for row in result], expected, rtol=1e-9
    )


def test_suffix_tree_learns_rare_phrase_in_large_corpus(spark):
    filler = spark.range(700).select(repeat(lit("la "), 10_000).alias("text"))
    phrases = spark.range(5).select(lit("red fox").alias("text"))
    tree = language_model.fit_suffix_tree(filler.unionByName(phrases))
    docs = make_documents_df(spark, [(1, "la red fox la"), (2, "la fox red la")])
    seen, swapped = sorted(language_model.score_texts(docs, tree).collect())

    unigram_prob = (5 + 1) / (tree.n_tokens + tree.n_distinct + 1)
    assert seen.base_score == pytest.approx(swapped.base_score)
    assert seen.score - swapped.score == pytest.approx(
        math.log10((5 + 8 * unigram_prob) / (8 * unigram_prob))
    )


@pytest.mark.parametrize("broadcast_rows", [0, 20])
def test_scores_are_exact_when_tree_exceeds_broadcast_and_filter_limits(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(language_model, "MAX_FILTER_BLOCKS", 1)
    monkeypatch.setattr(language_model, "RANKED_SEQUENCES", broadcast_rows)
    monkeypatch.setattr(language_model, "TOKENS_PER_BUCKET", 100)
    monkeypatch.setattr(language_model, "KEYS_PER_BUCKET", 20)
    rng = random.Random(4)
    phrases = ["red fox runs far", "old fox runs home", "old dog sleeps", "la la la la"]
    texts = [
        " ".join(
            rng.choices([*phrases, generate_text(rng, 2, 40)], k=rng.randint(0, 12))
        )
        for _ in range(150)
    ]
    reference = ReferenceSuffixTree(texts[:120])
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3}

    rows = list(enumerate([*texts, None, "words never seen"]))
    tree = language_model.fit_suffix_tree(make_documents_df(spark, rows[:120]))
    result = sorted(
        language_model.score_texts(
            make_documents_df(spark, rows), tree, broadcast_rows
        ).collect()
    )
    expected = [
        (
            sum(token in reference.words for token in tokenize(text)),
            reference.score(text, 0),
            reference.score(text, 3),
        )
        for _, text in rows
    ]
    np.testing.assert_allclose(
        [(row.n_known, row.base_score, row.score) for row in result],
        expected,
        rtol=1e-9,
    )


def test_lookup_keys_are_deduplicated_within_each_bundle(monkeypatch):
    batch = pa.record_batch(
        {"doc_id": [1, 2, 3], "rare_keys": [[7, -3, 7], [], [7] * 1000]}
    )
    monkeypatch.setattr(language_model, "PARCEL_BYTES", 2 * batch.nbytes)
    bundles = pa.Table.from_batches(
        language_model._bundle_partial_scores(iter([batch] * 5))
    ).to_pylist()
    assert [(bundle["n_keys"], len(bundle["rows"])) for bundle in bundles] == [
        (2, 6),
        (2, 6),
        (2, 3),
    ]
    keys, key_indices = (
        language_model._decompress(bundles[-1][name])[0]
        for name in ("keys", "key_numbers")
    )
    assert keys[key_indices].tolist() == [7, -3, 7, *[7] * 1000]
    assert [row["n_rare"] for row in bundles[-1]["rows"]] == [3, 0, 1000]


def test_buckets_without_lookups_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_PER_BUCKET", 3)
    texts = [
        f"red fox {generate_text(random.Random(seed), 8, 60)}" for seed in range(30)
    ]
    tree = language_model.fit_suffix_tree(
        make_documents_df(spark, list(enumerate(texts)))
    )
    (row,) = language_model.score_texts(
        make_documents_df(spark, [(1, "red fox " * 500)]), tree, broadcast_rows=0
    ).collect()
    assert (row.n_known, row.score) == (
        1001,
        pytest.approx(ReferenceSuffixTree(texts).score("red fox " * 500, 3)),
    )


def test_fit_suffix_tree_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[str]:
        block_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return set(
            re.findall(r"shuffle_\w+\.data", block_manager.getAllFiles().mkString(" "))
        )

    files_before = list_shuffle_files()
    setting_before = spark.conf.get(steps.SHUFFLE_CLEANUP_SETTING)
    language_model.fit_suffix_tree(
        spark.range(20).select(lit("red fox runs far").alias("text"))
    )
    # Executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert spark.conf.get(steps.SHUFFLE_CLEANUP_SETTING) == setting_before


def test_context_exit_deletes_interim_tables_and_keeps_materialized_tables(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "oddsmill.sources.staging.prepare_checkpoint_dir", lambda _: str(tmp_path)
    )
    (tmp_path / "of-another-job").touch()
    with steps.interim_tables(spark) as store_interim:
        materialized_df = steps.materialize(
            store_interim(spark.range(5)).filter("id > 2")
        )
        assert len(list(tmp_path.glob("scratch-*"))) == 2
    assert (
        len(list(tmp_path.glob("scratch-*"))) == 1
        and (tmp_path / "of-another-job").exists()
    )
    assert sorted(materialized_df.collect()) == [(3,), (4,)]


def test_empty_suffix_tree_assigns_probability_one_to_all_texts(spark):
    tree = language_model.fit_suffix_tree(make_documents_df(spark, []))
    scored = language_model.score_texts(
        make_documents_df(spark, EDGE_CASE_ROWS), tree
    ).collect()
    assert {(row.n_known, row.score) for row in scored} == {(0, 0)}
    assert (
        language_model.score_texts(make_documents_df(spark, []), tree).collect() == []
    )


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(3)
    parents = [-1, 0, 1, 1, 0, -1, 5]
    potentials = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    pair_marginals = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=7):
        edges = [
            (states[parent], state)
            for parent, state in zip(parents, states)
            if parent >= 0
        ]
        weight = math.exp(
            potentials[range(7), states].sum()
            + sum(transitions[edge] for edge in edges)
        )
        marginals[range(7), states] += weight
        np.add.at(pair_marginals, tuple(zip(*edges)), weight)
    actual = web_pages.Forest([parents[:5], [-1, 0]]).sum_product(
        potentials, transitions
    )
    np.testing.assert_allclose(
        np.vstack(actual), np.vstack([marginals, pair_marginals]) / marginals[0].sum()
    )


@pytest.fixture(scope="module")
def page_model(spark):
    return web_pages.fit_page_model(starter_labels.generate_labelled_pages(spark))


def extract_texts(spark, model, htmls):
    pages = make_documents_df(spark, list(enumerate(htmls)), "page_id")
    pages = pages.withColumns({"html": col("text"), "url": lit(None).cast("string")})
    return [
        row.text for row in sorted(web_pages.extract_main_text(pages, model).collect())
    ]


LONG_PARAGRAPH = "The council met on Tuesday and talked about the bridge until late, without coming to any decision at all."
ARTICLE_HTML = (
    f"<h1>Bridge news</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>{LONG_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Bridge news\n{LONG_PARAGRAPH}\nShort.\n{LONG_PARAGRAPH}"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
HANDWRITTEN_PAGES = {
    None: "",
    "": "",
    "Just text &amp; no tags < 3": "Just text & no tags < 3",
    f'<nav>{MENU_HTML}</nav><div class="ad">{LONG_PARAGRAPH}</div><article></article><footer>{LONG_PARAGRAPH}</footer>': "",
    '<article><p>a<b>b</b>\n c&nbsp;d<br>e<!-- <p>no</p> --><p title="1 > 0">&#x1F600;&lt;i&gt;<script>"</p>"</script>'
    "<span hidden>no</span><p>cut off <a hr": "ab c d e\n😀<i>\ncut off",
    f'<header><h1><a href="/">Gazette</a></h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<div class="ad-slot">{LONG_PARAGRAPH}</div>'
    f'</article><section id="comments">{f"<article><div class=content><p>{LONG_PARAGRAPH * 9}</p></div></article>" * 40}'
    f"</section></main><aside><p>{LONG_PARAGRAPH * 5}</p></aside><footer>Imprint</footer>": ARTICLE_TEXT,
    f'<body class="single has-sidebar"><form><div class="content-sidebar-wrap"><div id="mainContent">{ARTICLE_HTML}</div>'
    f'<div id="rightSidebar"><p>{LONG_PARAGRAPH}</p></div></div><div class="cookie-bar">{LONG_PARAGRAPH}</div></form>': ARTICLE_TEXT,
    f'<div class="x1">{MENU_HTML}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div><div class="x4"><h3>More</h3>{MENU_HTML}'
    f'</div></div><div class="x5"><div><b>Jo</b><p>{LONG_PARAGRAPH}</p></div></div><div class="x6">© Gazette</div>': ARTICLE_TEXT,
    f"<table><tr><td colspan=2>Gazette<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>© Gazette</table>": ARTICLE_TEXT,
    f'<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<ul><li>One<li>Two</ul><p><a href="/">A link</a></p><table><tr><td>3</table>'
    f"<aside>{LONG_PARAGRAPH}</aside><form><label>Name</label></form></article>": f"{ARTICLE_TEXT}\nOne\nTwo\nA link\n3",
    f"<nav>{MENU_HTML}</nav><article>{f'<p>{LONG_PARAGRAPH}' * 20_000}</article>": "\n".join(
        [LONG_PARAGRAPH] * 20_000
    ),
    f"{'<div>' * 5000}<article>{ARTICLE_HTML}": ARTICLE_TEXT,
}


def wrap_in_article(html, opening_tag="<article>"):
    return f"<nav>{MENU_HTML}</nav>{opening_tag}{ARTICLE_HTML}{html}</article><footer>Imprint</footer>"


ATTRIBUTE_HINT_PAGES = {
    **{
        wrap_in_article(
            f'<section id="{anchor}"><h2>{name}</h2><p>{LONG_PARAGRAPH}</p></section>'
        ): f"{ARTICLE_TEXT}\n{name}\n{LONG_PARAGRAPH}"
        for anchor, name in {
            "discussion": "Discussion",
            "related-work": "Others",
            "binary-search": "Halving",
        }.items()
    },
    **{
        wrap_in_article(
            f'<h2 id="{anchor}">A title</h2><p>{LONG_PARAGRAPH}</p>'
        ): f"{ARTICLE_TEXT}\nA title\n{LONG_PARAGRAPH}"
        for anchor in ("social-impact", "Legal_status", "tasting-menu")
    },
    wrap_in_article(
        f'<section id="discussion"><p>{LONG_PARAGRAPH}</p></section>'
    ): f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}",
    wrap_in_article("", '<article class="post comments-open">'): ARTICLE_TEXT,
    wrap_in_article(
        f'<section id="comments"><h2>Comments</h2><p>{LONG_PARAGRAPH}</p></section><p id="ad">Buy</p>'
    ): ARTICLE_TEXT,
    wrap_in_article(
        '<p>One <span class="ad">Buy <span>it</span> now</span>two.</p>'
    ): f"{ARTICLE_TEXT}\nOne two.",
    wrap_in_article(
        '<p>One.</p><a class="advert" href="/">Buy</a><img class="ad"><p>Two.'
    ): f"{ARTICLE_TEXT}\nOne.\nTwo.",
    wrap_in_article(
        "<p>One<script src=/a/>run()</script><svg/> two.</p>"
    ): f"{ARTICLE_TEXT}\nOne two.",
    wrap_in_article(
        "<p>One<span hidden><span>no</span> nor this</span>.<p>Two."
    ): f"{ARTICLE_TEXT}\nOne.\nTwo.",
    wrap_in_article(
        '<p>One <span class="ad">never closed<p>Two.'
    ): f"{ARTICLE_TEXT}\nOne\nTwo.",
    wrap_in_article(
        '<pre>x = 1 <span class="comment"># one</span></pre>'
    ): f"{ARTICLE_TEXT}\nx = 1 # one",
}


def test_keeps_content_with_misleading_attributes_and_drops_inline_boilerplate(
    spark, page_model
):
    assert (
        dict(
            zip(
                ATTRIBUTE_HINT_PAGES,
                extract_texts(spark, page_model, ATTRIBUTE_HINT_PAGES),
            )
        )
        == ATTRIBUTE_HINT_PAGES
    )


def test_extracts_main_text_from_handwritten_pages(spark, page_model):
    assert extract_texts(spark, page_model, HANDWRITTEN_PAGES) == list(
        HANDWRITTEN_PAGES.values()
    )
    assert extract_texts(spark, page_model, []) == []


def test_extraction_preserves_pages_with_null_or_duplicate_ids(spark, page_model):
    pages = make_documents_df(spark, EDGE_CASE_ROWS, "page_id").withColumns(
        {"html": lit(ARTICLE_HTML), "url": col("text")}
    )
    expected = Counter(
        (*row, ARTICLE_TEXT, len(ARTICLE_TEXT)) for row in EDGE_CASE_ROWS
    )
    assert (
        Counter(map(tuple, web_pages.extract_main_text(pages, page_model).collect()))
        == expected
    )


def test_unseen_layouts_are_extracted_accurately(spark, page_model):
    htmls, main_texts = zip(
        *starter_labels.generate_labelled_pages(spark, 200, seed=1).collect()
    )
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n")
        }
        for texts in (extract_texts(spark, page_model, htmls), main_texts)
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_extracts_article_text_from_sample_pages(spark, samples):
    pages = spark.read.parquet(f"{samples}/sf0.1/pages.parquet")
    expected = {}
    for page in pages.collect():
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks),
            )
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row[0]: row[1:]
        for row in web_pages.extract_pages(spark, f"{samples}/sf0.1").collect()
    } == expected
