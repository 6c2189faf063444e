"""Score document quality and redact PII using tree models compiled into Column expressions.

Both models are trained with MLlib on a bounded sample of labelled rows. Inference needs no Python on the executors.
"""

import math
import operator
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    create_map,
    desc,
    exists,
    exp,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from oddsmill.llm.starter_labels import labelled_personal_data
from oddsmill.sources.staging import prepare_checkpoint_dir


class Split(NamedTuple):
    """An internal decision tree node. Each child is another split or a leaf value."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


def _parse_tree(description: str, features: list[str]) -> Split | float:
    """Parse the ``toDebugString`` of an MLlib tree, which lists its nodes depth first."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", description)

    def parse_node() -> Split | float:
        feature, threshold, value = next(nodes).groups()
        return (
            float(value)
            if value
            else Split(
                features[int(feature)], float(threshold), parse_node(), parse_node()
            )
        )

    return parse_node()


class Condition(NamedTuple):
    """A threshold predicate on a text statistic."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


class RuleEnsemble(NamedTuple):
    """A model whose log-odds of good quality are the intercept plus the weights of all fully matching rules."""

    intercept: float
    weights: dict[tuple[Condition, ...], float]


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train quality rules on 80% of the labels and score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    rules = fit_quality_rules(docs, labels.filter(~is_held_out))
    return score_quality(docs, rules).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def add_text_statistics(rows: DataFrame, text: Column) -> DataFrame:
    """Add a ``statistics`` struct column of language-agnostic, document-level text features."""
    text = coalesce(text, lit(""))
    n_chars = col("n_chars")
    n_words = size("words")
    n_lines = size("lines")

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(pattern: str) -> Column:
        return safe_ratio(n_chars - length(regexp_replace(text, pattern, "")), n_chars)

    n_distinct_words = size(array_distinct("words"))
    statistics = {
        "n_words": n_words,
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "distinct_word_share": safe_ratio(n_distinct_words, n_words),
        # Heaps' law exponent. Unlike the distinct word ratio, it doesn't decrease with text length.
        "vocabulary_growth": safe_ratio(log1p(n_distinct_words), log1p(n_words)),
        "distinct_line_share": safe_ratio(size(array_distinct("lines")), n_lines),
        "capital_share": char_ratio(r"\p{Lu}+"),
        "digit_share": char_ratio("[0-9]+"),
        "punctuation_share": char_ratio("[.,]+"),
        "symbol_share": char_ratio(r"[!#$%&*+<=>@\\^_`{|}~]+"),
    }
    statistics_struct = struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return (
        rows.withColumns(
            {
                "n_chars": length(text),
                "words": array_remove(split(text, r"\s+"), ""),
                "lines": array_remove(split(text, "\n"), ""),
            }
        )
        # Unlike a projection, explode stops Catalyst from inlining the statistics into each rule of a later filter.
        .select(*rows.columns, explode(array(statistics_struct)).alias("statistics"))
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 4,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to predict the ``quality`` label, 0 or 1.

    Each root-to-node path in a small random forest is a candidate rule. Lasso logistic regression with the given
    ``penalty`` weights the rules and drops most of them. Features are derived from the text only.

    At most ``max_examples`` labelled rows are sampled by id hash. Labels with a null id or quality are ignored,
    identical rows are deduplicated, and conflicting labels are both kept. With fewer than two classes, the model has
    no rules and its intercept is the smoothed log-odds of the positive class.
    """
    prepare_checkpoint_dir(docs.sparkSession)
    label_sample = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("double").alias("label"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    examples = (
        add_text_statistics(
            docs.select("doc_id", "text").join(broadcast(label_sample), "doc_id"),
            col("text"),
        )
        .select(xxhash64("doc_id").alias("draw"), "label", "statistics")
        .distinct()
        # A single sorted partition makes training deterministic regardless of input partitioning.
        .orderBy("draw", "label", "statistics")
        .limit(max_examples)
        .checkpoint()
    )
    n_positive, n_negative = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    if not n_positive or not n_negative:
        return prior

    def extract_rules(
        node: Split | float, parent_path: tuple[Condition, ...]
    ) -> Iterator[tuple[Condition, ...]]:
        if isinstance(node, Split):
            for is_above, child in ((False, node.at_most), (True, node.above)):
                path = tuple(
                    sorted(
                        (
                            *parent_path,
                            Condition(node.feature, is_above, node.threshold),
                        )
                    )
                )
                yield path
                yield from extract_rules(child, path)

    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=2, seed=1
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    train_df = assembler.transform(examples.select("label", "statistics.*"))
    trees = [
        _parse_tree(tree.toDebugString, feature_names)
        for tree in forest.fit(train_df).trees
    ]
    rules = sorted({rule for tree in trees for rule in extract_rules(tree, ())})
    if not rules:
        return prior

    rule_features = array(*_compile_rules(rules)).cast("array<double>")
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    )
    model = lasso.fit(
        examples.select("label", array_to_vector(rule_features).alias("features"))
    )
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def _compile_rules(rules: list[tuple[Condition, ...]]) -> list[Column]:
    predicates = {
        condition: (operator.gt if condition.is_above else operator.le)(
            col(f"statistics.{condition.statistic}"), condition.threshold
        )
        for condition in set().union(*rules)
    }
    return [reduce(operator.and_, map(predicates.get, rule)) for rule in rules]


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null text is treated as empty. Rows are scored independently. Input columns are preserved, except that existing
    ``score`` and ``predicted`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    terms = [
        when(predicate, weight).otherwise(0.0)
        for predicate, weight in zip(
            _compile_rules(list(rules.weights)), rules.weights.values()
        )
    ]
    log_odds = aggregate(
        array(lit(0.0), *terms), lit(rules.intercept), lambda acc, term: acc + term
    )
    prediction = (col("score") >= threshold).cast("int")
    return (
        add_text_statistics(docs.select(struct("*").alias("row")), col("row.text"))
        .select("row", (1 / (1 + exp(-log_odds))).alias("score"))
        .select(
            col("row")
            .withField("score", col("score"))
            .withField("predicted", prediction)
            .alias("row")
        )
        .select("row.*")
    )


class SpanGenerator(NamedTuple):
    """A regex that generates candidate PII spans. Valid base pattern matches bypass the model and are always redacted."""

    kind: str
    pattern: str
    is_base: bool = False


BLOCK_CHARS = 128
PII_KINDS = ["email", "ip", "card", "phone", "ssn", "iban", "secret"]

# Quantifiers are possessive or bounded, and matches are anchored to the start of a character run. This gives the same
# matches as the naive patterns, but in linear time and without a JVM stack overflow on a megabyte of digits.
SPAN_GENERATORS = [
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    SpanGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", True),
    SpanGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", True),
    SpanGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True),
    # Obfuscated email addresses, such as "jo [at] example [dot] org".
    SpanGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[({]at[\])}] ?| at | @ )[a-z0-9-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z0-9-]++)++",
    ),
    # IPv6 addresses.
    SpanGenerator(
        "ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?![\w:])"
    ),
    # Card numbers that are mistyped, dot-separated or adjacent to other digits.
    SpanGenerator(
        "card", r"\d(?<!\w\d)\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)"
    ),
    # Phone numbers in national format or followed by other digits.
    SpanGenerator(
        "phone",
        r"(?=[\d+(])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{3,4}){2}(?!\w)",
    ),
    SpanGenerator("ssn", r"\d(?<!\w\d)\d\d([ -]?)\d\d\1\d{4}(?!\w)"),
    SpanGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    SpanGenerator("secret", r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+\d[\w-]*+"),
]

# Context keywords that typically precede each kind of PII, and those that precede non-PII numbers.
CUE_WORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|portable",
    "ssn": "ssn|security|taxpayer|passport|insurance",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|password|passwd|bearer|auth|credentials?",
}
NON_PII_CUE_WORDS = (
    "order|invoice|tracking|parcel|serial|isbn|ean|sku|part|model|item|ticket|ref|reference|build|version|commit|"
    "checksum|sha|md|hash|digest|timestamp|total|population|price|mac|time|score"
)
CONTEXT_CHARS = 32


class SpanModel(NamedTuple):
    """Weighted gradient-boosted trees and the minimum score required to redact each kind of PII."""

    trees: list[tuple[float, Split | float]]
    thresholds: dict[str, float]


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by tags, along with the redacted spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return redact_personal_data(docs, fit_span_model(labelled_personal_data(spark)))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a SHA-256 digest of the base pattern spans."""

    def serialise_spans(spans: Column) -> Column:
        ranked = transform(
            spans,
            lambda s: struct(
                array_position(lit(PII_KINDS), s["kind"]), s.alias("span")
            ),
        )
        ordered = sort_array(ranked)["span"]
        return array_join(
            transform(
                ordered, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return redact_documents(spark, data_dir).select(
        "doc_id",
        *(
            (size(base_spans) - size(array_remove(base_spans["kind"], kind)))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind, _, is_base in SPAN_GENERATORS
            if is_base
        ),
        sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def generate_candidate_spans(
    texts: DataFrame, generators: list[SpanGenerator]
) -> DataFrame:
    """Extract every generator's matches from the ``text`` of each ``key``, with offsets and surrounding context.

    Spans from different generators may overlap. Base pattern matches that fail validation are dropped.
    """
    candidates = array(
        *(
            struct(
                lit(kind).alias("kind"),
                lit(is_base).alias("is_base"),
                lit(pattern).alias("pattern"),
                regexp_extract_all("text", lit(pattern), 0).alias("value"),
            )
            for kind, pattern, is_base in generators
        )
    )
    # Spark doesn't return match offsets, so derive them from the cumulative lengths of the matches and gaps.
    n_matches = size("value")
    matches = arrays_zip(
        "value",
        F.slice("gaps", 1, n_matches).alias("before"),
        F.slice("gaps", 2, n_matches).alias("after"),
    )
    offset_window = Window.partitionBy("key", "kind", "is_base").orderBy("number")

    digits = regexp_replace("value", "[^0-9]", "")
    luhn_terms = transform(
        split(reverse(digits), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit),
    )
    luhn_sum = aggregate(luhn_terms, lit(0), lambda acc, term: acc + term.cast("int"))
    is_valid = (
        when(
            col("kind") == "ip",
            forall(split("value", r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(col("kind") == "card", col("passes_luhn"))
        .when(col("kind") == "phone", col("n_digits").between(9, 15))
        .otherwise(True)
    )
    return (
        texts.select("key", "text", inline(candidates))
        .filter(n_matches > 0)
        .withColumn("gaps", split("text", col("pattern")))
        .select("key", "kind", "is_base", posexplode(matches).alias("number", "match"))
        .select(
            "key",
            "kind",
            "is_base",
            "number",
            "match.value",
            (length("match.before") + length("match.value")).alias("advance"),
            right("match.before", lit(CONTEXT_CHARS)).alias("before"),
            left("match.after", lit(CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .withColumn("end", F.sum("advance").over(offset_window))
        .withColumns(
            {
                "start": col("end") - length("value"),
                "n_digits": length(digits),
                "passes_luhn": when(
                    length(digits).between(13, 19), luhn_sum % 10 == 0
                ).otherwise(False),
            }
        )
        .filter(~col("is_base") | is_valid)
    )


def _span_features() -> dict[str, Column]:
    """Build feature expressions for a candidate span's kind, format and context."""
    value = col("value")
    before = lower("before")
    after = lower("after")
    kind_cues = create_map(
        *(lit(part) for entry in CUE_WORDS.items() for part in entry)
    )[col("kind")]

    def follows_cue(cue_pattern: Column, max_words_between: int) -> Column:
        suffix = rf")(?:[^a-z]++[a-z]++){{0,{max_words_between}}}[^a-z]*+$"
        return regexp_like(
            before, concat(lit("(?<![a-z])(?:"), cue_pattern, lit(suffix))
        )

    features = {f"is_{kind}": col("kind") == kind for kind in PII_KINDS} | {
        "size": length(value),
        "digit_count": col("n_digits"),
        "group_count": regexp_count(value, lit("[A-Za-z0-9]+")),
        "checksum_holds": col("passes_luhn"),
        "has_bracket_or_plus": value.rlike(r"[\[({+]"),
        "has_dash": value.contains("-"),
        "spells_dot": value.rlike(r"(?i)\bdot\b"),
        "has_mixed_case": value.rlike("[a-z]") & value.rlike("[A-Z]"),
        "has_key_prefix": value.rlike("^(?:[a-z]{2,4}[_-]|AKIA)"),
        "follows_cue": follows_cue(kind_cues, 2),
        "follows_harmless_word": follows_cue(lit(NON_PII_CUE_WORDS), 1),
        "is_assigned": before.rlike("""[=:] ?["']?$"""),
        "continues_something": before.rlike(r"(?:\d[.,-]|[/#$€£])\z"),
        "is_continued": after.rlike(r"^(?:[.,-]\d|/|\.[a-z]{2,4}\b)"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _span_score(trees: list[tuple[float, Split | float]]) -> Column:
    def compile_node(node: Split | float) -> Column:
        if isinstance(node, Split):
            predicate = col(node.feature) <= node.threshold
            return when(predicate, compile_node(node.at_most)).otherwise(
                compile_node(node.above)
            )
        return lit(node)

    margin = sum((weight * compile_node(tree) for weight, tree in trees), lit(0.0))
    return 1 / (1 + exp(-2 * margin))


def fit_span_model(
    labelled_docs: DataFrame,
    min_precision: float = 0.98,
    max_examples: int = 50_000,
    n_trees: int = 12,
) -> SpanModel:
    """Train a PII span classifier from ``text`` and its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

    At most ``max_examples`` candidates are sampled by hash. Candidates from 25% of the texts are held out to calibrate
    each kind's threshold: the lowest value of at least 0.5 that achieves ``min_precision`` on the holdout set.
    Kinds that never achieve it, or have no examples, use only the base patterns. Null ``spans`` are treated as empty.
    """
    prepare_checkpoint_dir(labelled_docs.sparkSession)
    features = _span_features()
    texts = labelled_docs.select(
        struct(xxhash64("text").alias("draw"), "spans").alias("key"), "text"
    )
    matches_label = exists(
        "key.spans",
        lambda s: (s["kind"] == col("kind"))
        & (s["start"] == col("start"))
        & (s["end"] == col("end")),
    )
    examples = (
        generate_candidate_spans(
            texts, [generator for generator in SPAN_GENERATORS if not generator.is_base]
        )
        .withColumns(
            features | {"label": coalesce(matches_label, lit(False)).cast("double")}
        )
        .select("key.draw", "kind", "start", "label", *features)
        # A single sorted partition makes training deterministic regardless of input partitioning.
        .orderBy("draw", "kind", "start", "label")
        .limit(max_examples)
        .checkpoint()
    )
    is_held_out = pmod("draw", lit(4)) == 0
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples.filter(~is_held_out))
    if train_df.isEmpty():
        return SpanModel([], {})
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=5, stepSize=0.5, minInstancesPerNode=5, seed=1
    ).fit(train_df)
    trees = list(
        zip(
            model.treeWeights,
            (_parse_tree(tree.toDebugString, list(features)) for tree in model.trees),
        )
    )

    score_window = Window.partitionBy("kind").orderBy(desc("threshold"))
    thresholds = (
        examples.filter(is_held_out)
        .groupBy("kind", (floor(_span_score(trees) * 100) / 100).alias("threshold"))
        .agg(F.sum("label").alias("n_true"), count("*").alias("n_proposed"))
        .withColumn(
            "precision",
            F.sum("n_true").over(score_window) / F.sum("n_proposed").over(score_window),
        )
        # Use the midpoint to the next lower observed score, so spans that differ slightly from the examples still pass.
        .withColumn(
            "halfway",
            (col("threshold") + lead("threshold", 1, 0.0).over(score_window) + 0.01)
            / 2,
        )
        .filter((col("precision") >= min_precision) & (col("threshold") >= 0.5))
        .groupBy("kind")
        .agg(greatest(F.min("halfway"), lit(0.5)))
    )
    return SpanModel(trees, dict(thresholds.collect()))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id``, its ``spans`` sorted by offset, and ``redacted`` text with tags such as ``[EMAIL]``.

    A span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``is_base`` and ``score``. All valid
    base matches are kept. Other candidates are kept if their score meets their kind's threshold and no other span
    contains them. Ties between identical ranges prefer base matches, then the higher score, then the kind's name.

    Null text is treated as empty. Runtime is linear in text length and span count. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"),
        coalesce("text", lit("")).alias("text"),
    )
    threshold = lit([model.thresholds.get(kind, math.inf) for kind in PII_KINDS])[
        array_position(lit(PII_KINDS), col("kind")) - 1
    ]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", desc("end"), desc("is_base"), desc("score"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = struct(
        *(feature.alias(name) for name, feature in _span_features().items())
    )
    spans = (
        generate_candidate_spans(texts, SPAN_GENERATORS)
        # Unlike a projection, F.inline stops Catalyst from copying the features into each tree node of the filter below.
        .select("key", "start", "end", "kind", "is_base", inline(array(features)))
        .withColumn(
            "score", when(col("is_base"), 1.0).otherwise(_span_score(model.trees))
        )
        .filter(col("is_base") | (col("score") >= threshold))
        .withColumn(
            "is_covered",
            coalesce(F.max("end").over(preceding_window) >= col("end"), lit(False)),
        )
        .filter(col("is_base") | ~col("is_covered"))
        .groupBy("key")
        .agg(
            sort_array(
                collect_list(struct("start", "end", "kind", "is_base", "score"))
            ).alias("spans")
        )
    )

    # substr scans from the start of the string, so extract each part from its enclosing blocks instead of the full text.
    def extract_unredacted_parts(blocks: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            first_block = floor(start / BLOCK_CHARS)
            n_chars = greatest(end - start, lit(0))
            enclosing_blocks = F.slice(
                blocks, first_block + 1, floor(n_chars / BLOCK_CHARS) + 2
            )
            return array_join(enclosing_blocks, "").substr(
                start % BLOCK_CHARS + 1, n_chars
            )

        # With ends sorted independently, the i-th end and the next start bound unredacted text, even if spans overlap.
        starts = array_prepend(sort_array("spans.end"), 0)
        ends = array_append("spans.start", length("text"))
        return zip_with(starts, ends, extract_substring)

    text_blocks = regexp_extract_all("text", lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    unredacted_parts = transform(array(text_blocks), extract_unredacted_parts)[0]
    tags = transform("spans.kind", lambda kind: concat(lit("["), upper(kind), lit("]")))
    redacted = array_join(
        zip_with(unredacted_parts, tags, lambda part, tag: concat_ws("", part, tag)), ""
    )
    return (
        texts.join(spans, "key", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select("key.doc_id", "spans", redacted.alias("redacted"))
    )
