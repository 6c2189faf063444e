"""Extract the main text of web pages with a conditional random field over each page's DOM tree.

Every block element, suspected inline boilerplate element and text run is a node in one of three states: a wrapper
around the article, content, or boilerplate (``CHROME``) such as menus and adverts. A node's features determine its unary
potentials, and a shared table of pairwise potentials links it to its parent. An upward and a downward pass of
sum-product message passing compute the exact probability that each text run is content.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from oddsmill.llm.starter_labels import generate_labelled_pages
from oddsmill.llm.words import iter_text_chunks

WRAPPER, CONTENT, CHROME = STATES = range(3)

MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
# Elements that contain code, controls or fallback content rather than text.
SKIPPED_TAGS = "script style title textarea noscript template svg iframe select button object canvas video audio".split()
SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
SKIPPED_TAG_BOUNDARY_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}\b", re.IGNORECASE) for tag in SKIPPED_TAGS
}
# Elements treated as having no content.
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html head".split()
)
# Maps each block-level tag to its family. All other tags are inline.
TAG_FAMILIES = {
    tag: family
    for family, tags in {
        "box": "div main article aside nav header footer form dialog menu center fieldset details address",
        "section": "section",
        "paragraph": "p pre blockquote figure figcaption summary legend",
        "heading": "h1 h2 h3 h4 h5 h6 hgroup",
        "list": "ul ol li dl dt dd",
        "table": "table caption thead tbody tfoot tr td th",
    }.items()
    for tag in tags.split()
}
# The open elements, other than a paragraph, that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Keywords in a tag, class, id or role that hint at an element's purpose. The first matching entry takes precedence.
HINT_WORDS = {
    "comments": set(
        "comment comments reply replies respond responses discussion disqus".split()
    ),
    "chrome": set(
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar aside side sidebar rail widget "
        "complementary footer foot contentinfo copyright legal form search login signup subscribe newsletter ad ads "
        "advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
        "alert dialog modal popup share sharing social related recommended trending byline meta tags".split()
    ),
    "header": set("header masthead topbar".split()),
    "article": set("article post entry story".split()),
    "main": set("main content".split()),
}
ALL_HINT_WORDS = set().union(*HINT_WORDS.values())
BOILERPLATE_HINTS = ("hidden", "comments", "chrome")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
ID_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])id\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""",
    re.IGNORECASE,
)
# Class names that describe the page or its topic, not the element.
MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
NOTICE_PHRASES = (
    "cookie",
    "©",
    "rights reserved",
    "newsletter",
    "advertisement",
    "privacy policy",
    "comments",
)
MAX_NOTICE_CHARS = 300


@dataclass(slots=True)
class Node:
    """A DOM element or text run. Counts and flags are aggregated over its subtree."""

    parent: int
    tag: str
    hint: str = ""
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    attributes: str = ""
    is_box: bool = False
    n_box_levels: int = 0
    has_headline: bool = False
    has_article: bool = False
    has_notice: bool = False
    doubt: "Doubt | None" = None
    block: int = 0  # block id, shared by runs separated only by inline elements
    spaced_text: str = ""  # the text with leading and trailing whitespace preserved


class Doubt(NamedTuple):
    """A weak hint: an id or class that suggests boilerplate but may be a heading anchor or an article state class."""

    source: str
    hint: str
    words: tuple[str, ...]


class PageModel(NamedTuple):
    """CRF log-potentials for each (feature, state) pair and each (parent state, child state) pair."""

    features: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a model fitted on the built-in synthetic pages."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages_df, fit_page_model(generate_labelled_pages(spark)))


def extract_main_text(
    pages_df: DataFrame, model: PageModel, min_probability: float = 0.5
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed. One ``<br>`` becomes a
    space, and two end a block. Null, empty or boilerplate-only pages produce empty text, and malformed or truncated
    markup is tolerated. Rows are processed independently, regardless of id and url. Other columns are ignored, and
    empty input produces empty output.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(model.features, pa.string())
        # Append a row of zeros for features not seen in training.
        weights = np.vstack([model.weights, np.zeros(len(STATES))])
        for chunk in iter_text_chunks(batches):
            htmls = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            trees = [parse_page(html.decode(errors="replace")) for html in htmls]
            features = pa.array(
                [
                    feature
                    for tree in trees
                    for row in extract_node_features(tree)
                    for feature in row
                ]
            )
            feature_ids = (
                pc.index_in(features, vocabulary).fill_null(len(vocabulary)).to_numpy()
            )
            forest = Forest([[node.parent for node in tree] for tree in trees])
            marginals, _ = forest.sum_product(
                weights[feature_ids.reshape(forest.size, -1)].sum(axis=1),
                model.transitions,
            )

            is_content = np.split(
                marginals[:, CONTENT] >= min_probability, forest.bounds[1:-1]
            )
            texts = [
                "\n".join(
                    map(_join_text_runs, _group_runs_by_block(compress(tree, mask)))
                )
                for tree, mask in zip(trees, is_content)
            ]
            yield chunk.set_column(2, "text", pa.array(texts, pa.string()))

    return (
        pages_df.select(col("page_id").cast("bigint"), "url", col("html").alias("text"))
        .mapInArrow(predict_batches, "page_id bigint, url string, text string")
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def _group_runs_by_block(nodes: Iterable[Node]) -> Iterator[list[Node]]:
    """Group the text runs in ``nodes`` by block."""
    return (
        list(runs)
        for _, runs in groupby(
            (node for node in nodes if node.text), lambda node: node.block
        )
    )


def _join_text_runs(runs: list[Node]) -> str:
    return (
        runs[0].text
        if len(runs) == 1
        else " ".join("".join(run.spaced_text for run in runs).split())
    )


def fit_page_model(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    n_steps: int = 60,
    l2_penalty: float = 0.5,
) -> PageModel:
    """Fit the CRF by maximising conditional likelihood on at most ``max_pages`` rows of ``html`` and ``main_text``.

    Pages are sampled by hash. A block is labelled content if its text, with or without inline nodes, matches the next
    line of ``main_text`` (null is treated as empty). The lowest container enclosing all content is also content, as are
    the elements in between; its ancestors are wrappers, and all other nodes are boilerplate. Empty input produces a
    model that extracts nothing.
    """

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            tree = parse_page(page["html"] or "")
            remaining_lines = (page["main_text"] or "").split("\n")[::-1]
            content_ids = set()
            for block in _group_runs_by_block(tree):
                for runs in (
                    block,
                    [run for run in block if tree[run.parent].tag in TAG_FAMILIES],
                ):
                    if runs and remaining_lines[-1:] == [_join_text_runs(runs)]:
                        content_ids.update(map(id, runs))
                        remaining_lines.pop()
                        break
            content_counts = [int(id(node) in content_ids) for node in tree]
            states = [CHROME] * len(tree)
            is_wrapper, total = False, sum(content_counts)
            for index in reversed(range(len(tree))):
                if content_counts[index]:
                    states[index] = WRAPPER if is_wrapper else CONTENT
                    is_wrapper = content_counts[index] == total and (
                        is_wrapper or tree[index].is_box
                    )
                    content_counts[tree[index].parent] += content_counts[index]
            parents = [node.parent for node in tree]
            yield pa.record_batch(
                {
                    "parents": [parents],
                    "features": [extract_node_features(tree)],
                    "states": [states],
                }
            )

    examples = (
        labelled_df.select("html", "main_text")
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
        .mapInArrow(
            label_nodes,
            "parents array<bigint>, features array<array<string>>, states array<bigint>",
        )
        .toArrow()
    )
    if not len(examples):
        return PageModel(
            [], np.zeros((0, len(STATES))), np.zeros((len(STATES), len(STATES)))
        )

    forest = Forest(examples["parents"].to_pylist())
    encoded = (
        pc.list_flatten(examples["features"], recursive=True)
        .combine_chunks()
        .dictionary_encode()
    )
    feature_ids = encoded.indices.to_numpy().reshape(forest.size, -1)
    n_features = len(encoded.dictionary)
    observed = np.eye(len(STATES))[pc.list_flatten(examples["states"]).to_numpy()]
    is_child = forest.parents >= 0
    observed_pairs = observed[forest.parents[is_child]].T @ observed[is_child]

    # Run RMSprop on the stacked feature weights and transitions. The gradient is observed minus expected counts.
    parameters = np.zeros((n_features + len(STATES), len(STATES)))
    squared_gradients = np.full_like(parameters, 1e-9)
    for _ in range(n_steps):
        expected, expected_pairs = forest.sum_product(
            parameters[feature_ids].sum(axis=1), parameters[n_features:]
        )
        errors = np.repeat(observed - expected, feature_ids.shape[1], axis=0)
        feature_gradient = np.column_stack(
            [
                np.bincount(feature_ids.ravel(), column, n_features)
                for column in errors.T
            ]
        )
        gradient = (
            np.vstack([feature_gradient, observed_pairs - expected_pairs])
            - l2_penalty * parameters
        )
        squared_gradients = 0.9 * squared_gradients + gradient**2
        parameters += 0.4 * gradient / np.sqrt(squared_gradients)
    return PageModel(
        encoded.dictionary.to_pylist(), parameters[:n_features], parameters[n_features:]
    )


class Forest:
    """A batch of DOM trees, concatenated so that message passing is vectorised over each depth level."""

    def __init__(self, trees: list[list[int]]):
        self.bounds = np.cumsum([0, *map(len, trees)])
        self.size = self.bounds[-1]
        local_parents = np.concatenate(trees)
        self.parents = np.where(
            local_parents < 0,
            -1,
            local_parents + np.repeat(self.bounds[:-1], np.diff(self.bounds)),
        )
        depths = []
        for parent in self.parents.tolist():
            depths.append(0 if parent < 0 else depths[parent] + 1)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_product(
        self, log_potentials: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal distribution and the expected count of each (parent state, child state) pair."""
        pairwise_potentials = np.exp(transitions)
        log_beliefs = log_potentials.copy()
        marginals = np.empty_like(log_potentials)
        for depth, nodes in reversed(list(enumerate(self.levels))):
            belief = np.exp(
                log_beliefs[nodes] - log_beliefs[nodes].max(axis=1, keepdims=True)
            )
            marginals[nodes] = belief / belief.sum(axis=1, keepdims=True)
            if depth:
                np.add.at(
                    log_beliefs,
                    self.parents[nodes],
                    np.log(belief @ pairwise_potentials.T),
                )

        # Downward pass: each belief covers only the node's subtree so far. The remaining evidence is the parent's
        # marginal divided by the node's own upward message.
        expected_pairs = np.zeros_like(pairwise_potentials)
        for nodes in self.levels[1:]:
            belief = marginals[nodes]
            parent_belief = marginals[self.parents[nodes]] / (
                belief @ pairwise_potentials.T
            )
            expected_pairs += pairwise_potentials * (parent_belief.T @ belief)
            marginals[nodes] = belief * (parent_belief @ pairwise_potentials)
        return marginals, expected_pairs


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a root node followed by elements and text runs in document order.

    Inline elements become nodes only if they have a boilerplate hint.
    """
    nodes, stack, open_tags = [Node(-1, "div")], [0], Counter()
    text_buffer, n_link_chars, in_link, after_break, block_id = [], 0, False, False, 0
    # n_nested counts the open elements with the same tag inside each open inline node.
    unclosed_tags, n_nested = set(), Counter()

    def flush_text_run(ends_block: bool = True) -> None:
        nonlocal n_link_chars, block_id
        raw_text = "".join(text_buffer)
        if text := " ".join(raw_text.split()):
            char_counts = len(text), min(n_link_chars, len(text))
            nodes.append(
                Node(
                    stack[-1],
                    "",
                    "",
                    text,
                    *char_counts,
                    block=block_id,
                    spaced_text=raw_text,
                )
            )
        if text or ends_block:
            text_buffer.clear()
        n_link_chars, block_id = 0, block_id + ends_block

    def close_element() -> str:
        tag = nodes[stack.pop()].tag
        open_tags[tag] -= 1
        n_nested.pop(tag, None)
        return tag

    def open_element(node: Node) -> None:
        nodes.append(node)
        stack.append(len(nodes) - 1)
        open_tags[node.tag] += 1

    offset = 0
    while True:
        markup = MARKUP_PATTERN.search(html, offset)
        if fragment := html[offset : markup.start() if markup else None]:
            text_buffer.append(_unescape_html(fragment))
            n_link_chars += in_link * len(text_buffer[-1].strip())
            after_break &= fragment.isspace()
        if not markup:
            flush_text_run()
            return nodes
        offset = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()

        if tag in TAG_FAMILIES:
            flush_text_run()
            if is_end_tag:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
            else:
                while open_tags["p"] or nodes[stack[-1]].tag in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                # A box is a layout container. A section inside an article only structures the text, so it is not one.
                is_box = (
                    TAG_FAMILIES[tag] == "box"
                    or tag == "td"
                    or (tag == "section" and not open_tags["article"])
                )
                hint, weak_hint = (
                    _extract_hints(tag, attributes)
                    if attributes or is_box
                    else ("", None)
                )
                open_element(
                    Node(
                        stack[-1],
                        tag,
                        hint,
                        attributes=attributes,
                        is_box=is_box,
                        doubt=weak_hint,
                    )
                )
        elif tag == "br" and not after_break:
            text_buffer.append(" ")
            after_break = True
        elif tag in ("br", "hr", "body"):
            flush_text_run()
        elif tag in SKIPPED_TAG_END_PATTERNS:
            # Treat a trailing slash as self-closing only if that would not leave a later end tag unmatched.
            is_self_closing = attributes.endswith("/") and not (
                (next_tag := SKIPPED_TAG_BOUNDARY_PATTERNS[tag].search(html, offset))
                and next_tag[1]
            )
            if is_end_tag or is_self_closing or tag in unclosed_tags:
                continue
            if end_match := SKIPPED_TAG_END_PATTERNS[tag].search(html, offset):
                offset = end_match.end()
            elif tag in ("script", "style", "title"):
                offset = len(html)
            else:
                unclosed_tags.add(tag)
        elif tag not in VOID_TAGS:
            if open_tags[tag]:
                n_nested[tag] += -1 if is_end_tag else 1
                if n_nested[tag] < 0:
                    flush_text_run(ends_block=nodes[stack[-1]].tag in TAG_FAMILIES)
                    while close_element() != tag:
                        pass
            elif (
                attributes
                and not is_end_tag
                and not attributes.endswith(('"/', "'/", " /"))
            ):
                if (hint := _extract_hints("", attributes)[0]) in BOILERPLATE_HINTS:
                    flush_text_run(ends_block=False)
                    open_element(Node(stack[-1], tag, hint))
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()


def _unescape_html(text: str) -> str:
    """Decode character references. Long numeric ones are truncated first, as Python won't parse thousands of digits."""
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _extract_hints(tag: str, attributes: str) -> tuple[str, Doubt | None]:
    """Return the hint implied by an element's tag and classes, along with any weak boilerplate hint.

    The tag and classes made up entirely of hint words take precedence. An id is only ever a weak boilerplate hint, as
    is any other class on an element already identified as an article, such as the state in ``class="post comments-open"``.
    """
    if (
        HIDDEN_STYLE_PATTERN.search(attributes)
        or "hidden"
        in QUOTED_STRING_PATTERN.sub("", attributes).lower().replace("=", " ").split()
    ):
        return "hidden", None
    names = [
        (
            "id" if source.lower() == "id" else "class",
            tuple(map(str.lower, NAME_WORD_PATTERN.findall(name))),
        )
        for source, *values in HINT_ATTRIBUTE_PATTERN.findall(attributes)
        for name in "".join(values).split()
        if not MODIFIER_PREFIX_PATTERN.match(name)
    ]
    classes = [words for source, words in names if source == "class"]
    hint = _match_hint(
        {tag}.union(*(words for words in classes if ALL_HINT_WORDS.issuperset(words)))
    )
    hint = hint or _match_hint(set().union(*classes))
    if hint not in BOILERPLATE_HINTS:
        for source, words in names:
            if (weak_hint := _match_hint(set(words))) in BOILERPLATE_HINTS:
                return hint, Doubt(source, weak_hint, words)
    return hint or _match_hint({word for _, words in names for word in words}), None


def _match_hint(words: set[str]) -> str:
    return next((hint for hint, keywords in HINT_WORDS.items() if words & keywords), "")


def _resolve_weak_hints(nodes: list[Node]) -> None:
    """Promote the weak hint from a container's id to a full hint, unless the id matches its opening heading."""
    for index, node in enumerate(nodes):
        if node.is_box and (id_match := ID_ATTRIBUTE_PATTERN.search(node.attributes)):
            heading, title = [*nodes[index + 1 : index + 3], node, node][:2]
            starts_with_heading = (
                heading.parent == index and TAG_FAMILIES.get(heading.tag) == "heading"
            )
            if starts_with_heading and all(
                word.lower() in title.text.lower()
                for word in NAME_WORD_PATTERN.findall(id_match[1])
            ):
                # Normalise the id so that sections differing only in their anchors have equal attributes.
                node.attributes = node.attributes.replace(id_match[0], "anchored")
            elif node.doubt and node.doubt.source == "id":
                node.hint, node.doubt = node.doubt.hint, None


def extract_node_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features: tag, hints, size, link density and position relative to the main text container."""
    _resolve_weak_hints(nodes)
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        if 0 < len(node.text) < MAX_NOTICE_CHARS:
            node.has_notice = any(map(node.text.lower().__contains__, NOTICE_PHRASES))
        node.has_headline |= node.tag == "h1" or parent.tag == "h1"
        parent.n_box_levels = max(parent.n_box_levels, node.n_box_levels + node.is_box)
        parent.n_chars += node.n_chars
        parent.n_link_chars += node.n_link_chars
        parent.has_headline |= node.has_headline
        parent.has_notice |= node.has_notice
        parent.has_article |= node.hint in ("article", "main") or (
            node.has_article and node.hint != "comments"
        )

    # The main container ("core") has the most non-link text of its own, weighted by hints and headline presence.
    containers = [0]
    hint_weights = [1.0]
    text_scores = Counter({0: 0.0})
    for index, node in enumerate(nodes[1:], 1):
        container = containers[node.parent]
        containers.append(index if node.is_box else container)
        hint_weights.append(
            hint_weights[node.parent]
            * (
                0.002
                if node.hint in BOILERPLATE_HINTS
                else 0.1 if node.hint == "header" else 1
            )
        )
        if node.hint in ("article", "main") and hint_weights[-1] < 10:
            hint_weights[-1] *= 4
        elif node.doubt and node.is_box:
            hint_weights[-1] *= 0.05
        if node.text:
            text_scores[container] += hint_weights[-1] * (
                node.n_chars - node.n_link_chars
            )
            if (
                container
                and node.parent == container
                and node.n_chars == nodes[container].n_chars
            ):
                # A container with a single text run may just be a paragraph, so also score its enclosing container.
                text_scores[containers[nodes[container].parent]] += (
                    0.7 * hint_weights[-1] * (node.n_chars - node.n_link_chars)
                )
    headline_containers = {
        containers[node.parent]
        for node in nodes
        if node.tag == "h1" and not node.n_link_chars
    }
    for container in text_scores:
        text_scores[container] *= (
            8
            if container in headline_containers
            else 2 if nodes[container].parent in headline_containers else 1
        )
    main_container = max(text_scores, key=text_scores.get)

    # For each ancestor of the main container, record its distance and whether its child on that path has a headline.
    ancestor_distances = {main_container: 0}
    branch_has_headline = {}
    current = main_container
    while current:
        branch_has_headline[nodes[current].parent] = nodes[current].has_headline
        current = nodes[current].parent
        ancestor_distances[current] = len(ancestor_distances)

    features, contexts = [], []
    for index, node in enumerate(nodes):
        zone, position, container_depth, weak_hint_features = (
            contexts[node.parent] if index else ("", "", 0, ["no doubt"] * 3)
        )
        hint = node.hint
        family = TAG_FAMILIES.get(node.tag, "inline" if node.tag else "text")
        if node.doubt:
            source, _, words = node.doubt
            only_hint_words = ALL_HINT_WORDS.issuperset(words)
            n_levels = min(node.n_box_levels - node.is_box, 2)
            name = "-".join(words) if only_hint_words else "with other words"
            prefix = f"{source} doubts {family}"
            weak_hint_features = [
                f"{source} {name}",
                f"{prefix}, plainly {only_hint_words}",
                f"{prefix} of {n_levels} levels",
            ]
        elif (
            family == "inline" and hint != "hidden" and nodes[node.parent].tag == "pre"
        ):
            # Classes inside a code block are for syntax highlighting, so ignore their hints.
            hint = ""
            weak_hint_features = ["in a listing"] * 3
        if index in ancestor_distances:
            # Ignore misleading hints on article wrappers, such as a page-wide form or a wrapper named after its sidebar.
            if hint in (*BOILERPLATE_HINTS, "header") and (
                node.has_article or (node.has_headline and hint == "chrome")
            ):
                hint = ""
            position = "core" if index == main_container else "above"
        elif node.parent == main_container:
            position = "inside"
        elif (
            node.parent == nodes[main_container].parent
            and node.attributes == nodes[main_container].attributes != ""
        ):
            position = "twin"
        elif node.parent in ancestor_distances:
            distance = (
                "title"
                if branch_has_headline[node.parent]
                else min(ancestor_distances[node.parent], 3)
            )
            position = f"{'before' if index < main_container else 'after'} {distance} in {zone or node.parent in headline_containers}"
        if (
            zone not in BOILERPLATE_HINTS
            and hint
            and (zone, hint) != ("article", "main")
        ):
            zone = hint
        container_depth += index not in ancestor_distances and node.is_box
        contexts.append((zone, position, container_depth, weak_hint_features))

        link_density, container_link_density = (
            -(-4 * n.n_link_chars // max(n.n_chars, 1))
            for n in (node, nodes[containers[index]])
        )
        features.append(
            [
                f"{family} hinted {hint}",
                f"{family == 'text'} zone {zone}",
                f"{position}, unwanted {zone in BOILERPLATE_HINTS}",
                f"{position}, under {min(container_depth, 2)} boxes",
                f"{family} with links {link_density} under {min(container_depth, 1)} boxes",
                f"{position[:4]} in a box with links {container_link_density}, own headline {nodes[containers[index]].has_headline}",
                f"{position[:5]} around {min(node.n_box_levels, 2)} levels of boxes",
                f"{family} of size {min(node.n_chars.bit_length() // 2, 5)}",
                f"{family} in {nodes[node.parent].tag if index else 'nothing'}, all links {link_density == 4}",
                f"{position[:8]}, headline {node.has_headline}",
                f"notice {node.has_notice and node.n_chars < MAX_NOTICE_CHARS and container_depth > 0}",
                *weak_hint_features,
            ]
        )
    return features
