"""Synthetic training data for the two models that have no labels in a corpus. Pass your own examples to fit on real data.

All data is generated from templates and random characters; it contains no real numbers, keys or pages.
"""

import random
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# Each placeholder in a format is replaced with a random character from its alphabet.
PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

CARD_FORMATS = [
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
]
PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "+## ## #### ####",
    "(0##) #### ####",
]
BARE_PHONE_FORMATS = [
    "##########",
    "0## #######",
    "### ### ####",
    "0#### ######",
    "### ### ###",
]
OBFUSCATED_EMAIL_FORMATS = [
    "?????[at]??????[dot]org",
    "????.????? (at) ?????.com",
    "????## at ?????? dot net",
    "??? [at] ???.de",
]
API_KEY_FORMATS = [
    "sk-**#*********************",
    "ghp_***#********************************",
    "AKIA^^#^^^^#^^^^^^#^",
]
DIGEST_FORMATS = [
    "#" + "%" * 31,
    "%#" + "%" * 38,
    "%%#" + "%" * 61,
    "**#" + "*" * 25,
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
]
OTHER_NUMBER_FORMATS = [
    "########",
    "#########",
    "#############",
    "####-####",
    "## ### ###",
    "####-##-##",
    "#.###.###.###",
]
NO_CUE = [""]
NON_PII_CUES = [
    "order ",
    "Order no. ",
    "invoice #",
    "tracking number: ",
    "serial ",
    "SKU ",
    "ref. ",
    "ticket id ",
]

# Each template is (PII type or None for a hard negative, value formats, context cues that may precede the value).
TEMPLATES = [
    ("card", CARD_FORMATS, NO_CUE),
    (
        "card",
        CARD_FORMATS,
        ["card ", "Visa: ", "credit card number is ", "Karte ", "value = "],
    ),
    ("phone", PHONE_FORMATS, NO_CUE),
    (
        "phone",
        PHONE_FORMATS + BARE_PHONE_FORMATS,
        ["call ", "Tel. ", "phone: ", "call me on ", "mobile number is ", "fax "],
    ),
    ("email", OBFUSCATED_EMAIL_FORMATS, ["", "", "email: ", "write to "]),
    (
        "ip",
        ["2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "fe80::%%%%:%%%%:%%%:%%%%"],
        ["", "", "from ", "IPv6 address: "],
    ),
    ("ssn", ["###-##-####"], NO_CUE),
    (
        "ssn",
        ["###-##-####", "### ## ####", "#########"],
        ["SSN ", "ssn: ", "social security number "],
    ),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB##^^^^##############", "ES" + "#" * 22],
        ["", "IBAN: ", "account "],
    ),
    ("secret", API_KEY_FORMATS, NO_CUE),
    (
        "secret",
        API_KEY_FORMATS + DIGEST_FORMATS,
        [
            'token = "',
            "api_key=",
            "password: ",
            "Bearer ",
            "the secret is ",
            "AUTH_TOKEN='",
        ],
    ),
    (
        None,
        CARD_FORMATS + PHONE_FORMATS[1:3] + ["###-##-####", "^^##################"],
        NON_PII_CUES,
    ),
    (
        None,
        CARD_FORMATS[:1] + BARE_PHONE_FORMATS[:1] + OTHER_NUMBER_FORMATS,
        ["0.", "3.", "$", "https://example.org/p/", *NON_PII_CUES],
    ),
    (
        None,
        BARE_PHONE_FORMATS + OTHER_NUMBER_FORMATS,
        ["", "", "about ", "total: ", "n = "],
    ),
    (
        None,
        DIGEST_FORMATS,
        ["", "commit ", "sha256: ", 'checksum = "', "https://example.org/", "id: "],
    ),
    (
        None,
        [
            "?????-??????-????-####-?????",
            "????????_??????_v#_?????",
            "???????????#???????????",
        ],
        NO_CUE,
    ),
    (
        None,
        ["????? at ??????.com", "???? at #.##", "?????? at www.?????.org", "## @ #.##"],
        ["", "", "", "see: "],
    ),
    (
        None,
        ["##:##:##", "#:##:##", "#:#:#", "%%:%%:%%:%%:%%:%%"],
        ["", "", "at ", "from ", "time: "],
    ),
]
TEXT_PREFIXES = [
    "",
    "We were told that ",
    "It went well.\n",
    "and then, ",
    "Das ist ",
    "voici le ",
    "In 2019 the ",
]
TEXT_SUFFIXES = [
    "",
    " and so on.",
    ". Then we left",
    ", as before",
    '" was there',
    "\nNext line",
    " oder so",
]


def labelled_personal_data(
    spark: SparkSession, n_texts: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate rows of short ``text`` and ground-truth ``spans``, each with either one PII value or a hard negative."""

    def random_choice(choices: Column, *salts: Column) -> Column:
        return choices[pmod(xxhash64("id", lit(seed), *salts), size(choices))]

    templates = array(
        *(
            struct(
                lit(pii_type).cast("string").alias("kind"),
                lit(formats).alias("shapes"),
                lit(cues).alias("cues"),
            )
            for pii_type, formats, cues in TEMPLATES
        )
    )
    alphabets = create_map(
        *(lit(item) for entry in PLACEHOLDERS.items() for item in entry)
    )
    characters = transform(
        split(random_choice(col("shapes"), lit("shape")), ""),
        lambda char, position: random_choice(
            split(coalesce(alphabets[char], char), ""), position
        ),
    )
    span = struct(
        "kind",
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    return (
        spark.range(n_texts, numPartitions=1)
        .select("id", inline(array(random_choice(templates, lit("template")))))
        .select(
            "kind",
            concat(
                random_choice(lit(TEXT_PREFIXES), lit("opening")),
                random_choice(col("cues"), lit("cue")),
            ).alias("before"),
            array_join(characters, "").alias("value"),
            random_choice(lit(TEXT_SUFFIXES), lit("closing")).alias("after"),
        )
        .select(
            concat("before", "value", "after").alias("text"),
            when(col("kind").isNotNull(), array(span)).alias("spans"),
        )
    )


# Maps each page part to its tag in semantic layouts and its class names in other layouts.
PAGE_PARTS = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "header": ("header", ["header", "masthead", "site-header"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "advert": ("aside", ["ad", "advert", "promo", "sponsored", "share", "newsletter"]),
    "notice": ("dialog", ["cookie-banner", "notice", "consent"]),
    "comments": ('section id="comments"', ["comments", "comment-list", "replies"]),
    "main": ("main", ["main", "content", "main-content"]),
    "article": ("article", ["post", "article", "story", "entry"]),
    "body": ("div", ["entry-content", "article-body", "text"]),
}
BOILERPLATE_NOTICES = [
    "We use cookies to improve this site.",
    "Subscribe to our newsletter",
    "© 2020. All rights reserved.",
]
# Words that suggest boilerplate but also occur in article headings, and therefore in heading anchors.
TOPICS = "discussion related search social legal share sharing response advertising cookie consent side form".split()
# CSS classes that describe an article's state.
STATE_CLASSES = [
    "comments-closed",
    "allow-comments",
    "ads-enabled",
    "sidebar-left",
    "share-on",
    "replies-off",
]
INLINE_BOILERPLATE_TAGS = [
    'span class="{}"',
    'a href="/" class="{}"',
    'small class="{}"',
    "span hidden",
    "b style=display:none",
]


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate ``html`` pages labelled with their ``main_text``. Layouts use semantic tags, class names, or neither."""
    return spark.createDataFrame(
        [
            _generate_synthetic_page(random.Random(f"{seed}-{page_index}"))
            for page_index in range(n_pages)
        ],
        "html string, main_text string",
    )


def _generate_synthetic_page(rng: random.Random) -> tuple[str, str]:
    layout = rng.choice(["semantic", "classes", "bare"])
    main_text = []
    bare_container = rng.choice(
        [
            "<div>{}</div>",
            "<div>{}</div>",
            "<section>{}</section>",
            "<table><tr><td>{}</table>",
        ]
    )

    def maybe_include(probability: float, html: str) -> str:
        return html if rng.random() < probability else ""

    def random_text(max_words: int) -> str:
        n_words = rng.randint(
            1, rng.choice([max_words, max_words, 1 + max_words // 10])
        )
        return " ".join(
            "".join(rng.choices("aeinorst", k=rng.randint(2, 8)))
            for _ in range(n_words)
        )

    def wrap_part(name: str, inner_html: str) -> str:
        tag, classes = PAGE_PARTS[name]
        if layout == "bare":
            return bare_container.format(inner_html)
        state_class = (
            maybe_include(0.25, f" {rng.choice(STATE_CLASSES)}")
            if name in ("article", "main")
            else ""
        )
        if layout == "semantic" and rng.random() < 0.8:
            return f"<{tag}{f' class={state_class!r}' if state_class else ''}>{inner_html}</{tag.split()[0]}>"
        attribute_name = "id" if not state_class and rng.random() < 0.15 else "class"
        return f'<div {attribute_name}="{rng.choice(classes)}{state_class}">{inner_html}</div>'

    def make_links() -> str:
        anchors = [
            f'<a href="/">{random_text(rng.choice([2, 9]))}</a>'
            for _ in range(rng.randint(2, 6))
        ]
        return rng.choice(
            [" | ".join(anchors), "<ul><li>" + "<li>".join(anchors) + "</ul>"]
        )

    def make_filler() -> str:
        return rng.choice(
            [
                random_text(25),
                f"<p>{random_text(60)}</p>",
                f"<h3>{random_text(3)}</h3>{make_links()}",
                make_links(),
            ]
        )

    def make_content(tag: str, max_words: int, link_probability: float = 0.2) -> str:
        main_text.append(random_text(max_words))
        words = main_text[-1].split()
        if rng.random() < link_probability:
            words[-4:] = [f'<a href="/">{" ".join(words[-4:])}</a>']
        if tag == "pre" and rng.random() < 0.5:
            words[0] = (
                f'<span class="{rng.choice(["comment", "meta"])}">{words[0]}</span>'
            )
        elif tag != "pre" and rng.random() < 0.05:
            inline_tag = rng.choice(INLINE_BOILERPLATE_TAGS).format(
                rng.choice(PAGE_PARTS["advert"][1])
            )
            words.insert(
                rng.randint(0, len(words)),
                f"<{inline_tag}>{random_text(12)}</{inline_tag.split()[0]}>",
            )
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br><br>"
        )

    def make_anchored_block(paragraph_tag: str) -> str:
        """Generate a heading, or a section with an optional heading, whose id is a slug of the heading text."""
        words = (
            rng.sample([rng.choice(TOPICS), *random_text(2).split()], 2)
            if rng.random() < 0.75
            else [TOPICS[0]]
        )
        anchor = rng.choice("-_").join(words)
        variant = rng.choice(["heading", "section", "section", "untitled"])
        if variant != "untitled" or layout != "semantic":
            main_text.append(" ".join(words).capitalize())
        if variant == "heading" or layout != "semantic":
            return f'<h2 id="{anchor}">{main_text[-1]}</h2>'
        heading = f"<h2>{main_text[-1]}</h2>" if variant == "section" else ""
        return f'<section id="{anchor}">{heading}{make_content(paragraph_tag, 120)}</section>'

    def make_boilerplate_with_id() -> str:
        """Generate boilerplate that can only be identified by its id."""
        name = rng.choice(
            PAGE_PARTS[rng.choice(["advert", "sidebar", "comments", "comments"])][1]
        )
        if name.startswith("comment-"):
            name = "comments"
        section = f'<section id="{name}">{maybe_include(0.5, f"<h3>{name.title()}</h3>")}{make_filler()}</section>'
        return rng.choice([section, section, f'<p id="{name}">{random_text(30)}</p>'])

    def make_blocks(paragraph_tag: str) -> str:
        factories = [
            lambda: make_anchored_block(paragraph_tag),
            make_boilerplate_with_id,
            lambda: make_content(paragraph_tag, 120),
            lambda: make_content("h2", 8),
            lambda: f"<ul>{make_content('li', 12)}{make_content('li', 12)}</ul>",
            lambda: f"<blockquote>{make_content('p', 40)}</blockquote>",
            lambda: f"<table><tr>{make_content('td', 4)}{make_content('td', 4)}</tr></table>",
            lambda: f"<div>{make_content(rng.choice(['pre', 'p', 'figcaption']), 30)}</div>",
            lambda: wrap_part(
                rng.choice(["advert", "sidebar"]),
                make_links() if layout == "bare" else make_filler(),
            ),
            lambda: rng.choice(
                [
                    f"<p hidden>{random_text(30)}</p>",
                    f'<p class="ad">{random_text(30)}</p>',
                ]
            ),
        ]
        sampled_factories = rng.choices(
            factories, [2, 2, 12, 2, 1, 1, 1, 1, 2, 1], k=rng.choice([0, 2, 4, 9])
        )
        return make_content(paragraph_tag, 120) + "".join(
            factory() for factory in sampled_factories
        )

    # The headline goes inside the article or just before it. Some pages have no headline, and some have no article.
    has_article = layout == "bare" or rng.random() < 0.95
    headline = (
        make_content("h1", 10, 0.1) if has_article and rng.random() < 0.85 else ""
    )
    if headline and layout != "bare" and rng.random() < 0.25:
        headline = f'<header>{headline}<p class="byline">{random_text(5)}</p></header>'
    paragraph_tag = rng.choice(["p", "p", "p", "p", "div", ""])
    body = ""
    if has_article and rng.random() < 0.3:
        section_tag = rng.choice(
            ['div class="part"', "section" if layout == "semantic" else "div"]
        )
        section_headline, headline = (
            rng.choice([("", headline), (headline, "")])
            if "class" in section_tag
            else ("", headline)
        )
        for prefix in (section_headline, "", ""):
            heading = make_content("h2", 6) if rng.random() < 0.5 else ""
            body += f"<{section_tag}>{prefix}{heading}{make_blocks(paragraph_tag)}</{section_tag.split()[0]}>"
            body += maybe_include(0.3, wrap_part("advert", make_links()))
    elif has_article:
        body = make_blocks(paragraph_tag)
    body = rng.choice([body, body, wrap_part("body", body)])

    replies = (
        f"<div><div><b>{random_text(2)}</b></div><p>{random_text(50)}</p></div>"
        for _ in range(rng.randint(1, 4))
    )
    comments = maybe_include(
        0.5,
        wrap_part(
            "comments",
            f"<h3>{rng.choice(['3 Comments', random_text(2)])}</h3>{''.join(replies)}",
        ),
    )
    if layout != "bare" and rng.random() < 0.3:
        body = body + maybe_include(0.5, wrap_part("footer", make_filler())) + comments
        comments = ""
    article = rng.choices(
        [
            wrap_part("article", headline + body),
            headline + wrap_part("article", body),
            f"<div>{headline}{body}</div>",
        ],
        [7, 1, 1],
    )[0]
    if layout != "bare" and rng.random() < 0.15:
        article = headline + body
    if rng.random() < 0.06:
        return headline + body, "\n".join(main_text)

    form = maybe_include(
        0.3, f"<form><p>{random_text(15)}</p><input><button>Send</button></form>"
    )
    page_columns = [
        rng.choice(
            [wrap_part("main", article + comments + form), article + comments + form]
        )
    ]
    page_columns.insert(
        rng.randint(0, 1),
        maybe_include(
            0.6, wrap_part("sidebar", make_filler() + maybe_include(0.5, make_filler()))
        ),
    )
    notice = maybe_include(
        0.4,
        wrap_part(
            "notice", f"<p>{rng.choice(BOILERPLATE_NOTICES)} {random_text(20)}</p>"
        ),
    )
    site_name = rng.choice(
        [
            f'<h1><a href="/">{random_text(3)}</a></h1>',
            f"<div>{random_text(6)}</div>",
            "",
        ]
    )
    page = [
        maybe_include(
            0.7,
            wrap_part(
                "header",
                site_name + maybe_include(0.5, wrap_part("menu", make_links())),
            ),
        ),
        maybe_include(0.7, wrap_part("menu", make_links())),
        maybe_include(0.4, wrap_part("advert", make_filler())),
        rng.choice(["{}", "<div>{}</div>"]).format("".join(page_columns)),
        maybe_include(
            0.9,
            wrap_part(
                "footer",
                make_filler() + maybe_include(0.5, f"<p>{BOILERPLATE_NOTICES[-1]}</p>"),
            ),
        ),
    ]
    page.insert(rng.choice([0, len(page)]), notice)
    page_wrapper = rng.choice(
        ["{}", "{}", "<div>{}</div>", "<form>{}</form>" if headline else "{}"]
    )
    return f"<html><body>{page_wrapper.format(''.join(page))}</body></html>", "\n".join(
        main_text
    )
