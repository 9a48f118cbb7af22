"""Test main text extraction from HTML. The pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from notevigil.llm import queries
from notevigil.llm.dom import Page, extract_node_features
from notevigil.llm.extraction import (
    decode,
    fit_extraction_model,
    predict_main_texts,
    starter_model,
)
from notevigil.llm.layouts import generate_synthetic_pages
from notevigil.llm.tables import read_table
from tests.llm.corpus import prose, table

ONE, TWO, CHATTER = (f"{prose(seed, 45)}, {prose(-seed, 9)}." for seed in (1, 2, 3))
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/u">About us</a></ul>'

PAGES = [
    f"""<!doctype html><head><title>Site</title><style>p {{}}</style><script>w("<p>no</p>")</script>
    <body><header><h1>The Site</h1><nav>{NAV_LINKS}</nav></header><div id="cookieNotice">{CHATTER}</div>
    <main><article><header><h1>Cats &amp; dogs</h1></header><p>{ONE}<div class="ad">Buy now!</div>
    <p>{TWO}<form><label>Mail</label><input><button>Go</button></form></article>
    <section id="comments"><article><p>{CHATTER}<p>{CHATTER}<p>{CHATTER}</article></section></main>
    <aside><p>{CHATTER}</aside><footer>&copy; Site</footer>""",
    f"""<div class="wrap has-sidebar"><div class="top-menu">{NAV_LINKS}</div><div class="post">
    <h1>Cats &#38;\n  <i>dogs</i></h1><div>{ONE}</div><div>{TWO}<br></div></div>
    <div class="sidebar">{CHATTER}</div><div class="comment">{CHATTER}</div></div>""",
    f"""<div>{NAV_LINKS}</div><div><h1>Cats &#x26; dogs</h1><p>{ONE}</p><p>{TWO}</p></div>
    <div>{NAV_LINKS}</div>""",
]


@pytest.mark.parametrize("page", PAGES, ids=["semantic", "classes", "bare"])
def test_extracts_only_article_text(page):
    assert predict_main_texts([page], starter_model()) == [
        f"Cats & dogs\n\n{ONE}\n\n{TWO}"
    ]


ARTICLE_HTML = f"<h1>Cats</h1><p>{ONE}</p><p>{TWO}</p>"
PAGE_TEMPLATES = [
    f"<nav>{NAV_LINKS}</nav><article>{{}}</article>{{}}<footer>Site</footer>",
    f"<header>{NAV_LINKS}</header><main><article>{{}}</article>{{}}</main>",
    f'<div class="menu">{NAV_LINKS}</div><div><div class="post">{{}}</div>{{}}</div>',
]
COMMENT_THREADS = [
    f'<div class="kommentare"><h3>Leser</h3><p>{CHATTER}</p><p>{CHATTER}</p></div>',
    f"<div>{f'<div><b>Ann, 3 May</b><p>{CHATTER}</p></div>' * 3}</div>",
    f"<div><h3>2 Comments</h3><div>{CHATTER}</div><div>{CHATTER}</div></div>",
    f'<div class="meinungen">{f"<div><p>{CHATTER}</p></div>" * 4}</div>',
]


@pytest.mark.parametrize("frame", PAGE_TEMPLATES, ids=["article", "main", "classes"])
def test_keeps_sections_on_any_topic_and_drops_unmarked_comments(frame):
    topics = "side-effects discussion related-work legal-background cookie-recipes methods".split()
    pages = [
        frame.format(
            f'{ARTICLE_HTML}<section id="{topic}"><h2>More</h2><p>{CHATTER}</p></section>',
            "",
        )
        for topic in topics
    ]
    article = f"Cats\n\n{ONE}\n\n{TWO}"
    assert predict_main_texts(pages, starter_model()) == [
        f"{article}\n\nMore\n\n{CHATTER}"
    ] * len(topics)
    pages = [frame.format(ARTICLE_HTML, thread) for thread in COMMENT_THREADS]
    pages += [
        frame.format(ARTICLE_HTML + thread, "") for thread in COMMENT_THREADS[::2]
    ]
    pages += [
        frame.format(
            f'{ARTICLE_HTML}<div id="related-reading"><h2>More</h2>{NAV_LINKS}</div>',
            "",
        )
    ]
    pages += [
        frame.format(ARTICLE_HTML, f"<aside><h1>About us</h1><p>{CHATTER}</p></aside>")
    ]
    assert predict_main_texts(pages, starter_model()) == [article] * len(pages)


@pytest.mark.parametrize(
    "names", ["post comments-open", "entry sidebar-right", "ad-free story"]
)
def test_keeps_article_regardless_of_css_state_classes(names):
    page = f'<nav>{NAV_LINKS}</nav><article class="{names}">{ARTICLE_HTML}</article><aside>{CHATTER}</aside>'
    assert predict_main_texts([page], starter_model()) == [f"Cats\n\n{ONE}\n\n{TWO}"]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="post"><div><h1>Cats</h1><p>{ONE}</div><div><p>Why?<p>{TWO}</div></div>',
        f"<main><section><h1>Cats</h1><p>{ONE}</section><section><h2>Why?</h2><p>{TWO}</main>",
        f"<article><h1>Cats</h1><p>{ONE}<div><div><b>Why?</b><p>{TWO}</div></div></article>",
    ],
    ids=["standfirst", "sections", "questions"],
)
def test_extracts_article_beyond_first_section(page):
    actual = predict_main_texts(
        [f"<nav>{NAV_LINKS}</nav>{page}<footer>Site</footer>"], starter_model()
    )
    assert actual == [f"Cats\n\n{ONE}\n\nWhy?\n\n{TWO}"]


def test_inlines_mathml_and_unknown_elements_and_drops_svg():
    page = """<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be
    <x-term>small</x-term><svg><svg><text>a</text></svg><text>b</text></svg>.<x-box><p>Next"""
    assert list(Page(page).blocks.values()) == ["Let x=2 be small.", "Next"]


def test_subtree_features_and_tree_ensemble_scores_match_reference():
    pages = [Page(page) for page in PAGES]
    model = starter_model()
    page_features = extract_node_features(pages[:1])
    batch_features = extract_node_features(pages)
    assert (
        batch_features == np.hstack([extract_node_features([page]) for page in pages])
    ).all()

    def collect_texts(node):
        children = (
            i for i, entry in enumerate(pages[0].nodes) if i and entry[0] == node
        )
        node_texts = [pages[0].blocks[node]] if node in pages[0].blocks else []
        return node_texts + [
            text for child in children for text in collect_texts(child)
        ]

    for node, (values, log_odds) in enumerate(
        zip(page_features.T, model.log_odds(page_features))
    ):
        assert list(values[:2]) == [
            len("".join(collect_texts(node))),
            len(collect_texts(node)),
        ]
        total = 0
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            bits = [
                str(int(values[i] > threshold))
                for i, threshold in zip(features, thresholds)
            ]
            total += leaves[int("".join(bits), 2)]
        assert log_odds == pytest.approx(total)


def test_decode_drops_blocks_with_zero_log_odds():
    assert decode([0, 0, 0], {1, 2}, [1.0, 0.0, 2.0]) == [True, False, True]
    assert decode([0, 0], {1}, [0.0, 0.0]) == [False, False]


def test_exact_match_rate_on_held_out_layouts():
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    assert (
        sum(map(str.__eq__, predict_main_texts(pages, starter_model()), texts)) >= 270
    )


def test_extracts_every_corpus_article_exactly(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = sorted(read_table(spark, medium_dir, "pages").collect())
    expected = [
        (key, url, extract_article(page), len(extract_article(page)))
        for key, url, page in pages
    ]
    assert sorted(queries.main_texts(spark, medium_dir).collect()) == expected


def test_parses_malformed_deeply_nested_and_long_html():
    malformed_html = (
        f"</div><![odd]><p>a<b>b</p></span>c<li>d &#{'9' * 5000}; <!-- <p>e --> <p"
    )
    assert list(Page(malformed_html).blocks.values())[:2] == ["ab", "c"]
    nested_html = f"<article><h1>Deep</h1>{'<div>' * 5000}<p>{ONE}"
    long_html = f"<nav>{NAV_LINKS}</nav><article>{f'<p>{ONE}</p>' * 5000}</article>"
    assert predict_main_texts([nested_html, long_html], starter_model()) == [
        f"Deep\n\n{ONE}",
        "\n\n".join([ONE] * 5000),
    ]


def test_decode_finds_optimal_consistent_labeling():
    rng = random.Random(7)
    for _ in range(200):
        parents = [0] + [rng.randrange(node) for node in range(1, 7)]
        leaves, log_odds = set(range(7)) - set(parents), [
            rng.gauss(0, 1) for _ in parents
        ]
        valid_masks = [
            list(mask)
            for mask in product([False, True], repeat=7)
            if {parents[node] for node in range(1, 7) if mask[node]}
            == {node for node in set(parents) if mask[node]}
        ]
        best = max(
            valid_masks,
            key=lambda mask: sum(logit * k for logit, k in zip(log_odds, mask)),
        )
        assert decode(parents, leaves, log_odds) == best


def test_learns_main_text_from_custom_labels(spark):
    rows = [
        (f"<article>{prose(n, 30)}</article><aside>{prose(n, 9)}</aside>", prose(n, 9))
        for n in range(60)
    ]
    model = fit_extraction_model(
        table(spark, [*rows[1:], (None, "x")], "html string, text string")
    )
    assert predict_main_texts([rows[0][0]], model) == [rows[0][1]]
