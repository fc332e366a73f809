"""Tests for HTML extraction. All pages defined here, including malformed ones, are synthetic."""

import random
import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import random_text
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, read_table_rows
from tillworks.llm.crf import Crf, compute_marginals
from tillworks.llm.html_blocks import Page
from tillworks.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    label_by_text,
    main_text,
    augment_layouts,
)
from tillworks.llm.queries import page_texts
from tillworks.llm.tables import read_corpus

MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About us</a></ul>'
# Layouts that do not occur in the sample pages. Each @ is a placeholder for boilerplate text.
LAYOUTS = [
    """<header><h1>Site</h1><p>@</p></header><nav>{menu}</nav><div class="cookie-notice">@</div>
    <main><article><header><h1>{title}</h1></header>{body}<aside><p>@</p></aside>
    <section id="comments"><article><p>@</p></article></section></article>
    <form><label>@</label><textarea>@</textarea></form></main><footer><p>@</p></footer>""",
    """<body class="has-sidebar"><div id="header">@</div><div class="menu">{menu}</div>
    <div class="post"><h1>{title}</h1>{body}<div class="ad-slot">@</div></div>
    <div class="sidebar"><h3>More</h3><p>@</p></div><div class="comments"><p>@</p><p>@</p></div>""",
    """<div class="a1">{menu}</div><div class="a2">@</div>
    <div class="a3"><h1>{title}</h1>{body}</div>
    <div class="a4">{menu}</div><div class="a5">@</div>""",
    """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}</table></form>""",
    """<div class="top">{menu}</div><div class="content">{body}</div><div id="footer">@</div>""",
    # Main content whose class names or ids contain misleading boilerplate keywords.
    """<div class="layout has-sidebar"><article>{body}</article>
    <div class="sidebar">@</div></div>""",
    """<nav>{menu}</nav><div class="content-sidebar-wrap"><article>{body}</article></div>""",
    """<article class="post tag-social"><h2>{title}</h2>{body}</article><footer>@</footer>""",
    """<article class="post category-social"><h1>{title}</h1>{body}</article>
    <div id="comments"><p>@ @ @ @ @ @</p><p>@ @ @ @ @ @ @</p><p>@ @ @ @ @ @ @ @</p></div>""",
    """<article><h1>{title}</h1>{first}<section id="related-work">{rest}</section></article>""",
    # Boilerplate whose class names or ids are camelCase, unknown or missing.
    """<article><h1>{title}</h1>{body}<div class="commentList"><p>@</p><p>@</p></div></article>""",
    """<main><article><h1>{title}</h1>{body}</article>
    <div id="disqus_thread"><p>@ @</p><p>@</p></div></main>""",
    """<main><h1>{title}</h1>{body}<h2>Comments</h2><p>@ @</p><p>@</p></main>""",
    """<article><h1>{title}</h1>{first}<div class="adSlot">@</div>{rest}
    <div id="cookieBanner"><p>@</p></div></article>""",
    """<article><h1>{title}</h1>{first}<span class="sponsored">@</span>{rest}
    <p style="DISPLAY: none">@</p></article>""",
    """<main><h1>{title}</h1>{body}<div id="disqus_thread"><p>@</p><p>@</p></div></main>""",
    """<article><h1>{title}</h1>{body}<section><article><p>@</p></article></section></article>""",
    # Minimal markup.
    """<html><body>{body}</body></html>""",
    """<nav>{menu}</nav><h1><span class="big">{title}</span></h1>{body}<footer>@</footer>""",
]


def generate_page(rng, layout):
    title = random_text(rng, 5)
    paragraphs = [f"{random_text(rng, rng.randint(20, 80))}." for _ in range(4)]
    first, *rest = (f"<p>{text}</p>" for text in paragraphs)
    parts = {
        "first": first,
        "rest": "".join(rest),
        "body": "".join([first, *rest]),
        "menu": MENU,
    }
    html = re.sub("@", lambda _: f"{random_text(rng, 15)}.", layout).format(
        title=title, **parts
    )
    return f"<title>{title} - Site</title>{html}", " ".join(
        [title] * ("{title}" in layout) + paragraphs
    )


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return label_by_markup(read_corpus(spark, sample_dir("sf0.01"), "pages"))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_extractor(augment_layouts(labelled))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir("sf0.1"), "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir("sf0.1")), expected)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_text_from_unseen_layouts(model, layout):
    rng = random.Random(layout)
    for html, text in (generate_page(rng, LAYOUTS[layout]) for _ in range(10)):
        assert main_text(model, html) == text


def extraction_accuracy(model):
    rng = random.Random(99)
    pages = [generate_page(rng, layout) for layout in LAYOUTS * 5]
    return np.mean([main_text(model, html) == text for html, text in pages])


def test_accuracy_on_unseen_layouts_requires_training_and_augmentation(model, labelled):
    assert extraction_accuracy(fit_extractor(labelled.limit(0))) == 0
    assert (
        extraction_accuracy(fit_extractor(labelled))
        < 0.6
        < 0.95
        < extraction_accuracy(model)
    )


def test_trains_on_crawl_without_article_markup(spark):
    pages = create_df(spark, "html STRING", [("<p>bare</p>",), (None,)])
    assert (
        extraction_accuracy(fit_extractor(augment_layouts(label_by_markup(pages))))
        > 0.9
    )


def test_finds_rare_article_markup_and_chunks_large_page(spark):
    large_page = (
        f"<nav>{MENU}</nav><article>{'<p>Word by word.</p>' * 10_000}</article>"
    )
    pages = create_df(
        spark, "html STRING", [(f"<p>{i}</p>",) for i in range(2000)] + [(large_page,)]
    )
    labelled = label_by_markup(pages, max_pages=3)
    assert_same_rows(labelled.selectExpr("size(blocks)"), [(10_003,)])
    model = fit_extractor(augment_layouts(labelled, n_layouts=200))
    assert main_text(model, large_page) == ("Word by word. " * 10_000).strip()


def test_learns_from_ground_truth_text_when_markup_is_ambiguous(spark):
    rng = random.Random(1)
    layout = "<div><h1>{title}</h1>{body}<blockquote>@</blockquote></div>"
    *training_pages, (html, text) = (generate_page(rng, layout) for _ in range(30))
    labelled = label_by_text(
        create_df(spark, "html STRING, text STRING", [*training_pages, (None, None)])
    )
    assert main_text(fit_extractor(labelled), html) == text


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b> <i>c<br>d<p>e &amp;lt; &#233;\n\tf", ["ab c d", "e &lt; é f"]),
        ('<SCRIPT>"</p>"</Script><!-- <p>x --><style>p{}</style>a', ["a"]),
        ("<div title='a>b'>1 < 2</span></div></div>3<img src=x", ["1 < 2", "3"]),
        ("<div>a<p>b</p>c<hr>d</div><script>never closed", ["a", "b", "c", "d"]),
        ("<div>" * 50_000 + "deep" + "<a " * 50_000, ["deep"]),
    ],
    ids=["inline", "raw", "broken", "mixed", "deep"],
)
def test_block_segmentation_matches_browser_behaviour(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_extracts_expected_text_from_edge_case_pages(spark, model):
    long_page = "<article>" + "<p>Word by word.</p>" * 20_000
    pages = [(None, ""), ("", ""), (f"<nav>{MENU}</nav>", "")]
    pages.append((long_page, ("Word by word. " * 20_000).strip()))
    pages += [("<article>twice</article>", "twice")] * 2
    pages_df = create_df(
        spark, "html STRING, text INT", [(html, 1) for html, _ in pages]
    )
    assert_same_rows(extract_main_text(pages_df, model), pages)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for n in range(1, 7):
        scores, transitions = rng.normal(size=n), rng.normal(size=(2, 2))
        labellings = np.array(list(product([0, 1], repeat=n)))
        weights = np.exp(
            [y @ scores + sum(transitions[p] for p in pairwise(y)) for y in labellings]
        )
        crf = Crf(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert crf.decode("abcdef"[:n]) == labellings[weights.argmax()].tolist()

        marginals, transition_counts = compute_marginals(
            scores, transitions, np.arange(1, n)[:, None]
        )
        zero_to_one_counts = [list(pairwise(y)).count((0, 1)) for y in labellings]
        assert marginals == pytest.approx(weights @ labellings / weights.sum())
        assert transition_counts[0, 1] == pytest.approx(
            weights @ zero_to_one_counts / weights.sum()
        )
