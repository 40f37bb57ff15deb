"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from lendcart.llm import queries
from lendcart.llm.html.boosting import BoostingConfig, fit_trees
from lendcart.llm.html.dom import DomForest
from lendcart.llm.html.extraction import (
    generate_synthetic_pages,
    decode,
    extract_main_text,
    fit_extractor,
)
from tests.llm import brute_force
from tests.llm.corpus import frame, generate_text
from tests.support import assert_same_rows

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS = "<ul><li><a href='/a'>World</a><li><a href='/b'>Sport</a><li><a href=/c>Arts</a></ul>"
STORY = (
    f"<h1>The title</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
)
LAYOUTS = {
    "semantic": f"""<header><h1><a>Site</a></h1><nav>{LINKS}</nav></header><main><article>{STORY}
        <footer>Filed under news</footer></article><section id="comments"><h3>Comments</h3>
        <article><p>{OTHER} {OTHER} {OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>&copy; Site</footer>""",
    "named": f"""<div class="cookieNotice">We use cookies. <button>OK</button></div>
        <div id="top-menu">{LINKS}</div><div class="post-body">{STORY}<div class="ad-slot">{OTHER}
        </div></div><div class="sidebar"><p>{OTHER}</p></div><div class="comment-list">
        <div><b>ann</b><p>{OTHER}</p></div></div><div class="site-footer">{OTHER}</div>""",
    "unnamed": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{STORY}</div>
        <div class="x4"><div><b>ann</b><p>{OTHER}</p></div><div><b>bo</b><p>Nice one</p></div></div>
        <form><label>Your mail</label><input></form></div><div>All rights reserved</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}</table><div><a>Imprint</a></div>",
    "bare": STORY,
    "tagged post": f"""<nav>{LINKS}</nav><article class="post category-social tag-comments">{STORY}
        </article><div id="comments"><p>{OTHER}</p></div>""",
    "cells only": f"""<table><tr><td colspan=3><b>Our site</b><tr><td>{LINKS}<td>{STORY}
        <td><p>{OTHER}</p><tr><td colspan=3>All rights reserved</table>""",
    "boxed paragraphs": f"<nav>{LINKS}</nav><article>"
    + STORY.replace("<p>", "<div><div><p>").replace("</p>", "</p></div></div>"),
    "custom elements": f"""<site-header>Our site</site-header><news-story>{STORY}</news-story>
        <reader-comments><p>{OTHER}</p></reader-comments><site-footer>{OTHER}</site-footer>""",
}


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def test_extracts_main_text_from_all_layouts(spark, trees):
    pages = frame(spark, LAYOUTS.items(), "name string, html string")
    expected_text = f"The title\n{FIRST}\nPart two\n{SECOND}\nThe end."
    result_df = extract_main_text(pages, trees, ["name"])
    assert dict(result_df.collect()) == dict.fromkeys(LAYOUTS, expected_text)


def test_exact_match_rate_on_held_out_pages(spark, trees):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 300, seed=10**6), trees, ["main_text"]
    ).collect()
    assert sum(row.text == row.main_text for row in rows) >= 0.9 * len(rows)


def test_extracts_article_blocks_from_every_page(spark, corpus_dir):
    expected = []
    for *page, source in brute_force.read_rows(
        corpus_dir, "pages", ("page_id", "url", "html")
    ):
        article = "".join(re.findall("(?s)<article>(.*)</article>", source or ""))
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((*page, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x1F600;\n <B>bo</B>ld<p>1 < 2",
            ["a &lt; b 😀 bold", "1 < 2"],
        ),
        (
            "<script>x='</p><p>'</script><style>p{}</style><!-- <p>no --><title>t</title>a",
            ["a"],
        ),
        ("<p title='a > b'>one<br>two<br> <br>three", ["one two", "three"]),
        ("<div hidden><p>no</div>a<span style='display: none'>no</span>b", ["ab"]),
        ("<div>a<div>b</div>c</span></ul></div>d", ["a", "b", "c", "d"]),
        ("<svg/>a<p " + 'x="' * 20_000, ["a"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<x-a>a</x-a> <x-a>b <x-b>c</x-b></x-a><p><x-b>d</x-b>e", ["a", "b c", "de"]),
    ],
    ids=[
        "references",
        "scripts",
        "breaks",
        "hidden",
        "nesting",
        "unclosed",
        "numbers",
        "custom",
    ],
)
def test_parsing_matches_browser_behavior(source, blocks):
    assert list(filter(None, DomForest([source]).texts)) == blocks


def test_long_page_is_not_truncated(spark, trees):
    blocks = [f"Paragraph {number} of many." for number in range(30_000)]
    source = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(blocks)}"
    result_df = extract_main_text(frame(spark, [(source,)], "html string"), trees, [])
    assert result_df.first().text == "\n".join(blocks)


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labels(seed):
    forest = DomForest(["<div><p>a<p>b</div><div>c<div><p>d"])
    log_odds = np.random.default_rng(seed).normal(0.3, 2, len(forest.parents))
    masks = map(np.array, product((False, True), repeat=len(log_odds)))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[forest.parents]).all()),
        key=log_odds.dot,
    )
    assert decode(forest, log_odds).tolist() == best_mask.tolist()


def test_boosted_trees_learn_feature_interaction():
    train, test = np.random.default_rng(0).normal(size=(2, 4, 3000))
    trees = fit_trees(
        train, (train[0] > 0) != (train[1] > 0.5), BoostingConfig(trees=40, depth=3)
    )
    assert (
        (trees.log_odds(test) > 0) == ((test[0] > 0) != (test[1] > 0.5))
    ).mean() > 0.95
