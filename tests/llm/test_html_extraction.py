"""Tests for HTML main-text extraction and its min-cut solver. The pages are synthetic."""

from __future__ import annotations

import random
import re
from html import unescape
from itertools import product

import pytest

from fundsieve.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from fundsieve.llm.min_cut import find_source_side
from fundsieve.llm.queries import read_table

MAIN_PARAGRAPH = "The committee met on Tuesday and, after a long debate, agreed to repair the old bridge."
TEASER_PARAGRAPH = "Our readers also liked this account of a very different matter, told at some length."
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "Sport", "Help")
)


def test_min_cut_matches_brute_force_labelling():
    rng = random.Random(0)
    for _ in range(300):
        node_scores = [rng.randint(-6, 6) for _ in range(7)]
        n_edges = rng.randint(0, 12)
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 5)) for _ in range(n_edges)]

        def compute_cost(labels):
            unary_cost = sum(
                max(-x if label else x, 0) for x, label in zip(node_scores, labels)
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            )

        min_cost = min(map(compute_cost, product((0, 1), repeat=7)))
        optimal_labellings = [
            labels
            for labels in product((0, 1), repeat=7)
            if compute_cost(labels) == min_cost
        ]
        assert tuple(find_source_side(node_scores, edges)) == min(
            optimal_labellings, key=sum
        )


def test_removes_boilerplate_around_article():
    page = f"""<html><head><title>Site</title><style>p {{}}</style>
    <script>x = "</p>"</script></head>
    <body class="has-sidebar"><header><h1>Daily Site</h1></header><nav><ul>{LINKS}</ul></nav>
    <div id="cookieNotice">{MAIN_PARAGRAPH}</div><main><article><header><h1>Bridge &amp; road</h1></header>
    <p>{MAIN_PARAGRAPH}<div class="ad-slot">{MAIN_PARAGRAPH}</div><p>Yes.<form><p>{MAIN_PARAGRAPH}</p></form>
    <p hidden>{MAIN_PARAGRAPH}</p><ul>{LINKS}</ul>
    <section class="comments"><article>{MAIN_PARAGRAPH}</article></section>
    </article><aside><p>{MAIN_PARAGRAPH}</p></aside></main><div>{MAIN_PARAGRAPH}</div><footer>{MAIN_PARAGRAPH}</footer>"""
    assert extract_page_text(page) == f"Bridge & road {MAIN_PARAGRAPH} Yes."


@pytest.mark.parametrize(
    "body, text",
    [
        ("<p>un<b>brok</b>en<br>next\n\t line", "unbroken next line"),
        (
            "<p><b>open<p>caf&eacute; &#65;&#x42; &amp;amp; 1 < 2",
            "open café AB &amp; 1 < 2",
        ),
        ("one<!-- <p>no</p> --> two</span></div><script>no()</script>", "one two"),
        ("<i><p>in</i>side</p>one</p>two &#" + "9" * 5000, "inside one two \ufffd"),
        ('<div class="entry comments-open tag-social">kept</div>', "kept"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
    ],
    ids=["inline", "references", "hidden", "misnested", "state classes", "table"],
)
def test_parses_markup_leniently(body, text):
    assert extract_page_text(f"<article>{body}</article>") == text


@pytest.mark.parametrize(
    "body, text",
    [
        ("a<![unknown]> b<![ ]> c<?php x ?><!x></ >", "a b c"),
        ("<P TITLE='1 > 0' data-x=\"<p>\">a</P><p class = ad>b", "a"),
        ("a<SCRIPT>if (x<y) '<p></scripts>'</SCRIPT > b<script src='x'/> c", "a b c"),
        ("a<!--> b<!-- > --!> c<svg/> d", "a b c d"),
        ('a<p class="cut off', "a"),
    ],
    ids=["declarations", "attributes", "scripts", "comments", "cut off"],
)
def test_strips_unusual_and_malformed_markup(body, text):
    assert extract_page_text(f"<article>{body}") == text


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<a b='", "</", "<![", "<script>"])
def test_parses_unclosed_markup_in_single_pass(opening):
    assert (
        extract_page_text(f"<article>{MAIN_PARAGRAPH}{opening * 300_000}")
        == MAIN_PARAGRAPH
    )


def test_classifies_ambiguous_block_by_its_neighbours():
    ambiguous_block = "<p>More on this</p>"
    menu = '<p><a href="/">Home</a></p>'
    assert extract_page_text(ambiguous_block) == ""
    page = f"<div>{menu}{ambiguous_block}{menu}</div><div><p>{MAIN_PARAGRAPH}</p>{ambiguous_block}<p>{MAIN_PARAGRAPH}</p></div>"
    assert extract_page_text(page) == f"{MAIN_PARAGRAPH} More on this {MAIN_PARAGRAPH}"


def test_extracts_article_from_page_wrapped_in_form():
    assert (
        extract_page_text(
            f"<form><p>Sign in.</p><article>{MAIN_PARAGRAPH}</article></form>"
        )
        == MAIN_PARAGRAPH
    )


STORY = f"<p>{MAIN_PARAGRAPH}</p>" * 4
TEASER = f'<article><h3><a href="/next">Next story</a></h3><p>{TEASER_PARAGRAPH}</p></article>'
LAYOUTS = {
    "form": f'<form><div id="menu">{LINKS}</div><div id="content">{STORY}</div></form>',
    "columns": f'<div class="content-sidebar-wrap"><div class="content">{STORY}</div>'
    f'<div class="sidebar"><div class="content">{TEASER_PARAGRAPH}</div></div></div>',
    "sidebar article": f'<div>{STORY}</div><div id="sidebar"><article>{TEASER_PARAGRAPH}</article></div>',
    "topic classes": f'<article class="post social-media">{STORY}</article>'
    f'<article class="comment">{TEASER_PARAGRAPH}</article>',
    "generated names": f'<article><div class="css-1ad3f" id="4ad2">{STORY}</div></article>',
    "inline advert": f'<article>{STORY}<span class="advert">{TEASER_PARAGRAPH}</span></article>',
    "fixed menu": f'<div class="page nav-fixed"><nav>{TEASER_PARAGRAPH}</nav><article>{STORY}</article></div>',
    "sticky footer": f'<div class="sticky-footer-wrapper"><article>{STORY}</article></div>',
    "sticky footer, no article": f'<div class="sticky-footer-wrapper">{STORY}</div>',
    "furniture class": f'<div class="footer-wrap"><article>{STORY}</article><p>{TEASER_PARAGRAPH}</div>',
    "topic id": f'<main><article id="chocolate-cookies">{STORY}</article></main>',
    "inserts": f'<article>{STORY}<div class="acme-ad">{TEASER_PARAGRAPH}</div><ul id="acme-share">{LINKS}</ul>'
    f'<div class="related-posts">{TEASER_PARAGRAPH}</div><p class="share-bar">Share this.</article>',
    "responses": f'<main><article>{STORY}</article><section class="responses"><h2>3 Comments</h2>'
    f"<p>{TEASER_PARAGRAPH}</p></section></main>",
    "unnamed comments": f"<article><section><h3>3 Comments</h3><p>{TEASER_PARAGRAPH}</section>{STORY}",
    "teasers": f"{TEASER}<article>{STORY}</article><section>{TEASER * 5}</section>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(layout):
    assert extract_page_text(LAYOUTS[layout]) == " ".join([MAIN_PARAGRAPH] * 4)


@pytest.mark.parametrize("label", ["related-work", "social-impact", "binary-search"])
def test_keeps_section_whose_topic_id_resembles_boilerplate(label):
    section = f'<section id="{label}"><h2>Topic</h2><p>{TEASER_PARAGRAPH}</section>'
    table = '<table class="share-prices"><tr><td>Acme<td>12.5</table>'
    assert (
        extract_page_text(f"<article><p>{MAIN_PARAGRAPH}{section}{table}")
        == f"{MAIN_PARAGRAPH} Topic {TEASER_PARAGRAPH} Acme 12.5"
    )


def test_extracts_article_from_all_sample_pages(spark, data_root):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(
            unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", inner_html))).split()
        )

    rows = extract_main_text(
        read_table(spark, str(data_root / "sf0.1"), "pages")
    ).collect()
    assert [row["text"] for row in rows] == [
        extract_article(row["html"]) for row in rows
    ]


def test_boilerplate_only_page_returns_empty_text():
    page = f'<div class="sidebar">{TEASER_PARAGRAPH}</div><article></article><div id="comments">{STORY}</div>'
    assert extract_page_text(page) == ""


def test_parses_long_deeply_nested_page_without_truncation():
    assert extract_page_text("<article>" + "<div>Word." * 30_000) == " ".join(
        ["Word."] * 30_000
    )


def test_classifier_learns_from_markup_labelled_blocks(spark):
    page = f"<article><p>Short</p></article><footer>{MAIN_PARAGRAPH}</footer>"
    pages_df = spark.createDataFrame([(page,)] * 200, "html string")
    assert fit_block_classifier(pages_df)[1] < 0 < PRIOR_WEIGHTS[1]
    assert fit_block_classifier(pages_df.limit(0)) == list(PRIOR_WEIGHTS)


def test_returns_non_null_text_for_every_row(spark):
    rows = [(1, None, "x"), (None, "", None), *[(2, "<article>Hé 😀.", "x")] * 2]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    actual = extract_main_text(pages_df).select("page_id", "text", "n_chars").collect()
    assert actual == [(1, "", 0), (None, "", 0), (2, "Hé 😀.", 5), (2, "Hé 😀.", 5)]
    assert extract_main_text(pages_df.limit(0)).collect() == []
