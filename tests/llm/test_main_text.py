"""Tests for main-text extraction on pages the decision tree was not trained on. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from plumbline.llm.html_blocks import text_blocks
from plumbline.llm.main_text import (
    extract_block_table,
    common_layouts,
    extract_main_text,
    train_classifier,
)
from plumbline.llm.queries import page_texts
from tests.llm.corpus import generate_text, sample
from tests.support import collect_sorted, sample_data_dir, make_df

PARAGRAPHS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 25),
    generate_text(3, 90),
    generate_text(4, 8),
]
TITLE = "<h1>The title</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = TITLE + BODY
EXPECTED_TEXT = " ".join(["The title", *PARAGRAPHS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 1 + n % 4)}</a>' for n in range(6))
    + "</ul>"
)
NOTICE = generate_text(5, 30)
LEGAL = generate_text(6, 14)
COMMENTS = "".join(
    f'<div><div><a href="/u">reader</a></div><p>{generate_text(n, 10 * n)}</p></div>'
    for n in range(2, 8)
)
BARE_COMMENTS = "".join(
    f"<div><p>{generate_text(n, 15 * n)}</p></div>" for n in range(1, 5)
)
FRAGMENTS = "< > </ <![ <!-- <? &# x ' = <p> </p> <h1> <a <div> </div> <form> <script> <td/>".split()

LAYOUTS = {
    "semantic tags": f"<header>{NOTICE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section>{COMMENTS}</section></main><aside><p>{generate_text(7, 80)}</p></aside><footer>{LEGAL}</footer>",
    "class names": f'<div id="cookieBar">{NOTICE}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}'
    f'<div class="ad-slot">{LEGAL}</div></div><div class="sidebar">{LINKS}</div></div><div id="footer">{LEGAL}</div>',
    "named comments": f'<div>{ARTICLE_HTML}</div><div class="comments"><article><p>{generate_text(8, 900)}</p></article></div>',
    "no hints": f"<div>{LINKS}</div><div>{NOTICE}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS}</div><div>{LEGAL}</div>",
    "bare comments": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div>{BARE_COMMENTS}</div></div><p>{LEGAL}</p>",
    "long bare comments": f"<div>{ARTICLE_HTML}</div><div><div>{generate_text(9, 80)}</div><div>{generate_text(10, 120)}</div></div>",
    "long bare sidebar": f"<div>{LINKS}</div><div>{generate_text(11, 100)}</div><div>{ARTICLE_HTML}</div>",
    "title apart": f"<div>{LINKS}</div><div>{TITLE}</div><div>{BODY}</div><div>{LEGAL}</div>",
    "site name as a heading": f"<div><h1>The site</h1></div><div>{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{NOTICE}</table><center>{LEGAL}</center>",
    "page in a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form><form><p>{NOTICE}</p><input></form>",
    "links in the article": f"<article>{ARTICLE_HTML}{LINKS}<div hidden>{NOTICE}</div><!-- <p>{LEGAL}</p> --></article>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_classifier(common_layouts(spark))


def extract_texts(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = make_df(spark, "page_id long, html string", enumerate(pages))
    conflicting_df = pages_df.withColumns({"text": lit(0), "_blocks": lit(0)})
    return [
        text
        for _, text, _ in collect_sorted(
            extract_main_text(conflicting_df, tree), "page_id", "text", "_blocks"
        )
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(spark, tree, layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}<script>'</p>'</script>"
    assert extract_texts(spark, tree, [page]) == [EXPECTED_TEXT]


def get_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def strip_semantic_markup(page: str) -> str:
    stripped_html = re.sub(r' (?:class|id|role)="[^"]*"', "", page)
    return re.sub(
        r"(</?)(?:article|aside|footer|form|header|main|nav|section)\b",
        r"\1div",
        stripped_html,
    )


def test_extracts_articles_from_sample_pages(spark):
    articles = [
        (row["page_id"], row["url"], get_article_text(row["html"]))
        for row in sample("pages", "sf0.1")
    ]
    assert collect_sorted(page_texts(spark, sample_data_dir("sf0.1"))) == sorted(
        (*row, len(row[-1])) for row in articles
    )


def test_extracts_articles_from_sample_pages_without_semantic_markup(spark, tree):
    pages = [row["html"] for row in sample("pages")]
    assert extract_texts(
        spark, tree, [strip_semantic_markup(page) for page in pages]
    ) == [get_article_text(page) for page in pages]


def test_edge_case_pages(spark, tree):
    long_text = generate_text(0, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ('<P title="a>b">in<b>line</b><br>two\n\t lines', "inline two lines"),
        ("<p>&lt;b&gt; &amp;amp;&#233;&#x1F642;", "<b> &amp;é🙂"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        (
            "<article><header><h1>Title</h1><p>By someone</p></header><p>Text</p></article>",
            "Title Text",
        ),
        (
            '<article><h2 class="section-header">Part</h2><h2 class="ad-head">Buy</h2><p>Text</article>',
            "Part Text",
        ),
        (
            f'<article class="tag-social has-comments">Text</article><div id="comments">{NOTICE}</div>',
            "Text",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<article>{'<p>word</p>' * 20_000}<p>{long_text}",
            "word " * 20_000 + long_text,
        ),
    ]
    assert extract_texts(spark, tree, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert extract_texts(spark, tree, []) == []


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_parses_without_empty_blocks(fragments):
    assert all(
        text and words for text, words, *_ in text_blocks("".join(fragments).encode())
    )


def test_custom_classifier_learns_from_adjacent_blocks(spark):
    # In this layout, only the paragraph immediately after a link is main content.
    layout = '<p>{0}<p><a href="/">link</a><p>{1}<p>{2}<p>{0}'
    pages = [
        layout.format(
            generate_text(n, 5), generate_text(n + 50, 5), generate_text(n + 99, 5)
        )
        for n in range(12)
    ]
    blocks = extract_block_table(
        make_df(spark, "page_id long, html string", enumerate(pages[:10]))
    )
    custom_tree = train_classifier(blocks.withColumn("is_main", col("position") == 2))
    assert custom_tree.feature.endswith("_before")
    assert extract_texts(spark, custom_tree, pages[10:]) == [
        generate_text(60, 5),
        generate_text(61, 5),
    ]
    assert (
        train_classifier(blocks.withColumn("is_main", lit(None).cast("boolean")))
        is True
    )
