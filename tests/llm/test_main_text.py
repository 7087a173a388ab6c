"""Tests for main-text extraction on synthetic pages outside the classifier's training set."""

import html
import re

import pytest

from feedmart.llm.html_blocks import text_blocks
from feedmart.llm.main_text import (
    extract_main_text,
    label_blocks,
    layout_examples,
    train_block_classifier,
)
from feedmart.llm.queries import page_texts, read_table
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import collect_sorted_by_id, numbered, make_unique_text

LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(5))
BOILERPLATE = (
    f"<header><h1>Site name</h1><p>{make_unique_text(1, 12)}</p></header><nav><ul>{LINKS}</ul></nav>"
    f"<div class='cookie-banner'>{make_unique_text(2, 45)}</div><main><article>ARTICLE"
    f"<div class=ad>{make_unique_text(3, 30)}</div><section id=comments><h2>Replies</h2><article><p>{make_unique_text(4, 70)}</article>"
    f"</section></article></main><aside><p>{make_unique_text(5, 60)}</aside><footer>{make_unique_text(6, 40)}</footer>",
    f"<body class='has-sidebar'><div id=menu><ul>{LINKS}</ul></div><div class='post tag-social'>ARTICLE</div>"
    f"<div class=box>{make_unique_text(7, 50)}</div><form><label>{make_unique_text(8, 20)}</label><textarea>Type here</textarea></form>",
    "<form id=page><div class=content-sidebar-wrap><main>ARTICLE</main>"
    f"<div class=sidebar>{make_unique_text(9, 80)}</div></div></form>",
    f"<table><tr><td><ul>{LINKS}</ul><td>ARTICLE<tr><td><a href=/>Home</a> | <a href=/a>About</a><td>Since 1999",
)


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(layout_examples(spark))


def pages(spark, html_pages):
    return numbered(spark, html_pages).toDF("page_id", "html")


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<p>One <b>bo</b>ld\n\t word<br>more<p>Two", ["One bold word more", "Two"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x &copy", ["<p> &amp; é😀 x ©"]),
        (
            "<title>T</title><script>a='</p><p>b'</script><style>p{}</style><!-- <p>c -->d",
            ["d"],
        ),
        ("<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg>", ["c"]),
        ("</div>a < b<![odd]><div>c</span>d</div>e<a href='cut", ["a < b", "cd", "e"]),
        ("<p title='a > b'>c<!-- never closed <p>d", ["c"]),
    ],
)
def test_text_blocks_handles_markup_edge_cases(source, expected):
    assert [block["text"] for block in text_blocks(source)] == expected


def test_extracts_complete_articles_from_unseen_layouts(spark, tree):
    block_lengths = [(6, 40, 65, 30), (3, 90, 5, 25, 50), (8, 120)]
    articles = [
        [make_unique_text(length, length) for length in lengths]
        for lengths in block_lengths
    ]
    html_articles = [
        f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        for title, *paragraphs in articles
    ]
    html_pages = [
        layout.replace("ARTICLE", article)
        for layout in BOILERPLATE
        for article in html_articles
    ]
    texts = [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(pages(spark, html_pages), tree)
        )
    ]
    assert texts == ["\n\n".join(article) for article in articles] * len(BOILERPLATE)


def test_query_extracts_articles_from_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    crawled_pages = collect_sorted_by_id(read_table(spark, folder, "pages"))
    for row, page in zip(
        collect_sorted_by_id(page_texts(spark, folder)), crawled_pages, strict=True
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert row == (page.page_id, page.url, text, len(text))


def test_classifier_learns_from_adjacent_blocks_in_custom_training_data(spark):
    rows = [
        (
            f"<p>{make_unique_text(n, 5)}<p><a href=x>link</a><p>{make_unique_text(-n - 50, 5)}",
            make_unique_text(-n - 50, 5),
        )
        for n in range(5)
    ]
    custom_tree = train_block_classifier(
        label_blocks(create_local_df(spark, rows, "html string, text string"))
    )
    page_df = pages(spark, ["<p>a b c d e<p><a href=x>go</a><p>f g h i j"])
    assert extract_main_text(page_df, custom_tree).first().text == "f g h i j"
    assert train_block_classifier(layout_examples(spark).limit(0)) is True


def test_handles_null_empty_long_and_deeply_nested_pages(spark, tree):
    long_html = "<article>" + "<p>some words" * 50_000
    nested_html = "<article>" + "<div><b>" * 20_000 + "inside"
    html_pages = [None, None, "", "<nav>Menu</nav>", long_html, nested_html]
    extracted_df = extract_main_text(
        corpora.with_clashing_columns(pages(spark, html_pages)), tree
    )
    texts = [row.text for row in collect_sorted_by_id(extracted_df)]
    assert texts == ["", "", "", "", "\n\n".join(["some words"] * 50_000), "inside"]
    corpora.assert_other_columns_preserved(extracted_df)
    assert extract_main_text(pages(spark, []), tree).collect() == []
