"""Test block parsing, the decision tree and page extraction. Pages and comments are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplerounds.llm import html_extraction
from samplerounds.llm.decision_tree import fit_tree, predict
from samplerounds.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from samplerounds.llm.html_examples import generate_labelled_pages
from samplerounds.llm.html_extraction import extract_main_text, main_texts, starter_tree
from samplerounds.llm.queries import page_texts
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    preserves_extra_columns,
    generate_text,
)

NAV_LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
ARTICLE_BLOCKS = [
    "Bridge reopens",
    generate_text(1, 70),
    "It held.",
    generate_text(2, 90),
    "More next week.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x</P>", ["<p> &amp; é😀 x"]),
        (
            '<title>t</title><script>a="</p>"</SCRIPT >x<style>p{}</style><!-- <p>c -->y',
            ["xy"],
        ),
        ("""<div title="a > b" id='<p>'>1 < 2</div>tail""", ["1 < 2", "tail"]),
        (
            '<p hidden>a</p><p style="display: none">b</p><button>c</button><svg/>d',
            ["d"],
        ),
        ("<b><div>a</b>b</div></i></div>c<script>never closed", ["ab", "c"]),
        ("a<p class='never closed", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<div>", "<b>x", "</p>", "<!--", "<a = "]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert len(extract_text_blocks(unit * 30_000)) <= 1


def test_block_features_include_adjacent_word_counts_and_link_density():
    features = extract_block_features(
        extract_text_blocks("<p><a>one</a><p><a>four</a> more<p>a b c")
    )
    assert dict(zip(FEATURES[-6:], features[1, -6:])) == {
        "n_words": 2,
        "link_density": 0.5,
        "previous_words": 1,
        "previous_link_density": 1,
        "next_words": 3,
        "next_link_density": 0,
    }


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).uniform(size=(1000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    tree = fit_tree(features[:700], labels[:700], max_depth=2, min_leaf=5)
    assert (predict(tree, features[700:]) == labels[700:]).mean() > 0.98


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The Gazette</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}"
        f'<aside>{generate_text(3, 300)}</aside><section id="comments"><article><p>{generate_text(4, 400)}'
        "</article></section></article></main><form>Sign up here</form><footer>All rights</footer>",
        f'<body class="sidebar"><div class="cookieBanner">{generate_text(3, 50)}</div>'
        f'<div class="page has-sidebar"><div id="story">{ARTICLE_HTML}<p class="ad">Buy now</p>'
        f'<ul>{NAV_LINKS_HTML}</ul></div><div class="reader-comments"><p>{generate_text(4, 400)}</div></div>',
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{generate_text(3, 20)}</div><div>{ARTICLE_HTML}</div>"
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div><a>ann</a><p>{generate_text(4, 30)}</div></div><div>©</div>",
        f"<form><nav><ul>{NAV_LINKS_HTML}</ul></nav><div>{ARTICLE_HTML}</div>"
        f'<div class="comments"><p>{generate_text(4, 60)}</div><footer>All rights</footer></form>',
        f'<div class="header-fixed"><div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
        f'<div class="sidebar"><p>{generate_text(3, 80)}</div></div></div>',
    ],
    ids=["semantic", "classes", "bare", "inside a form", "inside layout classes"],
)
def test_extracts_only_article_text(page):
    assert (
        main_texts(starter_tree(), pa.array([page]))[0].as_py().split("\n")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    "frame",
    [
        "<aside>",
        '<div class="comments">',
        '<form class="newsletter">',
        "<footer><form>",
    ],
)
def test_long_boilerplate_is_not_treated_as_content_wrapper(frame):
    pages = [
        frame + ARTICLE_HTML,
        f"<article>{ARTICLE_HTML}</article><form>{ARTICLE_HTML * 3}</form>",
    ]
    assert main_texts(starter_tree(), pa.array(pages)).to_pylist() == [
        "",
        "\n".join(ARTICLE_BLOCKS),
    ]


def test_fitted_block_tree_is_accurate_on_unseen_pages(spark):
    rows = [
        {"html": page, "main_text": text}
        for page, text in generate_labelled_pages(200, seed=1)
    ]
    train_df = create_small_frame(
        spark, [*rows, {"html": "x"}], "html string, main_text string"
    )
    tree = html_extraction.fit_block_tree(train_df)
    is_correct = []
    for page, text in generate_labelled_pages(200, seed=2):
        blocks = extract_text_blocks(page)
        predictions = predict(tree, extract_block_features(blocks))
        is_correct += [
            is_content == (b.text in text.split("\n"))
            for b, is_content in zip(blocks, predictions)
        ]
    assert np.mean(is_correct) > 0.98


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{ARTICLE_HTML * 2000}</article>"
    pages = documents(
        spark,
        [(1, None), (2, ""), (None, "<nav>menu</nav>"), (3, long_page), (3, long_page)],
    )
    rows = extract_main_text(
        pages.withColumn("html", pages.text), starter_tree()
    ).collect()
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        *[(3, "\n".join(ARTICLE_BLOCKS * 2000))] * 2,
    ]
    assert sort_nulls_first(
        row[:2] for row in rows
    ) == expected and preserves_extra_columns(rows)
    assert (
        extract_main_text(
            pages.selectExpr("text AS html").limit(0), starter_tree()
        ).count()
        == 0
    )


def test_query_returns_article_text_for_each_page(spark, test_data_dir):
    data_dir, expected = f"{test_data_dir}/sf0.1", []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, data_dir).collect()) == sorted(expected)
