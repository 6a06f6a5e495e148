"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from matchform.llm import jobs
from matchform.llm.html_blocks import FEATURES, text_blocks
from matchform.llm.html_examples import generate_example_pages
from matchform.llm.html_text import (
    default_block_tree,
    extract_main_text,
    fit_block_tree,
    label_blocks,
)
from tests.llm.corpus import collect_multiset, generate_text, read_sample_table

LONG = generate_text(70, 1)
OTHER = generate_text(45, 2)
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"


@pytest.fixture(scope="module")
def tree(spark):
    return default_block_tree(spark)


def main_blocks(tree, page):
    texts, features = text_blocks(page)
    return [text for text, is_main in zip(texts, tree.predict(features)) if is_main]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt;&nbsp;c\n\t d</p>", ["a & b! <i> c d"]),
        ("<p><b>un</b>broken<br>line<p>next", ["unbroken line", "next"]),
        (
            "<title>t</title><script>x = '<p>no</p>'</script><style>p{}</style><!-- no -->yes",
            ["yes"],
        ),
        (
            "<div hidden><p>no</p></div><div style='display: none'>no</div><p>a<svg><g>no</g></svg>b",
            ["ab"],
        ),
        (
            "<div>before<p>within</p>after</div></span></p>",
            ["before", "within", "after"],
        ),
        ("<p title='a > b'>1 < 2<![if odd]><![weird]></p>", ["1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "hidden",
        "stray ends",
        "odd marks",
        "deep",
    ],
)
def test_flattens_html_into_text_blocks(page, blocks):
    assert text_blocks(page)[0] == blocks


def test_block_features_include_adjacent_blocks():
    _, features = text_blocks(
        "<p><a href='/'>one</a></p><p>a b <a href='/'>c</a> d</p><p>x y</p>"
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        "n_words": 4,
        "link_density": 0.25,
        "previous_n_words": 1,
        "previous_link_density": 1,
        "next_n_words": 2,
        "next_link_density": 0,
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{menu}</header><main><article>{article}</article><aside><p>{other}</aside></main>",
        "<div id='menu'>{menu}</div><div class='post-content'>{article}</div><div class='comments'><p>{other}</div>",
        "<form><div class='content-sidebar-wrap'><article>{article}<footer>Filed</footer></article></div></form>",
        "<div>{other}</div><article>{article}<div class='ad'>{other}</div></article><div>{other}</div>",
        "<article>{article}</article><section id='comments'><article><p>{other}</p></article></section>",
        "<div>{menu}</div><div>{article}</div><div>{menu}</div><div>(c) Nobody, all rights reserved</div>",
        "<main><article>{article}</article><div class='x1'><p>{other}</p><p>{other}</p></div></main>",
        "<div><div>{menu}</div><div>{article}</div><div><div><b>Ann</b><p>{other}</p></div></div></div>",
        "<div class='header'><h1>Site</h1></div><div>{other}</div><div>{article}</div><div><p>{other}</p></div>",
        "<div class='layout sidebar-right'>{article}</div>",
        "<body><form action='/'>{menu}{article}</form></body>",
        "<table><tr><td>{menu}</td><td>{article}</td></tr></table><div>Made by nobody</div>",
    ],
    ids="semantic classes wrapped unnamed comment_articles bare beside_article bare_comments site_title "
    "named_layout page_wide_form table".split(),
)
def test_generalizes_to_unseen_layouts(tree, layout):
    article = f"<h1>A title</h1><p>{LONG}</p><p>Yes.</p><h2>More</h2><p>See <a href='/'>this</a> {LONG}</p><p>End.</p>"
    page = layout.format(menu=MENU, article=article, other=OTHER)
    assert main_blocks(tree, page) == [
        "A title",
        LONG,
        "Yes.",
        "More",
        f"See this {LONG}",
        "End.",
    ]


@pytest.mark.parametrize("heading", ["", "<h2>Part</h2>"])
def test_word_and_link_features_classify_sections_with_boilerplate_like_ids(
    tree, heading
):
    names = ("related-work", "discussion", "binary-search")
    texts = [generate_text(60, seed) for seed in range(3)]
    sections = "".join(
        f"<section id='{name}'>{heading}<p>{text}</p></section>"
        for name, text in zip(names, texts)
    )
    page = f"<article><h1>A title</h1><p>{LONG}</p>{sections}<section id='related-work'>{heading}{MENU}</article>"
    expected_blocks = [
        block for text in texts for block in ["Part"] * bool(heading) + [text]
    ]
    assert main_blocks(tree, page) == ["A title", LONG, *expected_blocks]


def test_word_and_link_features_find_articles_without_semantic_markup(tree, medium_dir):
    pages = [page for (page,) in read_sample_table(medium_dir, "pages", "html")]

    def featurize(*substitutions):
        rewritten_pages = (
            reduce(lambda text, rule: re.sub(*rule, text), substitutions, page)
            for page in pages
        )
        return np.concatenate([text_blocks(page)[1] for page in rewritten_pages])

    expected = tree.predict(featurize())
    tags_to_div = (r"(</?)(?:article|nav|footer|div)\b[^>]*", r"\1div")
    assert (tree.predict(featurize(tags_to_div)) == expected).mean() > 0.99
    flat_features = featurize(
        (r"</?(?:article|nav|footer|div|ul|li|p|h1)\b[^>]*>", "</div><div>")
    )
    assert (tree.predict(flat_features) == expected).mean() > 0.75
    flat_features[:, :6] = 0
    assert (tree.predict(flat_features) == expected).mean() < 0.6


def test_accuracy_on_held_out_examples(tree):
    n_errors = n_blocks = 0
    for page, main_text in generate_example_pages(1_700)[1_500:]:
        n_errors += len(set(main_blocks(tree, page)) ^ set(main_text.splitlines()))
        n_blocks += len(text_blocks(page)[0])
    assert n_errors < 0.03 * n_blocks


def test_tree_learns_from_custom_labels(spark):
    examples = spark.createDataFrame(
        [(f"<p>short</p><p>{LONG}</p>", "short")] * 10, "html string, main_text string"
    )
    assert main_blocks(
        fit_block_tree(label_blocks(examples)), f"<p>tiny</p><p>{LONG} on</p>"
    ) == ["tiny"]
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_block_tree(label_blocks(examples.limit(0)))


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_sample_table(medium_dir, "pages", "page_id", "url", "html")
    expected = Counter(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    )
    assert collect_multiset(jobs.page_texts(spark, medium_dir)) == expected


def test_handles_edge_case_rows_and_empty_input(spark, tree):
    huge = "<article>" + f"<p>{LONG} 🎾</p>" * 5_000
    pages = {
        "page_id": [None, 1, 1, 2, 3],
        "html": [None, "", "", "<<<", huge],
        "text": [7] * 5,
        "N_CHARS": ["x"] * 5,
    }
    pages = spark.createDataFrame(pa.table(pages))
    text = "\n".join([f"{LONG} 🎾"] * 5_000)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (1, "", 0),
        (2, "<<<", 3),
        (3, text, len(text)),
    ]
    assert collect_multiset(
        extract_main_text(pages, tree), "page_id", "text", "n_chars"
    ) == Counter(expected)
    assert extract_main_text(pages.limit(0), tree).count() == 0
