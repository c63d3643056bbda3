import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lakesteward.llm import jobs
from lakesteward.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    bootstrap_labels,
)
from lakesteward.llm.page_layouts import generate_synthetic_page
from lakesteward.llm.page_tree import parse_page
from lakesteward.llm.tree_model import Forest
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import sample_dir

# Synthetic test pages.
TITLE = "The harbour reopens"
FIRST_PARAGRAPH = (
    "Ships returned on Monday, after a winter of repairs to the old wall & its lights. "
    * 3
)
SECOND_PARAGRAPH = (
    "The council expects twice as much traffic by summer, and is hiring pilots now. "
    * 2
)
ARTICLE = f"{TITLE}\n\n{FIRST_PARAGRAPH.strip()}\n\nWhat comes next\n\n{SECOND_PARAGRAPH.strip()}\n\nThat is all."
ARTICLE_START_HTML = f"<h1>{TITLE}</h1><p>{html.escape(FIRST_PARAGRAPH)}</p>"
ARTICLE_END_HTML = (
    f"<h2>What comes next</h2><p>{SECOND_PARAGRAPH}<p>That <a href=/x>is</a> all."
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
COMMENT_HTML = "<div><b>Sam</b><p>I walk there daily, and never thought that I would see this.</p></div>"
COOKIE_NOTICE = "We use cookies to make this site better for you, and you can refuse them at any time."
LAYOUTS = [
    f"<header><h1>Gazette</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_START_HTML}"
    f"<div class='ad-slot'>{COOKIE_NOTICE}</div>{ARTICLE_END_HTML}<section id=comments>{COMMENT_HTML * 200}</section>"
    f"</article><aside><p>{COOKIE_NOTICE}</aside></main><footer>&copy; Gazette</footer>",
    f"<div id=cookieBar><p>{COOKIE_NOTICE}</div><div class=x1>{MENU_HTML}</div><div class=post>{ARTICLE_START_HTML}{ARTICLE_END_HTML}"
    f"</div><div class=comments>{COMMENT_HTML * 20}</div><form><label>Your mail<input></label></form>",
    f"<div><div>{MENU_HTML}</div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div class=q>{MENU_HTML}</div></div>"
    "<div>&copy; 2020 Gazette. All rights reserved.</div>",
    f"<div class=k>{COOKIE_NOTICE}</div><div class=a>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div class=b>{COMMENT_HTML * 9}</div>",
    f"<table><tr><td>{MENU_HTML}</td><td>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</td></tr><tr><td>&copy; Gazette</table>",
    f"<form><div class='layout with-sidebar'><article>{ARTICLE_START_HTML}<form>Get our letter<input></form>"
    f"{ARTICLE_END_HTML}</article><div class=sidebar><p>{COOKIE_NOTICE}</div></div></form>",
    f"<body>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</body>",
]


@pytest.fixture(scope="module")
def extract(spark):
    schema = "page_id long, html string"
    model = fit_extractor(bootstrap_labels(documents(spark, [], schema)))

    def extract_texts(pages):
        pages_df = corpora.with_conflicting_columns(
            documents(spark, enumerate(pages), schema)
        )
        result = sorted(extract_main_text(pages_df, model).collect())
        assert corpora.preserves_conflicting_columns(result)
        return [row.text for row in result]

    return extract_texts


def test_message_passing_matches_brute_force_enumeration():
    parents = [-1, 0, 1, 1, 0, 4, 5]
    tree = {"parents": parents, "depths": [0, 1, 2, 2, 1, 2, 3], "shares": [0.0] * 7}
    forest = Forest(pa.Table.from_pylist([{**tree, "features": [[0]] * 7}] * 2))
    potentials = np.random.default_rng(0).normal(size=(14, 2, 2))
    expected = np.zeros((7, 2, 2))
    for states in product((0, 1), repeat=7):
        edges = (np.arange(7), np.array([*states, 1])[parents], states)
        expected[edges] += np.exp(potentials[7:][edges].sum())
    np.testing.assert_allclose(
        forest.edge_marginals(potentials)[7:], expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d &lt;e&#33;&eacute;<p>f", ["ab c d <e!é", "f"]),
        ("<title>t</title><script>'</p>x'</script><style>y</style><!-- z -->a", ["a"]),
        ("<div>a<p>b</p>c</span></p>d<hr>e", ["a", "b", "c", "d", "e"]),
        (
            "<p>a <span hidden><span>x</span>y</span>b<div style='display: none'>z</div>",
            ["a b"],
        ),
        ("<![bad <p>a<p hidden>x<p>b", ["a", "b"]),
        ("<p>fish &amp", ["fish &"]),
        pytest.param("<p>cut off" + "<a " * 100_000, ["cut off"], id="endless tag"),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless number"),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_extracts_article_from_handwritten_layouts(extract):
    assert extract(LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_handles_degenerate_long_and_deeply_nested_pages(extract):
    long_page = f"<nav>{MENU_HTML}</nav><article>" + f"<p>{SECOND_PARAGRAPH}" * 5000
    nested_page = "<div>" * 3000 + ARTICLE_START_HTML + ARTICLE_END_HTML
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav>",
        SECOND_PARAGRAPH,
        long_page,
        nested_page,
        nested_page,
    ]
    result = extract(pages)
    assert result[:2] + result[3:5] == ["", "", "", SECOND_PARAGRAPH.strip()]
    assert result[5:] == [
        "\n\n".join([SECOND_PARAGRAPH.strip()] * 5000),
        ARTICLE,
        ARTICLE,
    ]


def test_f1_score_on_held_out_layouts(extract):
    pages, expected_texts = zip(*map(generate_synthetic_page, range(10_000, 10_200)))
    word_sets = [
        (set(actual.split()), set(expected.split()))
        for actual, expected in zip(extract(pages), expected_texts)
    ]
    assert (
        np.mean(
            [
                2 * len(actual & expected) / (len(actual) + len(expected))
                for actual, expected in word_sets
            ]
        )
        > 0.95
    )


def test_handles_empty_input(extract):
    assert extract([]) == []


def test_job_extracts_articles_from_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    rows = jobs.page_texts(spark, data_dir).join(pages_df, ["page_id", "url"]).collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
