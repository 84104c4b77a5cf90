"""Tests for main text extraction. All pages and reader comments are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.boosting import fit_boosted_trees
from cohortloom.llm.dom import TEXT, parse_pages
from cohortloom.llm.dom_features import decode_tree, node_features
from cohortloom.llm.dom_names import tokenize_names
from cohortloom.llm.main_text import (
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from cohortloom.llm.page_layouts import MAIN_LETTER, composed_page
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import read_table

TITLE = "Otters return to the old mill stream"
FIRST_PARAGRAPH = (
    "After forty years, otters have been seen again below the weir, where the water now runs clear. "
    * 2
    + "Good."
)
SECOND_PARAGRAPH = (
    "Volunteers counted tracks at nine places along the bank, and found fish bones at most of them. "
    * 3
    + "Fine."
)
SHORT_PARAGRAPH = "They plan to return in May."
ARTICLE_TEXT = "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, SHORT_PARAGRAPH])

MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)
READER_COMMENT = "I walked there last week and saw nothing at all, though I waited for two hours in the rain."
COPYRIGHT_NOTICE = "All rights reserved by the publisher of this site."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p>"

HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <div> </div> <a> </a> <svg> <h1> <br/> <p/> < <![ & x".split()

LAYOUTS = {
    "semantic": (
        f"<header><h1><a href=/>Valley News</a></h1><nav>{MENU_HTML}</nav></header><main><article><h1>{TITLE}</h1>{BODY_HTML}"
        f"<aside><p>{COPYRIGHT_NOTICE}</p></aside></article><section id=comments><h2>Comments</h2>"
        f"{f'<article><p>{READER_COMMENT}</p></article>' * 12}</section></main><footer><p>{COPYRIGHT_NOTICE}</p></footer>"
    ),
    "named boxes": (
        f"<div class=cookieBar><p>We use cookies to count our visitors.</p><button>OK</button></div>"
        f"<div id=nav>{MENU_HTML}</div><div class='wrap with-sidebar'><div class=post><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>"
        f"<div class=ad-box>Boots at half price, this week only.</div><p>{SECOND_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p></div>"
        f"<div class=sidebar><p>{READER_COMMENT}</p></div></div><div class=footer>{COPYRIGHT_NOTICE}</div>"
    ),
    "bare boxes": (
        f"<div>{MENU_HTML}</div><div><div><h1>{TITLE}</h1>{BODY_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>"
        f"<div>{f'<div><div>A reader</div><p>{READER_COMMENT}</p></div>' * 3}</div><div>{COPYRIGHT_NOTICE}</div>"
    ),
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>{SHORT_PARAGRAPH}</table><div>{COPYRIGHT_NOTICE}</div>",
    "unsigned comments in the article": (
        f"<article><h1>{TITLE}</h1>{BODY_HTML}<section class=comments>{f'<p>{READER_COMMENT * 4}</p>' * 15}</section></article>"
    ),
    "wrappers named after their neighbours": (
        f"<div class='page has-sidebar'><div class='story has-comments tag-social'><h1>{TITLE}</h1>{BODY_HTML}</div>"
        f"<div id=thread>{f'<div class=c><b>A reader</b><p>{READER_COMMENT * 5}</p></div>' * 20}</div></div>"
    ),
    "names run together": (
        f"<div id=topnav>{MENU_HTML}</div><div id=maincontent><h1>{TITLE}</h1>{BODY_HTML}<div class=adbox><p>{COPYRIGHT_NOTICE}</p></div>"
        f"<div id=commentlist>{f'<p>{READER_COMMENT}</p>' * 4}</div></div><div id=pagefooter><p>{COPYRIGHT_NOTICE}</p></div>"
    ),
    "inline advert": f"<article><h1>{TITLE}</h1>{BODY_HTML}<span class=sponsored>Boots at half price.</span></article>",
    "no boxes": f"{MENU_HTML}<h1>{TITLE}</h1>{BODY_HTML}<hr><address>{COPYRIGHT_NOTICE}</address>",
    "form in the article": (
        f"<article><h1>{TITLE}</h1>{BODY_HTML}<form><p>Get our weekly letter.</p><input><button>Go</button></form></article>"
    ),
}


@pytest.fixture(scope="module")
def model(spark, tiny):
    return fit_extractor(read_table(spark, tiny, "pages"))


def extract_text_blocks(html: str) -> list[str]:
    return [text for text in parse_pages([html]).text if text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<title>t</title><p>a <b>b</b>c&amp;d&nbsp; \n e&#233;", ["a bc&d eé"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c --><p>a<p><b>b<br>c<p>d',
            ["a", "b", "c", "d"],
        ),
        (
            "<div>a<div hidden>x<p>y</div>b <span style='display: none'>z</span>c</div></i>",
            ["a", "b c"],
        ),
        ("<p hidden>x<p>a<svg><text>y</text></svg><![odd[ z ]]>", ["a"]),
        ("<b><p>a</b> b</p>", ["a b"]),
    ],
)
def test_parses_visible_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


@pytest.mark.parametrize(
    ("names", "words"),
    [
        ("cookieBar x9", ["cookie", "bar", "x"]),
        ("adbox download", ["adbox", "ad", "box", "download"]),
        (
            "post hasComments category-social layout--with-sidebar notice",
            ["post", "layout", "notice"],
        ),
    ],
)
def test_tokenizes_class_and_id_names(names, words):
    assert tokenize_names(names) == words


def test_block_inherits_inline_class_names_only_if_they_span_entire_block():
    nodes = parse_pages(
        [
            "<p> <i class=ad>a <b class=x>b</b></i><pre><i class=comment>c</i><i class=keyword>d</i>"
        ]
    )
    assert [names for names, text in zip(nodes.names, nodes.text) if text] == ["ad", ""]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse_pages(["".join(fragments)] * 2)
    indices = np.arange(len(nodes.end))
    assert (
        (nodes.parent <= indices)
        & (indices < nodes.end)
        & (nodes.end <= nodes.end[nodes.parent])
    ).all()
    assert all(np.isfinite(values).all() for values in node_features(nodes).values())


def test_decode_tree_finds_optimal_consistent_labeling():
    nodes = parse_pages(["<div><p>a</p><div>b<p>c</p></div><div></div></div>d"])
    n_nodes = len(nodes.end)

    def is_consistent(selected: np.ndarray) -> bool:
        has_selected_text = [
            any(selected[i] and nodes.tag[i] == TEXT for i in range(n, nodes.end[n]))
            for n in range(n_nodes)
        ]
        return list(selected) == has_selected_text

    labelings = np.array(
        list(
            filter(is_consistent, map(np.array, product([False, True], repeat=n_nodes)))
        )
    )
    for log_odds in np.random.default_rng(0).normal(size=(200, n_nodes)):
        assert (
            decode_tree(nodes, log_odds) == labelings[(labelings @ log_odds).argmax()]
        ).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 0
    model = fit_boosted_trees(features[:5000], labels[:5000], trees=40)
    assert np.mean((model.log_odds(features[5000:]) > 0) == labels[5000:]) > 0.93


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts([LAYOUTS[layout]], model).to_pylist() == [ARTICLE_TEXT]


def test_precision_and_recall_on_held_out_synthetic_pages(model):
    pages = [composed_page(seed) for seed in range(100_000, 100_300)]
    extracted_text = (
        "".join(predict_main_texts(pages, model).to_pylist())
        .replace("\n", "")
        .replace(" ", "")
    )
    assert extracted_text.count(MAIN_LETTER) / len(extracted_text) > 0.97
    assert (
        extracted_text.count(MAIN_LETTER)
        / "".join(parse_pages(pages).text).count(MAIN_LETTER)
        > 0.97
    )


def test_extracts_article_from_held_out_pages(spark, small, model):
    pages_df = read_table(spark, small, "pages")
    html_by_id = dict(pages_df.select("page_id", "html").collect())
    is_correct = [
        row.text
        == "\n".join(
            extract_text_blocks(
                html_by_id[row.page_id]
                .partition("<article>")[2]
                .partition("</article>")[0]
            )
        )
        for row in extract_main_text(pages_df, model).collect()
    ]
    assert len(is_correct) == len(html_by_id) and np.mean(is_correct) > 0.99


def test_handles_edge_case_pages(spark, model):
    long_html = f"<article><h1>{TITLE}</h1>{BODY_HTML * 2000}</article>"
    nested_html = "<div>" * 5000 + LAYOUTS["semantic"]
    rows = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["semantic"]),
        (3, nested_html),
        (3, nested_html),
        (4, long_html),
        (5, f"<nav>{MENU_HTML}"),
    ]
    schema = "page_id long, html string, url string, text string"
    pages_df = create_local_dataframe(
        spark, [(*row, None, "x") for row in rows], schema
    )
    long_text = "\n".join(
        [TITLE, *[FIRST_PARAGRAPH, SECOND_PARAGRAPH, SHORT_PARAGRAPH] * 2000]
    )
    assert Counter(
        map(
            tuple,
            extract_main_text(pages_df, model).select("page_id", "text").collect(),
        )
    ) == Counter(
        [
            (1, ""),
            (2, ""),
            (None, ARTICLE_TEXT),
            (3, ARTICLE_TEXT),
            (3, ARTICLE_TEXT),
            (4, long_text),
            (5, ""),
        ]
    )
    empty_df = pages_df.limit(0)
    assert (
        extract_main_text(
            empty_df, fit_extractor(empty_df, composed_pages=10)
        ).collect()
        == []
    )
