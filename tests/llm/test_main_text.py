"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, with_conflicting_columns
from tieout.llm.dom import parse_html
from tieout.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_blocks,
    sum_product,
)
from tieout.llm.page_features import PageNodes, group_nodes_by_depth
from tieout.schema import InputError

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a href=x> </a> <b> <svg> </svg> <script> </script> <!-- --> < > & x <h1>".split()
HTML_STRATEGY = st.lists(
    st.sampled_from([*HTML_FRAGMENTS, "<p hidden>", " "]), max_size=30
).map("".join)


def page(seed):
    rng = Random(seed)

    def generate_paragraphs(max_count):
        return [
            generate_text(rng.random(), rng.choice([2, 20, 80]))
            for _ in range(rng.randint(1, max_count))
        ]

    def render_section(name, blocks):
        inner_html = "".join(f"<p>{block}" for block in blocks)
        return (
            f"<{name}>{inner_html}</{name}>"
            if rng.random() < 0.5
            else f'<div class="{name}">{inner_html}</div>'
        )

    article = generate_paragraphs(8)
    menu = "".join(f'<li><a href="/">{generate_text(i, 1)}</a>' for i in range(5))
    parts = [render_section("article", article), f"<ul>{menu}</ul>"]
    parts += [
        render_section(name, generate_paragraphs(6))
        for name in ("aside", "comments", "footer", "ad")
        if rng.random() < 0.7
    ]
    rng.shuffle(parts)
    return "".join(parts), " ".join(article)


def extract_blocks(html):
    return [node.text for node in parse_html(html) if node.text]


def make_labelled_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "html string, main_text string").coalesce(2)
    )


@pytest.fixture(scope="module")
def weights(spark):
    return fit_content_model(
        make_labelled_pages(
            spark, [*map(page, range(150)), (None, "x"), ("<p>x", None), ("", "")]
        ),
        120,
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>c -->x",
            ["x"],
        ),
        (
            "<p><b>un</b>bro<i>ken<br>line<p> a \n &amp;&nbsp;b &lt;c&gt; &#233;",
            ["unbroken line", "a & b <c> é"],
        ),
        (
            "<div>a<p title='x>y'>b</p>c</span></div>1 < 2<p cla",
            ["a", "b", "c", "1 < 2"],
        ),
        (
            "<p>a<svg><text>icon</text></svg>b<span hidden><span>c</span>d</span></p>",
            ["ab"],
        ),
        ("a<DIV style='display: none'>b", ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><![if x]><?php ?>", ["a", "b", "c"]),
    ],
)
def test_blocks_match_visible_text(html, expected):
    assert extract_blocks(html) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(HTML_STRATEGY, min_size=1, max_size=3))
def test_arbitrary_markup_produces_valid_tree(pages):
    nodes = PageNodes(pages)
    assert (
        nodes.depth == np.where(nodes.depth > 0, nodes.depth[nodes.parent] + 1, 0)
    ).all()
    assert (nodes.chars == nodes.sum_below([len(text) for text in nodes.text])).all()
    assert np.isfinite(nodes.features()).all()


def test_sum_product_marginals_match_full_enumeration():
    parent = np.array([0, 0, 1, 1, 0, 4, 5, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0])
    potentials = np.random.default_rng(1).normal(0, 2, (8, 2))
    states = np.array(list(product([0, 1], repeat=8)))
    parent_states = np.where(depth == 0, 1, states[:, parent])
    masses = np.exp((states * potentials[np.arange(8), parent_states]).sum(axis=1))
    beliefs = sum_product(potentials, parent, group_nodes_by_depth(depth))
    assert beliefs.content == pytest.approx(masses @ states / masses.sum())
    assert beliefs.with_parent == pytest.approx(
        masses @ (states * parent_states) / masses.sum()
    )


def test_short_blocks_are_labelled_only_at_matching_positions():
    assert label_blocks(
        ["Home", "Going", "Going Home", "Home", "Yes."], "Going\nGoing Home Yes."
    ) == [0, 1, 1, 0, 1]


def test_held_out_pages_are_extracted_exactly(spark, weights):
    extracted_df = extract_main_text(
        make_labelled_pages(spark, list(map(page, range(1000, 1100)))), weights
    )
    assert extracted_df.filter("text = main_text").count() >= 97


def test_edge_case_pages(spark, weights):
    paragraphs = [generate_text(i, 20) for i in range(5000)]
    rows = [
        *[(None, ""), ("", ""), ("<script>x", ""), page(1), page(1)],
        ("<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
        (
            f"<article><p>{paragraphs[0]}</article><div class=comments><p>"
            + "<p>".join(paragraphs),
            paragraphs[0],
        ),
        (f"<article><p>{paragraphs[0]}</article>" + "<div>" * 20_000, paragraphs[0]),
    ]
    pages_df = make_labelled_pages(spark, rows).selectExpr("*", "'old' as text")
    extracted_df = extract_main_text(pages_df, weights)
    assert extracted_df.columns == pages_df.columns
    assert [row.text == row.main_text for row in extracted_df.collect()] == [
        True
    ] * len(rows)


def test_empty_tables(spark, weights):
    assert extract_main_text(make_labelled_pages(spark, []), weights).collect() == []
    with pytest.raises(InputError, match="no labelled pages"):
        fit_content_model(make_labelled_pages(spark, []))
