"""Test main-text extraction on held-out pages, and its components against reference implementations."""

import html
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.boosting import NUM_BINS, BoostedTrees
from skyledger.llm.dom import ROLES, Dom
from skyledger.llm.dom_features import node_features
from skyledger.llm.html_extraction import choose_nodes, train_main_text_model
from skyledger.llm.page_examples import (
    EXAMPLE_PAGES,
    generate_example_page,
    generate_example_pages,
)
from tests.llm.samples import to_multiset, make_df, add_conflicting_columns
from tests.llm.web_pages import FIRST_PARAGRAPH, PAGES

HTML_SCHEMA = "page_id LONG, html STRING"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> </b> <br> <h1> <label> </label> <!-- --> <script> < > & x"


@pytest.fixture(scope="module")
def model(spark):
    return train_main_text_model(generate_example_pages(spark))


def extract_all_text(page: str) -> str:
    dom = Dom.parse([page])
    return dom.page_texts(np.ones(len(dom.kind), bool))[0]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one<p>two<ul><li>three<li>four</ul>five", "one\ntwo\nthree\nfour\nfive"),
        (
            "<p><time-ago>Now</time-ago> or <x-y>never</x-y></p><x-y>one</x-y> <x-y>two</x-y>",
            "Now or never\none\ntwo",
        ),
        ("<b><p>half</b> bold</p>", "half bold"),
        ("<span class=ad>one</span> <span class=ad>two</span>", "one two"),
        (
            "<img alt='a > b'>one<SCRIPT>x = '<p>'</SCRIPT ><script src=x />two<!-->three<!-- cut",
            "onetwothree",
        ),
        (
            "a < b <3 &notanentity &#65;&#x42; &#" + "9" * 5000 + ";",
            "a < b <3 ¬anentity AB �",
        ),
        (
            "<?xml v?><!DOCTYPE html></div>one<br/>two</p>three<div class='cut",
            "one\ntwo\nthree",
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(page, text):
    assert extract_all_text(page) == text


@pytest.mark.parametrize(
    ("attributes", "roles"),
    [
        ("hidden", ["hidden"]),
        ("STYLE = 'color: red; DISPLAY : none'", ["hidden"]),
        ('aria-hidden=true class="ad"id=menu', ["menu", "advert", "hidden"]),
        ("class=sidebar class=story", ["sidebar"]),
        (
            """title="the hidden class='ad' " data-id=menu cite=/?id=comments aria-hidden=false""",
            [],
        ),
        ("class='has-sidebar no_ads notice'", ["notice"]),
        (
            "data-ad-slot=3 data-testid=CommentList aria-label='Site navigation'",
            ["menu", "advert", "comment"],
        ),
        ("data-address=3 aria-label='What the popular vote means'", []),
        ("class='md:hidden hidden-xs overflow-x-hidden tag-cookie'", []),
    ],
)
def test_only_naming_and_visibility_attributes_assign_roles(attributes, roles):
    role_mask = Dom.parse([f"<div {attributes}>text</div>"]).roles[1]
    assert [name for name, bit in ROLES.items() if role_mask & bit] == roles


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), "x", "x", " "]), max_size=14
    ).map("".join),
    st.randoms(),
)
def test_decoding_finds_optimal_consistent_selection(page, rng):
    dom = Dom.parse([page])
    nodes = range(len(dom.kind))
    children = [
        [child for child in nodes if dom.parent[child] == node] for node in nodes
    ]
    assert all(
        dom.end[node] == (dom.end[children[node][-1]] if children[node] else node + 1)
        for node in nodes
    )
    assert node_features(dom).max() < NUM_BINS

    def is_consistent(mask) -> bool:
        return all(
            mask[node] == any(mask[child] for child in children[node])
            for node in nodes
            if children[node]
        )

    log_odds = np.array([rng.uniform(-3, 3) for _ in nodes])
    node_scores = log_odds * [
        dom.is_kind("text")[node : dom.end[node]].sum() for node in nodes
    ]
    best_score = max(
        node_scores @ mask
        for mask in product([False, True], repeat=len(nodes))
        if is_consistent(mask)
    )
    selected = choose_nodes(dom, log_odds)
    assert is_consistent(selected) and node_scores @ selected == pytest.approx(
        best_score
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).integers(0, NUM_BINS, (6, 4000), np.uint8)
    labels = (features[0] > 9) ^ (features[3] > 20)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000])
    log_odds = trees.log_odds(features[:, 3000:])
    assert np.mean((log_odds > 0) == labels[3000:]) > 0.99
    for row, actual in zip(features[:, 3000:3020].T, log_odds, strict=False):
        expected = 0
        for splits, thresholds, leaf_values in zip(
            trees.splits, trees.limits, trees.values, strict=True
        ):
            node = 1
            while node < len(splits):
                node = 2 * node + (row[splits[node]] > thresholds[node])
            expected += leaf_values[node - len(splits)]
        assert actual == pytest.approx(expected)


def test_features_are_independent_of_other_pages_in_batch():
    pages = [
        "",
        *(generate_example_page(seed)[0] for seed in range(20)),
        "<a>never closed ",
        " x",
    ]
    per_page_features = np.hstack([node_features(Dom.parse([page])) for page in pages])
    assert np.array_equal(node_features(Dom.parse(pages)), per_page_features)


def test_extracts_main_text_from_handwritten_pages(spark, model):
    pages_df = make_df(
        spark,
        [(name, page) for name, (page, _) in PAGES.items()],
        "name STRING, html STRING",
    )
    extracted = {
        row.name: row.text.splitlines() for row in model.extract(pages_df).collect()
    }
    assert extracted == {name: blocks for name, (_, blocks) in PAGES.items()}


def test_precision_and_recall_on_held_out_examples(spark, model):
    pages_df = generate_example_pages(
        spark, 400, first_seed=EXAMPLE_PAGES
    ).withColumnRenamed("text", "wanted")
    word_counts = [
        (Counter(row.text.split()), Counter(row.wanted.split()))
        for row in model.extract(pages_df).collect()
    ]
    true_positives = sum(
        (actual & expected).total() for actual, expected in word_counts
    )
    assert true_positives > 0.97 * sum(actual.total() for actual, _ in word_counts)
    assert true_positives > 0.97 * sum(expected.total() for _, expected in word_counts)


def test_main_texts_query_returns_exact_article_text_for_sample_pages(
    spark, sample_tables
):
    expected = []
    for page in spark.read.parquet(f"{sample_tables}/pages.parquet").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.main_texts(spark, sample_tables)) == to_multiset(
        expected
    )


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark, model):
    long_page = (
        "<nav><a href='/'>Home</a></nav><article><h1>All</h1>"
        + f"<p>{FIRST_PARAGRAPH}</p>" * 30_000
        + "<p>The end.</p>"
    )
    rows = [
        (1, None),
        (None, ""),
        (3, " <p> </p>"),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
        (5, long_page),
    ]
    extracted_df = model.extract(
        add_conflicting_columns(
            make_df(spark, rows, HTML_SCHEMA), "text", "n_chars", "rest"
        )
    )
    assert extracted_df.columns == ["page_id", "rest", "a.b c", "text", "n_chars"]
    texts = [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join(["All", *[FIRST_PARAGRAPH] * 30_000, "The end."]),
    ]
    assert to_multiset(extracted_df) == to_multiset(
        [(row[0], "extra", "extra", text, len(text)) for row, text in zip(rows, texts)]
    )
    assert to_multiset(
        model.extract(make_df(spark, [(FIRST_PARAGRAPH,)], "html STRING"))
    ) == to_multiset([(FIRST_PARAGRAPH, len(FIRST_PARAGRAPH))])


@pytest.mark.parametrize(
    "scrap",
    ["<div>x", "<a b='", '<a b="', "<!--", "<script", "<title/>", "</b>", "&#", "<b> "],
)
def test_adversarial_markup_takes_linear_time(model, scrap):
    start = time.perf_counter()
    dom = Dom.parse([scrap * 50_000])
    choose_nodes(dom, model.trees.log_odds(node_features(dom)))
    assert time.perf_counter() - start < 10


def test_empty_input_extracts_nothing_and_fails_training(spark, model):
    assert model.extract(make_df(spark, [], HTML_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        train_main_text_model(make_df(spark, [], "html STRING, text STRING"))
