"""Tests for main-text extraction, using synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetide.llm.crf import FeatureSequence, Crf, CrfLogLikelihood
from casetide.llm.extraction import extract_main_text, train_extractor
from casetide.llm.page_blocks import parse_leaf_blocks
from casetide.llm.starter_pages import generate_starter_pages
from casetide.llm.tables import read_table
from tests.llm.texts import collect_by_id, prose

FIRST, SECOND, CHATTER = (f"{prose(seed, 60)}." for seed in range(3))
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><h2>Next</h2><p>{SECOND}</p><p>End.</p>"
MAIN_TEXT = f"Title {FIRST} Next {SECOND} End."
NAV_LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = [
    f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>
    <header><h1>Site</h1><nav>{NAV_LINKS}</nav></header>
    <div class="cookie-banner"><p>We use cookies.</p><button>OK</button></div>
    <main><article>{ARTICLE}</article>
    <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
    <aside><h3>Also</h3><p>{CHATTER}</p></aside><footer>&copy; Site</footer></body></html>""",
    f"""<div id="topNav">{NAV_LINKS}</div><div class="wrap"><div class="left-sidebar">{CHATTER}</div>
    <div class="post-body">{ARTICLE}<div class="share">Share this</div></div>
    <div class="comment-list"><div class="comment"><div class="content">{CHATTER}</div></div></div>
    </div><div class="site-footer">All rights reserved.</div>""",
    f"""<article><header><h1>Title</h1></header><p>{FIRST}<div class="ad">{CHATTER}</div>
    <h2>Next</h2><script>let x = "</p>";</script><p>{SECOND}<aside>{CHATTER}</aside><p>End.
    <form><label>Your mail</label><input></form><footer>Filed under news</footer></article>""",
    f"""<table><tr><td>{NAV_LINKS}</td><td>{ARTICLE}</td></tr><tr><td>&copy; Site</td></tr></table>""",
    f"""<body class="has-sidebar"><form id="page"><nav>{NAV_LINKS}</nav><div role="main">{ARTICLE}</div>
    <footer><p>{CHATTER}</p></footer></form>""",
    ARTICLE,
]
BODY = ARTICLE.removeprefix("<h1>Title</h1>")
TEASER = f"<article><h3><a href=/n>Other news</a></h3><p>{prose(3, 20)}.</p></article>"
MISLEADING_LAYOUTS = {
    "title apart": f"<div><h1>Title</h1><div>{BODY}</div></div>",
    "wrapped paragraphs": f"""<div><h1>Title</h1><div class=b><p>{FIRST}</div>
    <div class=b><h2>Next</h2><p>{SECOND}</div><div class=b><p>End.</div></div>""",
    "loose text in a cell": f"""<table><tr><td><h1>Title</h1>{FIRST}<h2>Next</h2>{SECOND}<br>End.
    <td>{prose(3, 12)}.</table>""",
    "no container": f"{ARTICLE}<hr>",
    "longer comments": f"<div>{ARTICLE}</div><div><h3>5 comments</h3>{f'<p>{CHATTER}' * 5}</div>",
    "misnamed article": f'<article class="post has-comments tag-social">{ARTICLE}</article>',
    "misnamed wrapper": f"""<div class=has-sidebar><div>{ARTICLE}</div>
    <div class=sidebar>{CHATTER}</div></div>""",
    "form around all": f"<form><div>{ARTICLE}</div></form>",
    "teasers": f"<main><article>{ARTICLE}</article><section>{TEASER * 3}</section></main>",
    "unnamed sidebar": f"<main><article>{ARTICLE}</article><div><p>{CHATTER}</p></div></main>",
}


def make_pages_df(spark, pages):
    return spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string"
    ).coalesce(2)


@pytest.fixture(scope="module", params=["starter pages alone", "with a sample"])
def model(spark, sample_tables, request):
    pages_df = read_table(spark, sample_tables, "pages")
    return train_extractor(
        pages_df if request.param == "with a sample" else pages_df.limit(0)
    )


def extract_texts(spark, model, pages):
    return collect_by_id(
        extract_main_text(make_pages_df(spark, pages), model), "text", "page_id"
    )


def test_extracts_article_from_unseen_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


def test_extracts_article_with_missing_or_misleading_class_names(spark, model):
    template = f"<div>{NAV_LINKS}</div>{{}}<div>&copy; Site</div>"
    actual = extract_texts(
        spark, model, list(map(template.format, MISLEADING_LAYOUTS.values()))
    )
    assert dict(zip(MISLEADING_LAYOUTS, actual)) == dict.fromkeys(
        MISLEADING_LAYOUTS, MAIN_TEXT
    )


def test_accuracy_on_held_out_labelled_pages(spark, model):
    pages = generate_starter_pages(200, seed=99)
    expected = [
        " ".join(
            block.text
            for block in parse_leaf_blocks(page)
            if block.element.label == "main"
        )
        for page in pages
    ]
    matches = [
        actual == text
        for actual, text in zip(extract_texts(spark, model, pages), expected)
    ]
    assert np.mean(matches) >= 0.9


def test_handles_null_empty_long_and_deeply_nested_pages(spark, model):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS}</nav><footer>&copy; Site</footer>",
        f"<article>{f'<p>{FIRST}' * 5_000}",
        f"{'<div>' * 20_000}<article><p>{FIRST}",
    ]
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        " ".join([FIRST] * 5_000),
        FIRST,
    ]
    assert extract_texts(spark, model, []) == []


def test_preserves_duplicate_rows_and_overwrites_text_column(spark, model):
    pages_df = make_pages_df(spark, LAYOUTS[:1] * 2).withColumn("text", F.lit(0))
    assert (
        collect_by_id(extract_main_text(pages_df, model), "text", "page_id")
        == [MAIN_TEXT] * 2
    )


def test_learns_custom_layout_from_labelled_pages(spark):
    def make_page(seed, main_attrs="", teaser_attrs=""):
        text = prose(seed, 40)
        teaser = prose(-seed - 1_000, 40)
        return f"<article {main_attrs}><p>{text}</p><x-teaser {teaser_attrs}>{teaser}</x-teaser></article>"

    pages = [
        make_page(seed, 'data-label="main"', 'data-label="boilerplate"')
        for seed in range(30)
    ]
    custom_model = train_extractor(make_pages_df(spark, pages))
    assert extract_texts(spark, custom_model, [make_page(77)]) == [prose(77, 40)]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#x41;&nbsp;&eacute; &nope; 1 < 2",
            ["<p> &amp; A é &nope; 1 < 2"],
        ),
        ('<P title="a > b">x</P></span>y', ["x", "y"]),
        ("a<!-- <p>b</p> -->c<SCRIPT>d</SCRIPT >e<style>f", ["ace"]),
        (
            "<p hidden>a<p style='display: none'>b</p><svg/>c<svg><text>d</text></svg>",
            ["c"],
        ),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"]),
        ("a" + '<a b="' * 50_001, ["a"]),
    ],
    ids=range(7),
)
def test_parse_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-=\"' &#;[x1", "p", "li", "td", "a", "svg", "script"])
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_blocks(fragments):
    blocks = parse_leaf_blocks("".join(fragments))
    assert all(
        block.text and block.text == " ".join(block.text.split()) for block in blocks
    )


def random_chain(rng, length):
    features = [rng.sample("abcd", 2) for _ in range(length)]
    return FeatureSequence(features, [rng.random() < 0.5 for _ in range(length)])


def make_crf(parameters):
    return Crf(dict(zip("abcd", parameters)), parameters[4:].reshape(2, 2, 2).tolist())


def total_score(crf, sequence, labels):
    emissions = [
        y * sum(map(crf.weights.get, names))
        for names, y in zip(sequence.features, labels)
    ]
    edges = zip(sequence.joined[1:], labels, labels[1:])
    return sum(emissions) + sum(
        crf.transitions[joined][prev][curr] for joined, prev, curr in edges
    )


@pytest.mark.parametrize("length", range(9))
def test_viterbi_matches_brute_force(length):
    crf = make_crf(np.random.default_rng(length).normal(size=12))
    sequence = random_chain(Random(length), length)
    best = max(
        product([0, 1], repeat=length),
        key=lambda path: total_score(crf, sequence, path),
    )
    assert crf.decode(sequence) == list(best)


def test_gradient_matches_finite_differences_of_brute_force_likelihood():
    rng = Random(3)
    examples = [(random_chain(rng, n), rng.choices([0, 1], k=n)) for n in (1, 4, 6)]

    def log_likelihood(parameters):
        crf, total = make_crf(parameters), 0
        for sequence, labels in examples:
            scores = [
                total_score(crf, sequence, path)
                for path in product([0, 1], repeat=len(labels))
            ]
            total += total_score(crf, sequence, labels) - np.logaddexp.reduce(scores)
        return total

    theta = np.random.default_rng(3).normal(size=12)
    steps = np.eye(12) * 1e-6
    expected = [
        (log_likelihood(theta + step) - log_likelihood(theta - step)) / 2e-6
        for step in steps
    ]
    assert CrfLogLikelihood(examples).gradient(theta) == pytest.approx(
        expected, abs=1e-6
    )
