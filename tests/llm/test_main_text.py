"""HTML main text extraction tests. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted, generate_text, table
from tideloom.llm import main_text, queries
from tideloom.llm.dom import DomForest
from tideloom.llm.page_layouts import generate_synthetic_pages

ONE = generate_text(70, 1)
TWO = generate_text(50, 2)
OTHER = generate_text(60, 3)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("home", "news", "sport", "about")
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article><h1>Title</h1><p>{ONE}"
    f"<aside>{OTHER}</aside><div class='ad'>Buy now</div><p>{TWO}</article><section id=comments><article><p>{OTHER}"
    f"</article></section></main><footer><p>{OTHER}</footer>",
    "named": f"<div id=cookieBanner><p>{OTHER}<button>OK</button></div><div class='page has-sidebar'><div class=post>"
    f"<h1>Title</h1><div>{ONE}</div><div>{TWO}</div><form><label>Mail</label></form></div>"
    f"<div class=sidebar><p>{OTHER}</div></div><div class=site-footer>Imprint</div>",
    "bare": f"<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>2024 <a href=/>Imprint</a></div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td><h1>Title</h1>{ONE}<br><br>{TWO}</table><div><a>Imprint</a></div>",
    "comments inside": f"<article><h1>Title</h1><p>{ONE}</p><p>{TWO}</p><div class=comments>{f'<p>{OTHER}' * 30}",
    "article only": f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>",
    "topic classes": f"<nav>{MENU}</nav><article class='post tag-social category-legal'><h2>Title</h2><p>{ONE}<p>{TWO}",
    "state classes": f"<div class=has-sidebar><div><h2>Title</h2><p>{ONE}<p>{TWO}</div><aside>{OTHER}</aside></div>",
    "wrapped headline": f"<nav>{MENU}</nav><div class=post><div class=post-header><h1>Title</h1></div>"
    f"<div class=post-body><p>{ONE}<p>{TWO}</div></div>",
    "spoken labels": f"<div aria-label='Cookie notice'><p>{OTHER}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>"
    f"<section aria-label=Comments><p>{OTHER}<p>{OTHER}</section>",
    "captions only": f"<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{ONE}<div>Advertisement</div><p>{TWO}</div>"
    f"<div><h3>3 Comments</h3>{f'<div><b>ann</b><p>{OTHER}</div>' * 3}</div>",
    "names run together": f"<div id=topnav>Start here</div><div id=maincontent><h1>Title</h1><p>{ONE}"
    f"<div class=adbox>Buy now</div><p>{TWO}<ol class=commentlist><li><p>{OTHER}</ol></div><div id=sitefooter>{OTHER}",
    "custom elements": f"<cookie-banner>{OTHER}</cookie-banner><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>",
    "named by its layout": f"<div class=sidebar-layout><article><h1>Title</h1><p>{ONE}<p>{TWO}</article></div>"
    f"<div id=comments>{f'<p>{OTHER}' * 8}</div>",
    "open link target": f"<div><ul>{MENU}</ul></div><div><a name=top><h1>Title</h1><p>{ONE}<p>{TWO}</div>",
}
# Article fragments whose markup resembles boilerplate or a block boundary, mapped to their expected text.
PASSAGES = {
    "<pre><code>x = 1 <span class='token comment'># set x</span></code></pre>": "x = 1 # set x",
    "<h2 id=related-work>Related work<a href=#related-work aria-hidden=true>#</a></h2>": "Related work",
    f"<p class=css-9ad4f1>{OTHER}": OTHER,
    f"<section id=binary-search><h2>Binary search</h2><p>{OTHER}</section>": f"Binary search {OTHER}",
    f"<div class='margin-top-2 border-bottom'>{OTHER}</div>": OTHER,
    "<table><thead><tr class=header><th>a<th>b</thead><tr><td>1<td>2</table>": "a b 1 2",
    "<table><tr><th>Name<th>Comments<tr><td>1<td>2</table>": "Name Comments 1 2",
    "<p>un<x-stress>bro</x-stress>ken (<math><mi>x</mi><annotation>{x}</annotation></math>)": "unbroken (x)",
    "<p>All rights reserved.<p>Advertisement": "All rights reserved. Advertisement",
}
MARKUP_FRAGMENTS = [
    *"<p> </p> <div> </div> <b> <![ <!-- <script> <svg/> <li> <h2> <x-ad> comments &# 9 < >".split(),
    "x ",
]


@pytest.fixture(scope="module")
def model():
    return main_text.default_model()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert main_text.extract_main_text_batch([LAYOUTS[layout]], model) == [
        f"Title {ONE} {TWO}"
    ]


@pytest.mark.parametrize("markup", PASSAGES, ids=range(len(PASSAGES)))
def test_preserves_article_content_resembling_boilerplate(model, markup):
    page = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{ONE}</p>{markup}<p>{TWO}</article><footer>Imprint</footer>"
    assert main_text.extract_main_text_batch([page], model) == [
        f"Title {ONE} {PASSAGES[markup]} {TWO}"
    ]


def test_accuracy_on_held_out_layouts(model):
    forest = DomForest(generate_synthetic_pages(300, seed=1))
    predictions = main_text.decode(forest, model.margins(forest.features()))
    assert np.average(predictions == forest.labels, weights=forest.characters) > 0.99
    misclassified_chars = forest.below(
        forest.characters * (predictions != forest.labels)
    )[forest.roots]
    assert np.mean(misclassified_chars == 0) > 0.97


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_elements(model):
    page = (
        "<title>Tab</title><article><h1>A &amp; B</h1><p> un<b>bro</b>ken\n\t&lt;p&gt; &#233;<br>next<!-- no -->"
        f"<script>var t='</p>'</script><style>p{{}}</style><span hidden>no</span><p hidden>no<p>{ONE}</article>"
    )
    assert main_text.extract_main_text_batch([page], model) == [
        f"A & B unbroken <p> é next {ONE}"
    ]


def test_decode_resolves_conflicts_between_node_and_descendants():
    forest = DomForest(["<div><p>a</p></div><div><p>b</p></div>"])
    margins = np.array([1.0, -5, 1, 1, -1, 2, 2])
    assert forest.texts(margins > 0) == ["a b"]
    assert main_text.decode(forest, margins).tolist() == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join), max_size=3
    )
)
def test_batch_extraction_matches_per_page_extraction_for_arbitrary_markup(
    model, pages
):
    assert main_text.extract_main_text_batch(pages, model) == [
        main_text.extract_main_text_batch([page], model)[0] for page in pages
    ]


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{ONE}' * 3000}"
    nested_page = f"{'<div>' * 3000}<article><p>{ONE}"
    pages = [
        None,
        "",
        f"<nav><ul>{MENU}</ul></nav>",
        long_page,
        nested_page,
        nested_page,
        ONE,
        f"<article><p>{ONE}&#{'9' * 5000};",
    ]
    pages_df = table(
        spark, "page_id long, html string", list(enumerate(pages))
    ).withColumn("text", F.lit(1))
    rows = collect_sorted(main_text.extract_main_text(pages_df, model), "page_id")
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        " ".join([ONE] * 3000),
        ONE,
        ONE,
        ONE,
        ONE + "\ufffd",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_fit_model_learns_custom_labels(spark):
    pages = [
        (
            f"<article>{generate_text(40, n)}</article><aside data-main-text=yes>{generate_text(5, n)}</aside>",
        )
        for n in range(30)
    ]
    model = main_text.fit_model(table(spark, "html string", pages), max_pages=20)
    assert main_text.extract_main_text_batch(
        [f"<article>{TWO}</article><aside>a short note</aside>"], model
    ) == ["a short note"]


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages = collect_sorted(queries.read_input(spark, sample_dir, "pages"), "page_id")
    articles = [
        re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        for page in pages
    ]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert [
        row["text"]
        for row in collect_sorted(queries.html_main_text(spark, sample_dir), "page_id")
    ] == expected
