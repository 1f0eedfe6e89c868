"""Test main-text extraction on hand-written layouts that the model was not trained on.

The pages and their reader comments are synthetic.
"""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from payloom.llm.dom import DomNodes
from payloom.llm.main_text import MainTextExtractor, decode_kept_nodes
from payloom.llm.node_trees import NodeTrees
from payloom.sources.tables import create_small_df
from tests.llm.corpora import TextGenerator
from tests.llm.sites import SITE_TEMPLATES, Page
from tests.support import evaluate_column_function

TEXT_GENERATOR = TextGenerator(12)
TITLE, FIRST, SECOND, OTHER, REMARK = (
    " ".join(TEXT_GENERATOR.words(n)) for n in (6, 90, 60, 20, 70)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LINKS = "<ul>" + '<li><a href="/x">More news</a>' * 5 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}
        </article><section id=comments><h3>Replies</h3><article><p>{REMARK}</p></article></section>
        </main><aside><p>{REMARK}</p></aside><footer>{OTHER}</footer>""",
    "named boxes": f"""<div class=cookie-banner>{OTHER}<button>OK</button></div>
        <div id=topMenu>{LINKS}</div><div class="page has-sidebar"><div class=post-body>{ARTICLE}
        </div><div class=sidebar><p>{OTHER}</p></div></div><div class=comment-list>
        <div class=comment><p>{REMARK}</p></div></div><div class=site-footer>{OTHER}</div>""",
    "anonymous boxes": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Also</h3>{LINKS}
        </div></div><div><p>{OTHER}</p></div>""",
    "clutter within": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class=advert>{OTHER}</div><p>Yes.</p><aside>{OTHER}</aside><p>{SECOND}</p>
        <form><p>{OTHER}</p><input></form><div class=comments><div class=comment-body>
        <p>{REMARK}</p></div></div></article>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td class=footer>{OTHER}</table>",
    "bare": f"<title>{OTHER}</title><script>x = '<p>'</script>{ARTICLE}<p hidden>{OTHER}",
}


@pytest.fixture(scope="module")
def extract(spark):
    generator = TextGenerator(13)
    pages = [(f"<div>{generator.text(200)}</div>",) for _ in range(20)] + [
        (None,),
        ("",),
    ]
    extractor = MainTextExtractor.fit_unlabelled(
        create_small_df(spark, pages, "html string")
    )
    return lambda *html: evaluate_column_function(
        spark, lambda column: extractor.text(spark, column), html
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extract, layout):
    assert extract(LAYOUTS[layout]) == [f"{TITLE} {FIRST} Yes. {SECOND}"]


@pytest.mark.parametrize(("anonymous", "least_share"), [(False, 0.97), (True, 0.85)])
def test_exact_match_rate_on_unseen_sites_meets_threshold(
    extract, anonymous, least_share
):
    pages = [
        Page(site, seed, anonymous) for site in SITE_TEMPLATES for seed in range(20)
    ]
    actual = extract(*(page.html for page in pages))
    exact_matches = [
        text == " ".join(page.article) for text, page in zip(actual, pages, strict=True)
    ]
    assert np.mean(exact_matches) >= least_share


def test_page_features_are_independent_of_batching():
    pages = [
        None,
        *(Page(site, 0, anonymous=True).html for site in SITE_TEMPLATES),
        "",
        "<h2>a</h2>",
    ]
    per_page_features = np.vstack([DomNodes.parse([page]).features() for page in pages])
    assert np.array_equal(DomNodes.parse(pages).features(), per_page_features)


def test_handles_pages_without_article_and_very_long_pages(extract):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 3000}</article>"
    actual = extract(None, "", f"<nav>{LINKS}</nav>", "<!--", long_page, long_page)
    assert actual == ["", "", "", "", *[" ".join([FIRST] * 3000)] * 2]


def test_empty_input_returns_no_texts(spark):
    pages = create_small_df(spark, [], "html string, text string")
    text = MainTextExtractor.fit_unlabelled(pages).text(spark, col("html"))
    assert pages.select(text).collect() == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n<b>b</b>c<br>d&nbsp;&amp;lt;&#233;<p>e</div>f</p>g",
            ["a bc d &lt;é", "ef", "g"],
        ),
        (
            "<style>p{}</style><svg><title>x</title><g>y</g></svg><![odd[ z ]>a < b",
            ["a < b"],
        ),
        (
            "<div><button>x</div>a<div style='display: none'><div>y</div>z</div>b",
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids=["inline markup", "unseen content", "unclosed and hidden", "extremes"],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    nodes = DomNodes.parse([html])
    assert list(filter(None, nodes.texts)) == blocks
    assert np.isfinite(nodes.features()).all()


def test_decoding_finds_highest_scoring_consistent_labelling():
    nodes = DomNodes.parse(["<div><p>a</p><p>b</p></div><div>c<p>d</p></div>"])
    labellings = np.array(list(product([False, True], repeat=len(nodes.parents))))
    consistent = labellings[(labellings <= labellings[:, nodes.parents]).all(axis=1)]
    for logits in np.random.default_rng(0).normal(size=(50, len(nodes.parents))):
        assert list(decode_kept_nodes(nodes, logits)) == list(
            consistent[np.argmax(consistent @ logits)]
        )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 3), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = NodeTrees.fit(
        features[:3000], labels[:3000], trees=10, depth=3, learning_rate=0.5
    )
    assert np.mean((trees.logits(features[3000:]) > 0) == labels[3000:]) > 0.96
