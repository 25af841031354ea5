"""Tests for main text extraction. The pages, articles and reader comments defined here are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    generate_fuzz_texts,
    prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_sample_data_dir
from tillcast.llm.block_features import (
    PageOutline,
    extract_block_features,
    infer_block_labels,
)
from tillcast.llm.chain_crf import ChainCrf, compute_posteriors
from tillcast.llm.html_blocks import ParsedPage
from tillcast.llm.main_text import extract_main_text, fit_extractor, extract_page_text
from tillcast.llm.page_layouts import layout_page
from tillcast.llm.queries import page_main_text

FIRST = prose(1, 60) + "."
SECOND = prose(2, 35) + "."
CHAT = prose(3, 120) + "."
ARTICLE = f"Tides turn {FIRST} Short. {SECOND}"
NAV_LINKS = '<a href="/">Home</a> <a href="/a">About us</a> <a href="/b">Archive</a>'
LAYOUTS = {
    "landmarks": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><div class="cookie-bar">{CHAT}</div>
        <main><article><header><h1>Tides turn</h1></header><p>{FIRST}<aside>{CHAT}</aside><p>Short.</p>
        <div class="adSlot">{CHAT}</div><p>{SECOND}</p><form><p>{CHAT}</p><button>Go</button></form>
        <section id="comments"><h2>Replies</h2><article><p>{CHAT}</p></article></section></article></main>
        <footer>{CHAT}</footer>""",
    "names": f"""<div class="page has-sidebar"><div id="menu">{NAV_LINKS}</div><div class="post"><h1>Tides turn</h1>
        <div class="post-body"><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div></div>
        <ol class="comment-list"><li><div class="comment-body"><p>{CHAT}</p></div></ol>
        <div class="sidebar"><h3>Note</h3><p>{CHAT}</p></div></div><div id="footer">Since 1900</div>""",
    "no names": f"""<title>Tides turn</title><div class="c1">{NAV_LINKS}</div><div class="c2">Buy it now.</div>
        <div class="c3"><h1>Tides turn</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p></div>
        <div class="c4"><div><b>reader</b><p>{CHAT}</p></div></div><div class="c5">© The Gazette</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS}<td><h2>Tides turn</h2>{FIRST}<br><br>Short.<br>{SECOND}
        <tr><td colspan=2>© The Gazette</table>""",
    "bare article": f"<nav>{NAV_LINKS}</nav><article>{ARTICLE}</article>",
    "only paragraphs": f"<h1>Tides turn</h1><p>{FIRST}<p>Short.<p>{SECOND}",
    "sections": f"""<div role="navigation">{NAV_LINKS}</div><div role="main"><h1>Tides turn</h1><section><p>{FIRST}</p>
        </section><section><h2>Short.</h2><ul><li>{SECOND}</ul></section></div><div role="contentinfo">{CHAT}</div>""",
}


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(create_pages_df(spark, []))


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</b> &amp;lt;\n&#x63;<br>d<P>e", ["ab &lt; c d", "e"]),
        (
            '<script>x="</p>"</SCRIPT><style>p{}</style><title>t</title><!-- <p>no -->yes',
            ["yes"],
        ),
        ("<div title='a>b'>1 < 2 <3</div></span></p>x<div", ["1 < 2 <3", "x"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_leaf_blocks(source, blocks):
    assert [block.text for block in ParsedPage(source).blocks] == blocks


def test_viterbi_and_posteriors_match_brute_force():
    rng = np.random.default_rng(0)
    for n_items in [1, 2, 3, 7] * 10:
        emissions, transitions = rng.normal(size=n_items), 2 * rng.normal(size=(2, 2))
        paths = np.array(list(product((0, 1), repeat=n_items)))
        transition_counts = np.array(
            [
                np.bincount([2 * a + b for a, b in pairwise(path)], minlength=4)
                for path in paths
            ]
        )
        path_probs = np.exp(paths @ emissions + transition_counts @ transitions.ravel())
        path_probs /= path_probs.sum()
        crf = ChainCrf(
            {str(item): weight for item, weight in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([[name] for name in crf.weights])
            == paths[path_probs.argmax()].tolist()
        )
        marginals, expected_counts = compute_posteriors(
            emissions, transitions, np.arange(1, n_items)[:, None]
        )
        assert marginals == pytest.approx(
            path_probs @ paths
        ) and expected_counts.ravel() == pytest.approx(path_probs @ transition_counts)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_page_text(LAYOUTS[layout], model) == ARTICLE


def test_accuracy_on_held_out_layouts(model):
    outlines = [
        PageOutline(ParsedPage(layout_page(seed))) for seed in range(10_000, 10_300)
    ]
    is_correct = np.concatenate(
        [
            np.equal(
                model.decode(extract_block_features(outline)),
                infer_block_labels(outline),
            )
            for outline in outlines
        ]
    )
    assert is_correct.mean() > 0.98


def test_model_learns_custom_main_text_from_annotated_pages(spark):
    template = "<aside{}><p>Wanted.</p></aside><article><p>Not wanted.</p></article>"
    custom_model = fit_extractor(
        create_pages_df(
            spark, [(1, None, template.format(' data-main-text="yes"'), None)]
        ),
        n_layouts=0,
    )
    assert extract_page_text(template.format(""), custom_model) == "Wanted."


def test_extractor_handles_malformed_html(model):
    fragments = [
        "<",
        ">",
        "</",
        "<p>",
        "<h1>",
        "</div>",
        "<div class='ad'>",
        "<article>",
        "<td>",
        "<a ",
        '"',
        "=",
        "x ",
        "<svg/>",
    ]
    for source in generate_fuzz_texts(fragments, 2000, 20):
        assert set(extract_page_text(source, model).split()) <= {
            word for block in ParsedPage(source).blocks for word in block.text.split()
        }


def test_handles_edge_case_and_very_long_pages(spark, model):
    long_page = (
        "<div>" * 20_000 + "<article><h1>Long</h1>" + "<p>Some more words." * 20_000
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{NAV_LINKS}</nav>", ""),
        (4, long_page, "Long" + " Some more words." * 20_000),
    ]
    cases += [(page_id, LAYOUTS["names"], ARTICLE) for page_id in (5, 5, None)]
    pages_df = create_pages_df(
        spark, [(page_id, None, source, "extra") for page_id, source, _ in cases]
    )
    assert_rows_equal(
        extract_main_text(pages_df, model),
        [(page_id, None, text) for page_id, _, text in cases],
    )
    assert extract_main_text(create_pages_df(spark, []), model).collect() == []


def test_extracts_articles_from_sample_data(spark):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, url, extract_article_text(source))
        for page_id, url, source in read_sample_rows(
            "pages", "page_id", "url", "html", scale="sf0.1"
        )
    ]
    assert_rows_equal(
        page_main_text(spark, get_sample_data_dir("sf0.1")),
        [(*row, len(row[2])) for row in expected],
    )
