"""Test main-text extraction on synthetic pages and held-out sample pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcurve.llm import queries
from rollcurve.llm.html_tokens import ARTICLE, PLAIN, tokenize
from rollcurve.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import generate_text, read_table_rows

BODY = generate_text(1, 40)
LINK_LIST_HTML = "<ul>" + "<li><a href='/x?a>b'>Link here</a>" * 6 + "</ul>"
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  words": "just words",
    "<nav>menu</nav><footer>small print</footer>": "",
    "<p>1 < 2 &amp;&#x20;caf&eacute; &lt;b&gt; un<B>broken</b><br>line": "1 < 2 & café <b> unbroken line",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>no --><p>yes<script>open": "yes",
    f"<div>Site</div>{LINK_LIST_HTML}<div><h1>Head</h1><p>{BODY}<p>{BODY}</div>{LINK_LIST_HTML}"
    "<div>Legal</div>": f"Head\n\n{BODY}\n\n{BODY}",
    f"<header>Top</header><div id=cookie-notice>{BODY}</div><main class=has-sidebar><article><header><h1>Head</h1>"
    f"</header><p>One <a href=x>link</a>.<div class='ad wide'>{BODY}</div><p class=share>Share<p>Two."
    f"<form><input>Send</form></article><section id=comments><article><p>{BODY}</article></section></main>"
    f"<aside>{BODY}</aside><div>{BODY}</div>": "Head\n\nOne link.\n\nTwo.",
    "<article><p>See <a title='the hidden cost'>this</a> and <a href='/find?id=menu'>that</a>.": "See this and that.",
    "<article><p>One<p hidden>no<p style='top:0; display: none'>no<p class=hidden>no<p>Two": "One\n\nTwo",
    "<article class='post category-social tag-cookies'><p>A recipe.": "A recipe.",
    "<article>" + f"<p><b>{BODY}" * 5000: "\n\n".join([BODY] * 5000),
    "<div>" * 20_000
    + "deep &#"
    + "9" * 5000
    + ";"
    + "</span>" * 20_000
    + '<a href="' * 20_000: "deep \ufffd",
}


def create_pages_df(spark, rows: list[tuple]):
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return pages_df.selectExpr("*", "1 AS text", "1 AS n_chars")


def extract_reference_article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" !-&;", "p", "li", "<p>", "</p>", "<li>", "</div>", "script"]
        )
    ).map("".join)
)
def test_tokenize_handles_arbitrary_input(page):
    blocks = [token.block for token in tokenize(page)]
    assert blocks == sorted(blocks)


@pytest.mark.parametrize("is_fitted", [False, True])
def test_extracts_text_from_edge_case_malformed_and_long_pages(
    spark, sample, is_fitted
):
    weights = (
        fit_token_weights(queries.read_table(spark, sample.root, "pages"))
        if is_fitted
        else TokenWeights()
    )
    pages_df = create_pages_df(
        spark,
        [(page_id, "u", page) for page_id, page in enumerate(EXPECTED_TEXT_BY_HTML)],
    )
    expected = [
        (page_id, "u", text, len(text))
        for page_id, text in enumerate(EXPECTED_TEXT_BY_HTML.values())
    ]
    assert to_sorted_rows(extract_main_text(pages_df, weights)) == expected


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    pages_df = create_pages_df(spark, [(None, None, "<p>a")] * 2)
    assert (
        to_sorted_rows(extract_main_text(pages_df, fit_token_weights(pages_df)))
        == [(None, None, "a", 1)] * 2
    )
    assert extract_main_text(
        pages_df.limit(0), fit_token_weights(pages_df.limit(0))
    ).isEmpty()


def test_fitted_weights_select_labelled_region_without_semantic_tags(spark):
    page = f"<td>{generate_text(2, 20)}</td>{LINK_LIST_HTML}<div>{BODY}</div>"
    pages_df = create_pages_df(
        spark, [(page_id, "u", page) for page_id in range(20)]
    ).selectExpr("*", f"'{generate_text(2, 20)}' AS truth")
    assert extract_main_text(pages_df, TokenWeights()).first().text == BODY
    assert extract_main_text(
        pages_df, fit_token_weights(pages_df, label="truth")
    ).first().text == generate_text(2, 20)


def test_query_matches_reference_on_sample(spark, sample):
    expected = [
        (page_id, extract_reference_article(page))
        for page_id, page in read_table_rows(sample.root, "pages", "page_id", "html")
    ]
    assert to_sorted_rows(
        queries.page_texts(spark, sample.root), "page_id", "text"
    ) == sorted(expected)


def test_extracts_held_out_pages_without_article_tag(spark, sample):
    pages_df = queries.read_table(spark, sample.root, "pages")
    weights = fit_token_weights(pages_df.filter("page_id % 2 = 0"))
    assert all((weights.weight(kind) > 0) == kind[0] for kind in weights.counts)
    assert {ARTICLE, PLAIN} <= {zone for _, zone, _ in weights.counts}
    held_out_df = pages_df.filter("page_id % 2 = 1").selectExpr(
        "page_id", "url", "replace(html, 'article>', 'div>') AS html"
    )
    html_by_id = dict(read_table_rows(sample.root, "pages", "page_id", "html"))
    for page_id, text in to_sorted_rows(
        extract_main_text(held_out_df, weights), "page_id", "text"
    ):
        assert text == extract_reference_article(html_by_id[page_id])
