"""Test that extraction recovers the exact article text from synthetic HTML pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeloom.llm.batches import Ragged
from chargeloom.llm.boilerplate import extract_articles
from chargeloom.llm.html_blocks import parse_blocks
from chargeloom.llm.html_extraction import extract_main_text
from chargeloom.llm.queries import extract_page_texts
from chargeloom.llm.suffix_array import max_shared_counts, suffix_array
from chargeloom.session import create_local_df
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

TOKENS = st.lists(st.integers(100, 102), max_size=15)


def unmarked_page(paragraphs):
    """Build a page with no semantic markup and more boilerplate than article text."""
    body = "".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs)
    return f"<body><div>{generate_text(-1, 90)}</div><div>{body}<p>{generate_text(-2, 9)}</div><div>{generate_text(-3, 40)}"


@given(TOKENS, st.integers(1, 16))
def test_suffixes_are_sorted(tokens, depth):
    order, _ = suffix_array(np.array(tokens, np.uint64), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )


@given(st.lists(TOKENS, min_size=1, max_size=4), st.integers(1, 4))
def test_shared_substring_counts_match_brute_force(pages, n):
    page_ngrams = [
        [page[i : i + n] for i in range(len(page) - n + 1)] for page in pages
    ]
    doc_freqs = [
        [sum(ngram in other for other in page_ngrams) for ngram in ngrams]
        for ngrams in page_ngrams
    ]
    expected = [
        max(freqs[max(i - n + 1, 0) : i + 1], default=1)
        for page, freqs in zip(pages, doc_freqs)
        for i in range(len(page))
    ]
    tokens = Ragged.from_sizes(
        np.array(sum(pages, []), np.uint64), np.array(list(map(len, pages)))
    )
    assert max_shared_counts(tokens, n).tolist() == expected


def test_removes_boilerplate_by_repetition_alone_when_host_is_split(spark):
    articles = [
        [generate_text(seed, 30), generate_text(seed + 1000, 20)]
        for seed in range(10, 310)
    ]
    articles += [
        articles[0],
        [*articles[1], "A postscript."],
        [articles[2][0], generate_text(5, 40)],
    ]
    rows = [
        (n, f"https://example.org/{n}", unmarked_page(article))
        for n, article in enumerate(articles)
    ]
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")

    extracted = extract_main_text(pages, group_bytes=100_000)
    assert_same_rows(
        extracted.select("page_id", "text", "n_repeated_blocks"),
        [(n, "\n".join(article), 3) for n, article in enumerate(articles)],
    )


@pytest.mark.parametrize("group_bytes", [1, 7000, 1 << 30])
def test_result_matches_whole_host_extraction_for_any_group_size(spark, group_bytes):
    articles = [
        [generate_text(seed, 30), generate_text(seed + 1000, 20)]
        for seed in range(10, 40)
    ]
    pages_by_host = {
        "example.org": [*map(unmarked_page, articles), "", "<p>Tiny"],
        # Duplicates count once, leaving too few pages to treat their shared text as boilerplate.
        "example.net": list(map(unmarked_page, articles[:9] * 4)),
        "example.com": [unmarked_page(articles[0])],
    }
    rows, expected = [], []
    for host, host_pages in pages_by_host.items():
        host_results = extract_articles(
            [tuple(parse_blocks(page)) for page in host_pages], 8
        )
        rows += [(n, f"https://{host}/{n}", page) for n, page in enumerate(host_pages)]
        expected += [
            (n, f"https://{host}/{n}", *result) for n, result in enumerate(host_results)
        ]
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")

    assert [row[2] for row in expected[:30]] == list(map("\n".join, articles))
    assert_same_rows(
        extract_main_text(pages, group_bytes=group_bytes).drop("n_chars"), expected
    )


def test_preserves_article_when_host_pages_are_near_duplicates():
    articles = [[generate_text(1, 200), f"Edition {number}."] for number in range(12)]
    pages = [
        tuple(parse_blocks("<article><p>{}<p>{}".format(*article)))
        for article in articles
    ]
    assert [result.text for result in extract_articles(pages, 8)] == list(
        map("\n".join, articles)
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp; b&#33; <b>bo</b>ld\n\t text<br>next", "a & b! bold text\nnext"),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</style>bare",
            "bare",
        ),
        (
            "<nav>menu</nav><main><h1>Head</h1><p>Body<form>Mail</form></main><aside>x",
            "Head\nBody",
        ),
        (
            "<article><header><h1>Head</h1>By me</header>Body<p class='ad'>Buy",
            "Head\nBody",
        ),
        (
            "<article>Short</article><div id='comments'><article>A far longer remark",
            "Short",
        ),
        (
            "<div class='with-sidebar'><p>Body<p hidden>x</div><div class='cookie-bar'>Ok",
            "Body",
        ),
        ("<ul><li>one<li>two</ul></div></p><![odd]> <!-- note -->", "one\ntwo"),
        ("<footer>Only a frame</footer>", ""),
    ],
)
def test_single_page_extraction_uses_markup(page, text):
    assert extract_articles([tuple(parse_blocks(page))], 8)[0].text == text


def test_sample_extraction_matches_article_element_text(spark, sample_dir, sample):
    def build_expected_row(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    extracted = extract_page_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(extracted, map(build_expected_row, sample("pages")))


def test_split_host_checkpoints_are_smaller_than_input_text(spark, stored_sizes):
    texts = [generate_text(seed, 3000) for seed in range(60)] + [""] * 20
    rows = [
        (n, f"http://example.org/{n}", f"<p>{text}") for n, text in enumerate(texts)
    ]
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")

    extracted = extract_main_text(pages, group_bytes=100_000)
    assert_same_rows(extracted.select("page_id", "text"), enumerate(texts))
    assert sum(stored_sizes) < sum(map(len, texts))


def test_checkpointed_pages_of_split_host_are_not_reshuffled(spark, capsys):
    rows = [
        (n, f"http://example.org/{n}", f"<p>{generate_text(n, 300)}") for n in range(12)
    ]
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")

    extract_main_text(pages, group_bytes=5000).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not [
        cols for cols in shuffle_inputs if re.search(r"\bpages#", cols)
    ]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 300_000)
    cases = [
        (1, "http://example.org/", None, ""),
        (2, None, "", ""),
        *[(3, "not a url", "<p>Twice", "Twice")] * 2,
        (None, None, "<div>" * 5000 + "Deep", "Deep"),
        (4, "http://example.org/long", f"<p>{long_text}", long_text),
    ]
    pages = create_local_df(
        spark, cases, "page_id BIGINT, url STRING, html STRING, text STRING"
    )
    pages = pages.withColumns(
        {name: F.lit(0) for name in ("host", "size", "blocks", "group")}
    )

    extracted = extract_main_text(pages).select("page_id", "url", "text")
    assert_same_rows(
        extracted, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages.limit(0)).count() == 0
