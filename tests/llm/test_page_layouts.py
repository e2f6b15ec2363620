"""Tests for exact article extraction from synthetic sites with misleading or non-semantic markup."""

import pytest

from chargeloom.llm.boilerplate import extract_articles
from chargeloom.llm.html_blocks import parse_blocks
from tests.llm.corpus import generate_text

LAYOUTS = {
    "within a form": (
        "<form id='page'><nav>{links}</nav><div>{article}</div>"
        "<div class='comments'>{comments}</div><footer>{notice}</footer></form>"
    ),
    "wrapper named after its sidebar": (
        "<div class='content-sidebar-wrap'><div class='content'>{article}</div>"
        "<div class='sidebar'>{links}{notice}</div></div>"
    ),
    "article open to comments": (
        "<nav>{links}</nav><article class='post comments-open'>{article}"
        "<section id='comments'>{comments}</section></article>"
    ),
    "names in camel case": (
        "<main><div class='mainNav'>{links}</div>{article}"
        "<div id='commentList'>{comments}</div><p class='CookieBar'>{notice}</main>"
    ),
    "table without names": "<table><tr><td>{links}<td>{article}<td>{links}</table>",
    "unmarked comments longer than the article": (
        "<div class='qa'>{links}</div><div class='qb'><div class='qc'>{article}</div>"
        "<div class='qd'><h3>Opinions</h3>{comments}</div></div><div class='qe'>{notice}</div>"
    ),
    "site name as a first headline": (
        "<div class='masthead'><h1>The Site</h1><p>All that is new.</div><div>{article}</div>"
    ),
}


def article_blocks(page_id):
    return [
        generate_text(f"{page_id} block {i}", size)
        for i, size in enumerate((6, 40, 30))
    ]


def render_page(layout, page_id):
    links = (
        f"<li><a href='/'>{generate_text(f'{page_id} link {i}', 3)}</a>"
        for i in range(4)
    )
    comments = (
        f"<div class='qf'><div class='qg'>{generate_text(f'{page_id} name {i}', 2)}</div>"
        f"<div class='qh'>{generate_text(f'{page_id} remark {i}', 35)}</div></div>"
        for i in range(5)
    )
    return LAYOUTS[layout].format(
        article="<h1>{}</h1><p>{}</p><p>{}</p>".format(*article_blocks(page_id)),
        links=f"<ul>{''.join(links)}</ul>",
        comments="".join(comments),
        notice=generate_text("notice", 20),
    )


@pytest.mark.parametrize("count", [1, 20])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, count):
    pages = [
        tuple(parse_blocks(render_page(layout, page_id))) for page_id in range(count)
    ]
    extracted = [article.text.split("\n") for article in extract_articles(pages, 8)]
    assert extracted == [article_blocks(page_id) for page_id in range(count)]


@pytest.mark.parametrize(
    "section",
    [
        "<div class='part'><h2 class='title'>{}</h2><div class='words'>{}</div></div>",
        "<div class='line'>{}</div><div class='line'>{}</div>",
        "<p><a href='/'>{}</a><p>{}",
    ],
)
def test_extracts_full_article_with_multiple_containers_or_links(section):
    parts = [
        (generate_text(seed, 4), generate_text(seed + 10, 40)) for seed in range(3)
    ]
    body = "".join(section.format(*part) for part in parts)
    blocks = parse_blocks(f"<div><a href='/'>Home</a></div><div>{body}</div>")
    assert extract_articles([tuple(blocks)], 8)[0].text == "\n".join(
        map("\n".join, parts)
    )
