"""Tests that fast-path parsing and page serialization produce the same blocks as the baseline."""

import subprocess
import sys
from html.parser import HTMLParser
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from chargeloom.llm.boilerplate import PageGroup
from chargeloom.llm.html_blocks import Block, _BlockParser, parse_blocks
from chargeloom.llm.packed_pages import block_columns, packed_page, unpacked_page
from chargeloom.llm.suffix_array import _stable_argsort

# Synthetic HTML fragments, some deliberately malformed.
HTML_FRAGMENTS = [
    *(
        "word ",
        "é&amp;",
        "&am",
        "\n\t",
        "<",
        ">",
        "<!-- <p> -->",
        "<!-->",
        "<!DOCTYPE html>",
    ),
    *(
        "<p>",
        "</P>",
        "<br/>",
        "<h1>",
        "<a href='>'>",
        "</a>",
        "<li>",
        "<main>",
        "<article>",
    ),
    *(
        "<div>",
        "</div >",
        '<DIV Class="&#97;d">',
        "<div id=nav>",
        "<p hidden>",
        "<b\vhidden>",
    ),
    *(
        "<script>",
        "</script>",
        "</ script>",
        "<script/>",
        "<style>",
        "</STYLE>",
        "<nav",
        "</>",
    ),
]
PAGES = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=500, deadline=None)
@given(PAGES)
def test_fast_path_matches_lenient_parser(page):
    with patch.object(_BlockParser, "read_regular", return_value=0):
        expected = parse_blocks(page)
    assert parse_blocks(page) == expected


def test_well_formed_html_does_not_fall_back_to_lenient_parser():
    page = "<!DOCTYPE html><script>a<b</script><!-- c --><p class='x' lang=\"en\">One<br/>Two</p>"
    with patch.object(HTMLParser, "parse_starttag", side_effect=AssertionError):
        assert [block.text for block in parse_blocks(page)] == ["One", "Two"]


@settings(deadline=None)
@given(st.lists(PAGES, min_size=1, max_size=4))
def test_packed_pages_round_trip(html_pages):
    pages = [tuple(parse_blocks(markup)) for markup in html_pages]
    packed = list(map(packed_page, pages))
    word_hashes, fields = block_columns(packed)

    assert list(map(unpacked_page, packed)) == pages
    assert word_hashes.sizes.tolist() == [
        len(block.text.split()) for page in pages for block in page
    ]
    assert fields.values.tolist() == [block[1:] for page in pages for block in page]
    assert fields.sizes.tolist() == list(map(len, pages))


def test_word_hashes_are_consistent_and_do_not_collide():
    words = [
        f"{'a' * n}{char}{'a' * m}"
        for n in range(20)
        for m in range(20)
        for char in "ab\0é"
    ]
    hashes = block_columns([packed_page(parse_blocks(" ".join(words)))])[
        0
    ].values.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_page_group_counts_votes_without_instantiating_blocks():
    pages = [
        packed_page(parse_blocks(f"<div>Same words here</div><p>{n}")) for n in range(3)
    ]
    with patch.object(Block, "__new__", side_effect=AssertionError):
        group = PageGroup(pages, 3)
        votes = group.votes(group.sharers())
    assert sorted(zip(votes.voters, votes.ayes)) == [(3, 0), (3, 3)]


def test_parsing_runs_on_workers_without_package_installed():
    pickled_task = cloudpickle.dumps(
        lambda: unpacked_page(packed_page(parse_blocks("<p id='a'>Hi")))[0][0]
    )
    worker_script = "import pickle, sys; sys.modules['chargeloom'] = None\n"
    worker_script += "print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        ).strip()
        == b"Hi"
    )


def test_argsort_is_stable_for_small_and_large_keys():
    for factor in (1, 1 << 61):
        order, is_new_key = _stable_argsort(np.array([3, 1, 3, 0, 1]) * factor)
        assert order.tolist() == [3, 1, 4, 0, 2]
        assert is_new_key.tolist() == [True, True, False, True, False]
