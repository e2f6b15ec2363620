"""Separate article text from boilerplate by comparing pages from the same host.

Pages are encoded as token streams of words and slot markers, where a slot identifies a block's
container path. A suffix array finds the n-grams that occur on multiple pages. Filtering on
repetition alone would also remove quoted or republished articles, so a repeated block is
boilerplate only if its slot usually holds repeated text, it is a bare link, or it appears on nearly
every page. The slot with the most distinct text per occurrence is selected as the page's article,
and the unique text around that slot is kept.

Non-repeated blocks are dropped if their markup flags them as boilerplate (``is_frame``). An article
without explicit article markup also ends before bare links and *listings*: slots that occur many
times on a page, such as comments.

All statistics are integer sums over pages, so a host can be aggregated one group at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chargeloom.llm.batches import Ragged, mix64
from chargeloom.llm.html_blocks import Block
from chargeloom.llm.packed_pages import Page, block_columns, packed_page, unpacked_page
from chargeloom.llm.suffix_array import (
    NgramCounts,
    all_ngrams,
    count_ngrams,
    max_shared_counts,
)

# Minimum fraction of a site's pages on which a template slot must hold repeated text.
_TEMPLATE_SUPPORT = 0.05

# Text inside an article is boilerplate if it appears on at least this fraction and number of pages.
_SITE_WIDE_SHARE = 0.8
_SITE_WIDE_PAGES = 10

# A slot is a listing if it averages at least this many occurrences per page that contains it.
_LISTING_ENTRIES = 1.5

# Fixed-point token weight, divided among the pages that share the token. Using integers keeps the
# sums independent of aggregation order.
_TOKEN_WEIGHT_SCALE = 1 << 24


class ExtractionResult(NamedTuple):
    """A page's main text, with counts of blocks dropped as repeated and for other reasons."""

    text: str
    n_repeated_blocks: int
    n_other_blocks: int


class _BlockEvidence(NamedTuple):
    """Block features derived from host-level statistics."""

    is_template: bool
    is_site_wide: bool
    in_listing: bool
    slot_weight: float


class SlotVotes(NamedTuple):
    """Per-slot statistics that can be summed across page groups.

    ``voters`` counts the pages containing the ``slot``, and ``ayes`` those on which its text is
    mostly repeated. ``openings`` is its total occurrence count and ``weight`` its total token
    weight.
    """

    slot: np.ndarray
    voters: np.ndarray
    ayes: np.ndarray
    openings: np.ndarray
    weight: np.ndarray


def extract_articles(
    pages: Sequence[Page], repeat_tokens: int
) -> list[ExtractionResult]:
    """Return an ``ExtractionResult`` for each page of a complete host. Duplicates count once."""
    return extract_packed_articles(list(map(packed_page, pages)), repeat_tokens)


def extract_packed_articles(
    pages: Sequence[bytes], repeat_tokens: int
) -> list[ExtractionResult]:
    """Extract articles from packed pages. See ``extract_articles``."""
    results = {}
    if any(pages):
        group = PageGroup(pages, repeat_tokens)
        shared_counts = group.sharers()
        results = group.extracts(
            shared_counts, group.votes(shared_counts), len(group.pages)
        )
    return [results.get(page, ExtractionResult("", 0, 0)) for page in pages]


class PageGroup:
    """Some or all of a host's packed ``pages``, deduplicated and with empty pages removed.

    At least one page must contain text.
    """

    def __init__(self, pages: Sequence[bytes], repeat_tokens: int):
        self.pages = list(dict.fromkeys(page for page in pages if page))
        self._repeat_tokens = repeat_tokens
        words, blocks = block_columns(self.pages)
        self._blocks = blocks.values
        self._owners = blocks.owners
        slots = self._blocks["slot"].astype(np.int64)
        self._names, self._slots = np.unique(slots, return_inverse=True)
        markers = mix64(~self._names.view(np.uint64))[self._slots]
        stream = np.insert(words.values, words.bounds[:-1], markers)
        self._tokens = Ragged.from_sizes(stream, words.sizes + 1)
        self._streams = Ragged.from_sizes(
            stream, _sum_by_index(self._owners, self._tokens.sizes)
        )

    def run_hashes(self) -> np.ndarray:
        """Return the hash of every n-gram occurrence, including duplicates."""
        return all_ngrams(self._streams, self._repeat_tokens)[1]

    def runs(self) -> NgramCounts:
        """Count the pages in this group that contain each n-gram."""
        return count_ngrams(self._streams, self._repeat_tokens)

    def sharers(self, host_ngram_counts: NgramCounts | None = None) -> np.ndarray:
        """Return the number of pages that share each token.

        Without ``host_ngram_counts``, this group is treated as the entire host.
        """
        return max_shared_counts(self._streams, self._repeat_tokens, host_ngram_counts)

    def votes(self, shared_counts: np.ndarray) -> SlotVotes:
        """Aggregate per-slot statistics, counting one vote per (slot, page) pair."""
        slots, tokens = self._slots, self._tokens
        pair_keys, pair_indices = np.unique(
            slots * len(self.pages) + self._owners, return_inverse=True
        )
        mostly_repeated = (
            _sum_by_index(
                pair_indices, 2 * tokens.sums(shared_counts > 1) - tokens.sizes
            )
            > 0
        )
        pair_slots = pair_keys // len(self.pages)
        is_new_container = self._blocks["shared_depth"] < self._blocks["depth"]
        return SlotVotes(
            self._names,
            np.bincount(pair_slots),
            _sum_by_index(pair_slots, mostly_repeated),
            _sum_by_index(
                slots, is_new_container & (np.diff(pair_indices, prepend=-1) != 0)
            ),
            _sum_by_index(
                slots, tokens.sums(np.maximum(_TOKEN_WEIGHT_SCALE // shared_counts, 1))
            ),
        )

    def extracts(
        self, shared_counts: np.ndarray, host_votes: SlotVotes, host_page_count: int
    ) -> dict[bytes, ExtractionResult]:
        """Map each page to its ``ExtractionResult``. ``host_votes`` must be sorted by slot."""
        vote_indices = np.searchsorted(host_votes.slot, self._names)[self._slots]
        _, page_counts, repeated_counts, open_counts, weights = (
            column[vote_indices] for column in host_votes
        )
        in_template = (2 * repeated_counts > page_counts) & (
            repeated_counts >= _TEMPLATE_SUPPORT * host_page_count
        )
        entry_counts = np.maximum(open_counts, page_counts)
        is_link = self._blocks["is_link"] & ~self._blocks["is_headline"]
        columns = (
            self._mostly(shared_counts > 1) & (in_template | is_link),
            self._mostly(
                shared_counts
                >= max(_SITE_WIDE_SHARE * host_page_count, _SITE_WIDE_PAGES)
            ),
            entry_counts >= _LISTING_ENTRIES * page_counts,
            weights / entry_counts,
        )
        evidence = map(_BlockEvidence, *(column.tolist() for column in columns))
        pages = zip(self.pages, map(unpacked_page, self.pages))
        return {
            packed: _extract_article(page, [next(evidence) for _ in page])
            for packed, page in pages
        }

    def _mostly(self, token_mask: np.ndarray) -> np.ndarray:
        """Return, for each block, whether ``token_mask`` is true for a majority of its tokens."""
        return 2 * self._tokens.sums(token_mask) > self._tokens.sizes


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(indices.max() + 1, np.int64)
    np.add.at(totals, indices, values.astype(np.int64))
    return totals


def _extract_article(
    page: tuple[Block, ...], evidence: list[_BlockEvidence]
) -> ExtractionResult:
    def score_block(index: int) -> tuple:
        block = page[index]
        in_article = block.article_depth > 0
        return (
            not block.is_frame,
            in_article,
            not block.is_link,
            evidence[index].slot_weight,
        )

    anchor = max(range(len(page)), key=score_block)
    repeated = _flag_repeated_blocks(page, evidence, page[anchor].slot)
    marked_boilerplate = [
        block.is_frame and not (block.is_headline and block.article_depth)
        for block in page
    ]
    excluded = [
        is_repeated or is_marked
        for is_repeated, is_marked in zip(repeated, marked_boilerplate)
    ]
    # A multi-section article and its headings are listings too, so listings only act as boundaries
    # when the anchor is not in one.
    stop_at_listings = not evidence[anchor].in_listing
    is_boundary = [
        is_excluded
        or _is_bare_link(block)
        or (features.in_listing and stop_at_listings)
        for block, features, is_excluded in zip(page, evidence, excluded)
    ]
    scope = _find_article_scope(page, anchor, is_boundary)
    article_blocks = [page[index] for index in scope if not excluded[index]]
    if article_blocks and not any(block.is_headline for block in article_blocks):
        preceding_blocks = (
            page[index] for index in range(scope.start) if not excluded[index]
        )
        article_blocks[:0] = [block for block in preceding_blocks if block.is_headline][
            -1:
        ]
    text = "\n".join(block.text for block in article_blocks)
    return ExtractionResult(
        text, sum(repeated), len(page) - len(article_blocks) - sum(repeated)
    )


def _is_bare_link(block: Block) -> bool:
    return block.is_link and not block.is_headline


def _flag_repeated_blocks(
    page: tuple[Block, ...], evidence: list[_BlockEvidence], main_slot: int
) -> list[bool]:
    """Flag repeated boilerplate blocks. An article that is mostly site-wide text is kept intact."""
    net_content_chars = sum(
        len(block.text) * (-1 if features.is_site_wide else 1)
        for block, features in zip(page, evidence)
        if block.slot == main_slot
    )
    return [
        (
            features.is_site_wide and net_content_chars > 0
            if block.slot == main_slot
            else features.is_template
        )
        for block, features in zip(page, evidence)
    ]


def _find_article_scope(
    page: tuple[Block, ...], anchor: int, is_boundary: list[bool]
) -> range:
    """Return the block range of the article containing ``anchor``.

    Without explicit article markup, use the widest container that adds no boundary blocks.
    """
    if page[anchor].article_depth:
        return _expand_scope(
            page, range(anchor, anchor + 1), page[anchor].article_depth
        )
    same_slot = [
        index for index, block in enumerate(page) if block.slot == page[anchor].slot
    ]
    scope = _expand_scope(
        page, range(same_slot[0], same_slot[-1] + 1), page[anchor].depth
    )
    for depth in reversed(range(page[anchor].depth)):
        expanded = _expand_scope(page, scope, depth)
        if any(is_boundary[expanded.start : scope.start]) or any(
            is_boundary[scope.stop : expanded.stop]
        ):
            break
        scope = expanded
    return scope


def _expand_scope(page: tuple[Block, ...], scope: range, depth: int) -> range:
    """Extend ``scope`` to the adjacent blocks that share its container at ``depth``."""
    start, stop = scope.start, scope.stop
    while start > 0 and page[start].shared_depth >= depth:
        start -= 1
    while stop < len(page) and page[stop].shared_depth >= depth:
        stop += 1
    return range(start, stop)
