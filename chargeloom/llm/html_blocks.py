"""Parse a web page into blocks of visible text, each annotated with its position in the DOM."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# HTML element categories: void, never rendered as text, inline, and prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe".split()
)
# A class with one of these words is a layout modifier, like "with-sidebar", not a boilerplate marker.
LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTE = re.compile(r"""\s++([-\w:]++)(?:=(?:"([^"]*+)"|'([^']*+)'))?""", re.ASCII)
_RELEVANT_ATTRIBUTE = re.compile(
    r"\s(?:class|hidden|id|role|style)\b", re.ASCII | re.IGNORECASE
)

# Matches optional text followed by a well-formed end tag, start tag, comment or doctype.
_REGULAR_MARKUP = re.compile(
    r"""([^<]*+)<(?:
        /([a-zA-Z][-\w:]*+)
        | ([a-zA-Z][-\w:]*+)(?!\v) ((?:\s++[-\w:]++(?:="[^"]*+"|='[^']*+')?)*+) \s*+(/?)
        | !--(?!-?>)(?:[^-]++|-(?!-))*+--
        | !(?i:doctype)[^>]*+
    )>""",
    re.ASCII | re.VERBOSE,
)
# Candidate end-tag patterns for raw text elements, which contain code instead of markup.
_RAW_TEXT_END_TAGS = {
    tag: re.compile(rf"</\s*{tag}>?", re.IGNORECASE) for tag in ("script", "style")
}

# Unlike ``lru_cache``, a dict can be serialized to workers that don't have this package installed.
_KIND_CACHE: dict[tuple, "_Kind"] = {}
_MAX_KIND_CACHE_SIZE = 1 << 14


class Block(NamedTuple):
    """A span of text between block-level tags.

    ``slot`` is a hash of the block's container path, and is stable across pages that share a
    template. ``depth`` is the number of enclosing containers, and ``shared_depth`` the number
    shared with the previous block. ``article_depth`` is the depth of the innermost article or main
    element, or 0 if there is none. ``is_frame`` means the markup flags the block as boilerplate.
    """

    text: str
    slot: int
    depth: int
    shared_depth: int
    article_depth: int
    is_frame: bool
    is_link: bool
    is_headline: bool


@dataclass(slots=True, eq=False)
class _Zone:
    """The page root or an element marked as boilerplate. ``prose_chars`` excludes nested zones."""

    outer: "_Zone | None" = None
    may_wrap_article: bool = False
    has_headline: bool = False
    prose_chars: int = 0

    def outwards(self) -> Iterator["_Zone"]:
        zone = self
        while zone:
            yield zone
            zone = zone.outer


class _Kind(NamedTuple):
    """Context-independent start tag properties. ``step`` is a named container's path segment."""

    is_hidden: bool
    is_frame: bool
    is_container: bool
    is_main: bool
    step: bytes


@dataclass(slots=True)
class _Element:
    tag: str
    zone: _Zone
    slot: int = 0
    depth: int = 0
    article_depth: int = 0
    is_hidden: bool = False
    children: dict[str, int] = field(default_factory=dict)


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser may reject them.
    html = html.replace("<![", "<! [")
    parser.feed(html[parser.read_regular(html) :])
    parser.close()
    return parser.blocks()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = _Zone()
        self._found: list[tuple[Block, _Zone]] = []
        self._open = [_Element("", self._page)]
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._parts: list[str] = []
        self._holder: _Element | None = None
        self._is_link = self._is_headline = False
        self._shared_depth = 0

    def blocks(self) -> list[Block]:
        """Return the parsed blocks, setting ``is_frame`` on those inside boilerplate elements.

        A form or a class/id marker can be a false positive, for example when it wraps the whole
        page. Among the page root and any such elements that contain a headline, the zone with the
        most prose is therefore treated as content, along with its ancestors.
        """
        candidate_zones = (
            zone
            for _, zone in self._found
            if zone.may_wrap_article and zone.has_headline
        )
        content_zones = set(
            max(
                [self._page, *candidate_zones], key=lambda zone: zone.prose_chars
            ).outwards()
        )
        return [
            block if zone in content_zones else block._replace(is_frame=True)
            for block, zone in self._found
        ]

    def read_regular(self, html: str) -> int:
        """Parse the well-formed prefix of ``html`` and return the number of characters consumed.

        This fast path needs one regex match per tag. The lenient parser that handles the remainder
        needs many.
        """
        offset = 0
        while match := _REGULAR_MARKUP.match(html, offset):
            text, end_tag, start_tag, attributes, self_closing = match.groups()
            end = match.end()
            if start_tag:
                start_tag = start_tag.lower()
                if start_tag in _RAW_TEXT_END_TAGS and not self_closing:
                    raw_text_end = _RAW_TEXT_END_TAGS[start_tag].search(html, end)
                    if not raw_text_end or raw_text_end[0].lower() != f"</{start_tag}>":
                        break
                    end = raw_text_end.start()
            if text:
                self.handle_data(unescape(text))
            if start_tag:
                self.handle_starttag(
                    start_tag, _parse_attributes(attributes) if attributes else []
                )
            if end_tag or self_closing:
                self.handle_endtag(start_tag or end_tag.lower())
            offset = end
        return offset

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            if self._parts:
                self._end_block()
            if tag != "br":
                self._close_implied(tag)
        if tag not in VOID_TAGS:
            self._open.append(_create_child(self._open[-1], tag, attrs, self._page))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._parts and tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_hidden:
            return
        self._parts.append(data)
        if data.strip():
            self._is_link = self._open_tags["a"] > 0 and (
                self._is_link or not self._holder
            )
            self._is_headline = self._open_tags["h1"] > 0
            self._holder = element

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"] and not self._open[-1].is_hidden:
            self.handle_endtag("p")
        while self._open[-1].tag in IMPLIED_ENDS.get(tag, ()):
            self._close()

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)
        return tag

    def _end_block(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._parts).split())
            depths = element.depth, self._shared_depth, element.article_depth
            block = Block(
                text, element.slot, *depths, False, self._is_link, self._is_headline
            )
            self._found.append((block, element.zone))
            if block.is_headline:
                for zone in takewhile(
                    lambda zone: not zone.has_headline, element.zone.outwards()
                ):
                    zone.has_headline = True
            elif not block.is_link:
                element.zone.prose_chars += len(text)
            self._shared_depth = element.depth
        self._parts, self._holder = [], None


def _parse_attributes(markup: str) -> list[tuple[str, str]]:
    """Parse a start tag's attributes. Return an empty list if none is relevant, as in most links."""
    matches = _ATTRIBUTE.findall(markup) if _RELEVANT_ATTRIBUTE.search(markup) else ()
    return [
        (name.lower(), unescape(double_quoted or single_quoted))
        for name, double_quoted, single_quoted in matches
    ]


def _create_child(
    parent: _Element, tag: str, attrs: list, root_zone: _Zone
) -> _Element:
    kind = _get_element_kind(tag, attrs)
    is_hidden = parent.is_hidden or kind.is_hidden
    child = _Element(
        tag, parent.zone, parent.slot, parent.depth, parent.article_depth, is_hidden
    )
    if kind.is_frame:
        child.zone = _Zone(
            parent.zone, may_wrap_article=tag == "form" or tag not in BOILERPLATE_TAGS
        )
    if not kind.is_container:
        return child

    # A container without a class or id is identified by its index among unnamed same-tag siblings.
    parent.children[tag] = sibling_index = parent.children.get(tag, 0) + (not kind.step)
    path_segment = kind.step or f"{tag}#{sibling_index}".encode()
    child.slot, child.depth = zlib.crc32(path_segment, parent.slot), parent.depth + 1
    if kind.is_main:
        child.article_depth, child.zone = child.depth, root_zone
    elif tag == "article":
        child.article_depth = child.depth
    return child


def _get_element_kind(tag: str, attrs: list) -> _Kind:
    cache_key = (tag,)
    if attrs:
        attributes = dict(attrs)
        cache_key = (
            tag,
            attributes.get("class"),
            attributes.get("id"),
            attributes.get("role"),
            _is_hidden(attributes),
        )
    if not (kind := _KIND_CACHE.get(cache_key)):
        if len(_KIND_CACHE) >= _MAX_KIND_CACHE_SIZE:
            _KIND_CACHE.clear()
        kind = _KIND_CACHE[cache_key] = _build_element_kind(*cache_key)
    return kind


def _build_element_kind(
    tag: str,
    classes: str | None = None,
    element_id: str | None = None,
    role: str | None = None,
    is_hidden: bool = False,
) -> _Kind:
    name = classes or element_id or ""
    names = f"{classes or ''} {element_id or ''}".split()
    is_boilerplate = tag in BOILERPLATE_TAGS or (
        tag not in ("html", "body") and _has_boilerplate_marker(names, role)
    )
    return _Kind(
        is_hidden=tag in HIDDEN_TAGS
        or is_hidden
        or (is_boilerplate and tag in INLINE_TAGS),
        is_frame=is_boilerplate,
        is_container=tag not in INLINE_TAGS and (tag not in PROSE_TAGS or bool(name)),
        is_main="main" in (tag, role),
        step=f"{tag}.{re.sub('[0-9]+', '', name)}".encode() if name else b"",
    )


def _has_boilerplate_marker(names: list[str], role: str | None) -> bool:
    return role in BOILERPLATE_ROLES or any(
        words & BOILERPLATE_WORDS and not words & LAYOUT_WORDS
        for words in map(_split_identifier, names)
    )


def _split_identifier(name: str) -> set[str]:
    """Split a class or id into lowercase words; "sideBar" gives "side", "bar" and "sidebar"."""
    spaced_name = re.sub("(?<=[a-z])(?=[A-Z])", " ", name)
    return set(re.findall("[a-z]+", f"{name} {spaced_name}".lower()))


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style") or ""
    return "hidden" in attributes or "display:none" in style.replace(" ", "")
