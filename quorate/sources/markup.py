"""Lenient HTML parsing into an element tree, needed because Spark's XPath functions reject ordinary HTML."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Start tags that implicitly close an open paragraph.
BLOCK_TAGS = {
    "div",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "hr",
    "ol",
    "p",
    "pre",
    "section",
    "table",
    "ul",
}
# Nesting level of each table tag, and the tags that HTML allows to be omitted.
TABLE_LEVELS = {
    "table": 0,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
IMPLIED_TABLE_TAGS = {1: "tbody", 2: "tr"}
# Elements in which tags or entities may be treated as literal text.
RAW_TEXT_TAGS = (
    "script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext"
)
SIMPLE_TAG_NAME = "[a-z][a-z0-9]*+"
SIMPLE_ATTRIBUTES = '(?: [a-z-]++="[^"<>&]*+")*+'
# Matches text followed by either unambiguous markup or, as a fallback, the remainder of the page.
SIMPLE_TOKEN_PATTERN = re.compile(
    rf"([^<]*+)(?:</({SIMPLE_TAG_NAME})>"
    rf"|<((?!{RAW_TEXT_TAGS}){SIMPLE_TAG_NAME}|title(?=>[^<&]*+</title>))({SIMPLE_ATTRIBUTES})>"
    rf"|<(?P<raw>script|style)({SIMPLE_ATTRIBUTES})>((?:[^<]++|<(?!!|/\s*(?P=raw)))*+)</(?P=raw)>"
    r"|<!doctype [a-z]++>|<!--(?!-?>)(?:[^-]++|-(?!-))*+-->|(.*))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)


class _PageParser(HTMLParser):
    """HTML parser that builds an element tree, inserting omitted optional start and end tags."""

    def __init__(self):
        super().__init__()
        self.builder = TreeBuilder()
        self.root = self.builder.start("", {})
        self.open_tags: list[str] = []
        self.handle_data = self.builder.data

    def handle_starttag(self, tag, attrs):
        if level := TABLE_LEVELS.get(tag):
            if "table" not in self.open_tags:
                return
            while TABLE_LEVELS.get(self.open_tags[-1], level) >= level:
                self._close()
            for missing_level in range(TABLE_LEVELS[self.open_tags[-1]] + 1, level):
                self._open(IMPLIED_TABLE_TAGS[missing_level], {})
        elif tag in BLOCK_TAGS and "p" in self.open_tags:
            self.handle_endtag("p")
        elif tag == "a":
            self.handle_endtag("a")
        self._open(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in VOID_TAGS:
            self._close()

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if self.open_tags and self.open_tags[-1] == tag:
            self._close()
            return
        for depth, open_tag in enumerate(reversed(self.open_tags), start=1):
            if open_tag == tag:
                for _ in range(depth):
                    self._close()
                return
            if open_tag == "table":
                return

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        self.builder.start(tag, attributes)
        self.open_tags.append(tag)

    def _close(self) -> None:
        self.builder.end(self.open_tags.pop())

    def close(self):
        super().close()
        while self.open_tags:
            self._close()


@lru_cache(maxsize=256)
def _parse_simple_attributes(text: str) -> tuple[tuple[str, str], ...]:
    return tuple(
        (name.lower(), value) for name, value in re.findall(r' ([^=]+)="([^"]*)"', text)
    )


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree, lowercasing tags, decoding entities and dropping comments.

    The standard parser tokenizes slowly, so a regex fast path is used until the first tag it cannot handle.
    """
    parser = _PageParser()
    for text, end_tag, start_tag, attrs, raw_tag, raw_attrs, raw_text, remainder in map(
        re.Match.groups, SIMPLE_TOKEN_PATTERN.finditer(html)
    ):
        if text:
            parser.handle_data(unescape(text))
        if start_tag:
            parser.handle_starttag(start_tag.lower(), _parse_simple_attributes(attrs))
        elif end_tag:
            parser.handle_endtag(end_tag.lower())
        elif raw_tag:
            parser.handle_starttag(raw_tag.lower(), _parse_simple_attributes(raw_attrs))
            parser.handle_data(raw_text)
            parser.handle_endtag(raw_tag.lower())
        elif remainder:
            parser.feed(remainder)
    parser.close()
    return parser.root


def get_text(element: Element) -> str:
    return "".join(element.itertext())


def _matches_selector(element: Element, selector: str) -> bool:
    return (
        selector[1:] in element.get("class", "").split()
        if selector[0] == "."
        else element.tag == selector
    )


def select_elements(root: Element, *selectors: str) -> Iterator[Element]:
    """Return elements matching a chain of direct-child selectors (tag or '.class'), in document order."""
    candidates = [
        element for element in root.iter() if _matches_selector(element, selectors[0])
    ]
    for selector in selectors[1:]:
        candidates = [
            child
            for parent in candidates
            for child in parent
            if _matches_selector(child, selector)
        ]
    matches = set(candidates)
    return (element for element in root.iter() if element in matches)
