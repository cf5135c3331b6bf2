"""Parse a web page into text blocks and their enclosing elements, with a hash of each element's subtree.

Like a browser, the parser tolerates malformed HTML. It runs in linear time even on deeply nested or invalid markup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | [!?][^>]*+>?
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Position and layout words, ignored when matching. Any other word, like "price" in share-price, indicates content.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons container content entry form global icons
    inner item items js left link links list main mobile outer page panel post posts primary reader right secondary
    section site slot stories sub thread tools top unit user wrap wrapper""".split()
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _matches_keywords(value: str, keywords: Set[str]) -> bool:
    """Check whether any name in an attribute value consists only of ``keywords``, ignoring numbers and layout words."""
    names = (
        {part.lower() for part in NAME_PART_PATTERN.findall(name)} - LAYOUT_WORDS
        for name in value.split()
    )
    return any(parts and parts <= keywords for parts in names)


def _infer_role(tag: str, attributes: str) -> str | None:
    """Classify an element as ``furniture`` (boilerplate), ``header``, ``article`` or ``main``, or return None."""
    if tag in BOILERPLATE_TAGS:
        return "furniture"
    role = tag if tag in ("header", "article", "main") else None
    for name, *values in (
        ATTRIBUTE_PATTERN.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            if _matches_keywords(value, BOILERPLATE_WORDS) and not (
                name == "id" and tag in HEADINGS
            ):
                return "furniture"
            if name == "role" and value in ("article", "main"):
                role = value
            elif tag in BLOCK_TAGS and _matches_keywords(value, {"header"}):
                role = "header"
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            return "furniture"
    return role


class Element:
    """A block-level element spanning the text blocks from ``start`` to ``end``, with a hash of its tags and text."""

    __slots__ = ("tag", "role", "start", "end", "digest", "parts")

    def __init__(self, tag: str, role: str | None, start: int):
        self.tag = tag
        self.role = role
        self.start = start
        self.end = start
        self.digest, self.parts = 0, [tag]


class Outline:
    """A page's text ``blocks`` in document order, their link text lengths (``link_sizes``) and non-empty ``elements``.

    Elements are listed in post-order. Attributes are excluded from the hashes because sites vary them freely.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.link_sizes: list[int] = []
        self.elements: list[Element] = []
        self._open_tags: list[tuple[str, bool]] = []
        self._open_blocks = [Element("", None, 0)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_size = self._n_muting = 0
        leading_text, *rest = MARKUP_PATTERN.split(html)
        self._add_text(leading_text.removeprefix("\ufeff"))
        for _, slash, tag, attributes, text in zip(*[iter(rest)] * 5):
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open_tags:
            self._close_innermost()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._n_muting:
            self._pieces.append(
                unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._n_open["a"]:
                self._link_size += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(text)
                self.link_sizes.append(self._link_size)
                self._open_blocks[-1].parts.append(text)
            self._pieces, self._link_size = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            while (
                parent_tag := self._open_blocks[-1].tag
            ) == "p" or parent_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(parent_tag)
            self._end_block()
        if tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or not is_block and tag != "a" and attributes.endswith("/"):
            return
        # Syntax highlighters label code comments as "comment", but these are content rather than boilerplate.
        role = (
            None
            if self._n_open["pre"] or self._n_open["code"]
            else _infer_role(tag, attributes)
        )
        suppresses_text = role == "furniture" and not is_block
        self._open_tags.append((tag, suppresses_text))
        self._n_open[tag] += 1
        self._n_muting += suppresses_text
        if is_block:
            self._open_blocks.append(Element(tag, role, len(self.blocks)))

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close_innermost(self) -> str:
        tag, suppresses_text = self._open_tags.pop()
        self._n_open[tag] -= 1
        self._n_muting -= suppresses_text
        if tag in BLOCK_TAGS:
            self._end_block()
            element = self._open_blocks.pop()
            if len(self.blocks) > element.start:
                element.end, element.digest = len(self.blocks), compute_digest(
                    element.parts
                )
                self._open_blocks[-1].parts.append(str(element.digest))
                self.elements.append(element)
        return tag


def compute_digest(parts: list[str]) -> int:
    """Return a 64-bit hash of ``parts`` that fits Spark's signed long type."""
    return xxh3_64_intdigest("\n".join(parts).encode()) - 2**63
