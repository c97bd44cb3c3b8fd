"""Parse HTML into text blocks annotated with markup metadata."""

import html
import re
from collections import Counter
from enum import IntEnum
from itertools import count
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?![^\s/>])
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Truncate references to eight digits: more are out of range anyway, and thousands make `int` fail.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Block-level elements, void elements, and elements that implicitly close an open sibling.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)


class Zone(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class BlockElement(NamedTuple):
    """A block-level element, numbered from 1 per page. `parent` is the enclosing block's number."""

    tag: str
    zone: Zone
    number: int
    parent: int


class Block(NamedTuple):
    text: str
    box: BlockElement
    link_chars: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    box: BlockElement


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    attr_values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    names = [
        name for name in names if not name.startswith(("has-", "with-", "no-", "tag-"))
    ]
    keywords = set(re.findall("[a-z]+", " ".join(names)))
    if tag in ("html", "body"):
        return Zone.UNMARKED
    if tag == "main" or attr_values.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_page_header = parent_zone < Zone.MAIN and (
        tag == "header" or "header" in keywords
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    if parent_zone == Zone.FURNITURE or is_hidden or is_page_header or is_boilerplate:
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attr_values.get("itemprop") == "articlebody"
        else parent_zone
    )


class _PageParser:
    """Builds text blocks using a stack of open elements. Tolerates missing or unmatched end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [
            _Element("", Zone.UNMARKED, BlockElement("body", Zone.UNMARKED, 0, 0))
        ]
        self._numbers = count(1)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.zone != Zone.FURNITURE or element.box.zone == Zone.FURNITURE:
            self._pieces.append(html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(Block(text, self._open[-1].box, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if tag not in _BLOCK_TAGS and self._open[-1].tag in _BLOCK_TAGS:
                return
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.close("p")
            if tag in _ITEM_TAGS and self._open[-1].box.tag == tag:
                self.close(tag)
        elif tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        _, parent_zone, block_element = self._open[-1]
        zone = _classify_zone(tag, attributes, parent_zone)
        if is_block:
            block_element = BlockElement(
                tag, zone, next(self._numbers), block_element.number
            )
        self._open.append(_Element(tag, zone, block_element))
        self._open_tags[tag] += 1


def parse_blocks(source: str) -> list[Block]:
    """Return the visible blocks in order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(source):
        if markup.start() > position:
            parser.add_text(source[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[position:])
    parser.end_block()
    return parser.blocks
