"""Parse an HTML page into text blocks and a token sequence, tolerating malformed markup.

A token is the start or end of a block-level element, or a text block. Its hash includes the path
from the root, so the same tag or text under a different path produces a different token.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

import xxhash

OPEN, CLOSE, TEXT = range(3)

# Tag names. Container and flow elements end a text block; void elements have no content.
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
_FLOW_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6"
    " hgroup legend li menu ol p pre summary table th tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = {"html", "head", "body", "tbody", "thead", "tfoot"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select svg"
    " template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# In a class name, words after one of these describe a state or topic, e.g. page-has-sidebar.
_MODIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from `first` to `end` (exclusive).

    `block` and `container` are the nearest block-level and container elements, including itself.
    `label` is its class or id. `furniture` is true if it is marked as boilerplate. `muted` is true
    for inline boilerplate, whose text is skipped during parsing.
    """

    name: str
    parent: Element | None
    token: int
    first: int
    end: int = 0
    label: str = ""
    furniture: bool = False
    muted: bool = False
    block: Element | None = None
    container: Element | None = None


@dataclass
class Block:
    """A run of text between block-level tags, with whitespace collapsed to single spaces."""

    number: int
    text: str
    token: int
    link_chars: int
    element: Element

    @property
    def plain_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


class Outline:
    """A parsed page's `blocks`, block-level `elements` and `tokens`, each in document order.

    Each token is a (hash, kind) pair, where kind is `OPEN`, `CLOSE` or `TEXT`.
    """

    def __init__(self, html: str) -> None:
        root = Element("html", None, 0, 0)
        root.block = root.container = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self.tokens = [(root.token, OPEN)]
        self._top, self._open = root, Counter()
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False

        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            _, slash, name, attributes = markup.groups()
            if name and slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._text(html[position:])
        while self._top:
            self._pop()

    def _text(self, raw: str) -> None:
        if not self._top.muted:
            text = (
                unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._link_chars += len(text) if self._open["a"] else 0
            self._after_break = self._after_break and text.isspace()

    def _start(self, name: str, attributes: str) -> None:
        if name == "hr" or name == "br" and self._after_break:
            self._flush()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True
        is_block = name in _FLOW_TAGS or name in _CONTAINER_TAGS
        if (
            name in _VOID_TAGS
            or name in _IGNORED_TAGS
            or name == "svg"
            and attributes.endswith("/")
        ):
            return
        if is_block:
            while (
                self._top.block.name == "p"
                or self._top.block.name in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._end(self._top.block.name)
            self._flush()

        parent = self._top
        # In code blocks, classes such as "comment" are only used for syntax highlighting.
        should_parse_attributes = attributes and (
            is_block or not (self._open["pre"] or self._open["code"])
        )
        label, is_boilerplate = (
            _parse_attributes(attributes) if should_parse_attributes else ("", False)
        )
        is_site_header = name == "header" and not (
            self._open["article"] or self._open["main"]
        )
        element = Element(name, parent, parent.token, len(self.blocks), label=label)
        element.furniture = (
            is_boilerplate
            or is_site_header
            or name in _BOILERPLATE_TAGS
            or parent.muted
        )
        element.container = element if name in _CONTAINER_TAGS else parent.container
        element.block = element if is_block else parent.block
        element.muted = element.furniture and not is_block
        if is_block:
            element.token = _hash_token(parent.token, f"<{name} {label}")
            self.elements.append(element)
            self.tokens.append((element.token, OPEN))
        self._top = element
        self._open[name] += 1

    def _end(self, name: str) -> None:
        """Close an open element. An inline end tag cannot close a block nested inside it."""
        if not self._open[name]:
            return
        if (
            name in _FLOW_TAGS
            or name in _CONTAINER_TAGS
            or name == "a"
            or name in _BOILERPLATE_TAGS
        ):
            while self._pop().name != name:
                pass
        else:
            while self._top is not self._top.block and self._pop().name != name:
                pass

    def _pop(self) -> Element:
        element = self._top
        if element is element.block:
            self._flush()
            element.end = len(self.blocks)
            self.tokens.append((~element.token, CLOSE))
        self._open[element.name] -= 1
        self._top = element.parent
        return element

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._top.block
            token = _hash_token(element.token, text)
            self.blocks.append(
                Block(len(self.blocks), text, token, self._link_chars, element)
            )
            self.tokens.append((token, TEXT))
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _hash_token(parent_hash: int, value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode(), parent_hash) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's label (first class or id, minus digits) and whether it is boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    roles = (
        takewhile(lambda word: word not in _MODIFIERS, words)
        for words in tokenized_names
    )
    is_boilerplate = not all(map(_BOILERPLATE_KEYWORDS.isdisjoint, roles))
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return re.sub(r"[0-9]+", "", names[0]) if names else "", is_boilerplate or is_hidden
