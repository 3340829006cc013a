"""Parse an HTML page into a sequence of tokens: block elements and the text blocks between them.

A token is a hash of an element or text block and its path from the root, so the same text or tag at a different
path gets a different token. Any string can be parsed; unclosed and unmatched tags are repaired much as in browsers.
"""

import re
from html import unescape
from typing import NamedTuple

import xxhash

# Tag names from the HTML standard, grouped by their role in text extraction.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dl dt fieldset figcaption figure hgroup legend li menu ol p pre summary table
    tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)
    |(/?[a-z][^\s/>]*+{_ATTRIBUTES})>?
    |[!?][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([^\s/>]*)(.*)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Containers with no class, id or role are distinguished by their position among matching siblings, up to this cap.
_MAX_ORDINAL = 12
_TAG_CACHE_SIZE = 50_000
_TOKEN_MASK = (1 << 63) - 2


def closing_token(token: int) -> int:
    """Return an element's closing token. Closing tokens are odd; all other tokens are even."""
    return token | 1


def _unescape_html(text: str) -> str:
    """Decode character references. Overlong numeric ones, which are invalid and can fail to parse, become U+FFFD."""
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _Tag(NamedTuple):
    closes: bool
    name: str
    signature: str
    is_block: bool
    is_furniture: bool
    is_hidden: bool


def _parse_tag(tag_source: str) -> _Tag:
    slash, name, attribute_text = _TAG.match(tag_source).groups()
    name = name.lower()
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(attribute_text)
    }
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).strip()
    signature = " ".join([name, *sorted(_SERIAL_NUMBER.sub("", labels).split())])
    is_block = (
        name in CONTAINER_TAGS or name in HEADING_TAGS or name in _TEXT_BLOCK_TAGS
    )
    is_boilerplate = name in _BOILERPLATE_TAGS or any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _NAME_WORD.findall(labels)
    )
    is_hidden = (
        name in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )
    is_self_closing = name in _VOID_TAGS or attribute_text.endswith("/")
    return _Tag(
        bool(slash),
        name,
        signature,
        is_block,
        is_boilerplate,
        is_hidden and not is_self_closing,
    )


class Element:
    """A block-level element. ``kin`` counts its children by signature (tag name, class, id and role)."""

    __slots__ = (
        "name",
        "signature",
        "is_furniture",
        "is_hidden",
        "parent",
        "kin",
        "token",
    )

    def __init__(self, tag: _Tag, parent: "Element | None"):
        self.name = tag.name
        self.signature = tag.signature
        self.is_furniture = tag.is_furniture
        self.parent = parent
        self.kin = {}
        self.token = 0
        self.is_hidden = tag.is_hidden
        if parent:
            ordinal = parent.kin[tag.signature] = parent.kin.get(tag.signature, 0) + 1
            path_segment = (
                f"{tag.name} #{min(ordinal, _MAX_ORDINAL)}"
                if tag.signature in CONTAINER_TAGS
                else tag.signature
            )
            self.token = (
                xxhash.xxh3_64_intdigest(path_segment.encode(), parent.token)
                & _TOKEN_MASK
            )
            self.is_hidden |= parent.is_hidden

    @property
    def has_twins(self) -> bool:
        """Whether a sibling has the same signature."""
        return self.parent is not None and self.parent.kin[self.signature] > 1


class Block(NamedTuple):
    """Text between block boundaries, with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int
    token: int


class Page(NamedTuple):
    """A parsed page, with elements, blocks and tokens in document order. The first element is the root."""

    title: str
    elements: list[Element]
    blocks: list[Block]
    tokens: list[int]


class PageParser:
    """Reusable HTML parser with a bounded cache of parsed tags."""

    def __init__(self):
        self._tags: dict[str, _Tag] = {}

    def read(self, html: str) -> Page:
        """Parse a full page, ignoring text in scripts, styles, comments, form controls and hidden elements."""
        if len(self._tags) > _TAG_CACHE_SIZE:
            self._tags.clear()
        builder = _PageBuilder()
        parts = _MARKUP.split(html)
        builder.add_text(parts[0])
        for raw_tag_name, raw_text, tag_source, text in zip(
            parts[1::4], parts[2::4], parts[3::4], parts[4::4]
        ):
            if tag_source:
                builder.add_tag(
                    self._tags.get(tag_source)
                    or self._tags.setdefault(tag_source, _parse_tag(tag_source))
                )
            elif raw_tag_name and raw_tag_name.lower() == "title":
                builder.title = builder.title or " ".join(
                    _unescape_html(raw_text).split()
                )
            if text:
                builder.add_text(text)
        return builder.finish()


_ROOT = _parse_tag("body")


class _PageBuilder:
    def __init__(self):
        self.title = ""
        self._current = Element(_ROOT, None)
        self._elements = [self._current]
        self._blocks = []
        self._tokens = []
        self._open: dict[str, int] = {}
        self._pending: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._hidden_inline: list[str] = []

    def add_text(self, text: str) -> None:
        if not (self._current.is_hidden or self._hidden_inline):
            self._pending.append(decoded := _unescape_html(text))
            self._link_chars += len(decoded) * self._in_link

    def add_tag(self, tag: _Tag) -> None:
        if not tag.is_block:
            self._add_inline(tag)
        elif tag.name != "body":
            self._end_block()
            self._hidden_inline.clear()
            if tag.closes:
                self._close(tag.name)
            else:
                self._start(tag)

    def finish(self) -> Page:
        self._end_block()
        while self._current.parent:
            self._pop()
        return Page(self.title, self._elements, self._blocks, self._tokens)

    def _add_inline(self, tag: _Tag) -> None:
        if tag.name in self._hidden_inline[-1:] and tag.closes:
            self._hidden_inline.pop()
        elif (tag.is_hidden or tag.name in self._hidden_inline[-1:]) and not tag.closes:
            self._hidden_inline.append(tag.name)
        elif tag.name == "a":
            self._in_link = not tag.closes
        elif tag.name in ("br", "hr"):
            self._end_block()

    def _start(self, tag: _Tag) -> None:
        while self._current.name == "p" or self._current.name in _IMPLIED_END_TAGS.get(
            tag.name, ()
        ):
            self._pop()
        self._current = Element(tag, self._current)
        self._elements.append(self._current)
        self._tokens.append(self._current.token)
        self._open[tag.name] = self._open.get(tag.name, 0) + 1

    def _close(self, name: str) -> None:
        if self._open.get(name):
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        closed_element, self._current, self._in_link = (
            self._current,
            self._current.parent,
            False,
        )
        self._tokens.append(closing_token(closed_element.token))
        self._open[closed_element.name] -= 1
        return closed_element.name

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                token = (
                    xxhash.xxh3_64_intdigest(
                        text.encode(), closing_token(self._current.token)
                    )
                    & _TOKEN_MASK
                )
                self._blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)), token)
                )
                self._tokens.append(token)
            self._pending, self._link_chars = [], 0
