"""A lenient, linear-time HTML parser that produces the element tree and the visible text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Other block-level tags close only <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the depth of the nearest enclosing block-level element, including itself."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    block: int = 0
    hidden: bool = False
    linked: bool = False


class TextBlock(NamedTuple):
    """Whitespace-normalised text delimited by block-level tags or ``<br>``."""

    owner: Element
    text: str
    link_chars: int


def parse(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into elements and text blocks, both in document order. The first element is the body."""
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body")]
        self.blocks: list[TextBlock] = []
        self._open = [self.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS or tag == "br":
            self.end_block()
        while tag in _BLOCK_LEVEL_TAGS and self._open[
            self._open[-1].block
        ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_from(self._open[-1].block)
        is_self_closing = (
            raw_attrs.endswith("/") and tag != "a" and tag not in _BLOCK_LEVEL_TAGS
        )
        if tag in _VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return
        parent, depth = self._open[-1], len(self._open)
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        element = Element(
            tag,
            attributes,
            parent,
            block=depth if tag in _BLOCK_LEVEL_TAGS else parent.block,
            hidden=parent.hidden
            or tag in _NON_PROSE_TAGS
            or (bool(attributes) and _is_hidden(attributes)),
            linked=parent.linked or (tag == "a" and "href" in attributes),
        )
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        """Close an element and its descendants. Unmatched end tags close nothing; inline ones never close a block."""
        if tag in _BLOCK_LEVEL_TAGS or tag == "br":
            self.end_block()
        depths = self._depths.get(tag)
        if depths and (
            tag in _BLOCK_LEVEL_TAGS
            or tag in _NON_PROSE_TAGS
            or depths[-1] > self._open[-1].block
        ):
            self._close_from(depths[-1])

    def add_text(self, text: str) -> None:
        if self._open[-1].hidden:
            return
        if "&" in text:
            # Truncate long numeric character references, since int() rejects strings with thousands of digits.
            # Eight significant digits already exceed the maximum code point.
            text = unescape(_LONG_CHARREF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open[-1].linked:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(
                    self._open[self._open[-1].block],
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or style_match is not None
    )
