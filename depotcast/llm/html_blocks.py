"""Parse possibly malformed HTML into blocks of visible text, each tied to its DOM element."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Groups of elements from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.I)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Eight digits already exceed the Unicode range, and thousands exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|is|tag|category)-\S*|\S*-(?:open|enabled)\b)"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """An HTML element.

    ``box`` is the nearest block-level element: itself or an ancestor. ``names`` holds the tokens
    of its class, id, role and itemprop attributes.
    """

    __slots__ = ("tag", "parent", "box", "names", "hidden", "linked")

    def __init__(self, tag: str, attributes: str, parent: "Element | None") -> None:
        self.tag = tag
        self.parent = parent
        self.names = frozenset()
        self.box = self if tag in _BLOCK_TAGS else parent.box
        self.hidden = parent is not None and (parent.hidden or tag in _IGNORED_TAGS)
        self.linked = parent is not None and parent.linked
        if tag == "a" and "href" in attributes.lower():
            self.linked = True
        elif attributes:
            attrs = {
                key.lower(): x.strip("\"'") for key, x in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            self.names = frozenset(
                map(str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", names)))
            )
            self.hidden |= (
                "hidden" in attrs
                or attrs.get("aria-hidden") == "true"
                or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
            )


class Block(NamedTuple):
    """Text between two block boundaries, with its containing element and link density."""

    text: str
    element: Element
    link_share: float


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END and not slash and not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[pos:], True, "html", ""


def extract_title(html: str) -> str:
    """Return the text of the page's ``title`` element, or an empty string if it has none."""
    match = _TITLE.search(html)
    return " ".join(_decode_entities(match[1]).split()) if match else ""


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements (parents first) and the non-empty blocks, both in document order.

    Character references are decoded and whitespace is collapsed. Implied end tags are inserted,
    and unmatched end tags are ignored.
    """
    current = Element("html", "", None)
    elements, blocks, fragments, open_tags = [current], [], [], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if not current.hidden:
            if text or tag == "br":
                fragments.append(
                    (_decode_entities(text) + " " * (tag == "br"), current)
                )
            if fragments and tag in _BLOCK_TAGS:
                blocks += _build_block(fragments)
                fragments = []
        if tag in _VOID_TAGS or tag in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            close_tag(tag)
            continue
        if tag == "a":
            close_tag(tag)
        while tag in _BLOCK_TAGS and current.box.tag in ("p", *_CLOSED_BY.get(tag, ())):
            close_tag(current.box.tag)
        if tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            current = Element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, blocks + _build_block(fragments)


def _build_block(fragments: list[tuple[str, Element]]) -> list[Block]:
    text = " ".join("".join([fragment for fragment, _ in fragments]).split())
    if not text:
        return []
    non_blank = [
        (len(fragment), element) for fragment, element in fragments if fragment.strip()
    ]
    container = non_blank[0][1]
    if any(element is not container for _, element in non_blank):
        container = container.box
    link_chars = sum(length for length, element in non_blank if element.linked)
    return [Block(text, container, link_chars / sum(length for length, _ in non_blank))]
